"""Prefix trees of conversations against trees built in plain Python.

All conversations are made up for the tests.
"""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from boardpulse.llm import running
from boardpulse.llm.conversation_tree import conversation_tree

SCHEMA = "conv_id long, turn long, role string, text string, place string, node int"


def made_up_turns():
    rng = random.Random(3)
    rows = []
    for conv in range(60):
        for turn in range(rng.choice([1, 2, 5, 6, 9, 13])):
            # early turns are mostly alike, so that many conversations share them
            text = rng.choice(["hello", "hello", "what is new today?"]) if turn < 3 else rng.choice(["go on", "stop it now"])
            rows.append((conv, turn, ("user", "assistant")[turn % 2], text, "x", 1))
    long = [(100 + i, t, "user", "yes" if t % 3 else "no", None, None) for i in range(2) for t in range(150 + i)]
    odd = [
        (200, None, None, None, None, None), (200, None, "user", "a", None, None), (200, 0, "", "", None, None), (201, 5, "user", None, None, None), (201, 5, "user", None, None, None),
        (202, 1, "user", "b a", None, None), (202, 1, "user", "a b", None, None), (203, 1, "user", "a b", None, None), (203, 2, "user", "b a", None, None), (None, 1, "user", "nobody", None, None), (-7, 0, "user", "hello", None, None),
    ]
    return rows + long + odd


def tree_of(rows, further=()):
    turns = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    whole = {conv: tuple((r, x) for _, _, r, x in sorted(found)) for conv, found in turns.items()} | {conv: () for conv in further}
    members = defaultdict(list)
    for conv, path in whole.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    children, leaves, saved = Counter(path[:-1] for path in members if path), Counter(), Counter()
    for path, convs in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        for depth in range(len(path) + 1):
            saved[path[:depth]] += (len(convs) - 1) * words
            leaves[path[:depth]] += not children[path]
    ends = {path: ",".join(str(c) for c in sorted(convs) if whole[c] == path) for path, convs in members.items()}
    return sorted(
        (min(convs), len(path), min(members[path[:-1]]) if path else -1, len(convs), children[path], leaves[path], saved[path], hashlib.sha256(ends[path].encode()).hexdigest())
        for path, convs in members.items()
    )


def found(tree):
    return sorted(tuple(-1 if x is None else x for x in row) for row in tree.collect())


@pytest.mark.parametrize("block_turns", [1, 4, 7])
def test_tree_equals_one_built_at_once(spark, block_turns):
    rows = made_up_turns()
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert found(conversation_tree(turns, block_turns=block_turns)) == tree_of(rows)


def test_conversations_without_turns_end_at_the_root(spark):
    rows = [(1, 0, "user", "hi", None, None)]
    further = spark.createDataFrame([(0,), (1,), (9,), (None,)], "conv_id long")
    assert found(conversation_tree(spark.createDataFrame(rows, SCHEMA), conversations=further)) == tree_of(rows, further=(0, 9))
    assert found(conversation_tree(spark.createDataFrame([], SCHEMA), conversations=further)) == tree_of([], further=(0, 1, 9))


def test_no_conversations_have_no_tree(spark):
    assert conversation_tree(spark.createDataFrame([], SCHEMA)).collect() == []


def test_running_totals_go_on_over_tasks(spark):
    rng = random.Random(1)
    rows = [(rng.choice([1, 1, 1, 2, 3]), i, rng.getrandbits(62)) for i in range(900)] + [(None, 1, 1)]
    table = spark.createDataFrame(rows, "g long, at long, v long").withColumn("w", running.F.col("v") % 100)
    got = {(r.g, r.at): r for r in running.running_totals(table.repartition(7), "g", ["at"], {"v": 12345677, "w": 1}).collect()}
    assert len(got) == 900
    counts, plain, mixed = Counter(), Counter(), Counter()
    for g, at, v in sorted(r for r in rows if r[0]):
        row = got[g, at]
        assert (row.w_before, row.v_before % 2**64) == (plain[g], mixed[g])
        mixed[g] = (mixed[g] + v * pow(12345677, counts[g], 2**64)) % 2**64
        plain[g] += v % 100
        counts[g] += 1
        assert (row.place, row.w, row.v % 2**64) == (counts[g], plain[g], mixed[g])
