"""A prefix tree of conversations, to encode what they share only once.

A node stands for the first turns of one or more conversations.  Turns become
digests first, so their texts take no part in the grouping:

1. conversations are cut into blocks of ``BLOCK_TURNS`` turns, and equal blocks
   after equal beginnings are grouped, each with one copy of its turns;
2. where only one such block follows a beginning, its turns are nodes as they
   are.  Only where several do, their turns are grouped one by one.

Totals over the part of the tree below a node need no walk through the tree.
They are sums over the conversations that pass the node: each distinct turn is
counted for the conversation with the smallest id that has it.

Null roles and texts count as empty.  Rows without ``conv_id`` are left out.
Turns that are equal in ``order`` may come in either order.  Without any
conversation there is no node, not even the root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardpulse.llm.running import running_totals
from boardpulse.llm.tables import staged

BLOCK_TURNS = 4

# Odd numbers that make the order of turns count in a digest.
DIGEST_BASES = {"high": 0x9E3779B97F4A7C15, "low": 0xD6E8FEB86659FD93}

# Ids hashed from one string.
PIECE_IDS = 1_000

WORD = r"[^\x20\x09-\x0D]+"


def conversation_tree(turns: DataFrame, order: Sequence[str] = ("turn", "role", "text"), conversations: DataFrame | None = None, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row per distinct beginning of the conversations in
    ``turns(conv_id, role, text, ...)``, the empty one included.

    ``conversations(conv_id)`` may name further ones without turns.  A node is
    named by its ``depth`` in turns and the smallest ``conv_id`` that has it.
    ``saved_tokens`` counts the words that need no second encoding at the node
    and below it, ``ends_sha256`` identifies the conversations that end there.
    """
    found = prefixes(turns, order)
    ended = staged(found.groupBy("conv_id").agg(F.max(F.struct("place", "node", "words")).alias("last")).select("conv_id", F.col("last.node").alias("node"), F.col("last.words").alias("total")), "ended")
    ids = ended.select("conv_id") if conversations is None else conversations.selectExpr("cast(conv_id as long) conv_id").where("conv_id is not null").union(ended.select("conv_id")).distinct()
    ended = ids.join(ended, "conv_id", "left").select("conv_id", F.coalesce("node", root()).alias("node"), F.coalesce("total", F.lit(0)).alias("total"))

    blocks = staged(in_blocks(found, block_turns), "turn-blocks")
    shapes = staged(distinct_blocks(blocks), "distinct-blocks")
    top = ended.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0")
    top = top.select(root().alias("node"), F.lit(None).cast(ROOT_TYPE).alias("parent"), F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("before"), "n_convs", "conv_id")
    nodes = by_turn(shapes, n_convs=F.sum("n_convs"), conv_id=F.min("conv_id")).unionByName(top)
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = staged(nodes.join(children, "node", "left").fillna(0, ["n_children"]), "tree-nodes")

    below = totals_below(nodes, blocks, shapes, ended)
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    words_of_all = F.col("total") - F.col("n_convs") * F.col("before")
    words_once = F.col("own") - (F.col("before") - F.col("begins.before"))
    return (
        nodes.join(below, "node")
        .join(id_digests(ended), "node", "left")
        .join(parents, "parent", "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.greatest("n_leaves", F.lit(1)).alias("n_leaves"),
            (words_of_all - words_once).alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )


ROOT_TYPE = "struct<high:long,low:long>"


def root() -> Column:
    return F.struct(F.lit(0).cast("long").alias("high"), F.lit(0).cast("long").alias("low"))


def prefixes(turns: DataFrame, order: Sequence[str]) -> DataFrame:
    """Per turn: its ``place``, the digests of the conversation with it
    (``node``) and without it (``parent``), and the number of words of each."""
    clean = {x: F.coalesce(F.col(x), F.lit("")) for x in ("role", "text")}
    role, text = clean.values()
    keys = {f"order_{i}": clean.get(x, F.col(f"`{x}`")) for i, x in enumerate(order)}
    slim = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), *[key.alias(name) for name, key in keys.items()],
        F.xxhash64(role, text).alias("high"), F.xxhash64(F.lit("low"), text, role).alias("low"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
    )
    found = running_totals(slim, "conv_id", list(keys), DIGEST_BASES | {"words": 1})
    return found.select(
        "conv_id", F.col("place"), F.struct("high", "low").alias("node"),
        F.struct(F.col("high_before").alias("high"), F.col("low_before").alias("low")).alias("parent"), "words", F.col("words_before").alias("before"),
    )


def in_blocks(found: DataFrame, block_turns: int) -> DataFrame:
    """Conversations in blocks of turns: the digests before and after each."""
    turn = F.struct(F.col("place").alias("depth"), "node", "parent", "before")
    each = found.groupBy("conv_id", F.floor((F.col("place") - 1) / block_turns).alias("block")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return each.select("conv_id", F.element_at("turns", 1)["parent"].alias("start"), F.element_at("turns", -1)["node"].alias("end"), "turns")


def distinct_blocks(blocks: DataFrame) -> DataFrame:
    """Each distinct block once, and whether it ``alone`` follows its start."""
    each = blocks.groupBy("start", "end").agg(F.first("turns").alias("turns"), F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    followers = each.groupBy("start").agg((F.count("*") == 1).alias("alone"))
    return each.join(followers, "start")


def by_turn(shapes: DataFrame, **totals: Column) -> DataFrame:
    """The ``totals`` of blocks for each of their turns.  Turns of blocks with
    siblings are grouped, since siblings may part after some common turns."""
    turn = ["depth", "node", "parent", "before"]
    alone = shapes.where("alone").select(F.inline("turns"), *totals)
    others = shapes.where("not alone").select(F.inline("turns"), *totals)
    return alone.unionByName(others.groupBy(*turn).agg(*[total.alias(name) for name, total in totals.items()]))


def totals_below(nodes: DataFrame, blocks: DataFrame, shapes: DataFrame, ended: DataFrame) -> DataFrame:
    """Per node, over the conversations that pass it: their words (``total``),
    the words first counted for them (``own``), the leaves, and from where on
    turns count for the one with the smallest id (``begins``)."""
    firsts = nodes.where("depth > 0").groupBy("conv_id").agg(F.min("before").alias("before"), F.max(F.struct("depth", (F.col("n_children") == 0).alias("leaf"))).alias("last"))
    each = ended.join(firsts, "conv_id", "left").select(
        "conv_id", "total", F.coalesce(F.col("total") - F.col("before"), F.lit(0)).alias("own"),
        F.coalesce(F.col("last.leaf"), F.lit(False)).cast("long").alias("n_leaves"), F.struct("conv_id", F.coalesce("before", F.lit(0)).alias("before")).alias("begins"),
    )
    each = staged(each, "conversation-totals")
    totals = {"total": F.sum("total"), "own": F.sum("own"), "n_leaves": F.sum("n_leaves"), "begins": F.min("begins")}
    columns = [total.alias(name) for name, total in totals.items()]
    per_block = blocks.select("conv_id", "end").join(each, "conv_id").groupBy("end").agg(*columns)
    passed = by_turn(shapes.select("end", "turns", "alone").join(per_block, "end"), **totals).select("node", *totals)
    return passed.union(each.agg(*columns).select(root().alias("node"), *totals))


def id_digests(ended: DataFrame) -> DataFrame:
    """Per ``node`` where conversations end, the SHA-256 of their ids, in
    ascending order and joined by commas.

    Ids are joined to long strings first.  One task still hashes all strings of
    a node, as the digest asks, but it holds only a few of them at a time.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, ids = None, []
        for batch in batches:
            for at, conv in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()):
                if ids and (at != node or len(ids) == PIECE_IDS):
                    yield piece(node, ids)
                    ids = []
                node = at
                ids.append(conv)
        if ids:
            yield piece(node, ids)

    def piece(node: dict, ids: list[int]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"node": node, "first": ids[0], "ids": ",".join(map(str, ids))}], schema)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if state is not None and row["node"] == node:
                    state.update(b",")
                else:
                    if state is not None:
                        done.append({"node": node, "ends_sha256": state.hexdigest()})
                    node, state = row["node"], hashlib.sha256()
                state.update(row["ids"].encode())
            yield pa.RecordBatch.from_pylist(done, digests)
        if state is not None:
            yield pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": state.hexdigest()}], digests)

    key = pa.struct([("high", pa.int64()), ("low", pa.int64())])
    schema = pa.schema([("node", key), ("first", pa.int64()), ("ids", pa.string())])
    digests = pa.schema([("node", key), ("ends_sha256", pa.string())])
    ordered = ended.select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    pieces = ordered.mapInArrow(join, f"node {ROOT_TYPE}, first long, ids string")
    return pieces.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digest, f"node {ROOT_TYPE}, ends_sha256 string")
