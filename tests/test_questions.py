"""Question tagging and topics, and chat context."""

import datetime as dt
import json
import random

from boardpulse.operators import filters, metrics, questions
from boardpulse.streaming import SessionKeeper

CASES = [
    # text, topic, sector, quarter, status
    ("Pipeline overview", "cross", None, None, None),
    ("Energy sector performance", "pipeline", "energy", None, None),
    ("Win rate this quarter", "pipeline", None, None, None),
    ("Top 5 open deals", "pipeline", None, None, "Open"),
    ("Work orders by status", "work_orders", None, None, None),
    ("Revenue by sector", "pipeline", None, None, None),
    ("At-risk deals", "pipeline", None, None, None),
    ("Leadership brief", "cross", None, None, None),
    ("healthcare deals", "cross", "healthcare", None, None),
    ("small mining deals", "cross", None, None, None),
    ("closed won deals in Q3", "pipeline", None, "Q3 2024", "Won"),
    ("closed projects", "cross", None, None, "Closed"),
    ("Q1 1997 work orders on hold", "work_orders", None, "Q1 1997", "On Hold"),
    ("1998 Q2 sales", "pipeline", None, "Q2 2024", None),
    ("I wonder about fintech sales", "pipeline", "tech", None, "Won"),
    ("q12025 numbers", "pipeline", None, "Q1 2025", None),
    (None, "pipeline", None, None, None),
]


def test_tags_and_topics(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "question_id long, text string")
    tags = {r.question_id: r for r in questions.question_tags(df).collect()}
    topics = {r.question_id: r.topic for r in questions.question_topics(df).collect()}
    for i, (text, topic, sector, quarter, status) in enumerate(CASES):
        assert topics[i] == topic, text
        assert (tags[i].sector, tags[i].quarter, tags[i].status) == (sector, quarter, status), text


def test_conversation_context(spark):
    t = dt.datetime(2025, 7, 1)
    rows = [(1, turn, "user" if turn % 2 == 0 else "assistant", f"m{turn}", t + dt.timedelta(minutes=turn)) for turn in range(9)]
    rows.append(rows[3])  # logged twice
    rows.append((1, 5, "assistant", "later copy", t + dt.timedelta(hours=5)))  # same turn, later sent_at wins
    rows.append((2, 0, " User ", None, t))
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, sent_at timestamp")
    out = {(r.conv_id, r.turn): r.context for r in questions.conversation_context(df).collect()}
    assert [c.turn for c in out[(1, 8)]] == [2, 3, 4, 5, 6, 7]
    assert [c.text for c in out[(1, 8)]][3] == "later copy"
    assert out[(1, 0)] == []
    assert [c.turn for c in out[(1, 2)]] == [0, 1]
    assert out[(2, 0)] == []
    assert (1, 1) not in out


def _context_by_brute_force(rows, history=6):
    """Expected context from plain Python over the same rows."""
    best = {}
    for conv, turn, role, text, sent in set(rows):
        key = (conv, turn)
        rank = (sent, text is not None, text or "", role)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, role, text)
    by_conv = {}
    for (conv, turn), (_, role, text) in best.items():
        by_conv.setdefault(conv, []).append((turn, role, text))
    out = {}
    for conv, msgs in by_conv.items():
        msgs.sort()
        for i, (turn, role, _) in enumerate(msgs):
            if role.strip().lower() == "user":
                out[(conv, turn)] = msgs[max(0, i - history):i]
    return out


def test_conversation_context_chunks_match_brute_force(spark):
    import random

    rng = random.Random(7)
    t = dt.datetime(2025, 7, 1)
    rows = []
    for conv in range(5):
        # Gapped turns, so chunks are uneven and some are empty.
        turns = sorted(rng.sample(range(0, 200), 60 if conv else 1))
        for turn in turns:
            role = rng.choice(["user", "assistant", "system", " User\t"])
            text = rng.choice([None, "", f"text {turn}", "zz"])
            rows.append((conv, turn, role, text, t + dt.timedelta(minutes=rng.randint(0, 500))))
            if rng.random() < 0.2:
                rows.append(rows[-1])  # logged twice
            if rng.random() < 0.1:
                rows.append((conv, turn, "assistant", "rival", t + dt.timedelta(minutes=rng.randint(0, 500))))
    expected = _context_by_brute_force(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, sent_at timestamp")
    for chunk_turns in (1, 3, 17, 1 << 14):
        got = {
            (r.conv_id, r.turn): [(c.turn, c.role, c.text) for c in r.context]
            for r in questions.conversation_context(df, chunk_turns=chunk_turns).collect()
        }
        assert got == expected, chunk_turns


def test_each_question_gets_the_lists_of_its_slice(spark):
    """Against one filter and one list at a time; all rows are made up."""
    sectors, owners = ["Energy", "Technology", "Retail", None], [f"o{i:02d}" for i in range(13)] + [None]
    deals = spark.createDataFrame(
        [(f"d{i}" if i % 7 else None, sectors[i % 4], ["Open", "Won"][i % 2], f"Q{i % 3 + 1} 2025", owners[i % 14], float(i % 11)) for i in range(200)],
        "name string, sector string, status string, quarter string, owner string, value double",
    ).cache()
    orders = deals.withColumnRenamed("owner", "customer").filter("sector <> 'Retail'").cache()
    texts = ["Revenue by sector", "open energy deals Q1 2025", "work on tech projects", "overview", None, "retail work overall", "Q4 1999 pipeline", "open energy deals Q1 2025"]
    log = spark.createDataFrame(list(enumerate(texts)), "question_id long, text string")
    tags = {r.question_id: r for r in questions.tagged_questions(log).collect()}
    expected = set()
    for question, tag in tags.items():
        asked = {"sector": tag.sector, "status": tag.status, "quarter": tag.quarter}
        for name in questions.TOPIC_LISTS[tag.topic]:
            if name in questions.DEAL_LISTS:
                rows, key = filters.filter_deals(deals, asked), questions.DEAL_LISTS[name]
            else:
                rows, key = filters.filter_work_orders(orders, asked), questions.WORK_ORDER_LISTS[name]
            expected |= {(question, name, r["rank"], r[key], r["count"], r["total_value"]) for r in metrics.breakdown(rows, key).collect()}
    got = [tuple(r) for r in questions.question_breakdowns(log, deals, orders).collect()]
    assert len(got) == len(expected) and set(got) == expected
    assert {g[3] for g in got if g[:2] == (0, "deals_by_sector")} == {"Energy", "Technology", "Retail"}
    quality = spark.createDataFrame([("Deals", 1)], "table_name string, rows int")
    documents = {r.question_id: json.loads(r.doc) for r in questions.question_answers(log, deals, orders, quality).collect()}
    assert len(documents) == len(texts) and documents[6]["breakdowns"] == []
    assert {(q, *[b[c] for c in ("breakdown", "rank", "key", "count", "total_value")]) for q, d in documents.items() for b in d["breakdowns"]} == expected


def sessions_of(asked):
    """Per user the runs of questions at most half an hour apart, in plain Python."""
    out = []
    for user in {u for u, _, _ in asked}:
        run = []
        for at, text in sorted(((a, t) for u, a, t in asked if u == user), key=lambda x: x[0]):
            if run and at - run[-1][0] > dt.timedelta(minutes=30):
                out.append((user, run))
                run = []
            run.append((at, text))
        out.append((user, run))
    return sorted((u, r[0][0], r[-1][0], len(r), len({t for _, t in r})) for u, r in out)


def test_sessions_take_late_questions_and_restarts(spark, tmp_path):
    """Made-up questions that arrive in any order, in several files."""
    rng = random.Random(4)
    texts = {"pipeline": "deals", "work_orders": "delivery", "cross": "overview"}
    start = dt.datetime(2025, 7, 1)
    asked = [(rng.choice([1, 1, 1, 2, 3]), start + dt.timedelta(minutes=rng.randrange(3000)), rng.choice(list(texts))) for _ in range(150)]
    # exactly half an hour apart is together, a microsecond more is not
    asked += [(9, start, "cross"), (9, start + dt.timedelta(minutes=30), "cross"), (9, start + dt.timedelta(minutes=60, microseconds=1), "cross")]
    rng.shuffle(asked)
    schema = "question_id long, user_id long, asked_at timestamp_ntz, text string"
    log, root = str(tmp_path / "log"), str(tmp_path / "state")
    for part in range(3):
        rows = [(i, u, a, texts[t]) for i, (u, a, t) in enumerate(asked) if i % 3 == part]
        spark.createDataFrame(rows, schema).repartition(2).write.mode("append").parquet(log)
        keeper = SessionKeeper(spark, root)  # a new start each time
        keeper.run(log, spark.read.parquet(log).schema, f"{root}/checkpoint", max_files_per_trigger=1)
        known = [x for i, x in enumerate(asked) if i % 3 <= part]
        assert sorted((*tuple(r)[:4], len(r.topics)) for r in keeper.current().collect()) == sessions_of(known)
