"""Every stage on made-up rows: repeated ones, odd texts, clashing column names, and none at all."""

import random

import pytest

import corpus_pipeline
from boardpulse.llm import decontamination, line_dedup

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, `a.b` string, language string, score double, n_lines int, n_dropped int, dropped string, copy int, benchmark_spans string, tokens string"


def made_up_rows():
    rng = random.Random(12)
    word = lambda letters: "".join(rng.choice(letters) for _ in range(rng.randint(3, 8)))
    text = lambda letters, n: " ".join(word(letters) for _ in range(n))
    shared = text("abcdef", 12)
    rows = [(i, f"{text('abcdef', 60)}\n{shared}", "xx") for i in range(8)] + [(10 + i, text("uvwxyz", 60), "yy") for i in range(8)]
    rows += [(20, rows[9][1], "yy"), (21, rows[9][1] + " more", None), (3, rows[3][1], "xx"), (30, None, None), (31, "", "xx"), (32, "123 ...", None), (None, text("abcdef", 30), "xx")]
    return [(doc, body, lang, "s", 0, "dot", "own", 0.5, 7, 8, "own", 9, "own", "own") for doc, body, lang in rows], shared


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Tables where the benchmark quotes one of the documents."""
    path = str(tmp_path_factory.mktemp("corpus"))
    rows, _ = made_up_rows()
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    quoted = " ".join(rows[12][1].split()[10:30])
    spark.createDataFrame([(1, quoted), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages_keep_columns_and_take_effect(spark, folder, tokenizers):
    rows, shared = made_up_rows()
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, seen = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.staged(stage(spark, docs, folder), "test-stage")
        if name != "tokens":
            assert docs.columns == columns
            kept = docs.collect()
            assert {tuple(r[5:]) for r in kept} == {tuple(rows[0][5:])}
            seen[name] = {r.doc_id: r.text for r in kept}
    assert {30, 31, 32}.isdisjoint(seen["language ID"]) and 21 in seen["language ID"]
    assert [d for d, t in seen["line dedup"].items() if shared in t] == [7]
    assert {20, 21}.isdisjoint(seen["near duplicates"]) and 11 in seen["near duplicates"]
    assert len(seen["decontamination"][14].split()) == 40
    assert docs.count() == len(kept) and docs.where("n_tokens = 0").count() == 0


def test_stages_take_empty_tables(spark, folder, tokenizers):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert docs.count() == 0


def test_several_blocks_of_items_beside_a_clashing_column(spark, folder):
    docs, items = spark.read.parquet(f"{folder}/documents.parquet"), spark.createDataFrame([(i, f"some item text {i}") for i in range(5)], "item_id long, text string")
    found = decontamination.without_passages(docs, items, block_chars=20)
    assert found.columns == docs.columns and found.count() == docs.count()


def test_filters_sent_in_turns_find_the_same_lines(spark, folder, monkeypatch):
    refs = line_dedup.references(spark.read.parquet(f"{folder}/documents.parquet"), 5)
    repeated = line_dedup.repeated_lines(refs, 2)
    pairs = lambda found: {(r.doc_id, key) for r in found.collect() for key in r["keys"]}
    at_once = pairs(line_dedup.maybe_repeated(refs, repeated))
    monkeypatch.setattr(line_dedup, "SHARD_KEYS", 1)
    in_turns = pairs(line_dedup.maybe_repeated(refs, repeated, max_bytes=1))
    wanted = {r.key for r in repeated.collect()}
    assert {p for p in at_once if p[1] in wanted} == {p for p in in_turns if p[1] in wanted} == {p for p in pairs(refs) if p[1] in wanted}
