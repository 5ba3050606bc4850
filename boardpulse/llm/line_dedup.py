"""Line deduplication that can be undone.

The exact table of references says which document holds which line (as a
64-bit hash of the line without outer white space, A-Z lower-cased).  Documents
are added by appending their references and deleted by removing them, so every
decision follows from the documents there now.

Lines found in at least ``MIN_DOCUMENTS`` documents are repeated.  Cuckoo
filters, one for each shard of hashes, hold the repeated lines; keys can be
inserted and deleted one by one.  They sort out nearly all other lines before
these would be shuffled to the exact counts, which decide alone.  The filters are
sent in turns of at most ``MAX_FILTER_BYTES``.

A repeated line stays only in the document with the largest ``doc_id`` that
holds it.  Shorter lines than ``MIN_CHARACTERS`` always stay.  A null or empty
text is one empty line.  Each row counts as a document; one without ``doc_id``
ranks below all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boardpulse.llm.hashing import U, distinct_per_row, lines, list_column, mixed, text_chunks
from boardpulse.llm.tables import read_table, staged

MIN_CHARACTERS = 40
MIN_DOCUMENTS = 5

SHARD_KEYS = 1_000_000
MAX_FILTER_BYTES = 64_000_000


class CuckooFilter:
    """Set of 64-bit keys as 16-bit fingerprints in buckets of four.

    A key may sit in two buckets, each found from the other and the
    fingerprint.  Keys that find no place after ``KICKS`` moves are kept whole.
    """

    SLOTS, KICKS = 4, 200

    def __init__(self, capacity: int):
        self.buckets = 1 << max(4, int(capacity / self.SLOTS / 0.8).bit_length())
        self.cells = np.zeros((self.buckets, self.SLOTS), dtype=np.uint16)
        self.whole: set[int] = set()

    def places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        prints = (keys >> U(48)).astype(np.uint16) | np.uint16(1)
        first = (mixed(keys) & U(self.buckets - 1)).astype(np.int64)
        return prints, first, self.other(first, prints)

    def other(self, bucket, prints):
        return bucket ^ ((prints.astype(np.int64) * 0x5BD1E995) & (self.buckets - 1))

    def insert(self, keys: np.ndarray) -> None:
        for key, mark, first, second in zip(keys.tolist(), *self.places(keys)):
            for bucket in (first, second):
                free = np.flatnonzero(self.cells[bucket] == 0)
                if len(free):
                    self.cells[bucket, free[0]] = mark
                    break
            else:
                self.move(key, mark, second)

    def move(self, key: int, mark: np.uint16, bucket: int) -> None:
        """Make room by moving fingerprints to their other bucket; put all
        back if there is none."""
        moved = []
        for kick in range(self.KICKS):
            slot = kick % self.SLOTS
            moved.append((bucket, slot, self.cells[bucket, slot]))
            mark, self.cells[bucket, slot] = self.cells[bucket, slot], mark
            bucket = int(self.other(bucket, mark))
            free = np.flatnonzero(self.cells[bucket] == 0)
            if len(free):
                self.cells[bucket, free[0]] = mark
                return
        for bucket, slot, before in reversed(moved):
            self.cells[bucket, slot] = before
        self.whole.add(key)

    def delete(self, keys: np.ndarray) -> None:
        """Only keys that were inserted may be deleted."""
        for key, mark, first, second in zip(keys.tolist(), *self.places(keys)):
            if key in self.whole:
                self.whole.remove(key)
                continue
            for bucket in (first, second):
                held = np.flatnonzero(self.cells[bucket] == mark)
                if len(held):
                    self.cells[bucket, held[0]] = 0
                    break

    def contains(self, keys: np.ndarray) -> np.ndarray:
        prints, first, second = self.places(keys)
        found = ((self.cells[first] == prints[:, None]) | (self.cells[second] == prints[:, None])).any(axis=1)
        return found | np.isin(keys, np.array(sorted(self.whole), dtype=U)) if self.whole else found


def references(docs: DataFrame, min_characters: int = MIN_CHARACTERS) -> DataFrame:
    """Per document the distinct hashes of its lines that may be dropped."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_chunks(batches):
            rows, hashes, size = lines(data, offsets)
            rows, hashes = distinct_per_row(rows[size >= min_characters], hashes[size >= min_characters])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), list_column(rows, hashes, len(part))], ["doc_id", "keys"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(find, "doc_id long, keys array<long>")


def with_documents(refs: DataFrame, docs: DataFrame) -> DataFrame:
    return refs.unionByName(references(docs))


def without_documents(refs: DataFrame, gone: DataFrame) -> DataFrame:
    """References without those of the documents in ``gone(doc_id)``."""
    return refs.join(gone.select("doc_id"), "doc_id", "left_anti")


def repeated_lines(refs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Exact reference counts of the repeated lines, and who keeps each."""
    counts = refs.select("doc_id", F.explode("keys").alias("key")).groupBy("key").agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper"))
    return counts.where(F.col("documents") >= min_documents)


def filter_shards(repeated: DataFrame, shards: int) -> DataFrame:
    """One cuckoo filter for each shard of the repeated lines."""

    def build(keys: pd.DataFrame) -> pd.DataFrame:
        cuckoo = CuckooFilter(len(keys))
        cuckoo.insert(np.sort(keys["key"].to_numpy()).view(U))
        whole = np.array(sorted(cuckoo.whole), dtype=U)
        return pd.DataFrame({"shard": [keys["shard"].iloc[0]], "cells": [cuckoo.cells.tobytes()], "whole": [whole.tobytes()]})

    return repeated.select("key", F.pmod("key", F.lit(shards)).alias("shard")).groupBy("shard").applyInPandas(build, "shard long, cells binary, whole binary")


def loaded(cells: bytes, whole: bytes) -> CuckooFilter:
    cuckoo = CuckooFilter(0)
    cuckoo.cells = np.frombuffer(cells, dtype=np.uint16).reshape(-1, CuckooFilter.SLOTS).copy()
    cuckoo.buckets, cuckoo.whole = len(cuckoo.cells), set(np.frombuffer(whole, dtype=U).tolist())
    return cuckoo


def maybe_repeated(refs: DataFrame, repeated: DataFrame, max_bytes: int = MAX_FILTER_BYTES) -> DataFrame:
    """References to lines that the filters know."""
    shards = max(1, -(-repeated.count() // SHARD_KEYS))
    filters = staged(filter_shards(repeated, shards), "line-filters")
    largest = filters.agg(F.max(F.length("cells") + F.length("whole"))).first()[0] or 1
    at_once = max(1, max_bytes // largest)
    found = None
    for first in range(0, shards, at_once):
        stored = {row.shard: (bytes(row.cells), bytes(row.whole)) for row in filters.where(F.col("shard").between(first, first + at_once - 1)).collect()}
        known = known_lines(refs, stored, shards)
        if shards > at_once:
            known = staged(known, "known-lines")  # these filters can go before the next ones are sent
        found = known if found is None else found.union(known)
    return found


def known_lines(refs: DataFrame, stored: dict[int, tuple[bytes, bytes]], shards: int) -> DataFrame:
    """References to lines that the filters of some of the shards know."""
    shared = refs.sparkSession.sparkContext.broadcast(stored)

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cuckoos = {shard: loaded(*stored) for shard, stored in shared.value.items()}
        for batch in batches:
            lists = batch.column("keys")
            keys = lists.flatten().to_numpy(zero_copy_only=False)
            rows = np.repeat(np.arange(len(batch)), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            known = np.zeros(len(keys), dtype=bool)
            for shard, cuckoo in cuckoos.items():
                own = np.flatnonzero(keys % shards == shard)
                known[own] = cuckoo.contains(keys[own].view(U))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), list_column(rows[known], keys[known], len(batch))], ["doc_id", "keys"])

    return refs.mapInArrow(sift, refs.schema)


def dropped_keys(refs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Per document the hashes of the lines that it loses."""
    repeated = staged(repeated_lines(refs, min_documents), "repeated-lines")
    held = maybe_repeated(refs, repeated).select("doc_id", F.explode("keys").alias("key"))
    lost = held.join(repeated, "key").where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    return lost.groupBy("doc_id").agg(F.collect_set("key").alias("dropped"))


def deduplicated(docs: DataFrame, refs: DataFrame | None = None, min_characters: int = MIN_CHARACTERS, min_documents: int = MIN_DOCUMENTS, counts: tuple[str, str] = ("n_lines", "n_dropped")) -> DataFrame:
    """``docs`` with new texts, and two more columns named by ``counts``: the
    number of lines before, and of those dropped.

    A text that loses no line is returned as it was, null included.  ``refs``
    are the references of all documents to compare with, by default ``docs``.
    """
    refs = staged(references(docs, min_characters), "line-references") if refs is None else refs
    lost = dropped_keys(refs, min_documents).select(F.col("doc_id").alias("id"), "dropped")
    # the table's own columns travel as one, whatever their names
    whole = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.struct(F.col("*")).alias("doc"))
    joined = whole.join(lost, F.col("doc_id").eqNullSafe(F.col("id")), "left").select("doc", "dropped")
    names = docs.columns

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_chunks(apart(batches)):
            rows, hashes, size = lines(data, offsets)
            count = np.bincount(rows, minlength=len(part))
            ends = np.cumsum(count)
            texts, gone, lost_lines = part.column("text").to_pylist(), np.zeros(len(part), dtype=np.int64), part.column(len(names))
            for row in np.flatnonzero(lost_lines.is_valid().to_numpy(zero_copy_only=False)).tolist():
                own = slice(ends[row] - count[row], ends[row])
                drop = np.isin(hashes[own].view(np.int64), np.array(lost_lines[row].as_py())) & (size[own] >= min_characters)
                gone[row] = drop.sum()
                texts[row] = "\n".join(line for line, lose in zip(texts[row].split("\n"), drop.tolist()) if not lose)
            columns = [pa.array(texts, part.column(i).type) if name == "text" else part.column(i) for i, name in enumerate(names)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(count.astype(np.int64)), pa.array(gone)], [*names, *counts])

    def apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.column("doc").flatten(), batch.column("dropped")], [*names, ""])

    return joined.mapInArrow(rewrite, T.StructType([*docs.schema.fields, *(T.StructField(name, T.LongType()) for name in counts)]))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document after line deduplication."""
    found = deduplicated(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
