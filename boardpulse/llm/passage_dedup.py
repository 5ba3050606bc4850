"""Passages that repeat across documents, within other text or as a whole.

Texts are cut into paragraphs, which end with a line of ``MIN_WORDS`` words or
more.  Paragraphs are banded by MinHashes of their parts: of every ``STARTS``
neighbouring runs of ``RUN_WORDS`` words, the one with the smallest hash is a band.
Two paragraphs that share ``MIN_WORDS`` words in a row, 22 here, therefore share a
band, whatever stands around them.  A passage of 45 words or more that is 80% like
another always has so many unchanged words in a row.

Each paragraph is then compared with the first one in each of its bands, words with
words.  That one may share only the band's ``RUN_WORDS`` words, while others in the band
share a passage with each other.  So where it lacks some of the ``MIN_WORDS`` words
around a band, all paragraphs with the same ``MIN_WORDS`` words meet once more, and are
compared with the first of them.  Whatever paragraphs share ``MIN_WORDS`` words in a row,
each of them is thus compared with one that has these words too, and no band or phrase
needs all its pairs.  A passage goes as far as its word shingles occur in the
other paragraph and may have gaps, such as changed words, as long as it stays
``percent`` alike.  The document with the smaller ``doc_id`` keeps its text and the
other is to lose it.

A passage has ``MIN_WORDS`` words or more, except that a shorter document is one
passage.  One that crosses the end of a paragraph is found in its parts.  Of
several copies in one document only the first may be found.  Null and empty texts have
none.  Rows without ``doc_id`` are left out, and rows with the same ``doc_id`` are one
document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardpulse.llm.hashing import SPACED_WORDS, U, distinct_per_row, folded, list_column, mixed, shingles, text_chunks, words
from boardpulse.llm.tables import MASK_SLOTS, key_mask, read_table, staged

RUN_WORDS = 16
STARTS = 7
MIN_WORDS = RUN_WORDS + STARTS - 1
SHINGLE_WORDS = 5
MIN_PERCENT = 80

# Where a paragraph begins: its document and the number of words before it.
PLACE = "struct<doc_id:bigint,at:bigint>"

# Paragraphs compared with one copy of a keeper's.
PER_COPY = 200


def paragraphs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The text row of every paragraph, their offsets, the number of words of the
    text before each, and whether it is the whole text."""
    inside = SPACED_WORDS[data] != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    at = offsets[offsets < len(data)]
    begins[at] = inside[at]
    upto = np.concatenate([[0], np.cumsum(begins)])
    breaks = np.unique(np.concatenate([offsets, np.flatnonzero(data == 10) + 1]))
    closes = (np.diff(upto[breaks]) >= MIN_WORDS) | np.isin(breaks[1:], offsets)
    ends = np.concatenate([breaks[:1], breaks[1:][closes]])
    rows = np.searchsorted(offsets, ends[:-1], "right") - 1
    return rows, ends, upto[ends[:-1]] - upto[offsets[rows]], np.bincount(rows, minlength=len(offsets))[rows] == 1


def places(part: pa.RecordBatch, rows: np.ndarray, at: np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays([part.column("doc_id").take(pa.array(rows)), pa.array(at)], ["doc_id", "at"])


def bands(data: np.ndarray, offsets: np.ndarray, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every band, each once a row; ``whole`` marks the rows
    that are whole documents."""
    rows, hashes = words(data, offsets, SPACED_WORDS)
    count = np.bincount(rows, minlength=len(offsets) - 1)
    begins = np.cumsum(count) - count
    found = []
    if len(rows) >= RUN_WORDS:
        runs = folded(hashes, np.arange(len(rows) - RUN_WORDS + 1), RUN_WORDS)
        last = STARTS - 1 + RUN_WORDS - 1
        if len(rows) > last:
            first = np.flatnonzero(rows[: len(rows) - last] == rows[last:])
            at = np.unique(first + np.lib.stride_tricks.sliding_window_view(runs, STARTS)[first].argmin(axis=1))
            found.append((rows[at], runs[at]))
        # short texts have few starts to choose from, so they take all
        inside = np.flatnonzero(rows[: len(runs)] == rows[RUN_WORDS - 1 :])
        inside = inside[whole[rows[inside]] & (count[rows[inside]] < RUN_WORDS + 2 * STARTS)]
        found.append((rows[inside], runs[inside]))
    for length in range(1, RUN_WORDS + 1):
        short = np.flatnonzero(whole & (count == length))
        found.append((short, folded(hashes, begins[short], length)))
        if alike(length - SHINGLE_WORDS, 1):
            found += [(short, folded(hashes, begins[short] + skipped, length - 1)) for skipped in (0, 1)]
    return distinct_per_row(*(np.concatenate(x) for x in zip(*found)))


def alike(shared: int, missing: int, percent: int = MIN_PERCENT) -> bool:
    """Whether two passages are, that have so many shingles in common and each
    so many of its own."""
    return 100 * shared >= percent * (shared + 2 * missing)


def banded(docs: DataFrame) -> DataFrame:
    """``(place, bands)`` of every paragraph."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_chunks(batches):
            rows, ends, at, whole = paragraphs(data, offsets)
            yield pa.RecordBatch.from_arrays([places(part, rows, at), list_column(*bands(data, ends, whole), len(rows))], ["place", "bands"])

    return staged(docs.mapInArrow(find, f"place {PLACE}, bands array<long>"), "bands")


def partners(docs: DataFrame) -> DataFrame:
    """``(place, keeper, crowded)``: each paragraph with the first one in each of its
    bands, and whether such a band has more than these two."""
    each = banded(docs).select("place", F.explode("bands").alias("band"))
    first = F.min("place").alias("keeper"), F.max("place.doc_id").alias("last"), (F.count("*") > 2).alias("crowded")
    shared = each.groupBy("band").agg(*first).where("keeper.doc_id <> last").drop("last")
    # others in the keeper's own document may still share a passage with a third
    met = each.join(staged(shared, "shared-bands"), "band").where("place.doc_id <> keeper.doc_id or (crowded and place <> keeper)")
    return staged(met.groupBy("place", "keeper").agg(F.max("crowded").alias("crowded")), "partners")


def further_partners(unmet: DataFrame, pairs: DataFrame) -> DataFrame:
    """Pairs as of :func:`partners` that are not among ``pairs``: each paragraph of
    ``unmet(place, words)`` with the first one that has the same words."""
    first = unmet.groupBy("words").agg(F.min("place").alias("keeper"), F.max("place.doc_id").alias("last")).where("keeper.doc_id <> last").drop("last")
    met = unmet.join(first, "words").where("place.doc_id <> keeper.doc_id").select("place", "keeper").distinct()
    return staged(met.join(pairs, ["place", "keeper"], "left_anti").withColumn("crowded", F.lit(False)), "further-partners")


def slot(place: str) -> Column:
    return F.pmod(F.col(f"{place}.doc_id"), F.lit(MASK_SLOTS)) * 31 + F.col(f"{place}.at")


def asked_texts(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """``(place, text)`` of the paragraphs in ``pairs``, and of few others."""
    asked = pairs.select(slot("place").alias("slot")).union(pairs.select(slot("keeper")))
    mask = docs.sparkSession.sparkContext.broadcast(key_mask(asked, "slot"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_chunks(batches):
            rows, ends, at, _ = paragraphs(data, offsets)
            if len(rows):
                doc = part.column("doc_id").to_numpy()[rows]
                texts = pa.LargeStringArray.from_buffers(len(rows), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data)))
                found = pa.RecordBatch.from_arrays([places(part, rows, at), texts.cast(pa.string())], ["place", "text"])
                yield found.filter(pa.array(mask.value[(doc % MASK_SLOTS * 31 + at) % MASK_SLOTS]))

    return docs.mapInArrow(cut, f"place {PLACE}, text string")


def stretches(rows: np.ndarray, hit: np.ndarray, n_words: np.ndarray, percent: int) -> Iterator[tuple[int, int, int]]:
    """Row, first word and end of every passage, from its shingles' hits."""
    edge = np.ones(len(rows) + 1, dtype=bool)
    edge[1:-1] = (rows[1:] != rows[:-1]) | (hit[1:] != hit[:-1])
    edge = np.flatnonzero(edge)
    runs = hit[edge[:-1]]
    begins = np.searchsorted(rows, np.arange(len(n_words))).tolist()
    joined: list[tuple[int, int, int, int]] = []  # row, first shingle, end, hits
    for row, a, b in zip(rows[edge[:-1][runs]].tolist(), edge[:-1][runs].tolist(), edge[1:][runs].tolist()):
        hits = b - a
        while joined and joined[-1][0] == row and alike(hits + joined[-1][3], b - joined[-1][1] - hits - joined[-1][3], percent):
            _, a, _, more = joined.pop()
            hits += more
        joined.append((row, a, b, hits))
    for row, a, b, _ in joined:
        size = int(n_words[row])
        first, past = a - begins[row], min(size, b - begins[row] + SHINGLE_WORDS - 1)
        if past - first >= min(MIN_WORDS, size - 1):
            yield row, first, past


def unmet_words(rows: np.ndarray, values: np.ndarray, hit: np.ndarray, n_words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of all words in a row that are enough for a passage and of which
    the other text has ``RUN_WORDS`` in a row, but not all; from the shingles' hits."""
    run = RUN_WORDS - SHINGLE_WORDS + 1
    hits = np.concatenate([[0], np.cumsum(hit)])
    runs = np.concatenate([[0], np.cumsum(hits[run:] - hits[:-run] == run)])
    found = []
    for size in range(run + 1, MIN_WORDS - SHINGLE_WORDS + 2):
        first = np.arange(max(len(rows) - size + 1, 0))
        first = first[(runs[first + size - run + 1] > runs[first]) & (hits[first + size] - hits[first] < size) & (rows[first] == rows[first + size - 1])]
        if size <= MIN_WORDS - SHINGLE_WORDS:  # enough for short texts only
            first = first[n_words[rows[first]] < RUN_WORDS + 2 * STARTS]
        found.append((rows[first], folded(values, first, size)))
    return distinct_per_row(*(np.concatenate(x) for x in zip(*found)))


def compared(pairs: DataFrame, percent: int) -> DataFrame:
    """The passages that the texts of ``pairs(place, text, keeper, kept, crowded)``
    share, in both.  Rows with ``words`` are no passages but the :func:`unmet_words`
    of crowded pairs, with the place of their paragraph as ``doc_id`` and ``first``."""
    names = ["doc_id", "first", "past", "keeper", "words"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets, kept_data, kept_offsets in paired_chunks(batches):
            sides = []
            for side in ((data, offsets), (kept_data, kept_offsets)):
                at, hashes = words(*side, SPACED_WORDS)
                rows, values = shingles(at, hashes, len(part), SHINGLE_WORDS)
                # a shingle counts as shared only within its own pair
                sides.append((rows, values, mixed(values + mixed(rows.astype(U) + U(1))), np.bincount(at, minlength=len(part))))
            keepers = part.column("keeper").field("doc_id")
            apart = part.column("place").field("doc_id").to_numpy() != keepers.to_numpy()
            crowded = part.column("crowded").to_numpy(zero_copy_only=False)
            for (rows, values, own, count), (_, _, others, _), name in zip(sides, sides[::-1], ("place", "keeper")):
                hit = np.isin(own, others)
                found = np.array([*stretches(rows, hit & apart[rows], count, percent)], dtype=np.int64).reshape(-1, 3)
                at = part.column(name).field("at").to_numpy()
                doc, keeper = (ids.take(pa.array(found[:, 0])) for ids in (part.column(name).field("doc_id"), keepers))
                first, past = (pa.array(at[found[:, 0]] + found[:, side]) for side in (1, 2))
                yield pa.RecordBatch.from_arrays([doc, first, past, keeper, pa.nulls(len(found), pa.int64())], names)
                if name == "place" and crowded.any():
                    asked = crowded[rows]
                    rows, unmet = unmet_words(rows[asked], values[asked], hit[asked], count)
                    doc, none = part.column(name).field("doc_id").take(pa.array(rows)), pa.nulls(len(rows), pa.int64())
                    yield pa.RecordBatch.from_arrays([doc, pa.array(at[rows]), none, none, pa.array(unmet.view(np.int64))], names)

    return pairs.mapInArrow(compare, ", ".join(f"{name} long" for name in names))


def paired_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Slices in which both texts are of bounded size, and the bytes and offsets of both."""
    for outer, _, _ in text_chunks(batches, "kept"):
        for part, data, offsets in text_chunks(iter([outer])):
            for _, kept_data, kept_offsets in text_chunks(iter([part]), "kept"):
                yield part, data, offsets, kept_data, kept_offsets


def with_texts(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """``pairs`` with the ``text`` of each place and the one ``kept`` by its keeper."""
    # a keeper of many gets several copies of its text, so that no task has them all
    copies = pairs.groupBy("keeper").agg(F.ceil(F.count("*") / PER_COPY).cast("int").alias("copies"))
    texts = staged(asked_texts(docs, pairs), "paragraphs")
    kept = texts.select(F.col("place").alias("keeper"), F.col("text").alias("kept")).join(copies, "keeper")
    kept = kept.select("keeper", "kept", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"))
    asked = pairs.join(copies, "keeper").select("place", "keeper", "crowded", F.pmod(F.xxhash64("place"), "copies").cast("int").alias("copy"))
    both = asked.join(kept, ["keeper", "copy"]).join(texts, "place")
    return both.select("place", "text", "keeper", "kept", "crowded")


def repeated_passages(docs: DataFrame, percent: int = MIN_PERCENT) -> DataFrame:
    """Every passage of ``docs(doc_id, text)`` that another document repeats:
    ``doc_id``, its ``first`` word, the word ``past`` its end, and its ``keeper``."""
    docs = docs.selectExpr("cast(doc_id as long) doc_id", "text").where("doc_id is not null")
    pairs = partners(docs)
    found = staged(compared(with_texts(docs, pairs), percent), "compared")
    unmet = found.where("words is not null").select(F.struct("doc_id", F.col("first").alias("at")).alias("place"), "words")
    more = compared(with_texts(docs, further_partners(unmet, pairs)), percent)
    return found.where("words is null").union(more).drop("words").distinct()


def joined_spans(spans: Column) -> Column:
    """The union of ``spans(first, past)``, in order."""

    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(last["first"].alias("first"), F.greatest(last["past"], span["past"]).alias("past"))
        touches = (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["past"] >= span["first"])
        return F.when(touches, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), F.array().cast("array<struct<first:bigint,past:bigint>>"), add)


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that repeat passages of others, or are repeated: the word
    spans of such passages, those to remove, and the documents that keep them."""
    found = repeated_passages(read_table(spark, data_dir, "documents"))
    span = F.struct("first", "past")
    spans = found.groupBy("doc_id").agg(
        F.collect_set(span).alias("repeated"),
        F.collect_set(F.when(F.col("doc_id") != F.col("keeper"), span)).alias("removed"),
        F.array_sort(F.collect_set("keeper")).alias("kept_in"),
    )
    return spans.select("doc_id", joined_spans(F.col("repeated")).alias("repeated"), joined_spans(F.col("removed")).alias("removed"), "kept_in")
