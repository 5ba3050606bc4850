"""Groups of near-duplicate texts by the Jaccard similarity of their shingles.

Two texts link when their sets of word shingles are similar enough.  That is
a count: a partner must occur in at least ``T`` of the inverted lists of a
text's shingles.  As in DivideSkip, each text's lists are divided by length.
Its short lists, just so many that every partner is in one of them, are merged
by a sort-merge join; its long lists are never read, but probed by binary
search for the candidates that the short ones gave.

Lists are ranked by a table of ``SKETCH_SLOTS`` counts over all shingles.  The
ranking decides how much work there is, never the result.

Texts with equal sets are one node.  Large groups of near copies would give a
pair for every two members, so links are found in three steps:

1. in each short list, every member is compared with the most central one, whose
   shingles are in the longest lists.  Copies that each changed something else
   resemble the text that they come from, but not each other;
2. in lists that still hold several groups, with the most central one of the
   largest group;
3. all remaining pairs of different groups are compared.

Pairs inside a group need no comparison, since they can't change the groups.
Most other pairs share a passage and little else.  Their sets' counts in
``BINS`` bins already differ too much, so the sets themselves are read only for
the few pairs that remain.

A text without words has no shingles and no partner.  Very long texts are
taken whole.  Rows without ``doc_id`` can't name a group and have none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boardpulse.llm.hashing import SPACED_WORDS, U, distinct_per_row, list_column, mixed, shingles, text_chunks, words
from boardpulse.llm.tables import components, key_mask, read_table, staged

SHINGLE_WORDS = 5
MIN_PERCENT = 80

SKETCH_SLOTS = 1 << 18

BINS = 256

CENTRAL = 1 << 16


def shingle_sets(part_rows: int, data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row and hash of every distinct shingle, and each row's number of them
    and the hash of its set."""
    rows, hashes = words(data, offsets, SPACED_WORDS)
    rows, values = distinct_per_row(*shingles(rows, hashes, part_rows, size))
    count = np.bincount(rows, minlength=part_rows)
    sums = np.concatenate([np.zeros(1, dtype=U), np.cumsum(mixed(values), dtype=U)])
    ends = np.cumsum(count)
    return rows, values, count, mixed(sums[ends] - sums[ends - count] + count.astype(U))


def slots(values: np.ndarray) -> np.ndarray:
    return (values >> U(64 - SKETCH_SLOTS.bit_length() + 1)).astype(np.int64)


def bin_counts(rows: np.ndarray, values: np.ndarray, n_rows: int) -> np.ndarray:
    """How many of each row's shingles fall into each bin; 255 stands for more."""
    counts = np.bincount(rows * BINS + (values & U(BINS - 1)).astype(np.int64), minlength=n_rows * BINS)
    return np.minimum(counts, 255).astype(np.uint8).reshape(n_rows, BINS)


def leave_room(bins_a: np.ndarray, bins_b: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether two sets with these counts, and ``sizes`` together, may link.
    Sets differ in at least as many shingles as their counts do."""
    apart = np.abs(bins_a.astype(np.int16) - bins_b).sum(axis=1, dtype=np.int64)
    return 100 * (sizes - apart) >= percent * (sizes + apart)


def centrality(rows: np.ndarray, lengths: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The mean logarithm of the lengths of each set's lists, as a number below CENTRAL."""
    total = np.bincount(rows, weights=np.log2(np.maximum(lengths, 1)), minlength=len(count))
    return np.minimum(total / np.maximum(count, 1) * (CENTRAL >> 6), CENTRAL - 1).astype(np.int64)


def list_lengths(docs: DataFrame, size: int) -> np.ndarray:
    """About how many texts hold the shingles of each slot."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SKETCH_SLOTS, dtype=np.int64)
        for part, data, offsets in text_chunks(batches):
            total += np.bincount(slots(shingle_sets(len(part), data, offsets, size)[1]), minlength=SKETCH_SLOTS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["slot", "texts"])

    found = docs.select("text").mapInArrow(count, "slot long, texts long").groupBy("slot").agg(F.sum("texts").alias("texts")).toPandas()
    total = np.zeros(SKETCH_SLOTS, dtype=np.int64)
    total[found["slot"].to_numpy(dtype=np.int64)] = found["texts"].to_numpy(dtype=np.int64)
    return total


def short_lists(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per text: number of shingles, the set's hash (null without words) and
    centrality, the shingles whose lists are to be merged, shortest list first,
    and the set's bin counts.  Of equal sets in a partition only the first has
    the last two."""
    lengths = docs.sparkSession.sparkContext.broadcast(list_lengths(docs, size))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for part, data, offsets in text_chunks(batches):
            rows, values, count, nodes = shingle_sets(len(part), data, offsets, size)
            long = lengths.value[slots(values)]
            order = np.lexsort((values, long, rows))
            # a partner shares at least percent of the set, so it is in one of the other lists and one more
            merged = count - -(-count * percent // 100) + 1
            place = np.arange(len(values)) - np.repeat(np.cumsum(count) - count, count)
            named = part.column("doc_id").is_valid().to_numpy(zero_copy_only=False) & (count > 0)
            fresh = np.array([known and node not in seen and not seen.add(node) for known, node in zip(named.tolist(), nodes.tolist())], dtype=bool)
            keep = (place < merged[rows]) & fresh[rows]
            bins = pa.array([row.tobytes() if first else None for row, first in zip(bin_counts(rows, values, len(part)), fresh)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(count.astype(np.int64)), pa.array(nodes.view(np.int64), mask=count == 0), pa.array(centrality(rows, long, count)), list_column(rows[keep], values[order][keep], len(part)), bins],
                ["doc_id", "n_shingles", "node", "central", "merged", "bins"],
            )

    return docs.mapInArrow(choose, "doc_id long, n_shingles long, node long, central long, merged array<long>, bins binary")


def nodes_of(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()


def plausible(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The ``pairs(a, b)`` that may link by their bin counts."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(name).to_pylist()), dtype=np.uint8).reshape(-1, BINS) for name in ("bins_a", "bins_b"))
            yield batch.select(["a", "b"]).filter(pa.array(leave_room(a, b, batch.column("sizes").to_numpy(), percent)))

    asked = texts.where("bins is not null").select("node", "n_shingles", "bins").join(nodes_of(pairs), "node", "left_semi").dropDuplicates(["node"])
    both = pairs.join(asked.toDF("a", "size_a", "bins_a"), "a").join(asked.toDF("b", "size_b", "bins_b"), "b")
    return both.selectExpr("a", "b", "size_a + size_b as sizes", "bins_a", "bins_b").mapInArrow(compare, "a long, b long")


def full_sets(docs: DataFrame, texts: DataFrame, pairs: DataFrame, size: int) -> DataFrame:
    """The whole shingle sets, sorted, of the texts in ``pairs``.  Only one
    text is read for each, and no other is hashed again."""
    readers = staged(texts.select("node", "doc_id").join(nodes_of(pairs), "node").groupBy("node").agg(F.min("doc_id").alias("doc_id")), "set-readers")
    mask = docs.sparkSession.sparkContext.broadcast(key_mask(readers, "doc_id"))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_chunks(asked_rows(batches, mask.value)):
            rows, values, count, found = shingle_sets(len(part), data, offsets, size)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found.view(np.int64)), list_column(rows, values, len(part))], ["doc_id", "node", "shingles"])

    sets = docs.mapInArrow(collect, "doc_id long, node long, shingles array<long>").join(readers, ["node", "doc_id"], "left_semi")
    return staged(sets.dropDuplicates(["node"]).select("node", "shingles"), "shingle-sets")


def asked_rows(batches: Iterator[pa.RecordBatch], mask: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc = batch.column("doc_id").fill_null(0).to_numpy(zero_copy_only=False)
        yield batch.filter(pa.array(mask[doc % len(mask)]))


def similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs(a, b)`` that link, by probing one set for the other's shingles."""

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for a, b in zip(batch.column("set_a"), batch.column("set_b")):
                x, y = (s.values.to_numpy(zero_copy_only=False).view(U) for s in (a, b))
                at = np.minimum(np.searchsorted(y, x), len(y) - 1)
                shared = int((y[at] == x).sum())
                linked.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    both = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a")), "a").join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b")), "b")
    return both.select("a", "b", "set_a", "set_b").mapInArrow(probe, "a long, b long")


def may_link(percent: int) -> Column:
    """Whether two places in a short list leave enough shingles after them.

    Both sets hold their shingles in the same order, so what two texts share
    from this list on is at most what the shorter rest holds.  Before it they
    share nothing, or an earlier list has the pair as well.
    """
    left = F.least(F.col("x.size") - F.col("x.place"), F.col("y.size") - F.col("y.place"))
    return left * (100 + percent) >= percent * (F.col("x.size") + F.col("y.size"))


def grouped(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: its number of distinct shingles and
    ``component_id``, the smallest ``doc_id`` that links lead to."""
    docs = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    texts = staged(short_lists(docs, size, percent), "short-lists")
    members, of_two = merged_lists(texts, percent)
    links, groups = None, None
    for step in ("central", "largest", "rest"):
        current = members.withColumn("group", F.col("node")).withColumn("members", F.lit(1)) if groups is None else in_groups(members, groups)
        pairs = remaining_pairs(current, percent) if step == "rest" else pairs_with_one(current, percent, step)
        met = staged(pairs if links is not None else pairs.union(of_two).distinct(), "met-pairs")
        pairs = staged(plausible(met, texts, percent), "pairs")
        found = staged(similar(pairs, full_sets(docs, texts, pairs, size), percent), "links")
        links = found if links is None else links.union(found)
        groups = components(links)

    lowest = texts.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id")).join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = lowest.select("node", "component").join(lowest.groupBy("component").agg(F.min("doc_id").alias("component_id")), "component").select("node", "component_id")
    return texts.join(named, "node", "left").select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def merged_lists(texts: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """The members of short lists with three texts or more, and the pairs of
    those with two.  Most lists hold one text and go first; those of two, most
    of the others, are settled while their members are together."""
    each = texts.select(F.col("n_shingles").cast("int").alias("size"), "node", "central", F.posexplode("merged").alias("place", "shingle"))
    # two small numbers travel as one
    each = each.select("size", "node", (F.col("place") * F.lit(CENTRAL).cast("long") + F.col("central")).alias("place"), "shingle")
    together = Window.partitionBy("shingle")
    ordered = together.orderBy("node")
    member = F.struct("node", "size", "place", "central")
    # one shuffle and one sort serve both passes: the first drops lists of one text and further copies of a set
    near = each.select("*", F.lag("node").over(ordered).alias("before"), F.lead("node").over(ordered).alias("after"))
    near = near.withColumns({"central": F.col("place") % CENTRAL, "place": F.floor(F.col("place") / CENTRAL).cast("int")})
    lists = (
        near.where("(before is not null and after is null) or after <> node")
        .select("shingle", member.alias("x"), F.lead(member).over(ordered).alias("y"), F.count("*").over(together).alias("texts"))
        .where((F.col("texts") > 2) | ((F.col("texts") == 2) & may_link(percent)))
    )
    lists = staged(lists.select("texts", "shingle", "x.*", F.col("y.node").alias("next")), "merged-lists")
    return lists.where("texts > 2").drop("texts", "next"), lists.where("texts = 2").select(F.col("node").alias("a"), F.col("next").alias("b")).distinct()


def in_groups(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The lists that still hold several groups."""
    sizes = groups.groupBy("component").agg(F.count("*").alias("members"))
    known = groups.join(sizes, "component").select("node", F.col("component").alias("group"), "members")
    current = members.join(known, "node", "left").withColumn("group", F.coalesce("group", "node")).fillna(1, ["members"])
    several = current.groupBy("shingle").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high").select("shingle")
    return staged(current.join(several, "shingle"), "open-lists")


def pairs_with_one(current: DataFrame, percent: int, step: str) -> DataFrame:
    """Each member of a list with the most central one, or with the most
    central one of the largest group."""
    rank = F.struct(*(["members"] if step == "largest" else []), "central", F.xxhash64("node"))
    one = current.groupBy("shingle").agg(F.max_by(F.struct("node", "group", "size", "place"), rank).alias("y"))
    both = current.select("shingle", F.struct("node", "group", "size", "place").alias("x")).join(one, "shingle")
    return unordered(both.where((F.col("x.group") != F.col("y.group")) & may_link(percent)))


def remaining_pairs(current: DataFrame, percent: int) -> DataFrame:
    """All pairs of a list whose groups differ, and none inside a group.  A
    text meets a group's members only if the best of them might link, and two
    texts whose list before this one is the same have met there already."""
    current = current.withColumn("before", F.lag("shingle").over(Window.partitionBy("node").orderBy("place")))
    member = F.struct("node", "size", "place", "before")
    held = current.groupBy("shingle", "group").agg(F.max(F.col("size") - F.col("place")).alias("left"), F.min("size").alias("size"))
    left = F.least(F.col("x.size") - F.col("x.place"), F.col("held.left"))
    open_to = (F.col("own") < F.col("held.group")) & (left * (100 + percent) >= percent * (F.col("x.size") + F.col("held.size")))
    asked = current.select("shingle", F.col("group").alias("own"), member.alias("x")).alias("asked").join(held.alias("held"), (F.col("asked.shingle") == F.col("held.shingle")) & open_to)
    both = asked.select("asked.shingle", "held.group", "x").join(current.select("shingle", "group", member.alias("y")), ["shingle", "group"])
    return unordered(both.where(may_link(percent) & F.coalesce(F.col("x.before") != F.col("y.before"), F.lit(True))))


def unordered(both: DataFrame) -> DataFrame:
    return both.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 4-word shingles, 85% alike."""
    return grouped(read_table(spark, data_dir, "documents"), size=4, percent=85)
