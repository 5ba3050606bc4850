"""Finding and removing benchmark passages in training texts.

The test items' words go into generalised suffix automata.  A training text's
words run through them: the state always stands for the longest suffix of
what was read that occurs in some item.  As soon as it is ``WINDOW`` words
long, those words are hit.

Items are taken in blocks of bounded size, one automaton each, and every
block scans the texts.  So an automaton fits in every executor however many
items there are, and almost always there is one block.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
lower-cased.  Null or empty texts have no words.  An item with fewer words
than a window, but not none, counts as one window.  Items that share an id are
one item in the reports; the id of an item without one is the empty string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boardpulse.llm.hashing import LETTERS_DIGITS, text_chunks, words
from boardpulse.llm.tables import map_rows, read_table, staged, unused_name

WINDOW = 10

# Characters of test items in one automaton.
BLOCK_CHARS = 1_000_000

# Windows are removed from this many words on, so an item shorter than a window goes if it is quoted in full.
# Even shorter items are everyday phrases, which texts hold without quoting any item.
MIN_SPAN_WORDS = 5

# A text goes altogether when more than this share of its words is removed.
MAX_COVERAGE = 0.5

# Column that carries the ends of hit spans from one block of items to the next.
SPANS = "benchmark_spans"

SPLITTER = bytes(LETTERS_DIGITS.tolist()).replace(b"\0", b" ")


def text_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(SPLITTER).split()


class SuffixAutomaton:
    """Generalised suffix automaton over the word sequences of test items."""

    def __init__(self, items: list[tuple[str, str | None]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        sequences = [(name, text_words(text)) for name, text in items]
        for _, sequence in sequences:
            last = 0  # every item starts anew
            for word in sequence:
                last = self.extend(last, word)
        # which items hold the window that a state's suffix of that many words stands for
        self.windows: dict[int, dict[int, set[str]]] = {}
        for name, sequence in sequences:
            size = min(window, len(sequence))
            for _, state, length in self.matches(sequence):
                if size and length >= size:
                    self.windows.setdefault(self.suffix_state(state, size), {}).setdefault(size, set()).add(name)
        self.reached = [self.all_windows(state) for state in range(len(self.next))]
        self.vocabulary = set(self.next[0])

    def extend(self, last: int, word: bytes) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self.split(last, word, known)
        state = self.add({}, self.length[last] + 1, 0)
        while last != -1 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last != -1:
            known = self.next[last][word]
            self.link[state] = known if self.length[known] == self.length[last] + 1 else self.split(last, word, known)
        return state

    def add(self, following: dict[bytes, int], length: int, link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def split(self, last: int, word: bytes, known: int) -> int:
        """A state for the shorter strings that ``known`` stood for."""
        state = self.add(dict(self.next[known]), self.length[last] + 1, self.link[known])
        self.link[known] = state
        while last != -1 and self.next[last].get(word) == known:
            self.next[last][word] = state
            last = self.link[last]
        return state

    def suffix_state(self, state: int, size: int) -> int:
        """The state that stands for the last ``size`` words read."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def all_windows(self, state: int) -> list[tuple[int, set[str]]]:
        """Windows that end where ``state`` ends: their sizes and items."""
        found: dict[int, set[str]] = {}
        while state > 0:
            for size, names in self.windows.get(state, {}).items():
                found[size] = found.get(size, set()) | names
            state = self.link[state]
        return sorted(found.items())

    def matches(self, sequence: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """After each word: its position, the state and the length matched."""
        state = length = 0
        for position, word in enumerate(sequence):
            following = self.next[state].get(word)
            while following is None and state:
                state = self.link[state]
                length = self.length[state]
                following = self.next[state].get(word)
            if following is None:
                length = 0
                continue
            state, length = following, length + 1
            yield position, state, length

    def scan(self, sequence: list[bytes], smallest: int = 1) -> tuple[list[tuple[int, int]], set[str]]:
        """Hit spans of word positions, and the items found, by windows of
        at least ``smallest`` words."""
        spans: list[tuple[int, int]] = []
        names: set[str] = set()
        for position, state, length in self.matches(sequence):
            for size, found in self.reached[state]:
                if smallest <= size <= length:
                    names |= found
                    start = position + 1 - size
                    while spans and spans[-1][1] >= start:
                        start = min(start, spans.pop()[0])
                    spans.append((start, position + 1))
        return spans, names


def item_blocks(items: DataFrame, block_chars: int = BLOCK_CHARS) -> Iterator[list[tuple[str, str]]]:
    """The items in blocks of about ``block_chars`` characters."""
    items = items.selectExpr("coalesce(cast(item_id as string), '') item_id", "text").where("text is not null")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-total // block_chars)
    for block in range(blocks):
        part = items if blocks == 1 else items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield [(row.item_id, row.text) for row in part.collect()]


def scanned(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per row of ``docs(doc_id, text)`` and block of items: ``n_words``, the
    hit ``spans`` of word positions and the ``items`` found."""
    spark = docs.sparkSession
    docs = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    fields = "doc_id long, row long, n_words long, spans array<struct<first:int,past:int>>, items array<string>"
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("row"))

    def scan_with(shared):
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            automaton = shared.value if shared else None
            vocabulary = np.sort(known_hashes(automaton.vocabulary)) if automaton else np.zeros(0, dtype=np.uint64)
            smallest = min((size for found in automaton.windows.values() for size in found), default=window) if automaton else window
            for part, data, offsets in text_chunks(batches):
                rows, hashes = words(data, offsets, LETTERS_DIGITS)
                count = np.bincount(rows, minlength=len(part))
                spans: list[list] = [[] for _ in range(len(part))]
                names: list[list] = [[] for _ in range(len(part))]
                for row in rows_with_runs(rows, hashes, vocabulary, smallest):
                    found, items_found = automaton.scan(text_words(part.column("text")[row].as_py()))
                    spans[row] = [{"first": a, "past": b} for a, b in found]
                    names[row] = sorted(items_found)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("row"), pa.array(count.astype(np.int64)), pa.array(spans, pa.list_(pa.struct([("first", pa.int32()), ("past", pa.int32())]))), pa.array(names, pa.list_(pa.string()))],
                    ["doc_id", "row", "n_words", "spans", "items"],
                )

        return scan

    parts = [docs.mapInArrow(scan_with(spark.sparkContext.broadcast(SuffixAutomaton(block, window))), fields) for block in item_blocks(items)]
    return merged(parts) if parts else docs.mapInArrow(scan_with(None), fields)


def known_hashes(vocabulary: set[bytes]) -> np.ndarray:
    text = b" ".join(vocabulary)
    return words(np.frombuffer(text, dtype=np.uint8), np.array([0, len(text)]), LETTERS_DIGITS)[1] if text else np.zeros(0, dtype=np.uint64)


def rows_with_runs(rows: np.ndarray, hashes: np.ndarray, vocabulary: np.ndarray, size: int) -> list[int]:
    """Rows with at least ``size`` neighbouring words that items use; no
    window can occur in the others."""
    if not len(vocabulary) or len(rows) < size:
        return []
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    used = np.concatenate([[0], np.cumsum(vocabulary[at] == hashes)])
    first = np.flatnonzero((used[size:] - used[:-size] == size) & (rows[: len(rows) - size + 1] == rows[size - 1 :]))
    return np.unique(rows[first]).tolist()


def merged(parts: list[DataFrame]) -> DataFrame:
    """One row a text again, when there were several blocks of items.

    A table may hold a row several times; each of its copies comes back.
    """
    if len(parts) == 1:
        return parts[0]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    texts = found.groupBy("doc_id", "row").agg(
        F.max("n_words").alias("n_words"),
        F.array_distinct(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.expr(f"explode(array_repeat(0, cast(count(*) / {len(parts)} as int)))").alias("copy"),
    )
    return texts.drop("copy")


# Words in the union of spans: sort them and count what each adds past the furthest end so far.
COVERED_WORDS = """
aggregate(array_sort(spans), named_struct('n', 0L, 'past', 0),
  (seen, span) -> named_struct('n', seen.n + greatest(0, span.past - greatest(span.first, seen.past)), 'past', greatest(seen.past, span.past)),
  seen -> seen.n)
"""


def hits(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per text: words, words hit, items found and whether any word is hit."""
    found = scanned(docs, items, window).withColumn("n_hit", F.expr(COVERED_WORDS))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "items"
    )


def without_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, min_span: int = MIN_SPAN_WORDS, max_coverage: float = MAX_COVERAGE, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` without the benchmark passages in its texts.

    Spans of at least ``min_span`` words are cut out with what stands between
    their words; items with fewer words are left in the texts.  A text of which more than ``max_coverage`` lies in such spans
    goes altogether.  Every block of items is looked for in the whole text; only
    after the last one are all spans judged and cut.  Other columns and
    untouched texts stay as they are.
    """
    columns, schema, spans_name = docs.columns, docs.schema, unused_name(docs, SPANS)
    at = columns.index("text")
    with_spans = T.StructType([*schema.fields, T.StructField(spans_name, T.ArrayType(T.IntegerType()))])

    def scan_with(shared, last: bool):
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch.column("text").to_pylist()
                earlier = batch.column(spans_name).to_pylist() if spans_name in batch.schema.names else [[]] * len(texts)
                spans = [united([*zip(known[::2], known[1::2]), *shared.value.scan(text_words(text), min(min_span, window))[0]]) for text, known in zip(texts, earlier)]
                values = [batch.column(name) for name in columns]
                if not last:
                    flat = pa.array([[end for span in found for end in span] for found in spans], pa.list_(pa.int32()))
                    yield pa.RecordBatch.from_arrays([*values, flat], [*columns, spans_name])
                    continue
                after = [text and cut(text, found, min_span, max_coverage) for text, found in zip(texts, spans)]
                keep = pa.array([text is None or new is not None for text, new in zip(texts, after)], pa.bool_())
                values[at] = pa.array(after, values[at].type)
                yield pa.RecordBatch.from_arrays(values, columns).filter(keep)

        return scan

    blocks = item_blocks(items, block_chars)
    block = next(blocks, None)
    while block is not None:
        following = next(blocks, None)
        shared = docs.sparkSession.sparkContext.broadcast(SuffixAutomaton(block, window))
        docs = map_rows(docs, scan_with(shared, following is None), schema if following is None else with_spans)
        if following is not None:
            docs = staged(docs, "benchmark-spans")  # one automaton in memory at a time
        block = following
    return docs


def united(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans in order, with those that overlap or touch as one."""
    out: list[tuple[int, int]] = []
    for first, past in sorted(spans):
        if out and out[-1][1] >= first:
            first, past = out[-1][0], max(out.pop()[1], past)
        out.append((first, past))
    return out


def cut(text: str, spans: list[tuple[int, int]], min_span: int, max_coverage: float) -> str | None:
    """The text without its hit spans; None if too much of it is hit."""
    spans = [(a, b) for a, b in spans if b - a >= min_span]
    if not spans:
        return text
    raw = text.encode()
    plain = raw.translate(SPLITTER)
    sequence = plain.split()
    if sum(b - a for a, b in spans) > max_coverage * len(sequence):
        return None
    starts, at = [], 0
    for word in sequence:
        at = plain.index(word, at)
        starts.append((at, at + len(word)))
        at += len(word)
    kept, done = [], 0
    for a, b in spans:
        kept.append(raw[done : starts[a][0]])
        done = starts[b - 1][1]
    return b"".join([*kept, raw[done:]]).decode()


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and how much."""
    return hits(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
