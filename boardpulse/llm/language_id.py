"""Language identification by sparse logistic regression.

Texts become TF-IDF vectors of hashed character bigrams and trigrams over
lower-cased letters, with everything else as a gap.  Document frequencies
cover all training texts.  The weights come from a sample of about
``SAMPLE_TEXTS`` labelled texts, shared evenly between the languages: a
follow-the-regularised-leader learner with an elastic-net penalty leaves most
weights at zero.  A temperature, fitted on a part of the sample that the
learner didn't see, turns its outputs into usable probabilities.

A text that is null or has no letter is ``und`` with score 0, and so is every
text when there is nothing to learn from.  Very long texts count whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boardpulse.llm.hashing import text_chunks
from boardpulse.llm.tables import map_rows, read_table

UNKNOWN = "und"
FEATURES = 1 << 14
SAMPLE_TEXTS = 6_000
CALIBRATION_SHARE = 0.2
EPOCHS = 3
RATE, SMOOTHING, L1, L2 = 0.5, 1.0, 0.02, 0.1

# Texts counted at once; bounds the dense table of their counts.
ROWS_AT_ONCE = 64


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    """For every code point its lower-case letter, or 0 if it is no letter."""

    def letter(c: str) -> int:
        lower = c.lower()
        return 0 if not c.isalpha() else ord(lower) if len(lower) == 1 else ord(c)

    return np.fromiter((letter(chr(c)) for c in range(0x110000)), dtype=np.uint32, count=0x110000)


def code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where characters start in UTF-8 bytes, and their code points."""
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    lead = data[starts]
    points = lead.astype(np.uint32)
    padded = np.concatenate([data, np.zeros(3, dtype=np.uint8)])
    for low, high, bits, size in ((0xC0, 0xE0, 0x1F, 2), (0xE0, 0xF0, 0x0F, 3), (0xF0, 0x100, 0x07, 4)):
        at = np.flatnonzero((lead >= low) & (lead < high))
        value = points[at] & bits
        for i in range(1, size):
            value = (value << 6) | (padded[starts[at] + i] & 0x3F)
        points[at] = value
    return starts, np.minimum(points, 0x10FFFF)


def gram_counts(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For groups of rows: the first one's index, a dense table of n-gram
    counts, and each row's number of letters."""
    starts, points = code_points(data)
    letters = letter_table()[points]
    bounds = np.searchsorted(starts, offsets)
    for first in range(0, len(offsets) - 1, ROWS_AT_ONCE):
        last = min(first + ROWS_AT_ONCE, len(offsets) - 1)
        part = letters[bounds[first] : bounds[last]].astype(np.uint32)
        size = np.diff(bounds[first : last + 1])
        row = np.repeat(np.arange(last - first, dtype=np.int64), size)
        fresh = np.zeros(len(part) + 1, dtype=bool)
        fresh[bounds[first : last + 1] - bounds[first]] = True
        before = np.where(fresh[:-1], 0, np.concatenate([[0], part[:-1]])).astype(np.uint32)
        earlier = np.where(fresh[:-1], 0, np.concatenate([[0], before[:-1]])).astype(np.uint32)
        pair = (before * np.uint32(0x9E3779B1) + part) * np.uint32(0x85EBCA77)
        triple = (pair ^ (pair >> np.uint32(15))) + earlier * np.uint32(0xC2B2AE3D)
        triple *= np.uint32(0x27D4EB2F)
        used = np.flatnonzero((part != 0) | (before != 0))
        key = np.concatenate([(row[used] << 14) | (gram[used] >> np.uint32(18)) for gram in (pair, triple)])
        counts = np.bincount(key, minlength=(last - first) * FEATURES).reshape(last - first, FEATURES)
        yield first, counts, np.bincount(row, weights=part != 0, minlength=last - first)


def document_frequencies(docs: DataFrame) -> tuple[int, np.ndarray]:
    """Number of texts, and in how many of them each feature occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FEATURES + 1, dtype=np.int64)
        for part, data, offsets in text_chunks(batches):
            total[FEATURES] += len(part)
            for _, counts, _ in gram_counts(data, offsets):
                total[:FEATURES] += np.count_nonzero(counts, axis=0)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["feature", "texts"])

    rows = docs.select("text").mapInArrow(count, "feature long, texts long").groupBy("feature").agg(F.sum("texts")).collect()
    total = np.zeros(FEATURES + 1, dtype=np.int64)
    for feature, texts in rows:
        total[feature] = texts
    return int(total[FEATURES]), total[:FEATURES]


def labelled_sample(docs: DataFrame, size: int) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """Language, features and counts of about ``size`` texts, as many of each
    language where there are enough."""
    totals = {row.lang: row["count"] for row in docs.groupBy("lang").count().collect()}
    share = F.lit(0.0)
    for lang, total in totals.items():
        share = F.when(F.col("lang") == lang, F.lit(min(1.0, size / len(totals) / total))).otherwise(share)
    chosen = docs.where(F.pmod(F.xxhash64("doc_id", "lang"), F.lit(1 << 30)) < share * (1 << 30))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_chunks(batches):
            langs, order = part.column("lang").to_pylist(), part.column("order").to_pylist()
            for first, counts, letters in gram_counts(data, offsets):
                for i in np.flatnonzero(letters).tolist():
                    features = np.flatnonzero(counts[i]).astype("<i4")
                    row = {"order": order[first + i], "lang": langs[first + i], "features": features.tobytes(), "counts": counts[i, features].astype("<i4").tobytes()}
                    yield pa.RecordBatch.from_pylist([row], schema)

    schema = pa.schema([("order", pa.int64()), ("lang", pa.string()), ("features", pa.binary()), ("counts", pa.binary())])
    rows = chosen.select("lang", "text", F.xxhash64("doc_id", "text").alias("order")).mapInArrow(count, "order long, lang string, features binary, counts binary").toPandas()
    rows = rows.sort_values(["order", "lang"])
    return [(lang, np.frombuffer(f, dtype="<i4"), np.frombuffer(c, dtype="<i4")) for lang, f, c in zip(rows["lang"], rows["features"], rows["counts"])]


@dataclass
class LanguageModel:
    languages: list[str]
    inverse_frequency: np.ndarray
    weights: np.ndarray  # features x languages, mostly zero
    bias: np.ndarray
    temperature: float = 1.0

    def outputs(self, counts: np.ndarray) -> np.ndarray:
        vectors = counts.astype(np.float32) * self.inverse_frequency
        length = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        return vectors @ self.weights / np.maximum(length, 1e-9)[:, None] + self.bias

    def predict(self, counts: np.ndarray, letters: np.ndarray) -> tuple[list[str], np.ndarray]:
        if not self.languages:
            return [UNKNOWN] * len(counts), np.zeros(len(counts))
        chance = softmax(self.outputs(counts) / self.temperature)
        names = [self.languages[i] if n else UNKNOWN for i, n in zip(chance.argmax(axis=1), letters)]
        return names, np.where(letters > 0, chance.max(axis=1), 0.0).astype(np.float64)


def softmax(outputs: np.ndarray) -> np.ndarray:
    powers = np.exp(outputs - outputs.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def fitted(sample: list[tuple[str, np.ndarray, np.ndarray]], texts: int, frequency: np.ndarray, seed: int = 7) -> LanguageModel:
    languages = sorted({lang for lang, _, _ in sample})
    inverse = (np.log((1 + texts) / (1 + frequency)) + 1).astype(np.float32)
    width = len(languages)
    # the last row is the bias
    gradients, squares = np.zeros((FEATURES + 1, width)), np.zeros((FEATURES + 1, width))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        """Closed form of the leader under both penalties; the bias has none."""
        z, n = gradients[at], squares[at]
        free = (np.arange(FEATURES + 1)[at] == FEATURES)[:, None]
        penalty = np.where(free, 0, L1)
        return np.where(np.abs(z) <= penalty, 0, -(z - np.sign(z) * penalty) / ((SMOOTHING + np.sqrt(n)) / RATE + np.where(free, 0, L2)))

    examples = []
    for lang, features, counts in sample:
        vector = counts * inverse[features]
        examples.append((languages.index(lang), np.append(features, FEATURES), np.append(vector / np.linalg.norm(vector), 1.0).astype(np.float32)))
    order = np.random.default_rng(seed).permutation(len(examples))
    held = int(len(order) * CALIBRATION_SHARE)
    calibration, training = order[:held], order[held:]
    for _ in range(EPOCHS if width else 0):
        for i in training:
            label, at, vector = examples[i]
            now = weights(at)
            error = softmax(vector @ now)
            error[label] -= 1
            gradient = vector[:, None] * error
            n = squares[at]
            gradients[at] += gradient - (np.sqrt(n + gradient**2) - np.sqrt(n)) / RATE * now
            squares[at] = n + gradient**2
    final = weights(slice(None))
    model = LanguageModel(languages, inverse, final[:FEATURES].astype(np.float32), final[FEATURES].astype(np.float32))
    if held and width:
        outputs = np.array([examples[i][2] @ final[examples[i][1]] for i in calibration])
        labels = np.array([examples[i][0] for i in calibration])
        steps = np.geomspace(0.02, 20, 61)
        losses = [-np.log(np.maximum(softmax(outputs / t)[np.arange(held), labels], 1e-12)).mean() for t in steps]
        model.temperature = float(steps[int(np.argmin(losses))])
    return model


def learned(docs: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> LanguageModel:
    """A model from ``docs(doc_id, text, lang)``; rows without label don't count."""
    docs = docs.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    texts, frequency = document_frequencies(docs)
    return fitted(labelled_sample(docs, sample_texts), texts, frequency)


def predicted(docs: DataFrame, model: LanguageModel, name: str = "lang_pred", score: str = "score") -> DataFrame:
    """``docs`` with the predicted language and its probability as two more
    columns; they replace columns of the same names."""
    docs = docs.drop(name, score)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_chunks(batches):
            langs: list[str] = []
            scores: list[np.ndarray] = []
            for _, counts, letters in gram_counts(data, offsets):
                names, chance = shared.value.predict(counts, letters)
                langs += names
                scores.append(chance)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(langs, pa.string()), pa.array(np.concatenate(scores))], [*part.schema.names, name, score])

    schema = T.StructType([*docs.schema.fields, T.StructField(name, T.StringType()), T.StructField(score, T.DoubleType())])
    return map_rows(docs, predict, schema)


def is_held_out() -> Column:
    """A fixed quarter of the documents, for measuring accuracy."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    model = learned(docs.where(~is_held_out()))
    found = predicted(docs.select("doc_id", "text"), model)
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")
