"""Secrets in texts: plain ones, and weak ones that need company to count.

Assigned passwords and tokens, cloud access keys and long hexadecimal strings
are reported wherever they stand.  Weaker parts of a credential are reported
only together:

* a random-looking string, a short password or a private key name counts as a
  ``secret`` when an identifier (an access key, a user or client name) is near;
* an ``identifier`` that isn't an access key counts when a secret is near;
* an ``endpoint`` counts when both an identifier and a secret are near.

Near means at most ``REACH`` characters apart and within one scope, the lines
between two blank ones.  Parts are joined by their places in the sorted texts,
so no pairs of parts are formed, however many a text has.

Every row gives one row, repeated ids included.  A null text is empty.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardpulse.llm.tables import read_table

REACH = 400

# Reported wherever they stand, with the least length of the named group.
STRONG = {
    "assign": (re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 1, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}

ASSIGNED = r"""["']?[ \t]*[:=][ \t]*["']?([^\s"',;]{%d,})"""

# Parts that count only in company.
WEAK = {
    "identifier": (re.compile(r"(?<![a-z])(?:user(?:_?name)?|login|account|client_?id|access_?key(?:_?id)?)" + ASSIGNED % 3, re.I | re.A),),
    "secret": (
        re.compile(r"(?<![a-z])(?:pass|pwd|password|passwd|secret|token|auth|credentials?|private_?key|secret_?(?:access_?)?key|client_?secret)" + ASSIGNED % 4, re.I | re.A),
        # upper case, lower case and digits mixed
        re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[a-z+/_=-]*[A-Z0-9])(?=[A-Za-z+/_=-]*[0-9])(?=[A-Z0-9+/_=-]*[a-z])[A-Za-z0-9+/_=-]{20,128}(?![A-Za-z0-9+/_=-])", re.A),
    ),
    "endpoint": (re.compile(r"(?<![a-z])(?:[a-z][a-z0-9+.-]{1,20}://[^\s\"'<>]+|(?:host|server|endpoint|url)" + ASSIGNED % 4 + ")", re.I | re.A),),
}

KINDS = (*STRONG, *WEAK)
BLANK_LINE = re.compile(r"\n[ \t\r]*\n")

SPANS = "array<struct<kind:string,start:long,end:long>>"


def strong_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of what counts alone."""
    found = []
    for kind, (pattern, group, least) in enumerate(STRONG.values()):
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return found


def weak_spans(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Weak parts of a text, without those that overlap the ``taken`` spans or
    a part found before."""
    found, covered = [], [(start, end) for start, _, end in taken]
    for kind, patterns in enumerate(WEAK.values(), len(STRONG)):
        for pattern in patterns:
            fresh = apart([m.span() for m in pattern.finditer(text)], covered)
            found += [(start, kind, end) for start, end in fresh]
            covered += fresh
    return found


def apart(spans: list[tuple[int, int]], covered: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The ``spans`` that overlap none of the ``covered`` ones."""
    if not spans or not covered:
        return spans
    starts, ends = np.array(sorted(covered)).T
    ends = np.maximum.accumulate(ends)
    before = np.searchsorted(starts, [end for _, end in spans], "left") - 1
    return [span for span, i in zip(spans, before.tolist()) if i < 0 or ends[i] <= span[0]]


def in_reach(spans: np.ndarray, others: np.ndarray, scopes: np.ndarray, reach: int) -> np.ndarray:
    """Whether each of ``spans`` has one of ``others`` near it in its scope;
    both hold starts and ends, and ``others`` are in order."""
    if not len(others):
        return np.zeros(len(spans), dtype=bool)
    scope = lambda at: np.searchsorted(scopes, at, "right")
    after = np.searchsorted(others[:, 0], spans[:, 1], "left")
    before = np.searchsorted(others[:, 1], spans[:, 0], "right") - 1
    follows, precedes = others[np.minimum(after, len(others) - 1), 0], others[np.maximum(before, 0), 1]
    near_after = (after < len(others)) & (follows - spans[:, 1] <= reach) & (scope(follows) == scope(spans[:, 0]))
    near_before = (before >= 0) & (spans[:, 0] - precedes <= reach) & (scope(precedes - 1) == scope(spans[:, 0]))
    return near_after | near_before


def linked(text: str, strong: list[tuple[int, int, int]], reach: int = REACH) -> list[tuple[int, int, int]]:
    """The weak parts of a text that complementary parts confirm."""
    weak = weak_spans(text, strong)
    if not weak:
        return []
    rows = np.array(sorted(strong + weak))
    kinds, places = rows[:, 1], rows[:, [0, 2]]
    scopes = np.array([m.end() for m in BLANK_LINE.finditer(text)], dtype=np.int64)
    access, identifier, secret, endpoint = (KINDS.index(x) for x in ("access", "identifier", "secret", "endpoint"))
    names = np.isin(kinds, (access, identifier))
    near_name = in_reach(places, places[names], scopes, reach)
    near_secret = in_reach(places, places[~names & (kinds != endpoint)], scopes, reach)
    confirmed = np.select([kinds == identifier, kinds == secret, kinds == endpoint], [near_secret, near_name, near_name & near_secret], False)
    return [tuple(row) for row in rows[confirmed].tolist()]


def secrets(docs: DataFrame, reach: int = REACH) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: the spans that count alone (``base``)
    and all ``spans``, in characters, the end exclusive, by start and kind."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        named = lambda spans: [{"kind": KINDS[k], "start": start, "end": end} for start, k, end in sorted(spans)]
        for batch in batches:
            base, every = [], []
            for text in batch.column("text"):
                text = text.as_py() or ""
                strong = strong_spans(text)
                base.append(named(strong))
                every.append(named(strong + linked(text, strong, reach)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(base, kind), pa.array(every, kind)], ["doc_id", "base", "spans"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(scan, f"doc_id long, base {SPANS}, spans {SPANS}")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of all documents: counts, a digest of those that count alone,
    and all places."""
    found = secrets(read_table(spark, data_dir, "documents"))
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(F.filter(F.col("base.kind"), partial(operator.eq, F.lit(kind)))).cast("long").alias(f"n_{kind}") for kind in STRONG]
    return found.select("doc_id", *counts, F.sha2(places("base"), 256).alias("base_sha256"), places("spans").alias("spans"))
