"""Token ids in compact files.

Documents are dealt out by ranges of ``doc_id`` and encoded once.  Each file
row is a block of consecutive documents.  Its ids are replaced by their rank
by frequency in the block, so the most frequent ones are the smallest, and
every rank takes one or two bytes (one or three in a block of more than 65,536
different ids).  The byte counts stand apart in control
bytes of eight bits each, one bit a rank, so a reader finds all positions with
one table lookup a control byte and no branches.  The block carries the ids
in rank order, its documents and their lengths, so it can be read alone.

A null or empty text has only the end id.  Rows without ``doc_id`` come first;
rows with the same ``doc_id`` stay neighbours.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from boardpulse.llm.tables import read_table, staged

END_ID = 2
BLOCK_TOKENS = 1_000_000
KNOWN_WORDS = 300_000  # words whose ids a Python process remembers at a time

# Words of ASCII and Latin-1 letters need no Unicode normalisation, so their pieces can go straight to the BPE model.
PLAIN_WORD = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
PIECE = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")


class WordEncoder:
    """Ids of whole texts with a tokenizer whose pieces never cross white
    space, remembering the ids of words and pieces."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {"": b""}
        self.older: dict[str, bytes] = {}  # a frequent word comes back from here, a rare one is forgotten
        self.pieces: dict[str, bytes] = {}
        # the byte-level alphabet shows printable bytes as themselves and the others from U+0100 on
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        hidden = [b for b in range(256) if b not in shown]
        alphabet = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
        self.visible = {c: "".join(alphabet[b] for b in chr(c).encode()) for c in range(33, 256)}

    def piece(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            ids = np.array([t.id for t in self.tokenizer.model.tokenize(piece.translate(self.visible))], dtype="<u4").tobytes()
            self.pieces[piece] = ids
        return ids

    def word(self, word: str) -> bytes:
        if PLAIN_WORD.fullmatch(word) and not any(token in word for token in self.added):
            return b"".join(map(self.piece, PIECE.findall(word.lower())))
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        words = text.replace("\n", " ").split(" ")
        if len(self.known) > KNOWN_WORDS:
            self.known, self.older = {"": b""}, self.known
        if len(self.pieces) > KNOWN_WORDS:
            self.pieces.clear()
        known, older = self.known, self.older
        for word in set(words).difference(known):
            ids = older.get(word)
            known[word] = self.word(word) if ids is None else ids
        return b"".join(map(known.__getitem__, words))


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def packed(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Ids in rank order, control bytes and data bytes."""
    count = np.bincount(ids)
    values = np.flatnonzero(count)
    values = values[np.argsort(-count[values], kind="stable")]
    rank = np.zeros(len(count), dtype="<u4")
    rank[values] = np.arange(len(values))
    ranks = rank[ids]
    wide = ranks > 255
    keep = np.column_stack([np.ones(len(ranks), dtype=bool), *[wide] * further_bytes(len(values))])
    stored = ranks.view(np.uint8).reshape(-1, 4)[:, : keep.shape[1]]
    return values.astype("<u4").tobytes(), np.packbits(wide, bitorder="little").tobytes(), stored[keep].tobytes()


def further_bytes(n_values: int) -> int:
    """How many bytes a rank over 255 takes besides its first."""
    return 1 if n_values <= 1 << 16 else 2


CONTROL_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


@lru_cache(maxsize=2)
def control_offsets(further: int) -> np.ndarray:
    """For each control byte: how many data bytes come before each of its eight ranks, and how many it has in all."""
    return np.concatenate([np.zeros((256, 1), dtype=np.int64), np.cumsum(1 + further * CONTROL_BITS, axis=1)], axis=1)


def unpacked(ranked_ids: bytes, control: bytes, data: bytes, size: int) -> np.ndarray:
    if not size:
        return np.zeros(0, dtype="<u4")
    values, codes = np.frombuffer(ranked_ids, dtype="<u4"), np.frombuffer(control, dtype=np.uint8)
    further = further_bytes(len(values))
    offsets = control_offsets(further)
    used = offsets[codes, 8]
    at = ((np.cumsum(used) - used)[:, None] + offsets[codes, :8]).ravel()[:size]
    wide = CONTROL_BITS[codes].ravel()[:size]
    stored = np.frombuffer(data + b"\0" * further, dtype=np.uint8).astype(np.int64)
    ranks = stored[at]
    for byte in range(1, further + 1):
        ranks += wide * stored[at + byte] << 8 * byte
    return values[ranks]


BLOCK_FIELDS = "first_doc long, task int, block int, n_ids long, docs array<long>, lengths array<long>, ranked_ids binary, control binary, data binary"


def write_blocks(docs: DataFrame, tokenizer_path: str, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Encode ``docs(doc_id, text)`` and write the blocks; the written table."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, task, block = word_encoder(tokenizer_path), TaskContext.get().partitionId(), 0
        end = np.array([END_ID], dtype="<u4").tobytes()
        ids: list[bytes] = []
        names: list[int | None] = []
        held = 0

        def flush() -> pa.RecordBatch:
            ranked, control, data = packed(np.frombuffer(b"".join(ids), dtype="<u4"))
            row = {"first_doc": names[0], "task": task, "block": block, "n_ids": held, "docs": list(names), "lengths": [len(x) // 4 for x in ids], "ranked_ids": ranked, "control": control, "data": data}
            return pa.RecordBatch.from_pylist([row], schema)

        schema = pa.schema([("first_doc", pa.int64()), ("task", pa.int32()), ("block", pa.int32()), ("n_ids", pa.int64()), ("docs", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("ranked_ids", pa.binary()), ("control", pa.binary()), ("data", pa.binary())])
        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids.append(encoder.encode(text.as_py() or "") + end)
                names.append(doc)
                held += len(ids[-1]) // 4
                if held >= block_tokens:
                    yield flush()
                    ids, names, held, block = [], [], 0, block + 1
        if names:
            yield flush()

    ordered = docs.selectExpr("cast(doc_id as long) doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return staged(ordered.mapInArrow(write, BLOCK_FIELDS), "token-blocks")


def read_documents(blocks: DataFrame) -> DataFrame:
    """Per document of written blocks: where it starts in the whole id stream,
    its number of ids and their CRC-32."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpacked(row["ranked_ids"], row["control"], row["data"], row["n_ids"])
                lengths = np.array(row["lengths"], dtype=np.int64)
                ends = np.cumsum(lengths)
                crcs = [zlib.crc32(ids[e - n : e].tobytes()) for e, n in zip(ends.tolist(), lengths.tolist())]
                size = len(lengths)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["task"]] * size, pa.int32()), pa.array([row["block"]] * size, pa.int32()), pa.array(row["docs"], pa.int64()), pa.array(ends - lengths), pa.array(lengths), pa.array(crcs, pa.int64())],
                    ["task", "block", "doc_id", "inside", "n_tokens", "ids_crc32"],
                )

    decoded = blocks.mapInArrow(read, "task int, block int, doc_id long, inside long, n_tokens long, ids_crc32 long")
    # one small row a block, however many documents there are
    before = Window.orderBy(F.asc_nulls_first("first_doc"), "task", "block").rowsBetween(Window.unboundedPreceding, -1)
    begins = blocks.select("task", "block", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("begin"))
    return decoded.join(begins, ["task", "block"]).select("doc_id", (F.col("begin") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of every document in order of ``doc_id`` and read them back."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return read_documents(write_blocks(read_table(spark, data_dir, "documents"), path))
