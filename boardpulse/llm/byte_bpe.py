"""Byte-level BPE encoding and decoding as a tree reduction.

A text is halved until its parts are short, the parts are encoded, and
neighbours are joined on the way up.  Both joins re-encode only a window
around the seam and grow it until what lies outside can't change:

* Splitting into pieces looks at most ``LOOKAHEAD`` characters past a piece
  and never back.  So the left part keeps every piece that ends early enough,
  and the right part keeps its pieces from the first one at which a scan that
  starts in the left part also starts a piece.
* Merging inside one very long piece is settled by neighbours: a token
  sequence is the encoding of its bytes exactly when every two neighbouring
  tokens encode to themselves.  So a window is wide enough once its outer
  tokens pass that test with the tokens next to it.

A null or empty text has no tokens.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from boardpulse.llm.tables import read_table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LOOKAHEAD = 3  # characters of the longest contraction

LEAF_CHARS = 100_000  # texts up to this length are encoded at once
LEAF_BYTES = 4_096  # pieces up to this length are merged at once


class ByteBpe:
    """Encoder and decoder for one rank file and split pattern."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, leaf_chars: int = LEAF_CHARS, leaf_bytes: int = LEAF_BYTES):
        self.leaf = tiktoken.Encoding("byte-bpe", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.pattern = regex.compile(pattern)
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        self.leaf_chars, self.leaf_bytes = leaf_chars, leaf_bytes

    def encode(self, text: str) -> list[int]:
        if len(text) <= self.leaf_chars and (len(text) <= self.leaf_bytes or max(map(len, text.split()), default=0) <= self.leaf_bytes):
            return self.leaf.encode_ordinary(text)
        return [token for start, end in self.pieces(text, 0, len(text)) for token in self.merge(text[start:end].encode())]

    def pieces(self, text: str, start: int, end: int) -> list[tuple[int, int]]:
        """Pieces of ``text[start:end]`` as if the text ended there."""
        if end - start <= self.leaf_chars:
            return [m.span() for m in self.pattern.finditer(text, start, end)]
        middle = (start + end) // 2
        return self.join_pieces(text, self.pieces(text, start, middle), self.pieces(text, middle, end), middle, end)

    def join_pieces(self, text: str, left: list, right: list, seam: int, end: int) -> list[tuple[int, int]]:
        while left and (left[-1][1] >= seam or left[-1][0] + LOOKAHEAD > seam):
            seam_start = left.pop()[0]
        starts = {span[0]: i for i, span in enumerate(right)}
        position, window = (left[-1][1] if left else seam_start), self.leaf_chars // 8 + 1
        while position < end and position not in starts:
            # the window's own last pieces may still change, so only those that end early enough count
            stop = min(end, position + window)
            for m in self.pattern.finditer(text, position, stop):
                if stop < end and (m.end() >= stop or m.start() + LOOKAHEAD > stop):
                    break
                left.append(m.span())
                position = m.end()
                if position in starts:
                    break
            window *= 2
        return left + right[starts[position] :] if position in starts else left

    def merge(self, piece: bytes) -> list[int]:
        """Tokens of one piece."""
        if len(piece) <= self.leaf_bytes:
            return self.leaf._encode_single_piece(piece)
        half = len(piece) // 2
        return self.join_tokens(self.merge(piece[:half]), self.merge(piece[half:]))

    def join_tokens(self, left: list[int], right: list[int]) -> list[int]:
        size = 1
        while True:
            a, b = left[-size:], right[:size]
            window = self.leaf._encode_single_piece(self.decode(a + b))
            before, after = left[: -size][-1:], right[size:][:1]
            if self.settled(before + window[:1]) and self.settled(window[-1:] + after):
                return left[:-size] + window + right[size:]
            size *= 2

    def settled(self, pair: list[int]) -> bool:
        return len(pair) < 2 or self.leaf._encode_single_piece(self.decode(pair)) == pair

    def decode(self, tokens: list[int]) -> bytes:
        """Bytes of the tokens, joined up the same tree."""
        if len(tokens) <= self.leaf_chars:
            return b"".join(map(self.token_bytes.__getitem__, tokens))
        half = len(tokens) // 2
        return self.decode(tokens[:half]) + self.decode(tokens[half:])


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> ByteBpe:
    """One encoder for each Python process."""
    return ByteBpe(read_ranks(path))


def encoded(docs: DataFrame, ranks_path: str, keep_tokens: bool = True) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: number of tokens, SHA-256 of the
    ids as decimal text, SHA-256 of the bytes that they decode to, and
    (``keep_tokens``) the ids."""
    fields = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", tokens array<int>" * keep_tokens

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(ranks_path)
        decimal = {i: str(i) for i in bpe.token_bytes}.__getitem__
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                out: list[list] = [[], [], [], []]
                for text in part.column("text"):
                    tokens = bpe.encode(text.as_py() or "")
                    out[0].append(len(tokens))
                    out[1].append(hashlib.sha256(" ".join(map(decimal, tokens)).encode()).hexdigest())
                    out[2].append(hashlib.sha256(bpe.decode(tokens)).hexdigest())
                    if keep_tokens:
                        out[3].append(tokens)
                columns = [part.column("doc_id"), pa.array(out[0], pa.int64()), pa.array(out[1], pa.string()), pa.array(out[2], pa.string())]
                names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
                if keep_tokens:
                    columns.append(pa.array(out[3], pa.list_(pa.int32())))
                    names.append("tokens")
                yield pa.RecordBatch.from_arrays(columns, names)

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(encode, fields)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; digests of both directions."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return encoded(read_table(spark, data_dir, "documents"), ranks, keep_tokens=False)
