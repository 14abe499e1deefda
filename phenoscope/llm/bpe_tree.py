"""Byte-level BPE as a tree reduction.

Token sequences of neighbouring strings form a monoid: the tokens of a string follow from the tokens
of its halves. ``TreeBpe.join`` re-encodes a window around the seam and widens it until the tokens
outside are stable. That test is exact: a sequence of tokens is the encoding of its bytes if and
only if each adjacent pair encodes to itself, since the first merge across a boundary depends on
the two tokens at that boundary alone. Decoding joins the bytes of the halves in the same way.

The tree keeps a very long run without a split point (a base64 blob, a line of dashes) near linear,
where merging it pair by pair takes quadratic time.
"""

from __future__ import annotations

import base64
import hashlib
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession

from phenoscope.llm.library_tokens import PieceTable, tokenizer_file
from phenoscope.llm.text_columns import with_text_columns
from phenoscope.sources.tables import read_table

# Split pattern of the byte-level rank files: contractions, words, numbers, signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_BYTES = 4
SHORT_BYTES = 64
STRINGS_KEPT = 200_000
IDS_AT_ONCE = 4096


class TreeBpe:
    """Encoder and decoder for a table of token bytes and ranks."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self.ranks = ranks
        self.split = regex.compile(split)
        self.token = {i: b for b, i in ranks.items()}
        self.merged: dict[bytes, tuple[bytes, ...]] = {}

    def merge(self, data: bytes) -> tuple[bytes, ...]:
        """Tokens of a short string, merging the pair of lowest rank, leftmost first."""
        known = self.merged.get(data)
        if known is not None:
            return known
        if len(data) > SHORT_BYTES:
            return self._merge_long(data)
        parts = [data[i : i + 1] for i in range(len(data))]
        none = len(self.ranks)
        while len(parts) > 1:
            order = [self.ranks.get(a + b, none) for a, b in zip(parts, parts[1:])]
            low = min(order)
            if low == none:
                break
            at = order.index(low)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        if len(self.merged) >= STRINGS_KEPT:
            self.merged.clear()
        self.merged[data] = out = tuple(parts)
        return out

    def _merge_long(self, data: bytes) -> tuple[bytes, ...]:
        """The same merges, with the open pairs in a heap: no rescan after each merge."""
        size = len(data)
        parts: list[bytes | None] = [data[i : i + 1] for i in range(size)]
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        pairs = [(self.ranks[p], i) for i in range(size - 1) if (p := data[i : i + 2]) in self.ranks]
        heapify(pairs)
        while pairs:
            rank, i = heappop(pairs)
            j = after[i]
            if parts[i] is None or j == size or self.ranks.get(parts[i] + parts[j]) != rank:
                continue  # one side has merged since
            parts[i], parts[j], after[i] = parts[i] + parts[j], None, after[j]
            if after[i] < size:
                before[after[i]] = i
            for a in (before[i], i):
                if a >= 0 and after[a] < size and (r := self.ranks.get(parts[a] + parts[after[a]])) is not None:
                    heappush(pairs, (r, a))
        return tuple(p for p in parts if p is not None)

    def join(self, left: tuple[bytes, ...], right: tuple[bytes, ...]) -> tuple[bytes, ...]:
        """Tokens of two neighbouring strings together, given the tokens of each."""
        if not left or not right:
            return left + right
        i = j = 1
        while True:
            middle = self.merge(b"".join(left[-i:] + right[:j]))
            wider_left = i < len(left) and self.merge(left[-i - 1] + middle[0]) != (left[-i - 1], middle[0])
            wider_right = j < len(right) and self.merge(middle[-1] + right[j]) != (middle[-1], right[j])
            if not (wider_left or wider_right):
                return left[:-i] + middle + right[j:]
            i = min(len(left), 2 * i) if wider_left else i
            j = min(len(right), 2 * j) if wider_right else j

    def tokens(self, data: bytes) -> tuple[bytes, ...]:
        """Tokens of a string without split points: those of its halves, joined."""
        if len(data) <= LEAF_BYTES:
            return self.merge(data)
        half = len(data) // 2
        return self.join(self.tokens(data[:half]), self.tokens(data[half:]))

    def encode(self, text: str) -> list[int]:
        out: list[int] = []
        for part in self.split.findall(text):
            data = part.encode()
            rank = self.ranks.get(data)
            if rank is not None:
                out.append(rank)
            else:
                out.extend(map(self.ranks.__getitem__, self.tokens(data)))
        return out

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= IDS_AT_ONCE:
            return b"".join(map(self.token.__getitem__, ids))
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


@lru_cache(maxsize=2)
def load_ranks(path: str) -> TreeBpe:
    """Encoder of a rank file: one base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return TreeBpe({base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)})


@lru_cache(maxsize=2)
def _table(path: str) -> PieceTable:
    bpe = load_ranks(path)
    return PieceTable(lambda new: [np.array(bpe.encode(p), "<u4").tobytes() for p in new])


def with_token_ids(df: DataFrame, path: str, text_col: str = "text") -> DataFrame:
    """``df`` with token_ids (array of int) by a rank file; a null or empty text has an empty array."""
    return with_text_columns(
        df, text_col, "token_ids array<int>",
        lambda texts: {"token_ids": [np.frombuffer(b"".join(x), "<i4") for x in _table(path).of(texts)]},
    )


def with_round_trip(df: DataFrame, path: str, text_col: str = "text") -> DataFrame:
    """``df`` with n_tokens and the digests of each text's ids and of the bytes decoded from them.

    ids_sha256 is over the ids as little-endian unsigned 32-bit integers. A null or empty text has
    no ids and the digests of nothing. Columns of ``df`` with the new names are replaced; every row
    stays, repeated ones too. The ids stay in the task, so a corpus is checked without moving them.
    """

    def compute(texts: list[str]) -> dict[str, list]:
        bpe = load_ranks(path)
        ids = [b"".join(x) for x in _table(path).of(texts)]
        return {
            "n_tokens": [len(x) // 4 for x in ids],
            "ids_sha256": [hashlib.sha256(x).hexdigest() for x in ids],
            "decoded_sha256": [hashlib.sha256(bpe.decode(np.frombuffer(x, "<u4").tolist())).hexdigest() for x in ids],
        }

    return with_text_columns(df, text_col, "n_tokens long, ids_sha256 string, decoded_sha256 string", compute)


def document_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded by the 50k rank file and decoded again."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    made = with_round_trip(docs, tokenizer_file("byte_bpe_50k.tiktoken"))
    return made.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
