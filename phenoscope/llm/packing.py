"""Packing of tokenised documents into training sequences of fixed length.

A document is cut into full sequences and a remainder. Remainders of the same length are
interchangeable, so the packing is solved on their histogram, which has one bin per length however
large the corpus is: combinations of two or three lengths that fill a sequence exactly are the
columns of a non-negative least squares problem, and its solution says how often to use each. The
repeat counts are rounded down. What is left over is laid end to end and cut at sequence borders.

The place of each remainder follows from its number among those of its length, so no step sorts or
gathers documents. Only documents that a border cuts are read again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phenoscope.llm.library_tokens import encode, tokenizer_file
from phenoscope.session import materialize
from phenoscope.sources.tables import read_table

WINDOW = 2048
END_ID = 1
TRIPLES_FROM = 192  # most frequent lengths from which combinations of three are made
ROUNDS = 300
TEXTS_AT_ONCE = 500


def combinations(lengths: np.ndarray, counts: np.ndarray, window: int) -> np.ndarray:
    """Rows of three lengths, zeros for none, that add up to the window."""
    there = set(map(int, lengths))
    pairs = [(a, window - a, 0) for a in there if a >= window - a and window - a in there]
    often = sorted(map(int, lengths[np.argsort(-counts, kind="stable")[:TRIPLES_FROM]]))
    triples = [(a, b, window - a - b) for i, a in enumerate(often) for b in often[i:] if window - a - b >= b and window - a - b in there]
    return np.array(sorted(pairs) + triples, np.int64).reshape(-1, 3)


def repeat_counts(combos: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Whole, feasible repeat counts near the non-negative least squares solution.

    ``histogram`` has the number of remainders of each length. Projected gradient steps with momentum
    solve the problem; rounding down and one greedy pass make the counts fit the histogram.
    """
    used = np.zeros(len(combos), np.int64)
    if not len(combos):
        return used
    goal = histogram.astype(float)
    goal[0] = 0

    def lengths_of(x: np.ndarray) -> np.ndarray:
        out = sum(np.bincount(combos[:, k], x, len(goal)) for k in range(3))
        out[0] = 0
        return out

    per_length = lengths_of(np.ones(len(combos)))
    step = 1 / (3 * per_length.max())
    x = np.zeros(len(combos))
    ahead, speed = x, 1.0
    for _ in range(ROUNDS):
        short = goal - lengths_of(ahead)
        new = np.maximum(0, ahead + step * short[combos].sum(axis=1))
        faster = (1 + np.sqrt(1 + 4 * speed**2)) / 2
        ahead, x, speed = new + (speed - 1) / faster * (new - x), new, faster
    left = histogram.astype(np.int64).copy()
    for wanted in (np.floor(x), np.full(len(x), np.inf)):
        for i in np.argsort(-x, kind="stable"):
            needs = np.unique(combos[i][combos[i] > 0], return_counts=True)
            n = int(min(wanted[i], (left[needs[0]] // needs[1]).min()))
            if n > 0:
                used[i] += n
                left[needs[0]] -= n * needs[1]
    return used


def plan(histogram: np.ndarray, window: int) -> list[tuple[int, int, int, int, int, bool]]:
    """Where the pieces go: (length, first number, end number, sequence, at, laid) for runs of numbers.

    Piece k of a length goes to sequence + k - first number, at offset ``at``. In a laid run the
    pieces lie end to end instead, ``at`` tokens after the start of the sequence.
    """
    full = int(histogram[window])
    runs = [(window, 0, full, 0, 0, False)]
    histogram = histogram.copy()
    histogram[window] = 0
    lengths = np.flatnonzero(histogram)
    combos = combinations(lengths, histogram[lengths], window)
    taken, sequence = np.zeros(len(histogram), np.int64), full
    for combo, n in zip(combos, repeat_counts(combos, histogram)):
        offset = 0
        for length in map(int, combo[combo > 0] if n else ()):
            runs.append((length, int(taken[length]), int(taken[length] + n), sequence, offset, False))
            taken[length] += n
            offset += length
        sequence += int(n)
    before = 0
    for length in map(int, lengths):
        if n := int(histogram[length] - taken[length]):
            runs.append((length, int(taken[length]), int(taken[length] + n), sequence, before, True))
            before += n * length
    return runs


def _narrow(ids: np.ndarray) -> bytes:
    """Two bytes for each id where that is enough, else four."""
    return (ids.astype("<u2") if ids.max() < 65536 else ids).tobytes()


def _pieces(path: str, window: int, end_id: int, with_ids: bool):
    """Documents to pieces: full sequences with their checksum, and one remainder with its ids; ``with_ids`` all have them."""
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()), ("block", pa.int64()), ("number", pa.int64()), ("ids", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId()
        numbers = np.zeros(window + 1, np.int64)  # pieces of each length in this block so far
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(first, TEXTS_AT_ONCE)
                rows = []
                for doc_id, data in zip(part.column(0).to_pylist(), encode(path, [t or "" for t in part.column(1).to_pylist()])):
                    data += end
                    total = len(data) // 4
                    for start in range(0, total, window):
                        ids = data[4 * start : 4 * (start + window)]
                        length = len(ids) // 4
                        kept = None if length == window and not with_ids else _narrow(np.frombuffer(ids, "<u4"))
                        rows.append((doc_id, start, length, zlib.crc32(ids), total, block, int(numbers[length]), kept))
                        numbers[length] += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return run, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, block long, number long, ids binary"


def _cut(window: int, with_ids: bool):
    """Pieces that reach over a border into their parts, with the checksum of each; others as they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, tokens = [], []
            for r in batch.to_pylist():
                ids = np.frombuffer(r["ids"], "<u2" if len(r["ids"]) == 2 * r["length"] else "<u4").astype("<u4")
                first = min(window - r["offset"], r["length"])
                for start, end, sequence, offset in ((0, first, r["sequence_id"], r["offset"]), (first, r["length"], r["sequence_id"] + 1, 0)):
                    if start < end:
                        rows.append((r["doc_id"], r["start"] + start, end - start, zlib.crc32(ids[start:end].tobytes()), r["doc_tokens"], sequence, offset))
                        tokens.append(ids[start:end].astype(np.int32))
            if rows:
                columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(tokens, pa.list_(pa.int32()))][: len(PIECE) + with_ids], names=[*PIECE, "ids"][: len(PIECE) + with_ids])

    return run


PIECE = ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def pack(df: DataFrame, path: str, window: int = WINDOW, end_id: int = END_ID, text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """One row per piece of a document: PIECE, and ``with_ids`` its token ids. The pieces of a sequence by offset are its tokens.

    A document is its ids by the tokenizers file ``path``, then ``end_id``; a null or empty text has
    the end id alone. start and offset count ids before the piece in its document and its sequence.
    Sequences have no gaps; all but the last are full. Repeated rows are packed each. Other columns
    are dropped.
    """
    run, schema = _pieces(path, window, end_id, with_ids)
    docs = df.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    pieces = materialize(docs.mapInArrow(run, schema))
    spark = df.sparkSession

    # number of each piece among all of its length: those of earlier blocks come first
    blocks = materialize(pieces.groupBy("length", "block").agg(F.count("*").alias("n")))
    earlier = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select("length", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    histogram = np.zeros(window + 1, np.int64)
    for length, n in blocks.groupBy("length").agg(F.sum("n")).collect():  # one row per length
        histogram[length] = n

    runs = spark.createDataFrame(plan(histogram, window), "len long, first long, until long, sequence long, at long, laid boolean")
    numbered = (pieces if with_ids else pieces.drop("ids")).join(before, ["length", "block"]).withColumn("k", F.col("number") + F.col("before"))
    inside = (F.col("length") == F.col("len")) & (F.col("k") >= F.col("first")) & (F.col("k") < F.col("until"))
    tokens = F.col("at") + (F.col("k") - F.col("first")) * F.col("length")
    placed = numbered.join(F.broadcast(runs), inside).withColumns({
        "sequence_id": F.col("sequence") + F.when(F.col("laid"), F.floor(tokens / window).cast("long")).otherwise(F.col("k") - F.col("first")),
        "offset": F.when(F.col("laid"), tokens % window).otherwise(F.col("at")),
    })
    cut_schema = ", ".join(f"`{c}` long" for c in PIECE)
    if with_ids:
        return placed.select(*PIECE, "ids").mapInArrow(_cut(window, True), f"{cut_schema}, ids array<int>")
    placed = materialize(placed.select(*PIECE, "block", "number"))
    crosses = F.col("offset") + F.col("length") > window
    kept = pieces.where("ids is not null").select("block", "length", "number", "ids")
    parts = placed.where(crosses).join(kept, ["block", "length", "number"]).select(*PIECE, "ids")
    parts = parts.mapInArrow(_cut(window, False), cut_schema)
    return placed.where(~crosses).select(*PIECE).unionByName(parts)


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 ids of the 49k word vocabulary."""
    return pack(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def pack_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The given documents packed in the same way, with the token ids of each piece."""
    return pack(docs, tokenizer_file("word_bpe_49k.json"), with_ids=True)
