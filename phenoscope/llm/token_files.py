"""Token ids of a corpus as files of compressed blocks, in document order.

A file row is a page: whole documents up to a few million ids, coded by the range coder in blocks
that are reset and checksummed on their own. Spark writes the pages as Parquet, so a lost executor's
half-written file never counts. A page knows its file's place in the order and the ids before it in
that file, so the place of a document in the whole corpus follows from one sum per file.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phenoscope.llm.library_tokens import encode, tokenizer_file
from phenoscope.llm.range_coder import decode_page, encode_page
from phenoscope.session import checkpoint_dir
from phenoscope.sources.tables import read_table

END_ID = 0
PAGE_IDS = 4 << 20
TEXTS_AT_ONCE = 500
PAGE = pa.schema([("file", pa.int64()), ("page", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("ids", pa.binary())])


def _pages(path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, number = TaskContext.get().partitionId(), 0
        doc_ids: list = []
        held: list[np.ndarray] = []
        size = 0

        def page() -> pa.RecordBatch:
            row = [file, number, size, doc_ids, [len(x) for x in held], encode_page(np.concatenate(held))]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, PAGE)], schema=PAGE)

        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(first, TEXTS_AT_ONCE)
                for doc_id, ids in zip(part.column(0).to_pylist(), encode(path, [t or "" for t in part.column(1).to_pylist()])):
                    doc_ids.append(doc_id)
                    held.append(np.append(np.frombuffer(ids, "<u4"), np.uint32(end_id)).astype(np.uint32))
                    size += len(held[-1])
                    if size >= PAGE_IDS:
                        yield page()
                        number, size, doc_ids, held = number + 1, 0, [], []
        if held:
            yield page()

    return run


def write_token_files(df: DataFrame, path: str, folder: str, end_id: int = END_ID, text_col: str = "text") -> None:
    """Writes each text's ids by the tokenizers file ``path``, then ``end_id``, in ascending doc_id.

    A null or empty text has the end id alone. Rows of one doc_id are in the order of their texts,
    those without doc_id come first. ``folder`` must not exist yet.
    """
    docs = df.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    in_order = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    pages = in_order.mapInArrow(_pages(path, end_id), "file long, page long, n_ids long, doc_ids array<long>, lengths array<long>, ids binary")
    pages.write.parquet(folder)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for page in batch.to_pylist():
            ids = decode_page(page["ids"]).astype("<u4")
            lengths = np.array(page["lengths"], np.int64)
            starts = np.cumsum(lengths) - lengths
            sums = [zlib.crc32(ids[s : s + n].tobytes()) for s, n in zip(starts, lengths)]
            same = lambda v: np.full(len(lengths), v, np.int64)
            columns = [pa.array(page["doc_ids"], pa.int64()), *(pa.array(c, pa.int64()) for c in (same(page["file"]), same(page["page"]), starts, lengths, sums))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "file", "page", "in_page", "n_tokens", "ids_crc32"])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of each document in the files, from its decoded ids.

    start counts the ids of all documents before it. A damaged block is an error.
    """
    pages = spark.read.parquet(folder)
    sizes = pages.select("file", "page", "n_ids")
    files = sizes.groupBy("file").agg(F.sum("n_ids").alias("total"))
    before = files.select("file", (F.sum("total").over(Window.orderBy("file")) - F.col("total")).alias("before"))
    in_file = F.sum("n_ids").over(Window.partitionBy("file").orderBy("page")) - F.col("n_ids")
    places = sizes.withColumn("in_file", in_file).join(before, "file").select("file", "page", (F.col("before") + F.col("in_file")).alias("first"))
    docs = pages.select("file", "page", "doc_ids", "lengths", "ids").mapInArrow(
        _documents, "doc_id long, file long, page long, in_page long, n_tokens long, ids_crc32 long"
    )
    return docs.join(places, ["file", "page"]).select("doc_id", (F.col("first") + F.col("in_page")).alias("start"), "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Writes the ids of all documents and reads them back.

    Without ``out_dir`` the files go to a new folder in the session's shared checkpoint folder.
    """
    out_dir = out_dir or f"{checkpoint_dir(spark).rstrip('/')}/token_files-{uuid.uuid4().hex[:12]}"
    write_token_files(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), out_dir)
    return read_token_files(spark, out_dir)
