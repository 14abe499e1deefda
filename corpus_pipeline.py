"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, as written, and returns them in the same
columns; the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from phenoscope.llm import compression_quality, near_duplicates, packing, quality_rules, secret_scan
from phenoscope.session import checkpoint_dir
from phenoscope.sources.tables import read_table

STAGES = [
    ("quality rules", quality_rules.keep_clean),
    ("quality classifier", compression_quality.keep_good),
    ("near duplicates", near_duplicates.keep_one_of_each),
    ("secrets", secret_scan.redact),
    ("packing", packing.pack_documents),
]


def run(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Applies all stages to the documents of a folder; each result is a Parquet table under ``out_dir``.

    Without ``out_dir`` the tables go to a new folder in the session's shared checkpoint folder.
    """
    out_dir = out_dir or f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex[:12]}"
    docs = read_table(spark, folder, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{out_dir}/{number}-{name.replace(' ', '_')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
