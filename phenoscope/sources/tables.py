"""Raw input tables of a study, read from one folder of Parquet tables.

Each table is ``<folder>/<name>.parquet``. Reads are lazy: Catalyst prunes columns and pushes
filters into the Parquet scan of whatever the job finally selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "participant",
    "score_value",
    "phenotype_cell",
    "phenotype_meta",
    "score_manifest",
    "gwas_source",
    "assoc_result_file",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table of the study folder."""
    return spark.read.parquet(table_path(folder, name))


class Study:
    """The raw tables of one study folder, read on demand."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def participant(self) -> DataFrame:
        return self.table("participant")

    @property
    def score_value(self) -> DataFrame:
        return self.table("score_value")

    @property
    def phenotype_cell(self) -> DataFrame:
        return self.table("phenotype_cell")

    @property
    def phenotype_meta(self) -> DataFrame:
        return self.table("phenotype_meta")

    @property
    def score_manifest(self) -> DataFrame:
        return self.table("score_manifest")

    @property
    def gwas_source(self) -> DataFrame:
        return self.table("gwas_source")

    @property
    def assoc_result_file(self) -> DataFrame:
        return self.table("assoc_result_file")
