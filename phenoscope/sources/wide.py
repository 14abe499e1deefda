"""Wide phenotype files: one row per participant, one column per variable, headers known at run time.

* :func:`read_wide_files` reads ';' separated wide files (``ID`` plus variable columns) and
  unpivots them into long cells (class_file, participant_id, variable, cell). Each file is read
  with its own header, since files hold different variables; the file list is short (one file
  per phenotype class) while each file may be large.
* :func:`read_wide_tables` does the same for wide files that were stored as tables of a study folder.
* :func:`wide_view` is the opposite: the wide table of each phenotype file built from long cells
  with a pivot whose column list comes from the distinct (file, variable) pairs.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phenoscope.sources.tables import read_table

ID_COLUMN = "ID"
WIDE_TABLES = ("wide_phecodes_hes", "wide_nmr_metabolites", "wide_lifestyle_touchscreen")
# Phecode columns of a stored table are written v250_2 for the variable 250.2.
PHECODE_TABLE, PHECODE_COLUMN = "wide_phecodes_hes", re.compile(r"v(\d+)(?:_(\d+))?")


def long_cells(df: DataFrame, class_file: str, variables: dict[str, str]) -> DataFrame:
    """(class_file, participant_id, variable, cell) of a wide table; ``variables`` names each column's variable."""
    if not variables:
        return df.sparkSession.createDataFrame([], "class_file string, participant_id bigint, variable string, cell string")
    # names such as '250.2' hold a dot, so they are quoted
    long = df.unpivot([ID_COLUMN], [F.col(f"`{c}`").cast("string").alias(v) for c, v in variables.items()], "variable", "cell")
    return long.select(F.lit(class_file).alias("class_file"), F.col(ID_COLUMN).cast("bigint").alias("participant_id"), "variable", "cell")


def read_wide_file(spark: SparkSession, path: str, class_file: str, sep: str = ";") -> DataFrame:
    """Long cells of one wide file: every value as text, blanks and all (parsing happens later)."""
    df = spark.read.option("sep", sep).option("header", True).option("inferSchema", False).csv(path)
    long = long_cells(df, class_file, {c: c for c in df.columns if c != ID_COLUMN})
    return long.withColumn("cell", F.coalesce("cell", F.lit("")))


def read_wide_files(spark: SparkSession, files: Sequence[tuple[str, str]], sep: str = ";") -> DataFrame:
    """Long cells of several wide files given as (path, class_file) pairs."""
    parts = [read_wide_file(spark, path, name, sep) for path, name in files]
    if not parts:
        return spark.createDataFrame([], "class_file string, participant_id bigint, variable string, cell string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def variable_name(table: str, column: str) -> str:
    """The variable that a column of a stored wide table holds."""
    code = PHECODE_COLUMN.fullmatch(column) if table == PHECODE_TABLE else None
    return ".".join(filter(None, code.groups())) if code else column


def read_wide_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Long cells of the wide phenotype tables of a study folder, as received: repeated rows stay."""
    parts = []
    for name in WIDE_TABLES:
        df = read_table(spark, folder, name)
        variables = {c: variable_name(name, c) for c in df.columns if c != ID_COLUMN}
        parts.append(long_cells(df, f"{name.removeprefix('wide_')}.csv", variables))
    return reduce(DataFrame.unionByName, parts)


def wide_view(cells: DataFrame, class_file: str, variables: Sequence[str]) -> DataFrame:
    """The wide table of one phenotype file: ``ID`` then one text column per variable."""
    rows = cells.where(F.col("class_file") == class_file)
    wide = rows.groupBy(F.col("participant_id").alias(ID_COLUMN)).pivot("variable", list(variables)).agg(
        F.first("cell")
    )
    return wide.select(ID_COLUMN, *[F.col(f"`{v}`") for v in variables])


def file_variables(cells: DataFrame) -> dict[str, list[str]]:
    """Variables of each phenotype file (a header's worth of names per file, so it is collected)."""
    pairs = cells.select("class_file", "variable").distinct().collect()
    out: dict[str, list[str]] = {}
    for r in pairs:
        out.setdefault(r["class_file"], []).append(r["variable"])
    return {k: sorted(v) for k, v in sorted(out.items())}


def write_wide_files(cells: DataFrame, folder: str, sep: str = ";") -> list[tuple[str, str]]:
    """Write each phenotype file's wide table under ``folder``; returns (path, class_file) pairs."""
    written = []
    for name, vs in file_variables(cells).items():
        path = f"{folder.rstrip('/')}/{name}"
        writer = wide_view(cells, name, vs).write.mode("overwrite").option("sep", sep).option("header", True)
        writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
        written.append((path, name))
    return written
