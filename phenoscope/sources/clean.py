"""Cleaned long tables every scan reads: one current row per key.

* ``participant_clean``: one row per participant, the latest export, sex normalised.
* ``score_clean``: one score value per (score, participant), the latest load.
* ``phenotype_clean``: one typed value per (class file, variable, participant).

"Latest" is a ``max_by`` aggregate. Scores and phenotype values are dealt by participant first, so a
score or phenotype holding a large share of rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phenoscope.functions.columns import nan_to_null, parse_number, sex_spec

PARTICIPANT_COLUMNS = (
    "sex",
    "age",
    "bmi",
    "self_perceived_hs",
    "assessment_centre",
    "genotype_batch",
    "pc1",
    "pc2",
    "pc3",
    "pc4",
    "updated_at",
)


# Rows that one task cleans at a time, and the most tasks. For more than 200, Spark sorts all rows that a task reads from an
# input file before it deals them out, and holds them in memory for that; up to 200 they go straight to disk.
TASK_ROWS, MOST_TASKS = 1 << 20, 200


def tasks_for(n_rows: int) -> int:
    """Number of tasks that clean so many rows."""
    return min(max(-(-n_rows // TASK_ROWS), 1), MOST_TASKS)


def dealt(df: DataFrame) -> DataFrame:
    """``df`` dealt by participant to as many tasks as its rows need.

    Keys hardly repeat in these tables, so an aggregate ahead of the shuffle would hold every row of its input file.
    Dealt first, a task holds its share only, and later joins and groupings by participant find the rows in place.
    """
    return df.repartition(tasks_for(df.count()), "participant_id")


def latest_per_key(df: DataFrame, keys: list[str], order_col: str, columns: list[str]) -> DataFrame:
    """One row per key: the values of ``columns`` from the row with the largest ``order_col``."""
    picked = F.max_by(F.struct(*[F.col(c) for c in columns]), F.col(order_col)).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in columns])


def participant_clean(participant: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One current, normalised covariate row per participant.

    ``columns`` (default: all) limits the covariates carried, so a job reads only what it uses.
    """
    wanted = [c for c in PARTICIPANT_COLUMNS if columns is None or c in columns]
    carried = wanted if "updated_at" in wanted else [*wanted, "updated_at"]
    latest = latest_per_key(participant, ["participant_id"], "updated_at", carried)
    out = {"sex": sex_spec("sex").alias("sex"), "bmi": nan_to_null("bmi").alias("bmi")}
    return latest.select("participant_id", *[out.get(c, F.col(c)) for c in wanted])


def score_clean(score_value: DataFrame) -> DataFrame:
    """One current value per (score, participant); NaN scores become null.

    The aggregate buffers are fixed-width (a double and a timestamp), so they fit a hash aggregate,
    without sorting.
    """
    latest = dealt(score_value).groupBy("score_name", "participant_id").agg(
        F.max_by("prs", "loaded_at").alias("prs"), F.max("loaded_at").alias("loaded_at")
    )
    return latest.select("score_name", "participant_id", nan_to_null("prs").alias("prs"), "loaded_at")


def phenotype_clean(phenotype_cell: DataFrame) -> DataFrame:
    """One typed value per (class file, variable, participant); missing texts become null.

    Rows equal in the key are copies, so any of them gives the value. The text is parsed before
    the de-duplication, so the aggregate holds a double and runs as a hash aggregate.
    """
    parsed = dealt(phenotype_cell).select("class_file", "variable", "participant_id", parse_number("cell").alias("value"))
    return parsed.groupBy("class_file", "variable", "participant_id").agg(F.max("value").alias("value"))


def participant_values(phenotype_cell: DataFrame, variables: DataFrame) -> DataFrame:
    """The values of :func:`phenotype_clean` as one row per participant: arrays ``target_id`` and ``value``.

    ``variables`` is a short table (class_file, variable, target_id) of those wanted. Their numbers are dealt, not their names.
    """
    cells = phenotype_cell.join(F.broadcast(variables), ["class_file", "variable"])
    parsed = cells.select("participant_id", "target_id", parse_number("cell").alias("value"))
    once = parsed.repartition(tasks_for(phenotype_cell.count()), "participant_id").groupBy("participant_id", "target_id").agg(F.max("value").alias("value"))
    listed = once.groupBy("participant_id").agg(F.collect_list(F.struct("target_id", "value")).alias("_t"))
    return listed.select("participant_id", "_t.target_id", "_t.value")


def scored(score_value: DataFrame) -> DataFrame:
    """Cleaned score rows with a value: the input of every scan."""
    return score_clean(score_value).where(F.col("prs").isNotNull()).select("score_name", "participant_id", "prs")
