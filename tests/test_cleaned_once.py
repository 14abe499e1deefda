"""The phenotype cells, the largest input, are cleaned once for all that a job reads from them."""

from __future__ import annotations
from phenoscope.plans.scans import ScanInputs, participant_rows
from phenoscope.session import job_scope
from phenoscope.sources import clean
from phenoscope.sources.tables import Study


def reads_cells(df) -> bool:
    return any("phenotype_cell" in name for name in df.inputFiles())


def test_scans_read_the_cleaned_values(spark, sf0001):
    study = Study(spark, sf0001)
    with job_scope():
        inputs = ScanInputs.from_study(study)
        assert reads_cells(study.phenotype_cell) and not reads_cells(participant_rows(inputs))


def test_many_rows_are_dealt_to_few_enough_tasks_to_go_straight_to_disk(spark, monkeypatch):
    monkeypatch.setattr(clean, "TASK_ROWS", 1)
    rows = spark.range(1000).withColumnRenamed("id", "participant_id")
    assert clean.dealt(rows).rdd.getNumPartitions() == 200
    assert clean.dealt(rows.limit(3)).rdd.getNumPartitions() == 3
    assert clean.dealt(rows.limit(0)).rdd.getNumPartitions() == 1
