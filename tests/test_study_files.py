"""A study's own files: header checks, odd texts and the tables that jobs read from them."""

from __future__ import annotations

import csv
import os
import tempfile

import pytest

from phenoscope.sources.clean import score_clean
from phenoscope.sources.study_files import METADATA_COLUMNS, StudyFiles, column_report, score_headers


def write(path: str, rows: list[list], sep: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as f:
        csv.writer(f, delimiter=sep, lineterminator="\n").writerows(rows)


# Made up for the tests: texts with separators, quotes, line breaks and blanks.
ODD_TEXTS = [' two "quoted" words ', "a;b,c\td", "first\nsecond", "first\r\nsecond", "back\\slash", "Case", "case", "case", "NA", ""]


@pytest.fixture
def folder():
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write(f"{root}/scores_root/a/one.tsv", [["PRS", "other", "ID"], [0.5, "x", 1], ["1e0", "y", 2], ["NA", "z", 3]], "\t")
    write(f"{root}/scores_root/50% +two.tsv/part-0.csv", [["ID", "PRS"], [1, -0.0]], "\t")
    write(f"{root}/scores_root/50% +two.tsv/part-1.csv", [["ID", "PRS"], [2, 0.0]], "\t")
    write(f"{root}/scores_root/nulls.tsv", [["ID", "PRS"], [1, ""], [2, "NaN"]], "\t")
    write(f"{root}/scores_root/without.tsv", [["ID", "score"], [1, 2.0]], "\t")
    write(f"{root}/scores_root/empty.tsv", [], "\t")
    write(f"{root}/score_manifest.csv", [["path", "name"], ["a/one.tsv", "one"], ["50% +two.tsv", "two"], ["without.tsv", "w"]], ",")
    times = ["2024-01-01T00:00:00.000001Z", "2024-01-01T01:00:00.000001+01:00", "2024-01-01T00:00:00.000002Z"]
    write(f"{root}/covariates.csv", [["ID", "age", "sex", "updated_at"], *[[i, f"4{i}.0", " Male", t] for i, t in enumerate(times)]], ";")
    meta = [[f"v{i}", text, "c", "wide.csv", "d", "binary", "", ""] for i, text in enumerate(ODD_TEXTS)]
    write(f"{root}/phenotype_metadata.csv", [list(METADATA_COLUMNS), *meta], ";")
    write(f"{root}/wide.csv", [["ID", "250.2", "Note"], [1, "1", "a\nb"], [2, "1.0", "a b"], [2, "", "NA"]], ";")
    return root


def test_a_header_counts_not_the_values(spark, folder):
    got = {r.source_file: (r.has_id, r.has_prs, r.first_missing, r.kept) for r in score_headers(spark, f"{folder}/scores_root").collect()}
    assert got == {
        "a/one.tsv": (True, True, None, True), "50% +two.tsv": (True, True, None, True), "nulls.tsv": (True, True, None, True),
        "without.tsv": (True, False, "PRS", False), "empty.tsv": (False, False, "ID", False),
    }


def test_report_of_every_column(spark, folder):
    got = {(r.file_name, r.column_name): (r.n_rows, r.n_missing, r.n_distinct) for r in column_report(spark, folder).collect()}
    assert got["a/one.tsv", "PRS"] == (3, 1, 2) and got["50% +two.tsv", "PRS"] == (2, 0, 1) and got["nulls.tsv", "PRS"] == (2, 2, 0)
    assert not any(name in ("without.tsv", "empty.tsv") for name, _ in got)
    assert got["phenotype_metadata.csv", "description"] == (len(ODD_TEXTS), 2, 7)
    assert got["covariates.csv", "updated_at"] == (3, 0, 2)
    assert got["wide.csv", "250.2"] == (3, 1, 2) and got["wide.csv", "Note"] == (3, 1, 2) and got["wide.csv", "ID"] == (3, 0, 2)


def test_tables_of_the_files(spark, folder):
    study = StudyFiles(spark, folder)
    scores = {(r.score_name, r.participant_id): r.prs for r in score_clean(study.score_value).collect()}
    assert scores == {("one", 1): 0.5, ("one", 2): 1.0, ("one", 3): None, ("two", 1): 0.0, ("two", 2): 0.0}
    assert sorted(r.description or "" for r in study.phenotype_meta.collect()) == sorted(ODD_TEXTS)
    assert [(r.participant_id, r.age, r.sex, r.bmi) for r in study.participant.orderBy("participant_id").collect()] == [(i, 40.0 + i, " Male", None) for i in range(3)]
    cells = {(r.class_file, r.participant_id, r.variable, r.cell) for r in study.phenotype_cell.collect()}
    assert ("wide.csv", 1, "Note", "a\nb") in cells and ("wide.csv", 2, "250.2", "") in cells and len(cells) == 6


def test_metadata_without_a_required_column_is_an_error(spark, folder):
    write(f"{folder}/phenotype_metadata.csv", [[c for c in METADATA_COLUMNS if c != "domain"]], ";")
    with pytest.raises(ValueError, match="domain"):
        column_report(spark, folder)
