"""A study's own files, read by their headers as the tables that the jobs take.

The folder holds ``covariates.csv``, ``phenotype_metadata.csv`` and one wide file for each phenotype class (``;``),
``score_manifest.csv`` (``,``), and below ``scores_root`` the tab-separated score files, at the paths that the manifest
gives. A large file may be a folder of its parts.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phenoscope.functions.columns import parse_number
from phenoscope.sources.files import by_header, files_below, name_below, read_files, text_frames, with_line_breaks
from phenoscope.sources.tables import Study
from phenoscope.sources.wide import ID_COLUMN

SCORES, COVARIATES, METADATA, MANIFEST = "scores_root", "covariates.csv", "phenotype_metadata.csv", "score_manifest.csv"
SCORE_COLUMNS = (ID_COLUMN, "PRS")
METADATA_COLUMNS = ("variable", "description", "target_class", "class_file", "domain", "target_type", "sex", "covariates")
MANIFEST_COLUMNS = ("name", "path", "label", "sex")
REQUIRED_MANIFEST = ("name", "path")

# Columns whose values are compared by value, not as text.
WHOLE, NUMBERS, TIMES = (ID_COLUMN,), ("PRS", "age", "bmi", "pc1", "pc2", "pc3", "pc4"), ("recruited_at", "updated_at")
TEXTS = ("sex", "self_perceived_hs", "assessment_centre", "genotype_batch")
MISSING = ("", "NA", "NaN", "null", "None")

CELLS = "class_file string, participant_id bigint, variable string, cell string, extracted_at timestamp"


def score_headers(spark: SparkSession, root: str) -> DataFrame:
    """The header of every score file below ``root``: source_file, columns, has_id, has_prs, first_missing and kept.

    Only headers are read, so a file counts as complete whatever its values are. A file is set aside at the first
    required column that it lacks; an empty file lacks all.
    """
    files = files_below(spark, root)
    name_of = {paths[0]: name for name, paths in files.items()}
    rows = []
    for names, group in by_header(spark, name_of, "\t").items():
        missing = [c for c in SCORE_COLUMNS if c not in names]
        has = [c in names for c in SCORE_COLUMNS]
        rows += [(name_of[path], list(names), *has, missing[0] if missing else None, not missing) for path in group]
    return spark.createDataFrame(
        sorted(rows), "source_file string, columns array<string>, has_id boolean, has_prs boolean, first_missing string, kept boolean"
    )


class StudyFiles(Study):
    """The tables of a study read from its files, for every job that takes a :class:`Study`.

    Scores are named by the manifest; files that it does not list are not read, and those without an ID or PRS column
    are set aside. Metadata or a manifest without a required column is an error. Where a file has no time of its own,
    the time it was last changed stands for it.
    """

    @cached_property
    def files(self) -> dict[str, list[str]]:
        return files_below(self.spark, self.folder)

    @cached_property
    def score_paths(self) -> list[str]:
        """Files, or their parts, of all scores with the required columns."""
        root = f"{self.folder.rstrip('/')}/{SCORES}"
        kept = {r.source_file for r in score_headers(self.spark, root).where("kept").select("source_file").collect()}
        return [path for name, paths in files_below(self.spark, root).items() if name in kept for path in paths]

    def _read(self, name: str, columns: Sequence[str], sep: str, required: Sequence[str] = ()) -> DataFrame:
        paths = self.files.get(name, [])
        if not paths and required:
            raise FileNotFoundError(f"{self.folder} has no {name}")
        texts = ", ".join(f"`{c}` string" for c in columns)
        return read_files(self.spark, paths, texts, sep, required, bool(with_line_breaks(self.spark, paths)))

    @property
    def phenotype_meta(self) -> DataFrame:
        return self._read(METADATA, METADATA_COLUMNS, ";", METADATA_COLUMNS).select(*METADATA_COLUMNS)

    @property
    def score_manifest(self) -> DataFrame:
        return self._read(MANIFEST, MANIFEST_COLUMNS, ",", REQUIRED_MANIFEST).select(*MANIFEST_COLUMNS)

    @property
    def participant(self) -> DataFrame:
        numbers = [c for c in NUMBERS if c != "PRS"]
        rows = self._read(COVARIATES, [ID_COLUMN, *TEXTS, *numbers, *TIMES], ";", [ID_COLUMN])
        return rows.select(
            F.col(ID_COLUMN).try_cast("bigint").alias("participant_id"),
            *[F.when(~F.col(c).isin("", "NA"), F.col(c)).alias(c) for c in TEXTS],
            *[parse_number(c).alias(c) for c in numbers],
            F.col("recruited_at").try_cast("timestamp").alias("recruited_at"),
            F.coalesce(F.col("updated_at").try_cast("timestamp"), F.col("file_time")).alias("updated_at"),
        )

    @property
    def score_value(self) -> DataFrame:
        root = f"{self.folder.rstrip('/')}/{SCORES}"
        rows = read_files(self.spark, self.score_paths, "ID string, PRS string", "\t", root=root)
        names = self.score_manifest.select(F.col("name").alias("score_name"), F.col("path").alias("file_name")).distinct()
        return rows.join(names, "file_name").select(
            "score_name", F.col(ID_COLUMN).try_cast("bigint").alias("participant_id"), parse_number("PRS").alias("prs"),
            F.col("file_name").alias("source_file"), F.col("file_time").alias("loaded_at"),
        )

    @property
    def phenotype_cell(self) -> DataFrame:
        """Long cells of the phenotype files that the metadata names; those that do not exist give none."""
        listed = {r[0] for r in self.phenotype_meta.select("class_file").distinct().collect()}  # a name for each class
        parts = []
        for names, rows in wide_frames(self.spark, [p for name in sorted(listed & set(self.files)) for p in self.files[name]]):
            if ID_COLUMN not in names:
                continue
            cells = [F.struct(F.lit(c).alias("variable"), F.coalesce(F.col(f"_{i}"), F.lit("")).alias("cell")) for i, c in enumerate(names) if c != ID_COLUMN]
            if cells:
                keys = [name_below(self.spark, self.folder).alias("class_file"), F.col(f"_{names.index(ID_COLUMN)}").try_cast("bigint").alias("participant_id")]
                long = rows.select(*keys, F.col("_metadata.file_modification_time").alias("extracted_at"), F.inline(F.array(*cells)))
                parts.append(long.select("class_file", "participant_id", "variable", "cell", "extracted_at"))
        return reduce(DataFrame.unionByName, parts) if parts else self.spark.createDataFrame([], CELLS)


def wide_frames(spark: SparkSession, paths: Sequence[str], sep: str = ";") -> list[tuple[tuple[str, ...], DataFrame]]:
    """Rows of files by header; only files with line breaks in a text are read by one task each."""
    broken = with_line_breaks(spark, paths)
    whole = [p for p in paths if p in broken]
    return [*text_frames(spark, [p for p in paths if p not in broken], sep), *text_frames(spark, whole, sep, lines_in_text=True)]


def _value(place: int, name: str, typed: bool) -> Column:
    """One text for equal values of a column; text that is no such value stands for itself."""
    text = F.col(f"_{place}")
    value = text
    if name in WHOLE:
        value = text.try_cast("bigint")
    elif typed and name in NUMBERS:
        value = text.try_cast("double") + F.lit(0.0)  # -0.0 becomes 0.0
    elif typed and name in TIMES:
        value = F.unix_micros(text.try_cast("timestamp"))
    return F.coalesce(value.cast("string"), text)


def column_report(spark: SparkSession, folder: str) -> DataFrame:
    """What each column of each file of a study holds: n_rows, n_missing and n_distinct, the other values.

    Numbers and times are compared by value, text exactly. Values are counted before they are counted as distinct, so
    a value that most rows share is no burden. Score files without a required column are left out; metadata without one
    is an error.
    """
    study = StudyFiles(spark, folder)
    study.phenotype_meta, study.score_manifest  # fail early if a required column is absent
    typed = {COVARIATES}
    others = [name for name in study.files if not name.startswith(f"{SCORES}/") and name != MANIFEST]
    sources = [(text_frames(spark, study.score_paths, "\t"), True, f"{folder.rstrip('/')}/{SCORES}")]
    sources += [(wide_frames(spark, study.files[MANIFEST], ","), False, folder)]
    sources += [(wide_frames(spark, [p for n in others if (n in typed) == t for p in study.files[n]]), t, folder) for t in (True, False)]
    parts = []
    for frames, is_typed, root in sources:
        for names, rows in frames:
            columns = dict(reversed([(c, i) for i, c in enumerate(names)]))  # the first of columns with one name
            cells = F.array(*[F.struct(F.lit(c).alias("column_name"), _value(i, c, is_typed).alias("value")) for c, i in columns.items()])
            parts.append(rows.select(name_below(spark, root).alias("file_name"), F.inline(cells)))
    counted = reduce(DataFrame.unionByName, parts).groupBy("file_name", "column_name", "value").agg(F.count("*").alias("n"))
    missing = F.col("value").isNull() | F.col("value").isin(*MISSING)
    return counted.groupBy("file_name", "column_name").agg(
        F.sum("n").alias("n_rows"), F.coalesce(F.sum(F.when(missing, F.col("n"))), F.lit(0)).alias("n_missing"), F.count_if(~missing).alias("n_distinct")
    )
