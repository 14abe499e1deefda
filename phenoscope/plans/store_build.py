"""The whole results store from a study's results folder.

The folder holds files under their plain names:

* association results, ``;`` separated, with the run's parameters in the name
  (``<score>_regression_<label>_<k>groups_<withInter|noInter>.csv``);
* ``<score>_percentiles.csv``, ``,`` separated, from the percentile scan;
* ``disease_prevalence.csv`` and ``cohort_distribution.csv``, ``;`` separated.

Any other .csv file is skipped and listed in the store's ``skipped_files``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phenoscope.functions.columns import RESULT_FILE_PATTERN
from phenoscope.plans.loads import load_gwas_metadata, load_prs_manifest, load_results, load_runs, load_targets
from phenoscope.plans.phewas import read_result_files
from phenoscope.sinks.schema import RESULTS_STORE
from phenoscope.sinks.store import Store
from phenoscope.sources.files import files_in, read_files
from phenoscope.sources.tables import Study

PERCENTILES = "_percentiles.csv"
COHORT_FILES = {"disease_prevalence": "disease_prevalence.csv", "cohort_distribution": "cohort_distribution.csv"}


def load_table_files(store: Store, table: str, paths: list[str], sep: str) -> None:
    """Upsert the rows of files that have the columns of a store table; all of its key columns must be there."""
    rules = RESULTS_STORE[table]
    rows = read_files(store.spark, paths, rules.columns, sep, rules.key)
    store.load(table, rows.select(*rules.schema.names).distinct())


def load_results_folder(store: Store, folder: str) -> None:
    """Load every file of a results folder; loading it again changes no row."""
    spark = store.spark
    names = {path.rsplit("/", 1)[1]: path for path in files_in(spark, folder, ".csv")}
    cohort = {table: [names.pop(name)] for table, name in COHORT_FILES.items() if name in names}
    percentiles = [names.pop(name) for name in sorted(names) if name.endswith(PERCENTILES)]
    matches = [name for (name,) in spark.createDataFrame([(n,) for n in names], "name string").where(F.col("name").rlike(RESULT_FILE_PATTERN)).collect()]
    results = read_result_files(spark, [names.pop(name) for name in sorted(matches)])
    load_runs(store, results)
    load_results(store, results)
    load_table_files(store, "prevalence", percentiles, ",")
    for table, paths in cohort.items():
        load_table_files(store, table, paths, ";")
    store.overwrite("skipped_files", spark.createDataFrame([(n,) for n in sorted(names)], "file_name string"))


def build_store(spark: SparkSession, study: Study, results_folder: str, root: str) -> Store:
    """Create or update the store under ``root`` from the study's tables and its results folder."""
    store = Store(spark, root)
    store.create()
    load_targets(store, study.phenotype_meta, study.phenotype_cell)
    load_prs_manifest(store, study.score_manifest, study.score_value)
    load_gwas_metadata(store, study.gwas_source)
    load_results_folder(store, results_folder)
    return store


def table_sizes(store: Store) -> DataFrame:
    """(table_name, n_rows) of every table of the results store."""
    counts = [store.read(table).agg(F.count("*").alias("n_rows")).select(F.lit(table).alias("table_name"), "n_rows") for table in RESULTS_STORE]
    return reduce(DataFrame.unionByName, counts)
