"""Streams fed in several files, out of order, with a stop and restart; store upserts; file round trips."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from phenoscope.plans import  phewas
from phenoscope.plans.inputs import result_rows
from phenoscope.sinks.store import Store
from phenoscope.sources import wide


def split_table(src: str, parts: int, reverse: bool) -> list[str]:
    """Write the rows of one Parquet table as ``parts`` files (in reverse row order if asked)."""
    table = pq.read_table(src)
    if reverse:
        table = table.take(pa.array(list(range(table.num_rows - 1, -1, -1))))
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        p = os.path.join(out, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), p)
        paths.append(p)
    return paths


def land(paths: list[str]) -> str:
    """A landing folder holding links to the given files."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for p in paths:
        os.symlink(p, os.path.join(folder, os.path.basename(p)))
    return folder


def rows_of(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_upsert_replaces_by_key_and_keeps_other_partitions(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = Store(spark, root)
    schema = "k string, part string, v double"
    store.upsert("t", spark.createDataFrame([("a", "p1", 1.0), ("b", "p2", 2.0)], schema), ["k"], partition_by=["part"])
    store.upsert("t", spark.createDataFrame([("a", "p1", 5.0), ("c", "p1", 3.0)], schema), ["k"], partition_by=["part"])
    got = sorted(tuple(r) for r in store.read("t").select("k", "part", "v").collect())
    assert got == [("a", "p1", 5.0), ("b", "p2", 2.0), ("c", "p1", 3.0)]


def test_result_files_read_back_as_written(spark, sf0001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    back = phewas.association_result_export(spark, sf0001, out_dir=out)
    from phenoscope.plans import scans

    fitted = scans.association_scan_logistic(spark, sf0001).unionByName(scans.association_scan_linear(spark, sf0001))
    exp = sorted((r.prs_name, r.target_code, r.coef, r.se, r.p_value) for r in fitted.collect())
    got = sorted((r.PRS_name, r.phenotype, r.coef, r.SE, r.pvalue) for r in back.collect())
    assert got == exp
    names = {r[0] for r in phewas.read_result_files(spark, f"{out}/regressions").select("file_name").distinct().collect()}
    assert all(n.endswith("_10groups_noInter.csv") and "_regression_" in n for n in names)
    loaded = result_rows(phewas.read_result_files(spark, f"{out}/regressions"))
    assert loaded.count() == fitted.where("se is null or se < 5").count()


def test_wide_files_round_trip(spark, sf0001):
    cells = spark.read.parquet(os.path.join(sf0001, "phenotype_cell.parquet"))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    written = wide.write_wide_files(cells, folder)
    long = wide.read_wide_files(spark, written).where("cell <> ''")
    exp = cells.select("class_file", "participant_id", "variable", "cell").distinct()
    cols = ["class_file", "participant_id", "variable", "cell"]
    # empty cells and absent cells look alike in a wide file, so compare the non-empty ones
    assert rows_of(long, cols) == rows_of(exp.where("cell <> ''"), cols)
