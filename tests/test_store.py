"""The results store: declared columns, writes that stop part way, keys that move, and loads from plainly named files."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest

from phenoscope.plans import lookups, store_build
from phenoscope.sinks.schema import RESULTS_STORE
from phenoscope.sinks.store import Store
from phenoscope.sources import files


@pytest.fixture
def store(spark):
    return Store(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def prevalence(spark, *rows):
    return spark.createDataFrame(list(rows), "target_code string, target_class string, sex string, prevalence double")


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_a_table_reads_before_its_first_row(spark, store):
    for table, declared in RESULTS_STORE.items():
        assert store.read(table).schema == declared.schema and store.read(table).count() == 0
    empty = store.read("phewas_result")
    store.load("phewas_result", empty)
    assert store.exists("phewas_result") and store.read("phewas_result").schema == empty.schema
    full = empty.unionByName(spark.createDataFrame([("r", "250.2", "s")], "run_id string, target_code string, prs_name string"), allowMissingColumns=True)
    store.load("phewas_result", full)
    store.load("phewas_result", empty)
    assert rows_of(store.read("phewas_result")) == rows_of(full)
    assert lookups.StoreTables(store).gwas.count() == 0


def test_a_stopped_write_loses_nothing(spark, store):
    store.load("disease_prevalence", prevalence(spark, ("a", "c", "male", 0.1)))
    current = store.current("disease_prevalence")
    part_way = current.replace("00000001", "00000002")
    shutil.copytree(current, part_way)
    os.remove(f"{part_way}/_SUCCESS")
    assert store.current("disease_prevalence") == current
    store.load("disease_prevalence", prevalence(spark, ("b", "c", "both", 0.2)))
    assert store.current("disease_prevalence").endswith("00000003")
    assert rows_of(store.read("disease_prevalence")) == [("a", "c", "male", 0.1), ("b", "c", "both", 0.2)]


def test_a_key_may_change_its_partition(spark, store):
    schema = "k string, part string, v double"
    store.upsert("t", spark.createDataFrame([("a", "p1", 1.0), (None, "p1", 2.0)], schema), ["k"], partition_by=["part"])
    store.upsert("t", spark.createDataFrame([("a", "p2", 1.0), (None, "p1", 3.0)], schema), ["k"], partition_by=["part"])
    assert rows_of(store.read("t").select("k", "part", "v")) == [("a", "p2", 1.0), (None, "p1", 3.0)]


def test_old_versions_go_only_if_this_store_wrote_them(spark, store):
    for value in (0.1, 0.2):
        Store(spark, store.root).load("disease_prevalence", prevalence(spark, ("a", "c", "male", value)))
    for value in (0.3, 0.4, 0.5, 0.6):
        store.load("disease_prevalence", prevalence(spark, ("a", "c", "male", value)))
    assert sorted(os.listdir(store.path("disease_prevalence"))) == [f"version-{n:08d}" for n in (1, 2, 5, 6)]
    assert rows_of(store.read("disease_prevalence")) == [("a", "c", "male", 0.6)]


@pytest.mark.parametrize("row", [("a", "c", "men", 0.1), ("a", None, "male", 0.1), ("a", "c", "male", None)])
def test_rows_that_break_a_rule_are_not_loaded(spark, store, row):
    store.load("disease_prevalence", prevalence(spark, ("a", "c", "male", 0.1)))
    with pytest.raises(ValueError, match="constraint"):
        store.load("disease_prevalence", prevalence(spark, row))
    assert rows_of(store.read("disease_prevalence")) == [("a", "c", "male", 0.1)]


def test_files_are_read_by_their_own_headers(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    made = {"a.csv": 'x;y;text\n1;2.5;"say ""hi""; bye"\n', "b.csv": "﻿text;x\n;7\n", "empty.csv": "", "_hidden.csv": "x\n1\n"}
    for name, content in made.items():
        with open(f"{folder}/{name}", "w", encoding="utf-8") as f:
            f.write(content)
    paths = files.files_in(spark, folder, ".csv")
    assert [p.rsplit("/", 1)[1] for p in paths] == ["a.csv", "b.csv", "empty.csv"]
    got = files.read_files(spark, paths, "x int, y double, text string", ";").drop("file_time")
    assert rows_of(got) == [(1, 2.5, 'say "hi"; bye', "a.csv"), (7, None, None, "b.csv")]
    with pytest.raises(ValueError, match="b.csv has no column y"):
        files.read_files(spark, paths[:2], "x int, y double", ";", required=["y"])
    assert files.read_files(spark, [], "x int", ";").count() == 0
