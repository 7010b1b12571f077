"""Readers: only a confirmed absence counts as missing; every other read error fails."""

import os

import pytest

from keyfold.schema import TARGET_SCHEMA
from keyfold.sources.parquet import read_period_path, read_target_or_empty
from keyfold.sources.snapshot import snapshot
from keyfold.sources.tables import TripTables
from keyfold.sources.workspace import new_work_folder, path_exists


def test_missing_period_path_is_none(spark, data_dir):
    template = f"{data_dir}/sf0.001/no_such_{{period}}.parquet"
    assert read_period_path(spark, template, "2030-01") is None
    found = read_period_path(spark, f"{data_dir}/sf0.001/trip_{{period}}.parquet", "batch")
    assert found.count() > 0


def test_absent_target_is_empty_and_typed(spark):
    df = read_target_or_empty(spark, new_work_folder(spark, "test-absent"))
    assert df.count() == 0 and df.schema == TARGET_SCHEMA


def test_unreadable_target_fails(spark):
    folder = new_work_folder(spark, "test-unreadable").replace("file:", "")
    os.makedirs(folder)
    # A made-up damaged part file: not Parquet at all.
    with open(f"{folder}/part-00000.parquet", "w") as fh:
        fh.write("this is not parquet")
    with pytest.raises(Exception):
        read_target_or_empty(spark, folder).collect()


def test_snapshots_are_released(spark, data_dir):
    target = TripTables(spark, f"{data_dir}/sf0.001").target()
    with snapshot(target) as held:
        assert held.is_cached and held.count() == target.count()
    assert not held.is_cached
    with snapshot(target, "reliable") as copy:
        folder = copy.inputFiles()[0].rsplit("/", 1)[0]
        assert copy.count() == target.count() and path_exists(spark, folder)
    assert not path_exists(spark, folder)
