"""Loads on catalog tables equal those on folders; staging keeps what each job's mode says."""

from __future__ import annotations

import datetime as dt

import pytest

from tidemark.plans.catalog_loads import new_database
from tidemark.plans.daily import fresh_warehouse
from tidemark.plans.loads import DATED_JOBS, GoldTable, incremental_load, run_daily_load
from tidemark.sources.catalog import CatalogSourceTables, CatalogWarehouse, register_feeds
from tidemark.sources.sinks import read_table, write_staging
from tidemark.sources.tables import SourceTables

JOBS = ("line", "sku", "metadata")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_runs_on_catalog_tables_equal_one_load_into_folders(spark, sf001):
    database = new_database(spark, "test")
    register_feeds(spark, sf001, database)
    tables, warehouse, folders = CatalogSourceTables(spark, database), CatalogWarehouse(database), fresh_warehouse(spark, "t-catalog")
    run_daily_load(spark, tables, warehouse, JOBS, end="2026-12-01")
    first = {n: _rows(warehouse.read_staging(spark, DATED_JOBS[n].table)) for n in JOBS}
    run_daily_load(spark, tables, warehouse, JOBS)
    second = {n: _rows(warehouse.read_staging(spark, DATED_JOBS[n].table)) for n in JOBS}
    assert {r.status for r in run_daily_load(spark, tables, warehouse, JOBS).collect()} == {"skipped"}
    run_daily_load(spark, SourceTables(spark, sf001), folders, JOBS)
    for name in JOBS:
        table = DATED_JOBS[name].table
        assert _rows(warehouse.read(spark, table)) == _rows(folders.read(spark, table))
        assert _rows(warehouse.read_staging(spark, table)) == second[name]
        assert set(first[name]).issubset(second[name]) == (DATED_JOBS[name].staging_mode == "append")
    # A backfill replaces the dates of its window and changes nothing else.
    before = _rows(warehouse.read(spark, DATED_JOBS["line"].table))
    incremental_load(spark, DATED_JOBS["line"], tables, warehouse, start="2026-09-30", end="2026-10-11")
    assert _rows(warehouse.read(spark, DATED_JOBS["line"].table)) == before


def test_catalog_partitions_may_lack_a_date_and_keep_old_files_readable(spark):
    table = GoldTable("notes", ("report_date", "k"), "report_date date, k int")
    warehouse, day = CatalogWarehouse(new_database(spark, "test")), dt.date(2026, 1, 1)
    warehouse.prepare_gold(spark.createDataFrame([(day, 1), (None, 2)], table.schema), table)()
    old = warehouse.read(spark, table)
    old_files = old.inputFiles()
    commit = warehouse.prepare_gold(spark.createDataFrame([(None, 3), (dt.date(2026, 1, 2), 4)], table.schema), table)
    assert {tuple(r) for r in warehouse.read(spark, table).collect()} == {(day, 1), (None, 2)}
    commit()
    assert {tuple(r) for r in warehouse.read(spark, table).collect()} == {(day, 1), (None, 3), (dt.date(2026, 1, 2), 4)}
    assert spark.read.parquet(*old_files).count() == 2


def test_staging_modes_on_folders(spark, tmp_path):
    path, batch = str(tmp_path / "staging"), spark.createDataFrame([(1,), (2,)], "k int")
    write_staging(batch, path)
    _, staged = write_staging(batch.where("k = 1"), path)
    assert read_table(spark, path).count() == 3 and staged.count() == 1
    _, staged = write_staging(batch, path, mode="overwrite")
    assert read_table(spark, path).count() == staged.count() == 2
    with pytest.raises(ValueError, match="unknown staging mode"):
        write_staging(batch, path, mode="merge")
