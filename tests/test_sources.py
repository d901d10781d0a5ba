"""Sources and sinks: table scans, CSV export round trips and safe replacement."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql.types import StructType

from tidemark.sources.sinks import export_table, overwrite_table, read_export, read_table
from tidemark.sources.tables import scan_table

DDL = "report_date date, line_id bigint, line_name string, spend decimal(38,6)"


def test_csv_export_round_trips_awkward_text(spark, tmp_path):
    # Made-up names with separators, quotes, line breaks, markup, Unicode and padding.
    rows = [
        (dt.date(2026, 7, 1), 1, 'Line <1> & "co", west', Decimal("1.500000")),
        (dt.date(2026, 7, 2), 2, "multi\nline 東雲 ", Decimal("0.000001")),
        (dt.date(2026, 7, 3), 3, None, None),
        (dt.date(2026, 7, 4), 4, "", Decimal("-2.250000")),
    ]
    df = spark.createDataFrame(rows, DDL)
    path = str(tmp_path / "export")
    export_table(df, path)
    header = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert header
    with open(os.path.join(path, sorted(header)[0]), encoding="utf-8") as fh:
        assert fh.readline().strip() == "report_date,line_id,line_name,spend"
    back = read_export(spark, path, StructType.fromDDL(DDL))
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows, key=lambda r: r[1])


def test_export_replaces_an_earlier_export(spark, tmp_path):
    path = str(tmp_path / "export")
    export_table(spark.createDataFrame([(dt.date(2026, 7, 1), 1, "a", Decimal("1"))], DDL), path)
    export_table(spark.createDataFrame([(dt.date(2026, 7, 2), 2, "b", Decimal("2"))], DDL), path)
    back = read_export(spark, path, StructType.fromDDL(DDL)).collect()
    assert [r.line_id for r in back] == [2]


def test_overwrite_from_the_same_table_and_scan_by_path(spark, tmp_path):
    path = str(tmp_path / "t")
    overwrite_table(spark.createDataFrame([(1, "x"), (2, "y")], "k int, v string"), path)
    table = read_table(spark, path)
    overwrite_table(table.where("k = 2"), path)
    assert [tuple(r) for r in scan_table(spark, path).collect()] == [(2, "y")]
