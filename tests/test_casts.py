"""Typing of delivered values: safe, strict and lenient casts, the partial type map and rejects."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemark.functions import casts


def _one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_safe_decimal_rounds_half_to_even_and_nulls_the_unusable(spark):
    cases = {
        "1.5": Decimal("1.500000000"),
        "0.0000000025": Decimal("0.000000002"),
        "0.0000000035": Decimal("0.000000004"),
        "-0.0000000025": Decimal("-0.000000002"),
        "9999999999999999999": Decimal("9999999999999999999.000000000"),
        " 10.15 ": Decimal("10.150000000"),
        "1.5E+02": Decimal("150.000000000"),
        "1e19": None, "1e21": None, "abc": None, "Infinity": None, "NaN": None, "": None, "-": None, None: None,
    }
    rows = _one_col(spark, list(cases)).select("v", casts.cast_decimal_safe(F.col("v")).alias("x")).collect()
    assert {r.v: r.x for r in rows} == cases


def test_lenient_dates_accept_the_listed_layouts_only(spark):
    good = ["2024-01-05", "2024-01-05 10:00:00", "1/5/2024", "01/05/2024", "20240105"]
    bad = ["2024-02-30", "2026-13-01", "junk", "", "N/A", None]
    rows = _one_col(spark, good + bad).select("v", casts.cast_date_lenient(F.col("v")).alias("d")).collect()
    got = {r.v: r.d for r in rows}
    assert all(got[g] == dt.date(2024, 1, 5) for g in good)
    assert all(got[b] is None for b in bad)


def test_strict_decimal_raises_on_malformed_text(spark):
    df = _one_col(spark, ["1.25", None, "abc"])
    with pytest.raises(Exception, match="cannot cast"):
        df.select(casts.cast_decimal_strict(F.col("v"))).collect()
    ok = _one_col(spark, ["1.25", None]).select(casts.cast_decimal_strict(F.col("v")).alias("x")).collect()
    assert [r.x for r in ok] == [Decimal("1.250000000000000000"), None]


def test_strict_decimal_overflow_raises_at_default_scale(spark):
    with pytest.raises(Exception, match="cannot cast"):
        _one_col(spark, ["1e21"]).select(casts.cast_decimal_strict(F.col("v"))).collect()


def test_strict_int_truncates_doubles_and_rejects_text_and_nan(spark):
    d = spark.createDataFrame([(1.9,), (-1.9,), (None,)], "v double")
    assert [r.x for r in d.select(casts.typed_column(F.col("v"), "int64").alias("x")).collect()] == [1, -1, None]
    with pytest.raises(Exception, match="cannot cast"):
        _one_col(spark, ["1.9"]).select(casts.typed_column(F.col("v"), "int64")).collect()
    with pytest.raises(Exception, match="cannot cast"):
        spark.createDataFrame([(float("nan"),)], "v double").select(casts.typed_column(F.col("v"), "int64")).collect()


def test_int32_overflow_fails_the_run(spark):
    d = spark.createDataFrame([(2**40,)], "v bigint")
    with pytest.raises(Exception, match="cannot cast"):
        d.select(casts.typed_column(F.col("v"), "int32")).collect()


def test_enforce_schema_keeps_order_ignores_absent_and_leaves_others(spark):
    df = spark.createDataFrame([("2024-01-05", "7", "x")], "d string, n string, other string")
    out = casts.enforce_schema(df, {"n": "int32", "d": "date", "missing": "bignumeric"})
    assert out.columns == ["d", "n", "other"]
    assert out.schema["d"].dataType.simpleString() == "date"
    assert out.schema["n"].dataType.simpleString() == "int"
    assert out.schema["other"].dataType.simpleString() == "string"
    assert out.first().asDict() == {"d": dt.date(2024, 1, 5), "n": 7, "other": "x"}


def test_string_names_keep_null_and_booleans_read_false_as_false(spark):
    df = spark.createDataFrame([("false",), (None,)], "v string")
    assert [r.x for r in df.select(casts.typed_column(F.col("v"), "bool").alias("x")).collect()] == [False, None]
    assert [r.x for r in df.select(casts.typed_column(F.col("v"), "str").alias("x")).collect()] == ["false", None]


def test_cast_rejects_counts_each_rejected_text(spark):
    # Made-up delivered values, including repeats and a NULL that is not a reject.
    df = spark.createDataFrame(
        [("2024-01-05", "1.5"), ("N/A", "abc"), ("N/A", "abc"), (None, None), ("2024-02-30", "NaN")],
        "report_date string, revenue string",
    )
    rows = casts.cast_rejects(df, {"report_date": "date", "revenue": "bignum"}).collect()
    got = {(r.column_name, r.value): r.n for r in rows}
    assert got == {
        ("report_date", "N/A"): 2, ("report_date", "2024-02-30"): 1, ("revenue", "abc"): 2, ("revenue", "NaN"): 1,
    }
