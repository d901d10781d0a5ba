"""Load windows, partition commits and the keyed upsert contract."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tidemark.operators.upsert import upsert
from tidemark.operators.window import UNBOUNDED, common_end_date, load_window, source_max_dates
from tidemark.sources.sinks import commit_partitions, read_table


def D(day: int) -> dt.date:
    return dt.date(2024, 1, day)


def _dates(spark, days):
    return spark.createDataFrame([(D(d),) for d in days], "report_date date")


CASES = [
    # gold max, source maxima, override, expected (start, end), should_load
    (20, (30, 28), {}, (D(20), D(29)), True),
    (27, (30, 28), {}, (D(27), D(29)), True),
    (28, (30, 28), {}, (D(28), D(29)), False),
    (30, (30, 28), {}, (D(30), D(29)), False),
    (20, (30, 28), {"end": D(25)}, (D(20), D(25)), True),
    (28, (30, 28), {"start": D(10)}, (D(10), D(29)), True),
    (None, (30, 28), {}, (None, D(29)), True),
    (20, (30, None), {}, (D(20), None), False),
]


@pytest.mark.parametrize("gold_max, maxima, override, expected, load", CASES)
def test_load_window_cases(spark, gold_max, maxima, override, expected, load):
    gold = _dates(spark, [gold_max]) if gold_max else None
    sources = {f"s{i}": _dates(spark, [m] if m else []) for i, m in enumerate(maxima)}
    w = load_window(spark, gold, sources, **override).first()
    assert (w.start_date, w.end_date) == expected
    assert w.should_load is load


def test_unbounded_start_ignores_gold(spark):
    w = load_window(spark, _dates(spark, [20]), {"s": _dates(spark, [30])}, start=UNBOUNDED).first()
    assert (w.start_date, w.end_date, w.should_load) == (None, D(31), True)


def test_common_end_is_null_when_any_source_is_empty(spark):
    m = source_max_dates({"a": _dates(spark, [30]), "b": _dates(spark, [])})
    assert common_end_date(m).first().end_date is None


def test_upsert_replaces_inserts_and_keeps_null_keys_apart(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "k int, v string")
    batch = spark.createDataFrame([(2, "B"), (3, "D"), (None, "C")], "k int, v string")
    once = upsert(target, batch, ["k"])
    assert sorted(once.collect(), key=str) == sorted([(1, "a"), (2, "B"), (3, "D"), (None, "C")], key=str)
    twice = upsert(once, batch, ["k"])
    assert sorted(twice.collect(), key=str) == sorted(once.collect(), key=str)
    empty = upsert(once, batch.limit(0), ["k"])
    assert sorted(empty.collect(), key=str) == sorted(once.collect(), key=str)


def test_upsert_fails_on_repeated_batch_key(spark):
    target = spark.createDataFrame([(1, "a")], "k int, v string")
    batch = spark.createDataFrame([(2, "B"), (2, "X")], "k int, v string")
    with pytest.raises(Exception, match="repeated key"):
        upsert(target, batch, ["k"]).collect()


def test_commit_rewrites_only_touched_partitions(spark, tmp_path):
    path = str(tmp_path / "t")
    schema = "report_date date, k int, v string"
    commit_partitions(spark.createDataFrame([(D(1), 1, "a"), (D(2), 2, "b")], schema), path, "report_date")
    untouched = sorted(os.listdir(os.path.join(path, "report_date=2024-01-01")))
    commit_partitions(spark.createDataFrame([(D(2), 2, "B"), (D(3), 3, "c")], schema), path, "report_date")
    assert sorted(os.listdir(os.path.join(path, "report_date=2024-01-01"))) == untouched
    from pyspark.sql.types import StructType

    rows = read_table(spark, path, StructType.fromDDL(schema)).orderBy("k").collect()
    assert [tuple(r) for r in rows] == [(D(1), 1, "a"), (D(2), 2, "B"), (D(3), 3, "c")]
    # The replaced partition is kept aside, not deleted.
    assert os.path.isdir(os.path.join(path, "_replaced"))


def test_interrupted_swap_is_rolled_forward(spark, tmp_path, monkeypatch):
    from pyspark.sql.types import StructType

    from tidemark.sources import sinks

    path = str(tmp_path / "t")
    schema = "report_date date, k int, v string"
    commit_partitions(spark.createDataFrame([(D(1), 1, "a"), (D(2), 2, "b"), (D(2), 22, "keep")], schema), path,
                      "report_date")
    real_rename = sinks._rename
    calls = {"n": 0}

    def crash_after_moving_aside(spark_, src, dst):
        # Stop the driver right after the old partition was moved aside.
        real_rename(spark_, src, dst)
        calls["n"] += 1
        if "/_replaced/" in dst:
            raise KeyboardInterrupt("simulated driver crash")

    monkeypatch.setattr(sinks, "_rename", crash_after_moving_aside)
    new_day2 = spark.createDataFrame([(D(2), 2, "B"), (D(2), 22, "keep")], schema)
    with pytest.raises(KeyboardInterrupt):
        commit_partitions(new_day2, path, "report_date")
    monkeypatch.setattr(sinks, "_rename", real_rename)
    assert not os.path.isdir(os.path.join(path, "report_date=2024-01-02"))
    assert sinks.recover_partitions(spark, path)
    rows = read_table(spark, path, StructType.fromDDL(schema)).orderBy("k").collect()
    assert [tuple(r) for r in rows] == [(D(1), 1, "a"), (D(2), 2, "B"), (D(2), 22, "keep")]
    assert sinks.recover_partitions(spark, path) == []
