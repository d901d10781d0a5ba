"""Properties: the upsert agrees with a plain model; gold reads touch only the window's partitions."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.operators.upsert import upsert
from tidemark.operators.window import window_condition

keys = st.one_of(st.none(), st.integers(min_value=0, max_value=6))
rows = st.lists(st.tuples(keys, st.text(alphabet="abc", max_size=2)), max_size=8)


def model(target, batch):
    batch_keys = {k for k, _ in batch}
    return sorted([r for r in target if r[0] not in batch_keys] + list(batch), key=repr)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=rows, batch=rows)
def test_upsert_matches_the_model(spark, target, batch):
    unique_batch = list({k: (k, v) for k, v in batch}.values())
    t = spark.createDataFrame(target, "k int, v string")
    b = spark.createDataFrame(unique_batch, "k int, v string")
    got = sorted((tuple(r) for r in upsert(t, b, ["k"]).collect()), key=repr)
    assert got == model(target, unique_batch)


def test_gold_reads_prune_to_the_window(spark, tmp_path):
    path = str(tmp_path / "gold")
    days = [(dt.date(2024, 1, d), d) for d in range(1, 11)]
    spark.createDataFrame(days, "report_date date, v int").write.partitionBy("report_date").parquet(path)
    gold = spark.read.schema("v int, report_date date").parquet(path)
    q = gold.where(window_condition(F.col("report_date"), dt.date(2024, 1, 3), dt.date(2024, 1, 6)))
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(report_date" in plan and "2024-01-03" in plan and "2024-01-06" in plan
    assert sorted(r.v for r in q.collect()) == [4, 5]
