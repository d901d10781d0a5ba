"""Delivery cut-offs are UTC instants: results do not depend on the session time zone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from tidemark.plans import daily, replay
from tidemark.streaming import runs


def _as_instants(df):
    cols = [F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, TimestampType) else F.col(f.name)
            for f in df.schema.fields]
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.mark.parametrize("job", [
    daily.backfill_line_window, daily.upsert_batch, replay.replay_daily_line_loads, runs.stream_late_arrivals,
])
def test_same_result_in_any_session_zone(spark, sf001, job):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = _as_instants(job(spark, sf001))
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        east = _as_instants(job(spark, sf001))
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        west = _as_instants(job(spark, sf001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == east == west
