"""The one-pass replay equals running one automatic load per simulated day."""

from __future__ import annotations

import datetime as dt

from tests.compare import assert_same_rows
from tidemark.plans import replay
from tidemark.sources.tables import SourceTables


def test_replay_equals_the_day_by_day_loop(spark, sf001):
    first, last = dt.date(2026, 7, 2), dt.date(2026, 7, 16)
    fast = replay.replay_line_loads(SourceTables(spark, sf001), first, last)
    slow = replay.replay_by_running_loads(spark, sf001, first, last)
    assert slow.count() > 0
    assert_same_rows(fast, [tuple(r) for r in slow.collect()])


def test_replay_never_looks_back(spark, sf001):
    from pyspark.sql import functions as F

    gaps = replay.replay_gap_report(spark, sf001)
    assert gaps.count() > 0
    assert gaps.where(F.col("replay_rows") > F.col("full_rows")).count() == 0
