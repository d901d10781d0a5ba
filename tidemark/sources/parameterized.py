"""Configured query texts run with bound parameters instead of spliced text.

A job configuration may carry its own SQL.  Table references are written as
``IDENTIFIER(:name)`` and dates as ``:name`` markers; tables are registered as
temporary views under generated names, and every value is bound by Spark's
parameterized ``spark.sql(sql, args)``, so no value is ever pasted into the
query text.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def parameterized_query(spark: SparkSession, sql: str, tables: Mapping[str, DataFrame],
                        params: Mapping[str, Any] | None = None) -> DataFrame:
    """Run ``sql`` with ``tables`` bound to ``IDENTIFIER(:name)`` markers and ``params`` to ``:name`` markers."""
    args: dict[str, Any] = dict(params or {})
    suffix = uuid.uuid4().hex[:8]
    for name, df in tables.items():
        view = f"__tm_{name}_{suffix}"
        df.createOrReplaceTempView(view)
        args[name] = view
    return spark.sql(sql, args=args)
