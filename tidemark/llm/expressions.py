"""Helpers for long column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is computed once.

    The optimiser may put a column's definition in place of its name.  Inside
    a lambda it would then run for every element; the argument of a lambda
    can't be replaced.
    """
    return F.transform(F.array(value), then)[0]
