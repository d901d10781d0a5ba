"""HTML text helpers for the verification report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def escape_html(col: Column) -> Column:
    """Replace ``&``, ``<`` and ``>`` with entities (``&`` first); other text is unchanged."""
    return F.replace(F.replace(F.replace(col, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")), F.lit(">"), F.lit("&gt;"))


def cell_text(col: Column) -> Column:
    """Plain text of a value for a table cell: dates as yyyy-MM-dd, decimals at full scale, NULL empty."""
    return F.coalesce(escape_html(col.cast("string")), F.lit(""))


def wrap(tag: str, inner: Column) -> Column:
    return F.concat(F.lit(f"<{tag}>"), inner, F.lit(f"</{tag}>"))
