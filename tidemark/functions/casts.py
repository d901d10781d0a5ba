"""Column typing for delivered feeds.

A load job may declare a partial ``{column: type name}`` map.  Declared
columns are replaced in place (column order is kept), undeclared columns pass
through and declared columns that are absent are ignored.  The type names are
those used in the job configurations:

* ``bignumeric`` - exact decimal, ``decimal(38, 18)``; malformed input aborts
  the run;
* ``bignum``     - decimal rounded half-to-even to 9 places; malformed,
  non-finite or oversized input (magnitude at or above 10^19) becomes NULL;
* ``date``       - lenient date parsing over several layouts; anything else
  becomes NULL;
* anything else  - a strict cast to the named type (see ``TYPE_NAMES``),
  failing the run on any value that cannot convert; unknown names are read
  as Spark DDL types.

Every cast is a native Catalyst expression.  Strict casts raise through
``raise_error`` rather than relying on the session's ANSI setting, so a bad
value fails the run whatever the session configuration.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, _parse_datatype_string

# Type names of the job configurations mapped to Spark SQL types.
TYPE_NAMES: dict[str, str] = {
    "int": "bigint",
    "int64": "bigint",
    "Int64": "bigint",
    "int32": "int",
    "Int32": "int",
    "float": "double",
    "float64": "double",
    "float32": "float",
    "str": "string",
    "string": "string",
    "object": "string",
    "category": "string",
    "bool": "boolean",
    "boolean": "boolean",
    "datetime64[ns]": "timestamp_ntz",
}

# Date layouts accepted by the lenient date cast, tried in this order.
DATE_LAYOUTS: tuple[str, ...] = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "M/d/yyyy", "yyyyMMdd")

SAFE_DECIMAL_SCALE = 9
# Intermediate type of the safe decimal cast: 19 integer digits, so any
# magnitude at or above 10^19 overflows to NULL, and 19 fractional digits so
# the half-to-even rounding to 9 places sees the delivered digits.
_SAFE_DECIMAL_WIDE = DecimalType(38, 19)


def resolve_type(type_name: str) -> DataType:
    """The Spark type for a configured type name (other than the three special ones)."""
    return _parse_datatype_string(TYPE_NAMES.get(type_name, type_name))


def _fail_if(bad: Column, message: Column | str, value: Column) -> Column:
    msg = message if isinstance(message, Column) else F.lit(message)
    return F.when(bad, F.raise_error(msg)).otherwise(value)


def cast_strict(col: Column, data_type: DataType | str, label: str = "value") -> Column:
    """Cast ``col`` to ``data_type``; a non-NULL value that cannot convert fails the run."""
    dt = resolve_type(data_type) if isinstance(data_type, str) else data_type
    typed = col.try_cast(dt)
    msg = F.concat(F.lit(f"cannot cast {label} to {dt.simpleString()}: "), col.cast("string"))
    return _fail_if(col.isNotNull() & typed.isNull(), msg, typed)


def cast_decimal_strict(col: Column, scale: int = 18, label: str = "value") -> Column:
    """``bignumeric``: exact ``decimal(38, scale)``; NULL stays NULL, malformed input raises."""
    return cast_strict(col, DecimalType(38, scale), label)


def cast_decimal_safe(col: Column) -> Column:
    """``bignum``: decimal text rounded half-to-even to 9 places; anything unusable is NULL.

    Surrounding spaces and exponent notation are accepted.  ``NaN``,
    infinities, empty or malformed text and magnitudes at or above 10^19
    give NULL.
    """
    wide = F.trim(col.cast("string")).try_cast(_SAFE_DECIMAL_WIDE)
    return F.bround(wide, SAFE_DECIMAL_SCALE).cast(DecimalType(38, SAFE_DECIMAL_SCALE))


def cast_date_lenient(col: Column, layouts: Sequence[str] = DATE_LAYOUTS) -> Column:
    """Parse delivered date text with the accepted layouts; time of day is dropped.

    Impossible dates (``2026-02-30``), other text, empty text and NULL give NULL.
    """
    text = col.cast("string")
    parsed = []
    for layout in layouts:
        if "H" in layout:
            parsed.append(F.to_date(F.try_to_timestamp(text, F.lit(layout))))
        else:
            parsed.append(F.try_to_date(text, layout))
    return F.coalesce(*parsed)


def typed_column(col: Column, type_name: str, label: str = "value") -> Column:
    """The cast a declared type name stands for."""
    if type_name == "bignumeric":
        return cast_decimal_strict(col, 18, label)
    if type_name == "bignum":
        return cast_decimal_safe(col)
    if type_name == "date":
        return cast_date_lenient(col)
    return cast_strict(col, resolve_type(type_name), label)


def enforce_schema(df: DataFrame, schema: Mapping[str, str] | None) -> DataFrame:
    """Apply a partial declared type map in one projection, keeping column order."""
    if not schema:
        return df
    present = set(df.columns)
    casts = {name: typed_column(F.col(name), tname, name) for name, tname in schema.items() if name in present}
    return df.withColumns(casts) if casts else df


# Type names whose casts turn unusable values into NULL instead of failing.
SAFE_TYPE_NAMES = ("bignum", "date")


def cast_rejects(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Every delivered value that a safe cast turned into NULL, per column and value.

    Returns ``(column_name, value, n)``: ``value`` is the raw text and ``n``
    the number of input rows carrying it.  NULL inputs are not rejects.  One
    pass: each row is expanded to one (column, raw, typed-is-null) entry per
    checked column, filtered, and counted with a partial aggregation.
    """
    checked = [(name, tname) for name, tname in schema.items() if name in set(df.columns) and tname in SAFE_TYPE_NAMES]
    if not checked:
        return df.sparkSession.createDataFrame([], "column_name string, value string, n bigint")
    entries = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(name).cast("string").alias("value"),
                typed_column(F.col(name), tname, name).isNull().alias("rejected"),
            )
            for name, tname in checked
        ]
    )
    return (
        df.select(F.explode(entries).alias("e"))
        .where(F.col("e.value").isNotNull() & F.col("e.rejected"))
        .groupBy(F.col("e.column_name").alias("column_name"), F.col("e.value").alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
