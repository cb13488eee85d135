"""Column helpers shared by every operator.

Column names in user tables are free text (accents, spaces, dots), so every
reference goes through :func:`c`, which quotes the name.  Floating NaN is
treated as a missing value everywhere: :func:`value` turns it into NULL so
that aggregates skip it instead of being poisoned by it.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FLOATING_TYPES = (T.FloatType, T.DoubleType)
NUMERIC_ROLE = "numerica"
CATEGORICAL_ROLE = "categorica"


def quote(name: str) -> str:
    """Backtick-quote a column name for use inside an expression string."""
    return "`" + name.replace("`", "``") + "`"


def c(name: str) -> Column:
    """A column reference that survives dots, spaces and backticks in the name."""
    return F.col(quote(name))


def is_numeric_type(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.NumericType)


def is_floating_type(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.FloatType, T.DoubleType))


def field_type(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def value(df: DataFrame, name: str, as_double: bool = False) -> Column:
    """The column's value with NaN turned into NULL (floating columns only)."""
    dtype = field_type(df, name)
    col = c(name)
    if is_floating_type(dtype):
        col = F.nanvl(col, F.lit(None).cast(dtype))
    if as_double and not isinstance(dtype, T.DoubleType):
        col = col.cast("double")
    return col


def is_missing(df: DataFrame, name: str) -> Column:
    """True for NULL, and for NaN in floating columns."""
    dtype = field_type(df, name)
    col = c(name)
    if is_floating_type(dtype):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Numeric columns in table order, minus ``exclude``."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields if is_numeric_type(f.dataType) and f.name not in skip]


def string_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and f.name not in skip]


def categorical_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Every non-numeric column: text, booleans, dates and timestamps."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields
            if not is_numeric_type(f.dataType) and f.name not in skip]


def role(dtype: T.DataType) -> str:
    return NUMERIC_ROLE if is_numeric_type(dtype) else CATEGORICAL_ROLE


def nan_to_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace NaN by NULL in the floating columns (all of them by default)."""
    names = columns if columns is not None else [f.name for f in df.schema.fields]
    floating = {n for n in names if is_floating_type(field_type(df, n))}
    if not floating:
        return df
    return df.select(*[value(df, f.name).alias(f.name) if f.name in floating else c(f.name)
                       for f in df.schema.fields])


def long_values(df: DataFrame, columns: Sequence[str], ids: Sequence[str] = (),
                name_col: str = "columna", value_col: str = "valor",
                as_double: bool = True, keep_nulls: bool = False) -> DataFrame:
    """Unpivot ``columns`` into ``(ids..., columna, valor)`` rows.

    NaN becomes NULL, and NULL values are dropped unless ``keep_nulls``.  The
    unpivot is a per-row ``Expand``: it never shuffles.
    """
    if not columns:
        raise ValueError("no columns to unpivot")
    cast = "double" if as_double else "string"
    pairs = [F.struct(F.lit(n).alias(name_col), value(df, n).cast(cast).alias(value_col))
             for n in columns]
    out = df.select(*[c(i) for i in ids], F.inline(F.array(*pairs)))
    if not keep_nulls:
        out = out.where(F.col(value_col).isNotNull())
    return out


def rows_from_struct_array(one_row: DataFrame, structs: list[Column]) -> DataFrame:
    """Turn a one-row aggregate into one output row per struct in ``structs``."""
    return one_row.select(F.inline(F.array(*structs)))


def round_half_away(col: Column, digits: int) -> Column:
    """Round half away from zero at ``digits`` decimals of the scaled value, so
    that a difference such as 61.4 - 55.165 (stored as 6.23499...) rounds as
    the decimal 6.235 it stands for."""
    scale = 10.0 ** digits
    return F.round(col * scale, 0) / scale
