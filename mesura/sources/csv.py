"""Header CSV files read as typed tables, with the separator detected and
missing-value tokens mapped to NULL.

Fields are read as text, null tokens become NULL, and each column's type is
inferred by one aggregate over all columns (integer if every value is an
optional sign and digits, else double if every value is a decimal number,
else text; an all-null column is double).  Repeated header names are suffixed
.1, .2 in order of appearance, and NaN is treated as missing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mesura.functions.columns import c
from mesura.sources.uploads import DECIMAL_PATTERN, INTEGER_PATTERN, NULL_TOKENS


def detect_separator(spark: SparkSession, path: str) -> str:
    """';' when the first line of the input holds one, else ','."""
    first = spark.read.text(path).limit(1).collect()
    return ";" if first and ";" in first[0][0] else ","


def header_names(names: Sequence[str]) -> list[str]:
    """Repeated names get suffixes .1, .2 in order of appearance."""
    seen: dict[str, int] = {}
    out = []
    for n in names:
        k = seen.get(n, 0)
        out.append(n if k == 0 else f"{n}.{k}")
        seen[n] = k + 1
    return out


def scan_csv(spark: SparkSession, path: str, sep: str | None = None) -> DataFrame:
    """A header CSV file or folder as a typed DataFrame."""
    sep = sep or detect_separator(spark, path)
    first = spark.read.option("sep", sep).csv(path).first()
    names = header_names([name or "" for name in first]) if first else []
    raw = spark.read.option("header", True).option("sep", sep).option("inferSchema", False).csv(path)
    raw = raw.toDF(*names) if len(raw.columns) == len(names) else raw
    tokens = F.array(*[F.lit(t) for t in NULL_TOKENS])
    text = raw.select(*[F.when(F.array_contains(tokens, c(n)), F.lit(None)).otherwise(c(n)).alias(n)
                        for n in raw.columns])
    checks = []
    for i, n in enumerate(text.columns):
        v = c(n)
        checks += [F.count(v).alias(f"n{i}"),
                   F.bool_and(F.when(v.isNotNull(), v.rlike(INTEGER_PATTERN) & v.try_cast("bigint").isNotNull())).alias(f"i{i}"),
                   F.bool_and(F.when(v.isNotNull(), v.rlike(DECIMAL_PATTERN))).alias(f"d{i}")]
    row = text.agg(*checks).first() if checks else None
    cols = []
    for i, n in enumerate(text.columns):
        if row[f"n{i}"] == 0:
            cols.append(c(n).cast("double").alias(n))
        elif row[f"i{i}"]:
            cols.append(c(n).cast("bigint").alias(n))
        elif row[f"d{i}"]:
            cols.append(c(n).cast("double").alias(n))
        else:
            cols.append(c(n).alias(n))
    return text.select(*cols)


def validate_table(df: DataFrame, min_columns: int = 2, min_rows: int = 1, warn_rows: int = 50) -> DataFrame:
    """regla, valor, minimo, cumple: enough columns, at least one row, and the
    softer rule that under ``warn_rows`` rows makes a weak analysis."""
    n = df.agg(F.count(F.lit(1)).alias("n"))

    def rule(name, observed, minimum):
        return F.struct(F.lit(name).alias("regla"), observed.cast("bigint").alias("valor"),
                        F.lit(minimum).cast("bigint").alias("minimo"))

    return n.select(F.inline(F.array(
        rule("columnas", F.lit(len(df.columns)), min_columns),
        rule("filas", F.col("n"), min_rows),
        rule("filas_recomendadas", F.col("n"), warn_rows),
    ))).withColumn("cumple", F.col("valor") >= F.col("minimo"))


def column_issues(df: DataFrame) -> DataFrame:
    """columna, vacia, repetida: all-null columns and headers that repeat an
    earlier one (``x.1`` beside ``x``)."""
    import re

    from mesura.functions.columns import is_missing

    one = df.agg(*[F.count_if(~is_missing(df, n)).alias(f"v{i}") for i, n in enumerate(df.columns)])
    names = set(df.columns)
    structs = []
    for i, n in enumerate(df.columns):
        m = re.match(r"^(.*)\.([0-9]+)$", n)
        repeated = bool(m and m.group(1) in names)
        structs.append(F.struct(F.lit(i + 1).alias("posicion"), F.lit(n).alias("columna"),
                                (F.col(f"v{i}") == 0).alias("vacia"), F.lit(repeated).alias("repetida")))
    return one.select(F.inline(F.array(*structs)))
