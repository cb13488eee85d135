"""The numbers behind the charts of a dataset's target: its distribution, and two measures against it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mesura.functions.columns import field_type, is_numeric_type, value

BINS, CELLS = 18, 20
FEW_IN_BINS, FEW_IN_CELLS = 10, 12  # different numbers up to which a target is shown value by value
CHART = "grafico string, celda_x int, celda_y int, clase string, conteo bigint, media double"


def _places(df: DataFrame, columns: dict[str, str], parts: int) -> DataFrame:
    """Adds, under a new name, the 1-based equal part of its range in which each column's value lies."""
    def place(c: str) -> F.Column:
        low, high = df.agg(F.min(c)).scalar(), df.agg(F.max(c)).scalar()
        return F.when(low == high, 1).otherwise(F.least(1 + F.floor(parts * (F.col(c) - low) / (high - low)), F.lit(parts)))

    return df.withColumns({name: place(c).cast("int") for c, name in columns.items()})


def target_charts(df: DataFrame, target: str, features: Sequence[str]) -> DataFrame:
    """Rows with the columns of ``CHART``.

    ``objetivo``: the target's rows per bin (``celda_x``, empty ones too) if it has more than 10 different numbers, else per value.
    ``dispersion``: rows per cell of the first two numeric features, with the target's mean if it has more than 12 different
    numbers, else per value.  Rows without a target are left out, and from ``dispersion`` those without one of the features.
    """
    numeric = is_numeric_type(field_type(df, target))
    axes = [f for f in features if f in df.columns and f != target and is_numeric_type(field_type(df, f))][:2]
    rows = df.select(value(df, target).alias("y"), *[value(df, f, True).alias(name) for f, name in zip(axes, ("x1", "x2"))])
    rows = rows.where("y is not null")
    different = rows.select(F.count_distinct("y")).first()[0] if numeric else 0
    none, clase = F.lit(None), F.col("y").cast("string")
    columns = [part.split() for part in CHART.split(", ")]

    def chart(name: str, found: DataFrame) -> DataFrame:
        found = found.withColumn("grafico", F.lit(name))
        return found.select(*[(F.col(c) if c in found.columns else none).cast(kind).alias(c) for c, kind in columns])

    if different > FEW_IN_BINS:
        bins = df.sparkSession.range(1, BINS + 1).select(F.col("id").cast("int").alias("celda_x"))
        counts = _places(rows.select(F.col("y").cast("double").alias("y")), {"y": "celda_x"}, BINS).groupBy("celda_x").agg(F.count("*").alias("n"))
        out = chart("objetivo", bins.join(counts, "celda_x", "left").withColumn("conteo", F.coalesce("n", F.lit(0))))
    else:
        out = chart("objetivo", rows.groupBy(clase.alias("clase")).agg(F.count("*").alias("conteo")))
    if len(axes) < 2:
        return out
    cells = _places(rows.dropna(subset=["x1", "x2"]), {"x1": "celda_x", "x2": "celda_y"}, CELLS)
    if different > FEW_IN_CELLS:
        cells = cells.groupBy("celda_x", "celda_y").agg(F.count("*").alias("conteo"), F.avg("y").alias("media"))
    else:
        cells = cells.groupBy("celda_x", "celda_y", clase.alias("clase")).agg(F.count("*").alias("conteo"))
    return out.unionByName(chart("dispersion", cells))
