"""Outlier detection: sigma bounds, outlying rows and samples, box-plot fences.

Bounds are computed by one wide aggregate and broadcast (one row per column,
so their size is bounded by the schema); counting what lies outside is a
second map-side-combined aggregate.  Nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mesura.functions.columns import c, long_values, value
from mesura.functions.stats import column_moments, quantiles_wide


def sigma_bounds(df: DataFrame, columns: Sequence[str], k: float = 2.0) -> DataFrame:
    """``(posicion, columna, n, media, desv, inferior, superior)`` per column with a value."""
    m = column_moments(df, columns, measures=("media", "var_pop")).where(F.col("n") > 0)
    return m.select("posicion", "columna", "n", "media", "desv",
                    (F.col("media") - k * F.col("desv")).alias("inferior"),
                    (F.col("media") + k * F.col("desv")).alias("superior"))


def _outside(v: F.Column) -> F.Column:
    return (v < F.col("inferior")) | (v > F.col("superior"))


def sigma_outliers(df: DataFrame, columns: Sequence[str], k: float = 2.0) -> DataFrame:
    """Mean ± k·population std bounds and the count strictly outside, per column.

    Columns: columna, media, desv, inferior, superior, atipicos, porcentaje.
    """
    bounds = sigma_bounds(df, columns, k)
    # Every column with a value has at least one long row, so grouping by the
    # broadcast bound columns keeps one row per column and needs no second join.
    long = long_values(df, columns)
    return (long.join(F.broadcast(bounds), "columna")
            .groupBy("posicion", "columna", "n", "media", "desv", "inferior", "superior")
            .agg(F.count_if(_outside(F.col("valor"))).cast("bigint").alias("atipicos"))
            .select("posicion", "columna", "media", "desv", "inferior", "superior", "atipicos",
                    (100.0 * F.col("atipicos") / F.col("n")).alias("porcentaje")))


def outlier_rows(df: DataFrame, column: str, k: float = 2.0) -> DataFrame:
    """Whole rows whose ``column`` lies strictly outside mean ± k·std, with ``lado``."""
    bounds = sigma_bounds(df, [column], k)
    # Scalar subqueries: each bound is computed once and inlined as a value.
    lower = bounds.select("inferior").scalar()
    upper = bounds.select("superior").scalar()
    v = value(df, column)
    return (df.where((v < lower) | (v > upper))
            .select(*[c(n) for n in df.columns],
                    F.when(v > upper, F.lit("alto")).otherwise(F.lit("bajo")).alias("lado")))


def outlier_samples(df: DataFrame, columns: Sequence[str], key: str, k: float = 2.0,
                    limit: int = 15) -> DataFrame:
    """The first ``limit`` outlying values of each column by ascending ``key``.

    The ranked limit is planned as a per-partition top-k before the shuffle
    (WindowGroupLimit), so a column with many outliers never moves them all.
    """
    bounds = sigma_bounds(df, columns, k).select("columna", "inferior", "superior")
    long = long_values(df, columns, ids=[key])
    out = long.join(F.broadcast(bounds), "columna").where(_outside(F.col("valor")))
    w = Window.partitionBy("columna").orderBy(c(key))
    return (out.withColumn("orden", F.row_number().over(w)).where(F.col("orden") <= limit)
            .select("columna", F.col("orden").cast("int").alias("orden"),
                    c(key).alias(key), "valor"))


def outlier_summary(df: DataFrame, columns: Sequence[str], k: float = 2.0) -> DataFrame:
    """One row: outlying cells, columns affected, the worst column and its count."""
    per_col = sigma_outliers(df, columns, k)
    return per_col.agg(
        F.coalesce(F.sum("atipicos"), F.lit(0)).cast("bigint").alias("celdas"),
        F.count_if(F.col("atipicos") > 0).cast("int").alias("columnas_afectadas"),
        F.min_by(F.when(F.col("atipicos") > 0, F.col("columna")),
                 F.struct(-F.col("atipicos"), F.col("posicion"))).alias("peor"),
        F.max("atipicos").alias("peor_conteo"),
    ).select("celdas", "columnas_afectadas",
             F.when(F.col("celdas") > 0, F.col("peor")).alias("peor"),
             F.when(F.col("celdas") > 0, F.col("peor_conteo")).otherwise(F.lit(0))
             .cast("bigint").alias("peor_conteo"))


def box_stats(df: DataFrame, columns: Sequence[str], whisker: float = 1.5) -> DataFrame:
    """Quartiles, whisker fences, whisker ends and the count outside the fences."""
    q = quantiles_wide(df, columns, [0.25, 0.5, 0.75], ["q1", "mediana", "q3"])
    fences = q.select("columna", "q1", "mediana", "q3",
                      (F.col("q3") - F.col("q1")).alias("iqr"))
    fences = fences.select("*", (F.col("q1") - whisker * F.col("iqr")).alias("cerca_inf"),
                           (F.col("q3") + whisker * F.col("iqr")).alias("cerca_sup"))
    long = long_values(df, columns)
    ends = (long.join(F.broadcast(fences.select("columna", "cerca_inf", "cerca_sup")), "columna")
            .groupBy("columna").agg(
                F.min(F.when(F.col("valor") >= F.col("cerca_inf"), F.col("valor"))).alias("bigote_inf"),
                F.max(F.when(F.col("valor") <= F.col("cerca_sup"), F.col("valor"))).alias("bigote_sup"),
                F.count_if((F.col("valor") < F.col("cerca_inf")) | (F.col("valor") > F.col("cerca_sup")))
                .cast("bigint").alias("fuera")))
    return fences.join(ends, "columna").select(
        "columna", "q1", "mediana", "q3", "cerca_inf", "cerca_sup", "bigote_inf", "bigote_sup", "fuera")
