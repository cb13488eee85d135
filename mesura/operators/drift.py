"""How far the values of two groups of rows lie apart, column by column."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mesura.sources.writers import written_table


def _counts(values: DataFrame) -> DataFrame:
    """``(variable, valor, antes, ahora)``: how often each value occurs on either side."""
    return values.groupBy("variable", "valor").agg(F.count_if(~F.col("nuevo")).alias("antes"), F.count_if("nuevo").alias("ahora"))


def _totals(counts: DataFrame) -> DataFrame:
    return counts.groupBy("variable").agg(F.sum("antes").alias("n_antes"), F.sum("ahora").alias("n_ahora"))


def largest_gap(values: DataFrame) -> DataFrame:
    """``(variable, n_antes, n_ahora, distancia)`` for rows of ``(variable, valor, nuevo)`` with numbers that are not null.

    ``distancia`` is the largest difference, over every number, between the shares of both sides' values up to it; null if a side
    has none.  The counts of each value are dealt out in order, and every part of the order starts from the totals of the parts
    before, so no task runs through a whole column.
    """
    counts = _counts(values)
    ordered = written_table(counts.repartitionByRange("variable", "valor").withColumn("parte", F.spark_partition_id()), "value-counts")
    sides = ("antes", "ahora")
    parts = ordered.groupBy("variable", "parte").agg(*[F.sum(s).alias(s) for s in sides])
    earlier = Window.partitionBy("variable").orderBy("parte").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select("variable", "parte", *[F.coalesce(F.sum(s).over(earlier), F.lit(0)).alias(f"{s}_previos") for s in sides])
    so_far = Window.partitionBy("variable", "parte").orderBy("valor").rowsBetween(Window.unboundedPreceding, 0)
    running = (ordered.select("variable", "parte", *[F.sum(s).over(so_far).alias(s) for s in sides])
               .join(carried, ["variable", "parte"]).join(_totals(ordered), "variable"))
    share = [F.try_divide(F.col(s) + F.col(f"{s}_previos"), F.col(f"n_{s}")) for s in sides]
    return running.groupBy("variable").agg(F.first("n_antes").alias("n_antes"), F.first("n_ahora").alias("n_ahora"),
                                           F.max(F.abs(share[0] - share[1])).alias("distancia"))


def share_moved(values: DataFrame) -> DataFrame:
    """As :func:`largest_gap` for text: half the sum, over all values, of the difference between their shares on both sides."""
    counts = _counts(values)
    shares = [F.try_divide(F.col(s), F.col(f"n_{s}")) for s in ("antes", "ahora")]
    return counts.join(_totals(counts), "variable").groupBy("variable").agg(
        F.first("n_antes").alias("n_antes"), F.first("n_ahora").alias("n_ahora"), (F.sum(F.abs(shares[0] - shares[1])) / 2).alias("distancia"))
