"""Distributed per-column statistics.

* :func:`column_moments` computes count, mean, variances, extremes and
  skewness of many columns in ONE aggregate (map-side partial aggregation, a
  single tiny exchange), then turns the one-row result into one row per column.
* :func:`exact_quantiles` finds exact, linearly interpolated quantiles without
  holding any column in one buffer: sketched cuts narrow down where each wanted
  rank lies, exact counts confirm it, and only the few values left are sorted.
* :func:`modes` finds the most frequent value per column from pre-aggregated
  value counts (smallest value on ties).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mesura.functions.columns import long_values, value

# Parts into which a sketch cuts the values around a wanted rank, and the sketch's accuracy: a cut is off by at most
# 1/ACCURACY of the values.
CUTS = 1000
ACCURACY = 10_000
# So many values between two cuts are sorted in one buffer.
FEW_VALUES = 20_000


_MEASURES = {
    "n": lambda v: F.count(v),
    "media": lambda v: F.avg(v),
    "var_pop": lambda v: F.var_pop(v),
    "var_samp": lambda v: F.var_samp(v),
    "minimo": lambda v: F.min(v),
    "maximo": lambda v: F.max(v),
    "g1": lambda v: F.skewness(v),
}
ALL_MEASURES = ("n", "media", "var_pop", "var_samp", "minimo", "maximo", "g1")


def column_moments(df: DataFrame, columns: Sequence[str], name_col: str = "columna",
                   measures: Sequence[str] = ALL_MEASURES) -> DataFrame:
    """One row per column with ``posicion``, ``columna`` and the chosen measures.

    Measures: n, media, var_pop (plus desv = its root), var_samp (plus
    desv_samp), minimo, maximo and g1 (population skewness).  NaN counts as
    missing.  Asking only for what is needed keeps the aggregate small.
    """
    wanted = [m for m in ALL_MEASURES if m in set(measures) | {"n"}]
    aggs = []
    for i, name in enumerate(columns):
        v = value(df, name, as_double=True)
        aggs += [_MEASURES[m](v).alias(f"{m}{i}") for m in wanted]
    one = df.agg(*aggs)
    structs = []
    for i, name in enumerate(columns):
        fields = [F.lit(i).alias("posicion"), F.lit(name).alias(name_col)]
        for m in wanted:
            fields.append(F.col(f"{m}{i}").alias(m))
            if m == "var_pop":
                fields.append(F.sqrt(F.col(f"{m}{i}")).alias("desv"))
            if m == "var_samp":
                fields.append(F.sqrt(F.col(f"{m}{i}")).alias("desv_samp"))
        structs.append(F.struct(*fields))
    return one.select(F.inline(F.array(*structs)))


BEFORE, ON_LOWER, BETWEEN, ON_UPPER = range(4)


def _counted_brackets(long: DataFrame, brackets: dict | None, name_col: str, value_col: str):
    """Counts the values before, on and between the ends of each column's brackets, which are sorted and share ends at most.

    ``brackets`` maps a column to ``{(lower, upper, few): ranks}``; None stands for one endless bracket for every column.
    Between the ends, few values are counted one by one and others are cut by a sketch.  Rows: ``name, zone`` (the bracket,
    or how many there are beyond the last), ``place, at`` (a single value), ``n, upto`` (values up to here) and ``cuts``.
    """
    v = F.col(value_col)
    if brackets is None:
        width, any_cut = 1, True
        tagged = long.select("*", F.lit(-math.inf).alias("lo0"), F.lit(math.inf).alias("hi0"), F.lit(False).alias("few0"))
    else:
        width = max(len(of_column) for of_column in brackets.values())
        any_cut = any(not few for of_column in brackets.values() for _lo, _hi, few in of_column)
        rows = [(name, [rank for ranks in of_column.values() for rank in ranks],
                 *[end for bracket in of_column for end in bracket], *[None] * (3 * (width - len(of_column))))
                for name, of_column in brackets.items()]
        ends = ", ".join(f"lo{i} double, hi{i} double, few{i} boolean" for i in range(width))
        # One row per column, with at most two brackets per probability: a bounded broadcast.
        table = F.broadcast(long.sparkSession.createDataFrame(
            rows, f"{name_col} {long.schema[name_col].dataType.simpleString()}, ranks array<bigint>, {ends}"))
        tagged = long.join(table.drop("ranks"), name_col)
    zone = sum((F.when(v > F.col(f"hi{i}"), 1).otherwise(0) for i in range(width)), F.lit(0))
    tagged = tagged.withColumn("zone", zone)
    lo, hi, few = (F.coalesce(*[F.when(F.col("zone") == i, F.col(f"{end}{i}")) for i in range(width)])
                   for end in ("lo", "hi", "few"))
    tagged = tagged.withColumn("place", F.when(v == lo, ON_LOWER).when(v == hi, ON_UPPER)
                               .when((v > lo) & (v < hi), BETWEEN).otherwise(BEFORE))
    inside = F.col("place") == BETWEEN
    fractions = [k / CUTS for k in range(1, CUTS)]
    cuts = F.percentile_approx(F.when(inside & ~few, v), fractions, ACCURACY) if any_cut else F.first(F.lit(None))
    found = (tagged.groupBy(F.col(name_col), "zone", "place", F.when(inside & few, v).alias("at"))
             .agg(F.count(F.lit(1)).alias("n"), cuts.alias("cuts")))
    in_order = Window.partitionBy(name_col).orderBy("zone", "place", "at")
    found = found.withColumn("upto", F.sum("n").over(in_order))
    if brackets is not None:
        wanted = F.exists("ranks", lambda rank: (rank >= F.col("upto") - F.col("n")) & (rank < F.col("upto")))
        found = found.join(table.select(name_col, "ranks"), name_col).where(wanted)
    return found.select(F.col(name_col).alias("name"), "zone", "place", "at", "n", "upto", "cuts").collect()


def _separate(open_ranks: dict) -> dict:
    """Brackets of each column in order, with their ranks; those that overlap become one."""
    merged: dict = {}
    for (name, rank), (lo, hi, most) in sorted(open_ranks.items(), key=lambda item: (item[0][0], item[1][:2])):
        of_column = merged.setdefault(name, [])
        if of_column and lo < of_column[-1][1]:
            last = of_column[-1]
            last[1], last[3] = max(last[1], hi), [*last[3], rank]
            last[2] += 0 if (lo, hi) == last[4] else most
        else:
            of_column.append([lo, hi, most, [rank], None])
        of_column[-1][4] = (lo, hi)
    return {name: {(float(lo), float(hi), most <= FEW_VALUES): ranks for lo, hi, most, ranks, _ in of_column}
            for name, of_column in merged.items()}


def exact_quantiles_long(long: DataFrame, probs: Sequence[float], name_col: str = "columna",
                         value_col: str = "valor") -> DataFrame:
    """Exact quantiles of ``(name_col, value_col)`` rows (NULL values already dropped).

    Quantile p sits at 0-based position p·(n−1) of the sorted values, linearly interpolated between its neighbours.  A pass
    over the rows cuts the values into CUTS parts by a sketch; the next one counts exactly what lies before, on and between
    the cuts around each wanted rank.  A rank on a cut is found, however often its value repeats; between two cuts, the
    values are ranked once they are few (FEW_VALUES), and cut again before.  Each pass leaves under 1/200 of the values, so
    two passes do for millions of values and a third for billions; only counts, cuts and few values are shuffled.
    Output: ``(name_col, p, q)``, one row per column and probability.
    """
    values: dict[tuple, float] = {}
    sizes: dict = {}
    first = _counted_brackets(long, None, name_col, value_col)
    for row in first:
        sizes[row["name"]] = max(sizes.get(row["name"], 0), row["upto"])
    wanted = {(name, f(p * (n - 1))) for name, n in sizes.items() for p in probs for f in (math.floor, math.ceil)}
    brackets = {name: {(-math.inf, math.inf, False): [rank for of, rank in wanted if of == name]} for name in sizes}
    found = first
    while brackets:
        open_ranks = {}
        by_column: dict = {}
        for row in found:
            by_column.setdefault(row["name"], []).append(row)
        for name, of_column in brackets.items():
            ends = [*of_column, (math.inf, math.inf, False)]
            for rank in (rank for ranks in of_column.values() for rank in ranks):
                row = next(r for r in by_column[name] if r["upto"] - r["n"] <= rank < r["upto"])
                lo, hi, _few = ends[row["zone"]]
                if row["place"] == BEFORE:  # the sketch was further off than it promises
                    lo, hi, most = ends[row["zone"] - 1][1] if row["zone"] else -math.inf, lo, row["n"]
                elif row["place"] == BETWEEN and row["at"] is None:
                    edges = [lo, *row["cuts"], hi]
                    step = (rank - row["upto"] + row["n"]) * CUTS // row["n"]
                    lo, hi, most = edges[max(0, step - 1)], edges[min(CUTS, step + 2)], 4 * row["n"] // CUTS + 2
                else:
                    lo = hi = {ON_LOWER: lo, BETWEEN: row["at"], ON_UPPER: hi}[row["place"]]
                if lo == hi:
                    values[name, rank] = lo
                else:
                    open_ranks[name, rank] = (lo, hi, most)
        brackets = _separate(open_ranks)
        found = _counted_brackets(long, brackets, name_col, value_col) if brackets else []
    result = []
    for name, n in sizes.items():
        for p in probs:
            place = p * (n - 1)
            lower, upper = values[name, math.floor(place)], values[name, math.ceil(place)]
            result.append((name, float(p), lower if lower == upper else lower + (place - math.floor(place)) * (upper - lower)))
    return long.sparkSession.createDataFrame(
        result, f"{name_col} {long.schema[name_col].dataType.simpleString()}, p double, q double")


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                    name_col: str = "columna") -> DataFrame:
    """Exact interpolated quantiles of each column (NaN as missing): ``(columna, p, q)``."""
    return exact_quantiles_long(long_values(df, columns, name_col=name_col), probs, name_col=name_col)


def quantiles_wide(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                   names: Sequence[str], name_col: str = "columna") -> DataFrame:
    """Exact quantiles with one output column per probability: ``(columna, names...)``."""
    q = exact_quantiles(df, columns, probs, name_col)
    return q.groupBy(name_col).agg(*[
        F.max(F.when(F.col("p") == float(p), F.col("q"))).alias(n) for p, n in zip(probs, names)])


def approx_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                     accuracy: int = 10000, name_col: str = "columna") -> DataFrame:
    """Greenwald-Khanna quantiles: each result's rank is within n/accuracy of p·n.

    One pass, bounded memory per column.  Output ``(columna, quantiles array)``.
    """
    long = long_values(df, columns, name_col=name_col)
    return long.groupBy(name_col).agg(
        F.percentile_approx("valor", list(probs), accuracy).alias("quantiles"))


def modes(long: DataFrame, name_col: str = "columna", value_col: str = "valor") -> DataFrame:
    """Most frequent value per column, the smallest value winning ties.

    Value counts are partially aggregated before the shuffle, so a hot value
    never lands whole in one task.  Output ``(name_col, moda, frecuencia)``.
    """
    counts = long.groupBy(name_col, value_col).agg(F.count(F.lit(1)).alias("cnt"))
    best = counts.groupBy(name_col).agg(
        F.min_by(F.struct(F.col("cnt"), F.col(value_col)),
                 F.struct((-F.col("cnt")).alias("neg"), F.col(value_col))).alias("b"))
    return best.select(name_col, F.col(f"b.{value_col}").alias("moda"), F.col("b.cnt").alias("frecuencia"))


def distinct_counts(long: DataFrame, name_col: str = "columna", value_col: str = "valor") -> DataFrame:
    """Exact distinct non-null values per column, from de-duplicated pairs."""
    return (long.select(name_col, value_col).distinct()
            .groupBy(name_col).agg(F.count(F.lit(1)).alias("distintos")))
