"""Table and column profiles: shape, nulls, roles, descriptions, distributions,
class figures and correlations.

All per-column figures of a table come from one aggregate over the table and
are unpivoted afterwards; per-value figures (modes, distinct values, bins)
come from value counts that are combined map-side before any shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mesura.functions.columns import (
    c, is_missing, is_numeric_type, long_values, role, round_half_away, value,
)
from mesura.functions.stats import (
    column_moments, exact_quantiles, modes, quantiles_wide,
)

# Column names that mark an identifier (compared trimmed and lower-cased).
IDENTIFIER_NAMES = ("id", "n", "n°", "no", "nro", "número", "numero", "nombre", "apellido",
                    "index", "índice", "indice", "codigo", "código")


def type_name(dtype) -> str:
    """Spark's SQL type name; timestamps with and without zone are both 'timestamp'."""
    name = dtype.simpleString()
    return "timestamp" if name == "timestamp_ntz" else name


def column_roles(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Position, Spark type name and numeric/categorical role of every column."""
    rows = [(i + 1, f.name, type_name(f.dataType), role(f.dataType))
            for i, f in enumerate(df.schema.fields)]
    schema = "posicion int, columna string, tipo string, rol string"
    return spark.createDataFrame(rows, schema)


def _name_flag(name: str) -> bool:
    return name.strip().lower() in IDENTIFIER_NAMES


def identifier_columns(df: DataFrame) -> DataFrame:
    """Flags columns named like identifiers or holding a distinct value in every row."""
    aggs = [F.count(F.lit(1)).alias("filas")]
    aggs += [F.count_distinct(value(df, f.name)).alias(f"d{i}") for i, f in enumerate(df.schema.fields)]
    one = df.agg(*aggs)
    structs = [F.struct(F.lit(f.name).alias("columna"),
                        F.col(f"d{i}").cast("bigint").alias("distintos"),
                        F.lit(_name_flag(f.name)).alias("por_nombre"),
                        ((F.col("filas") > 1) & (F.col(f"d{i}") == F.col("filas"))).alias("por_valores"))
               for i, f in enumerate(df.schema.fields)]
    out = one.select(F.inline(F.array(*structs)))
    return out.withColumn("identificadora", F.col("por_nombre") | F.col("por_valores"))


def approx_identifier_screen(df: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ distinct estimates per column; candidates reach 95% of the rows."""
    aggs = [F.count(F.lit(1)).alias("filas")]
    aggs += [F.approx_count_distinct(value(df, f.name), rsd).alias(f"d{i}")
             for i, f in enumerate(df.schema.fields)]
    one = df.agg(*aggs)
    structs = [F.struct(F.lit(f.name).alias("columna"), F.col("filas").alias("filas"),
                        F.col(f"d{i}").cast("bigint").alias("distintos_aprox"))
               for i, f in enumerate(df.schema.fields)]
    out = one.select(F.inline(F.array(*structs)))
    return out.withColumn("candidata", F.col("distintos_aprox") >= 0.95 * F.col("filas"))


def null_counts(df: DataFrame) -> DataFrame:
    """Nulls per column (NaN counted in floating columns) and their percentage."""
    aggs = [F.count(F.lit(1)).alias("filas")]
    aggs += [F.count_if(is_missing(df, f.name)).alias(f"z{i}") for i, f in enumerate(df.schema.fields)]
    one = df.agg(*aggs)
    structs = [F.struct(F.lit(i + 1).alias("posicion"), F.lit(f.name).alias("columna"),
                        F.col(f"z{i}").cast("bigint").alias("nulos"),
                        F.try_divide(100.0 * F.col(f"z{i}"), F.col("filas")).alias("porcentaje"))
               for i, f in enumerate(df.schema.fields)]
    return one.select(F.inline(F.array(*structs)))


def duplicate_count(df: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """One row ``duplicados``: rows repeating an earlier row in every column but ``ignore``.

    NULL matches NULL and NaN matches NaN, as in a GROUP BY.
    """
    cols = [c(n) for n in df.columns if n not in set(ignore)]
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("g"))
    return groups.agg(F.coalesce(F.sum(F.col("g") - 1), F.lit(0)).cast("bigint").alias("duplicados"))


def table_overview(df: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """Rows, columns, null cells (NaN included) and duplicate rows, as one row."""
    missing = [F.count_if(is_missing(df, n)) for n in df.columns]
    total = missing[0]
    for m in missing[1:]:
        total = total + m
    shape = df.agg(F.count(F.lit(1)).alias("filas"), total.cast("bigint").alias("nulos"))
    dup = duplicate_count(df, ignore)
    return shape.select("filas", F.lit(len(df.columns)).alias("columnas"), "nulos",
                        dup.select("duplicados").scalar().alias("duplicados"))


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles and max per column."""
    m = column_moments(df, columns, measures=("media", "var_samp", "minimo", "maximo"))
    q = quantiles_wide(df, columns, [0.25, 0.5, 0.75], ["q1", "mediana", "q3"])
    return (m.join(q, "columna", "left")
            .select("posicion", "columna", F.col("n").cast("bigint").alias("conteo"),
                    "media", F.col("desv_samp").alias("desv"), "minimo", "q1", "mediana", "q3",
                    "maximo"))


def describe_categorical(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Non-null count, distinct values, most frequent value (smallest on ties), its count."""
    counts = df.agg(*[F.count(c(n)).alias(f"n{i}") for i, n in enumerate(columns)])
    base = counts.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("posicion"), F.lit(n).alias("columna"),
                 F.col(f"n{i}").cast("bigint").alias("conteo")) for i, n in enumerate(columns)])))
    # One value-count table serves both the distinct count and the mode.
    counts = (long_values(df, columns, as_double=False)
              .groupBy("columna", "valor").agg(F.count(F.lit(1)).alias("cnt")))
    per_col = counts.groupBy("columna").agg(
        F.count(F.lit(1)).alias("distintos"),
        F.min_by(F.struct("valor", "cnt"), F.struct(-F.col("cnt"), F.col("valor"))).alias("b"))
    top = per_col.select("columna", "distintos", F.col("b.valor").alias("moda"), F.col("b.cnt").alias("frecuencia"))
    return (base.join(top, "columna", "left")
            .select("posicion", "columna", "conteo",
                    F.coalesce("distintos", F.lit(0)).cast("bigint").alias("distintos"),
                    F.col("moda").alias("top"),
                    F.coalesce("frecuencia", F.lit(0)).cast("bigint").alias("frecuencia")))


def descriptive_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Mean, median, mode, min, max, range, population variance and std per column."""
    m = column_moments(df, columns, measures=("media", "var_pop", "minimo", "maximo")).where(F.col("n") > 0)
    med = exact_quantiles(df, columns, [0.5]).select("columna", F.col("q").alias("mediana"))
    mo = modes(long_values(df, columns)).select("columna", "moda")
    return (m.join(med, "columna", "left").join(mo, "columna", "left")
            .select("posicion", "columna", "media", "mediana", "moda", "minimo", "maximo",
                    (F.col("maximo") - F.col("minimo")).alias("rango"),
                    F.col("var_pop").alias("varianza"), "desv"))


def variance_crosscheck(df: DataFrame, columns: Sequence[str], tolerance: float = 1e-9) -> DataFrame:
    """A two-pass variance (mean first, then mean squared deviation) against var_pop."""
    m = column_moments(df, columns, measures=("media", "var_pop")).where(F.col("n") > 0)
    long = long_values(df, columns)
    manual = (long.join(F.broadcast(m.select("columna", "media")), "columna")
              .groupBy("columna").agg(F.avg(F.pow(F.col("valor") - F.col("media"), 2)).alias("vm")))
    return (m.join(manual, "columna")
            .select("posicion", "columna", F.col("vm").alias("varianza_manual"),
                    F.sqrt("vm").alias("desv_manual"), F.col("var_pop").alias("varianza"), "desv",
                    F.abs(F.col("vm") - F.col("var_pop")).alias("diferencia"))
            .withColumn("coincide", F.col("diferencia")
                        <= tolerance * F.greatest(F.lit(1.0), F.col("varianza"))))


def dispersion_ranking(stats: DataFrame) -> DataFrame:
    """Rank columns of a ``descriptive_stats`` result by abs(std / mean).

    Columns whose mean is within max(1e-9, 0.02·std) of zero are skipped; with
    fewer than 2 kept columns the ranking is empty.  ``stats`` has one row per
    column, so the ranking window is bounded by the table width.
    """
    kept = (stats.where(F.abs("media") >= F.greatest(F.lit(1e-9), 0.02 * F.col("desv")))
            .select("columna", F.abs(F.col("desv") / F.col("media")).alias("cv")))
    w = Window.orderBy(F.desc("cv"), F.asc("columna"))
    ranked = kept.withColumn("puesto", F.row_number().over(w).cast("int"))
    kept_n = kept.agg(F.count(F.lit(1))).scalar()
    return ranked.where(kept_n >= 2)


def mean_vs_median(df: DataFrame, columns: Sequence[str], tolerance: float = 0.01) -> DataFrame:
    """Whether each mean is even with ('pareja'), above or below its median."""
    m = column_moments(df, columns, measures=("media",)).where(F.col("n") > 0)
    med = exact_quantiles(df, columns, [0.5]).select("columna", F.col("q").alias("mediana"))
    out = m.join(med, "columna").select("posicion", "columna", "media", "mediana")
    gap = F.abs(F.col("media") - F.col("mediana"))
    return out.withColumn(
        "veredicto",
        F.when(gap <= tolerance * F.abs(F.col("mediana")), F.lit("pareja"))
        .when(F.col("media") > F.col("mediana"), F.lit("arriba"))
        .otherwise(F.lit("abajo")))


def distribution_shape(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Bias-corrected sample skewness with its strength and side."""
    m = column_moments(df, columns, measures=("var_pop", "g1"))
    n = F.col("n").cast("double")
    adj = F.when((F.col("n") > 2) & (F.col("desv") > 0),
                 F.col("g1") * F.sqrt(n * (n - 1)) / (n - 2))
    out = m.select("posicion", "columna", adj.alias("asimetria"))
    a = F.abs(F.col("asimetria"))
    return out.select(
        "posicion", "columna", "asimetria",
        F.when(a < 0.5, "simetrica").when(a < 1, "moderada").when(a.isNotNull(), "fuerte").alias("forma"),
        F.when(F.col("asimetria") > 0, "derecha").when(F.col("asimetria") < 0, "izquierda").alias("lado"))


def _cell(v: F.Column, lo: F.Column, hi: F.Column, cells: int) -> F.Column:
    """1-based equal-width cell of ``v`` in [lo, hi]; the maximum joins the last cell
    and a zero range puts everything in cell 1."""
    raw = F.floor((v - lo) / (hi - lo) * cells).cast("int") + 1
    return F.when(hi == lo, F.lit(1)).otherwise(F.least(raw, F.lit(cells))).cast("int")


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 18) -> DataFrame:
    """Equal-width bin counts from each column's minimum to maximum, empty bins included."""
    m = (column_moments(df, columns, measures=("minimo", "maximo")).where(F.col("n") > 0)
         .select("posicion", "columna", "minimo", "maximo"))
    long = long_values(df, columns)
    counts = (long.join(F.broadcast(m), "columna")
              .select("columna", _cell(F.col("valor"), F.col("minimo"), F.col("maximo"), bins).alias("bin"))
              .groupBy("columna", "bin").agg(F.count(F.lit(1)).alias("conteo")))
    width = (F.col("maximo") - F.col("minimo")) / bins
    grid = m.select("posicion", "columna", "minimo", "maximo",
                    F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (grid.join(counts, ["columna", "bin"], "left")
            .select("posicion", "columna", F.col("bin").cast("int").alias("bin"),
                    (F.col("minimo") + (F.col("bin") - 1) * width).alias("desde"),
                    (F.col("minimo") + F.col("bin") * width).alias("hasta"),
                    F.coalesce("conteo", F.lit(0)).cast("bigint").alias("conteo")))


def density_curve(df: DataFrame, columns: Sequence[str], points: int = 200) -> DataFrame:
    """Gaussian kernel density with Scott's bandwidth s·n^(-1/5) on an even grid.

    Values are first reduced to value counts, then each distinct value adds its
    kernel to the grid points; sums are combined map-side per (column, point).
    """
    m = (column_moments(df, columns, measures=("var_samp", "minimo", "maximo"))
         .where((F.col("n") >= 2) & (F.col("desv_samp") > 0))
         .select("posicion", "columna", "n", "minimo", "maximo",
                 (F.col("desv_samp") * F.pow(F.col("n").cast("double"), -0.2)).alias("h")))
    counts = long_values(df, columns).groupBy("columna", "valor").agg(F.count(F.lit(1)).alias("cnt"))
    step = (F.col("maximo") - F.col("minimo")) / (points - 1)
    x = F.col("minimo") + (F.col("punto") - 1) * step
    z = (x - F.col("valor")) / F.col("h")
    contrib = (counts.join(F.broadcast(m), "columna")
               .select("columna", "cnt", "valor", "minimo", "maximo", "h",
                       F.explode(F.sequence(F.lit(1), F.lit(points))).alias("punto"))
               .groupBy("columna", "punto").agg(F.sum(F.col("cnt") * F.exp(-z * z / 2)).alias("s")))
    norm = 1.0 / math.sqrt(2 * math.pi)
    return (contrib.join(F.broadcast(m), "columna")
            .select("posicion", "columna", F.col("punto").cast("int").alias("punto"), x.alias("x"),
                    (F.col("s") * norm / (F.col("n") * F.col("h"))).alias("densidad")))


def class_counts(df: DataFrame, target: str) -> DataFrame:
    v = value(df, target)
    return df.where(v.isNotNull()).groupBy(v.alias("clase")).agg(F.count(F.lit(1)).alias("conteo"))


def target_distribution(df: DataFrame, target: str) -> DataFrame:
    """Rows and percentage (1 decimal) of each non-null target class."""
    counts = class_counts(df, target)
    total = counts.agg(F.sum("conteo")).scalar()
    return counts.select("clase", F.col("conteo").cast("bigint").alias("conteo"),
                         round_half_away(100.0 * F.col("conteo") / total, 1).alias("porcentaje"))


def class_balance(df: DataFrame, target: str, max_share_gap: float = 20.0,
                  max_relative_gap: float = 0.1) -> DataFrame:
    """Largest and smallest class and both balance rules."""
    counts = class_counts(df, target)
    one = counts.agg(
        F.min_by(F.struct("clase", "conteo"), F.struct(-F.col("conteo"), F.col("clase"))).alias("hi"),
        F.min_by(F.struct("clase", "conteo"), F.struct(F.col("conteo"), F.col("clase"))).alias("lo"),
        F.sum("conteo").alias("total"))

    def share(n):
        return F.round(100.0 * n / F.col("total"), 0)

    return one.select(
        F.col("hi.clase").cast("string").alias("mayor"), F.col("hi.conteo").cast("bigint").alias("n_mayor"),
        F.col("lo.clase").cast("string").alias("menor"), F.col("lo.conteo").cast("bigint").alias("n_menor"),
        ((share(F.col("hi.conteo")) - share(F.col("lo.conteo"))) <= max_share_gap).alias("balance_porcentual"),
        ((F.col("hi.conteo") - F.col("lo.conteo")) <= max_relative_gap * F.col("hi.conteo"))
        .alias("balance_relativo"))


def class_means(df: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    """Mean of each column within each class, classes ranked by mean per column."""
    t = value(df, target)
    grouped = df.where(t.isNotNull()).groupBy(t.cast("string").alias("clase")).agg(
        *[F.avg(value(df, n)).alias(f"m{i}") for i, n in enumerate(columns)])
    long = grouped.select("clase", F.inline(F.array(*[
        F.struct(F.lit(i).alias("posicion"), F.lit(n).alias("columna"), F.col(f"m{i}").alias("media"))
        for i, n in enumerate(columns)]))).where(F.col("media").isNotNull())
    # One row per (column, class): bounded by width x classes.
    w = Window.partitionBy("columna").orderBy("media", "clase")
    return long.withColumn("orden", F.row_number().over(w).cast("int"))


def scatter_grid(df: DataFrame, x: str, y: str, target: str, cells: int = 20) -> DataFrame:
    """Counts of (x cell, y cell, class) over rows complete on all three."""
    xv, yv, tv = value(df, x, True), value(df, y, True), value(df, target)
    kept = df.where(xv.isNotNull() & yv.isNotNull() & tv.isNotNull()).select(
        xv.alias("x"), yv.alias("y"), tv.cast("string").alias("clase"))
    b = kept.agg(F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1"))
    x0, x1 = b.select("x0").scalar(), b.select("x1").scalar()
    y0, y1 = b.select("y0").scalar(), b.select("y1").scalar()
    return (kept.select(_cell(F.col("x"), x0, x1, cells).alias("celda_x"),
                        _cell(F.col("y"), y0, y1, cells).alias("celda_y"), "clase")
            .groupBy("celda_x", "celda_y", "clase").agg(F.count(F.lit(1)).alias("conteo")))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pairwise-complete Pearson r of every ordered pair, with strength and sign.

    All pairs are computed in one aggregate: covar_pop skips rows where either
    value is missing, and each standard deviation is taken over the same rows.
    The number of aggregates grows with the square of the width.
    """
    vals = [value(df, n, True) for n in columns]
    aggs = []
    for i in range(len(columns)):
        aggs.append(F.count(vals[i]).alias(f"n{i}_{i}"))
        aggs.append(F.stddev_pop(vals[i]).alias(f"sa{i}_{i}"))
        for j in range(i + 1, len(columns)):
            both = vals[i].isNotNull() & vals[j].isNotNull()
            aggs += [F.count_if(both).alias(f"n{i}_{j}"),
                     F.covar_pop(vals[i], vals[j]).alias(f"cv{i}_{j}"),
                     F.stddev_pop(F.when(both, vals[i])).alias(f"sa{i}_{j}"),
                     F.stddev_pop(F.when(both, vals[j])).alias(f"sb{i}_{j}")]
    one = df.agg(*aggs)
    structs = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            if i == j:
                r = F.when((F.col(f"n{i}_{i}") >= 2) & (F.col(f"sa{i}_{i}") > 0), F.lit(1.0))
            else:
                lo, hi = min(i, j), max(i, j)
                ok = (F.col(f"n{lo}_{hi}") >= 2) & (F.col(f"sa{lo}_{hi}") > 0) & (F.col(f"sb{lo}_{hi}") > 0)
                r = F.when(ok, F.col(f"cv{lo}_{hi}") / (F.col(f"sa{lo}_{hi}") * F.col(f"sb{lo}_{hi}")))
                r = F.when(r > 1.0, 1.0).when(r < -1.0, -1.0).otherwise(r)
            structs.append(F.struct(F.lit(i).alias("pos_a"), F.lit(j).alias("pos_b"),
                                    F.lit(a).alias("columna_a"), F.lit(b).alias("columna_b"),
                                    r.cast("double").alias("r")))
    out = one.select(F.inline(F.array(*structs)))
    ar = F.abs(F.col("r"))
    return out.select(
        "pos_a", "pos_b", "columna_a", "columna_b", "r",
        F.when(ar < 0.3, "debil").when(ar < 0.6, "moderada").when(ar.isNotNull(), "fuerte").alias("fuerza"),
        F.when(F.col("r") > 0, "positiva").when(F.col("r") < 0, "negativa").alias("signo"))


def strongest_pair(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The pair (a before b) with the largest abs(r); the first pair wins ties."""
    m = correlation_matrix(df, columns).where((F.col("pos_a") < F.col("pos_b")) & F.col("r").isNotNull())
    best = m.agg(F.min_by(F.struct("columna_a", "columna_b", "r"),
                          F.struct(-F.abs(F.col("r")), F.col("pos_a"), F.col("pos_b"))).alias("b"))
    return best.where(F.col("b").isNotNull()).select("b.columna_a", "b.columna_b", "b.r")


def feature_contract(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Numeric features first (no category), then each categorical feature with its
    sorted distinct non-null values; ``orden`` numbers the features in that order."""
    present = [f for f in features if f in df.columns]
    numeric = [f for f in present if is_numeric_type(df.schema[f].dataType)]
    categorical = [f for f in present if f not in numeric]
    spark = df.sparkSession
    num_rows = spark.createDataFrame([(i + 1, f, "numerica", None) for i, f in enumerate(numeric)],
                                     "orden int, columna string, tipo string, categoria string")
    if not categorical:
        return num_rows
    order = {f: len(numeric) + 1 + i for i, f in enumerate(categorical)}
    long = long_values(df, categorical, as_double=False).distinct()
    orden = F.create_map(*[x for f in categorical for x in (F.lit(f), F.lit(order[f]))])
    cats = long.select(orden[F.col("columna")].cast("int").alias("orden"), "columna",
                       F.lit("categorica").alias("tipo"), F.col("valor").alias("categoria"))
    return num_rows.unionByName(cats)


def head_tail(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """The first and last ``n`` rows by ``key`` (distributed top-k, no full sort)."""
    cols = [c(x) for x in df.columns]
    head = df.orderBy(c(key).asc()).limit(n)
    tail = df.orderBy(c(key).desc()).limit(n)
    wh = Window.orderBy(c(key).asc())
    wt = Window.orderBy(c(key).desc())
    # Windows over at most n rows each.
    return (head.select(F.lit("inicio").alias("extremo"), F.row_number().over(wh).cast("int").alias("orden"), *cols)
            .unionByName(tail.select(F.lit("fin").alias("extremo"),
                                     F.row_number().over(wt).cast("int").alias("orden"), *cols)))


def bucket_fixed(df: DataFrame, column: str, edges: Sequence[float], labels: Sequence[str],
                 out: str = "tramo") -> DataFrame:
    """Labels by right-closed edges: label i when edges[i] < v <= edges[i+1]."""
    v = value(df, column)
    expr = None
    for lo, hi, lab in zip(edges[:-1], edges[1:], labels):
        cond = (v > lo) if math.isinf(hi) else ((v > lo) & (v <= hi))
        expr = F.when(cond, F.lit(lab)) if expr is None else expr.when(cond, F.lit(lab))
    return df.withColumn(out, expr)


def bucket_quantile(df: DataFrame, column: str, labels: Sequence[str], out: str = "tercil") -> DataFrame:
    """Equal-frequency labels from exact interpolated quantile edges; ties share a label."""
    k = len(labels)
    probs = [i / k for i in range(1, k)]
    # k - 1 edges: a bounded result brought back once.
    found = {r["p"]: r["q"] for r in exact_quantiles(df, [column], probs).collect()}
    edges = [found.get(float(p)) for p in probs]
    v = value(df, column)
    expr = F.when(v.isNull(), F.lit(None).cast("string"))
    for e, lab in zip(edges, labels[:-1]):
        expr = expr.when(v <= e, F.lit(lab))
    return df.withColumn(out, expr.otherwise(F.lit(labels[-1])))

