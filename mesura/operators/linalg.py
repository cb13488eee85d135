"""Vector and matrix operations over table rows.

Row vectors are ``array<double>`` columns; matrices are coordinate tables
``(i, j, value)`` or, for small per-row blocks, nested arrays.  Every figure
is a column expression (higher-order array functions) evaluated per row, and
consecutive-row pairing uses range buckets instead of one global window, so
no step puts the whole table in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mesura.functions.columns import c, is_missing, value

PAIR_BUCKETS = 256


def _lower_bound(edges: str, target: str, steps: int) -> F.Column:
    """Number of entries of the sorted array ``edges`` strictly below ``target``,
    found by binary search in ``steps`` halvings (JVM-side higher-order function)."""
    mid = "cast((acc.lo + acc.hi) div 2 as int)"
    return F.expr(
        f"aggregate(sequence(1, {steps}), named_struct('lo', 0, 'hi', size({edges})), "
        f"(acc, i) -> if(acc.lo >= acc.hi, acc, "
        f"if(element_at({edges}, {mid} + 1) < {target}, "
        f"named_struct('lo', {mid} + 1, 'hi', acc.hi), "
        f"named_struct('lo', acc.lo, 'hi', {mid})))).lo"
    )


def complete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    cond = None
    for n in columns:
        ok = ~is_missing(df, n)
        cond = ok if cond is None else cond & ok
    return df.where(cond)


def vector(df: DataFrame, columns: Sequence[str]) -> Column:
    return F.array(*[value(df, n, True) for n in columns])


def next_rows(df: DataFrame, key: str, payload: Sequence[str], buckets: int = PAIR_BUCKETS) -> DataFrame:
    """Each row with the next row by ``key`` (``key`` unique): columns
    ``id_a, id_b`` and ``a_<p>, b_<p>`` for every payload column.

    Rows are cut into range buckets by approximate key quantiles; the next row
    is found inside the bucket, and a bucket's last row is paired with the
    first row of the following non-empty bucket through a table with one row
    per bucket.
    """
    fractions = [k / buckets for k in range(1, buckets)]
    edges = df.agg(F.percentile_approx(c(key), fractions, 10000).alias("edges"))
    steps = len(bin(buckets)) + 1
    tagged = (df.select(c(key).alias("k"), *[c(p).alias(p) for p in payload])
              .withColumn("edges", edges.select("edges").scalar())
              .withColumn("bucket", _lower_bound("edges", "k", steps)).drop("edges"))
    w = Window.partitionBy("bucket").orderBy("k")
    inner = tagged
    for p in payload:
        inner = inner.withColumn("b_" + p, F.lead(p).over(w))
    inner = inner.withColumn("id_b", F.lead("k").over(w))
    firsts = tagged.groupBy("bucket").agg(F.min_by(F.struct("k", *payload), F.col("k")).alias("f"))
    # One row per bucket: a bounded window.
    wb = Window.orderBy("bucket")
    follow = firsts.select("bucket", F.lead("f").over(wb).alias("nf"))
    out = inner.join(F.broadcast(follow), "bucket", "left")
    out = out.select(
        F.col("k").alias("id_a"), F.coalesce("id_b", "nf.k").alias("id_b"),
        *[F.col(p).alias("a_" + p) for p in payload],
        *[F.when(F.col("id_b").isNotNull(), F.col("b_" + p)).otherwise(F.col("nf." + p)).alias("b_" + p)
          for p in payload])
    return out.where(F.col("id_b").isNotNull())


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def norm(a: Column) -> Column:
    return F.sqrt(dot(a, a))


def add(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: x + y)


def subtract(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: x - y)


def scale(a: Column, k: float) -> Column:
    return F.transform(a, lambda x: x * k)


def cosine(a: Column, b: Column) -> Column:
    na, nb = norm(a), norm(b)
    return F.when((na == 0) | (nb == 0), F.lit(0.0)).otherwise(dot(a, b) / (na * nb))


def consecutive_vectors(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """``id_a, id_b, a, b`` for each complete row and the next complete row by key."""
    rows = complete_rows(df, columns).select(c(key), vector(df, columns).alias("v"))
    pairs = next_rows(rows, key, ["v"])
    return pairs.select("id_a", "id_b", F.col("a_v").alias("a"), F.col("b_v").alias("b"))


def vector_arithmetic(pairs: DataFrame, factor: float = 2.0) -> DataFrame:
    return pairs.select("id_a", "id_b", add("a", "b").alias("suma"), subtract("a", "b").alias("resta"),
                        scale(F.col("a"), factor).alias("escala"))


def vector_dot_norm(pairs: DataFrame) -> DataFrame:
    return pairs.select("id_a", "id_b", dot(F.col("a"), F.col("b")).alias("producto"),
                        norm(F.col("a")).alias("norma_a"), norm(F.col("b")).alias("norma_b"))


def vector_similarity(pairs: DataFrame) -> DataFrame:
    return pairs.select("id_a", "id_b", norm(subtract("a", "b")).alias("distancia"),
                        cosine(F.col("a"), F.col("b")).alias("coseno"))


def first_rows(df: DataFrame, group: str, key: str, n: int) -> DataFrame:
    """The first ``n`` rows of each group by key, with ``rn`` 1..n.  The ranked
    limit runs per partition before the shuffle, so a hot group moves n rows."""
    w = Window.partitionBy(c(group)).orderBy(c(key))
    return df.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= n)


def group_blocks(df: DataFrame, group: str, key: str, columns: Sequence[str], n: int = 3) -> DataFrame:
    """Per group, the first ``n`` complete rows as ``ids`` and matrix ``m`` (n rows)."""
    rows = first_rows(complete_rows(df, columns), group, key, n)
    blocks = rows.groupBy(c(group).alias(group)).agg(
        F.array_sort(F.collect_list(F.struct("rn", c(key).alias("id"), vector(df, columns).alias("v"))))
        .alias("rows"))
    return (blocks.where(F.size("rows") == n)
            .select(group, F.transform("rows", lambda r: r["id"]).alias("ids"),
                    F.transform("rows", lambda r: r["v"]).alias("m")))


def cells(n: int) -> Column:
    """(i, j) pairs, 1-based, of an n×n matrix."""
    return F.inline(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"))
                              for i in range(1, n + 1) for j in range(1, n + 1)]))


def matrix_add_subtract(blocks_a: DataFrame, group: str) -> DataFrame:
    """``blocks_a`` has matrices ``ma`` and ``mb``; one row per group and cell."""
    out = blocks_a.select(group, "ma", "mb", cells(3))
    a = F.col("ma")[F.col("i") - 1][F.col("j") - 1]
    b = F.col("mb")[F.col("i") - 1][F.col("j") - 1]
    return out.select(group, F.col("i").cast("int").alias("i"), F.col("j").cast("int").alias("j"),
                      (a + b).alias("suma"), (a - b).alias("resta"))


def matrix_transpose(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Mᵀ of the matrix with one row per key and one column per measure, as coordinates."""
    rows = complete_rows(df, columns)
    return rows.select(c(key).alias("columna"), F.inline(F.array(*[
        F.struct(F.lit(j + 1).alias("fila"), value(df, n, True).alias("valor"))
        for j, n in enumerate(columns)]))).select("fila", "columna", "valor")


def gram_blocks(blocks: DataFrame, group: str, label: str) -> DataFrame:
    """A·Aᵀ of each group's block: cell (i, j) is row i · row j."""
    out = blocks.select(F.concat(F.lit(label), c(group)).alias("bloque"), "m", cells(3))
    return out.select("bloque", F.col("i").cast("int").alias("i"), F.col("j").cast("int").alias("j"),
                      dot(F.col("m")[F.col("i") - 1], F.col("m")[F.col("j") - 1]).alias("valor"))


def cross_product_total(df: DataFrame, columns: Sequence[str], label: str = "total") -> DataFrame:
    """Aᵀ·A over all complete rows in one aggregate: cell (i, j) = Σ xᵢ·xⱼ."""
    rows = complete_rows(df, columns)
    vals = [value(df, n, True) for n in columns]
    k = len(columns)
    one = rows.agg(*[F.sum(vals[i] * vals[j]).alias(f"s{i}_{j}") for i in range(k) for j in range(k)])
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(label).alias("bloque"), F.lit(i + 1).alias("i"), F.lit(j + 1).alias("j"),
                 F.coalesce(F.col(f"s{i}_{j}"), F.lit(0.0)).alias("valor"))
        for i in range(k) for j in range(k)])))


def det3(r1: Sequence[Column], r2: Sequence[Column], r3: Sequence[Column]) -> Column:
    a, b, cc = r1
    d, e, f = r2
    g, h, i = r3
    return a * (e * i - f * h) - b * (d * i - f * g) + cc * (d * h - e * g)


def nonsingular_blocks(df: DataFrame, group: str, key: str, columns: Sequence[str],
                       complete_on: Sequence[str], max_starts: int = 60, tol: float = 1e-6) -> DataFrame:
    """Per group, the first start s (of at most ``max_starts``) whose rows s..s+2
    form a matrix over ``columns`` with abs(determinant) > ``tol``; the fourth
    ``complete_on`` column travels along as the right-hand side."""
    rows = first_rows(complete_rows(df, complete_on), group, key, max_starts + 2)
    w = Window.partitionBy(c(group)).orderBy("rn")
    v = [value(df, n, True) for n in complete_on]
    rows = rows.select(c(group).alias(group), "rn", c(key).alias("id"), *[x.alias(f"x{i}") for i, x in enumerate(v)])
    k = len(complete_on)
    for lag in (1, 2):
        rows = rows.withColumn(f"id_{lag}", F.lead("id", lag).over(w))
        for i in range(k):
            rows = rows.withColumn(f"x{i}_{lag}", F.lead(f"x{i}", lag).over(w))
    m = len(columns)
    r1 = [F.col(f"x{i}") for i in range(m)]
    r2 = [F.col(f"x{i}_1") for i in range(m)]
    r3 = [F.col(f"x{i}_2") for i in range(m)]
    cand = (rows.where((F.col("rn") <= max_starts) & F.col("id_2").isNotNull())
            .withColumn("det", det3(r1, r2, r3)).where(F.abs("det") > tol))
    best = cand.groupBy(group).agg(F.min_by(F.struct(*[F.col(x) for x in cand.columns if x != group]),
                                            F.col("rn")).alias("b"))
    return best.select(group, "b.*")


def solve3(r1, r2, r3, rhs) -> list[Column]:
    """Cramer's rule for a 3×3 system (NULL when singular)."""
    d = det3(r1, r2, r3)

    def col_replaced(j):
        rows = [list(r1), list(r2), list(r3)]
        for i in range(3):
            rows[i][j] = rhs[i]
        return det3(*rows)

    return [F.when(d != 0, col_replaced(j) / d) for j in range(3)]
