"""Linear-algebra jobs over the grain measurements.

Vectors are the first three measures (area, perimetro, compacidad) of each
complete row; blocks are the first complete rows of each batch (lote).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mesura.operators import linalg
from mesura.sources.tables import read_table

GRAIN = "grain_measurements"
KEY = "muestra_id"
GROUP = "lote"
VEC = ["area", "perimetro", "compacidad"]
VEC_B = ["largo_grano", "ancho_grano", "coef_asimetria"]
SYSTEM = VEC + ["largo_grano"]


def _pairs(spark, folder):
    return linalg.consecutive_vectors(read_table(spark, folder, GRAIN), KEY, VEC)


def grain_vector_arithmetic(spark: SparkSession, folder: str) -> DataFrame:
    """id_a, id_b, suma, resta, escala (2·a) of consecutive complete rows."""
    return linalg.vector_arithmetic(_pairs(spark, folder), 2.0)


def grain_vector_dot_norm(spark: SparkSession, folder: str) -> DataFrame:
    """id_a, id_b, producto, norma_a, norma_b of consecutive complete rows."""
    return linalg.vector_dot_norm(_pairs(spark, folder))


def grain_vector_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """id_a, id_b, distancia, coseno of consecutive complete rows."""
    return linalg.vector_similarity(_pairs(spark, folder))


def grain_matrix_add_subtract(spark: SparkSession, folder: str) -> DataFrame:
    """lote, i, j, suma, resta of A (first three measures) and B (next three)."""
    grain = read_table(spark, folder, GRAIN)
    rows = linalg.first_rows(linalg.complete_rows(grain, VEC + VEC_B), GROUP, KEY, 3)
    blocks = rows.groupBy(GROUP).agg(F.array_sort(F.collect_list(F.struct(
        "rn", linalg.vector(grain, VEC).alias("a"), linalg.vector(grain, VEC_B).alias("b")))).alias("r"))
    blocks = blocks.where(F.size("r") == 3).select(
        GROUP, F.transform("r", lambda x: x["a"]).alias("ma"), F.transform("r", lambda x: x["b"]).alias("mb"))
    return linalg.matrix_add_subtract(blocks, GROUP)


def grain_matrix_transpose(spark: SparkSession, folder: str) -> DataFrame:
    """fila, columna, valor of the transposed sample-by-measure matrix."""
    return linalg.matrix_transpose(read_table(spark, folder, GRAIN), KEY, VEC)


def grain_matrix_multiply(spark: SparkSession, folder: str) -> DataFrame:
    """bloque, i, j, valor: A·Aᵀ per batch block and Aᵀ·A over all complete rows."""
    grain = read_table(spark, folder, GRAIN)
    blocks = linalg.group_blocks(grain, GROUP, KEY, VEC, 3)
    return linalg.gram_blocks(blocks, GROUP, "lote:").unionByName(
        linalg.cross_product_total(grain, VEC, "total"))


def _blocks(spark, folder):
    grain = read_table(spark, folder, GRAIN)
    return linalg.nonsingular_blocks(grain, GROUP, KEY, VEC, SYSTEM, max_starts=60, tol=1e-6)


def grain_nonsingular_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """lote, inicio, id_1, id_2, id_3, determinante of each batch's first usable block."""
    b = _blocks(spark, folder)
    return b.select(GROUP, F.col("rn").cast("int").alias("inicio"), F.col("id").alias("id_1"),
                    F.col("id_1").alias("id_2"), F.col("id_2").alias("id_3"), F.col("det").alias("determinante"))


def grain_solve_systems(spark: SparkSession, folder: str) -> DataFrame:
    """lote, w1, w2, w3, residuo: A·w = b solved for each batch's non-singular block."""
    b = _blocks(spark, folder)
    r = [[F.col(f"x{i}{s}") for i in range(3)] for s in ("", "_1", "_2")]
    rhs = [F.col(f"x3{s}") for s in ("", "_1", "_2")]
    w = linalg.solve3(r[0], r[1], r[2], rhs)
    solved = b.select(GROUP, *[x.alias(f"w{i + 1}") for i, x in enumerate(w)],
                      *[x for row in r for x in row], *rhs)
    resid = [F.abs(r[k][0] * F.col("w1") + r[k][1] * F.col("w2") + r[k][2] * F.col("w3") - rhs[k])
             for k in range(3)]
    return solved.select(GROUP, "w1", "w2", "w3", F.greatest(*resid).alias("residuo"))


_COMPLETE3 = ("area IS NOT NULL AND NOT isnan(area) AND perimetro IS NOT NULL AND NOT isnan(perimetro) "
              "AND compacidad IS NOT NULL AND NOT isnan(compacidad)")

_PAIRS = f"""
WITH r AS (SELECT muestra_id, area, perimetro, compacidad FROM grain_measurements WHERE {_COMPLETE3}),
p AS (SELECT muestra_id AS id_a, lead(muestra_id) OVER (ORDER BY muestra_id) AS id_b,
        [area, perimetro, compacidad] AS a,
        lead([area, perimetro, compacidad]) OVER (ORDER BY muestra_id) AS b FROM r)
"""

GRAIN_VECTOR_ARITHMETIC_SQL = _PAIRS + """
SELECT id_a, id_b, [a[1] + b[1], a[2] + b[2], a[3] + b[3]] AS suma,
       [a[1] - b[1], a[2] - b[2], a[3] - b[3]] AS resta, [2 * a[1], 2 * a[2], 2 * a[3]] AS escala
FROM p WHERE id_b IS NOT NULL
"""

GRAIN_VECTOR_DOT_NORM_SQL = _PAIRS + """
SELECT id_a, id_b, a[1] * b[1] + a[2] * b[2] + a[3] * b[3] AS producto,
       sqrt(a[1] * a[1] + a[2] * a[2] + a[3] * a[3]) AS norma_a,
       sqrt(b[1] * b[1] + b[2] * b[2] + b[3] * b[3]) AS norma_b
FROM p WHERE id_b IS NOT NULL
"""

GRAIN_VECTOR_SIMILARITY_SQL = _PAIRS + """
SELECT id_a, id_b,
  sqrt(power(a[1] - b[1], 2) + power(a[2] - b[2], 2) + power(a[3] - b[3], 2)) AS distancia,
  CASE WHEN sqrt(a[1] * a[1] + a[2] * a[2] + a[3] * a[3]) = 0 OR sqrt(b[1] * b[1] + b[2] * b[2] + b[3] * b[3]) = 0
       THEN 0.0 ELSE (a[1] * b[1] + a[2] * b[2] + a[3] * b[3])
         / (sqrt(a[1] * a[1] + a[2] * a[2] + a[3] * a[3]) * sqrt(b[1] * b[1] + b[2] * b[2] + b[3] * b[3])) END
    AS coseno
FROM p WHERE id_b IS NOT NULL
"""

GRAIN_MATRIX_TRANSPOSE_SQL = f"""
SELECT 1 AS fila, muestra_id AS columna, area AS valor FROM grain_measurements WHERE {_COMPLETE3}
UNION ALL SELECT 2, muestra_id, perimetro FROM grain_measurements WHERE {_COMPLETE3}
UNION ALL SELECT 3, muestra_id, compacidad FROM grain_measurements WHERE {_COMPLETE3}
"""

GRAIN_MATRIX_ADD_SUBTRACT_SQL = f"""
WITH r AS (SELECT lote, row_number() OVER (PARTITION BY lote ORDER BY muestra_id) AS i,
             [area, perimetro, compacidad] AS a, [largo_grano, ancho_grano, coef_asimetria] AS b
           FROM grain_measurements
           WHERE {_COMPLETE3} AND largo_grano IS NOT NULL AND NOT isnan(largo_grano)
             AND ancho_grano IS NOT NULL AND NOT isnan(ancho_grano)
             AND coef_asimetria IS NOT NULL AND NOT isnan(coef_asimetria)),
k AS (SELECT lote FROM r GROUP BY lote HAVING count(*) >= 3),
j AS (SELECT unnest([1, 2, 3]) AS j)
SELECT r.lote, r.i::INT AS i, j.j::INT AS j, r.a[j.j] + r.b[j.j] AS suma, r.a[j.j] - r.b[j.j] AS resta
FROM r JOIN k USING (lote) CROSS JOIN j WHERE r.i <= 3
"""

GRAIN_MATRIX_MULTIPLY_SQL = f"""
WITH r AS (SELECT lote, row_number() OVER (PARTITION BY lote ORDER BY muestra_id) AS rn,
             [area, perimetro, compacidad] AS v FROM grain_measurements WHERE {_COMPLETE3}),
k AS (SELECT lote FROM r GROUP BY lote HAVING count(*) >= 3),
b AS (SELECT r.* FROM r JOIN k USING (lote) WHERE rn <= 3),
g AS (SELECT 'lote:' || x.lote AS bloque, x.rn::INT AS i, y.rn::INT AS j,
        x.v[1] * y.v[1] + x.v[2] * y.v[2] + x.v[3] * y.v[3] AS valor
      FROM b x JOIN b y ON x.lote = y.lote),
c AS (SELECT muestra_id, area AS m1, perimetro AS m2, compacidad AS m3 FROM grain_measurements WHERE {_COMPLETE3}),
t AS (UNPIVOT c ON m1, m2, m3 INTO NAME mi VALUE vi)
SELECT * FROM g
UNION ALL
SELECT 'total', CAST(substr(a.mi, 2) AS INT), CAST(substr(b.mi, 2) AS INT), sum(a.vi * b.vi)
FROM t a JOIN t b USING (muestra_id) GROUP BY a.mi, b.mi
"""

_BLOCK_ROWS = f"""
WITH r AS (SELECT lote, muestra_id, area, perimetro, compacidad, largo_grano,
             row_number() OVER (PARTITION BY lote ORDER BY muestra_id) AS rn
           FROM grain_measurements WHERE {_COMPLETE3} AND largo_grano IS NOT NULL AND NOT isnan(largo_grano)),
s AS (SELECT a.lote, a.rn AS inicio, a.muestra_id AS id_1, b.muestra_id AS id_2, c.muestra_id AS id_3,
        a.area AS a1, a.perimetro AS a2, a.compacidad AS a3, a.largo_grano AS y1,
        b.area AS b1, b.perimetro AS b2, b.compacidad AS b3, b.largo_grano AS y2,
        c.area AS c1, c.perimetro AS c2, c.compacidad AS c3, c.largo_grano AS y3
      FROM r a JOIN r b ON a.lote = b.lote AND b.rn = a.rn + 1 JOIN r c ON a.lote = c.lote AND c.rn = a.rn + 2
      WHERE a.rn <= 60),
d AS (SELECT *, a1 * (b2 * c3 - b3 * c2) - a2 * (b1 * c3 - b3 * c1) + a3 * (b1 * c2 - b2 * c1) AS det FROM s),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lote ORDER BY inicio) AS k
                     FROM d WHERE abs(det) > 1e-6) WHERE k = 1)
"""

GRAIN_NONSINGULAR_BLOCKS_SQL = _BLOCK_ROWS + """
SELECT lote, inicio::INT AS inicio, id_1, id_2, id_3, det AS determinante FROM f
"""

GRAIN_SOLVE_SYSTEMS_SQL = _BLOCK_ROWS + """,
w AS (SELECT lote, a1, a2, a3, b1, b2, b3, c1, c2, c3, y1, y2, y3,
        (y1 * (b2 * c3 - b3 * c2) - a2 * (y2 * c3 - b3 * y3) + a3 * (y2 * c2 - b2 * y3)) / det AS w1,
        (a1 * (y2 * c3 - b3 * y3) - y1 * (b1 * c3 - b3 * c1) + a3 * (b1 * y3 - y2 * c1)) / det AS w2,
        (a1 * (b2 * y3 - y2 * c2) - a2 * (b1 * y3 - y2 * c1) + y1 * (b1 * c2 - b2 * c1)) / det AS w3
      FROM f)
SELECT lote, w1, w2, w3,
  greatest(abs(a1 * w1 + a2 * w2 + a3 * w3 - y1), abs(b1 * w1 + b2 * w2 + b3 * w3 - y2),
           abs(c1 * w1 + c2 * w2 + c3 * w3 - y3)) AS residuo
FROM w
"""
