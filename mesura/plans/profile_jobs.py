"""Profiling jobs over the loan, student and grain tables.

Each job takes a session and the folder holding the tables and returns a lazy
DataFrame with the columns its docstring names.  The ``*_SQL`` constants
state the same result in DuckDB SQL over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mesura.functions.columns import c, is_missing, numeric_columns, string_columns, value
from mesura.functions.stats import approx_quantiles, column_moments, quantiles_wide
from mesura.operators import profile
from mesura.sources.tables import read_table, registry_spec

LOANS = "loan_applications"
STUDENTS = "student_records"
GRAIN = "grain_measurements"
LOAN_KEY = "solicitud_id"
STUDENT_KEY = "alumno_id"
GRAIN_KEY = "muestra_id"
LOAN_TARGET = "prestamo_aprobado"
STUDENT_TARGET = "nota_final"
GRAIN_TARGET = "clase"


def _loans(spark, folder):
    return read_table(spark, folder, LOANS)


def _students(spark, folder):
    return read_table(spark, folder, STUDENTS)


def _grain(spark, folder):
    return read_table(spark, folder, GRAIN)


# ---------------------------------------------------------------- loans

def loan_column_roles(spark: SparkSession, folder: str) -> DataFrame:
    """posicion, columna, tipo, rol of every loan column."""
    return profile.column_roles(spark, _loans(spark, folder))


def loan_table_overview(spark: SparkSession, folder: str) -> DataFrame:
    """filas, columnas, nulos, duplicados; duplicates ignore the id and the load time."""
    return profile.table_overview(_loans(spark, folder), ignore=[LOAN_KEY, "fecha_carga"])


def loan_describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """columna, conteo, media, desv (sample), minimo, q1, mediana, q3, maximo."""
    loans = _loans(spark, folder)
    return profile.describe_numeric(loans, numeric_columns(loans, [LOAN_KEY])).drop("posicion")


def loan_describe_categorical(spark: SparkSession, folder: str) -> DataFrame:
    """columna, conteo, distintos, top, frecuencia of every text column."""
    loans = _loans(spark, folder)
    return profile.describe_categorical(loans, string_columns(loans)).drop("posicion")


def loan_mean_vs_median(spark: SparkSession, folder: str) -> DataFrame:
    """columna, media, mediana, veredicto."""
    loans = _loans(spark, folder)
    return profile.mean_vs_median(loans, numeric_columns(loans, [LOAN_KEY])).drop("posicion")


def loan_distribution_shape(spark: SparkSession, folder: str) -> DataFrame:
    """columna, asimetria, forma, lado."""
    loans = _loans(spark, folder)
    return profile.distribution_shape(loans, numeric_columns(loans, [LOAN_KEY])).drop("posicion")


def loan_class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """mayor, n_mayor, menor, n_menor, balance_porcentual, balance_relativo."""
    return profile.class_balance(_loans(spark, folder), LOAN_TARGET)


def loan_feature_contract(spark: SparkSession, folder: str) -> DataFrame:
    """orden, columna, tipo, categoria for the registry's loan features."""
    spec = registry_spec(spark, folder, LOANS)
    features = [f for f in spec.features if f != spec.target]
    return profile.feature_contract(_loans(spark, folder), features)


def loan_bucket_fixed(spark: SparkSession, folder: str) -> DataFrame:
    """solicitud_id, monto_prestamo, tramo (Economico / Medio / Lujo)."""
    loans = _loans(spark, folder)
    out = profile.bucket_fixed(loans, "monto_prestamo", [0.0, 15000.0, 30000.0, float("inf")],
                               ["Economico", "Medio", "Lujo"])
    return out.select(LOAN_KEY, "monto_prestamo", "tramo")


def moisture_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """columna, conteo, q1, mediana, q3: exact quartiles of the moisture readings' measures, however often a value repeats."""
    readings = read_table(spark, folder, "moisture_readings")
    columns = ["humedad", "temperatura"]
    counts = readings.agg(*[F.count_if(~is_missing(readings, n)).alias(n) for n in columns]).select(F.inline(F.array(
        *[F.struct(F.lit(n).alias("columna"), F.col(n).alias("conteo")) for n in columns])))
    return counts.join(quantiles_wide(readings, columns, [0.25, 0.5, 0.75], ["q1", "mediana", "q3"]), "columna", "left")


MOISTURE_QUARTILES_SQL = """
WITH v AS (SELECT unnest(['humedad', 'temperatura']) AS columna, unnest([humedad, temperatura]) AS valor FROM moisture_readings)
SELECT columna, count(valor) AS conteo, quantile_cont(valor, 0.25) AS q1, quantile_cont(valor, 0.5) AS mediana,
       quantile_cont(valor, 0.75) AS q3
FROM (SELECT columna, CASE WHEN NOT isnan(valor) THEN valor END AS valor FROM v) GROUP BY columna
"""


def loan_bucket_quantile(spark: SparkSession, folder: str) -> DataFrame:
    """solicitud_id, puntaje_credito, tercil (Bajo / Medio / Alto)."""
    loans = _loans(spark, folder)
    out = profile.bucket_quantile(loans, "puntaje_credito", ["Bajo", "Medio", "Alto"])
    return out.select(LOAN_KEY, "puntaje_credito", "tercil")


def loan_approx_describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """columna, conteo, minimo, q1, mediana, q3, maximo with sketch quartiles.

    Quartiles come from a Greenwald-Khanna sketch with accuracy 10000, so each
    returned value is present in the column and its rank is within 0.0001·n
    of the exact rank; one pass, bounded memory per column.
    """
    loans = _loans(spark, folder)
    cols = numeric_columns(loans, [LOAN_KEY])
    m = column_moments(loans, cols, measures=("minimo", "maximo")).where(F.col("n") > 0)
    q = approx_quantiles(loans, cols, [0.25, 0.5, 0.75], accuracy=10000)
    return (m.join(q, "columna")
            .select("columna", F.col("n").cast("bigint").alias("conteo"), "minimo",
                    F.col("quantiles")[0].alias("q1"), F.col("quantiles")[1].alias("mediana"),
                    F.col("quantiles")[2].alias("q3"), "maximo"))


def loan_approx_identifier_screen(spark: SparkSession, folder: str) -> DataFrame:
    """columna, filas, distintos_aprox, candidata (HyperLogLog++ at 2% error)."""
    return profile.approx_identifier_screen(_loans(spark, folder), rsd=0.02)


# ---------------------------------------------------------------- students

def student_identifier_columns(spark: SparkSession, folder: str) -> DataFrame:
    """columna, distintos, por_nombre, por_valores, identificadora."""
    return profile.identifier_columns(_students(spark, folder))


def student_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """columna, nulos, porcentaje in table order."""
    return profile.null_counts(_students(spark, folder)).drop("posicion")


def student_descriptive_stats(spark: SparkSession, folder: str) -> DataFrame:
    """columna, media, mediana, moda, minimo, maximo, rango, varianza, desv."""
    students = _students(spark, folder)
    return profile.descriptive_stats(students, numeric_columns(students, [STUDENT_KEY])).drop("posicion")


def student_dispersion_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """columna, cv, puesto: measures ranked by coefficient of variation."""
    students = _students(spark, folder)
    stats = profile.descriptive_stats(students, numeric_columns(students, [STUDENT_KEY]))
    return profile.dispersion_ranking(stats)


def student_correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """columna_a, columna_b, r, fuerza, signo over every ordered pair of measures."""
    students = _students(spark, folder)
    out = profile.correlation_matrix(students, numeric_columns(students, [STUDENT_KEY]))
    return out.drop("pos_a", "pos_b")


def student_head_tail(spark: SparkSession, folder: str) -> DataFrame:
    """extremo, orden and all columns of the first and last five records."""
    return profile.head_tail(_students(spark, folder), STUDENT_KEY, 5)


# ---------------------------------------------------------------- grain

def grain_variance_crosscheck(spark: SparkSession, folder: str) -> DataFrame:
    """columna, varianza_manual, desv_manual, varianza, desv, diferencia, coincide."""
    grain = _grain(spark, folder)
    return profile.variance_crosscheck(grain, numeric_columns(grain, [GRAIN_KEY])).drop("posicion")


def grain_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """columna, bin, desde, hasta, conteo with 18 bins per measure."""
    grain = _grain(spark, folder)
    return profile.histogram(grain, numeric_columns(grain, [GRAIN_KEY]), bins=18).drop("posicion")


def grain_density_curve(spark: SparkSession, folder: str) -> DataFrame:
    """columna, punto, x, densidad on 200 points per measure."""
    grain = _grain(spark, folder)
    return profile.density_curve(grain, numeric_columns(grain, [GRAIN_KEY]), points=200).drop("posicion")


def grain_target_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """clase, conteo, porcentaje."""
    return profile.target_distribution(_grain(spark, folder), GRAIN_TARGET)


def grain_class_means(spark: SparkSession, folder: str) -> DataFrame:
    """columna, clase, media, orden."""
    grain = _grain(spark, folder)
    return profile.class_means(grain, numeric_columns(grain, [GRAIN_KEY]), GRAIN_TARGET).drop("posicion")


def grain_scatter_grid(spark: SparkSession, folder: str) -> DataFrame:
    """celda_x, celda_y, clase, conteo of area against perimetro."""
    return profile.scatter_grid(_grain(spark, folder), "area", "perimetro", GRAIN_TARGET, cells=20)


def grain_strongest_pair(spark: SparkSession, folder: str) -> DataFrame:
    """columna_a, columna_b, r of the most correlated pair of measures."""
    grain = _grain(spark, folder)
    return profile.strongest_pair(grain, numeric_columns(grain, [GRAIN_KEY]))


def grain_complete_cases(spark: SparkSession, folder: str) -> DataFrame:
    """muestra_id and the numeric measures of rows with none of them missing."""
    grain = _grain(spark, folder)
    cols = numeric_columns(grain, [GRAIN_KEY, GRAIN_TARGET])
    complete = None
    for n in cols:
        ok = ~is_missing(grain, n)
        complete = ok if complete is None else complete & ok
    return grain.where(complete).select(c(GRAIN_KEY), *[value(grain, n).alias(n) for n in cols])


# ---------------------------------------------------------------- SQL

def _unpivot(table: str, numeric: list[str], ints: set[str] = frozenset(), ids: str = "") -> str:
    """DuckDB text: non-null (ids, columna, pos, valor) rows of ``numeric`` columns."""
    parts = []
    for i, n in enumerate(numeric):
        v = f"CAST({n} AS DOUBLE)" if n in ints else f"CASE WHEN isnan({n}) THEN NULL ELSE {n} END"
        parts.append(f"SELECT {ids}'{n}' AS columna, {i} AS pos, {v} AS valor FROM {table}")
    return "SELECT * FROM (" + "\n  UNION ALL ".join(parts) + ") WHERE valor IS NOT NULL"


LOAN_NUMERIC = ["edad", "ingreso_anual", "monto_prestamo", "puntaje_credito", "deuda_sobre_ingreso",
                "anios_empleo", "impagos_anteriores"]
STUDENT_NUMERIC = ["horas_estudio", "asistencia", "horas_sueno", "nota_anterior", "nota_final"]
GRAIN_NUMERIC = ["area", "perimetro", "compacidad", "largo_grano", "ancho_grano", "coef_asimetria",
                 "largo_surco", "humedad"]

LOAN_VALUES_SQL = _unpivot(LOANS, LOAN_NUMERIC, {"edad", "impagos_anteriores"})
STUDENT_VALUES_SQL = _unpivot(STUDENTS, STUDENT_NUMERIC)
GRAIN_VALUES_SQL = _unpivot(GRAIN, GRAIN_NUMERIC)

LOAN_TABLE_OVERVIEW_SQL = """
SELECT (SELECT count(*) FROM loan_applications) AS filas, 14 AS columnas,
  (SELECT sum((solicitud_id IS NULL)::INT + (sucursal IS NULL)::INT + (fecha_solicitud IS NULL)::INT
     + (fecha_carga IS NULL)::INT + (edad IS NULL)::INT
     + (ingreso_anual IS NULL OR isnan(ingreso_anual))::INT
     + (monto_prestamo IS NULL OR isnan(monto_prestamo))::INT
     + (puntaje_credito IS NULL OR isnan(puntaje_credito))::INT
     + (deuda_sobre_ingreso IS NULL OR isnan(deuda_sobre_ingreso))::INT
     + (anios_empleo IS NULL OR isnan(anios_empleo))::INT
     + (impagos_anteriores IS NULL)::INT + (motivo_prestamo IS NULL)::INT
     + (observaciones IS NULL)::INT + (prestamo_aprobado IS NULL)::INT) FROM loan_applications) AS nulos,
  (SELECT coalesce(sum(g - 1), 0) FROM (
     SELECT count(*) AS g FROM loan_applications
     GROUP BY sucursal, fecha_solicitud, edad, ingreso_anual, monto_prestamo, puntaje_credito,
              deuda_sobre_ingreso, anios_empleo, impagos_anteriores, motivo_prestamo, observaciones,
              prestamo_aprobado)) AS duplicados
"""

_LOAN_NAMES = "SELECT unnest([" + ", ".join(f"'{n}'" for n in LOAN_NUMERIC) + "]) AS columna"

LOAN_DESCRIBE_NUMERIC_SQL = f"""
WITH v AS ({LOAN_VALUES_SQL}),
d AS (SELECT columna, count(*) AS conteo, avg(valor) AS media, stddev_samp(valor) AS desv,
        min(valor) AS minimo, quantile_cont(valor, 0.25) AS q1, quantile_cont(valor, 0.5) AS mediana,
        quantile_cont(valor, 0.75) AS q3, max(valor) AS maximo
      FROM v GROUP BY columna)
SELECT n.columna, coalesce(d.conteo, 0) AS conteo, media, desv, minimo, q1, mediana, q3, maximo
FROM ({_LOAN_NAMES}) n LEFT JOIN d USING (columna)
"""

LOAN_DESCRIBE_CATEGORICAL_SQL = """
WITH v AS (
  SELECT 'sucursal' AS columna, sucursal AS valor FROM loan_applications
  UNION ALL SELECT 'motivo_prestamo', motivo_prestamo FROM loan_applications
  UNION ALL SELECT 'observaciones', observaciones FROM loan_applications
  UNION ALL SELECT 'prestamo_aprobado', prestamo_aprobado FROM loan_applications
), vc AS (
  SELECT columna, valor, count(*) AS n FROM v WHERE valor IS NOT NULL GROUP BY columna, valor
), top AS (
  SELECT columna, valor, n FROM (
    SELECT *, row_number() OVER (PARTITION BY columna ORDER BY n DESC, valor) AS rn FROM vc) WHERE rn = 1
), base AS (
  SELECT columna, count(valor) AS conteo FROM v GROUP BY columna
)
SELECT b.columna, b.conteo, (SELECT count(*) FROM vc WHERE vc.columna = b.columna) AS distintos,
       t.valor AS top, coalesce(t.n, 0) AS frecuencia
FROM base b LEFT JOIN top t USING (columna)
"""

LOAN_MEAN_VS_MEDIAN_SQL = f"""
WITH v AS ({LOAN_VALUES_SQL}),
s AS (SELECT columna, avg(valor) AS media, quantile_cont(valor, 0.5) AS mediana FROM v GROUP BY columna)
SELECT columna, media, mediana,
  CASE WHEN abs(media - mediana) <= 0.01 * abs(mediana) THEN 'pareja'
       WHEN media > mediana THEN 'arriba' ELSE 'abajo' END AS veredicto
FROM s
"""

LOAN_DISTRIBUTION_SHAPE_SQL = f"""
WITH v AS ({LOAN_VALUES_SQL}),
s AS (SELECT columna, count(*) AS n, avg(valor) AS mu FROM v GROUP BY columna),
m AS (SELECT columna, n, avg(power(valor - mu, 2)) AS m2, avg(power(valor - mu, 3)) AS m3
      FROM v JOIN s USING (columna) GROUP BY columna, n),
a AS (SELECT columna,
        CASE WHEN n > 2 AND m2 > 0 THEN (m3 / power(m2, 1.5)) * sqrt(n * (n - 1.0)) / (n - 2) END AS asimetria
      FROM m)
SELECT n.columna, asimetria,
  CASE WHEN abs(asimetria) < 0.5 THEN 'simetrica' WHEN abs(asimetria) < 1 THEN 'moderada'
       WHEN asimetria IS NOT NULL THEN 'fuerte' END AS forma,
  CASE WHEN asimetria > 0 THEN 'derecha' WHEN asimetria < 0 THEN 'izquierda' END AS lado
FROM ({_LOAN_NAMES}) n LEFT JOIN a USING (columna)
"""

LOAN_CLASS_BALANCE_SQL = """
WITH k AS (SELECT prestamo_aprobado AS clase, count(*) AS n FROM loan_applications
           WHERE prestamo_aprobado IS NOT NULL GROUP BY 1),
t AS (SELECT sum(n) AS total FROM k),
hi AS (SELECT clase, n FROM k ORDER BY n DESC, clase LIMIT 1),
lo AS (SELECT clase, n FROM k ORDER BY n ASC, clase LIMIT 1)
SELECT hi.clase AS mayor, hi.n AS n_mayor, lo.clase AS menor, lo.n AS n_menor,
  round(100.0 * hi.n / t.total) - round(100.0 * lo.n / t.total) <= 20 AS balance_porcentual,
  hi.n - lo.n <= 0.1 * hi.n AS balance_relativo
FROM hi, lo, t
"""

LOAN_FEATURE_CONTRACT_SQL = """
SELECT * FROM (VALUES (1, 'edad', 'numerica', NULL), (2, 'ingreso_anual', 'numerica', NULL),
  (3, 'monto_prestamo', 'numerica', NULL), (4, 'puntaje_credito', 'numerica', NULL),
  (5, 'deuda_sobre_ingreso', 'numerica', NULL), (6, 'anios_empleo', 'numerica', NULL),
  (7, 'impagos_anteriores', 'numerica', NULL)) AS t(orden, columna, tipo, categoria)
UNION ALL
SELECT DISTINCT 8, 'motivo_prestamo', 'categorica', motivo_prestamo
FROM loan_applications WHERE motivo_prestamo IS NOT NULL
"""

LOAN_BUCKET_FIXED_SQL = """
SELECT solicitud_id, monto_prestamo,
  CASE WHEN isnan(monto_prestamo) THEN NULL
       WHEN monto_prestamo > 0 AND monto_prestamo <= 15000 THEN 'Economico'
       WHEN monto_prestamo > 15000 AND monto_prestamo <= 30000 THEN 'Medio'
       WHEN monto_prestamo > 30000 THEN 'Lujo' END AS tramo
FROM loan_applications
"""

LOAN_BUCKET_QUANTILE_SQL = """
WITH e AS (
  SELECT quantile_cont(v, 1 / 3) AS e1, quantile_cont(v, 2 / 3) AS e2
  FROM (SELECT CASE WHEN isnan(puntaje_credito) THEN NULL ELSE puntaje_credito END AS v
        FROM loan_applications) WHERE v IS NOT NULL
)
SELECT solicitud_id, puntaje_credito,
  CASE WHEN puntaje_credito IS NULL OR isnan(puntaje_credito) THEN NULL
       WHEN puntaje_credito <= e1 THEN 'Bajo' WHEN puntaje_credito <= e2 THEN 'Medio' ELSE 'Alto' END AS tercil
FROM loan_applications, e
"""

STUDENT_NULL_COUNTS_SQL = """
WITH n AS (SELECT count(*) AS filas,
  count(*) FILTER (WHERE alumno_id IS NULL) AS alumno_id,
  count(*) FILTER (WHERE alumno IS NULL) AS alumno,
  count(*) FILTER (WHERE cohorte IS NULL) AS cohorte,
  count(*) FILTER (WHERE horas_estudio IS NULL OR isnan(horas_estudio)) AS horas_estudio,
  count(*) FILTER (WHERE asistencia IS NULL OR isnan(asistencia)) AS asistencia,
  count(*) FILTER (WHERE horas_sueno IS NULL OR isnan(horas_sueno)) AS horas_sueno,
  count(*) FILTER (WHERE nota_anterior IS NULL OR isnan(nota_anterior)) AS nota_anterior,
  count(*) FILTER (WHERE apoyo_familiar IS NULL) AS apoyo_familiar,
  count(*) FILTER (WHERE actividades_extra IS NULL) AS actividades_extra,
  count(*) FILTER (WHERE nota_final IS NULL OR isnan(nota_final)) AS nota_final
  FROM student_records)
SELECT columna, nulos, CASE WHEN filas > 0 THEN 100.0 * nulos / filas END AS porcentaje
FROM (UNPIVOT (SELECT * FROM n) ON alumno_id, alumno, cohorte, horas_estudio, asistencia, horas_sueno,
      nota_anterior, apoyo_familiar, actividades_extra, nota_final INTO NAME columna VALUE nulos)
"""

STUDENT_IDENTIFIER_COLUMNS_SQL = """
WITH d AS (SELECT count(*) AS filas,
  count(DISTINCT alumno_id) AS alumno_id, count(DISTINCT alumno) AS alumno,
  count(DISTINCT cohorte) AS cohorte,
  count(DISTINCT CASE WHEN isnan(horas_estudio) THEN NULL ELSE horas_estudio END) AS horas_estudio,
  count(DISTINCT CASE WHEN isnan(asistencia) THEN NULL ELSE asistencia END) AS asistencia,
  count(DISTINCT CASE WHEN isnan(horas_sueno) THEN NULL ELSE horas_sueno END) AS horas_sueno,
  count(DISTINCT CASE WHEN isnan(nota_anterior) THEN NULL ELSE nota_anterior END) AS nota_anterior,
  count(DISTINCT apoyo_familiar) AS apoyo_familiar, count(DISTINCT actividades_extra) AS actividades_extra,
  count(DISTINCT CASE WHEN isnan(nota_final) THEN NULL ELSE nota_final END) AS nota_final
  FROM student_records),
u AS (UNPIVOT (SELECT * FROM d) ON alumno_id, alumno, cohorte, horas_estudio, asistencia, horas_sueno,
      nota_anterior, apoyo_familiar, actividades_extra, nota_final INTO NAME columna VALUE distintos)
SELECT columna, distintos,
  lower(trim(columna)) IN ('id', 'n', 'n°', 'no', 'nro', 'número', 'numero', 'nombre', 'apellido',
                           'index', 'índice', 'indice', 'codigo', 'código') AS por_nombre,
  filas > 1 AND distintos = filas AS por_valores,
  lower(trim(columna)) IN ('id', 'n', 'n°', 'no', 'nro', 'número', 'numero', 'nombre', 'apellido',
                           'index', 'índice', 'indice', 'codigo', 'código') OR (filas > 1 AND distintos = filas)
    AS identificadora
FROM u
"""

STUDENT_DESCRIPTIVE_STATS_SQL = f"""
WITH v AS ({STUDENT_VALUES_SQL}),
mo AS (SELECT columna, valor AS moda FROM (
  SELECT columna, valor, row_number() OVER (PARTITION BY columna ORDER BY count(*) DESC, valor) AS rn
  FROM v GROUP BY columna, valor) WHERE rn = 1)
SELECT columna, avg(valor) AS media, quantile_cont(valor, 0.5) AS mediana, any_value(mo.moda) AS moda,
  min(valor) AS minimo, max(valor) AS maximo, max(valor) - min(valor) AS rango,
  var_pop(valor) AS varianza, stddev_pop(valor) AS desv
FROM v JOIN mo USING (columna) GROUP BY columna
"""

STUDENT_DISPERSION_RANKING_SQL = f"""
WITH v AS ({STUDENT_VALUES_SQL}),
s AS (SELECT columna, avg(valor) AS media, stddev_pop(valor) AS desv FROM v GROUP BY columna),
k AS (SELECT columna, abs(desv / media) AS cv FROM s WHERE abs(media) >= greatest(1e-9, 0.02 * desv))
SELECT columna, cv, row_number() OVER (ORDER BY cv DESC, columna)::INT AS puesto
FROM k WHERE (SELECT count(*) FROM k) >= 2
"""

STUDENT_CORRELATION_MATRIX_SQL = """
WITH t AS (
  SELECT CASE WHEN isnan(horas_estudio) THEN NULL ELSE horas_estudio END AS horas_estudio,
         CASE WHEN isnan(asistencia) THEN NULL ELSE asistencia END AS asistencia,
         CASE WHEN isnan(horas_sueno) THEN NULL ELSE horas_sueno END AS horas_sueno,
         CASE WHEN isnan(nota_anterior) THEN NULL ELSE nota_anterior END AS nota_anterior,
         CASE WHEN isnan(nota_final) THEN NULL ELSE nota_final END AS nota_final,
         row_number() OVER () AS rid
  FROM student_records),
l AS (UNPIVOT t ON horas_estudio, asistencia, horas_sueno, nota_anterior, nota_final
      INTO NAME columna VALUE valor),
p AS (SELECT a.columna AS columna_a, b.columna AS columna_b,
        count(*) AS n, covar_pop(a.valor, b.valor) AS cv, stddev_pop(a.valor) AS sa, stddev_pop(b.valor) AS sb
      FROM l a JOIN l b USING (rid) GROUP BY 1, 2),
r AS (SELECT columna_a, columna_b,
        CASE WHEN n >= 2 AND sa > 0 AND sb > 0 THEN
          CASE WHEN columna_a = columna_b THEN 1.0 ELSE greatest(-1.0, least(1.0, cv / (sa * sb))) END END AS r
      FROM p),
names AS (SELECT unnest(['horas_estudio', 'asistencia', 'horas_sueno', 'nota_anterior', 'nota_final']) AS c)
SELECT x.c AS columna_a, y.c AS columna_b, r.r,
  CASE WHEN abs(r.r) < 0.3 THEN 'debil' WHEN abs(r.r) < 0.6 THEN 'moderada'
       WHEN r.r IS NOT NULL THEN 'fuerte' END AS fuerza,
  CASE WHEN r.r > 0 THEN 'positiva' WHEN r.r < 0 THEN 'negativa' END AS signo
FROM names x CROSS JOIN names y
LEFT JOIN r ON r.columna_a = x.c AND r.columna_b = y.c
"""

STUDENT_HEAD_TAIL_SQL = """
SELECT 'inicio' AS extremo, row_number() OVER (ORDER BY alumno_id)::INT AS orden, *
FROM (SELECT * FROM student_records ORDER BY alumno_id LIMIT 5)
UNION ALL
SELECT 'fin', row_number() OVER (ORDER BY alumno_id DESC)::INT, *
FROM (SELECT * FROM student_records ORDER BY alumno_id DESC LIMIT 5)
"""

GRAIN_VARIANCE_CROSSCHECK_SQL = f"""
WITH v AS ({GRAIN_VALUES_SQL}),
s AS (SELECT columna, avg(valor) AS mu, var_pop(valor) AS varianza, stddev_pop(valor) AS desv
      FROM v GROUP BY columna),
m AS (SELECT columna, avg(power(valor - mu, 2)) AS vm FROM v JOIN s USING (columna) GROUP BY columna)
SELECT columna, vm AS varianza_manual, sqrt(vm) AS desv_manual, varianza, desv,
       abs(vm - varianza) AS diferencia, abs(vm - varianza) <= 1e-9 * greatest(1, varianza) AS coincide
FROM m JOIN s USING (columna)
"""

GRAIN_HISTOGRAM_SQL = f"""
WITH v AS ({GRAIN_VALUES_SQL}),
b AS (SELECT columna, min(valor) AS lo, max(valor) AS hi FROM v GROUP BY columna),
k AS (SELECT columna,
        CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((valor - lo) / (hi - lo) * 18) AS INT) + 1, 18) END AS bin,
        count(*) AS conteo
      FROM v JOIN b USING (columna) GROUP BY 1, 2),
g AS (SELECT columna, lo, hi, unnest(range(1, 19)) AS bin FROM b)
SELECT g.columna, g.bin::INT AS bin, g.lo + (g.bin - 1) * (g.hi - g.lo) / 18 AS desde,
       g.lo + g.bin * (g.hi - g.lo) / 18 AS hasta, coalesce(k.conteo, 0) AS conteo
FROM g LEFT JOIN k ON g.columna = k.columna AND g.bin = k.bin
"""

GRAIN_DENSITY_CURVE_SQL = f"""
WITH v AS ({GRAIN_VALUES_SQL}),
b AS (SELECT columna, count(*) AS n, min(valor) AS lo, max(valor) AS hi,
        stddev_samp(valor) * power(count(*), -0.2) AS h
      FROM v GROUP BY columna HAVING count(*) >= 2 AND stddev_samp(valor) > 0),
g AS (SELECT columna, n, h, unnest(range(1, 201)) AS punto, lo, hi FROM b),
x AS (SELECT columna, n, h, punto, lo + (punto - 1) * (hi - lo) / 199 AS x FROM g)
SELECT x.columna, x.punto::INT AS punto, x.x,
  sum(exp(-power((x.x - v.valor) / x.h, 2) / 2)) / (x.n * x.h * sqrt(2 * pi())) AS densidad
FROM x JOIN v USING (columna) GROUP BY x.columna, x.punto, x.x, x.n, x.h
"""

GRAIN_TARGET_DISTRIBUTION_SQL = """
SELECT clase, count(*) AS conteo,
  round(100.0 * count(*) / (SELECT count(clase) FROM grain_measurements), 1) AS porcentaje
FROM grain_measurements WHERE clase IS NOT NULL GROUP BY clase
"""

GRAIN_CLASS_MEANS_SQL = f"""
WITH v AS (SELECT * FROM ({_unpivot(GRAIN, GRAIN_NUMERIC, ids="clase, ")}) WHERE clase IS NOT NULL),
m AS (SELECT columna, clase, avg(valor) AS media FROM v GROUP BY columna, clase)
SELECT columna, clase, media, row_number() OVER (PARTITION BY columna ORDER BY media, clase)::INT AS orden
FROM m
"""

GRAIN_SCATTER_GRID_SQL = """
WITH k AS (
  SELECT area AS x, perimetro AS y, clase FROM grain_measurements
  WHERE area IS NOT NULL AND NOT isnan(area) AND perimetro IS NOT NULL AND NOT isnan(perimetro)
    AND clase IS NOT NULL),
b AS (SELECT min(x) AS x0, max(x) AS x1, min(y) AS y0, max(y) AS y1 FROM k)
SELECT CASE WHEN x1 = x0 THEN 1 ELSE least(CAST(floor((x - x0) / (x1 - x0) * 20) AS INT) + 1, 20) END AS celda_x,
       CASE WHEN y1 = y0 THEN 1 ELSE least(CAST(floor((y - y0) / (y1 - y0) * 20) AS INT) + 1, 20) END AS celda_y,
       clase, count(*) AS conteo
FROM k, b GROUP BY 1, 2, 3
"""

GRAIN_STRONGEST_PAIR_SQL = f"""
WITH t AS (SELECT *, row_number() OVER () AS rid FROM grain_measurements),
l AS (SELECT * FROM ({_unpivot('t', GRAIN_NUMERIC, ids='rid, ')})),
p AS (SELECT a.columna AS columna_a, b.columna AS columna_b, a.pos AS pa, b.pos AS pb,
        count(*) AS n, covar_pop(a.valor, b.valor) AS cv, stddev_pop(a.valor) AS sa, stddev_pop(b.valor) AS sb
      FROM l a JOIN l b ON a.rid = b.rid AND a.pos < b.pos GROUP BY 1, 2, 3, 4),
r AS (SELECT columna_a, columna_b, pa, pb, greatest(-1.0, least(1.0, cv / (sa * sb))) AS r
      FROM p WHERE n >= 2 AND sa > 0 AND sb > 0)
SELECT columna_a, columna_b, r FROM r ORDER BY abs(r) DESC, pa, pb LIMIT 1
"""

GRAIN_COMPLETE_CASES_SQL = """
SELECT muestra_id, area, perimetro, compacidad, largo_grano, ancho_grano, coef_asimetria, largo_surco, humedad
FROM grain_measurements
WHERE area IS NOT NULL AND NOT isnan(area) AND perimetro IS NOT NULL AND NOT isnan(perimetro)
  AND compacidad IS NOT NULL AND NOT isnan(compacidad) AND largo_grano IS NOT NULL AND NOT isnan(largo_grano)
  AND ancho_grano IS NOT NULL AND NOT isnan(ancho_grano)
  AND coef_asimetria IS NOT NULL AND NOT isnan(coef_asimetria)
  AND largo_surco IS NOT NULL AND NOT isnan(largo_surco) AND humedad IS NOT NULL AND NOT isnan(humedad)
"""
