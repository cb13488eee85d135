"""Outlier jobs over the loan, student and grain tables.

Each job takes a session and the folder holding the tables, and returns a
lazy DataFrame.  The SQL constants state the same results for DuckDB over
views named after the tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mesura.functions.columns import numeric_columns
from mesura.operators import outliers
from mesura.sources.tables import read_table

LOAN_KEY = "solicitud_id"
STUDENT_KEY = "alumno_id"
GRAIN_KEY = "muestra_id"


def loan_sigma_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """2σ bounds and outlier counts of every numeric loan measure."""
    loans = read_table(spark, folder, "loan_applications")
    cols = numeric_columns(loans, exclude=[LOAN_KEY])
    return outliers.sigma_outliers(loans, cols, k=2.0).drop("posicion")


def grain_outlier_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Grain samples whose area lies outside mean ± 2σ, with the side."""
    grain = read_table(spark, folder, "grain_measurements")
    return outliers.outlier_rows(grain, "area", k=2.0)


def loan_outlier_samples(spark: SparkSession, folder: str) -> DataFrame:
    """First 15 outlying values of each numeric loan measure, by application id."""
    loans = read_table(spark, folder, "loan_applications")
    cols = numeric_columns(loans, exclude=[LOAN_KEY])
    return outliers.outlier_samples(loans, cols, LOAN_KEY, k=2.0, limit=15)


def student_outlier_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Outlying cells over the student measures and the worst column."""
    students = read_table(spark, folder, "student_records")
    cols = numeric_columns(students, exclude=[STUDENT_KEY])
    return outliers.outlier_summary(students, cols, k=2.0)


def grain_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot figures of each grain measure."""
    grain = read_table(spark, folder, "grain_measurements")
    cols = numeric_columns(grain, exclude=[GRAIN_KEY])
    return outliers.box_stats(grain, cols)


LOAN_SIGMA_OUTLIERS_SQL = """
WITH v AS (
  UNPIVOT (
    SELECT CAST(edad AS DOUBLE) AS edad,
           CASE WHEN isnan(ingreso_anual) THEN NULL ELSE ingreso_anual END AS ingreso_anual,
           CASE WHEN isnan(monto_prestamo) THEN NULL ELSE monto_prestamo END AS monto_prestamo,
           CASE WHEN isnan(puntaje_credito) THEN NULL ELSE puntaje_credito END AS puntaje_credito,
           CASE WHEN isnan(deuda_sobre_ingreso) THEN NULL ELSE deuda_sobre_ingreso END AS deuda_sobre_ingreso,
           CASE WHEN isnan(anios_empleo) THEN NULL ELSE anios_empleo END AS anios_empleo,
           CAST(impagos_anteriores AS DOUBLE) AS impagos_anteriores
    FROM loan_applications)
  ON edad, ingreso_anual, monto_prestamo, puntaje_credito, deuda_sobre_ingreso, anios_empleo,
     impagos_anteriores
  INTO NAME columna VALUE valor
), s AS (
  SELECT columna, count(*) AS n, avg(valor) AS media, stddev_pop(valor) AS desv
  FROM v GROUP BY columna
)
SELECT s.columna, s.media, s.desv, s.media - 2 * s.desv AS inferior, s.media + 2 * s.desv AS superior,
       count(*) FILTER (WHERE v.valor < s.media - 2 * s.desv OR v.valor > s.media + 2 * s.desv) AS atipicos,
       100.0 * count(*) FILTER (WHERE v.valor < s.media - 2 * s.desv OR v.valor > s.media + 2 * s.desv)
         / s.n AS porcentaje
FROM s JOIN v USING (columna)
GROUP BY s.columna, s.media, s.desv, s.n
"""

GRAIN_OUTLIER_ROWS_SQL = """
WITH s AS (
  SELECT avg(a) AS media, stddev_pop(a) AS desv
  FROM (SELECT CASE WHEN isnan(area) THEN NULL ELSE area END AS a FROM grain_measurements)
)
SELECT g.*, CASE WHEN g.area > s.media + 2 * s.desv THEN 'alto' ELSE 'bajo' END AS lado
FROM grain_measurements g, s
WHERE g.area < s.media - 2 * s.desv OR g.area > s.media + 2 * s.desv
"""

LOAN_OUTLIER_SAMPLES_SQL = """
WITH v AS (
  UNPIVOT (
    SELECT solicitud_id, CAST(edad AS DOUBLE) AS edad,
           CASE WHEN isnan(ingreso_anual) THEN NULL ELSE ingreso_anual END AS ingreso_anual,
           CASE WHEN isnan(monto_prestamo) THEN NULL ELSE monto_prestamo END AS monto_prestamo,
           CASE WHEN isnan(puntaje_credito) THEN NULL ELSE puntaje_credito END AS puntaje_credito,
           CASE WHEN isnan(deuda_sobre_ingreso) THEN NULL ELSE deuda_sobre_ingreso END AS deuda_sobre_ingreso,
           CASE WHEN isnan(anios_empleo) THEN NULL ELSE anios_empleo END AS anios_empleo,
           CAST(impagos_anteriores AS DOUBLE) AS impagos_anteriores
    FROM loan_applications)
  ON edad, ingreso_anual, monto_prestamo, puntaje_credito, deuda_sobre_ingreso, anios_empleo,
     impagos_anteriores
  INTO NAME columna VALUE valor
), s AS (SELECT columna, avg(valor) AS media, stddev_pop(valor) AS desv FROM v GROUP BY columna),
o AS (SELECT v.columna, v.solicitud_id, v.valor,
        row_number() OVER (PARTITION BY v.columna ORDER BY v.solicitud_id) AS orden
      FROM v JOIN s USING (columna)
      WHERE v.valor < s.media - 2 * s.desv OR v.valor > s.media + 2 * s.desv)
SELECT columna, orden::INT AS orden, solicitud_id, valor FROM o WHERE orden <= 15
"""

STUDENT_OUTLIER_SUMMARY_SQL = """
WITH v AS (
  UNPIVOT (
    SELECT CASE WHEN isnan(horas_estudio) THEN NULL ELSE horas_estudio END AS horas_estudio,
           CASE WHEN isnan(asistencia) THEN NULL ELSE asistencia END AS asistencia,
           CASE WHEN isnan(horas_sueno) THEN NULL ELSE horas_sueno END AS horas_sueno,
           CASE WHEN isnan(nota_anterior) THEN NULL ELSE nota_anterior END AS nota_anterior,
           CASE WHEN isnan(nota_final) THEN NULL ELSE nota_final END AS nota_final
    FROM student_records)
  ON horas_estudio, asistencia, horas_sueno, nota_anterior, nota_final
  INTO NAME columna VALUE valor
), s AS (SELECT columna, avg(valor) AS media, stddev_pop(valor) AS desv FROM v GROUP BY columna),
k AS (SELECT columna, count(*) FILTER (WHERE valor < media - 2 * desv OR valor > media + 2 * desv) AS n
      FROM v JOIN s USING (columna) GROUP BY columna),
pos AS (SELECT * FROM (VALUES ('horas_estudio', 1), ('asistencia', 2), ('horas_sueno', 3),
        ('nota_anterior', 4), ('nota_final', 5)) AS t(columna, p)),
w AS (SELECT columna, n FROM k JOIN pos USING (columna) WHERE n > 0 ORDER BY n DESC, p LIMIT 1)
SELECT coalesce((SELECT sum(n) FROM k), 0) AS celdas,
       (SELECT count(*) FROM k WHERE n > 0)::INT AS columnas_afectadas,
       (SELECT columna FROM w) AS peor, coalesce((SELECT n FROM w), 0) AS peor_conteo
"""

GRAIN_BOX_STATS_SQL = """
WITH v AS (
  UNPIVOT (
    SELECT CASE WHEN isnan(area) THEN NULL ELSE area END AS area,
           CASE WHEN isnan(perimetro) THEN NULL ELSE perimetro END AS perimetro,
           CASE WHEN isnan(compacidad) THEN NULL ELSE compacidad END AS compacidad,
           CASE WHEN isnan(largo_grano) THEN NULL ELSE largo_grano END AS largo_grano,
           CASE WHEN isnan(ancho_grano) THEN NULL ELSE ancho_grano END AS ancho_grano,
           CASE WHEN isnan(coef_asimetria) THEN NULL ELSE coef_asimetria END AS coef_asimetria,
           CASE WHEN isnan(largo_surco) THEN NULL ELSE largo_surco END AS largo_surco,
           CASE WHEN isnan(humedad) THEN NULL ELSE humedad END AS humedad
    FROM grain_measurements)
  ON area, perimetro, compacidad, largo_grano, ancho_grano, coef_asimetria, largo_surco, humedad
  INTO NAME columna VALUE valor
), q AS (
  SELECT columna, quantile_cont(valor, 0.25) AS q1, quantile_cont(valor, 0.5) AS mediana,
         quantile_cont(valor, 0.75) AS q3 FROM v GROUP BY columna
), f AS (
  SELECT *, q1 - 1.5 * (q3 - q1) AS cerca_inf, q3 + 1.5 * (q3 - q1) AS cerca_sup FROM q
)
SELECT f.columna, q1, mediana, q3, cerca_inf, cerca_sup,
       min(valor) FILTER (WHERE valor >= cerca_inf) AS bigote_inf,
       max(valor) FILTER (WHERE valor <= cerca_sup) AS bigote_sup,
       count(*) FILTER (WHERE valor < cerca_inf OR valor > cerca_sup) AS fuera
FROM f JOIN v USING (columna)
GROUP BY f.columna, q1, mediana, q3, cerca_inf, cerca_sup
"""
