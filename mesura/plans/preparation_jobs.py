"""Preparation jobs: cleaning, imputation, encoding, scaling and preprocessing.

Each job takes a session and the folder of tables and returns a DataFrame;
the ``*_SQL`` constants state the result for DuckDB where SQL can.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mesura.functions.columns import numeric_columns
from mesura.functions.stats import column_moments
from mesura.operators import prepare
from mesura.operators.preprocess import prepare_for_model, preprocess
from mesura.sources.tables import read_table, registry_spec
from mesura.sources.writers import written_table

LOANS, STUDENTS, GRAIN = "loan_applications", "student_records", "grain_measurements"
STUDENT_FEATURES_NUMERIC = ["horas_estudio", "asistencia", "horas_sueno", "nota_anterior"]
STUDENT_TEXT = ["cohorte", "apoyo_familiar", "actividades_extra"]


def student_drop_name_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Student records without the person-name column."""
    return prepare.drop_name_columns(read_table(spark, folder, STUDENTS), "nota_final")


def student_clean_target(spark: SparkSession, folder: str) -> DataFrame:
    """Student records with a final grade; the dropped count is ``student_clean_target_report``."""
    return prepare.clean_target(read_table(spark, folder, STUDENTS), "nota_final").table


def student_clean_target_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row: rows dropped for a missing final grade and whether the grade became integer."""
    res = prepare.clean_target(read_table(spark, folder, STUDENTS), "nota_final")
    return spark.createDataFrame([(res.dropped, res.cast_to_integer)], "eliminadas bigint, entero boolean")


def student_rename_recode(spark: SparkSession, folder: str) -> DataFrame:
    """Renamed student columns and English category values; unmapped values stay."""
    students = read_table(spark, folder, STUDENTS)
    # Category translations (exact match only).
    support = {"Bajo": "Low", "Medio": "Medium", "Alto": "High"}
    activities = {"Sí": "Yes", "No": "No"}
    out = students.replace(support, subset=["apoyo_familiar"]).replace(activities, subset=["actividades_extra"])
    return out.withColumnsRenamed({"horas_estudio": "study_hours", "nota_final": "final_grade"})


def student_impute_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric student features with missing values filled by the column mean."""
    students = read_table(spark, folder, STUDENTS)
    return prepare.impute_mean(students, STUDENT_FEATURES_NUMERIC)


def student_impute_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Text student features with NULLs filled by the most frequent value."""
    students = read_table(spark, folder, STUDENTS)
    return prepare.impute_mode(students, STUDENT_TEXT)


def student_deduplicate(spark: SparkSession, folder: str) -> DataFrame:
    """Student records without rows repeating an earlier record (all but the id)."""
    return prepare.deduplicate(read_table(spark, folder, STUDENTS), "alumno_id")


def student_encode_binary(spark: SparkSession, folder: str) -> DataFrame:
    """Mode-filled student records with two-valued text features as 0/1."""
    students = prepare.impute_mode(read_table(spark, folder, STUDENTS), STUDENT_TEXT)
    return prepare.encode_binary(students, STUDENT_TEXT)


def loan_encode_one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """Loans with the loan purpose (mode-filled) as one indicator column per value."""
    loans = read_table(spark, folder, LOANS)
    spec = registry_spec(spark, folder, LOANS)
    text = prepare.text_features(loans, spec.features)
    filled = prepare.impute_mode(loans, text)
    vocab = prepare.fit_vocabularies(filled, text)
    multi = [n for n in text if len(vocab[n]) > 2]
    return prepare.encode_one_hot(filled, multi, {n: vocab[n] for n in multi})


def grain_encode_target(spark: SparkSession, folder: str) -> DataFrame:
    """muestra_id, clase, codigo with codes in sorted class order."""
    codes = prepare.encode_target(read_table(spark, folder, GRAIN), "clase")
    return codes.table.select("muestra_id", "clase", "codigo")


def grain_target_map(spark: SparkSession, folder: str) -> DataFrame:
    """The (codigo, clase) map back from codes to grain classes."""
    return prepare.encode_target(read_table(spark, folder, GRAIN), "clase").label_map(spark)


def grain_standardize(spark: SparkSession, folder: str) -> DataFrame:
    """muestra_id and every numeric grain measure as a population z-score."""
    grain = read_table(spark, folder, GRAIN)
    cols = numeric_columns(grain, ["muestra_id"])
    return prepare.standardize(grain, cols).select("muestra_id", *cols)


def grain_scaling_audit(spark: SparkSession, folder: str) -> DataFrame:
    """columna, media_antes, desv_antes, media_despues, desv_despues."""
    grain = read_table(spark, folder, GRAIN)
    cols = numeric_columns(grain, ["muestra_id"])
    before = column_moments(grain, cols, measures=("media", "var_pop")).where(F.col("n") > 0)
    after = column_moments(prepare.standardize(grain, cols), cols, measures=("media", "var_pop"))
    return (before.select("posicion", "columna", F.col("media").alias("media_antes"),
                          F.col("desv").alias("desv_antes"))
            .join(after.select("columna", F.col("media").alias("media_despues"),
                               F.col("desv").alias("desv_despues")), "columna")
            .drop("posicion"))


def student_prepare_for_model(spark: SparkSession, folder: str) -> DataFrame:
    """Student training input: no name column, no null grade, no repeated record."""
    return prepare_for_model(read_table(spark, folder, STUDENTS), "alumno_id", "nota_final")


def _loan_preprocessed(spark, folder):
    spec = registry_spec(spark, folder, LOANS)
    return preprocess(read_table(spark, folder, LOANS), spec.key, spec.target, spec.features)


def loan_preprocess_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the loans cleaned for display (filled, de-duplicated, encoded and z-scored) as a table and returns it."""
    return written_table(_loan_preprocessed(spark, folder).table, "preprocessed-loans")


def loan_preprocess_audit(spark: SparkSession, folder: str) -> DataFrame:
    """momento, filas, columnas, nulos, duplicados before and after preprocessing."""
    return _loan_preprocessed(spark, folder).audit


def loan_preprocess_log(spark: SparkSession, folder: str) -> DataFrame:
    """paso, columna, afectadas, valor: one row per preprocessing action."""
    return _loan_preprocessed(spark, folder).log


def loan_feature_preparation(spark: SparkSession, folder: str) -> DataFrame:
    """Preparation fitted on even application ids and applied to the odd ones."""
    loans = read_table(spark, folder, LOANS)
    spec = registry_spec(spark, folder, LOANS)
    features = [f for f in spec.features if f != spec.target]
    fit_rows = loans.where(F.col(spec.key) % 2 == 0)
    prep = prepare.fit_preparation(fit_rows, features)
    return prep.transform(loans.where(F.col(spec.key) % 2 == 1), keep=[spec.key])


def _nan(col: str) -> str:
    return f"CASE WHEN isnan({col}) THEN NULL ELSE {col} END"


STUDENT_DROP_NAME_COLUMNS_SQL = """
SELECT alumno_id, cohorte, horas_estudio, asistencia, horas_sueno, nota_anterior, apoyo_familiar,
       actividades_extra, nota_final
FROM student_records
"""

STUDENT_CLEAN_TARGET_SQL = """
SELECT * FROM student_records WHERE nota_final IS NOT NULL AND NOT isnan(nota_final)
"""

STUDENT_RENAME_RECODE_SQL = """
SELECT alumno_id, alumno, cohorte, horas_estudio AS study_hours, asistencia, horas_sueno, nota_anterior,
  CASE apoyo_familiar WHEN 'Bajo' THEN 'Low' WHEN 'Medio' THEN 'Medium' WHEN 'Alto' THEN 'High'
       ELSE apoyo_familiar END AS apoyo_familiar,
  CASE actividades_extra WHEN 'Sí' THEN 'Yes' WHEN 'No' THEN 'No' ELSE actividades_extra END AS actividades_extra,
  nota_final AS final_grade
FROM student_records
"""

STUDENT_IMPUTE_MEAN_SQL = f"""
WITH m AS (SELECT avg({_nan('horas_estudio')}) AS a, avg({_nan('asistencia')}) AS b,
                  avg({_nan('horas_sueno')}) AS c, avg({_nan('nota_anterior')}) AS d FROM student_records)
SELECT alumno_id, alumno, cohorte, coalesce({_nan('horas_estudio')}, m.a) AS horas_estudio,
       coalesce({_nan('asistencia')}, m.b) AS asistencia, coalesce({_nan('horas_sueno')}, m.c) AS horas_sueno,
       coalesce({_nan('nota_anterior')}, m.d) AS nota_anterior, apoyo_familiar, actividades_extra, nota_final
FROM student_records, m
"""

_MODE = """(SELECT {c} FROM student_records WHERE {c} IS NOT NULL GROUP BY {c}
            ORDER BY count(*) DESC, {c} LIMIT 1)"""

STUDENT_IMPUTE_MODE_SQL = f"""
SELECT alumno_id, alumno, coalesce(cohorte, {_MODE.format(c='cohorte')}) AS cohorte,
       horas_estudio, asistencia, horas_sueno, nota_anterior,
       coalesce(apoyo_familiar, {_MODE.format(c='apoyo_familiar')}) AS apoyo_familiar,
       coalesce(actividades_extra, {_MODE.format(c='actividades_extra')}) AS actividades_extra, nota_final
FROM student_records
"""

STUDENT_DEDUPLICATE_SQL = """
SELECT min(alumno_id) AS alumno_id, alumno, cohorte, horas_estudio, asistencia, horas_sueno, nota_anterior,
       apoyo_familiar, actividades_extra, nota_final
FROM student_records
GROUP BY alumno, cohorte, horas_estudio, asistencia, horas_sueno, nota_anterior, apoyo_familiar,
         actividades_extra, nota_final
"""

GRAIN_ENCODE_TARGET_SQL = """
SELECT muestra_id, clase, (dense_rank() OVER (ORDER BY clase) - 1)::INT AS codigo
FROM grain_measurements WHERE clase IS NOT NULL
"""

GRAIN_STANDARDIZE_SQL = "SELECT muestra_id, " + ", ".join(
    f"({_nan(n)} - (SELECT avg({_nan(n)}) FROM grain_measurements)) / "
    f"(SELECT CASE WHEN coalesce(stddev_pop({_nan(n)}), 0) = 0 THEN 1 ELSE stddev_pop({_nan(n)}) END "
    f"FROM grain_measurements) AS {n}"
    for n in ["area", "perimetro", "compacidad", "largo_grano", "ancho_grano", "coef_asimetria", "largo_surco",
              "humedad"]) + " FROM grain_measurements"

STUDENT_PREPARE_FOR_MODEL_SQL = """
SELECT min(alumno_id) AS alumno_id, cohorte, horas_estudio, asistencia, horas_sueno, nota_anterior,
       apoyo_familiar, actividades_extra, nota_final
FROM student_records WHERE nota_final IS NOT NULL AND NOT isnan(nota_final)
GROUP BY cohorte, horas_estudio, asistencia, horas_sueno, nota_anterior, apoyo_familiar, actividades_extra,
         nota_final
"""

LOAN_PREPROCESS_AUDIT_BEFORE_SQL = """
SELECT 'antes' AS momento, count(*) AS filas, 10 AS columnas,
  sum((edad IS NULL)::INT + (ingreso_anual IS NULL OR isnan(ingreso_anual))::INT
      + (monto_prestamo IS NULL OR isnan(monto_prestamo))::INT
      + (puntaje_credito IS NULL OR isnan(puntaje_credito))::INT
      + (deuda_sobre_ingreso IS NULL OR isnan(deuda_sobre_ingreso))::INT
      + (anios_empleo IS NULL OR isnan(anios_empleo))::INT + (impagos_anteriores IS NULL)::INT
      + (motivo_prestamo IS NULL)::INT + (prestamo_aprobado IS NULL)::INT) AS nulos,
  (SELECT coalesce(sum(g - 1), 0) FROM (SELECT count(*) AS g FROM loan_applications
     GROUP BY edad, ingreso_anual, monto_prestamo, puntaje_credito, deuda_sobre_ingreso, anios_empleo,
              impagos_anteriores, motivo_prestamo, prestamo_aprobado)) AS duplicados
FROM loan_applications
"""
