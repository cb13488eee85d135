"""Registry-driven jobs: task detection, registration, multi-dataset analyses and
the per-dataset summary.

The registry is a small descriptor table; each entry's work is an ordinary
distributed job over its own table, and the per-entry results are combined
with ``unionByName``.  A failing entry becomes an error row instead of
stopping the others.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mesura.functions.columns import c, is_missing, is_numeric_type, value
from mesura.operators import evaluate
from mesura.operators.outliers import sigma_outliers
from mesura.operators.target_charts import CHART, target_charts
from mesura.plans import training_jobs
from mesura.session import lasting_path
from mesura.sources.tables import read_table, registry_entries, table_exists

STATE_OK, STATE_NO_TABLE, STATE_NO_FEATURES, STATE_EMPTY_TARGET = "ok", "sin_tabla", "sin_variables", "objetivo_vacio"
CLASSES, NUMBERS = "clasificacion", "regresion"
# Datasets that are trained side by side.
DATASETS_AT_ONCE = 4


def _present(spec, table) -> list[str]:
    seen, out = set(), []
    for f in spec.features:
        if f in table.columns and f not in seen and f != spec.target:
            seen.add(f)
            out.append(f)
    return out


def detected_task(table: DataFrame, target: str) -> DataFrame:
    """distintos, tarea ('clasificacion' / 'regresion') of a target column: few whole numbers and text are classes."""
    v = value(table, target)
    numeric = is_numeric_type(table.schema[target].dataType)
    agg = table.where(v.isNotNull()).agg(
        F.count_distinct(v).alias("distintos"),
        (F.coalesce(F.bool_and(v % 1 == 0), F.lit(True)) if numeric else F.lit(False)).alias("whole"))
    tarea = (F.when(F.col("whole") & (F.col("distintos") <= 15), CLASSES).otherwise(NUMBERS) if numeric else F.lit(CLASSES))
    return agg.select(F.col("distintos").cast("bigint").alias("distintos"), tarea.alias("tarea"))


def registered_detect_task(spark: SparkSession, folder: str) -> DataFrame:
    """dataset, objetivo, distintos, tarea ('clasificacion' / 'regresion') per registered table."""
    parts = []
    for spec in registry_entries(spark, folder):
        if not table_exists(spark, folder, spec.name):
            continue
        t = read_table(spark, folder, spec.name)
        if spec.target in t.columns:
            parts.append(detected_task(t, spec.target).select(F.lit(spec.name).alias("dataset"),
                                                              F.lit(spec.target).alias("objetivo"), "*"))
    return _union(spark, parts, "dataset string, objetivo string, distintos bigint, tarea string")


def _union(spark, parts, schema):
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def registration_states(spark: SparkSession, folder: str) -> list[tuple]:
    """(nombre, estado, variables, filas, table, spec, present) per registry entry."""
    out = []
    for spec in registry_entries(spark, folder):
        if not table_exists(spark, folder, spec.name):
            out.append((spec.name, STATE_NO_TABLE, 0, 0, None, spec, []))
            continue
        t = read_table(spark, folder, spec.name)
        present = _present(spec, t)
        target_ok = spec.target in t.columns
        row = t.agg(F.count(F.lit(1)).alias("n"),
                    (F.count_if(~is_missing(t, spec.target)) if target_ok else F.lit(0)).alias("nt")).first()
        if not present:
            state = STATE_NO_FEATURES
        elif not target_ok or row["nt"] == 0:
            state = STATE_EMPTY_TARGET
        else:
            state = STATE_OK
        out.append((spec.name, state, len(present), int(row["n"]), t, spec, present))
    return out


def registered_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """nombre, estado, variables, filas for every registry entry."""
    return _state_rows(spark, registration_states(spark, folder))


def _state_rows(spark: SparkSession, states: list[tuple]) -> DataFrame:
    rows = [(n, s, v, f) for n, s, v, f, *_ in states]
    return spark.createDataFrame(rows, "nombre string, estado string, variables int, filas bigint")


def write_registered(spark: SparkSession, folder: str, out_folder: str) -> DataFrame:
    """Writes each 'ok' dataset as Parquet (key, features in list order, target) with
    its key, target and task recorded in column metadata; a new registration of
    a name replaces the earlier one.  Returns the registration states."""
    states = registration_states(spark, folder)
    for name, state, _v, _f, t, spec, present in states:
        if state != STATE_OK:
            continue
        roles = {spec.key: {"rol": "clave"}, spec.target: {"rol": "objetivo", "tarea": spec.task}}
        cols = [c(spec.key).alias(spec.key, metadata=roles[spec.key])]
        cols += [c(f).alias(f, metadata={"rol": "variable"}) for f in present]
        cols.append(c(spec.target).alias(spec.target, metadata=roles[spec.target]))
        t.select(*cols).write.mode("overwrite").parquet(f"{out_folder.rstrip('/')}/{name}")
    return _state_rows(spark, states)


def register_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Registers every dataset: writes the usable ones with their roles to the shared folder kept for this data folder, in
    place of their earlier registration, and returns nombre, estado, variables, filas of all."""
    return write_registered(spark, folder, lasting_path(spark, "registered", folder))


def analyze_many(spark: SparkSession, folder: str) -> DataFrame:
    """dataset, columna, media, varianza, desv, atipicos, error for every registered dataset."""
    parts = []
    schema = "dataset string, columna string, media double, varianza double, desv double, atipicos bigint, error string"
    for spec in registry_entries(spark, folder):
        try:
            if not table_exists(spark, folder, spec.name):
                raise LookupError("sin_tabla")
            t = read_table(spark, folder, spec.name)
            wanted = [f for f in list(spec.features) + [spec.target] if f in t.columns and f != spec.key]
            cols = [f for f in dict.fromkeys(wanted) if is_numeric_type(t.schema[f].dataType)]
            if not cols:
                continue
            s = sigma_outliers(t, cols, 2.0)
            figures = s.select(F.lit(spec.name).alias("dataset"), "columna", "media",
                               (F.col("desv") * F.col("desv")).alias("varianza"), "desv", "atipicos",
                               F.lit(None).cast("string").alias("error"))
            # One row per column; computed here, so that a file that cannot be read fails this dataset only.
            parts.append(spark.createDataFrame(figures.collect(), schema))
        except Exception as exc:  # the failing dataset is reported, the others go on
            reason = str(exc) if isinstance(exc, LookupError) else type(exc).__name__
            parts.append(spark.createDataFrame([(spec.name, None, None, None, None, None, reason.strip("'"))], schema))
    return _union(spark, parts, schema)


class NotTrainable(Exception):
    """A dataset lacks what training needs; the message names it."""


def registered_target_charts(spark: SparkSession, folder: str) -> DataFrame:
    """The figures behind the target charts of every registered dataset that has a table."""
    parts = []
    for spec in registry_entries(spark, folder):
        if table_exists(spark, folder, spec.name):
            table = read_table(spark, folder, spec.name)
            if spec.target in table.columns:
                parts.append(target_charts(table, spec.target, spec.features).select(F.lit(spec.name).alias("dataset"), "*"))
    return _union(spark, parts, f"dataset string, {CHART}")


def analysis_summary(spark: SparkSession, folder: str) -> DataFrame:
    """dataset, registros, variables, nulos, atipicos, columna_peor, modelo, metrica."""
    preds = read_table(spark, folder, "model_predictions")
    runs = read_table(spark, folder, "training_runs")
    ev = evaluate.evaluate_run(preds, runs)
    run_ds = preds.select("run_id", "dataset").distinct()
    latest = (run_ds.groupBy("dataset").agg(F.max("run_id").alias("run_id")))
    winners = (ev.where("ganador").join(latest, "run_id")
               .select("dataset", F.col("modelo"),
                       F.coalesce(F.col("exactitud"), F.col("r2")).alias("metrica")))
    parts = []
    for spec in registry_entries(spark, folder):
        if not table_exists(spark, folder, spec.name):
            continue
        t = read_table(spark, folder, spec.name)
        present = _present(spec, t)
        cells = [x for x in [spec.key, *present, spec.target] if x in t.columns]
        nulls = None
        for x in cells:
            z = F.count_if(is_missing(t, x))
            nulls = z if nulls is None else nulls + z
        shape = t.agg(F.count(F.lit(1)).alias("registros"), nulls.cast("bigint").alias("nulos"))
        numeric = [x for x in dict.fromkeys([*present, spec.target])
                   if x in t.columns and is_numeric_type(t.schema[x].dataType)]
        if numeric:
            so = sigma_outliers(t, numeric, 2.0)
            worst = so.agg(F.coalesce(F.sum("atipicos"), F.lit(0)).cast("bigint").alias("atipicos"),
                           F.min_by(F.when(F.col("atipicos") > 0, F.col("columna")),
                                    F.struct(-F.col("atipicos"), F.col("posicion"))).alias("columna_peor"),
                           F.max("atipicos").alias("mx"))
            worst = worst.select("atipicos", F.when(F.col("mx") > 0, F.col("columna_peor")).alias("columna_peor"))
        else:
            worst = spark.createDataFrame([(0, None)], "atipicos bigint, columna_peor string")
        parts.append(shape.select(F.lit(spec.name).alias("dataset"), "registros",
                                  F.lit(len(present)).alias("variables"), "nulos",
                                  worst.select("atipicos").scalar().alias("atipicos"),
                                  worst.select("columna_peor").scalar().alias("columna_peor")))
    base = _union(spark, parts, "dataset string, registros bigint, variables int, nulos bigint, atipicos bigint, "
                                "columna_peor string")
    return base.join(winners, "dataset", "left").select(
        "dataset", "registros", "variables", "nulos", "atipicos", "columna_peor", "modelo", "metrica")



REGISTERED_DETECT_TASK_SQL = """
SELECT 'loan_applications' AS dataset, 'prestamo_aprobado' AS objetivo,
       count(DISTINCT prestamo_aprobado) AS distintos, 'clasificacion' AS tarea
FROM loan_applications
UNION ALL
SELECT 'student_records', 'nota_final', count(DISTINCT v),
       CASE WHEN coalesce(bool_and(v % 1 = 0), true) AND count(DISTINCT v) <= 15 THEN 'clasificacion'
            ELSE 'regresion' END
FROM (SELECT CASE WHEN isnan(nota_final) THEN NULL ELSE nota_final END AS v FROM student_records) WHERE v IS NOT NULL
UNION ALL
SELECT 'grain_measurements', 'clase', count(DISTINCT clase), 'clasificacion' FROM grain_measurements
"""

REGISTERED_DATASETS_SQL = """
SELECT 'loan_applications' AS nombre,
       CASE WHEN count(prestamo_aprobado) = 0 THEN 'objetivo_vacio' ELSE 'ok' END AS estado,
       8 AS variables, count(*) AS filas FROM loan_applications
UNION ALL
SELECT 'student_records', CASE WHEN count(*) FILTER (WHERE nota_final IS NOT NULL AND NOT isnan(nota_final)) = 0
       THEN 'objetivo_vacio' ELSE 'ok' END, 6, count(*) FROM student_records
UNION ALL
SELECT 'grain_measurements', CASE WHEN count(clase) = 0 THEN 'objetivo_vacio' ELSE 'ok' END, 7, count(*)
FROM grain_measurements
UNION ALL
SELECT 'grain_measurements_v0', 'sin_tabla', 0, 0
"""
