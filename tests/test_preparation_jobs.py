"""Preparation jobs against DuckDB statements, plus the laws SQL cannot state."""

import math

import pytest
from pyspark.sql import functions as F

from mesura.operators import prepare
from mesura.plans import preparation_jobs as pj
from tests.oracle import assert_same_rows, run_sql

CASES = [
    (pj.student_drop_name_columns, pj.STUDENT_DROP_NAME_COLUMNS_SQL, None),
    (pj.student_clean_target, pj.STUDENT_CLEAN_TARGET_SQL, ["alumno_id"]),
    (pj.student_rename_recode, pj.STUDENT_RENAME_RECODE_SQL, ["alumno_id"]),
    (pj.student_impute_mean, pj.STUDENT_IMPUTE_MEAN_SQL, ["alumno_id"]),
    (pj.student_impute_mode, pj.STUDENT_IMPUTE_MODE_SQL, ["alumno_id"]),
    (pj.student_deduplicate, pj.STUDENT_DEDUPLICATE_SQL, ["alumno_id"]),
    (pj.grain_encode_target, pj.GRAIN_ENCODE_TARGET_SQL, ["muestra_id"]),
    (pj.grain_standardize, pj.GRAIN_STANDARDIZE_SQL, ["muestra_id"]),
    (pj.student_prepare_for_model, pj.STUDENT_PREPARE_FOR_MODEL_SQL, ["alumno_id"]),
]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, request, job, sql, key):
    d = request.getfixturevalue(folder)
    assert_same_rows(job(spark, d), run_sql(sql, d), key=key, rel=1e-6, abs_tol=1e-7)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_scaling_audit_law(spark, folder, request):
    d = request.getfixturevalue(folder)
    for r in pj.grain_scaling_audit(spark, d).collect():
        assert abs(r["media_despues"]) < 1e-9
        assert abs(r["desv_despues"] - (0.0 if r["desv_antes"] == 0 else 1.0)) < 1e-9


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_preprocess_audit_and_table(spark, folder, request):
    d = request.getfixturevalue(folder)
    audit = {r["momento"]: r for r in pj.loan_preprocess_audit(spark, d).collect()}
    assert audit["despues"]["nulos"] == 0 and audit["despues"]["duplicados"] == 0
    before = run_sql(pj.LOAN_PREPROCESS_AUDIT_BEFORE_SQL, d).iloc[0]
    assert audit["antes"]["filas"] == before["filas"]
    assert audit["antes"]["nulos"] == before["nulos"]
    assert audit["antes"]["duplicados"] == before["duplicados"]
    table = pj.loan_preprocess_dataset(spark, d)
    assert table.columns[0] == "solicitud_id" and table.columns[-1] == "prestamo_aprobado"
    assert {r[0] for r in table.select("prestamo_aprobado").distinct().collect()} <= {0, 1}
    assert audit["despues"]["filas"] == table.count()
    feats = [c for c in table.columns if c not in ("solicitud_id", "prestamo_aprobado")]
    stats = table.agg(*[F.avg(c).alias("m" + str(i)) for i, c in enumerate(feats)]).first()
    for i in range(len(feats)):
        assert abs(stats["m" + str(i)]) < 1e-9


def test_one_hot_rows_have_one_indicator(spark, small_dir):
    out = pj.loan_encode_one_hot(spark, small_dir)
    inds = [c for c in out.columns if c.startswith("motivo_prestamo_")]
    assert len(inds) > 2 and "motivo_prestamo" not in out.columns
    total = sum(F.col("`" + c + "`") for c in inds)
    assert out.where(total != 1).count() == 0


def test_feature_preparation_ignores_held_out_rows(spark, small_dir):
    loans = spark.read.parquet(small_dir + "/loan_applications.parquet")
    features = ["edad", "ingreso_anual", "monto_prestamo", "motivo_prestamo"]
    fit_rows = loans.where(F.col("solicitud_id") % 2 == 0)
    a = prepare.fit_preparation(fit_rows, features)
    # altering the held-out rows must not move any fitted figure
    changed = loans.withColumn("edad", F.when(F.col("solicitud_id") % 2 == 1, F.lit(10 ** 6))
                               .otherwise(F.col("edad")))
    b = prepare.fit_preparation(changed.where(F.col("solicitud_id") % 2 == 0), features)
    assert a.to_dict() == b.to_dict()
    out = a.transform(loans.where(F.col("solicitud_id") % 2 == 1), keep=["solicitud_id"])
    assert out.columns[:4] == ["solicitud_id", "edad", "ingreso_anual", "monto_prestamo"]
    assert all(c.startswith("motivo_prestamo_") for c in out.columns[4:])
    assert out.where(F.col("edad").isNull()).count() == 0


def test_fit_preparation_literal_rows(spark):
    df = spark.createDataFrame(
        [(1, 1.0, "a"), (2, None, "b"), (3, 3.0, None), (4, float("nan"), "b")],
        "id long, x double, t string")
    prep = prepare.fit_preparation(df, ["x", "t"])
    assert prep.means["x"] == 2.0
    # filled column is 1, 2, 3, 2: population std sqrt(0.5)
    assert math.isclose(prep.numeric_scale["x"][1], math.sqrt(0.5))
    assert prep.fills["t"] == "b" and prep.vocab["t"] == ["a", "b"]
    assert prep.output_names == ["x", "t_b"]
    rows = prep.transform(spark.createDataFrame([(9, None, "zzz")], "id long, x double, t string")).first()
    assert rows["x"] == 0.0
    m, s = prep.indicator_scale["t_b"]
    assert math.isclose(rows["t_b"], (0 - m) / s)


def test_vocabularies_of_any_size(spark):
    rows = spark.range(3000).selectExpr("id", "concat('c', lpad(id % 1200, 4, '0')) as clase")
    coded = prepare.encode_target(rows, "clase")
    assert len(coded.labels) == 1200
    assert coded.table.where("codigo is null or codigo <> id % 1200").isEmpty()
    assert len(prepare.fit_preparation(rows, ["clase"]).output_names) == 1200
