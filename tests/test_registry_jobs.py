"""Registry-driven jobs: task detection and registration against DuckDB, and
the multi-dataset analyses against the single-table operators."""

import pytest

from mesura.plans import outlier_jobs
from mesura.plans import registry_jobs as rj
from tests.oracle import assert_same_rows, run_sql


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_detect_task_and_registration(spark, folder, request):
    d = request.getfixturevalue(folder)
    assert_same_rows(rj.registered_detect_task(spark, d), run_sql(rj.REGISTERED_DETECT_TASK_SQL, d), key=["dataset"])
    assert_same_rows(rj.registered_datasets(spark, d), run_sql(rj.REGISTERED_DATASETS_SQL, d), key=["nombre"])


def test_analyze_many_and_summary(spark, small_dir):
    rows = rj.analyze_many(spark, small_dir).collect()
    errors = {r["dataset"]: r["error"] for r in rows if r["error"]}
    assert errors == {"grain_measurements_v0": "sin_tabla"}
    loans = {r["columna"]: r for r in rows if r["dataset"] == "loan_applications"}
    single = {r["columna"]: r for r in outlier_jobs.loan_sigma_outliers(spark, small_dir).collect()}
    for col, r in loans.items():
        assert r["atipicos"] == single[col]["atipicos"]
    summary = {r["dataset"]: r for r in rj.analysis_summary(spark, small_dir).collect()}
    assert set(summary) == {"loan_applications", "student_records", "grain_measurements"}
    assert summary["student_records"]["modelo"] is not None


def test_write_registered(spark, small_dir, tmp_path):
    states = {r["nombre"]: r["estado"] for r in rj.write_registered(spark, small_dir, str(tmp_path)).collect()}
    assert states["grain_measurements_v0"] == "sin_tabla"
    back = spark.read.parquet(str(tmp_path / "student_records"))
    assert back.columns[0] == "alumno_id" and back.columns[-1] == "nota_final"
    assert back.schema["nota_final"].metadata["rol"] == "objetivo"
