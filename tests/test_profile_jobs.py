"""Each profiling and outlier job against its DuckDB statement, on the small
tables and on the odd tables (nulls, NaN, repeated rows and keys)."""

import pytest

from mesura.plans import outlier_jobs as oj
from mesura.plans import profile_jobs as pj
from tests.oracle import assert_same_rows, run_sql

CASES = [
    (pj.loan_table_overview, pj.LOAN_TABLE_OVERVIEW_SQL, None),
    (pj.loan_describe_numeric, pj.LOAN_DESCRIBE_NUMERIC_SQL, ["columna"]),
    (pj.loan_describe_categorical, pj.LOAN_DESCRIBE_CATEGORICAL_SQL, ["columna"]),
    (pj.loan_mean_vs_median, pj.LOAN_MEAN_VS_MEDIAN_SQL, ["columna"]),
    (pj.loan_distribution_shape, pj.LOAN_DISTRIBUTION_SHAPE_SQL, ["columna"]),
    (pj.loan_class_balance, pj.LOAN_CLASS_BALANCE_SQL, None),
    (pj.loan_feature_contract, pj.LOAN_FEATURE_CONTRACT_SQL, ["columna", "categoria"]),
    (pj.loan_bucket_fixed, pj.LOAN_BUCKET_FIXED_SQL, ["solicitud_id"]),
    (pj.loan_bucket_quantile, pj.LOAN_BUCKET_QUANTILE_SQL, ["solicitud_id"]),
    (pj.student_null_counts, pj.STUDENT_NULL_COUNTS_SQL, ["columna"]),
    (pj.student_identifier_columns, pj.STUDENT_IDENTIFIER_COLUMNS_SQL, ["columna"]),
    (pj.student_descriptive_stats, pj.STUDENT_DESCRIPTIVE_STATS_SQL, ["columna"]),
    (pj.student_dispersion_ranking, pj.STUDENT_DISPERSION_RANKING_SQL, ["columna"]),
    (pj.student_correlation_matrix, pj.STUDENT_CORRELATION_MATRIX_SQL, ["columna_a", "columna_b"]),
    (pj.student_head_tail, pj.STUDENT_HEAD_TAIL_SQL, ["extremo", "orden"]),
    (pj.grain_variance_crosscheck, pj.GRAIN_VARIANCE_CROSSCHECK_SQL, ["columna"]),
    (pj.grain_histogram, pj.GRAIN_HISTOGRAM_SQL, ["columna", "bin"]),
    (pj.grain_density_curve, pj.GRAIN_DENSITY_CURVE_SQL, ["columna", "punto"]),
    (pj.grain_target_distribution, pj.GRAIN_TARGET_DISTRIBUTION_SQL, ["clase"]),
    (pj.grain_class_means, pj.GRAIN_CLASS_MEANS_SQL, ["columna", "clase"]),
    (pj.grain_scatter_grid, pj.GRAIN_SCATTER_GRID_SQL, ["celda_x", "celda_y", "clase"]),
    (pj.grain_strongest_pair, pj.GRAIN_STRONGEST_PAIR_SQL, None),
    (pj.moisture_quartiles, pj.MOISTURE_QUARTILES_SQL, ["columna"]),
    (pj.grain_complete_cases, pj.GRAIN_COMPLETE_CASES_SQL, ["muestra_id"]),
    (oj.loan_outlier_samples, oj.LOAN_OUTLIER_SAMPLES_SQL, ["columna", "orden"]),
    (oj.student_outlier_summary, oj.STUDENT_OUTLIER_SUMMARY_SQL, None),
    (oj.grain_box_stats, oj.GRAIN_BOX_STATS_SQL, ["columna"]),
]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, request, job, sql, key):
    d = request.getfixturevalue(folder)
    assert_same_rows(job(spark, d), run_sql(sql, d), key=key, rel=1e-6, abs_tol=1e-7)


def test_column_roles(spark, small_dir):
    rows = pj.loan_column_roles(spark, small_dir).collect()
    assert [r["posicion"] for r in rows] == list(range(1, 15))
    tipos = {r["columna"]: (r["tipo"], r["rol"]) for r in rows}
    assert tipos["fecha_carga"] == ("timestamp", "categorica")
    assert tipos["edad"] == ("bigint", "numerica") and tipos["ingreso_anual"] == ("double", "numerica")
    assert tipos["sucursal"] == ("string", "categorica")


def test_approximate_figures_within_their_bounds(spark, odd_dir):
    import duckdb

    exact = {r["columna"]: r for r in pj.loan_describe_numeric(spark, odd_dir).collect()}
    for r in pj.loan_approx_describe_numeric(spark, odd_dir).collect():
        e = exact[r["columna"]]
        assert r["conteo"] == e["conteo"] and r["minimo"] == e["minimo"] and r["maximo"] == e["maximo"]
        assert r["minimo"] <= r["q1"] <= r["mediana"] <= r["q3"] <= r["maximo"]
    screen = {r["columna"]: r for r in pj.loan_approx_identifier_screen(spark, odd_dir).collect()}
    assert screen["solicitud_id"]["candidata"] is True
    n = duckdb.connect().execute(f"select count(distinct sucursal) from '{odd_dir}/loan_applications.parquet'").fetchall()[0][0]
    assert abs(screen["sucursal"]["distintos_aprox"] - n) <= 0.05 * n
