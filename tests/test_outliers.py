import pytest

from mesura.plans import outlier_jobs as jobs
from tests.oracle import assert_same_rows, run_sql


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_loan_sigma_outliers_matches_sql(spark, folder, request):
    d = request.getfixturevalue(folder)
    got = jobs.loan_sigma_outliers(spark, d)
    assert_same_rows(got, run_sql(jobs.LOAN_SIGMA_OUTLIERS_SQL, d), key=["columna"])


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_grain_outlier_rows_matches_sql(spark, folder, request):
    d = request.getfixturevalue(folder)
    got = jobs.grain_outlier_rows(spark, d)
    assert_same_rows(got, run_sql(jobs.GRAIN_OUTLIER_ROWS_SQL, d), key=["muestra_id"])
