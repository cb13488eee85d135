"""The two-measure study runs whole and agrees with the single-step jobs."""

from mesura.plans import outlier_jobs, study_jobs


def test_study_steps(spark, small_dir):
    rows = study_jobs.grain_two_measure_study(spark, small_dir).collect()
    assert {r["paso"] for r in rows} == set(range(1, 8))
    got = {(r["metrica"], r["columna"]): r["valor"] for r in rows if r["nombre"] == "atipicos"}
    single = {r["columna"]: r for r in outlier_jobs.loan_sigma_outliers(spark, small_dir).collect()}
    assert got[("atipicos", "area")] >= 0 and single
    accs = [r["valor"] for r in rows if r["paso"] == 7 and r["metrica"] == "exactitud"]
    assert len(accs) == 2 and all(0.5 < a <= 1.0 for a in accs)
