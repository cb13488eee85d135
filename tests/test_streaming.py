"""The streaming outlier job equals the batch job, also after a restart."""

from mesura.plans import outlier_jobs, stream_jobs
from tests.oracle import assert_same_rows


def test_stream_sigma_equals_batch_and_restarts(spark, odd_dir):
    batch = outlier_jobs.loan_sigma_outliers(spark, odd_dir).drop("porcentaje")
    first = stream_jobs.loan_stream_sigma_outliers(spark, odd_dir)
    assert_same_rows(first, batch.toPandas(), key=["columna"], rel=1e-9, abs_tol=1e-9)
    again = stream_jobs.loan_stream_sigma_outliers(spark, odd_dir)  # resumes from its checkpoint
    assert_same_rows(again, batch.toPandas(), key=["columna"], rel=1e-9, abs_tol=1e-9)


def test_many_small_files_make_one_batch(spark, tmp_path):
    from mesura.streaming import jobs

    spark.range(60).selectExpr("cast(id as double) x").repartition(6).write.parquet(f"{tmp_path}/t.parquet")
    jobs.run_sigma_stream(spark, f"{tmp_path}/t.parquet", ["x"], f"{tmp_path}/state", f"{tmp_path}/values", f"{tmp_path}/moments")
    assert [p.name for p in (tmp_path / "values").glob("batch=*")] == ["batch=0"]
    assert spark.read.parquet(f"{tmp_path}/moments").first()["n"] == 60


def test_late_cases_count_and_repeats_do_not(spark, tmp_path, monkeypatch):
    from mesura.streaming import jobs

    seen = []
    monkeypatch.setattr(jobs, "_batch_writer", lambda *_: lambda batch, _number: seen.append([r.caso_id for r in batch.collect()]))
    # cases made up for the test: the second delivery is a day older than the first and repeats one of its cases
    for day, cases in ((2, ["a", "b"]), (1, ["b", "c"]), (3, ["a", "d"])):
        rows = spark.createDataFrame([(case, f"2024-01-0{day} 10:00:00") for case in cases], "caso_id string, t string")
        rows.selectExpr("caso_id", "timestamp(t) recibido_en").coalesce(1).write.mode("append").parquet(f"{tmp_path}/t.parquet")
    jobs.run_scoring_stream(spark, f"{tmp_path}/t.parquet", None, None, None, [], f"{tmp_path}/state", "", "", bytes_per_batch=1)
    assert len(seen) == 3 and sorted(case for batch in seen for case in batch) == ["a", "b", "c", "d"]
