"""Single odd rows or files never stop a job, and rules hold at their edges (all inputs are made up)."""

import os

import pytest

from mesura.operators import scoring
from mesura.plans import registry_jobs
from mesura.sources import csv, uploads, writers
from mesura.sources.tables import table_exists


def uploaded(spark, *contents):
    return spark.createDataFrame(list(enumerate(contents)), "archivo_id long, contenido string")


def test_short_rows_are_padded(spark):
    got = uploads.describe_uploads(uploaded(spark, "a,b,c\n1,2,3\n4\n")).orderBy("posicion").collect()
    assert [(r.columna, r.nulos, r.filas) for r in got] == [("a", 0, 2), ("b", 1, 2), ("c", 1, 2)]
    assert uploads.suggest_targets(uploaded(spark, "a,b,c\n1,2,3\n4\n1,2,3\n")).count() == 1


def test_long_integer_ids_stay_distinct(spark):
    rows = "".join(f"x,{9007199254740992 + i}\n" for i in range(4))
    assert uploads.suggest_targets(uploaded(spark, "a,b\n" + rows)).first().objetivo == "a"


def test_only_real_repeats_are_reported(spark):
    described = uploads.describe_uploads(uploaded(spark, "medida.1,b\n1,2\n", "m,m,b.2\n1,2,3\n"))
    got = {r.archivo_id: r.encabezados_repetidos for r in uploads.upload_issues(described).collect()}
    assert got == {0: [], 1: ["m.1"]}


def test_codes_beyond_the_integer_range_are_null(spark):
    lines = spark.createDataFrame([("1.5 12345678901234567890",), ("2.5 3",)], "texto string")
    got = uploads.parse_whitespace_lines(lines, ["m", "code"]).orderBy("m").collect()
    assert [r.code for r in got] == [None, 3]


def test_quoted_headers_and_long_integers(spark, tmp_path):
    (tmp_path / "a.csv").write_text('"x","y, z"\n12345678901234567890,"1"\n1,2\n')
    got = csv.scan_csv(spark, str(tmp_path))
    assert got.dtypes == [("x", "double"), ("y, z", "bigint")] and got.count() == 2


def test_spaces_survive_written_csv(spark):
    rows = spark.createDataFrame([("g", " a "), ("g", "b")], "g string, v string")
    got = writers.write_results_roundtrip(spark, rows, ["g"], "spaces")
    assert {r.v for r in got.collect()} == {" a ", "b"}


def test_endless_numbers_are_no_numbers(spark):
    cases = spark.createDataFrame([("1", "1e999"), ("2", "1e9"), ("3", "-1e999")], "caso_id string, x string")
    got = {r.caso_id: r.error for r in scoring.validate_cases(cases, ["x"], {}, ["x"]).collect()}
    assert got == {"1": "no_numerico:x", "2": None, "3": "no_numerico:x"}


@pytest.fixture
def broken_folder(spark, small_dir, tmp_path):
    """The registry with one readable table and one whose file is no Parquet data."""
    for name in ("dataset_registry", "student_records"):
        os.symlink(f"{small_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    good = spark.read.parquet(f"{small_dir}/grain_measurements.parquet")
    good.write.parquet(str(tmp_path / "grain_measurements.parquet"))
    (tmp_path / "grain_measurements.parquet" / "zz.parquet").write_bytes(b"PAR1 no parquet PAR1")
    return str(tmp_path)


def test_an_unreadable_table_fails_alone(spark, broken_folder):
    got = registry_jobs.analyze_many(spark, broken_folder).toPandas().set_index("dataset").error
    assert got.loc["student_records"].isna().all()
    assert isinstance(got.loc["grain_measurements"], str) and got.loc["loan_applications"] == "sin_tabla"


def test_registry_by_path_and_by_uri(spark, small_dir):
    assert table_exists(spark, f"file://{small_dir}", "loan_applications") and not table_exists(spark, f"file://{small_dir}", "none")
    for job in (registry_jobs.register_datasets, registry_jobs.registered_detect_task):
        assert sorted(job(spark, small_dir).collect()) == sorted(job(spark, f"file://{small_dir}").collect())
