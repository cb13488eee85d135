"""Header CSV files written by the test and read back as typed tables."""

from mesura.sources import csv


def test_scan_csv_types_nulls_and_names(spark, tmp_path):
    # made-up file for the test: semicolon separator, repeated header, null tokens
    path = tmp_path / "datos.csv"
    path.write_text("id;valor;valor;texto;vacia\n1;2.5;x;hola;NA\n2;NA;y;N/A;\n3;1e3;z;chau;null\n",
                    encoding="utf-8")
    df = csv.scan_csv(spark, str(path))
    assert df.columns == ["id", "valor", "valor.1", "texto", "vacia"]
    types = dict(df.dtypes)
    assert types["id"] == "bigint" and types["valor"] == "double" and types["valor.1"] == "string"
    assert types["vacia"] == "double"
    rows = sorted(df.collect())
    assert rows[1]["valor"] is None and rows[1]["texto"] is None and rows[2]["valor"] == 1000.0
    issues = {r["columna"]: r for r in csv.column_issues(df).collect()}
    assert issues["vacia"]["vacia"] is True and issues["valor.1"]["repetida"] is True
    assert issues["valor"]["repetida"] is False
    rules = {r["regla"]: r["cumple"] for r in csv.validate_table(df).collect()}
    assert rules == {"columnas": True, "filas": True, "filas_recomendadas": False}


def test_scan_csv_round_trip(spark, small_dir, tmp_path):
    students = spark.read.parquet(small_dir + "/student_records.parquet")
    out = str(tmp_path / "alumnos")
    (students.coalesce(1).write.option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(out))
    back = csv.scan_csv(spark, out)
    assert back.columns == students.columns
    want = students.select(*[students[c].cast("double") if c == "alumno_id" else students[c] for c in students.columns])
    got = back.select(*[back[c].cast("double") if c == "alumno_id" else back[c] for c in back.columns])
    assert got.count() == students.count()
    assert got.exceptAll(want.na.replace(float("nan"), None)).count() == 0
