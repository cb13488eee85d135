"""Uploaded CSV parsing on built files, and grain lines against DuckDB."""

import pytest

from mesura.operators.profile import IDENTIFIER_NAMES
from mesura.plans import ingest_jobs as ij
from mesura.sources import uploads
from tests.oracle import assert_same_rows, run_sql

# Made-up upload contents for the test: separators, repeated headers, null tokens,
# decimal commas, a one-column file and a header-only file.
FILES = [
    (1, "a,b,a,c\n1,2.5,x,NA\n2,,y,N/A\n3,4e2,z,\n"),
    (2, "id;valor;texto\n1;2,5;hola\n2;3,0;NULL\n"),
    (3, "solo\n1\n2\n"),
    (4, "x,y\n"),
    (5, "n°,medida,clase\n1,1.0,A\n2,1.0,B\n3,2.0,A"),
]


@pytest.fixture(scope="module")
def files(spark):
    return spark.createDataFrame(FILES, "archivo_id long, contenido string")


def test_describe_uploads(files):
    got = {(r["archivo_id"], r["posicion"]): r for r in uploads.describe_uploads(files).collect()}
    assert [got[(1, p)]["columna"] for p in range(1, 5)] == ["a", "b", "a.1", "c"]
    assert got[(1, 1)]["tipo"] == "bigint" and got[(1, 2)]["tipo"] == "double"
    assert got[(1, 3)]["tipo"] == "string" and got[(1, 4)]["tipo"] == "double"  # all null
    assert got[(1, 4)]["nulos"] == 3 and got[(1, 2)]["nulos"] == 1 and got[(1, 1)]["filas"] == 3
    assert got[(2, 2)]["tipo"] == "string"  # decimal commas stay text
    assert got[(2, 3)]["nulos"] == 1
    assert got[(3, 1)]["valido"] is False and got[(4, 1)]["valido"] is False
    assert got[(4, 1)]["filas"] == 0 and got[(5, 1)]["valido"] is True


def test_issues_and_targets(files):
    issues = {r["archivo_id"]: r for r in uploads.upload_issues(uploads.describe_uploads(files)).collect()}
    assert issues[3]["motivo"] == "menos_de_2_columnas" and issues[4]["motivo"] == "sin_filas"
    assert issues[1]["columnas_vacias"] == ["c"] and issues[1]["encabezados_repetidos"] == ["a.1"]
    targets = {r["archivo_id"]: r for r in uploads.suggest_targets(files, identifier_names=IDENTIFIER_NAMES).collect()}
    assert set(targets) == {1, 2, 5}
    # a and a.1 are all-distinct (identifiers) and c is empty, so b is the only usable column
    assert targets[1]["objetivo"] == "b" and targets[1]["variables"] == []
    assert targets[5]["objetivo"] == "clase" and targets[5]["variables"] == ["medida"]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_grain_lines_match_sql(spark, folder, request):
    d = request.getfixturevalue(folder)
    assert_same_rows(ij.grain_lines_table(spark, d), run_sql(ij.GRAIN_LINES_TABLE_SQL, d),
                     key=["archivo", "linea"])


def test_whitespace_rules(spark):
    rows = [("f", 1, " 1\t\t2 3 4 5 6 7 2  "), ("f", 2, ""), ("f", 3, "1 2 3 4 5 6 7"),
            ("f", 4, "1 2 3 4 5 6 x 1"), ("f", 5, "1 2 3 4 5 6 7 1.5"), ("f", 6, "1 2 3 4 5 6 7 9")]
    df = spark.createDataFrame(rows, "archivo string, linea long, texto string")
    out = {r["linea"]: r for r in uploads.parse_whitespace_lines(df, ij.GRAIN_LINE_NAMES,
                                                                 keep=["archivo", "linea"]).collect()}
    assert [k for k, r in sorted(out.items()) if r["valida"]] == [1, 6]
    assert out[1]["area"] == 1.0 and out[1]["codigo"] == 2


def _records(text):
    """Records by Python's csv module, blank lines as one empty field."""
    import csv
    import io

    quoted, sep = False, ","
    for char in text:
        quoted ^= char == '"'
        if not quoted and char == "\n":
            break
        if not quoted and char == ";":
            sep = ";"
    return [record or [""] for record in csv.reader(io.StringIO(text, newline=""), delimiter=sep)] or [[""]]


def test_quoted_fields():
    text = 'a,"b;c","d ""e"""\r\n1,"x,\ny",\r\n\r\n"2",z\r\n'  # made up for the test
    assert uploads.csv_records(text) == [["a", "b;c", 'd "e"'], ["1", "x,\ny", ""], [""], ["2", "z"]] == _records(text)
    assert uploads.csv_records('a;"b,c"\n"";') == [["a", "b,c"], ["", ""]]
    assert uploads.csv_records("") == uploads.csv_records(None) == uploads.csv_records("\n") == [[""]]


def _parse_in_python(text):
    """The upload rules applied file by file in plain Python, as a brute-force check."""
    import re

    raw, *body = _records(text)
    names, seen = [], {}
    for n in raw:
        k = seen.get(n, 0)
        names.append(n if k == 0 else f"{n}.{k}")
        seen[n] = k + 1
    out = []
    for j, name in enumerate(names):
        vals = []
        for f in body:
            v = f[j] if j < len(f) else None
            vals.append(None if v is None or v in uploads.NULL_TOKENS else v)
        present = [v for v in vals if v is not None]
        if not present:
            tipo = "double"
        elif all(re.match(uploads.INTEGER_PATTERN, v) for v in present):
            tipo = "bigint"
        elif all(re.match(uploads.DECIMAL_PATTERN, v) for v in present):
            tipo = "double"
        else:
            tipo = "string"
        out.append((j + 1, name, tipo, len(vals) - len(present), len(body), len(names) >= 2 and len(body) >= 1))
    return out


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_uploads_match_python_parse(spark, folder, request):
    d = request.getfixturevalue(folder)
    files = spark.read.parquet(d + "/uploaded_files.parquet").select("archivo_id", "contenido").collect()
    want = sorted((f["archivo_id"], *row) for f in files for row in _parse_in_python(f["contenido"]))
    got = sorted(tuple(r) for r in ij.uploaded_csv_columns(spark, d).collect())
    assert got == want


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_suggested_targets_match_python(spark, folder, request):
    d = request.getfixturevalue(folder)
    files = spark.read.parquet(d + "/uploaded_files.parquet").select("archivo_id", "contenido").collect()
    want = {}
    for f in files:
        cols = _parse_in_python(f["contenido"])
        if not cols or not cols[0][5]:
            continue
        rows = _records(f["contenido"])[1:]
        usable = []
        for pos, name, tipo, nulos, filas, _ok in cols:
            vals = [r[pos - 1] if pos - 1 < len(r) else None for r in rows]
            vals = [v for v in vals if v is not None and v not in uploads.NULL_TOKENS]
            keys = {v if tipo == "string" else float(v) for v in vals}
            ident = name.strip().lower() in IDENTIFIER_NAMES or (filas > 1 and len(keys) == filas)
            if not ident and nulos < filas:
                usable.append(name)
        objetivo = usable[-1] if usable else cols[-1][1]
        want[f["archivo_id"]] = (objetivo, [n for n in usable if n != objetivo])
    got = {r["archivo_id"]: (r["objetivo"], list(r["variables"])) for r in ij.uploaded_csv_targets(spark, d).collect()}
    assert got == want


def test_files_are_cut_a_few_at_a_time():
    import pyarrow as pa

    from mesura.sources import uploads

    texts = [f"a,b\n{i},2\n" for i in range(40)] + [None]
    parts = list(uploads.cut_files([pa.RecordBatch.from_pydict({"id": list(range(41)), "text": texts})]))
    assert max(len(p) for p in parts) <= uploads.FILES_AT_ONCE
    records = [r for p in parts for r in p["records"].to_pylist()]
    assert records == [[["a", "b"], [str(i), "2"]] for i in range(40)] + [[[""]]]
