"""Typed tables and the first report on uploads, against a plain-Python report on the parsed records."""

import statistics

from pyspark.sql import functions as F

from mesura.operators.profile import IDENTIFIER_NAMES
from mesura.plans import ingest_jobs
from mesura.sources import upload_tables, uploads
from mesura.sources.tables import read_table

# Made-up uploads: repeats that only typed values show, outliers, null tokens, a broken file and rejected ones.
FILES = [
    (1, "x,y,clase\n1.0,5,a\n1.00,5,a\n1,5,a\n2,7,b\nNA,7,b\n-0.0,1,b\n0,1,b\n"),
    (2, "solo\n1\n"), (3, "a,b\n"), (4, "id,nombre\n1,x\n2,y\n"), (5, None), (6, '"a;b;""\n;;;'),
    (7, "k;v;t\n" + "".join(f"{i % 7};{1000 if i == 3 else i % 5};{i % 20 + 0.5}\n" for i in range(60))),
    (8, "c,d,e\n" + "0.1,z,3\n" * 12 + "0.1,z\n"), (9, "m,n,n\n99999999999999999999,1,2\n1,1,2\n1,3,2"),
]


def expected(text, types, target, variables):
    """Null cells, repeated rows, outliers, worst column and task of one file."""
    header, *body = uploads.csv_records(text)
    names = [h if h not in header[:i] else f"{h}.{header[:i].count(h)}" for i, h in enumerate(header)]
    chosen = [*variables, target]

    def value(row, name):
        at = names.index(name)
        raw = row[at] if at < len(row) else None
        if raw is None or raw in uploads.NULL_TOKENS:
            return None
        return {"bigint": int, "double": float, "string": str}[types[name]](raw)

    rows = [tuple(value(r, n) for n in chosen) for r in body]
    outside = {}
    for at, name in enumerate(chosen):
        numbers = [r[at] for r in rows if r[at] is not None]
        if types[name] != "string" and len(set(numbers)) > 1:
            mean, dev = statistics.fmean(numbers), statistics.pstdev(numbers)
            outside[name] = sum(abs(x - mean) > 2 * dev for x in numbers)
    worst = max(sorted(outside, key=names.index), key=outside.get, default=None)
    last = {r[-1] for r in rows} - {None}
    task = "clasificacion" if types[target] == "string" or (all(x % 1 == 0 for x in last) and len(last) <= 15) else "regresion"
    return (sum(v is None for r in rows for v in r), len(rows) - len(set(rows)), sum(outside.values()),
            worst if worst and outside[worst] else None, task)


def compare(spark, files):
    texts = {r.archivo_id: r.contenido for r in files.collect()}
    parsed = uploads.header_names(files).cache()
    described = uploads.describe_parsed(parsed).cache()
    suggested = uploads.suggest_parsed(parsed, described, IDENTIFIER_NAMES).cache()
    report, plan = upload_tables.report_uploads(parsed, described, suggested)
    types = {}
    for r in described.collect():
        types.setdefault(r.id, {})[r.columna] = r.tipo
    targets = {r.id: r for r in suggested.collect()}
    found = {r.id: r for r in report.collect()}
    assert found.keys() == texts.keys()
    for id_, r in found.items():
        if r.error:
            assert tuple(r)[4:] == (None,) * 7
        else:
            t = targets[id_]
            assert (r.objetivo, r.variables) == (t.objetivo, len(t.variables))
            assert (r.nulos, r.duplicados, r.atipicos, r.columna_peor, r.tarea) == expected(texts[id_], types[id_], t.objetivo, t.variables), id_
    return parsed, plan, found, targets, types


def test_report_and_tables(spark, tmp_path):
    files = spark.createDataFrame(FILES, "archivo_id long, contenido string")
    parsed, plan, found, targets, types = compare(spark, files)
    assert {i: r.error for i, r in found.items() if r.error} == {
        2: "pocas_columnas", 3: "sin_filas", 4: "sin_variables", 5: "pocas_columnas", 6: "pocas_columnas"}
    assert found[1].duplicados == 3 and found[7].columna_peor == "v" and found[7].tarea == "regresion"
    written = upload_tables.write_upload_tables(parsed, plan, str(tmp_path))
    assert {r.id: (r.objetivo, r.tarea) for r in written.collect()} == {i: (r.objetivo, r.tarea) for i, r in found.items() if not r.error}
    table = upload_tables.read_upload(spark, written, 7)
    assert table.dtypes == [("k", "bigint"), ("v", "bigint"), ("t", "double")]
    assert table.agg(F.count("*"), F.sum("v")).first() == (60, 1000 + sum(i % 5 for i in range(60)) - 3)
    assert [tuple(r) for r in upload_tables.read_upload(spark, written, 1).collect()][4] == (None, 7, "b")


def test_one_broken_file_changes_no_other(spark):
    files = spark.createDataFrame(FILES, "archivo_id long, contenido string")
    alone = compare(spark, files.where("archivo_id = 7"))[2][7]
    assert compare(spark, files)[2][7] == alone


def test_uploaded_files(spark, small_dir):
    compare(spark, read_table(spark, small_dir, "uploaded_files"))
    report = ingest_jobs.analyzed_uploads(spark, small_dir)
    assert report.where("error is null").count() > 0
