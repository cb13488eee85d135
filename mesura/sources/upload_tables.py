"""Typed tables from uploaded files: one table per file, each with its own columns, and a first report on all of them.

All files are cut into fields once.  Their tables are written by the tasks that hold the files, and the figures of all
files come from the same grouped aggregates, so the number of jobs does not grow with the number of files.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mesura.sources.files import write_file
from mesura.sources.uploads import NULL_TOKENS
from mesura.sources.writers import written_table

FEW_ROWS = 50
MOST_CLASSES = 15  # different whole numbers up to which a target is a class
WRITTEN = "id long, ruta string, objetivo string, tarea string"


def _typed(values: list[str | None], kind: str) -> pa.Array:
    """A column's fields as numbers or text; whole numbers beyond 64 bits stay text."""
    if kind == "double":
        return pa.array([None if v is None else float(v) for v in values], pa.float64())
    if kind == "bigint":
        numbers = [None if v is None else int(v) for v in values]
        if all(v is None or -1 << 63 <= v < 1 << 63 for v in numbers):
            return pa.array(numbers, pa.int64())
    return pa.array(values, pa.string())


def write_upload_tables(parsed: DataFrame, plan: DataFrame, folder: str) -> DataFrame:
    """Write a Parquet table for every file of ``plan`` below ``folder`` and return ``(id, ruta, objetivo, tarea)`` of each.

    ``parsed`` comes from ``header_names``; ``plan`` has ``(id, columnas, objetivo, tarea)``, where ``columnas`` lists position, name and
    type of the columns to write, in order.  Target and task also stand in the file's own metadata.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                fields = {}
                for column in row["columnas"]:
                    at = column["posicion"] - 1
                    raw = [r[at] if at < len(r) else None for r in row["body"]]
                    fields[column["columna"]] = _typed([None if v in NULL_TOKENS else v for v in raw], column["tipo"])
                notes = {k: row[k] for k in ("objetivo", "tarea") if row[k]}
                out = pa.BufferOutputStream()
                pq.write_table(pa.table(fields).replace_schema_metadata(notes), out)
                path = f"{folder}/archivo_id={row['id']}/tabla.parquet"
                write_file(path, [out.getvalue()])
                yield pa.RecordBatch.from_pydict({
                    "id": pa.array([row["id"]], pa.int64()), "ruta": [path],
                    **{k: pa.array([row[k]], pa.string()) for k in ("objetivo", "tarea")}})

    return written_table(parsed.select("id", "body").join(plan, "id").mapInArrow(write, WRITTEN), "upload-tables")


def read_upload(spark: SparkSession, written: DataFrame, file_id: int) -> DataFrame:
    """The table of one file, from the list that :func:`write_upload_tables` returned."""
    return spark.read.parquet(written.where(F.col("id") == file_id).first()["ruta"])


def _chosen_rows(parsed: DataFrame, plan: DataFrame) -> DataFrame:
    """``(id, valores)`` per data row: the planned columns in order, numbers written in one way, null tokens as null."""
    rows = parsed.select("id", "body").join(plan, "id").select("id", "columnas", F.explode("body").alias("fields"))
    tokens = F.array(*[F.lit(t) for t in NULL_TOKENS])

    def typed(column: F.Column) -> F.Column:
        field = F.get("fields", column["posicion"] - 1)
        number = (field.try_cast("double") + F.lit(0.0)).cast("string")  # -0.0 becomes 0.0
        whole = F.coalesce(field.try_cast("decimal(38,0)").cast("string"), field)
        return F.when(~F.array_contains(tokens, field), F.when(column["tipo"] == "double", number)
                      .when(column["tipo"] == "bigint", whole).otherwise(field))

    return rows.select("id", F.transform("columnas", typed).alias("valores"))


def report_uploads(parsed: DataFrame, described: DataFrame, suggested: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A first report on every file, and the plan of the tables to write for :func:`write_upload_tables`.

    The report has ``id, filas, pocas_filas, error, objetivo, variables, tarea, nulos, duplicados, atipicos, columna_peor``.  ``error`` is
    'pocas_columnas', 'sin_filas' or 'sin_variables', and then everything behind it is null.  Nulls, repeated rows and values
    outside mean ± 2 population standard deviations are counted over variables and target only.
    """
    files = parsed.select("id", F.size("body").cast("long").alias("filas"), F.size("names").alias("n_columnas"))
    files = files.join(suggested, "id", "left").withColumn(
        "error", F.when(F.col("n_columnas") < 2, "pocas_columnas").when(F.col("filas") < 1, "sin_filas")
        .when(F.coalesce(F.size("variables"), F.lit(0)) < 1, "sin_variables"))
    good = files.where("error is null").select("id", "objetivo", "variables")
    last = F.col("columna") == F.col("objetivo")
    columns = (described.select("id", "posicion", "columna", "tipo").join(good, "id")
               .where(last | F.array_contains("variables", F.col("columna"))))
    plan = columns.groupBy("id", "objetivo").agg(F.sort_array(F.collect_list(
        F.struct(last.alias("ultima"), "posicion", "columna", "tipo"))).alias("columnas"))

    rows = written_table(_chosen_rows(parsed, plan), "upload-rows")
    repeats = (rows.groupBy("id", "valores").agg(F.count("*").alias("n"))
               .groupBy("id").agg(F.sum(F.col("n") - 1).alias("duplicados")))
    cells = rows.select("id", F.posexplode("valores").alias("orden", "valor"))
    kinds = plan.select("id", F.posexplode("columnas").alias("orden", "columna")).select("id", "orden", "columna.*")
    number = F.col("valor").try_cast("double")
    figures = cells.groupBy("id", "orden").agg(
        F.count_if(F.col("valor").isNull()).alias("nulos"), F.avg(number).alias("media"), F.stddev_pop(number).alias("desv"),
        F.min(number).alias("minimo"), F.max(number).alias("maximo"), F.coalesce(F.bool_and(number % 1 == 0), F.lit(True)).alias("enteros"))
    figures = written_table(kinds.join(figures, ["id", "orden"]), "upload-columns")

    bounds = figures.where("tipo != 'string' and minimo < maximo").select("id", "orden", "media", "desv")
    outside = (cells.join(bounds, ["id", "orden"])
               .where((number < F.col("media") - 2 * F.col("desv")) | (number > F.col("media") + 2 * F.col("desv")))
               .groupBy("id", "orden").agg(F.count("*").alias("fuera")))
    per_column = figures.join(outside, ["id", "orden"], "left")
    totals = per_column.groupBy("id").agg(
        F.sum("nulos").alias("nulos"), F.coalesce(F.sum("fuera"), F.lit(0)).alias("atipicos"),
        F.min_by(F.when(F.col("fuera") > 0, F.col("columna")), F.struct(-F.coalesce("fuera", F.lit(0)), "posicion")).alias("columna_peor"))
    targets = figures.where("ultima")
    classes = (cells.join(targets.where("tipo != 'string' and enteros").select("id", "orden"), ["id", "orden"])
               .groupBy("id").agg(F.count_distinct("valor").alias("clases")))
    tasks = targets.join(classes, "id", "left").select("id", F.when(
        (F.col("tipo") == "string") | (F.col("clases") <= MOST_CLASSES), "clasificacion").otherwise("regresion").alias("tarea"))

    found = plan.join(totals, "id").join(repeats, "id").join(tasks, "id").drop("columnas", "objetivo")
    report = files.join(found, "id", "left").select(
        "id", "filas", (F.col("filas") < FEW_ROWS).alias("pocas_filas"), "error",
        *[F.when(F.col("error").isNull(), value).alias(name) for name, value in (
            ("objetivo", F.col("objetivo")), ("variables", F.size("variables")), ("tarea", F.col("tarea")), ("nulos", F.col("nulos")),
            ("duplicados", F.col("duplicados")), ("atipicos", F.col("atipicos")), ("columna_peor", F.col("columna_peor")))])
    return report, plan.join(tasks, "id")
