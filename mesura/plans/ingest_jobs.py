"""Ingestion jobs: raw uploaded CSV files and headerless grain measurement lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mesura.operators.profile import IDENTIFIER_NAMES
from mesura.session import scratch_path
from mesura.sources import upload_tables, uploads
from mesura.sources.tables import read_table
from mesura.sources.writers import written_table

GRAIN_LINE_NAMES = ["area", "perimetro", "compacidad", "largo_grano", "ancho_grano", "coef_asimetria",
                    "largo_surco", "codigo"]
# Class names of the numeric grain class codes.
GRAIN_CLASS_CODES = {1: "Kama", 2: "Rosa", 3: "Canadiense"}


def uploaded_csv_columns(spark: SparkSession, folder: str) -> DataFrame:
    """archivo_id, posicion, columna, tipo, nulos, filas, valido for every uploaded file; writes each valid file as a typed table."""
    parsed, described = _described_uploads(spark, folder)
    columns = described.where("valido").groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("posicion", "columna", "tipo"))).alias("columnas"))
    nothing = F.lit(None).cast("string")
    upload_tables.write_upload_tables(parsed, columns.withColumns({"objetivo": nothing, "tarea": nothing}),
                                      scratch_path(spark, "uploads"))
    return described.withColumnRenamed("id", "archivo_id")


def _described_uploads(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """All uploads cut into fields, and the description of their columns."""
    parsed = written_table(uploads.header_names(read_table(spark, folder, "uploaded_files")), "parsed-uploads")
    return parsed, written_table(uploads.describe_parsed(parsed), "described-uploads")


def analyzed_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """A first report on every uploaded file: accepted or not, target and features, task, nulls, repeated rows and outliers.

    Writes each accepted file as a typed table of its variables and its target.
    """
    parsed, described = _described_uploads(spark, folder)
    report, plan = upload_tables.report_uploads(parsed, described, uploads.suggest_parsed(parsed, described, IDENTIFIER_NAMES))
    upload_tables.write_upload_tables(parsed, plan, scratch_path(spark, "uploads"))
    return report.withColumnRenamed("id", "archivo_id")


def uploaded_csv_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: rejection reason, all-null columns and repeated headers."""
    return uploads.upload_issues(uploads.describe_uploads(read_table(spark, folder, "uploaded_files")))


def uploaded_csv_targets(spark: SparkSession, folder: str) -> DataFrame:
    """archivo_id, objetivo, variables suggested for every valid uploaded file."""
    return uploads.suggest_targets(read_table(spark, folder, "uploaded_files"),
                                   identifier_names=IDENTIFIER_NAMES)


def _grain_lines(spark, folder):
    raw = read_table(spark, folder, "raw_grain_lines").dropDuplicates(["archivo", "linea"])
    return uploads.parse_whitespace_lines(raw, GRAIN_LINE_NAMES, keep=["archivo", "linea"])


def grain_lines_table(spark: SparkSession, folder: str) -> DataFrame:
    """Writes archivo, linea, the seven measures and clase of every well-formed line as a table and returns it."""
    parsed = _grain_lines(spark, folder).where("valida")
    codes = F.create_map(*[x for k, v in GRAIN_CLASS_CODES.items() for x in (F.lit(k), F.lit(v))])
    table = parsed.select("archivo", "linea", *GRAIN_LINE_NAMES[:-1], codes[F.col("codigo")].alias("clase"))
    return written_table(table, "grain-lines")


def grain_lines_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """archivo, malformadas: lines per file that did not parse."""
    parsed = _grain_lines(spark, folder)
    return parsed.groupBy("archivo").agg(F.count_if(~F.col("valida")).alias("malformadas"),
                                         F.count(F.lit(1)).alias("lineas"))


GRAIN_LINES_TABLE_SQL = r"""
WITH d AS (SELECT DISTINCT ON (archivo, linea) archivo, linea, texto FROM raw_grain_lines),
f AS (SELECT archivo, linea,
        string_split_regex(regexp_replace(texto, '^\s+|\s+$', '', 'g'), '\s+') AS f FROM d),
ok AS (SELECT * FROM f WHERE len(f) = 8
         AND regexp_full_match(f[1], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         AND regexp_full_match(f[2], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         AND regexp_full_match(f[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         AND regexp_full_match(f[4], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         AND regexp_full_match(f[5], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         AND regexp_full_match(f[6], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         AND regexp_full_match(f[7], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         AND regexp_full_match(f[8], '[+-]?[0-9]+'))
SELECT archivo, linea, f[1]::DOUBLE AS area, f[2]::DOUBLE AS perimetro, f[3]::DOUBLE AS compacidad,
       f[4]::DOUBLE AS largo_grano, f[5]::DOUBLE AS ancho_grano, f[6]::DOUBLE AS coef_asimetria,
       f[7]::DOUBLE AS largo_surco,
       CASE f[8]::BIGINT WHEN 1 THEN 'Kama' WHEN 2 THEN 'Rosa' WHEN 3 THEN 'Canadiense' END AS clase
FROM ok
"""


def loan_validate_table(spark: SparkSession, folder: str) -> DataFrame:
    """regla, valor, minimo, cumple: whether the loan table has enough columns and rows to analyse."""
    from mesura.sources.csv import validate_table

    return validate_table(read_table(spark, folder, "loan_applications"))


def grain_column_issues(spark: SparkSession, folder: str) -> DataFrame:
    """posicion, columna, vacia, repetida for every grain column."""
    from mesura.sources.csv import column_issues

    return column_issues(read_table(spark, folder, "grain_measurements"))
