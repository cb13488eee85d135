"""Raw uploads: CSV files stored as text and headerless whitespace-separated lines.

Uploaded files arrive as one text value per file.  A text is cut into records
and fields, the header picks the separator, data records are exploded into
(file, row, column, field) cells and types and null counts come from one
grouped aggregate over those cells.  Every file is parsed; big files fan out
into many cells after the split.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mesura.functions.columns import c

# Field texts read as missing (exact, case-sensitive).
NULL_TOKENS = ["", "NA", "N/A", "null", "NULL", "NaN", "nan", "None", "n/a", "<NA>", "#N/A"]
# Files that a task holds as fields at a time.
FILES_AT_ONCE = 16
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _fields(text: str, separators: str) -> Iterator[tuple[str, str]]:
    """Every field of a CSV text with the separator, line break or end (empty) behind it.

    A field that starts with a double quote may hold separators, line breaks and doubled quotes.
    """
    pattern = rf'(?:"((?:[^"]|"")*)"?)?([^{separators}\n]*)([{separators}]|\n|\Z)'
    for found in re.finditer(pattern, text):
        quoted, plain, end = found.groups()
        yield (quoted or "").replace('""', '"') + (plain.removesuffix("\r") if end == "\n" else plain), end
        if not end:
            return


def csv_records(text: str | None) -> list[list[str]]:
    """The records of a CSV text, header first; a final empty line is none.

    The separator is a semicolon if the header has one outside quotes, else a comma.
    """
    text, separator = text or "", ","
    for _, end in _fields(text, ";,"):
        if end == ";":
            separator = end
        if end != ",":
            break
    records: list[list[str]] = [[]]
    for value, end in _fields(text, separator):
        records[-1].append(value)
        if end == "\n":
            records.append([])
    return records[:-1] if len(records) > 1 and text.endswith("\n") and records[-1] == [""] else records


def cut_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(id, records)`` of files given as ``(id, text)``, a few files at a time."""
    for batch in batches:
        for begin in range(0, len(batch), FILES_AT_ONCE):
            part = batch.slice(begin, FILES_AT_ONCE)
            records = pa.array([csv_records(text.as_py()) for text in part["text"]], pa.list_(pa.list_(pa.string())))
            yield pa.RecordBatch.from_arrays([part["id"], records], ["id", "records"])


def header_names(df: DataFrame, id_col: str = "archivo_id", text_col: str = "contenido") -> DataFrame:
    """``(id, body, names)``: data records and header fields, repeats suffixed .1, .2 in order."""
    texts = df.select(c(id_col).alias("id"), c(text_col).alias("text"))
    files = texts.mapInArrow(cut_files, f"id {texts.schema['id'].dataType.simpleString()}, records array<array<string>>")
    raw = F.col("records")[0]
    names = F.transform(raw, lambda x, i: F.when(
        F.size(F.filter(F.slice(raw, 1, i), lambda y: y == x)) > 0,
        F.concat(x, F.lit("."), F.size(F.filter(F.slice(raw, 1, i), lambda y: y == x)).cast("string"))
    ).otherwise(x))
    return files.select("id", F.slice("records", 2, F.size("records")).alias("body"), names.alias("names"))


def cells(parsed: DataFrame) -> DataFrame:
    """``(id, fila, posicion, valor)`` for every data row and header column; null tokens and fields
    that a short row lacks become NULL."""
    rows = parsed.select("id", "names", F.posexplode("body").alias("fila", "fields"))
    per_col = F.transform(F.sequence(F.lit(1), F.size("names")), lambda j: F.try_element_at("fields", j))
    out = rows.select("id", "fila", F.posexplode(per_col).alias("p", "valor"))
    tokens = F.array(*[F.lit(t) for t in NULL_TOKENS])
    return out.select("id", "fila", (F.col("p") + 1).cast("int").alias("posicion"),
                      F.when(F.array_contains(tokens, F.col("valor")), F.lit(None)).otherwise(F.col("valor"))
                      .alias("valor"))


def describe_uploads(df: DataFrame, id_col: str = "archivo_id", text_col: str = "contenido") -> DataFrame:
    """One row per file and header column: type, null fields, data rows and validity."""
    return describe_parsed(header_names(df, id_col, text_col)).withColumnRenamed("id", id_col)


def describe_parsed(parsed: DataFrame) -> DataFrame:
    """:func:`describe_uploads` for files that :func:`header_names` has cut into fields."""
    columns = parsed.select("id", F.size("body").cast("bigint").alias("filas"), F.size("names").alias("ncols"),
                            F.posexplode("names").alias("p", "columna"))
    columns = columns.select("id", "filas", "ncols", (F.col("p") + 1).cast("int").alias("posicion"), "columna")
    v = F.col("valor")
    stats = cells(parsed).groupBy("id", "posicion").agg(
        F.count_if(v.isNull()).alias("nulos"), F.count(v).alias("nn"),
        F.bool_and(F.when(v.isNotNull(), v.rlike(INTEGER_PATTERN))).alias("all_int"),
        F.bool_and(F.when(v.isNotNull(), v.rlike(DECIMAL_PATTERN))).alias("all_num"))
    out = columns.join(stats, ["id", "posicion"], "left")
    tipo = (F.when(F.coalesce("nn", F.lit(0)) == 0, F.lit("double"))
            .when(F.col("all_int"), F.lit("bigint")).when(F.col("all_num"), F.lit("double"))
            .otherwise(F.lit("string")))
    return out.select("id", "posicion", "columna", tipo.alias("tipo"),
                      F.coalesce("nulos", F.lit(0)).cast("bigint").alias("nulos"), "filas",
                      ((F.col("ncols") >= 2) & (F.col("filas") >= 1)).alias("valido"))


def upload_issues(described: DataFrame, id_col: str = "archivo_id") -> DataFrame:
    """Per file: the rejection reason (if any), all-null columns and repeated headers."""
    d, names = described, F.collect_list("columna")
    repeated = F.filter(names, lambda x: x.rlike(r"\.[0-9]+$") & F.array_contains(
        names, F.regexp_replace(x, r"\.[0-9]+$", "")))
    return d.groupBy(id_col).agg(
        F.first("filas").alias("filas"), F.count(F.lit(1)).alias("columnas"),
        F.sort_array(F.collect_list(F.when((F.col("filas") > 0) & (F.col("nulos") == F.col("filas")),
                                           F.col("columna")))).alias("columnas_vacias"),
        F.sort_array(repeated).alias("encabezados_repetidos"),
    ).withColumn("motivo", F.when(F.col("columnas") < 2, F.lit("menos_de_2_columnas"))
                 .when(F.col("filas") < 1, F.lit("sin_filas")))


def suggest_targets(df: DataFrame, id_col: str = "archivo_id", text_col: str = "contenido",
                    identifier_names: Sequence[str] = ()) -> DataFrame:
    """Per valid file: the last column that is neither an identifier nor all null
    (else the last column) and the other usable columns in order."""
    parsed = header_names(df, id_col, text_col)
    return suggest_parsed(parsed, describe_parsed(parsed), identifier_names).withColumnRenamed("id", id_col)


def suggest_parsed(parsed: DataFrame, described: DataFrame, identifier_names: Sequence[str] = ()) -> DataFrame:
    """:func:`suggest_targets` for files cut into fields and the description of their columns."""
    cl = cells(parsed).join(described.select("id", "posicion", "tipo"), ["id", "posicion"])
    # numbers compare as numbers, text as text
    whole = F.coalesce(F.col("valor").try_cast("decimal(38,0)").cast("string"), F.col("valor"))
    key = (F.when(F.col("tipo") == "string", F.col("valor")).when(F.col("tipo") == "bigint", whole)
           .otherwise(F.col("valor").try_cast("double").cast("string")))
    distinct = (cl.where(F.col("valor").isNotNull()).select("id", "posicion", key.alias("k")).distinct()
                .groupBy("id", "posicion").agg(F.count(F.lit(1)).alias("distintos")))
    names = F.array(*[F.lit(n) for n in identifier_names])
    d = described.where("valido").join(distinct, ["id", "posicion"], "left")
    ident = (F.array_contains(names, F.lower(F.trim(F.col("columna"))))
             | ((F.col("filas") > 1) & (F.coalesce("distintos", F.lit(0)) == F.col("filas"))))
    usable = ~ident & (F.col("nulos") < F.col("filas"))
    d = d.withColumn("usable", usable)
    per_file = d.groupBy("id").agg(
        F.max_by(F.when(F.col("usable"), F.col("columna")), F.when(F.col("usable"), F.col("posicion")))
        .alias("best"),
        F.max_by("columna", "posicion").alias("last"),
        F.array_sort(F.collect_list(F.when(F.col("usable"), F.struct("posicion", "columna")))).alias("u"))
    objetivo = F.coalesce("best", "last")
    return per_file.select(
        "id", objetivo.alias("objetivo"),
        F.transform(F.filter("u", lambda s: s["columna"] != objetivo), lambda s: s["columna"]).alias("variables"))


# ---------------------------------------------------------------- whitespace lines

NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_whitespace_lines(df: DataFrame, names: Sequence[str], text_col: str = "texto",
                           keep: Sequence[str] = ()) -> DataFrame:
    """Splits each line on runs of whitespace; a line parses when it has exactly
    ``len(names)`` fields, all numbers and the last an integer.  Adds ``valida``
    and the typed fields (doubles, the last as bigint, null beyond its range)."""
    fields = F.split(F.regexp_replace(c(text_col), r"^\s+|\s+$", ""), r"\s+", -1)
    n = len(names)
    out = df.select(*[c(k) for k in keep], fields.alias("__f"))
    ok = (F.size("__f") == n) & F.forall(F.slice("__f", 1, n - 1), lambda x: x.rlike(NUMBER_PATTERN)) \
        & F.element_at("__f", n).rlike(r"^[+-]?[0-9]+$")
    out = out.withColumn("valida", F.coalesce(ok, F.lit(False)))
    typed = [F.when(F.col("valida"), F.element_at("__f", i + 1).cast("double")).alias(nm)
             for i, nm in enumerate(names[:-1])]
    typed.append(F.when(F.col("valida"), F.element_at("__f", n).try_cast("bigint")).alias(names[-1]))
    return out.select(*[c(k) for k in keep], "valida", *typed)
