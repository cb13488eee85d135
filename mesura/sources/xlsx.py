"""Excel workbooks (.xlsx) read in parallel: the first sheet of every workbook.

No Excel reader is installed, so a workbook is decoded with the standard
library (it is a zip of XML parts): the first sheet listed in the workbook,
its shared strings and its cells.  Files are listed by Spark's ``binaryFile``
source and each workbook is decoded inside a task (``mapInPandas``), so the
folder is read in parallel and only cells travel on.  The first row holds the
column names.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

CELL_SCHEMA = "archivo string, fila int, posicion int, columna string, valor string"


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{MAIN}t"))


def first_sheet_rows(data: bytes) -> list[dict[int, str]]:
    """Rows of the first sheet as {column number: text}, in row order."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        wb = ET.fromstring(z.read("xl/workbook.xml"))
        sheet = wb.find(f"{MAIN}sheets/{MAIN}sheet")
        rid = sheet.get(f"{REL}id")
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.iter(f"{PKG_REL}Relationship") if r.get("Id") == rid)
        target = target.lstrip("/")
        path = target if target.startswith("xl/") else f"xl/{target}"
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in sst.iter(f"{MAIN}si")]
        root = ET.fromstring(z.read(path))
    rows = []
    for row in root.iter(f"{MAIN}row"):
        cells = {}
        for cell in row.iter(f"{MAIN}c"):
            kind = cell.get("t", "n")
            v = cell.find(f"{MAIN}v")
            if kind == "s" and v is not None:
                value = shared[int(v.text)]
            elif kind == "inlineStr":
                is_node = cell.find(f"{MAIN}is")
                value = _text(is_node) if is_node is not None else None
            elif kind == "b" and v is not None:
                value = "TRUE" if v.text == "1" else "FALSE"
            else:
                value = v.text if v is not None else None
            cells[_col_index(cell.get("r"))] = value
        rows.append(cells)
    return rows


def _decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            rows = first_sheet_rows(bytes(content))
            if not rows:
                continue
            header = rows[0]
            width = max(header) if header else 0
            out = {"archivo": [], "fila": [], "posicion": [], "columna": [], "valor": []}
            for i, row in enumerate(rows[1:], start=1):
                for j in range(1, width + 1):
                    out["archivo"].append(path)
                    out["fila"].append(i)
                    out["posicion"].append(j)
                    out["columna"].append(header.get(j))
                    out["valor"].append(row.get(j))
            yield pd.DataFrame(out)


def read_xlsx_cells(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """``(archivo, fila, posicion, columna, valor)`` for every data cell of every workbook."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    return files.select("path", "content").mapInPandas(_decode, CELL_SCHEMA)


def cells_to_table(cells: DataFrame, columns: list[str], numeric: list[str] = ()) -> DataFrame:
    """One row per (archivo, fila) with the named columns; ``numeric`` ones as double."""
    wide = cells.groupBy("archivo", "fila").agg(
        *[F.max(F.when(F.col("columna") == n, F.col("valor"))).alias(n) for n in columns])
    return wide.select("archivo", "fila", *[F.col(n).try_cast("double").alias(n) if n in numeric else F.col(n)
                                            for n in columns])
