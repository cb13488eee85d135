"""Sinks: header CSV and Parquet tables written by the distributed writers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from mesura.functions.columns import c
from mesura.session import scratch_path


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite") -> None:
    """Header CSV, one folder per value of ``partition_by``; NULL is an empty field, spaces around values stay."""
    writer = (df.write.mode(mode).option("header", True)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads back a folder written by :func:`write_csv` with the schema it was written with."""
    return spark.read.option("header", True).schema(schema).csv(path)


def written_table(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as a Parquet table to a fresh folder ``name``-... of the checkpoint folder and reads it back."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_results_roundtrip(spark: SparkSession, df: DataFrame, partition_by: Sequence[str], name: str,
                            path: str | None = None) -> DataFrame:
    """Writes ``df`` as partitioned header CSV (to ``path``, or a fresh folder
    under the session's checkpoint folder) and returns the rows read back, in
    the original column order and types."""
    target = path or scratch_path(spark, name)
    write_csv(df, target, partition_by)
    data_fields = [f for f in df.schema.fields if f.name not in set(partition_by)]
    part_fields = [df.schema[p] for p in partition_by]
    back = read_csv(spark, target, T.StructType(data_fields + part_fields))
    return back.select(*[c(n) for n in df.columns])


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", metadata: dict | None = None) -> None:
    """Parquet with optional column metadata (for example the roles of a dataset)."""
    out = df
    if metadata:
        out = df.select(*[c(n).alias(n, metadata=metadata.get(n, {})) for n in df.columns])
    out.write.mode(mode).parquet(path)
