"""Reading the named Parquet tables of a data folder and the dataset registry."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of ``folder`` (one Parquet file or folder per table)."""
    return spark.read.parquet(table_path(folder, name))


def table_exists(spark: SparkSession, folder: str, name: str) -> bool:
    """Whether the folder, on any file system that Spark reads, has the table."""
    try:
        read_table(spark, folder, name)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


@dataclass(frozen=True)
class TableSpec:
    """A registered dataset: its table name, key, features in order, target and task."""

    name: str
    key: str
    features: tuple[str, ...]
    target: str
    task: str | None = None
    title: str | None = None


def registry_entries(spark: SparkSession, folder: str) -> list[TableSpec]:
    """All entries of ``dataset_registry`` (a small descriptor table)."""
    rows = read_table(spark, folder, "dataset_registry").collect()
    return [TableSpec(name=r["nombre"], key=r["clave"], features=tuple(r["variables"] or ()),
                      target=r["objetivo"], task=r["problema"], title=r["titulo"]) for r in rows]


def registry_spec(spark: SparkSession, folder: str, name: str) -> TableSpec:
    for spec in registry_entries(spark, folder):
        if spec.name == name:
            return spec
    raise KeyError(f"dataset {name!r} is not registered")
