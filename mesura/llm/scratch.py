"""Intermediate tables in the shared checkpoint folder, and grouping of sorted batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from mesura.session import scratch_path


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Sends at most ``rows`` rows at a time to Python workers, as whole texts are large; the session's setting comes back."""
    before = spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, str(min(rows, int(before)) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(BATCH_ROWS, before)


class Scratch:
    """Writes intermediate tables where every executor can read them again.

    A written table cuts the lineage, survives the loss of an executor and has known statistics, so that later
    joins can be planned by size.  ``drop`` removes tables that this object wrote and that nothing needs any more.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name = spark, name
        self._paths: dict[int, tuple[DataFrame, str]] = {}

    def save(self, df: DataFrame) -> DataFrame:
        path = scratch_path(self.spark, self.name)
        with small_batches(self.spark):
            df.write.parquet(path)
        saved = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(saved)] = (saved, path)
        return saved

    def drop(self, *tables: DataFrame) -> None:
        for table in tables:
            _, path = self._paths.pop(id(table), (None, None))
            if path:
                jvm_path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
                jvm_path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(jvm_path, True)


def by_key(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The rows of each key from batches sorted by ``keys``; one key's rows are held at a time."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        changed = np.zeros(len(batch), bool)
        for key in keys:
            values = batch[key].to_numpy()
            changed[1:] |= values[1:] != values[:-1]
        starts = [0, *np.flatnonzero(changed).tolist(), len(batch)]
        for begin, end in zip(starts, starts[1:]):
            part = batch.iloc[begin:end]
            if held and any(held[0][k].iloc[0] != part[k].iloc[0] for k in keys):
                yield pd.concat(held, ignore_index=True) if len(held) > 1 else held[0]
                held = []
            held.append(part)
    if held:
        yield pd.concat(held, ignore_index=True) if len(held) > 1 else held[0]
