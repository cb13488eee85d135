"""Functions on pandas frames, applied to a few rows at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

ROWS = 512


def map_slices(df: DataFrame, function: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str,
               rows: int = ROWS) -> DataFrame:
    """As ``mapInPandas``, but a task holds only ``rows`` rows as Python objects, and whole numbers beside nulls stay exact."""
    kinds = df.sparkSession.createDataFrame([], schema).toArrow().schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (batch.slice(begin, rows).to_pandas(integer_object_nulls=True)
                 for batch in batches for begin in range(0, len(batch), rows))
        for out in function(parts):
            yield pa.RecordBatch.from_pandas(out, kinds, preserve_index=False)

    return df.mapInArrow(run, schema)
