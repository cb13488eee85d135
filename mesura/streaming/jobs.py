"""Structured Streaming jobs: running 2-sigma outlier figures and continuous scoring.

Both jobs keep their progress in a checkpoint folder, so stopping and
restarting resumes without loss or repeats:

* Outlier figures keep count, mean and population variance per measure in
  Spark's state store (constant size, merged exactly whatever order or
  lateness the rows arrive with), and append each micro-batch's values once
  so that the count strictly outside the final bounds is exact.
* Scoring drops repeated deliveries of a case, validates and scores each
  micro-batch with a fixed trained model, and writes accepted and rejected rows to per-batch folders
  (overwritten on replay, so every batch lands exactly once).
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mesura.functions.columns import long_values
from mesura.operators import scoring


def _stream_path(path: str) -> str:
    """The file source lists folders; a single Parquet file is addressed through a one-file glob."""
    if "://" not in path and os.path.isfile(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def _values_writer(values_dir: str, columns: Sequence[str]):
    """Per micro-batch: append the batch's numeric values (one folder per batch id,
    overwritten on replay, so each batch lands once)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        long_values(batch, columns).write.mode("overwrite").parquet(f"{values_dir}/batch={batch_id}")
    return write


def run_sigma_stream(spark: SparkSession, source: str, columns: Sequence[str], state_dir: str,
                     values_dir: str, moments_dir: str, bytes_per_batch: int = 1 << 30) -> None:
    """Consumes everything available, in micro-batches of about ``bytes_per_batch``.

    Each task of each micro-batch reports to the driver, so the batches follow the amount of data, not the number of files.

    Two queries share the source: one keeps count, mean and population variance
    of every column in Spark's state store (a constant-size state, merged
    exactly across batches and restarts) and writes them in complete mode; the
    other appends each batch's values once, so the final outside counts can be
    taken against the final bounds.
    """
    schema = spark.read.parquet(source).schema
    rows = (spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch)
            .parquet(_stream_path(source)))
    long = long_values(rows, columns)
    moments = long.groupBy("columna").agg(F.count(F.lit(1)).alias("n"), F.avg("valor").alias("media"),
                                          F.var_pop("valor").alias("var"))
    q1 = (moments.writeStream.outputMode("complete")
          .foreachBatch(lambda df, _i: df.write.mode("overwrite").parquet(moments_dir))
          .option("checkpointLocation", f"{state_dir}/momentos").start())
    q2 = (rows.writeStream.foreachBatch(_values_writer(values_dir, columns))
          .option("checkpointLocation", f"{state_dir}/valores").start())
    for q in (q1, q2):
        q.processAllAvailable()
        q.stop()


def sigma_from_stream(spark: SparkSession, values_dir: str, moments_dir: str, k: float = 2.0) -> DataFrame:
    """Bounds from the streamed moments and the count of streamed values strictly outside."""
    m = spark.read.parquet(moments_dir)
    b = m.select("columna", "media", F.sqrt("var").alias("desv"))
    b = b.select("*", (F.col("media") - k * F.col("desv")).alias("inferior"),
                 (F.col("media") + k * F.col("desv")).alias("superior"))
    values = spark.read.parquet(values_dir).drop("batch")
    # one row per column: a bounded broadcast
    outside = (values.join(F.broadcast(b.select("columna", "inferior", "superior")), "columna")
               .groupBy("columna").agg(F.count_if((F.col("valor") < F.col("inferior"))
                                                  | (F.col("valor") > F.col("superior"))).alias("atipicos")))
    return (b.join(outside, "columna", "left")
            .select("columna", "media", "desv", "inferior", "superior",
                    F.coalesce("atipicos", F.lit(0)).cast("bigint").alias("atipicos")))


def _batch_writer(spark, prep, fitted, winner, order, out_dir, quarantine_dir):
    def write(batch: DataFrame, batch_id: int) -> None:
        scored = scoring.score_cases(batch, prep, fitted, winner, order).drop("prob").cache()
        scored.where(F.col("error").isNull()).write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")
        scored.where(F.col("error").isNotNull()).write.mode("overwrite").parquet(
            f"{quarantine_dir}/batch={batch_id}")
        scored.unpersist()
    return write


def run_scoring_stream(spark: SparkSession, source: str, prep, fitted, winner, order: Sequence[str],
                       state_dir: str, out_dir: str, quarantine_dir: str, bytes_per_batch: int = 1 << 30) -> None:
    """Consumes everything available, scoring each case exactly once.

    Every micro-batch prepares the search for nearest neighbours anew, so the batches follow the amount of data, not the
    number of files.  The state keeps every ``caso_id``, since a case may come, or come again, however late.
    """
    schema = spark.read.parquet(source).schema
    cases = (spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch)
             .parquet(_stream_path(source)).dropDuplicates(["caso_id"]))
    query = (cases.writeStream.foreachBatch(_batch_writer(spark, prep, fitted, winner, order, out_dir,
                                                          quarantine_dir))
             .option("checkpointLocation", state_dir).start())
    query.processAllAvailable()
    query.stop()


def scoring_results(spark: SparkSession, out_dir: str, quarantine_dir: str) -> DataFrame:
    """All rows written so far: accepted and rejected cases."""
    parts = []
    for d in (out_dir, quarantine_dir):
        try:
            parts.append(spark.read.parquet(d).drop("batch"))
        except Exception:  # no batch has written to this folder yet
            continue
    if not parts:
        return spark.createDataFrame([], "caso_id string, lote_id string, modelo_usado string, error string, "
                                         "prediccion string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("caso_id", "lote_id", "modelo_usado", "error", "prediccion")
