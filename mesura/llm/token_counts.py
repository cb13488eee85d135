"""Token counts of flat token files without an index: documents end where a separator id stands.

Files are cut into blocks.  Each block is searched for separators with one vectorised comparison; a document that began
in an earlier block gets its start from a running scan over the blocks' last separators.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mesura.sources.files import open_file
from mesura.llm.scratch import Scratch
from mesura.llm.slices import map_slices

BLOCK_IDS = 1 << 22


def count_tokens(spark: SparkSession, folder: str, separator: int, id_bytes: int = 2,
                 block_ids: int = BLOCK_IDS) -> DataFrame:
    """``(path, number, start, n_tokens, ended)`` of every document in the files of a folder.

    Files hold little-endian unsigned ids of ``id_bytes`` bytes.  ``number`` counts a file's documents from 0, ``start`` the
    ids before one, ``n_tokens`` its ids with the separator.  Ids behind the last separator are a document with
    ``ended`` false.  Empty files have no documents; bytes behind the last whole id are ignored.
    """
    files = (spark.read.format("binaryFile").load(folder).select("path", "length")
             .withColumn("n_ids", F.floor(F.col("length") / id_bytes)).where("n_ids > 0"))
    blocks = files.select("path", "n_ids", F.explode(F.sequence(
        F.lit(0).cast("long"), F.floor((F.col("n_ids") - 1) / block_ids))).alias("block"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, n_ids, block in batch.itertuples(index=False):
                begin = block * block_ids
                with open_file(path) as data:
                    data.seek(begin * id_bytes)
                    ids = np.frombuffer(data.read(min(block_ids, n_ids - begin) * id_bytes), f"<u{id_bytes}")
                ends = begin + 1 + np.flatnonzero(ids == separator)
                last = begin + len(ids) == n_ids and (not len(ends) or ends[-1] < n_ids)
                # A block without an end still reports itself, with place -1.
                ends = np.append(ends, n_ids) if last else ends
                yield pd.DataFrame({"path": path, "block": block, "place": np.arange(len(ends)) if len(ends) else [-1],
                                    "end": ends if len(ends) else [0], "ended": np.arange(max(1, len(ends))) < len(ends) - last})

    found = Scratch(spark, "document-ends").save(
        map_slices(
            blocks.repartition(max(1, blocks.count()), "path", "block"), search, "path string, block long, place long, end long, ended boolean"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    scanned = (found.groupBy("path", "block").agg(F.sum((F.col("place") >= 0).cast("long")).alias("n"),
                                                  F.max("end").alias("last"))
               .select("path", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
                       F.coalesce(F.max("last").over(earlier), F.lit(0)).alias("open_since")))
    previous = found.select("path", "block", (F.col("place") + 1).alias("place"), F.col("end").alias("start"))
    return (found.where("place >= 0").join(previous, ["path", "block", "place"], "left").join(scanned, ["path", "block"])
            .withColumn("start", F.when(F.col("place") == 0, F.col("open_since")).otherwise(F.col("start")))
            .select("path", (F.col("before") + F.col("place")).alias("number"), "start",
                    (F.col("end") - F.col("start")).alias("n_tokens"), "ended"))
