"""Near-duplicate vectors: quantised random projections find candidates, exact cosines decide.

Unit vectors at a small distance fall into the same cell of a random grid with a known chance.  Several grids
(tables) make it likely that a similar pair shares a cell in one of them.  Rows of a cell are compared in blocks
of bounded size with one matrix product; only counts and connecting links leave a block, never its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mesura.llm.components import connected_components
from mesura.llm.scratch import Scratch, by_key
from mesura.llm.slices import map_slices
from mesura.sources.tables import read_table

BLOCK = 512
WIDTH = 2.0  # of a grid cell, in units of the projected distance


def collision_chance(distance: float, width: float = WIDTH) -> float:
    """Chance that two points at this distance fall into one interval of a random projection."""
    c = width / distance
    return math.erf(c / math.sqrt(2)) - 2 / (math.sqrt(2 * math.pi) * c) * (1 - math.exp(-c * c / 2))


def grid_size(rows: int, cosine: float, miss: float) -> tuple[int, int]:
    """Projections per table and tables for a group of ``rows`` vectors.

    Unrelated (orthogonal) vectors share a cell with about one other per table; a pair right at the cosine shares no
    cell in any table with a chance of at most ``miss``.
    """
    near, far = collision_chance(math.sqrt(2 - 2 * cosine)), collision_chance(math.sqrt(2))
    projections = max(4, math.ceil(math.log(max(2, rows)) / -math.log(far)))
    return projections, math.ceil(math.log(miss) / math.log1p(-near ** projections))


def _usable(vector) -> np.ndarray | None:
    """The unit vector in double precision; None for null, empty, zero or non-finite vectors."""
    if vector is None or not len(vector):
        return None
    values = np.array([np.nan if x is None else x for x in vector], np.float64)
    largest = np.abs(values).max()
    if not np.isfinite(largest) or largest == 0:
        return None
    values = values / largest
    return values / np.sqrt(values @ values)


def _cells(rows: DataFrame, projections: int, tables: int) -> DataFrame:
    """Adds the unit vector, a hash of it and its cell in each table; unusable vectors drop out."""
    grids: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            units = [_usable(v) for v in batch.pop("vector")]
            for size in {len(u) for u in units if u is not None}:
                at = [i for i, u in enumerate(units) if u is not None and len(u) == size]
                if size not in grids:
                    rng = np.random.default_rng(size)
                    grids[size] = (rng.standard_normal((size, projections * tables)),
                                   rng.uniform(0, WIDTH, projections * tables))
                axes, shift = grids[size]
                points = np.array([units[i] for i in at])
                codes = np.floor((points @ axes + shift) / WIDTH).astype(np.int16)
                cells = [[xxhash.xxh3_64_intdigest(c[t * projections:(t + 1) * projections].tobytes(), t) - (1 << 63)
                          for t in range(tables)] for c in codes]
                yield batch.iloc[at].assign(unit=[p.tobytes() for p in points], cells=cells)

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema if f.name != "vector")
    return map_slices(rows, place, f"{kinds}, unit binary, cells array<long>")


def _block_links(rows: pd.DataFrame, cosine: float) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Linked vectors per row, counted in the first table that brings a pair together, and connecting links."""
    units = np.frombuffer(b"".join(rows["unit"]), np.float64).reshape(len(rows), -1)
    cells = np.array(rows["cells"].tolist(), np.int64)
    table, own = int(rows["table"].iloc[0]), rows["own"].to_numpy()
    weight = rows["copies"].to_numpy()
    linked = units @ units.T >= cosine
    np.fill_diagonal(linked, False)
    if rows["low"].iloc[0] != rows["high"].iloc[0]:  # rows of one block met in a group of their own
        linked &= own[:, None] != own[None, :]
    for t in range(table):
        linked &= cells[:, t][:, None] != cells[:, t][None, :]
    counts, links, seen = linked @ weight, [], np.zeros(len(rows), bool)
    for start in range(len(rows)):
        if not seen[start]:
            seen[start] = True
            front = [start]
            while front:
                i = front.pop()
                for j in np.flatnonzero(linked[i] & ~seen).tolist():
                    seen[j] = True
                    links.append((i, j))
                    front.append(j)
    return counts, links


def near_duplicate_vectors(df: DataFrame, id_col: str, vector_col: str, label_col: str, cosine: float = 0.93,
                           miss: float = 0.02) -> DataFrame:
    """``(id, n_links, component, kept)`` per row: vectors of one label linked by their cosine.

    ``n_links`` counts the other vectors found with at least this cosine; ``component`` is the smallest id that can be
    reached over links.  Equal vectors are linked and compared with the others once.  Null, empty, zero and
    non-finite vectors, and rows with a null label, link with nothing; vectors of different length are not compared.
    Ids are expected to be unique; rows that share an id share one component.
    """
    spark = df.sparkSession
    scratch = Scratch(spark, "vectors")
    rows = df.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    largest = rows.where("label is not null").groupBy("label").count().agg(F.max("count")).first()[0] or 0
    placed = scratch.save(_cells(rows.where("id is not null and label is not null"),
                                 *grid_size(largest, cosine, miss)))
    classes = placed.groupBy("label", "unit").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    member = scratch.save(placed.select("id", "label", "unit").join(classes, ["label", "unit"])
                          .select("id", "first", "copies"))
    single = scratch.save(placed.join(member.where("id = first").select("id", "copies").distinct(), "id")
                          .dropDuplicates(["id"]))

    cells = single.select("id", "label", F.length("unit").alias("size"), F.posexplode("cells").alias("table", "cell"))
    key = ["label", "size", "table", "cell"]
    shared = (cells.groupBy(key).agg(F.count("*").alias("n")).where("n > 1")
              .withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int")))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    meeting = (cells.join(shared, key).withColumn("own", own)
               .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .withColumn("low", F.least("own", "with")).withColumn("high", F.greatest("own", "with"))
               .drop("label", "n", "blocks", "with").join(single, "id"))
    group = ["label", "size", "table", "cell", "low", "high"]
    kind = rows.schema["id"].dataType.simpleString()

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for together in by_key(batches, group):
            counts, links = _block_links(together, cosine)
            ids = together["id"].to_numpy()
            other = ids.copy()
            for i, j in links:
                other[j] = ids[i]
            found = np.flatnonzero((counts > 0) | (other != ids))
            if len(found):
                yield pd.DataFrame({"id": ids[found], "links": counts[found], "other": other[found]})

    found = scratch.save(meeting.repartition(*group).sortWithinPartitions(*group)
                         .mapInPandas(compare, f"id {kind}, links long, other {kind}"))
    counted = found.groupBy("id").agg(F.sum("links").alias("links")).withColumnRenamed("id", "first")
    links = found.where("id != other").select(F.col("id").alias("a"), F.col("other").alias("b")).unionByName(
        member.where("id != first").select(F.col("id").alias("a"), F.col("first").alias("b")))
    components = connected_components(spark, links).withColumnRenamed("node", "id")
    per_id = (member.join(counted, "first", "left")
              .select("id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
              .groupBy("id").agg(F.max("n_links").alias("n_links")))
    return (rows.select("id").join(per_id, "id", "left").join(components, "id", "left")
            .select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "id").alias("component"))
            .withColumn("kept", F.coalesce(F.col("id") == F.col("component"), F.lit(True))))


def labelled_vector_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups the stored embeddings of each label that agree to a cosine of at least 0.93."""
    found = near_duplicate_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding", "label")
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), "kept")
