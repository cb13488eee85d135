"""Exact nearest neighbours for training sets of any size.

Space is cut into boxes that hold about equally many training rows.  A query row is first compared with the boxes next to it.
The distance of the k-th row found there is a limit: a box that lies further away can hold no nearer row, so only boxes within
the limit are searched after that.  Inside a box the same is done once more, with small boxes and query rows that lie together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mesura.sources.writers import written_table

NEIGHBOUR_SCHEMA = "qid long, rango int, nid long, dist double"
GROUP_ROWS = 10_000  # training rows of a group, unless that makes too few or too many groups
FEW_GROUPS, MOST_GROUPS = 64, 1024
PICKED_ROWS = 32  # training rows of each group that the cuts are chosen from
BLOCK_ROWS = 200_000  # training rows that a task holds at a time
TURN_ROWS = 50_000  # query rows that a task compares with a block
LEAF_ROWS = 256
TOGETHER = 64  # query rows that are compared at once
CELLS = 500_000  # distances worked out at a time
ROUNDING = 1e-9  # part of a distance that is allowed for rounding, so that no row right at the limit is ruled out

ASKED = "id long, v array<double>, grupo int, limite double"


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())


def _cut(rows: np.ndarray, most: int) -> tuple[list[np.ndarray], list[list]]:
    """Halves the rows at medians until a part has at most ``most`` rows or only equal ones.

    Returns the row numbers of each part, and the cuts: feature, highest value below, and where to go on below and above.
    That is the number of another cut, or part ``-n - 1`` for a negative number n.
    """
    parts, cuts = [], []

    def halve(part: np.ndarray) -> int:
        feature, spread = 0, 0.0
        if len(part) > most:
            spreads = rows[part].std(axis=0)
            feature = int(spreads.argmax())
            values = rows[part, feature]
            spread = values.max() - values.min()
        if not spread > 0:
            parts.append(part)
            return -len(parts)
        value = np.partition(values, len(part) // 2)[len(part) // 2]
        if value == values.max():
            value = values[values < value].max()
        cuts.append(here := [feature, value, 0, 0])
        number, below = len(cuts) - 1, values <= value
        here[2:] = halve(part[below]), halve(part[~below])
        return number

    halve(np.arange(len(rows)))
    return parts, cuts


def _box_gaps(low: np.ndarray, high: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
    """Distances between boxes; a point is a box with equal corners."""
    apart = np.maximum(np.maximum(lows - high, low - highs), 0)
    return np.sqrt((apart ** 2).sum(axis=-1))


class _Block:
    """Training rows in small boxes."""

    def __init__(self, rows: np.ndarray, ids: np.ndarray):
        parts, _ = _cut(rows, LEAF_ROWS)
        order = np.concatenate(parts)
        self.rows, self.ids, self.sizes = rows[order], ids[order], np.array([len(p) for p in parts])
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.low, self.high = np.minimum.reduceat(self.rows, self.begins), np.maximum.reduceat(self.rows, self.begins)

    def nearest(self, query: np.ndarray, limits: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query row numbers with ids and distances of their k nearest rows, as far as these lie within the limits."""
        found = []
        for part in _cut(query, TOGETHER)[0]:
            for begin in range(0, len(part), TOGETHER):
                some = part[begin:begin + TOGETHER]
                who, ids, far = self._nearest(query[some], limits[some], k)
                found.append((some[who], ids, far))
        return tuple(np.concatenate(column) for column in zip(*found))

    def _nearest(self, query: np.ndarray, limits: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        middle, limits = query.mean(axis=0), limits * (1 + ROUNDING)
        gaps = _box_gaps(query.min(axis=0), query.max(axis=0), self.low, self.high) * (1 - ROUNDING)
        order = np.lexsort((_box_gaps(middle, middle, self.low, self.high), gaps))
        gaps, until = gaps[order], self.sizes[order].cumsum()
        moved = query - middle
        lengths = np.einsum("ij,ij->i", moved, moved)
        asked = np.column_stack((-2 * moved, np.ones(len(moved)))).astype(np.float32)
        who, ids, far = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        done, wanted = 0, k + 2 * LEAF_ROWS
        while done < len(order) and gaps[done] <= limits.max():
            before = until[done - 1] if done else 0
            end = min(np.searchsorted(gaps, limits.max(), "right"), np.searchsorted(until, before + wanted) + 1)
            boxes, count = order[done:end], self.sizes[order[done:end]]
            at = np.arange(count.sum()) + np.repeat(self.begins[boxes] - (count.cumsum() - count), count)
            others = self.rows[at] - middle
            sizes = np.einsum("ij,ij->i", others, others)
            squares = asked @ np.column_stack((others, sizes)).astype(np.float32).T  # without the query rows' own squares
            slack = 1e-6 * (8 + others.shape[1]) * (lengths + sizes.max())  # more than rounding can make of a square
            reach = limits ** 2 - lengths
            if not done and len(at) >= k:
                reach = np.minimum(reach, np.partition(squares, k - 1, axis=1)[:, k - 1] + slack)
            row, other = np.divmod(np.flatnonzero(squares <= (reach + slack).astype(np.float32)[:, None]), len(at))
            apart = self.rows[at[other]] - query[row]
            exact = np.sqrt(np.einsum("ij,ij->i", apart, apart))
            near = exact <= limits[row]
            who, ids, far = (np.concatenate(pair) for pair in (
                (who, row[near]), (ids, self.ids[at[other[near]]]), (far, exact[near])))
            sort = np.lexsort((ids, far, who))
            counts = np.bincount(who, minlength=len(query))
            first = counts.cumsum() - counts
            sort = sort[np.arange(len(sort)) - np.repeat(first, counts) < k]
            who, ids, far = who[sort], ids[sort], far[sort]
            counts = np.minimum(counts, k)
            full = np.flatnonzero(counts == k)
            limits[full] = np.minimum(limits[full], far[counts.cumsum()[full] - 1] * (1 + ROUNDING))
            done, wanted = end, min(4 * wanted, max(1, CELLS // len(query)))
        return who, ids, far


class _Index:
    """The training rows in groups, with the size and the corners of each group's box."""

    def __init__(self, train: DataFrame, n: int, k: int, boxes: int):
        wanted = min(MOST_GROUPS, max(min(FEW_GROUPS, math.ceil(math.sqrt(n))), math.ceil(n / GROUP_ROWS)))
        share = F.pmod(F.xxhash64("id"), F.lit(1 << 32)) < int(min(1, PICKED_ROWS * wanted / n) * (1 << 32))
        picked = np.array(train.where(share).select("v").toPandas()["v"].tolist(), np.float64)
        parts, cuts = _cut(picked, math.ceil(len(picked) / wanted)) if len(picked) else ([], [])
        feature, value, below, above = (np.array(column) for column in zip(*cuts)) if cuts else [None] * 4

        def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at = np.full(len(batch), 0 if cuts else -1)
                rows = _matrix(batch["v"]) if len(batch) else None
                while len(inner := np.flatnonzero(at >= 0)):
                    cut = at[inner]
                    at[inner] = np.where(rows[inner, feature[cut]] <= value[cut], below[cut], above[cut])
                yield pa.RecordBatch.from_arrays([batch["id"], batch["v"], pa.array((-at - 1).astype(np.int32))], ["id", "v", "grupo"])

        self.rows = written_table(train.mapInArrow(group, "id long, v array<double>, grupo int"), "knn-groups")
        width = len(self.rows.select("v").first()["v"])
        corners = [F.array(*[side(F.col("v")[i]) for i in range(width)]).alias(name)
                   for side, name in ((F.min, "low"), (F.max, "high"))]
        groups = self.rows.groupBy("grupo").agg(F.count("*").alias("n"), *corners).toPandas()
        self.sizes = np.zeros(max(1, len(parts)), np.int64)
        self.low, self.high = np.full((len(self.sizes), width), np.inf), np.full((len(self.sizes), width), np.inf)
        self.sizes[groups["grupo"]] = groups["n"]
        self.low[groups["grupo"]], self.high[groups["grupo"]] = groups["low"].tolist(), groups["high"].tolist()
        self.k, self.boxes = k, boxes
        # Few bytes can mean much comparing, so the number of tasks is not left to the size of the rows.
        self.tasks = int(train.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def ask(self, query: DataFrame) -> DataFrame:
        """Each query row with every group it must be compared with: the nearest ones, or with a ``limite`` all others in reach."""
        low, high, sizes, k, boxes = self.low, self.high, self.sizes, self.k, self.boxes

        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                step = max(1, 8 * CELLS // low.size)
                for part in (batch.slice(begin, step) for begin in range(0, len(batch), step)):
                    rows, limit = _matrix(part["v"]), part["limite"].to_numpy()[:, None]
                    gaps = _box_gaps(rows[:, None], rows[:, None], low, high)
                    order = np.argsort(gaps, axis=1, kind="stable")
                    before = np.cumsum(sizes[order], axis=1) - sizes[order]
                    first = np.empty(gaps.shape, bool)
                    np.put_along_axis(first, order, (before < k) | (np.arange(len(sizes)) < boxes), axis=1)
                    wanted = np.where(np.isinf(limit), first, ~first & (gaps * (1 - ROUNDING) <= limit * (1 + ROUNDING))) & (sizes > 0)
                    row, group = np.nonzero(wanted)
                    yield pa.RecordBatch.from_arrays([part["id"].take(pa.array(row)), _lists(rows[row]), pa.array(group.astype(np.int32)),
                                                      pa.array(limit[row, 0])], ["id", "v", "grupo", "limite"])

        return written_table(query.repartition(self.tasks, "id").mapInArrow(choose, ASKED), "knn-asked")

    def compare(self, asked: DataFrame) -> DataFrame:
        """``(qid, nid, dist)``: the k nearest rows of each block that a query row was sent to."""
        k = self.k
        blocks = F.ceil(F.col("n") / BLOCK_ROWS)
        plan = (self.rows.groupBy("grupo").agg(F.count("*").alias("n")).select("grupo", blocks.alias("bloques"))
                .join(asked.groupBy("grupo").agg(F.ceil(F.count("*") / TURN_ROWS).alias("turnos")), "grupo"))
        plan = F.broadcast(plan)  # at most one row for each group
        own = F.pmod(F.xxhash64("id"), F.col("bloques"))
        train = self.rows.join(plan, "grupo").select(
            "grupo", own.alias("bloque"), F.explode(F.sequence(F.lit(0), F.col("turnos") - 1)).alias("turno"), F.lit(0).alias("lado"),
            "id", "v", F.lit(0.0).alias("limite"))
        query = asked.join(plan, "grupo").select(
            "grupo", F.explode(F.sequence(F.lit(0), F.col("bloques") - 1)).alias("bloque"),
            F.pmod(F.xxhash64("id"), F.col("turnos")).alias("turno"), F.lit(1).alias("lado"), "id", "v", "limite")
        keys = ["grupo", "bloque", "turno"]

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            key, held, block = None, [], None
            for batch in batches:
                marks = np.column_stack([batch[name].to_numpy() for name in (*keys, "lado")])
                changes = np.flatnonzero((marks[1:] != marks[:-1]).any(axis=1)) + 1
                for begin, end in zip([0, *changes], [*changes, len(batch)]) if len(batch) else ():
                    part, here = batch.slice(begin, end - begin), tuple(marks[begin])
                    rows, ids = _matrix(part["v"]), part["id"].to_numpy()
                    if here[:3] != key:
                        key, held, block = here[:3], [], None
                    if here[3] == 0:
                        held.append((rows, ids))
                        continue
                    if held:  # all training rows of the block came first
                        block, held = _Block(*(np.concatenate(column) for column in zip(*held))), []
                    if block is None:  # the ids left this block without a row
                        continue
                    who, near, far = block.nearest(rows, part["limite"].to_numpy(), k)
                    yield pa.RecordBatch.from_arrays([pa.array(ids[who]), pa.array(near), pa.array(far)], ["qid", "nid", "dist"])

        both = train.unionByName(query).repartition(self.tasks, *keys).sortWithinPartitions(*keys, "lado")
        return both.mapInArrow(search, "qid long, nid long, dist double")


def _first(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("qid").orderBy("dist", "nid")).cast("int")
    return found.withColumn("rango", rank).where(F.col("rango") <= k).select("qid", "rango", "nid", "dist")


def neighbours(train: DataFrame, query: DataFrame, k: int, id_col: str = "id", features: str = "v",
               boxes: int | None = None) -> DataFrame:
    """``(qid, rango, nid, dist)``: the k nearest training rows of every query row, or all if there are fewer.

    Both tables hold a long id and an ``array<double>`` of features without nulls.  Of equal distances, the smaller id comes
    first.  Of training rows with equal features only the k smallest ids can be among the k nearest, so only they are searched.
    With ``boxes``, rows outside that many boxes next to a query row are left out, and the result is an approximation.
    """
    train = train.select(F.col(id_col).cast("long").alias("id"), F.col(features).alias("v"))
    same = Window.partitionBy("v").orderBy("id")
    train = written_table(train.withColumn("r", F.row_number().over(same)).where(F.col("r") <= k).drop("r"), "knn-rows")
    n = train.count()
    if not n or k < 1:
        return train.sparkSession.createDataFrame([], NEIGHBOUR_SCHEMA)
    index = _Index(train, n, k, boxes or 1)
    rows = query.select(F.col(id_col).cast("long").alias("id"), F.col(features).alias("v")).where("id is not null")
    near = written_table(_first(index.compare(index.ask(rows.withColumn("limite", F.lit(float("inf"))))), k), "knn-near")
    if boxes:
        return near
    limits = near.groupBy("qid").agg(F.when(F.count("*") < k, float("inf")).otherwise(F.max("dist")).alias("limite"))
    further = rows.join(limits.where("limite < double('inf')").withColumnRenamed("qid", "id"), "id")
    return _first(near.drop("rango").unionByName(index.compare(index.ask(further))), k)
