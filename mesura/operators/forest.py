"""Random forests that tell classes apart, with every tree grown inside one task.

Spark deals a sample of the training rows to each task, and a task grows a few trees from its own sample.  A tree so
needs no job per level, which is what makes deep forests slow otherwise.  ``ROWS_PER_TASK`` bounds the sample, and with it
memory, shuffle and tree size: smaller tables go to every task whole, larger ones in a different part each time.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: About how many labelled rows a task gets to grow its trees from.
ROWS_PER_TASK = 50_000
TREES_PER_TASK = 10
BINS = 32
ROWS_AT_ONCE = 1000


@dataclass(frozen=True)
class NodeTable:
    """The nodes of all trees, one after the other; a leaf is its own child."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray  # per node: share of each class, or the mean in one column

    def _step(self, rows: np.ndarray, at: np.ndarray) -> np.ndarray:
        goes_left = rows[np.arange(len(rows))[:, None], self.feature[at]] <= self.threshold[at]
        return np.where(goes_left, self.left[at], self.right[at])

    def _start(self, rows: np.ndarray) -> np.ndarray:
        return np.broadcast_to(self.roots, (len(rows), len(self.roots)))

    def predict(self, rows: np.ndarray, cuts: Sequence[tuple[int, int]]) -> np.ndarray:
        """One column per ``(trees, depth)``: the class with most votes (the first on ties), or the mean."""
        at, out = self._start(rows), np.empty((len(rows), len(cuts)))
        for depth in range(max(d for _, d in cuts) + 1):
            for k in (k for k, (_, d) in enumerate(cuts) if d == depth):
                votes = self.value[at[:, :cuts[k][0]]].sum(axis=1)
                out[:, k] = votes.argmax(axis=1) if votes.shape[1] > 1 else votes[:, 0] / cuts[k][0]
            at = self._step(rows, at)
        return out

    def shares(self, rows: np.ndarray) -> np.ndarray:
        """Per row and class the mean share in the leaves that the row falls into."""
        at = self._start(rows)
        while ((after := self._step(rows, at)) != at).any():
            at = after
        return self.value[at].mean(axis=1)


def binned(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bin of every cell, and per feature the upper edge of each bin but the last (endless where there are fewer)."""
    edges, bins = np.full((rows.shape[1], BINS), np.inf), np.empty(rows.shape, np.int64)
    for f, column in enumerate(rows.T):
        values = np.unique(column)
        if len(values) > BINS:
            values = np.unique(np.quantile(column, np.linspace(0, 1, BINS), method="nearest"))
        middles = (values[:-1] + values[1:]) / 2
        edges[f, :len(middles)] = middles
        bins[:, f] = np.searchsorted(middles, column)
    return bins, edges


def grow_tree(bins: np.ndarray, edges: np.ndarray, codes: np.ndarray, classes: int, depth: int, least: int,
              draw: np.random.Generator, every_feature: bool = False, repeats: bool = True) -> np.ndarray:
    """Nodes of a tree grown level by level, on rows drawn with ``repeats`` or on each row once.

    Every node tries the square root of the number of features, or ``every_feature``, and takes the split that lowers the
    Gini impurity most.  Without ``classes``, ``codes`` are numbers, and it is their squared error that the splits lower.
    Columns: feature, threshold, left and right child, gain, then the share of each class or the mean.
    """
    width, first, count, levels, steps = bins.shape[1], 0, 1, [], edges.shape[1]
    tries = width if every_feature else max(1, math.isqrt(width - 1) + 1)
    weight = (np.bincount(draw.integers(len(bins), size=len(bins)), minlength=len(bins)).astype(float) if repeats
              else np.ones(len(bins)))
    middle = 0.0 if classes else codes.mean()
    numbers, codes = (None, codes) if classes else (codes - middle, np.zeros(len(codes), np.int64))
    kinds = max(classes, 1)
    rows = np.flatnonzero(weight)
    at = np.zeros(len(rows), np.int64)
    for level in range(depth + 1):
        amount = weight[rows] if classes else weight[rows] * numbers[rows]
        totals = np.bincount(codes[rows] * count + at, amount, kinds * count).reshape(kinds, count)
        size = totals.sum(axis=0) if classes else np.bincount(at, weight[rows], count)
        gain, feature, cut = np.full(count, 1e-9), np.zeros(count, np.int64), np.zeros(count, np.int64)
        if classes:
            uneven = totals.max(axis=0) < size
        else:
            uneven = np.bincount(at, amount * numbers[rows], count) - totals[0] ** 2 / size > 1e-9
        mixed = np.flatnonzero(uneven & (size >= 2 * least)) if level < depth else []
        if len(mixed):
            number = np.full(count, -1)
            number[mixed] = each = np.arange(len(mixed))
            inner = number[at] >= 0
            rows, at = rows[inner], at[inner]
            place, heavy, all_in = number[at], weight[rows], totals[:, mixed, None]
            amount, cells = amount[inner], len(mixed) * steps
            before = (all_in ** 2).sum(axis=0) / size[mixed, None]
            candidates = (np.broadcast_to(np.arange(width)[:, None], (width, len(mixed))) if every_feature
                          else draw.random((len(mixed), width)).argsort(axis=1)[:, :tries].T)
            for candidate in candidates:
                cell = (codes[rows] * len(mixed) + place) * steps + bins[rows, candidate[place]]
                left = np.bincount(cell, amount, kinds * cells).reshape(kinds, -1, steps).cumsum(axis=2)
                n_left = left.sum(axis=0) if classes else np.bincount(cell, heavy, cells).reshape(-1, steps).cumsum(axis=1)
                right = all_in - left
                n_right = size[mixed, None] - n_left
                pure = (left ** 2).sum(axis=0) / np.maximum(n_left, 1) + (right ** 2).sum(axis=0) / np.maximum(n_right, 1)
                gains = np.where((n_left >= least) & (n_right >= least), pure - before, 0)
                best = gains.argmax(axis=1)
                better = gains[each, best] > gain[mixed]
                some = mixed[better]
                gain[some], feature[some], cut[some] = gains[each, best][better], candidate[better], best[better]
        split, own = gain > 1e-9, first + np.arange(count)
        child = first + count + 2 * (np.cumsum(split) - 1)
        levels.append(np.column_stack((feature, np.where(split, edges[feature, cut], 0), np.where(split, child, own),
                                       np.where(split, child + 1, own), np.where(split, gain, 0),
                                       (totals / size).T + middle)))
        if not split.any():
            break
        inner = split[at]
        rows, at = rows[inner], at[inner]
        at = child[at] - first - count + (bins[rows, feature[at]] > cut[at])
        first, count = first + count, 2 * int(split.sum())
    return np.concatenate(levels)


@dataclass(frozen=True)
class Forest:
    """A fitted forest; each tree is the bytes of its nodes, as :func:`grow_tree` returns them."""

    trees: list[bytes]
    classes: int
    features: int

    def _tables(self) -> list[np.ndarray]:
        return [np.frombuffer(tree).reshape(-1, 5 + self.classes) for tree in self.trees]

    @cached_property
    def nodes(self) -> NodeTable:
        tables = self._tables()
        sizes = np.array([len(t) for t in tables])
        roots, every = np.cumsum(sizes) - sizes, np.concatenate(tables)
        offset = np.repeat(roots, sizes)
        return NodeTable(roots, every[:, 0].astype(np.int64), every[:, 1], offset + every[:, 2].astype(np.int64),
                         offset + every[:, 3].astype(np.int64), every[:, 5:])

    @property
    def importances(self) -> np.ndarray:
        """Share of each feature in the gains, averaged over the trees."""
        gains = np.array([np.bincount(t[:, 0].astype(np.int64), t[:, 4], self.features) for t in self._tables()])
        total = gains.sum(axis=1, keepdims=True)
        mean = (gains / np.where(total > 0, total, 1)).mean(axis=0)
        return mean / (mean.sum() or 1)

    def transform(self, df: DataFrame) -> DataFrame:
        """Adds ``probability`` (one share per class) and ``prediction`` (the likeliest, the first on ties) for ``v``."""
        shared = df.sparkSession.sparkContext.broadcast(self.nodes)

        @F.pandas_udf("array<double>")
        def shares(v: pd.Series) -> pd.Series:
            parts = [shared.value.shares(np.stack(v.iloc[i:i + ROWS_AT_ONCE].to_numpy()))
                     for i in range(0, len(v), ROWS_AT_ONCE)]
            return pd.Series([share for part in parts for share in part], dtype=object)

        scored = df.withColumn("probability", shares("v"))
        likeliest = F.array_position("probability", F.array_max("probability")) - 1
        return scored.withColumn("prediction", likeliest.cast("double"))

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [(i, self.classes, self.features, bytearray(tree)) for i, tree in enumerate(self.trees)]
        spark.createDataFrame(rows, "tree int, classes int, features int, nodes binary").write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Forest:
        rows = spark.read.parquet(path).orderBy("tree").collect()
        return cls([bytes(r["nodes"]) for r in rows], rows[0]["classes"], rows[0]["features"])


def fit_forest(train: DataFrame, trees: int, depth: int, least: int, classes: int, seed: int) -> Forest:
    """Grows a forest on prepared rows (``id, y, v``); the same rows and seed give the same forest."""
    tasks, count = math.ceil(trees / TREES_PER_TASK), train.count()
    if not count:
        raise ValueError("a forest needs training rows")
    dealt = train.select("id", "y", "v", F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))).alias("task"))
    if count > ROWS_PER_TASK:
        drawn = F.pmod(F.xxhash64("id", "task", F.lit(seed)), F.lit(1 << 32))
        dealt = dealt.where(drawn < int(ROWS_PER_TASK / count * (1 << 32)))

    def grow(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        bins, edges = binned(np.stack(rows["v"].to_numpy()))
        codes = rows["y"].to_numpy().astype(np.int64)
        numbers = range(int(key[0]) * TREES_PER_TASK, min((int(key[0]) + 1) * TREES_PER_TASK, trees))
        return pd.DataFrame({"tree": numbers, "features": bins.shape[1], "nodes": [
            grow_tree(bins, edges, codes, classes, depth, least, np.random.default_rng((seed, n))).tobytes() for n in numbers]})

    grown = dealt.groupBy("task").applyInPandas(grow, "tree int, features int, nodes binary").collect()
    grown.sort(key=lambda r: r["tree"])
    return Forest([bytes(r["nodes"]) for r in grown], classes, grown[0]["features"])
