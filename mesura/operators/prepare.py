"""Cleaning, imputation, encoding and scaling.

Everything learned from data follows fit / transform: a fit runs one
distributed aggregate and brings back only bounded figures (a mean per
column, a mode per column, a vocabulary), and the transform is
a single projection of column expressions that Catalyst fuses with the scan.
Fitting on training rows and transforming held-out rows therefore never lets
held-out values reach a fitted figure.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mesura.functions.columns import (
    c, is_missing, is_numeric_type, long_values, numeric_columns, string_columns, value,
)
from mesura.functions.stats import column_moments, modes

# Column names that hold person names (compared trimmed and lower-cased).
NAME_COLUMNS = ("nombre", "nombres", "name", "alumno", "estudiante")


def is_name_column(name: str) -> bool:
    return name.strip().lower() in NAME_COLUMNS


def drop_name_columns(df: DataFrame, target: str | None = None) -> DataFrame:
    """Drops person-name columns, never the target."""
    drop = [n for n in df.columns if is_name_column(n) and n != target]
    return df.select(*[c(n) for n in df.columns if n not in drop])


@dataclass
class CleanTarget:
    table: DataFrame
    dropped: int
    cast_to_integer: bool


def clean_target(df: DataFrame, target: str) -> CleanTarget:
    """Drops rows whose target is missing (NaN too); an all-whole numeric target
    becomes bigint.  ``dropped`` counts the removed rows."""
    dtype = df.schema[target].dataType
    miss = is_missing(df, target)
    figures = df.agg(F.count_if(miss).alias("dropped"),
                     (F.bool_and(F.when(~miss, value(df, target) % 1 == 0))
                      if is_numeric_type(dtype) else F.lit(False)).alias("whole")).first()
    kept = df.where(~miss)
    whole = bool(figures["whole"]) and is_numeric_type(dtype)
    if whole:
        kept = kept.withColumn(target, c(target).cast("bigint"))
    return CleanTarget(kept, int(figures["dropped"]), whole)


def deduplicate(df: DataFrame, key: str) -> DataFrame:
    """Keeps the row with the smallest key among rows equal in every other column.

    NULL matches NULL and NaN matches NaN (grouping semantics).  The grouping
    is combined map-side, so a hot group of copies never moves whole.
    """
    others = [n for n in df.columns if n != key]
    kept = df.groupBy(*[c(n) for n in others]).agg(F.min(c(key)).alias(key))
    return kept.select(*[c(n) for n in df.columns])


# ---------------------------------------------------------------- fitted figures

def fit_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    m = column_moments(df, columns, measures=("media",)).collect()
    return {r["columna"]: r["media"] for r in m}


def fit_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str | None]:
    if not columns:
        return {}
    rows = modes(long_values(df, columns, as_double=False)).collect()
    found = {r["columna"]: r["moda"] for r in rows}
    return {n: found.get(n) for n in columns}


def fit_vocabularies(df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Distinct non-null values of each column in binary text order.

    Values are made distinct by all tasks together; only the vocabularies, which become columns or classes of the result,
    reach the driver.  ``spark.driver.maxResultSize`` ends the job if a column with endless values was given.
    """
    vocab: dict[str, list[str]] = {n: [] for n in columns}
    if columns:
        for r in long_values(df, columns, as_double=False).distinct().collect():
            vocab[r["columna"]].append(r["valor"])
    return {n: sorted(values, key=lambda v: v.encode("utf-8")) for n, values in vocab.items()}


def fit_scaling(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float | None, float]]:
    """Mean and population std (1 when 0 or undefined) of each column."""
    if not columns:
        return {}
    m = column_moments(df, columns, measures=("media", "var_pop")).collect()
    out = {}
    for r in m:
        sd = r["desv"]
        out[r["columna"]] = (r["media"], sd if sd not in (None, 0.0) else 1.0)
    return out


# ---------------------------------------------------------------- transforms

def impute_mean(df: DataFrame, columns: Sequence[str], means: dict[str, float | None] | None = None) -> DataFrame:
    """Missing values (NULL or NaN) of numeric columns become the column mean, as double."""
    means = means if means is not None else fit_means(df, columns)
    sel = set(columns)
    return df.select(*[F.coalesce(value(df, n, True), F.lit(means.get(n)).cast("double")).alias(n)
                       if n in sel else c(n) for n in df.columns])


def impute_mode(df: DataFrame, columns: Sequence[str], fills: dict[str, str | None] | None = None) -> DataFrame:
    """NULLs of text columns become the most frequent value (smallest on ties)."""
    fills = fills if fills is not None else fit_modes(df, columns)
    sel = set(columns)
    return df.select(*[F.coalesce(c(n), F.lit(fills.get(n)).cast(df.schema[n].dataType)).alias(n)
                       if n in sel else c(n) for n in df.columns])


def _code(col, vocab):
    expr = None
    for i, v in enumerate(vocab):
        expr = F.when(col == v, F.lit(i)) if expr is None else expr.when(col == v, F.lit(i))
    return expr


def encode_binary(df: DataFrame, columns: Sequence[str],
                  vocab: dict[str, list[str]] | None = None) -> DataFrame:
    """Text columns with at most two distinct values become 0/1 (sorted), in place."""
    vocab = vocab if vocab is not None else _small_vocabularies(df, columns, 2)
    binary = {n for n in columns if vocab.get(n) is not None and len(vocab[n]) <= 2}
    return df.select(*[_code(c(n), vocab[n]).cast("int").alias(n) if n in binary and vocab[n]
                       else c(n) for n in df.columns])


def _small_vocabularies(df: DataFrame, columns: Sequence[str], limit: int) -> dict[str, list[str] | None]:
    """Vocabularies of columns that have at most ``limit`` values; None for the others."""
    if not columns:
        return {}
    pairs = long_values(df, columns, as_double=False).distinct()
    w = Window.partitionBy("columna").orderBy("valor")
    rows = pairs.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= limit + 1).collect()
    found: dict[str, list[str]] = {n: [] for n in columns}
    for r in rows:
        found[r["columna"]].append(r["valor"])
    return {n: (sorted(v, key=lambda s: s.encode("utf-8")) if len(v) <= limit else None)
            for n, v in found.items()}


def one_hot_name(column: str, category: str) -> str:
    return f"{column}_{category}"


def ensure_case_sensitive(df: DataFrame, names: Sequence[str]) -> None:
    """Indicator names come from data values, and values such as 'vivienda' and
    'Vivienda' must stay separate columns; that needs case-sensitive analysis."""
    lowered = [n.lower() for n in list(df.columns) + list(names)]
    if len(set(lowered)) != len(lowered):
        df.sparkSession.conf.set("spark.sql.caseSensitive", "true")


def encode_one_hot(df: DataFrame, columns: Sequence[str],
                   vocab: dict[str, list[str]] | None = None, keep_original: bool = False) -> DataFrame:
    """Each listed column becomes one int column per category, appended last, none dropped."""
    vocab = vocab if vocab is not None else fit_vocabularies(df, columns)
    sel = set(columns)
    ensure_case_sensitive(df, [one_hot_name(n, v) for n in columns for v in vocab[n]])
    base = [c(n) for n in df.columns if keep_original or n not in sel]
    extra = [F.when(c(n).isNull(), F.lit(None)).otherwise((c(n) == v).cast("int")).alias(one_hot_name(n, v))
             for n in columns for v in vocab[n]]
    return df.select(*base, *extra)


@dataclass
class TargetCodes:
    table: DataFrame
    labels: list[str]

    def label_map(self, spark) -> DataFrame:
        return spark.createDataFrame(list(enumerate(self.labels)), "codigo int, clase string")


def encode_target(df: DataFrame, target: str, out: str = "codigo",
                  labels: Sequence[str] | None = None) -> TargetCodes:
    """Codes 0..k-1 in binary text order of the distinct non-null targets."""
    kept = df.where(~is_missing(df, target))
    labels = list(labels) if labels is not None else fit_vocabularies(kept, [target])[target]
    code = F.array_position(F.lit(labels), c(target).cast("string")) - 1 if labels else F.lit(None)
    return TargetCodes(kept.withColumn(out, F.when(code >= 0, code).cast("int")), labels)


def standardize(df: DataFrame, columns: Sequence[str],
                scaling: dict[str, tuple[float | None, float]] | None = None) -> DataFrame:
    """(v - mean) / population std per column (divisor 1 when the std is 0)."""
    scaling = scaling if scaling is not None else fit_scaling(df, columns)
    sel = set(columns)

    def z(n):
        mean, sd = scaling.get(n, (None, 1.0))
        return ((value(df, n, True) - F.lit(mean)) / F.lit(sd)).alias(n)

    return df.select(*[z(n) if n in sel else c(n) for n in df.columns])


# ---------------------------------------------------------------- feature preparation

@dataclass
class FittedPreparation:
    """Figures learned from training rows: numeric means and scale, categorical
    modes and vocabularies, and the scale of each indicator column."""

    numeric: list[str]
    categorical: list[str]
    means: dict[str, float | None]
    numeric_scale: dict[str, tuple[float, float]]
    fills: dict[str, str | None]
    vocab: dict[str, list[str]]
    indicator_scale: dict[str, tuple[float, float]] = field(default_factory=dict)

    def indicator_columns(self, column: str) -> list[tuple[str, str]]:
        vals = self.vocab[column]
        if len(vals) == 2:
            return [(one_hot_name(column, vals[1]), vals[1])]
        return [(one_hot_name(column, v), v) for v in vals]

    @property
    def output_names(self) -> list[str]:
        names = list(self.numeric)
        for col in self.categorical:
            names += [n for n, _ in self.indicator_columns(col)]
        return names

    def expressions(self, df: DataFrame) -> list:
        out = []
        for n in self.numeric:
            mean, sd = self.numeric_scale[n]
            filled = F.coalesce(value(df, n, True), F.lit(self.means[n]).cast("double"))
            out.append(((filled - F.lit(mean)) / F.lit(sd)).alias(n))
        for col in self.categorical:
            filled = F.coalesce(c(col).cast("string"), F.lit(self.fills.get(col)))
            for name, v in self.indicator_columns(col):
                mean, sd = self.indicator_scale[name]
                ind = (filled == v).cast("double")
                out.append(F.coalesce((ind - F.lit(mean)) / F.lit(sd),
                                      F.lit(-mean / sd)).alias(name))
        return out

    def transform(self, df: DataFrame, keep: Sequence[str] = (), vector: str | None = None) -> DataFrame:
        """Prepared double columns (named as ``output_names``) after ``keep``."""
        out = df.select(*[c(k) for k in keep], *self.expressions(df))
        if vector:
            assembler = VectorAssembler(inputCols=self.output_names, outputCol=vector)
            out = assembler.transform(out)
        return out

    def to_dict(self) -> dict:
        return {"numeric": self.numeric, "categorical": self.categorical, "means": self.means,
                "numeric_scale": {k: list(v) for k, v in self.numeric_scale.items()},
                "fills": self.fills, "vocab": self.vocab,
                "indicator_scale": {k: list(v) for k, v in self.indicator_scale.items()}}

    @classmethod
    def from_dict(cls, d: dict) -> "FittedPreparation":
        return cls(d["numeric"], d["categorical"], d["means"],
                   {k: tuple(v) for k, v in d["numeric_scale"].items()}, d["fills"], d["vocab"],
                   {k: tuple(v) for k, v in d["indicator_scale"].items()})


def category_counts(df: DataFrame, columns: Sequence[str]) -> dict:
    """Per column: {value: count} of non-null values and the NULL count, from one value-count query."""
    pairs = long_values(df, columns, as_double=False, keep_nulls=True)
    out = {n: {"values": {}, "nulls": 0} for n in columns}
    for r in pairs.groupBy("columna", "valor").agg(F.count(F.lit(1)).alias("cnt")).collect():
        if r["valor"] is None:
            out[r["columna"]]["nulls"] = int(r["cnt"])
        else:
            out[r["columna"]]["values"][r["valor"]] = int(r["cnt"])
    return out


def fit_preparation(df: DataFrame, features: Sequence[str]) -> FittedPreparation:
    """Learns the preparation from ``df`` (training rows only).

    Numeric features: mean fill, then scaling by the mean and population std of
    the filled column.  Categorical features: mode fill, one indicator per known
    value (one column when there are two; unseen values give all zeros), each
    indicator scaled by its own mean and std.  One aggregate for the numeric
    features and one value-count query for the categorical ones; everything
    returned is bounded by the number of features and known values.
    """
    present = [f for f in features if f in df.columns]
    numeric = [f for f in present if is_numeric_type(df.schema[f].dataType)]
    categorical = [f for f in present if f not in numeric]
    numeric_scale: dict[str, tuple[float, float]] = {}
    means: dict[str, float | None] = {}
    aggs = [F.count(F.lit(1)).alias("filas")]
    for i, n in enumerate(numeric):
        v = value(df, n, True)
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"m{i}"), F.var_pop(v).alias(f"v{i}")]
    row = df.agg(*aggs).first()
    total = row["filas"]
    for i, n in enumerate(numeric):
        mean, var, cnt = row[f"m{i}"], row[f"v{i}"], row[f"n{i}"]
        means[n] = mean if mean is not None else 0.0
        # Filling with the mean keeps the mean and scales the variance by n_present / n.
        var_filled = (var * cnt / total) if var is not None and total else None
        sd = var_filled ** 0.5 if var_filled else 0.0
        numeric_scale[n] = (mean if mean is not None else 0.0, sd if sd > 0 else 1.0)
    fills: dict[str, str | None] = {}
    vocab: dict[str, list[str]] = {}
    indicator_scale: dict[str, tuple[float, float]] = {}
    if categorical:
        counts = category_counts(df, categorical)
        for col in categorical:
            vals = counts[col]["values"]
            mode = min(vals, key=lambda v: (-vals[v], v.encode("utf-8"))) if vals else None
            fills[col] = mode
            vocab[col] = sorted(vals, key=lambda v: v.encode("utf-8"))
            filled = dict(vals)
            if mode is not None:
                filled[mode] += counts[col]["nulls"]
            for v in vocab[col]:
                p = filled[v] / total if total else 0.0
                sd = (p * (1 - p)) ** 0.5
                indicator_scale[one_hot_name(col, v)] = (p, sd if sd > 0 else 1.0)
    prep = FittedPreparation(numeric, categorical, means, numeric_scale, fills, vocab)
    prep.indicator_scale = {name: indicator_scale[name] for col in categorical
                            for name, _ in prep.indicator_columns(col)}
    ensure_case_sensitive(df, prep.output_names)
    return prep


def text_features(df: DataFrame, features: Sequence[str]) -> list[str]:
    return [f for f in string_columns(df) if f in set(features)]


def numeric_features(df: DataFrame, features: Sequence[str]) -> list[str]:
    return [f for f in numeric_columns(df) if f in set(features)]
