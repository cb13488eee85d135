"""Whole-table preprocessing for display, with an audit and an action log.

This path fits every figure on the whole table, so its output has seen every
row: it is for inspection and export, never for training a model (training
uses :func:`prepare_for_model` and fits the preparation inside each fold).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mesura.functions.columns import c, is_missing, is_numeric_type, value
from mesura.operators import prepare
from mesura.operators.profile import table_overview

LOG_SCHEMA = "paso string, columna string, afectadas bigint, valor string"


@dataclass
class Preprocessed:
    table: DataFrame
    log: DataFrame
    audit: DataFrame
    target_labels: list[str] | None


def prepare_duplicates(df: DataFrame, key: str) -> int:
    """Rows that repeat an earlier row in every column but the key."""
    from mesura.operators.profile import duplicate_count

    return int(duplicate_count(df, [key]).first()["duplicados"])


def preprocess(df: DataFrame, key: str, target: str, features: Sequence[str]) -> Preprocessed:
    """Drop null targets, fill numeric means and text modes, drop repeats, encode
    binary and multi-valued text, encode a text target, then z-score every
    feature column (encoded ones included) over the kept rows."""
    spark = df.sparkSession
    present = [f for f in features if f in df.columns and f not in (key, target)]
    present = [f for f in present if not prepare.is_name_column(f)]
    restricted = df.select(c(key), *[c(f) for f in present], c(target))
    log: list[tuple] = []

    cleaned = prepare.clean_target(restricted, target)
    log.append(("objetivo_nulo", target, cleaned.dropped, None))
    table = cleaned.table.cache()

    numeric = [f for f in present if is_numeric_type(table.schema[f].dataType)]
    text = [f for f in present if f not in numeric]
    # One aggregate for the numeric features (missing cells and means) ...
    aggs = [F.count(F.lit(1)).alias("filas")]
    for i, n in enumerate(numeric):
        aggs += [F.count_if(is_missing(table, n)).alias(f"z{i}"), F.avg(value(table, n, True)).alias(f"m{i}")]
    row = table.agg(*aggs).first()
    missing = {n: int(row[f"z{i}"]) for i, n in enumerate(numeric)}
    means = {n: row[f"m{i}"] for i, n in enumerate(numeric)}
    # ... and one value-count query for the text ones (missing cells, modes, vocabularies).
    counts = prepare.category_counts(table, text) if text else {}
    fills, vocab = {}, {}
    for n in text:
        vals = counts[n]["values"]
        missing[n] = counts[n]["nulls"]
        fills[n] = min(vals, key=lambda v: (-vals[v], v.encode("utf-8"))) if vals else None
        vocab[n] = sorted(vals, key=lambda v: v.encode("utf-8"))
    table = prepare.impute_mean(table, numeric, means)
    log += [("imputar_media", n, missing[n], None if means[n] is None else repr(means[n])) for n in numeric]
    table = prepare.impute_mode(table, text, fills)
    log += [("imputar_moda", n, missing[n], fills[n]) for n in text]

    removed = prepare_duplicates(table, key)
    table = prepare.deduplicate(table, key).cache()
    log.append(("duplicados", None, removed, None))

    binary = [n for n in text if len(vocab[n]) <= 2]
    multi = [n for n in text if len(vocab[n]) > 2]
    table = prepare.encode_binary(table, binary, {n: vocab[n] for n in binary})
    log += [("binaria", n, len(vocab[n]), ",".join(vocab[n])) for n in binary]
    table = prepare.encode_one_hot(table, multi, {n: vocab[n] for n in multi})
    log += [("one_hot", n, len(vocab[n]), ",".join(vocab[n])) for n in multi]

    labels = None
    if not is_numeric_type(table.schema[target].dataType):
        codes = prepare.encode_target(table, target, out="__codigo")
        labels = codes.labels
        table = codes.table.drop(target).withColumnRenamed("__codigo", target)
        log.append(("codificar_objetivo", target, len(labels), ",".join(labels)))

    encoded = [prepare.one_hot_name(n, v) for n in multi for v in vocab[n]]
    kept_features = [f for f in present if f not in multi]
    scale_cols = kept_features + encoded
    scaling = prepare.fit_scaling(table, scale_cols)
    table = prepare.standardize(table, scale_cols, scaling)
    log += [("estandarizar", n, None, f"{scaling[n][0]!r},{scaling[n][1]!r}") for n in scale_cols]
    table = table.select(c(key), *[c(f) for f in kept_features], *[c(e) for e in encoded], c(target))

    audit = (table_overview(restricted, ignore=[key]).select(F.lit("antes").alias("momento"), "*")
             .unionByName(table_overview(table, ignore=[key]).select(F.lit("despues").alias("momento"), "*")))
    return Preprocessed(table, spark.createDataFrame(log, LOG_SCHEMA), audit, labels)


def prepare_for_model(df: DataFrame, key: str, target: str) -> DataFrame:
    """Training input: drop name columns and null targets, drop repeats; nulls stay
    so that each fold fills them from its own training rows."""
    table = prepare.drop_name_columns(df, target)
    table = prepare.clean_target(table, target).table
    return prepare.deduplicate(table, key)
