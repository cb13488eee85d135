"""Validating and scoring new cases against a trained feature contract.

New cases arrive with every feature as text.  Validation is a projection of
column expressions (numbers with a decimal point or comma, missing markers,
known categories), so bad rows are flagged without leaving Spark and the
first failure per row is reported in registry feature order.  Valid rows are
converted, prepared with the training-time figures and scored by the
requested family, or by the winner.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mesura.functions.columns import c
from mesura.operators.models import FittedModel
from mesura.operators.prepare import FittedPreparation
from mesura.sources.writers import written_table

NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def numeric_text(col: F.Column) -> F.Column:
    """The text with a decimal comma turned into a point, trimmed."""
    return F.trim(F.regexp_replace(col, ",", "."))


def feature_errors(df: DataFrame, numeric: Sequence[str], categorical: dict[str, Sequence[str]],
                   order: Sequence[str]) -> F.Column:
    """The first failure of each row in ``order``: 'falta:<c>', 'no_numerico:<c>' or 'categoria:<c>'."""
    checks = []
    for name in order:
        if name in numeric:
            raw = c(name).cast("string")
            missing = raw.isNull() | (F.trim(raw) == "") | (F.lower(F.trim(raw)) == "nan")
            endless = F.abs(numeric_text(raw).try_cast("double")) == float("inf")  # as 1e999
            bad = ~numeric_text(raw).rlike(NUMBER_PATTERN) | endless
            checks.append(F.when(missing, F.lit(f"falta:{name}")).when(bad, F.lit(f"no_numerico:{name}")))
        elif name in categorical:
            known = F.array(*[F.lit(v) for v in categorical[name]])
            ok = c(name).isNotNull() & F.array_contains(known, c(name))
            checks.append(F.when(~ok, F.lit(f"categoria:{name}")))
    return F.coalesce(*checks) if checks else F.lit(None).cast("string")


def validate_cases(df: DataFrame, numeric: Sequence[str], categorical: dict[str, Sequence[str]],
                   order: Sequence[str], id_col: str = "caso_id") -> DataFrame:
    err = feature_errors(df, numeric, categorical, order)
    return df.select(c(id_col), err.alias("error")).withColumn("valido", F.col("error").isNull())


def typed_cases(df: DataFrame, numeric: Sequence[str]) -> DataFrame:
    """Numeric text features converted to double (decimal comma accepted)."""
    return df.select(*[numeric_text(c(n).cast("string")).try_cast("double").alias(n) if n in numeric else c(n)
                       for n in df.columns])


def score_cases(df: DataFrame, prep: FittedPreparation, fitted: dict[str, FittedModel], winner: str,
                order: Sequence[str], id_col: str = "caso_id", model_col: str = "modelo",
                keep: Sequence[str] = ("lote_id",)) -> DataFrame:
    """``(caso_id, keep..., modelo_usado, error, prediccion)`` plus ``prob`` per scored row.

    The model is the requested one when it exists, else the winner; an unknown
    request on an otherwise valid row is an error ('modelo:<name>').
    """
    categorical = {n: prep.vocab[n] for n in prep.categorical}
    err = feature_errors(df, prep.numeric, categorical, order)
    names = F.array(*[F.lit(n) for n in fitted])
    requested = c(model_col)
    known = requested.isNotNull() & F.array_contains(names, requested)
    used = F.when(known, requested).otherwise(F.lit(winner))
    err = F.coalesce(err, F.when(requested.isNotNull() & ~known, F.concat(F.lit("modelo:"), requested)))
    base = df.select(c(id_col).alias("__id"), *[c(k) for k in keep], *[c(n) for n in order],
                     used.alias("modelo_usado"), err.alias("error"))
    valid = typed_cases(base.where(F.col("error").isNull()), prep.numeric)
    prepared = prep.transform(valid, keep=["__id", "modelo_usado"], vector="features")
    from pyspark.ml.functions import vector_to_array

    # Models know rows by a number, which stays the same once the rows are written.
    prepared = written_table(prepared.withColumn("v", vector_to_array("features"))
                             .withColumn("id", F.monotonically_increasing_id()), "prepared-cases")
    scored = []
    for family, model in fitted.items():
        part = prepared.where(F.col("modelo_usado") == family)
        scored.append(model.predict(part, keep=["__id"]).select("__id", model.decode("pred").alias("prediccion"), "prob"))
    preds = scored[0]
    for s in scored[1:]:
        preds = preds.unionByName(s)
    return (base.join(preds, "__id", "left")
            .select(F.col("__id").alias(id_col), *[c(k) for k in keep], "modelo_usado", "error",
                    F.when(F.col("error").isNull(), F.col("prediccion")).alias("prediccion"), "prob"))


def class_probabilities(scored: DataFrame, labels: Sequence[str], id_col: str = "caso_id") -> DataFrame:
    """``(caso_id, clase, probabilidad, rango)`` for every valid scored case and class;
    rango 1 is the most likely class, the smaller label on ties."""
    ok = scored.where(F.col("error").isNull() & F.col("prob").isNotNull())
    pairs = ok.select(c(id_col), F.posexplode("prob").alias("i", "probabilidad"))
    lab = F.array(*[F.lit(x) for x in labels])
    pairs = pairs.select(c(id_col), lab[F.col("i")].alias("clase"), "probabilidad")
    from pyspark.sql import Window

    w = Window.partitionBy(c(id_col)).orderBy(F.desc("probabilidad"), F.asc("clase"))
    return pairs.withColumn("rango", F.row_number().over(w).cast("int"))
