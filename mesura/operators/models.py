"""Model families, fitting and scoring on prepared features.

Features are prepared by :mod:`mesura.operators.prepare` (fitted on the
training rows only) and assembled into a vector; trees, regression forests,
logistic and linear regression are Spark MLlib estimators, forests of classes
come from :mod:`mesura.operators.forest`, and KNN is the distributed search of
:mod:`mesura.operators.knn`.  Every ``fit`` returns a small object
that can score any DataFrame with the same raw columns.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mesura.functions.columns import c
from mesura.operators import knn
from mesura.operators.forest import Forest, fit_forest
from mesura.operators.prepare import FittedPreparation, fit_preparation

# Model family names as stored with runs and predictions.
KNN_NAME = "KNN"
TREE_NAME = "Árbol de decisión"
FOREST_NAME = "Random Forest"
LOGISTIC_NAME = "Regresión logística"
LINEAR_NAME = "Regresión lineal"

# Deepest tree MLlib grows; an unlimited depth maps to it.
MAX_DEPTH = 30
MAX_BINS = 64
FOREST_BINS = 32
# Node statistics memory per tree-growing pass; deep forests need many nodes per pass.
TREE_MEMORY_MB = 1024
SEED = 42

# Hyper-parameter grids per family (values in the order they are searched).
CLASSIFICATION_GRIDS = {
    KNN_NAME: {"n_neighbors": [3, 5, 7, 9, 11], "weights": ["uniform", "distance"]},
    TREE_NAME: {"max_depth": [3, 5, 7, 9, None], "min_samples_leaf": [1, 2, 4]},
    FOREST_NAME: {"n_estimators": [100, 200], "max_depth": [None, 10, 20], "min_samples_leaf": [1, 2]},
    LOGISTIC_NAME: {"C": [0.01, 0.1, 1, 10, 100], "class_weight": [None, "balanced"]},
}
REGRESSION_GRIDS = {
    LINEAR_NAME: {},
    TREE_NAME: {"max_depth": [3, 5, 7, 9, None], "min_samples_leaf": [1, 2, 4]},
    FOREST_NAME: {"n_estimators": [100, 200], "max_depth": [None, 10, 20], "min_samples_leaf": [1, 2]},
}
CLASSIFICATION_FAMILIES = [KNN_NAME, TREE_NAME, FOREST_NAME, LOGISTIC_NAME]
REGRESSION_FAMILIES = [LINEAR_NAME, TREE_NAME, FOREST_NAME]


def settings(grid: dict) -> list[dict]:
    """Grid settings with parameter names sorted and the last name varying fastest."""
    names = sorted(grid)
    out = [{}]
    for n in names:
        out = [dict(s, **{n: v}) for s in out for v in grid[n]]
    return out


def setting_json(params: dict) -> str:
    return json.dumps(params, sort_keys=True, ensure_ascii=False)


@dataclass
class Prepared:
    """Prepared rows: ``id``, ``y`` (class code or value), ``features`` vector and ``v`` array."""

    table: DataFrame
    preparation: FittedPreparation
    labels: list | None


def prepare_rows(df: DataFrame, key: str, target: str, prep: FittedPreparation, labels: list | None) -> DataFrame:
    out = prep.transform(df, keep=[key, target], vector="features")
    if labels is not None:
        code = F.lit(None).cast("double")
        for i, lab in enumerate(labels):
            code = F.when(c(target) == F.lit(lab), F.lit(float(i))).otherwise(code)
        y = code
    else:
        y = c(target).cast("double")
    return out.select(c(key).alias("id"), c(target).alias("real"), y.alias("y"), "features",
                      vector_to_array("features").alias("v"))


def fit_prepare(train: DataFrame, key: str, target: str, features: Sequence[str],
                labels: list | None) -> tuple[FittedPreparation, DataFrame]:
    prep = fit_preparation(train, features)
    return prep, prepare_rows(train, key, target, prep, labels)


def tree_depth(d: int | None) -> int:
    return MAX_DEPTH if d is None else int(d)


def estimator(family: str, params: dict, classification: bool, n_train: int, n_classes: int,
              seed: int = SEED):
    """The MLlib estimator of a family setting (KNN and forests of classes have none)."""
    if family == TREE_NAME:
        cls = DecisionTreeClassifier if classification else DecisionTreeRegressor
        return cls(featuresCol="features", labelCol="y", maxDepth=tree_depth(params.get("max_depth")),
                   minInstancesPerNode=int(params.get("min_samples_leaf", 1)), maxBins=MAX_BINS, seed=SEED,
                   maxMemoryInMB=TREE_MEMORY_MB, cacheNodeIds=True)
    if family == FOREST_NAME:
        return RandomForestRegressor(featuresCol="features", labelCol="y", numTrees=int(params.get("n_estimators", 100)),
                                     maxDepth=tree_depth(params.get("max_depth")),
                                     minInstancesPerNode=int(params.get("min_samples_leaf", 1)), maxBins=FOREST_BINS,
                                     featureSubsetStrategy="all", seed=seed, bootstrap=True,
                                     maxMemoryInMB=TREE_MEMORY_MB, cacheNodeIds=True)
    if family == LOGISTIC_NAME:
        # C is the inverse strength of (1/2)|w|^2 against the summed log-loss;
        # MLlib averages the loss, so regParam = 1 / (C * sum of weights).
        reg = 1.0 / (float(params.get("C", 1.0)) * max(n_train, 1))
        lr = LogisticRegression(featuresCol="features", labelCol="y", regParam=reg, elasticNetParam=0.0,
                                standardization=False, maxIter=2000, tol=1e-8, fitIntercept=True)
        if params.get("class_weight") == "balanced":
            lr.setWeightCol("w")
        return lr
    if family == LINEAR_NAME:
        # Full indicator blocks are collinear; L-BFGS still finds the unique predictions.
        return LinearRegression(featuresCol="features", labelCol="y", regParam=0.0, solver="l-bfgs",
                                maxIter=1000, tol=1e-10, fitIntercept=True, standardization=False)
    raise ValueError(f"unknown family {family!r}")


def with_balanced_weights(train: DataFrame) -> DataFrame:
    """weight = n / (classes · class size) per row."""
    counts = train.groupBy("y").agg(F.count(F.lit(1)).alias("ny"))
    n = train.count()
    k = counts.count()
    return train.join(F.broadcast(counts), "y").withColumn("w", F.lit(float(n)) / (k * F.col("ny"))).drop("ny")


@dataclass
class FittedModel:
    family: str
    params: dict
    classification: bool
    labels: list | None
    model: object = None
    knn_train: DataFrame | None = None
    extra: dict = field(default_factory=dict)

    def predict(self, prepared: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """``(id, pred)`` plus ``prob`` (array, classification) and the columns ``keep`` for prepared rows."""
        if self.family == KNN_NAME:
            k = int(self.params["n_neighbors"])
            weights = self.params.get("weights", "uniform")
            neigh = knn.neighbours(self.knn_train, prepared.select("id", "v"), k)
            votes = knn.vote(neigh, self.knn_train.select("id", F.col("y").alias("label")), k, weights)
            probs = knn.neighbour_probabilities(
                neigh, self.knn_train.select("id", F.col("y").alias("label")),
                [float(i) for i in range(len(self.labels))], k, weights)
            prob_arr = probs.groupBy("qid").agg(
                F.transform(F.array_sort(F.collect_list(F.struct("clase", "probabilidad"))),
                            lambda s: s["probabilidad"]).alias("prob"))
            found = votes.join(prob_arr, "qid").select(F.col("qid").alias("id"), F.col("prediccion").alias("pred"), "prob")
            return found.join(prepared.select("id", *keep), "id") if keep else found
        out = self.model.transform(prepared)
        cols = [F.col("id"), F.col("prediction").alias("pred")]
        if self.classification:
            own = isinstance(self.model, Forest)
            cols.append((F.col("probability") if own else vector_to_array("probability")).alias("prob"))
        return out.select(*cols, *keep)

    def decode(self, pred_col: str = "pred"):
        if not self.classification:
            return F.col(pred_col)
        expr = F.lit(None).cast("string")
        for i, lab in enumerate(self.labels):
            expr = F.when(F.col(pred_col) == float(i), F.lit(lab)).otherwise(expr)
        return expr


def fit_model(family: str, params: dict, train: DataFrame, classification: bool, labels: list | None,
              seed: int = SEED) -> FittedModel:
    """Fits one family setting on prepared training rows (``id, y, features, v``)."""
    if family == KNN_NAME:
        return FittedModel(family, params, classification, labels, knn_train=train.select("id", "y", "v"))
    if family == FOREST_NAME and classification:
        return FittedModel(family, params, classification, labels, model=fit_forest(
            train, int(params.get("n_estimators", 100)), tree_depth(params.get("max_depth")),
            int(params.get("min_samples_leaf", 1)), len(labels), seed))
    n = train.count()
    est = estimator(family, params, classification, n, len(labels or []), seed)
    data = with_balanced_weights(train) if params.get("class_weight") == "balanced" else train
    return FittedModel(family, params, classification, labels, model=est.fit(data))


def feature_importances(fitted: FittedModel, names: Sequence[str]) -> list[tuple[str, float]]:
    """Tree importances, or abs(coefficients) averaged over classes; none for KNN."""
    if fitted.family == KNN_NAME or fitted.model is None:
        return []
    m = fitted.model
    if isinstance(m, Forest):
        vals = m.importances
    elif fitted.family in (TREE_NAME, FOREST_NAME):
        vals = m.featureImportances.toArray()
    elif fitted.family == LOGISTIC_NAME:
        import numpy as np

        coef = m.coefficientMatrix.toArray()
        vals = np.abs(coef).mean(axis=0)
    else:
        import numpy as np

        vals = np.abs(m.coefficients.toArray())
    return list(zip(names, [float(v) for v in vals]))
