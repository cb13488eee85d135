"""Split, folds and nearest neighbours against brute-force versions on small built rows."""

import math

import numpy as np
import pytest

from mesura.operators import neighbour_search


def _rows(spark, n=437):
    # three unbalanced classes, one tiny, and a key that is not dense
    rows = [(i * 7 + 3, "A" if i % 10 < 6 else ("B" if i % 10 < 9 else "C")) for i in range(n)]
    return spark.createDataFrame(rows, "k long, y string")


def _brute(train, query, k):
    out = {}
    for qid, q in query:
        d = sorted((math.dist(q, v), i) for i, v in train)
        out[qid] = [(i, dd) for dd, i in d[:k]]
    return out


@pytest.mark.parametrize("limited", [False, True])
def test_rows_of_a_block_are_compared_together(limited):
    rng = np.random.default_rng(6)
    rows = np.concatenate([rng.normal(size=(3000, 4)), rng.integers(0, 3, (800, 4)), np.full((300, 4), 9.0)])
    query = np.concatenate([rng.normal(size=(150, 4)), rng.integers(0, 3, (50, 4)), rng.normal(50, 1, (5, 4))])
    ids = rng.permutation(len(rows))
    far = np.sqrt(((query[:, None] - rows) ** 2).sum(axis=2))
    want = [ids[np.lexsort((ids, d))[:5]].tolist() for d in far]
    limits = np.sort(far, axis=1)[:, 4] if limited else np.full(len(query), np.inf)
    who, near, _ = neighbour_search._Block(rows, ids).nearest(query, limits, 5)
    assert [near[who == i].tolist() for i in range(len(query))] == want


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_nearest_samples_match_sql(spark, folder, request):
    from mesura.plans import training_jobs as tj
    from tests.oracle import assert_same_rows, run_sql

    d = request.getfixturevalue(folder)
    assert_same_rows(tj.grain_nearest_samples(spark, d), run_sql(tj.GRAIN_NEAREST_SAMPLES_SQL, d),
                     key=["muestra_id", "puesto"], rel=1e-6, abs_tol=1e-9)


def test_saved_selection_and_importances(spark, small_dir, monkeypatch):
    from mesura.operators import models
    from mesura.plans import training_jobs as tj

    small = {models.KNN_NAME: {"n_neighbors": [3], "weights": ["uniform", "distance"]},
             models.TREE_NAME: {"max_depth": [3], "min_samples_leaf": [1]},
             models.FOREST_NAME: {"n_estimators": [5], "max_depth": [4], "min_samples_leaf": [1]},
             models.LOGISTIC_NAME: {"C": [1.0], "class_weight": [None]}}
    monkeypatch.setattr(models, "CLASSIFICATION_GRIDS", small)
    first = tj.loan_train_select_model(spark, small_dir).collect()
    again = tj.loan_train_select_model(spark, small_dir).collect()  # read back from the store
    assert sorted(first) == sorted(again) and sum(r["ganador"] for r in first) == 1
    imp = tj.loan_feature_importance(spark, small_dir).collect()
    fams = {r["modelo"] for r in imp}
    assert models.KNN_NAME not in fams and fams == {models.TREE_NAME, models.FOREST_NAME, models.LOGISTIC_NAME}
    forest = [r["importancia"] for r in imp if r["modelo"] == models.FOREST_NAME]
    assert sum(forest) <= 1 + 1e-9 and len(forest) <= 15


def test_approximate_knn_close_to_exact(spark, small_dir):
    from mesura.plans import training_jobs as tj

    exact = {r["muestra_id"]: r for r in tj.grain_knn_classifier(spark, small_dir).collect()}
    approx = {r["muestra_id"]: r for r in tj.grain_knn_classifier_approx(spark, small_dir).collect()}

    def accuracy(rows):
        return sum(r["real"] == r["prediccion"] for r in rows.values()) / len(rows)

    covered = sum(r["prediccion"] is not None for r in approx.values()) / len(approx)
    assert set(exact) == set(approx) and covered >= 0.9
    assert accuracy(approx) >= accuracy(exact) - 0.1


def test_regression_selection_is_saved(spark, small_dir, monkeypatch):
    from mesura.operators import models
    from mesura.plans import training_jobs as tj

    monkeypatch.setattr(models, "REGRESSION_GRIDS", {
        models.LINEAR_NAME: {}, models.TREE_NAME: {"max_depth": [3, 5], "min_samples_leaf": [2]},
        models.FOREST_NAME: {"n_estimators": [5, 10], "max_depth": [4], "min_samples_leaf": [2]}})
    result = tj.student_train_select_regression(spark, small_dir).collect()
    path = tj.store_path(spark, small_dir, "regresion", "student_records")
    predicted = spark.read.parquet(f"{path}_predicciones").groupBy("modelo").count().collect()
    tested = spark.read.parquet(f"{path}_particion").where("parte = 'prueba'").count()
    assert {r["modelo"]: r["count"] for r in predicted} == dict.fromkeys(models.REGRESSION_FAMILIES, tested)
    run = spark.read.parquet(f"{path}_corrida").first()
    winner = next(r for r in result if r["ganador"])
    assert (run["dataset"], run["modelo"], run["valor"]) == ("student_records", winner["modelo"], winner["r2"])
    assert tj.student_train_select_regression(spark, small_dir).collect() == result
