"""Forests of classes: splits against a brute-force search, held-out accuracy, saving, and independence of row order."""

import numpy as np

from mesura.operators.forest import Forest, binned, fit_forest, grow_tree


def impurity(codes):
    shares = np.bincount(codes) / max(len(codes), 1)
    return len(codes) * (1 - (shares ** 2).sum())


def test_root_split_is_the_best_one():
    rng = np.random.default_rng(1)
    for case in range(20):
        values = rng.integers(0, 12, size=(60, 1)).astype(float)
        codes = ((values[:, 0] > rng.integers(2, 9)) ^ (rng.random(60) < 0.2)).astype(int)
        least = int(rng.integers(1, 6))
        bins, edges = binned(values)
        tree = grow_tree(bins, edges, codes, 2, 1, least, np.random.default_rng(case))
        drawn = np.random.default_rng(case).integers(60, size=60)
        x, y = values[drawn, 0], codes[drawn]
        after = [impurity(y[x <= t]) + impurity(y[x > t]) for t in np.unique(x)[:-1]
                 if min((x <= t).sum(), (x > t).sum()) >= least]
        assert np.isclose(tree[0, 4], impurity(y) - min(after))
        assert np.allclose(tree[0, 5:], np.bincount(y, minlength=2) / 60)


def test_forest_learns_and_comes_back(spark, tmp_path):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(1500, 5))
    y = (x[:, 0] > 0.4).astype(int) + (x[:, 1] + x[:, 0] > 0.3)
    rows = [(i, float(c), v.tolist()) for i, (c, v) in enumerate(zip(y, x))]
    train = spark.createDataFrame(rows[:1000], "id long, y double, v array<double>")
    forest = fit_forest(train, 25, 30, 1, 3, seed=7)
    test = spark.createDataFrame(rows[1000:], train.schema)
    found = forest.transform(test).toPandas()
    assert (found["prediction"] == found["y"]).mean() > 0.9
    assert np.allclose(np.stack(found["probability"]).sum(axis=1), 1)
    assert forest.importances[:2].sum() > 0.7 and np.isclose(forest.importances.sum(), 1)
    assert fit_forest(train.repartition(5), 25, 30, 1, 3, seed=7).trees == forest.trees
    forest.save(spark, f"{tmp_path}/forest")
    assert Forest.load(spark, f"{tmp_path}/forest") == forest


def test_large_tables_are_sampled_per_task(spark, monkeypatch):
    from mesura.operators import forest as module

    monkeypatch.setattr(module, "ROWS_PER_TASK", 100)
    train = spark.range(2000).selectExpr("id", "cast(id % 2 as double) y", "array(cast(id % 2 as double)) v")
    forest = fit_forest(train, 12, 5, 1, 2, seed=1)
    assert len(forest.trees) == 12 and forest.transform(train).where("prediction <> y").isEmpty()


def test_a_single_class_gives_leaves(spark):
    train = spark.range(5).selectExpr("id", "0.0d y", "array(cast(id as double)) v")
    assert fit_forest(train, 3, 5, 1, 2, seed=1).transform(train).where("prediction <> 0").isEmpty()
