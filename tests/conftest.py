"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parent.parent
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from mesura.session import build_session

    ckpt = tmp_path_factory.mktemp("checkpoints")
    session = build_session("local[4]", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": str(ckpt),
                                   "spark.driver.memory": "4g"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def mid_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture
def small_grids(monkeypatch):
    """One or two settings per model family, so that a whole model selection is quick."""
    from mesura.operators import models

    tree, forest = {"max_depth": [3], "min_samples_leaf": [1]}, {"n_estimators": [5], "max_depth": [4], "min_samples_leaf": [1]}
    monkeypatch.setattr(models, "CLASSIFICATION_GRIDS", {
        models.KNN_NAME: {"n_neighbors": [3], "weights": ["uniform", "distance"]}, models.TREE_NAME: tree,
        models.FOREST_NAME: forest, models.LOGISTIC_NAME: {"C": [1.0], "class_weight": [None]}})
    monkeypatch.setattr(models, "REGRESSION_GRIDS", {
        models.LINEAR_NAME: {}, models.TREE_NAME: tree, models.FOREST_NAME: forest})
