"""Evaluation jobs against DuckDB statements, plus literal checks of the metric rules."""

import pytest

from mesura.operators import evaluate


def test_binary_and_macro_rules(spark):
    rows = [("r1", "m", "A", "A"), ("r1", "m", "A", "B"), ("r1", "m", "B", "B"), ("r1", "m", "B", "B"),
            ("r2", "m", "A", "A"), ("r2", "m", "B", "C"), ("r2", "m", "C", "C"), ("r2", "m", None, "A")]
    df = spark.createDataFrame(rows, "run_id string, modelo string, real string, prediccion string")
    got = {r["run_id"]: r for r in evaluate.classification_metrics(df).collect()}
    # binary run: positive label B; tp=2, fp=1, fn=0
    assert got["r1"]["precision"] == pytest.approx(2 / 3)
    assert got["r1"]["recall"] == pytest.approx(1.0)
    assert got["r1"]["f1"] == pytest.approx(0.8)
    # three-class run: B is never predicted, so its precision and F1 are 0
    assert got["r2"]["precision"] == pytest.approx((1 + 0 + 0.5) / 3)
    assert got["r2"]["recall"] == pytest.approx((1 + 0 + 1) / 3)
    assert got["r2"]["exactitud"] == pytest.approx(2 / 3)
    cm = evaluate.confusion_matrix(df).where("run_id = 'r2'").collect()
    assert len(cm) == 9 and sum(r["conteo"] for r in cm) == 3


def test_head_to_head_rules(spark):
    rows = []
    for model, hits in [("KNN", 3), ("Árbol de decisión", 3), ("Random Forest", 4), ("Regresión logística", 2)]:
        rows += [("c", model, i, "A", "A" if i < hits else "B", None, None) for i in range(5)]
    for model, err in [("Árbol de decisión", 1.0), ("Random Forest", 0.5), ("Regresión lineal", 0.25)]:
        rows += [("r", model, i, None, None, float(i), float(i) + (err if i % 2 else -err)) for i in range(6)]
    df = spark.createDataFrame(rows, "run_id string, modelo string, fila_id long, real string, prediccion string, "
                                     "real_valor double, prediccion_valor double")
    got = {(r["run_id"], r["modelo_a"], r["modelo_b"]): r for r in evaluate.model_head_to_head(df).collect()}
    assert got[("c", "KNN", "Árbol de decisión")]["empate"] is True
    assert got[("c", "KNN", "Árbol de decisión")]["ganador"] is None
    assert got[("c", "Random Forest", "Regresión logística")]["ganador"] == "Random Forest"
    assert got[("r", "Árbol de decisión", "Random Forest")]["ganador"] == "Random Forest"
    assert got[("r", "Regresión lineal", "Random Forest")]["ganador"] == "Regresión lineal"
