"""Operators on small built tables with the awkward cases: NaN beside NULL, an
all-null column, a constant column, tied modes, values on a bound."""

import math

import numpy as np
import pytest

from mesura.functions import stats
from mesura.functions.stats import exact_quantiles
from mesura.operators import outliers, profile

NAN = float("nan")


@pytest.fixture(scope="module")
def df(spark):
    rows = [(1, 1.0, None, 5.0, "a"), (2, 2.0, None, 5.0, "b"), (3, NAN, None, 5.0, "b"),
            (4, 2.0, None, 5.0, "a"), (5, None, None, 5.0, None), (6, 10.0, None, 5.0, "c")]
    return spark.createDataFrame(rows, "k long, x double, vacia double, const double, t string")


def test_describe_with_empty_and_constant(df):
    got = {r["columna"]: r for r in profile.describe_numeric(df, ["x", "vacia", "const"]).collect()}
    assert got["vacia"]["conteo"] == 0 and got["vacia"]["media"] is None and got["vacia"]["q1"] is None
    assert got["x"]["conteo"] == 4 and got["x"]["mediana"] == pytest.approx(2.0)
    assert got["const"]["desv"] == 0.0


def test_modes_ties_and_shape(df):
    stats = {r["columna"]: r for r in profile.descriptive_stats(df, ["x", "vacia", "const"]).collect()}
    assert "vacia" not in stats and stats["x"]["moda"] == 2.0 and stats["const"]["varianza"] == 0.0
    cat = {r["columna"]: r for r in profile.describe_categorical(df, ["t"]).collect()}
    assert cat["t"]["top"] == "a" and cat["t"]["frecuencia"] == 2 and cat["t"]["distintos"] == 3
    shape = {r["columna"]: r for r in profile.distribution_shape(df, ["x", "const", "vacia"]).collect()}
    assert shape["const"]["asimetria"] is None and shape["vacia"]["asimetria"] is None
    xs = np.array([1.0, 2.0, 2.0, 10.0])
    m2, m3 = ((xs - xs.mean()) ** 2).mean(), ((xs - xs.mean()) ** 3).mean()
    g1 = m3 / m2 ** 1.5 * math.sqrt(4 * 3) / 2
    assert shape["x"]["asimetria"] == pytest.approx(g1) and shape["x"]["forma"] == "fuerte"


def test_correlation_and_histogram_constant(df):
    corr = {(r["columna_a"], r["columna_b"]): r["r"] for r in profile.correlation_matrix(df, ["x", "const"]).collect()}
    assert corr[("x", "const")] is None and corr[("x", "x")] == 1.0 and corr[("const", "const")] is None
    hist = [r for r in profile.histogram(df, ["const"], bins=18).collect()]
    assert len(hist) == 18 and [r["conteo"] for r in hist if r["bin"] == 1] == [6]


def test_value_on_bound_is_not_outlier(spark):
    # values 0 and 2 repeated: mean 1, population std 1, so 3 lies exactly on the upper 2-sigma bound
    rows = [(i, v) for i, v in enumerate([0.0] * 4 + [2.0] * 4)]
    df = spark.createDataFrame(rows, "k long, v double")
    r = outliers.sigma_outliers(df, ["v"], 1.0).first()
    assert r["inferior"] == 0.0 and r["superior"] == 2.0 and r["atipicos"] == 0


@pytest.mark.parametrize("cuts, few", [(1000, 20_000), (16, 9)])
def test_exact_quantiles_match_numpy(spark, monkeypatch, cuts, few):
    monkeypatch.setattr(stats, "CUTS", cuts)
    monkeypatch.setattr(stats, "FEW_VALUES", few)  # the smaller, the more often the values are cut before they are sorted
    rng = np.random.default_rng(7)
    columns = {
        "skewed": np.concatenate([rng.integers(0, 50, 3000).astype(float), rng.normal(size=500), [1e9, -1e9]]),
        "hot": np.array([5.0] * 1200 + [float(i) for i in range(1200)] + [float(1000 + i) for i in range(1104)]),
        "close": 1.0 + rng.integers(0, 900, 3504) * 2.0 ** -52,
        "constant": np.zeros(3504),
    }
    columns["skewed"] = np.resize(columns["skewed"], 3504)
    rows = [tuple(float(v) for v in row) for row in zip(*columns.values())]
    df = spark.createDataFrame(rows + [(None, float("nan"), 1.0, 0.0)], ", ".join(f"{name} double" for name in columns))
    columns["close"], columns["constant"] = np.append(columns["close"], 1.0), np.append(columns["constant"], 0.0)
    probs = [0.0, 0.1, 0.25, 0.5, 1 / 3, 0.75, 0.99, 1.0]
    got = {(r["columna"], r["p"]): r["q"] for r in exact_quantiles(df.repartition(5), list(columns), probs).collect()}
    assert len(got) == len(columns) * len(probs)
    for name, values in columns.items():
        for p in probs:
            assert got[name, p] == pytest.approx(float(np.quantile(values, p)), rel=1e-15, abs=1e-12)


def test_exact_quantiles_of_few_and_endless_values(spark):
    df = spark.createDataFrame([(1.0, float("inf")), (2.0, float("inf")), (None, -1.0)], "two double, endless double")
    got = {(r["columna"], r["p"]): r["q"] for r in exact_quantiles(df, ["two", "endless"], [0.25, 0.5, 1.0]).collect()}
    assert got == {("two", 0.25): 1.25, ("two", 0.5): 1.5, ("two", 1.0): 2.0,
                   ("endless", 0.25): float("inf"), ("endless", 0.5): float("inf"), ("endless", 1.0): float("inf")}
    assert exact_quantiles(df.limit(0), ["two"], [0.5]).count() == 0


def test_binary_and_one_hot_encoding(spark):
    from mesura.operators import prepare

    rows = [(1, "No", "Vivienda"), (2, "Sí", "vivienda"), (3, "No", " Vivienda"), (4, "Sí", "Auto")]
    df = spark.createDataFrame(rows, "k long, extra string, motivo string")
    enc = prepare.encode_binary(df, ["extra", "motivo"])
    got = {r["k"]: r for r in enc.collect()}
    assert dict(enc.dtypes)["extra"] == "int" and dict(enc.dtypes)["motivo"] == "string"
    assert got[1]["extra"] == 0 and got[2]["extra"] == 1  # 'No' sorts before 'Sí'
    hot = prepare.encode_one_hot(df, ["motivo"])
    names = [c for c in hot.columns if c.startswith("motivo_")]
    assert names == ["motivo_ Vivienda", "motivo_Auto", "motivo_Vivienda", "motivo_vivienda"]
    assert all(sum(r[n] for n in names) == 1 for r in hot.collect())


def test_empty_table(spark):
    empty = spark.createDataFrame([], "k long, x double, t string")
    nulls = {r["columna"]: r for r in profile.null_counts(empty).collect()}
    assert nulls["x"]["nulos"] == 0 and nulls["x"]["porcentaje"] is None
    over = profile.table_overview(empty, ["k"]).first()
    assert (over["filas"], over["columnas"], over["nulos"], over["duplicados"]) == (0, 3, 0, 0)
    desc = profile.describe_numeric(empty, ["x"]).first()
    assert desc["conteo"] == 0 and desc["media"] is None and desc["mediana"] is None
    assert outliers.sigma_outliers(empty, ["x"]).count() == 0
    assert profile.histogram(empty, ["x"]).count() == 0
    head = profile.head_tail(spark.createDataFrame([(1, 1.0, "a"), (2, 2.0, "b")], "k long, x double, t string"),
                             "k", 5).collect()
    assert sorted((r["extremo"], r["orden"], r["k"]) for r in head) == [
        ("fin", 1, 2), ("fin", 2, 1), ("inicio", 1, 1), ("inicio", 2, 2)]
