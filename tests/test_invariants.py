"""Invariants: results do not depend on partitioning, and renaming columns to
awkward names (accents, spaces, dots, backticks) changes no figure."""

import pytest

from mesura.functions.columns import numeric_columns
from mesura.operators import outliers, prepare, profile

AWKWARD = {"edad": "edad (años)", "ingreso_anual": "ingreso.anual", "monto_prestamo": "monto `préstamo`",
           "motivo_prestamo": "motivo préstamo"}


@pytest.fixture(scope="module")
def loans(spark, odd_dir):
    return spark.read.parquet(odd_dir + "/loan_applications.parquet")


def _by_col(rows, rename=None):
    rename = rename or {}
    back = {v: k for k, v in rename.items()}
    return {back.get(r["columna"], r["columna"]): list(r.asDict().values())[1:] for r in rows}


def _same(a, b):
    # sums may be added in another order, so floats agree to relative precision
    assert a.keys() == b.keys()
    for k in a:
        for x, y in zip(a[k], b[k]):
            if isinstance(x, float):
                assert x == pytest.approx(y, rel=1e-9, abs=1e-9), k
            else:
                assert x == y, k


def test_repartitioning_changes_nothing(loans):
    cols = numeric_columns(loans, ["solicitud_id"])
    a = outliers.sigma_outliers(loans, cols).drop("posicion").collect()
    b = outliers.sigma_outliers(loans.repartition(13), cols).drop("posicion").collect()
    _same(_by_col(a), _by_col(b))
    qa = profile.describe_numeric(loans, cols).drop("posicion").collect()
    qb = profile.describe_numeric(loans.repartition(5, "sucursal"), cols).drop("posicion").collect()
    _same(_by_col(qa), _by_col(qb))


def test_awkward_names_change_nothing(loans):
    renamed = loans.withColumnsRenamed(AWKWARD)
    cols = numeric_columns(loans, ["solicitud_id"])
    rcols = [AWKWARD.get(c, c) for c in cols]
    a = _by_col(profile.describe_numeric(loans, cols).drop("posicion").collect())
    b = _by_col(profile.describe_numeric(renamed, rcols).drop("posicion").collect(), AWKWARD)
    _same(a, b)
    na = _by_col(profile.null_counts(loans).drop("posicion").collect())
    nb = _by_col(profile.null_counts(renamed).drop("posicion").collect(), AWKWARD)
    _same(na, nb)
    prep = prepare.fit_preparation(renamed, ["edad (años)", "ingreso.anual", "motivo préstamo"])
    out = prep.transform(renamed, keep=["solicitud_id"])
    assert out.columns[1:3] == ["edad (años)", "ingreso.anual"] and out.count() == loans.count()
