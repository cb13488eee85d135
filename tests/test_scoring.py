"""Validation of new cases against DuckDB, and the text rules on built rows."""

import pytest

from mesura.operators import scoring


def test_validation_rules(spark):
    # made-up cases for the test: decimal comma, blanks, nan, words and unseen categories
    rows = [("a", " 1,5", "x"), ("b", "", "x"), ("c", "NaN", "x"), ("d", "sin dato", "x"),
            ("e", "2", "y"), ("f", None, None), ("g", "1e3", "x")]
    df = spark.createDataFrame(rows, "caso_id string, n string, t string")
    got = {r["caso_id"]: r["error"] for r in scoring.validate_cases(df, ["n"], {"t": ["x"]}, ["n", "t"]).collect()}
    assert got == {"a": None, "b": "falta:n", "c": "falta:n", "d": "no_numerico:n", "e": "categoria:t",
                   "f": "falta:n", "g": None}
    typed = {r["caso_id"]: r["n"] for r in scoring.typed_cases(df, ["n"]).collect()}
    assert typed["a"] == 1.5 and typed["g"] == 1000.0
