"""Linear-algebra jobs against DuckDB, plus the published worked examples."""

import math

import pytest
from pyspark.sql import functions as F

from mesura.operators import linalg
from mesura.plans import linalg_jobs as lj
from tests.oracle import assert_same_rows, run_sql

CASES = [
    (lj.grain_vector_arithmetic, lj.GRAIN_VECTOR_ARITHMETIC_SQL, ["id_a"]),
    (lj.grain_vector_dot_norm, lj.GRAIN_VECTOR_DOT_NORM_SQL, ["id_a"]),
    (lj.grain_vector_similarity, lj.GRAIN_VECTOR_SIMILARITY_SQL, ["id_a"]),
    (lj.grain_matrix_transpose, lj.GRAIN_MATRIX_TRANSPOSE_SQL, ["fila", "columna"]),
    (lj.grain_matrix_add_subtract, lj.GRAIN_MATRIX_ADD_SUBTRACT_SQL, ["lote", "i", "j"]),
    (lj.grain_matrix_multiply, lj.GRAIN_MATRIX_MULTIPLY_SQL, ["bloque", "i", "j"]),
    (lj.grain_nonsingular_blocks, lj.GRAIN_NONSINGULAR_BLOCKS_SQL, ["lote"]),
    (lj.grain_solve_systems, lj.GRAIN_SOLVE_SYSTEMS_SQL, ["lote"]),
]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, request, job, sql, key):
    d = request.getfixturevalue(folder)
    assert_same_rows(job(spark, d), run_sql(sql, d), key=key, rel=1e-6, abs_tol=1e-6)


def test_worked_vector_example(spark):
    df = spark.createDataFrame([(1, 15.26, 14.84, 0.871), (2, 14.88, 14.57, 0.8811), (3, 0.0, 0.0, 0.0)],
                               "k long, x double, y double, z double")
    pairs = linalg.consecutive_vectors(df, "k", ["x", "y", "z"])
    dn = {r["id_a"]: r for r in linalg.vector_dot_norm(pairs).collect()}
    assert math.isclose(dn[1]["producto"], 444.0550, abs_tol=1e-3)
    assert math.isclose(dn[1]["norma_a"], 21.3038, abs_tol=1e-3)
    assert math.isclose(dn[1]["norma_b"], 20.8441, abs_tol=1e-3)
    sim = {r["id_a"]: r for r in linalg.vector_similarity(pairs).collect()}
    assert math.isclose(sim[1]["distancia"], 0.4663, abs_tol=1e-3)
    assert sim[2]["coseno"] == 0.0  # zero vector


def test_worked_system_example(spark):
    rows = [("L", 1, 15.26, 14.84, 0.871, 5.763), ("L", 2, 14.88, 14.57, 0.8811, 5.554),
            ("L", 3, 14.29, 14.09, 0.905, 5.291), ("S", 1, 1.0, 2.0, 3.0, 1.0), ("S", 2, 2.0, 4.0, 6.0, 1.0),
            ("S", 3, 3.0, 6.0, 9.0, 1.0)]
    df = spark.createDataFrame(rows, "g string, k long, a double, b double, c double, y double")
    blocks = linalg.nonsingular_blocks(df, "g", "k", ["a", "b", "c"], ["a", "b", "c", "y"])
    got = {r["g"]: r for r in blocks.collect()}
    assert set(got) == {"L"}  # the singular batch has no block
    r = got["L"]
    w = linalg.solve3([F.lit(15.26), F.lit(14.84), F.lit(0.871)], [F.lit(14.88), F.lit(14.57), F.lit(0.8811)],
                      [F.lit(14.29), F.lit(14.09), F.lit(0.905)], [F.lit(5.763), F.lit(5.554), F.lit(5.291)])
    w = spark.range(1).select(*w).first()
    assert [round(x, 4) for x in w] == [1.2148, -0.9065, 0.7782]
    assert r["rn"] == 1


def test_pairs_survive_many_buckets(spark):
    df = spark.range(0, 5000, 3).select(F.col("id").alias("k"), F.col("id").cast("double").alias("x"))
    pairs = linalg.next_rows(df.select("k", F.array("x").alias("v")), "k", ["v"], buckets=64)
    rows = pairs.collect()
    assert len(rows) == df.count() - 1
    assert all(r["id_b"] == r["id_a"] + 3 for r in rows)
