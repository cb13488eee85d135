"""Streaming jobs over the loan tables, with their state kept under the
session's checkpoint folder (one state folder per data folder, so running a
job again resumes it instead of starting over)."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from mesura.functions.columns import numeric_columns
from mesura.plans import scoring_jobs
from mesura.session import checkpoint_dir
from mesura.sources.tables import read_table, table_path
from mesura.streaming import jobs

LOANS, NEW = "loan_applications", "new_applications"


def _state_root(spark: SparkSession, folder: str, name: str) -> str:
    tag = hashlib.sha1(os.path.abspath(folder).encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_dir(spark).rstrip('/')}/flujos/{tag}/{name}"


def loan_stream_sigma_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """columna, media, desv, inferior, superior, atipicos kept up to date from a
    stream of loan applications (equal to the batch figures once all rows arrived)."""
    cols = numeric_columns(read_table(spark, folder, LOANS), ["solicitud_id"])
    root = _state_root(spark, folder, "atipicos")
    jobs.run_sigma_stream(spark, table_path(folder, LOANS), cols, f"{root}/estado", f"{root}/valores",
                          f"{root}/momentos")
    return jobs.sigma_from_stream(spark, f"{root}/valores", f"{root}/momentos", 2.0)


def loan_score_new_cases_stream(spark: SparkSession, folder: str) -> DataFrame:
    """caso_id, lote_id, modelo_usado, error, prediccion of new cases scored as they arrive."""
    prep, labels, fitted, winner = scoring_jobs.trained_loan_models(spark, folder)
    order = scoring_jobs._order(spark, folder)
    root = _state_root(spark, folder, "puntuacion")
    jobs.run_scoring_stream(spark, table_path(folder, NEW), prep, fitted, winner, order,
                            f"{root}/estado", f"{root}/aceptados", f"{root}/cuarentena")
    return jobs.scoring_results(spark, f"{root}/aceptados", f"{root}/cuarentena")
