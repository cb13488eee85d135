"""Model evaluation from tables of predictions.

Metrics come from counts: predictions are first reduced to
``(group, real, prediccion, n)`` cells (combined map-side), and every
classification figure — accuracy, per-label precision / recall / F1, macro
and positive-label averages, confusion matrices — is computed from those
cells.  Nothing depends on how many rows a model scored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mesura.functions.columns import c, round_half_away

MODEL_ORDER_COLUMN = "orden_familia"


def _ratio(num, den):
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def cell_counts(df: DataFrame, group: Sequence[str], real: str = "real", pred: str = "prediccion") -> DataFrame:
    scored = df.where(c(real).isNotNull() & c(pred).isNotNull())
    return scored.groupBy(*[c(g) for g in group], c(real).alias("real"), c(pred).alias("pred")).agg(
        F.count(F.lit(1)).alias("n"))


def classification_metrics(df: DataFrame, group: Sequence[str] = ("run_id", "modelo"),
                           run: str = "run_id", real: str = "real", pred: str = "prediccion") -> DataFrame:
    """exactitud, precision, recall, f1 per group.

    When the run's actual values hold at most two labels, precision, recall
    and F1 are for the second label (binary text order) of the group's labels;
    otherwise they are unweighted means over the union of actual and predicted
    labels.  A zero divisor gives 0.
    """
    group = list(group)
    cells = cell_counts(df, group, real, pred)
    totals = cells.groupBy(*group).agg(F.sum("n").alias("filas"),
                                       F.sum(F.when(F.col("real") == F.col("pred"), F.col("n"))
                                             .otherwise(0)).alias("aciertos"))
    per_label = (cells.select(*group, F.inline(F.array(
        F.struct(F.col("real").alias("label"), F.col("n").alias("as_real"),
                 F.lit(0).cast("bigint").alias("as_pred"),
                 F.when(F.col("real") == F.col("pred"), F.col("n")).otherwise(0).alias("tp")),
        F.struct(F.col("pred").alias("label"), F.lit(0).cast("bigint").alias("as_real"), F.col("n").alias("as_pred"),
                 F.lit(0).cast("bigint").alias("tp")))))
                 .groupBy(*group, "label").agg(F.sum("as_real").alias("ar"), F.sum("as_pred").alias("ap"),
                                                F.sum("tp").alias("tp")))
    per_label = per_label.select(*group, "label", "ar", _ratio(F.col("tp"), F.col("ap")).alias("p"),
                                 _ratio(F.col("tp"), F.col("ar")).alias("r"),
                                 _ratio(2 * F.col("tp"), F.col("ar") + F.col("ap")).alias("f"))
    # Labels per group are bounded by the number of classes.
    w = Window.partitionBy(*group).orderBy(F.col("label").cast("binary"))
    per_label = per_label.withColumn("pos", F.row_number().over(w))
    run_labels = (cells.where(F.col("real").isNotNull()).select(run, "real").distinct()
                  .groupBy(run).agg(F.count(F.lit(1)).alias("run_classes")))
    agg = per_label.groupBy(*group).agg(
        F.avg("p").alias("p_macro"), F.avg("r").alias("r_macro"), F.avg("f").alias("f_macro"),
        F.max(F.when(F.col("pos") == 2, F.col("p"))).alias("p_pos"),
        F.max(F.when(F.col("pos") == 2, F.col("r"))).alias("r_pos"),
        F.max(F.when(F.col("pos") == 2, F.col("f"))).alias("f_pos"))
    out = totals.join(agg, group).join(F.broadcast(run_labels), run, "left")
    binary = F.col("run_classes") <= 2
    return out.select(
        *group, F.col("filas").cast("bigint").alias("filas"),
        (F.col("aciertos") / F.col("filas")).alias("exactitud"),
        F.when(binary, F.coalesce("p_pos", F.lit(0.0))).otherwise(F.col("p_macro")).alias("precision"),
        F.when(binary, F.coalesce("r_pos", F.lit(0.0))).otherwise(F.col("r_macro")).alias("recall"),
        F.when(binary, F.coalesce("f_pos", F.lit(0.0))).otherwise(F.col("f_macro")).alias("f1"))


def balanced_accuracy(df: DataFrame, group: Sequence[str], real: str = "real", pred: str = "prediccion") -> DataFrame:
    """Mean recall over the actual labels of each group."""
    group = list(group)
    cells = cell_counts(df, group, real, pred)
    per = cells.groupBy(*group, "real").agg(
        (F.sum(F.when(F.col("real") == F.col("pred"), F.col("n")).otherwise(0)) / F.sum("n")).alias("r"))
    return per.groupBy(*group).agg(F.avg("r").alias("puntaje"))


def macro_f1(df: DataFrame, group: Sequence[str], real: str = "real", pred: str = "prediccion") -> DataFrame:
    """Unweighted mean F1 over the union of actual and predicted labels of each group."""
    group = list(group)
    cells = cell_counts(df, group, real, pred)
    lab = (cells.select(*group, F.inline(F.array(
        F.struct(F.col("real").alias("label"), F.col("n").alias("ar"), F.lit(0).cast("bigint").alias("ap"),
                 F.when(F.col("real") == F.col("pred"), F.col("n")).otherwise(0).alias("tp")),
        F.struct(F.col("pred").alias("label"), F.lit(0).cast("bigint").alias("ar"), F.col("n").alias("ap"),
                 F.lit(0).cast("bigint").alias("tp")))))
        .groupBy(*group, "label").agg(F.sum("ar").alias("ar"), F.sum("ap").alias("ap"), F.sum("tp").alias("tp")))
    return lab.groupBy(*group).agg(F.avg(_ratio(2 * F.col("tp"), F.col("ar") + F.col("ap"))).alias("puntaje"))


def regression_metrics(df: DataFrame, group: Sequence[str] = ("run_id", "modelo"),
                       real: str = "real_valor", pred: str = "prediccion_valor") -> DataFrame:
    """mae, mse, rmse and r2 = 1 - mse / var_pop(real) per group (r2 NULL when var is 0)."""
    group = list(group)
    ok = df.where(c(real).isNotNull() & ~F.isnan(c(real)) & c(pred).isNotNull() & ~F.isnan(c(pred)))
    err = c(real) - c(pred)
    out = ok.groupBy(*[c(g) for g in group]).agg(
        F.count(F.lit(1)).alias("filas"), F.avg(F.abs(err)).alias("mae"), F.avg(err * err).alias("mse"),
        F.var_pop(c(real)).alias("var"))
    return out.select(*group, "filas", "mae", "mse", F.sqrt("mse").alias("rmse"),
                      F.when(F.col("var") > 0, 1 - F.col("mse") / F.col("var")).alias("r2"))


def r2_score(df: DataFrame, group: Sequence[str], real: str, pred: str) -> DataFrame:
    m = regression_metrics(df, group, real, pred)
    return m.select(*group, F.col("r2").alias("puntaje"))


def confusion_matrix(df: DataFrame, run: str = "run_id", model: str = "modelo",
                     real: str = "real", pred: str = "prediccion") -> DataFrame:
    """Counts for every pair of the run's known labels (zeros included), per model."""
    cells = cell_counts(df, [run, model], real, pred)
    labels = (cells.select(run, F.explode(F.array("real", "pred")).alias("label")).distinct()
              .groupBy(run).agg(F.array_sort(F.collect_list("label")).alias("labels")))
    models = cells.select(run, model).distinct()
    grid = (models.join(labels, run)
            .select(run, model, F.explode("labels").alias("real"), "labels")
            .select(run, model, "real", F.explode("labels").alias("prediccion")))
    counts = cells.select(run, model, "real", F.col("pred").alias("prediccion"), "n")
    return (grid.join(counts, [run, model, "real", "prediccion"], "left")
            .select(run, model, "real", "prediccion", F.coalesce("n", F.lit(0)).cast("bigint").alias("conteo")))


def prediction_table(df: DataFrame, limit: int = 20) -> DataFrame:
    """The ``limit`` rows with the smallest fila_id per (run_id, modelo)."""
    w = Window.partitionBy("run_id", "modelo").orderBy("fila_id")
    top = df.withColumn("orden", F.row_number().over(w)).where(F.col("orden") <= limit)
    return top.select(
        "run_id", "modelo", F.col("orden").cast("int").alias("orden"), "fila_id", "real", "prediccion",
        F.when(F.col("real").isNotNull() & F.col("prediccion").isNotNull(),
               F.col("real") == F.col("prediccion")).alias("acierto"),
        "real_valor", "prediccion_valor",
        round_half_away(F.col("real_valor") - F.col("prediccion_valor"), 2).alias("diferencia"))


def result_rows(df: DataFrame) -> DataFrame:
    """Each stored prediction with its outcome: resultado and acierto for labels,
    the rounded difference for values."""
    hit = F.when(F.col("real").isNotNull() & F.col("prediccion").isNotNull(), F.col("real") == F.col("prediccion"))
    return df.select(
        "run_id", "modelo", "fila_id", "real", "prediccion",
        F.when(hit, F.lit("Correcto")).when(~hit, F.lit("Incorrecto")).alias("resultado"), hit.alias("acierto"),
        "real_valor", "prediccion_valor",
        round_half_away(F.col("real_valor") - F.col("prediccion_valor"), 2).alias("diferencia"))


def actual_vs_predicted(df: DataFrame, cells_per_axis: int = 20) -> DataFrame:
    """Counts of (actual cell, predicted cell) on one shared range per (run_id, modelo)."""
    ok = df.where(F.col("real_valor").isNotNull() & F.col("prediccion_valor").isNotNull())
    bounds = ok.groupBy("run_id", "modelo").agg(
        F.least(F.min("real_valor"), F.min("prediccion_valor")).alias("lo"),
        F.greatest(F.max("real_valor"), F.max("prediccion_valor")).alias("hi"))

    def cell(v):
        raw = F.floor((v - F.col("lo")) / (F.col("hi") - F.col("lo")) * cells_per_axis).cast("int") + 1
        return F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(F.least(raw, F.lit(cells_per_axis))).cast("int")

    # One bounds row per model: bounded by the number of runs and models.
    return (ok.join(F.broadcast(bounds), ["run_id", "modelo"])
            .select("run_id", "modelo", cell(F.col("real_valor")).alias("celda_real"),
                    cell(F.col("prediccion_valor")).alias("celda_pred"))
            .groupBy("run_id", "modelo", "celda_real", "celda_pred").agg(F.count(F.lit(1)).alias("conteo")))


def cv_scores(runs: DataFrame) -> DataFrame:
    """Mean fold score per (run_id, modelo, parametros) over folds that produced a score."""
    ok = runs.where((F.col("estado") == "ok") & F.col("puntaje").isNotNull() & ~F.isnan("puntaje"))
    return ok.groupBy("run_id", "modelo", "parametros").agg(
        F.count(F.lit(1)).alias("pliegues"), F.avg("puntaje").alias("media"))


def best_cv(runs: DataFrame) -> DataFrame:
    """Best setting mean per (run_id, modelo) and the family order."""
    scores = cv_scores(runs)
    order = runs.groupBy("run_id", "modelo").agg(F.min(MODEL_ORDER_COLUMN).alias(MODEL_ORDER_COLUMN))
    best = scores.groupBy("run_id", "modelo").agg(F.max("media").alias("cv_score"))
    return order.join(best, ["run_id", "modelo"], "left")


def run_metrics(preds: DataFrame) -> DataFrame:
    """Classification and regression metrics of every (run_id, modelo) in one table."""
    cls = classification_metrics(preds)
    reg = regression_metrics(preds)
    models = preds.select("run_id", "modelo").distinct()
    return (models.join(cls.withColumnRenamed("filas", "filas_c"), ["run_id", "modelo"], "left")
            .join(reg.withColumnRenamed("filas", "filas_r"), ["run_id", "modelo"], "left")
            .withColumn("filas", F.coalesce("filas_c", "filas_r", F.lit(0)).cast("bigint"))
            .withColumn("es_clasificacion", F.col("filas_c").isNotNull()))


def rank_by_cv(df: DataFrame) -> DataFrame:
    """puesto per run: cv_score descending, lower family order on ties, NULL scores last.
    One row per model of a run, so each window holds a handful of rows."""
    w = Window.partitionBy("run_id").orderBy(F.desc_nulls_last("cv_score"), F.asc_nulls_last(MODEL_ORDER_COLUMN),
                                             F.asc("modelo"))
    return df.withColumn("puesto", F.row_number().over(w).cast("int"))


def model_leaderboard(preds: DataFrame, runs: DataFrame) -> DataFrame:
    m = run_metrics(preds)
    out = rank_by_cv(m.join(best_cv(runs), ["run_id", "modelo"], "left"))
    return out.select("run_id", "modelo",
                      F.when(F.col("es_clasificacion"), F.col("exactitud")).otherwise(F.col("r2")).alias("metrica"),
                      "cv_score", "puesto", (F.col("puesto") == 1).alias("ganador"),
                      (F.col("puesto") == 2).alias("segundo"))


def evaluate_run(preds: DataFrame, runs: DataFrame) -> DataFrame:
    m = rank_by_cv(run_metrics(preds).join(best_cv(runs), ["run_id", "modelo"], "left"))
    cls = F.col("es_clasificacion")
    return m.select(
        "run_id", "modelo", "filas",
        *[F.when(cls, F.col(x)).alias(x) for x in ("exactitud", "precision", "recall", "f1")],
        *[F.when(~cls, F.col(x)).alias(x) for x in ("mae", "rmse", "r2")],
        "cv_score", (F.col("puesto") == 1).alias("ganador"))


def run_history(preds: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per run: date, failed fits, the family with the best score, its test metric, and the change in score since
    the same dataset's run before (null where either has no score)."""
    logged = runs.groupBy("run_id").agg(F.min("dataset").alias("dataset"), F.min("problema").alias("problema"),
                                        F.max("registrado_en").alias("fecha"),
                                        F.count_if(F.col("estado") == "error").alias("fallidos"))
    winners = rank_by_cv(best_cv(runs)).where("puesto = 1").select("run_id", "modelo", "cv_score")
    tested = run_metrics(preds).select("run_id", "modelo", F.coalesce("exactitud", "r2").alias("metrica"))
    before = F.lag("cv_score").over(Window.partitionBy("dataset").orderBy("fecha", "run_id"))
    return (logged.join(winners, "run_id").join(tested, ["run_id", "modelo"], "left")
            .select("run_id", "dataset", "problema", "fecha", "fallidos", "modelo", "cv_score", "metrica",
                    (F.col("cv_score") - before).alias("cambio")))


# Family pairs compared head to head (model names as stored).
CLASSIFICATION_PAIRS = (("KNN", "Árbol de decisión"), ("Random Forest", "Regresión logística"))
REGRESSION_TREE_PAIR = ("Árbol de decisión", "Random Forest")
LINEAR_MODEL = "Regresión lineal"


def model_head_to_head(preds: DataFrame, digits: int = 3) -> DataFrame:
    """Pairs of families per run by test accuracy (classification) or R²."""
    m = run_metrics(preds).select(
        "run_id", "modelo", "es_clasificacion",
        F.when(F.col("es_clasificacion"), F.col("exactitud")).otherwise(F.col("r2")).alias("metrica"))
    spark = preds.sparkSession
    tree, forest = REGRESSION_TREE_PAIR
    fixed = spark.createDataFrame(
        [(True, a, b) for a, b in CLASSIFICATION_PAIRS] + [(False, tree, forest)],
        "es_clasificacion boolean, modelo_a string, modelo_b string")
    a = m.select("run_id", "es_clasificacion", F.col("modelo").alias("modelo_a"), F.col("metrica").alias("ma"))
    b = m.select("run_id", F.col("modelo").alias("modelo_b"), F.col("metrica").alias("mb"))
    firsts = a.join(F.broadcast(fixed), ["es_clasificacion", "modelo_a"]).join(b, ["run_id", "modelo_b"])
    tie = round_half_away(F.col("ma"), digits) == round_half_away(F.col("mb"), digits)
    # The linear model meets the better of tree and forest (the tree on a tie).
    reg = firsts.where(~F.col("es_clasificacion")).select(
        "run_id", F.when(tie | (F.col("ma") >= F.col("mb")), F.col("modelo_a")).otherwise(F.col("modelo_b"))
        .alias("modelo_b"), F.when(tie | (F.col("ma") >= F.col("mb")), F.col("ma")).otherwise(F.col("mb")).alias("mb"))
    lin = (m.where((F.col("modelo") == LINEAR_MODEL) & ~F.col("es_clasificacion"))
           .select("run_id", F.col("modelo").alias("modelo_a"), F.col("metrica").alias("ma"))
           .join(reg, "run_id"))
    pairs = firsts.select("run_id", "modelo_a", "modelo_b", "ma", "mb").unionByName(
        lin.select("run_id", "modelo_a", "modelo_b", "ma", "mb"))
    return pairs.select(
        "run_id", "modelo_a", "modelo_b", F.abs(F.col("ma") - F.col("mb")).alias("margen"),
        tie.alias("empate"),
        F.when(tie, F.lit(None).cast("string")).when(F.col("ma") > F.col("mb"), F.col("modelo_a"))
        .otherwise(F.col("modelo_b")).alias("ganador"))
