"""Training jobs: splits, folds, nearest neighbours, model grids and selection."""

from __future__ import annotations

import hashlib
import json
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mesura.functions.columns import c, is_missing
from mesura.operators import evaluate, grown_trees, knn, logistic_grid, models, selection
from mesura.operators.prepare import fit_vocabularies
from mesura.operators.preprocess import prepare_for_model
from mesura.operators.split import TEST, TRAIN, stratified_split
from mesura.session import checkpoint_dir
from mesura.sources import model_store
from mesura.sources.tables import read_table, registry_spec, table_path
from mesura.sources.writers import written_table

LOANS, STUDENTS, GRAIN = "loan_applications", "student_records", "grain_measurements"


def model_input(spark: SparkSession, folder: str, name: str) -> tuple[DataFrame, object]:
    """The registered dataset's key, features and target after prepare_for_model."""
    spec = registry_spec(spark, folder, name)
    table = read_table(spark, folder, name)
    feats = [f for f in spec.features if f in table.columns and f != spec.target]
    restricted = table.select(c(spec.key), *[c(f) for f in feats], c(spec.target))
    return prepare_for_model(restricted, spec.key, spec.target), spec


def _loan_split(spark, folder):
    data, spec = model_input(spark, folder, LOANS)
    return stratified_split(data, spec.key, spec.target, 0.2, 42, stratify=True), spec


def loan_train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """solicitud_id, prestamo_aprobado, parte (entrenamiento / prueba)."""
    split, spec = _loan_split(spark, folder)
    return split.table.select(spec.key, spec.target, "parte")


def loan_assign_folds(spark: SparkSession, folder: str) -> DataFrame:
    """solicitud_id, prestamo_aprobado, particion of the training rows."""
    split, spec = _loan_split(spark, folder)
    return split.table.where(F.col("parte") == TRAIN).select(spec.key, spec.target, "particion")


def trainability_rules(data: DataFrame, spec) -> DataFrame:
    """regla, valor, minimo, cumple: whether a model input has the features, rows and classes that training needs."""
    n_features = len([f for f in spec.features if f in data.columns and f != spec.target])
    counts = data.groupBy(c(spec.target)).agg(F.count(F.lit(1)).alias("n"))
    one = counts.agg(F.sum("n").alias("filas"), F.count(F.lit(1)).alias("clases"), F.min("n").alias("menor"))

    def rule(name, observed, minimum):
        return F.struct(F.lit(name).alias("regla"), observed.cast("bigint").alias("valor"),
                        F.lit(minimum).cast("bigint").alias("minimo"))

    return one.select(F.inline(F.array(
        rule("variables", F.lit(n_features), 1),
        rule("filas", F.coalesce("filas", F.lit(0)), 10),
        rule("clases", F.col("clases"), 2),
        rule("filas_por_clase", F.coalesce("menor", F.lit(0)), 2),
    ))).withColumn("cumple", F.col("valor") >= F.col("minimo"))


def loan_validate_training(spark: SparkSession, folder: str) -> DataFrame:
    """regla, valor, minimo, cumple for the trainability rules of the loan data."""
    return trainability_rules(*model_input(spark, folder, LOANS))


# ---------------------------------------------------------------- grain KNN

def _grain_even_odd(spark, folder):
    spec = registry_spec(spark, folder, GRAIN)
    grain = read_table(spark, folder, GRAIN)
    rows = grain.where(~is_missing(grain, spec.target))
    feats = [f for f in spec.features if f in grain.columns]
    train = rows.where(F.col(spec.key) % 2 == 0)
    test = rows.where(F.col(spec.key) % 2 == 1)
    labels = fit_vocabularies(rows, [spec.target])[spec.target]
    prep, tr = models.fit_prepare(train, spec.key, spec.target, feats, labels)
    te = models.prepare_rows(test, spec.key, spec.target, prep, labels)
    return spec, labels, tr, te


def _knn_job(spark, folder, k, weights):
    spec, labels, tr, te = _grain_even_odd(spark, folder)
    n_tr = tr.count()
    k = min(k, n_tr)
    neigh = knn.neighbours(tr.select("id", "v"), te.select("id", "v"), k)
    votes = knn.vote(neigh, tr.select("id", F.col("real").alias("label")), k, weights)
    return (te.select("id", "real").join(votes, te["id"] == votes["qid"], "left")
            .select(F.col("id").alias(spec.key), "real", "prediccion"))


def grain_knn_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """muestra_id, real, prediccion: 5 nearest even-id samples vote for each odd-id sample."""
    return _knn_job(spark, folder, 5, "uniform")


def grain_nearest_samples(spark: SparkSession, folder: str) -> DataFrame:
    """muestra_id, puesto, vecino_id, clase, distancia: the 5 nearest even-id samples of each odd-id sample."""
    spec, _labels, tr, te = _grain_even_odd(spark, folder)
    found = knn.neighbours(tr.select("id", "v"), te.select("id", "v"), 5)
    classes = tr.select(F.col("id").alias("nid"), F.col("real").alias("clase"))
    return found.join(classes, "nid").select(F.col("qid").alias(spec.key), F.col("rango").alias("puesto"),
                                             F.col("nid").alias("vecino_id"), "clase", F.col("dist").alias("distancia"))


GRAIN_NEAREST_SAMPLES_SQL = """
WITH v AS (SELECT muestra_id, clase, unnest([1, 2, 3, 4, 5, 6, 7]) AS j,
             unnest([area, perimetro, compacidad, largo_grano, ancho_grano, coef_asimetria, largo_surco]) AS x
           FROM grain_measurements WHERE clase IS NOT NULL),
t AS (SELECT j, avg(x) AS m FROM v WHERE muestra_id % 2 = 0 AND NOT isnan(x) GROUP BY j),
f AS (SELECT muestra_id, clase, v.j, CASE WHEN x IS NULL OR isnan(x) THEN m ELSE x END - m AS x FROM v JOIN t USING (j)),
s AS (SELECT j, stddev_pop(x) AS s FROM f WHERE muestra_id % 2 = 0 GROUP BY j),
z AS (SELECT muestra_id, clase, list(x / CASE WHEN s = 0 THEN 1 ELSE s END ORDER BY j) AS z
      FROM f JOIN s USING (j) GROUP BY muestra_id, clase),
d AS (SELECT q.muestra_id, n.muestra_id AS vecino_id, n.clase, list_distance(q.z, n.z) AS distancia
      FROM z q, z n WHERE q.muestra_id % 2 = 1 AND n.muestra_id % 2 = 0)
SELECT muestra_id, row_number() OVER (PARTITION BY muestra_id ORDER BY distancia, vecino_id)::INT AS puesto,
       vecino_id, clase, distancia
FROM d QUALIFY puesto <= 5
"""


def grain_knn_distance_weighted(spark: SparkSession, folder: str) -> DataFrame:
    """muestra_id, real, prediccion: 7 nearest neighbours voting by inverse distance."""
    return _knn_job(spark, folder, 7, "distance")


def grain_knn_classifier_approx(spark: SparkSession, folder: str) -> DataFrame:
    """muestra_id, real, prediccion with neighbours from the boxes of training rows next to each sample.

    For training sets too large for the exact search.
    """
    spec, labels, tr, te = _grain_even_odd(spark, folder)
    neigh = knn.approximate_neighbours(tr.select("id", "v"), te.select("id", "v"), 5)
    votes = knn.vote(neigh, tr.select("id", F.col("real").alias("label")), 5, "uniform")
    return (te.select("id", "real").join(votes, te["id"] == votes["qid"], "left")
            .select(F.col("id").alias(spec.key), "real", "prediccion"))


def grain_grid_search_cv(spark: SparkSession, folder: str) -> DataFrame:
    """orden, k, votos, puntaje, mejor: cross-validated KNN settings on the grain training rows."""
    spec = registry_spec(spark, folder, GRAIN)
    grain = read_table(spark, folder, GRAIN)
    rows = grain.where(~is_missing(grain, spec.target))
    feats = [f for f in spec.features if f in grain.columns]
    data = rows.select(c(spec.key), *[c(f) for f in feats], c(spec.target))
    split = stratified_split(data, spec.key, spec.target, 0.2, 42, stratify=True)
    table = written_table(split.table, "grain-split")
    labels = fit_vocabularies(table, [spec.target])[spec.target]
    train = table.where(F.col("parte") == TRAIN)
    grid = models.settings(models.CLASSIFICATION_GRIDS[models.KNN_NAME])
    folds = []
    for f in range(split.folds):
        prep, tr = models.fit_prepare(train.where(F.col("particion") != f), spec.key, spec.target, feats, labels)
        va = models.prepare_rows(train.where(F.col("particion") == f), spec.key, spec.target, prep, labels)
        folds.append((tr.cache(), va.cache(), tr.count()))
    with ThreadPoolExecutor(max_workers=selection.PARALLEL_FITS) as pool:
        scores = selection._cv_family(models.KNN_NAME, grid, folds, True, labels, len(labels), pool)
    best = max((s for s in scores if s is not None), default=None)
    first_best = next((i for i, s in enumerate(scores) if s is not None and s == best), None)
    out = [(i + 1, int(s["n_neighbors"]), s["weights"], scores[i], i == first_best) for i, s in enumerate(grid)]
    return spark.createDataFrame(out, "orden int, k int, votos string, puntaje double, mejor boolean")


# ---------------------------------------------------------------- model grids

def _loan_prepared(spark, folder):
    split, spec = _loan_split(spark, folder)
    table = written_table(split.table, "loan-split")
    feats = [f for f in spec.features if f != spec.target]
    labels = fit_vocabularies(table, [spec.target])[spec.target]
    prep, tr = models.fit_prepare(table.where(F.col("parte") == TRAIN), spec.key, spec.target, feats, labels)
    te = models.prepare_rows(table.where(F.col("parte") == TEST), spec.key, spec.target, prep, labels)
    return spec, labels, tr.cache(), te.cache(), prep


def _tree_grid_scores(family, grid, tr, te, labels) -> list[tuple]:
    """Accuracy, or R² and mean absolute error, of every setting of a tree family on the test rows."""
    def score(members):
        pred = grown_trees.predict_settings(family, grid, members, tr, te, labels is not None, labels)
        if labels is not None:
            found = pred.groupBy("setting").agg(F.avg((F.col("pred") == F.col("y")).cast("double")))
        else:
            found = evaluate.regression_metrics(pred, ["setting"], "y", "pred").select("setting", "r2", "mae")
        return {row[0]: tuple(row[1:]) for row in found.collect()}

    scores = {}
    for found in _run_grid(grown_trees.leaf_groups(grid), score):
        scores.update(found)
    return [scores[i] for i in range(len(grid))]


def _run_grid(grid, fit_score, parallel=selection.PARALLEL_FITS):
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        return list(pool.map(fit_score, grid))


def loan_tree_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """profundidad, hoja_minima, exactitud of each decision-tree setting on the loan test rows."""
    spec, labels, tr, te, _ = _loan_prepared(spark, folder)
    grid = models.settings(models.CLASSIFICATION_GRIDS[models.TREE_NAME])

    scores = _tree_grid_scores(models.TREE_NAME, grid, tr, te, labels)
    return spark.createDataFrame([(s["max_depth"], s["min_samples_leaf"], *found) for s, found in zip(grid, scores)],
                                 "profundidad int, hoja_minima int, exactitud double")


def loan_logistic_regression(spark: SparkSession, folder: str) -> DataFrame:
    """c, pesos, exactitud, prob_media (mean probability of the second class) per setting."""
    spec, labels, tr, te, _ = _loan_prepared(spark, folder)
    grid = models.settings(models.CLASSIFICATION_GRIDS[models.LOGISTIC_NAME])
    positive = 1 if len(labels) > 1 else 0
    pred = logistic_grid.predict_settings(grid, range(len(grid)), tr, te, labels)
    found = {r[0]: r[1:] for r in pred.groupBy("setting").agg(
        F.avg((F.col("pred") == F.col("y")).cast("double")), F.avg(F.col("prob")[positive])).collect()}
    return spark.createDataFrame([(float(s["C"]), s["class_weight"] or "none", *found.get(i, (None, None)))
                                  for i, s in enumerate(grid)], "c double, pesos string, exactitud double, prob_media double")


def grain_forest_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """arboles, profundidad, hoja_minima, exactitud of each random-forest setting on odd-id grain rows."""
    spec, labels, tr, te = _grain_even_odd(spark, folder)
    tr, te = tr.cache(), te.cache()
    grid = models.settings(models.CLASSIFICATION_GRIDS[models.FOREST_NAME])

    scores = _tree_grid_scores(models.FOREST_NAME, grid, tr, te, labels)
    return spark.createDataFrame([(s["n_estimators"], s["max_depth"], s["min_samples_leaf"], *found)
                                  for s, found in zip(grid, scores)],
                                 "arboles int, profundidad int, hoja_minima int, exactitud double")


def _student_even_odd(spark, folder):
    data, spec = model_input(spark, folder, STUDENTS)
    feats = [f for f in spec.features if f != spec.target]
    train = data.where(F.col(spec.key) % 2 == 0)
    test = data.where(F.col(spec.key) % 2 == 1)
    prep, tr = models.fit_prepare(train, spec.key, spec.target, feats, None)
    te = models.prepare_rows(test, spec.key, spec.target, prep, None)
    return spec, tr.cache(), te.cache()


def student_linear_regression(spark: SparkSession, folder: str) -> DataFrame:
    """alumno_id, real, prediccion of ordinary least squares on odd-id students."""
    spec, tr, te = _student_even_odd(spark, folder)
    fitted = models.fit_model(models.LINEAR_NAME, {}, tr, False, None)
    pred = fitted.predict(te)
    return te.select("id", "real").join(pred, "id").select(F.col("id").alias(spec.key),
                                                            F.col("real").cast("double").alias("real"),
                                                            F.col("pred").alias("prediccion"))


def student_tree_regressor(spark: SparkSession, folder: str) -> DataFrame:
    """profundidad, hoja_minima, r2 of each regression-tree setting on odd-id students."""
    spec, tr, te = _student_even_odd(spark, folder)
    grid = models.settings(models.REGRESSION_GRIDS[models.TREE_NAME])

    scores = _tree_grid_scores(models.TREE_NAME, grid, tr, te, None)
    return spark.createDataFrame([(s["max_depth"], s["min_samples_leaf"], r2) for s, (r2, _) in zip(grid, scores)],
                                 "profundidad int, hoja_minima int, r2 double")


def student_forest_regressor(spark: SparkSession, folder: str) -> DataFrame:
    """arboles, profundidad, hoja_minima, r2, mae of each regression-forest setting."""
    spec, tr, te = _student_even_odd(spark, folder)
    grid = models.settings(models.REGRESSION_GRIDS[models.FOREST_NAME])

    scores = _tree_grid_scores(models.FOREST_NAME, grid, tr, te, None)
    return spark.createDataFrame([(s["n_estimators"], s["max_depth"], s["min_samples_leaf"], *found)
                                  for s, found in zip(grid, scores)],
                                 "arboles int, profundidad int, hoja_minima int, r2 double, mae double")


# ---------------------------------------------------------------- selection

def selection_table(spark: SparkSession, sel: selection.Selection) -> DataFrame:
    """One row per family with its best setting, CV score, test metrics and the winner flag."""
    rows = []
    for res in sel.results:
        preds = res.test_predictions
        if sel.classification:
            g = preds.select(F.lit("run").alias("run_id"), F.lit(res.family).alias("modelo"),
                             F.col("y").cast("string").alias("real"), F.col("pred").cast("string").alias("prediccion"))
            m = evaluate.classification_metrics(g).first()
            metrics = (m["exactitud"], m["precision"], m["recall"], m["f1"])
        else:
            g = preds.select(F.lit("run").alias("run_id"), F.lit(res.family).alias("modelo"),
                             F.col("y").alias("real_valor"), F.col("pred").alias("prediccion_valor"))
            m = evaluate.regression_metrics(g).first()
            metrics = (m["r2"], m["mae"], m["rmse"])
        res.metrics = dict(zip(("exactitud", "precision", "recall", "f1") if sel.classification
                               else ("r2", "mae", "rmse"), metrics))
        rows.append((res.family, res.order, models.setting_json(res.params), res.cv_score, *metrics,
                     res.family == sel.winner))
    return spark.createDataFrame(rows, SELECTION_SCHEMA if sel.classification else REGRESSION_SCHEMA)


def loan_selection(spark: SparkSession, folder: str, grids: dict | None = None) -> selection.Selection:
    data, spec = model_input(spark, folder, LOANS)
    feats = [f for f in spec.features if f != spec.target]
    return selection.select_model(data, spec.key, spec.target, feats, True, grids=grids)


SELECTION_SCHEMA = ("modelo string, orden_familia int, parametros string, cv_score double, exactitud double, "
                    "precision double, recall double, f1 double, ganador boolean")


REGRESSION_SCHEMA = ("modelo string, orden_familia int, parametros string, cv_score double, r2 double, mae double, "
                     "rmse double, ganador boolean")


def store_path(spark: SparkSession, folder: str, kind: str, name: str, *others: str) -> str:
    """Where models fitted on the table ``name`` are kept.

    The path depends on the names, sizes and times of the files of all tables given and of the registry, and on the
    grids, so that changed data or settings lead to a new fit.
    """
    seen = []
    for table in (name, "dataset_registry", *others):
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(folder, table))
        seen += files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    text = json.dumps([seen, models.CLASSIFICATION_GRIDS, models.REGRESSION_GRIDS], ensure_ascii=False)
    return f"{checkpoint_dir(spark).rstrip('/')}/{kind}/{hashlib.sha1(text.encode('utf-8')).hexdigest()[:16]}/{name}"


def selection_store(spark: SparkSession, folder: str, name: str, classification: bool) -> str:
    """Where the models selected on a table are stored; the selection runs only if no earlier one saw the same data.

    Beside the models, the checkpoint folder gets the split with its folds (``_particion``), the test predictions of
    every family (``_predicciones``) and a record of the run with date, task and main metric (``_corrida``).
    """
    path = store_path(spark, folder, "clasificacion" if classification else "regresion", name)
    if not model_store.exists(spark, path):
        data, spec = model_input(spark, folder, name)
        sel = selection.select_model(data, spec.key, spec.target, [f for f in spec.features if f != spec.target],
                                     classification)
        rows = [list(r) for r in selection_table(spark, sel).collect()]
        preds = [r.test_predictions.select(F.lit(r.family).alias("modelo"), F.col("id").alias("fila_id"), "real",
                                           r.fitted.decode("pred").alias("prediccion")) for r in sel.results]
        reduce(DataFrame.unionByName, preds).write.mode("overwrite").parquet(f"{path}_predicciones")
        sel.split.write.mode("overwrite").parquet(f"{path}_particion")
        metric = "exactitud" if classification else "r2"
        value = next(r.metrics[metric] for r in sel.results if r.family == sel.winner)
        run = spark.createDataFrame([(name, "clasificación" if classification else "regresión", sel.winner, metric, value)],
                                    "dataset string, problema string, modelo string, metrica string, valor double")
        run.withColumn("registrado_en", F.current_timestamp()).write.mode("overwrite").parquet(f"{path}_corrida")
        parts = {r["parte"]: r["count"] for r in sel.split.groupBy("parte").count().collect()}
        model_store.save(spark, path, sel.preparation, sel.labels, classification,
                         {r.family: r.fitted for r in sel.results}, sel.winner,
                         extra={"rows": rows, "folds": sel.folds, "classes": len(sel.labels or []),
                                "training_rows": parts.get(TRAIN, 0), "test_rows": parts.get(TEST, 0)})
    return path


def saved_selection(spark: SparkSession, folder: str, name: str, classification: bool):
    """(result rows, preparation, fitted models) of a table's model selection, run once for the same data."""
    path = selection_store(spark, folder, name, classification)
    prep, _labels, _cls, fitted, _winner, _contract = model_store.load(spark, path)
    return model_store.load_extra(spark, path)["rows"], prep, fitted


def loan_train_select_model(spark: SparkSession, folder: str) -> DataFrame:
    """One row per family: best setting, CV balanced accuracy, test metrics, winner."""
    rows, _prep, _fitted = saved_selection(spark, folder, LOANS, True)
    return spark.createDataFrame([tuple(r) for r in rows], SELECTION_SCHEMA)


def student_train_select_regression(spark: SparkSession, folder: str) -> DataFrame:
    """One row per regression family: best setting, CV R², test r2 / mae / rmse, winner."""
    rows, _prep, _fitted = saved_selection(spark, folder, STUDENTS, False)
    return spark.createDataFrame([tuple(r) for r in rows], REGRESSION_SCHEMA)


def loan_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """modelo, puesto, variable, importancia: top 15 features of each non-KNN family."""
    _rows, prep, fitted = saved_selection(spark, folder, LOANS, True)
    names = prep.output_names
    rows = []
    for family, model in fitted.items():
        imp = models.feature_importances(model, names)
        imp.sort(key=lambda t: (-t[1], t[0]))
        rows += [(family, i + 1, n, v) for i, (n, v) in enumerate(imp[:15])]
    return spark.createDataFrame(rows, "modelo string, puesto int, variable string, importancia double")


def parameters_json(params: dict) -> str:
    return json.dumps(params, sort_keys=True)
