"""The seven-step study of two measures and a class, as one long table.

Steps: profile (class balance), scaling (before and after z-scores),
algebra (consecutive row vectors), statistics, outliers, relationship
(correlation and class means) and KNN versus a decision tree on a stratified
split.  Every step reuses the library's distributed operators; the study
only collects their small results into rows ``(paso, metrica, columna, valor, texto)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mesura.functions.columns import c, is_missing
from mesura.functions.stats import column_moments
from mesura.operators import knn, linalg, models, outliers, prepare, profile
from mesura.operators.split import TEST, TRAIN, stratified_split
from mesura.sources.tables import read_table, registry_spec

SCHEMA = "paso int, nombre string, metrica string, columna string, valor double, texto string"


def two_measure_study(spark: SparkSession, df: DataFrame, key: str, x: str, y: str, target: str) -> DataFrame:
    rows: list[tuple] = []

    def add(step, name, metric, column=None, value=None, text=None):
        rows.append((step, name, metric, column, None if value is None else float(value), text))

    bal = profile.class_balance(df, target).first()
    if bal is not None:
        add(1, "perfil", "mayor", None, bal["n_mayor"], bal["mayor"])
        add(1, "perfil", "menor", None, bal["n_menor"], bal["menor"])
        add(1, "perfil", "balance_porcentual", None, None, str(bal["balance_porcentual"]).lower())
        add(1, "perfil", "balance_relativo", None, None, str(bal["balance_relativo"]).lower())

    before = {r["columna"]: r for r in column_moments(df, [x, y], measures=("media", "var_pop")).collect()}
    after = {r["columna"]: r for r in column_moments(prepare.standardize(df, [x, y]), [x, y],
                                                     measures=("media", "var_pop")).collect()}
    for col in (x, y):
        add(2, "escalado", "media_antes", col, before[col]["media"])
        add(2, "escalado", "desv_antes", col, before[col]["desv"])
        add(2, "escalado", "media_despues", col, after[col]["media"])
        add(2, "escalado", "desv_despues", col, after[col]["desv"])

    pairs = linalg.consecutive_vectors(df, key, [x, y])
    first = (linalg.vector_similarity(pairs).join(linalg.vector_dot_norm(pairs), ["id_a", "id_b"])
             .orderBy("id_a").first())
    if first is not None:
        for m in ("producto", "norma_a", "norma_b", "distancia", "coseno"):
            add(3, "algebra", m, f"{first['id_a']}-{first['id_b']}", first[m])

    for r in profile.descriptive_stats(df, [x, y]).collect():
        for m in ("media", "mediana", "moda", "varianza", "desv"):
            add(4, "estadistica", m, r["columna"], r[m])

    for r in outliers.sigma_outliers(df, [x, y], 2.0).collect():
        add(5, "atipicos", "inferior", r["columna"], r["inferior"])
        add(5, "atipicos", "superior", r["columna"], r["superior"])
        add(5, "atipicos", "atipicos", r["columna"], r["atipicos"])

    corr = profile.correlation_matrix(df, [x, y]).where(F.col("pos_a") < F.col("pos_b")).first()
    if corr is not None:
        add(6, "relacion", "r", f"{x}-{y}", corr["r"], corr["fuerza"])
    for r in profile.class_means(df, [x], target).collect():
        add(6, "relacion", f"media_{r['orden']}", r["columna"], r["media"], r["clase"])

    data = df.where(~is_missing(df, target)).select(c(key), c(x), c(y), c(target))
    split = stratified_split(data, key, target, 0.2, 42, stratify=True)
    table = split.table.cache()
    labels = prepare.fit_vocabularies(table, [target])[target]
    prep, tr = models.fit_prepare(table.where(F.col("parte") == TRAIN), key, target, [x, y], labels)
    te = models.prepare_rows(table.where(F.col("parte") == TEST), key, target, prep, labels)
    neigh = knn.neighbours(tr.select("id", "v"), te.select("id", "v"), 5)
    votes = knn.vote(neigh, tr.select("id", F.col("y").alias("label")), 5)
    knn_acc = (votes.join(te.select(F.col("id").alias("qid"), "y"), "qid")
               .agg(F.avg((F.col("prediccion") == F.col("y")).cast("double"))).first()[0])
    tree = models.fit_model(models.TREE_NAME, {"max_depth": None, "min_samples_leaf": 1}, tr, True, labels)
    tree_acc = (tree.predict(te).join(te.select("id", "y"), "id")
                .agg(F.avg((F.col("pred") == F.col("y")).cast("double"))).first()[0])
    add(7, "knn_vs_arbol", "exactitud", models.KNN_NAME, knn_acc)
    add(7, "knn_vs_arbol", "exactitud", models.TREE_NAME, tree_acc)
    winner = None if knn_acc is None or tree_acc is None or round(knn_acc, 3) == round(tree_acc, 3) else (
        models.KNN_NAME if knn_acc > tree_acc else models.TREE_NAME)
    add(7, "knn_vs_arbol", "ganador", None, None, winner or "empate")
    table.unpersist()
    return spark.createDataFrame(rows, SCHEMA)


def grain_two_measure_study(spark: SparkSession, folder: str) -> DataFrame:
    """The study of area and perimetro against the grain class."""
    spec = registry_spec(spark, folder, "grain_measurements")
    grain = read_table(spark, folder, "grain_measurements")
    return two_measure_study(spark, grain, spec.key, "area", "perimetro", spec.target)
