"""Flower classification jobs: label indexing, four model families, tuning, metrics.

Held-out rows are chosen by a seeded hash of row_id, so the split is the same
on every run and under any partitioning.
"""

from __future__ import annotations

from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import metrics as M
from quarry.operators import models
from quarry.operators.relational import split_by_key
from quarry.session import checkpoint, new_output_dir
from quarry.sources.sinks import write_csv_report
from quarry.sources.tables import read_table

FEATURES = ["SepalLength", "SepalWidth", "PetalLength", "PetalWidth"]
SPLIT_SEED = 100
TEST_SHARE = 0.3
SMOOTHING_GRID = [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]


def _flowers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flower_samples")


def complete_rows(df: DataFrame) -> DataFrame:
    """Rows with a species and all four measurements."""
    cond = F.col("Species").isNotNull()
    for c in FEATURES:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    parts = split_by_key(df, ["row_id"], {"test": TEST_SHARE, "train": 1 - TEST_SHARE}, SPLIT_SEED)
    return parts.where(F.col("part") == "train").drop("part"), parts.where(F.col("part") == "test").drop("part")


def label_index(df: DataFrame) -> DataFrame:
    """Species -> index by row count descending, ties alphabetical (code point)."""
    counts = df.where(F.col("Species").isNotNull()).groupBy("Species").agg(F.count(F.lit(1)).alias("n_rows"))
    from pyspark.sql import Window
    w = Window.orderBy(F.col("n_rows").desc(), F.col("Species").asc())
    return counts.select("Species", "n_rows", (F.row_number().over(w) - 1).cast("double").alias("label_index"))


def flower_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric class index of every species value, most frequent first."""
    return label_index(_flowers(spark, data_dir))


def _classify(spark: SparkSession, data_dir: str, estimator, name: str) -> tuple[DataFrame, object]:
    train, test = split(complete_rows(_flowers(spark, data_dir)))
    model = models.fit_classifier(train, FEATURES, "Species", estimator)
    scored = checkpoint(models.predict_labels(model, test).select("row_id", "Species", "prediction"))
    return scored, model


def _write_reports(scored: DataFrame, folder: str) -> None:
    """Writes the held-out metrics, per class and overall, and the confusion matrix."""
    counts = checkpoint(M.outcome_counts(scored, "Species", "prediction"))
    for name, report in (("metrics", M.multiclass_metrics), ("per_label", M.per_label_metrics),
                         ("confusion_matrix", M.confusion_matrix)):
        write_csv_report(report(counts, "Species", "prediction", "n"), f"{folder}/{name}")


def flower_naive_bayes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Multinomial naive Bayes (smoothing 1.0) on held-out rows; the fitted model is saved."""
    scored, model = _classify(spark, data_dir, models.naive_bayes(1.0), "naive_bayes")
    out_dir = out_dir or new_output_dir(spark, "flower_naive_bayes")
    model.write().save(f"{out_dir}/model")
    _write_reports(scored, out_dir)
    return scored


def flower_logistic_regression(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Elastic-net multinomial logistic regression on held-out rows, with reports and the training loss."""
    out_dir = out_dir or new_output_dir(spark, "flower_logistic_regression")
    scored, model = _classify(spark, data_dir, models.logistic_regression(), "logistic")
    _write_reports(scored, out_dir)
    write_csv_report(loss_history(spark, model), f"{out_dir}/loss")
    return scored


def loss_history(spark: SparkSession, model) -> DataFrame:
    losses = model.stages[-1].summary.objectiveHistory
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(losses)], "iteration int, loss double")


def flower_decision_tree(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One Gini tree (depth 5, 32 bins) on held-out rows, with reports."""
    scored = _classify(spark, data_dir, models.decision_tree(), "tree")[0]
    _write_reports(scored, out_dir or new_output_dir(spark, "flower_decision_tree"))
    return scored


def flower_objective_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training loss after each iteration of the elastic-net logistic regression."""
    _, model = _classify(spark, data_dir, models.logistic_regression(), "logistic")
    return loss_history(spark, model)


def flower_forest_regressor(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ten-tree forest regression of the species index on held-out rows, with its error measures."""
    flowers = complete_rows(_flowers(spark, data_dir))
    index = label_index(_flowers(spark, data_dir)).select("Species", "label_index")
    data = flowers.join(F.broadcast(index), "Species")
    train, test = split(data)
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    pipe = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"),
                            models.forest_regressor(10).setLabelCol("label_index").setFeaturesCol("features")])
    model = pipe.fit(train)
    scored = checkpoint(model.transform(test).select("row_id", "label_index", "prediction"))
    write_csv_report(M.regression_metrics(scored, "label_index", "prediction"),
                     f"{out_dir or new_output_dir(spark, 'flower_forest_regressor')}/errors")
    return scored


def flower_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes smoothing chosen by 3-fold cross-validated accuracy; best model scored on held-out rows."""
    train, test = split(complete_rows(_flowers(spark, data_dir)))
    train = train.withColumn("fold", F.pmod(F.xxhash64(F.lit(SPLIT_SEED + 1), "row_id"), F.lit(3)).cast("int"))
    nb = models.naive_bayes()
    pipe = models.classifier_pipeline(FEATURES, "Species", nb)
    grid = ParamGridBuilder().addGrid(nb.smoothing, SMOOTHING_GRID).build()
    evaluator = MulticlassClassificationEvaluator(labelCol="label_index", predictionCol="prediction_index",
                                                  metricName="accuracy")
    cv = CrossValidator(estimator=pipe, estimatorParamMaps=grid, evaluator=evaluator, foldCol="fold")
    fitted = cv.fit(train)
    scores = [float(x) for x in fitted.avgMetrics]
    best = max(range(len(scores)), key=lambda i: (scores[i], -SMOOTHING_GRID[i]))
    scored = models.predict_labels(fitted.bestModel, test)
    test_acc = scored.agg(F.avg((F.col("prediction") == F.col("Species")).cast("double")).alias("a")).collect()[0].a
    rows = [(s, scores[i], i == best, float(test_acc) if i == best else None) for i, s in enumerate(SMOOTHING_GRID)]
    return spark.createDataFrame(rows, "smoothing double, cv_accuracy double, is_best boolean, test_accuracy double")


def stand_in_predictions(df: DataFrame) -> DataFrame:
    """Threshold rule on PetalLength, used to exercise the metrics."""
    pred = (F.when(F.col("PetalLength") < 2.5, "alba").when(F.col("PetalLength") < 4.85, "rubra").otherwise("lutea"))
    return df.where(F.col("PetalLength").isNotNull() & F.col("Species").isNotNull()).select(
        F.col("Species").alias("label"), pred.alias("prediction"))


def flower_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual against stand-in predicted species, all class pairs."""
    return M.confusion_matrix(stand_in_predictions(_flowers(spark, data_dir)), "label", "prediction")


def flower_per_label_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class counts and rates of the stand-in predictions."""
    return M.per_label_metrics(stand_in_predictions(_flowers(spark, data_dir)), "label", "prediction")


def flower_multiclass_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and support-weighted metrics of the stand-in predictions."""
    return M.multiclass_metrics(stand_in_predictions(_flowers(spark, data_dir)), "label", "prediction")


def flower_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of PetalWidth separating 'lutea' from the other species."""
    df = _flowers(spark, data_dir).where(F.col("PetalWidth").isNotNull() & F.col("Species").isNotNull())
    return M.roc_auc(df.withColumn("pos", F.col("Species") == "lutea"), "pos", "PetalWidth")


def flower_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the stand-in line 0.42 x PetalLength - 0.37 predicting PetalWidth."""
    df = _flowers(spark, data_dir).where(F.col("PetalWidth").isNotNull() & F.col("PetalLength").isNotNull())
    return M.regression_metrics(df.withColumn("pred", F.col("PetalLength") * 0.42 - 0.37), "PetalWidth", "pred")


# SQL (DuckDB) stating the expected results.
LABEL_INDEX_SQL = """
SELECT Species, n_rows, CAST(row_number() OVER (ORDER BY n_rows DESC, Species) - 1 AS DOUBLE) AS label_index
FROM (SELECT Species, count(*) AS n_rows FROM flower_samples WHERE Species IS NOT NULL GROUP BY Species)
"""

_STAND_IN_SQL = """
WITH p AS (
  SELECT Species AS label, CASE WHEN PetalLength < 2.5 THEN 'alba' WHEN PetalLength < 4.85 THEN 'rubra'
                                ELSE 'lutea' END AS prediction
  FROM flower_samples WHERE PetalLength IS NOT NULL AND Species IS NOT NULL),
classes AS (SELECT label AS c FROM p UNION SELECT prediction FROM p),
cm AS (
  SELECT a.c AS label, b.c AS prediction,
         (SELECT count(*) FROM p WHERE p.label = a.c AND p.prediction = b.c) AS n
  FROM classes a, classes b),
per AS (
  SELECT c.c AS label,
    (SELECT sum(n) FROM cm WHERE cm.label = c.c AND cm.prediction = c.c) AS tp,
    (SELECT sum(n) FROM cm WHERE cm.prediction = c.c AND cm.label <> c.c) AS fp,
    (SELECT sum(n) FROM cm WHERE cm.label = c.c AND cm.prediction <> c.c) AS fn,
    (SELECT sum(n) FROM cm WHERE cm.label <> c.c AND cm.prediction <> c.c) AS tn
  FROM classes c),
m AS (
  SELECT label, tp, fp, fn, tn,
    CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
    CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall,
    CASE WHEN fp + tn > 0 THEN fp / (fp + tn) ELSE 0 END AS fpr, tp + fn AS support
  FROM per)
"""

CONFUSION_MATRIX_SQL = _STAND_IN_SQL + "SELECT label, prediction, n FROM cm"

PER_LABEL_METRICS_SQL = _STAND_IN_SQL + """
SELECT label, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn, CAST(tn AS BIGINT) AS tn,
  precision, recall, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END
  AS f1, fpr, CAST(support AS BIGINT) AS support
FROM m"""

MULTICLASS_METRICS_SQL = _STAND_IN_SQL + """
SELECT sum(tp) / sum(support) AS accuracy, 1 - sum(tp) / sum(support) AS error,
  sum(precision * support) / sum(support) AS weighted_precision,
  sum(recall * support) / sum(support) AS weighted_recall,
  sum(CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END * support)
    / sum(support) AS weighted_f1,
  sum(recall * support) / sum(support) AS weighted_tpr,
  sum(fpr * support) / sum(support) AS weighted_fpr
FROM m WHERE support > 0"""

ROC_AUC_SQL = """
WITH s AS (SELECT PetalWidth AS score, Species = 'lutea' AS pos FROM flower_samples
           WHERE PetalWidth IS NOT NULL AND Species IS NOT NULL),
c AS (SELECT count(*) FILTER (WHERE pos) AS n_pos, count(*) FILTER (WHERE NOT pos) AS n_neg FROM s),
w AS (SELECT sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0 END) AS wins
      FROM s a JOIN s b ON a.pos AND NOT b.pos)
SELECT CASE WHEN n_pos > 0 AND n_neg > 0 THEN wins / (n_pos * n_neg) END AS auc, n_pos, n_neg FROM c, w
"""

REGRESSION_METRICS_SQL = """
WITH d AS (SELECT PetalWidth AS y, 0.42 * PetalLength - 0.37 AS p FROM flower_samples
           WHERE PetalWidth IS NOT NULL AND PetalLength IS NOT NULL)
SELECT count(*) AS n, sqrt(avg((p - y) * (p - y))) AS rmse, avg((p - y) * (p - y)) AS mse, avg(abs(p - y)) AS mae,
  CASE WHEN var_pop(y) > 0 THEN 1 - sum((p - y) * (p - y)) / (var_pop(y) * count(*)) END AS r2
FROM d
"""
