"""One comparison of all flower models, fitted and measured on the same rows."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import metrics as M
from quarry.operators import models
from quarry.plans import flower
from quarry.session import checkpoint, materialize, new_output_dir
from quarry.sources.sinks import write_csv_report
from quarry.sources.tables import read_table

CLASSIFIERS = {"naive_bayes": models.naive_bayes, "logistic_regression": models.logistic_regression,
               "decision_tree": models.decision_tree}
REGRESSOR = "forest_regressor"


def weighted_auc(scored: DataFrame) -> DataFrame:
    """(model, auc) from rows of ``model, Species, probabilities``, the last a map from species to probability.

    Each species found among the rows is set against all others; a species that a model
    does not know has probability 0 there. The areas are averaged by the species' shares.
    """
    species = sorted(r.Species for r in scored.select("Species").distinct().collect())
    ranks = F.array(*[F.struct(F.lit(s).alias("class"), (F.col("Species") == s).alias("is_class"),
                               F.coalesce(F.col("probabilities")[s], F.lit(0.0)).alias("probability")) for s in species])
    areas = M.roc_auc_per_group(scored.select("model", F.inline(ranks)), ["model", "class"], "is_class", "probability")
    return areas.groupBy("model").agg((F.sum(F.col("auc") * F.col("n_pos")) / F.sum("n_pos")).alias("auc"))


def flower_model_comparison(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """A row per model: how three classifiers and the forest regressor do on the same held-out rows.

    The errors compare the species' index with the predicted one, so they cover all four
    models. What only a classifier has is null for the regressor. Below ``out_dir`` each
    model has a folder with the fitted model and, for classifiers, the confusion matrix
    and the metrics per class; logistic regression adds its training loss.
    """
    out = out_dir or new_output_dir(spark, "flower_model_comparison")
    flowers = read_table(spark, data_dir, "flower_samples")
    index = {r.Species: r.label_index for r in flower.label_index(flowers).collect()}
    number = F.create_map(*[F.lit(v) for pair in index.items() for v in pair])
    rows = checkpoint(flower.complete_rows(flowers).withColumn("label_index", number[F.col("Species")]))
    train, test = flower.split(rows)

    scored, summaries = [], []
    for name, estimator in CLASSIFIERS.items():
        model = models.fit_classifier(train.drop("label_index"), flower.FEATURES, "Species", estimator())
        model.write().save(f"{out}/{name}/model")
        if name == "logistic_regression":
            write_csv_report(flower.loss_history(spark, model), f"{out}/{name}/loss")
        known = F.array(*[F.lit(s) for s in model.stages[1].labels])
        chances = F.slice(vector_to_array("probability"), 1, F.size(known))
        scored.append(models.predict_labels(model, test.drop("label_index")).select(
            F.lit(name).alias("model"), "Species", "prediction", F.map_from_arrays(known, chances).alias("probabilities")))
    scores = materialize(reduce(DataFrame.unionByName, scored), f"{out}/scores")
    counts = checkpoint(scores.groupBy("model", "Species", "prediction").agg(F.count(F.lit(1)).alias("n")))
    for name in CLASSIFIERS:
        own = counts.where(F.col("model") == name)
        write_csv_report(M.confusion_matrix(own, "Species", "prediction", "n"), f"{out}/{name}/confusion_matrix")
        write_csv_report(M.per_label_metrics(own, "Species", "prediction", "n"), f"{out}/{name}/per_label")
        summaries.append(M.multiclass_metrics(own, "Species", "prediction", "n").select(
            F.lit(name).alias("model"), "accuracy", "weighted_precision", "weighted_recall", "weighted_f1"))

    forest = Pipeline(stages=[VectorAssembler(inputCols=flower.FEATURES, outputCol="features"), models.forest_regressor(10)
                              .setLabelCol("label_index").setFeaturesCol("features")]).fit(train)
    forest.write().save(f"{out}/{REGRESSOR}/model")
    indexed = scores.select("model", number[F.col("Species")].alias("actual"), number[F.col("prediction")].alias("predicted"))
    forecasts = forest.transform(test).select(F.lit(REGRESSOR), "label_index", "prediction")
    errors = M.regression_metrics_per_group(indexed.union(forecasts), ["model"], "actual", "predicted")
    report = (errors.join(reduce(DataFrame.unionByName, summaries), "model", "left")
              .join(weighted_auc(scores), "model", "left"))
    return materialize(report.select("model", F.col("n").alias("n_test"), "accuracy", "weighted_precision", "weighted_recall",
                                     "weighted_f1", "auc", "rmse", "mse", "mae", "r2"), f"{out}/report")
