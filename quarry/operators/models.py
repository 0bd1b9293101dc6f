"""Model fitting helpers on Spark MLlib pipelines.

Fitting is distributed by MLlib; only fitted models (bounded by features and
classes) live on the Spark driver. Scoring is a transform over the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, LogisticRegression, NaiveBayes,
                                       RandomForestClassifier)
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def classifier_pipeline(features: Sequence[str], label: str, model, label_out: str = "label_index") -> Pipeline:
    """Assembler, label indexer (most frequent first, ties alphabetical), model, label decoder."""
    indexer = StringIndexer(inputCol=label, outputCol=label_out, stringOrderType="frequencyDesc",
                            handleInvalid="keep")
    model = model.setFeaturesCol("features").setLabelCol(label_out).setPredictionCol("prediction_index")
    return Pipeline(stages=[VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep"),
                            indexer, model])


def fit_classifier(train: DataFrame, features: Sequence[str], label: str, model) -> PipelineModel:
    return classifier_pipeline(features, label, model).fit(train)


def predict_labels(model: PipelineModel, df: DataFrame, out: str = "prediction") -> DataFrame:
    """Scores rows and decodes the predicted index back to the label text."""
    labels = model.stages[1].labels
    scored = model.transform(df)
    return IndexToString(inputCol="prediction_index", outputCol=out, labels=labels).transform(scored)


def naive_bayes(smoothing: float = 1.0) -> NaiveBayes:
    return NaiveBayes(smoothing=smoothing, modelType="multinomial")


def logistic_regression(max_iter: int = 10, reg: float = 0.3, elastic_net: float = 0.8,
                        family: str = "multinomial") -> LogisticRegression:
    return LogisticRegression(maxIter=max_iter, regParam=reg, elasticNetParam=elastic_net, family=family)


def decision_tree(max_depth: int = 5, max_bins: int = 32, seed: int = 11) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(maxDepth=max_depth, maxBins=max_bins, impurity="gini", seed=seed)


def forest_classifier(num_trees: int = 500, max_depth: int = 20, subset: str = "sqrt",
                      seed: int = 11) -> RandomForestClassifier:
    """A forest that remembers each row's node in every tree, instead of walking down from the root for each level."""
    return RandomForestClassifier(numTrees=num_trees, maxDepth=max_depth, featureSubsetStrategy=subset, seed=seed,
                                  cacheNodeIds=True, checkpointInterval=-1)


def forest_regressor(num_trees: int = 10, seed: int = 11) -> RandomForestRegressor:
    return RandomForestRegressor(numTrees=num_trees, seed=seed)


def class_probability(prob_col: str, index: int) -> Column:
    """The probability of one class index from a probability vector."""
    return vector_to_array(F.col(prob_col))[index]
