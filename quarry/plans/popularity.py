"""Forecasting how popular a news item will be after two days, from its first six hours.

Boosted trees learn the growth from the sixth hour to the end, on a logarithmic
scale, so that small and large items count alike.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.relational import split_by_key
from quarry.plans.feedback import N_SLICES, with_platform_topic
from quarry.session import checkpoint, materialize, new_output_dir
from quarry.sources.sinks import write_csv_report
from quarry.sources.tables import read_table

EARLY = 18   # slices of 20 minutes in the first six hours
HELD_SHARE = 0.3
SPLIT_SEED = 57
SERIES = ["platform", "topic", "IDLink"]
CATEGORIES = ["platform", "topic"]
NUMBERS = [f"log_{s}" for s in range(1, EARLY + 1)] + ["last_hour", "title_length", "SentimentTitle",
                                                       "SentimentHeadline", "hour", "weekday"]


def _log(count: str | Column) -> Column:
    """ln(1 + count), negative counts (not measured) taken as 0."""
    return F.log1p(F.greatest(F.col(count) if isinstance(count, str) else count, F.lit(0)).cast("double"))


def early_features(feedback: DataFrame, news: DataFrame) -> DataFrame:
    """One row per series with its early counts, the item's own features and the final count.

    Repeated rows count once. Series whose sixth hour was not measured are left out; series
    without a news item stay, with neutral values. Of the news items, only fields known at
    publication are read. ``final`` is null if the last slice was not measured.
    """
    slices = [f"TS{s}" for s in range(1, EARLY + 1)] + [f"TS{N_SLICES}"]
    series = (with_platform_topic(feedback).where(F.col(f"TS{EARLY}") >= 0)
              .groupBy(*SERIES).agg(F.max(F.struct(*slices)).alias("s")).select(*SERIES, "s.*"))
    fields = ["Title", "PublishDate", "SentimentTitle", "SentimentHeadline"]
    items = news.groupBy("IDLink").agg(F.max(F.struct(*fields)).alias("i")).select("IDLink", "i.*")
    published = F.try_to_timestamp(F.col("PublishDate").cast("string"))
    last = F.col(f"TS{N_SLICES}")
    return series.join(items, "IDLink", "left").select(
        *SERIES, F.when(last >= 0, last).cast("int").alias("final"),
        *[_log(f"TS{s}").alias(f"log_{s}") for s in range(1, EARLY + 1)],
        (_log(f"TS{EARLY}") - _log(f"TS{EARLY - 3}")).alias("last_hour"),
        F.coalesce(F.length("Title"), F.lit(0)).cast("double").alias("title_length"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in ("SentimentTitle", "SentimentHeadline")],
        F.coalesce(F.hour(published), F.lit(-1)).cast("double").alias("hour"),
        F.coalesce(F.dayofweek(published), F.lit(0)).cast("double").alias("weekday"))


def fit_growth(train: DataFrame, rounds: int = 30, max_depth: int = 4):
    """Boosted trees for the logarithmic growth from the sixth hour to the last slice."""
    names = [StringIndexer(inputCol=c, outputCol=f"{c}_index", handleInvalid="keep") for c in CATEGORIES]
    features = Pipeline(stages=[*names, VectorAssembler(inputCols=[f"{c}_index" for c in CATEGORIES] + NUMBERS,
                                                        outputCol="features")]).fit(train)
    categories = max(len(stage.labels) for stage in features.stages[:len(CATEGORIES)]) + 1
    trees = GBTRegressor(featuresCol="features", labelCol="growth", predictionCol="growth_forecast", maxIter=rounds,
                         maxDepth=max_depth, maxBins=max(32, categories), seed=SPLIT_SEED)
    grown = train.withColumn("growth", _log("final") - F.col(f"log_{EARLY}"))
    return Pipeline(stages=[features, trees]).fit(grown)


def forecast_error(scored: DataFrame) -> DataFrame:
    """Mean difference of logarithms per platform, beside that of the sixth hour taken as forecast."""
    return scored.where("actual IS NOT NULL").groupBy("platform").agg(
        F.count(F.lit(1)).alias("n_series"), F.avg(F.abs(_log("forecast") - _log("actual"))).alias("error"),
        F.avg(F.abs(F.col(f"log_{EARLY}") - _log("actual"))).alias("error_without_growth"))


def news_popularity_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Popularity after two days of every series that is held out or has no final count.

    About 30% of the items are held out, each on all platforms; the model learns from the
    others. The model and the held-out error per platform are written to ``out_dir``.
    """
    out = out_dir or new_output_dir(spark, "news_popularity_forecast")
    rows = early_features(read_table(spark, data_dir, "social_feedback"), read_table(spark, data_dir, "news_items"))
    rows = split_by_key(rows, ["IDLink"], {"held": HELD_SHARE, "train": 1 - HELD_SHARE}, SPLIT_SEED)
    # In an order that depends on the series alone, so that each run fits the same trees.
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.xxhash64(*SERIES)
    rows = checkpoint(rows.repartitionByRange(n, order).sortWithinPartitions(order, *SERIES))
    model = fit_growth(rows.where("part = 'train' AND final IS NOT NULL"))
    model.write().save(f"{out}/model")
    forecast = F.greatest(F.expm1(F.col(f"log_{EARLY}") + F.col("growth_forecast")), F.lit(0.0))
    scored = materialize(model.transform(rows.where("part = 'held' OR final IS NULL")).select(
        *SERIES, F.col("final").alias("actual"), forecast.alias("forecast"), f"log_{EARLY}"), f"{out}/forecasts")
    write_csv_report(forecast_error(scored), f"{out}/errors")
    return scored.drop(f"log_{EARLY}")
