"""Telling a news item's topic from its words: naive Bayes over the whole vocabulary.

The model is a table with one row per word, so the vocabulary may outgrow any
single machine. Fitting and scoring are groupings and one join on the word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import metrics as M
from quarry.operators.relational import split_by_key
from quarry.session import checkpoint, materialize, new_output_dir
from quarry.sources.sinks import write_csv_report
from quarry.sources.tables import read_table

HELD_SHARE = 0.3
SPLIT_SEED = 41
SMOOTHING = 1.0


def item_words(items: DataFrame) -> DataFrame:
    """(IDLink, Topic, word, n): how often each item has each word in title and headline.

    Words are runs of letters and digits, lower-cased. An item without words keeps
    one row, whose word is null.
    """
    text = F.lower(F.concat_ws(" ", "Title", "Headline"))
    words = F.filter(F.split(text, r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return (items.select("IDLink", "Topic", F.explode_outer(words).alias("word"))
            .groupBy("IDLink", "Topic", "word").agg(F.count("word").alias("n")))


def fit_topics(words: DataFrame, out_dir: str, smoothing: float = SMOOTHING) -> tuple[DataFrame, DataFrame]:
    """Fits a multinomial model on the rows of :func:`item_words` and saves it below ``out_dir``.

    Returns two tables. ``topics`` has a row per topic: its name, its ``slot`` from 0 and the
    logarithm of its share of items. ``vocabulary`` has a row per word: for each slot, the
    logarithm of the word's smoothed share of all words of that topic.
    """
    per_topic = words.groupBy("Topic").agg(F.count_distinct("IDLink").alias("items"), F.sum("n").alias("words"))
    topics = sorted(per_topic.where("Topic IS NOT NULL").collect(), key=lambda r: r.Topic)
    if not topics:
        raise ValueError("no training item has a topic")
    known = words.where("word IS NOT NULL AND Topic IS NOT NULL")
    counts = checkpoint(known.groupBy("word").agg(F.array(*[
        F.sum(F.when(F.col("Topic") == t.Topic, F.col("n")).otherwise(0)) for t in topics]).alias("counts")))
    size = counts.count()
    shares = F.array(*[F.log((F.col("counts")[i] + smoothing) / F.lit(t.words + smoothing * size))
                       for i, t in enumerate(topics)])
    total = sum(t.items for t in topics)
    priors = words.sparkSession.createDataFrame(
        [(t.Topic, i, t.items / total) for i, t in enumerate(topics)], "Topic string, slot int, share double")
    return (materialize(priors.select("Topic", "slot", F.log("share").alias("log_share")), f"{out_dir}/topics"),
            materialize(counts.select("word", shares.alias("log_shares")), f"{out_dir}/vocabulary"))


def predict_topics(words: DataFrame, topics: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(IDLink, Topic, prediction) for every item in the rows of :func:`item_words`.

    Words outside the vocabulary say nothing; an item without any known word gets the most
    frequent topic. Ties go to the first topic by name. Spark sends the vocabulary to all
    tasks if it turns out small; otherwise it splits the tasks of very frequent words.
    """
    slots = topics.orderBy("slot").collect()
    sums = [F.sum(F.coalesce(F.col("n") * F.col("log_shares")[t.slot], F.lit(0.0))).alias(f"s{t.slot}") for t in slots]
    scores = words.join(vocabulary, "word", "left").groupBy("IDLink", "Topic").agg(*sums)
    totals = [F.col(f"s{t.slot}") + t.log_share for t in slots]
    best = F.array_max(F.array(*totals))
    names = F.coalesce(*[F.when(total == best, F.lit(t.Topic)) for t, total in zip(slots, totals)])
    return scores.select("IDLink", "Topic", names.alias("prediction"))


def news_topic_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The topic of every held-out news item (about 30%), told from its title and headline.

    Rows with the same IDLink count once. The model, with its vocabulary, the accuracy and
    the confusion matrix on held-out items are written to ``out_dir``.
    """
    out = out_dir or new_output_dir(spark, "news_topic_classifier")
    fields = ["Topic", "Title", "Headline"]
    items = (read_table(spark, data_dir, "news_items").groupBy("IDLink").agg(F.max(F.struct(*fields)).alias("item"))
             .select("IDLink", "item.*"))
    parts = split_by_key(items, ["IDLink"], {"held": HELD_SHARE, "train": 1 - HELD_SHARE}, SPLIT_SEED)
    model = fit_topics(checkpoint(item_words(parts.where("part = 'train'"))), f"{out}/model")
    scored = materialize(predict_topics(item_words(parts.where("part = 'held'")), *model), f"{out}/predictions")
    write_csv_report(M.multiclass_metrics(scored, "Topic", "prediction"), f"{out}/metrics")
    write_csv_report(M.confusion_matrix(scored, "Topic", "prediction"), f"{out}/confusion_matrix")
    return scored
