"""The topic classifier and the popularity forecast of news items."""

import math
from collections import Counter, defaultdict

import pytest
from conftest import data_dir

from quarry.plans import popularity, topics

# Made-up news items for the test: ties, an empty text, null texts and words in odd letters.
ITEMS = [(1, "sun", "Bright sun, bright day", None), (2, "sun", "Day of SUN", "warm"), (3, "rain", "rain rain", "wet day"),
         (4, "rain", "", None), (5, "fog", "Nebel über Köln", "grey"), (6, "rain", "wet", "wet Köln")]
QUESTIONS = [(11, "sun", "bright warm", None), (12, "fog", None, None), (13, "fog", "KÖLN nebel", ""),
             (14, "rain", "unheard words", "only"), (15, "rain", "wet wet day", "rain")]
FIELDS = "IDLink long, Topic string, Title string, Headline string"


def words_of(item):
    text = " ".join(t for t in item[2:] if t).lower()
    return "".join(c if c.isalnum() else " " for c in text).split()


def test_predictions_equal_plain_naive_bayes(spark, scratch):
    counts, items = defaultdict(Counter), Counter(i[1] for i in ITEMS)
    for item in ITEMS:
        counts[item[1]].update(words_of(item))
    vocabulary = {w for c in counts.values() for w in c}

    def score(topic, item):
        total = counts[topic].total() + len(vocabulary)
        return math.log(items[topic] / len(ITEMS)) + sum(
            math.log((counts[topic][w] + 1) / total) for w in words_of(item) if w in vocabulary)

    model = topics.fit_topics(topics.item_words(spark.createDataFrame(ITEMS, FIELDS)), f"{scratch}/topic-model")
    assert {r.word for r in model[1].collect()} == vocabulary
    got = topics.predict_topics(topics.item_words(spark.createDataFrame(QUESTIONS, FIELDS)), *model).collect()
    assert {r.IDLink: r.prediction for r in got} == {
        q[0]: max(sorted(items), key=lambda t: score(t, q)) for q in QUESTIONS}


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_topics_of_held_out_items(spark, scale):
    items = spark.read.parquet(f"{data_dir(scale)}/news_items.parquet").select("IDLink", "Topic").distinct().collect()
    rows = topics.news_topic_classifier(spark, data_dir(scale)).collect()
    assert {(r.IDLink, r.Topic) for r in rows} <= {(r.IDLink, r.Topic) for r in items}
    assert len({r.IDLink for r in rows}) == len(rows) and 0.2 * len(items) < len(rows) < 0.4 * len(items)
    assert {r.prediction for r in rows} <= {r.Topic for r in items}
    right = sum(r.Topic == r.prediction for r in rows) / len(rows)
    assert right >= (0.68 if len(items) >= 3000 else 0.5)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecast_beats_the_sixth_hour(spark, scratch, scale):
    feedback = spark.read.parquet(f"{data_dir(scale)}/social_feedback.parquet").distinct().collect()
    series = {(*r.source_file.removesuffix(".csv").split("_", 1), r.IDLink): r for r in feedback if r.TS18 >= 0}
    out = f"{scratch}/forecast-{scale}"
    rows = {(r.platform, r.topic, r.IDLink): r for r in popularity.news_popularity_forecast(
        spark, data_dir(scale), out).collect()}
    held = {k[2] for k, r in rows.items() if r.actual is not None}
    assert set(rows) == {k for k, r in series.items() if k[2] in held or r.TS144 < 0}
    assert all(r.forecast >= 0 and r.actual == (series[k].TS144 if series[k].TS144 >= 0 else None) for k, r in rows.items())
    known = [(r.forecast, r.actual, series[k].TS18) for k, r in rows.items() if r.actual is not None]
    error = sum(abs(math.log1p(f) - math.log1p(a)) for f, a, _ in known)
    assert error <= 0.65 * sum(abs(math.log1p(s) - math.log1p(a)) for _, a, s in known)
    report = spark.read.csv(f"{out}/errors", header=True, inferSchema=True).collect()
    assert sum(r.n_series for r in report) == len(known)
    assert sum(r.n_series * r.error for r in report) == pytest.approx(error)


def test_early_features_leave_out_the_answer(spark):
    wide = {f"TS{s}": -1 if s < 4 else s for s in range(1, 145)}
    rows = [{"source_file": "Facebook_Economy.csv", "IDLink": 1, **wide}] * 2
    rows += [{"source_file": "LinkedIn_Economy.csv", "IDLink": 2, **wide, "TS144": -1},
             {"source_file": "LinkedIn_Economy.csv", "IDLink": 3, **wide, "TS18": -1}]
    news = spark.createDataFrame([(1, "made-up title", "2025-01-01 10:00:00", 0.5, -0.5, 99)],
                                 "IDLink long, Title string, PublishDate string, SentimentTitle double, "
                                 "SentimentHeadline double, Facebook int")
    got = {r.IDLink: r for r in popularity.early_features(spark.createDataFrame(rows), news).collect()}
    assert set(got) == {1, 2} and got[1].final == 144 and got[2].final is None
    assert (got[1].log_1, got[1].log_18, got[1].hour) == (0.0, pytest.approx(math.log(19)), 10.0)
    assert got[2].hour == -1.0 and got[2].title_length == 0.0
    assert "Facebook" not in popularity.early_features(spark.createDataFrame(rows), news).columns
