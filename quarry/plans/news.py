"""News item jobs: typed loading, word statistics, top words, co-occurrence, sentiment.

Titles and headlines are counted separately (column ``field``). Topic is exact
text and a NULL topic is a group of its own. Words keep case and punctuation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.scalars import parse_iso_timestamp, time_of_day
from quarry.operators import text as T
from quarry.session import checkpoint, new_output_dir
from quarry.sources.sinks import write_csv_report
from quarry.sources.tables import read_table

FIELDS = ["Title", "Headline"]
TOP_K = 100


def _news(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "news_items")


def typed_news(news: DataFrame) -> DataFrame:
    ts = parse_iso_timestamp("PublishDate")
    return news.select("IDLink", "Title", "Headline", "Source", "Topic", ts.alias("publish_ts"),
                       F.to_date(ts).alias("publish_date"), time_of_day(ts).alias("publish_time"),
                       "SentimentTitle", "SentimentHeadline", "Facebook", "GooglePlus", "LinkedIn")


def news_load_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """News items with a parsed publication time, its date and time of day."""
    return typed_news(_news(spark, data_dir))


def _texts(spark: SparkSession, data_dir: str, keep: list[str]) -> DataFrame:
    return T.field_texts(typed_news(_news(spark, data_dir)), FIELDS, keep=keep)


def _write_lists(spark: SparkSession, counts: DataFrame, name: str, order: list, out_dir: str | None) -> None:
    """One sorted CSV list per field, written in parallel; its order stands for the rank."""
    write_csv_report(counts.orderBy(*order).drop("rank"), out_dir or new_output_dir(spark, name), single_file=False,
                     partition_by=["field"])


def news_word_count(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Term frequency of every word per field over the whole table, ranked."""
    counts = T.rank_words(T.word_count(_texts(spark, data_dir, []), ["field"]), ["field"])
    counts = counts.select("field", "word", "n", "rank")
    _write_lists(spark, counts, "news_word_count", ["field", "rank"], out_dir)
    return counts


def news_word_count_by_topic(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Term frequency per field and topic, ranked within each group."""
    counts = T.rank_words(T.word_count(_texts(spark, data_dir, ["Topic"]), ["field", "Topic"]), ["field", "Topic"])
    counts = counts.select("field", "Topic", "word", "n", "rank")
    _write_lists(spark, counts, "news_word_count_by_topic", ["field", "Topic", "rank"], out_dir)
    return counts


def news_word_count_by_day(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Term frequency per field and publication day, ranked within each day."""
    keys = ["field", "publish_date"]
    counts = T.rank_words(T.word_count(_texts(spark, data_dir, ["publish_date"]), keys), keys)
    counts = counts.select("field", "publish_date", "word", "n", "rank")
    _write_lists(spark, counts, "news_word_count_by_day", ["field", "publish_date", "rank"], out_dir)
    return counts


def news_word_count_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term frequency per field and time of day of publication."""
    keys = ["field", "publish_time"]
    return T.word_count(_texts(spark, data_dir, ["publish_time"]), keys).select(*keys, "word", "n")


def news_word_count_by_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term frequency per field and exact publication timestamp."""
    keys = ["field", "publish_ts"]
    return T.word_count(_texts(spark, data_dir, ["publish_ts"]), keys).select(*keys, "word", "n")


def top_words_per_topic(news: DataFrame, k: int = TOP_K) -> DataFrame:
    texts = T.field_texts(news, FIELDS, keep=["Topic"])
    counts = T.word_count(texts, ["field", "Topic"])
    return T.top_words(counts, ["field", "Topic"], k).select("field", "Topic", "rank", "word", "n")


def news_top_words_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most frequent words of each field and topic."""
    return top_words_per_topic(_news(spark, data_dir))


def cooccurrence(news: DataFrame, match: str, k: int = TOP_K) -> DataFrame:
    top = top_words_per_topic(news, k)
    texts = T.field_texts(news, FIELDS, keep=["Topic"])
    out = T.word_cooccurrence(texts, top, ["field", "Topic"], match=match)
    return out.select("field", "Topic", "word_a", "word_b", F.col("rank_a").cast("int"), F.col("rank_b").cast("int"),
                      "n")


def news_word_cooccurrence(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Top-word co-occurrence per field and topic, counting texts containing both as substrings.

    Each field and topic's matrix is written as CSV, rows in rank order.
    """
    out = checkpoint(cooccurrence(_news(spark, data_dir), "substring"))
    write_matrices(spark, out, out_dir or new_output_dir(spark, "news_cooccurrence"))
    return out


def write_matrices(spark: SparkSession, pairs: DataFrame, path: str) -> None:
    """One k x k matrix per field and topic: a row per word_a, counts in rank_b order."""
    rows = (pairs.groupBy("field", "Topic", "rank_a", "word_a")
            .agg(F.array_sort(F.collect_list(F.struct("rank_b", "n"))).alias("cells"))
            .select("field", F.coalesce("Topic", F.lit("__null__")).alias("topic"), "rank_a", "word_a",
                    F.array_join(F.transform("cells", lambda c: c["n"].cast("string")), " ").alias("counts")))
    write_csv_report(rows.orderBy("field", "topic", "rank_a"), path, single_file=False,
                     partition_by=["field", "topic"])


def news_word_cooccurrence_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-word co-occurrence per field and topic, counting texts with both as whole words."""
    return cooccurrence(_news(spark, data_dir), "token")


def sentiment_by_topic(news: DataFrame) -> DataFrame:
    score = F.col("SentimentTitle") + F.col("SentimentHeadline")
    return news.groupBy("Topic").agg(F.count(score).alias("n_scored"), F.sum(score).alias("sentiment_sum"),
                                     F.avg(score).alias("sentiment_avg"))


def news_sentiment_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum and mean per topic of title score plus headline score."""
    return sentiment_by_topic(_news(spark, data_dir))


def news_distinct_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct words per field, overall and per topic (HyperLogLog++)."""
    texts = T.field_texts(_news(spark, data_dir), FIELDS, keep=["Topic"])
    words = T.explode_words(texts)
    est = F.approx_count_distinct("word", 0.01).alias("n_words_approx")
    overall = words.groupBy("field").agg(est).select("field", F.lit("all").alias("scope"),
                                                     F.lit(None).cast("string").alias("Topic"), "n_words_approx")
    per_topic = words.groupBy("field", "Topic").agg(est).select("field", F.lit("topic").alias("scope"), "Topic",
                                                                "n_words_approx")
    return overall.unionByName(per_topic)


# SQL (DuckDB) stating the expected results.
_WORDS_SQL = """
WITH typed AS (
  SELECT *, CASE WHEN regexp_matches(PublishDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
                 THEN try_strptime(PublishDate, '%Y-%m-%d %H:%M:%S') END AS publish_ts
  FROM news_items),
texts AS (
  SELECT 'Title' AS field, Topic, publish_ts, Title AS text FROM typed
  UNION ALL SELECT 'Headline', Topic, publish_ts, Headline FROM typed),
words AS (
  SELECT field, Topic, publish_ts, CAST(publish_ts AS DATE) AS publish_date,
         strftime(publish_ts, '%H:%M:%S') AS publish_time, unnest(string_split(text, ' ')) AS word
  FROM texts WHERE text IS NOT NULL)
"""

WORD_COUNT_SQL = _WORDS_SQL + """
SELECT field, word, n, CAST(row_number() OVER (PARTITION BY field ORDER BY n DESC, word) AS INTEGER) AS rank
FROM (SELECT field, word, count(*) AS n FROM words GROUP BY field, word)
"""

WORD_COUNT_BY_TOPIC_SQL = _WORDS_SQL + """
SELECT field, Topic, word, n,
       CAST(row_number() OVER (PARTITION BY field, Topic ORDER BY n DESC, word) AS INTEGER) AS rank
FROM (SELECT field, Topic, word, count(*) AS n FROM words GROUP BY field, Topic, word)
"""

WORD_COUNT_BY_DAY_SQL = _WORDS_SQL + """
SELECT field, publish_date, word, n,
       CAST(row_number() OVER (PARTITION BY field, publish_date ORDER BY n DESC, word) AS INTEGER) AS rank
FROM (SELECT field, publish_date, word, count(*) AS n FROM words GROUP BY field, publish_date, word)
"""

WORD_COUNT_BY_TIME_SQL = _WORDS_SQL + """
SELECT field, publish_time, word, count(*) AS n FROM words GROUP BY field, publish_time, word
"""

WORD_COUNT_BY_TIMESTAMP_SQL = _WORDS_SQL + """
SELECT field, publish_ts, word, count(*) AS n FROM words GROUP BY field, publish_ts, word
"""

_TOP_SQL = _WORDS_SQL + """,
top AS (
  SELECT field, Topic, CAST(rank AS INTEGER) AS rank, word, n FROM (
    SELECT field, Topic, word, n, row_number() OVER (PARTITION BY field, Topic ORDER BY n DESC, word) AS rank
    FROM (SELECT field, Topic, word, count(*) AS n FROM words GROUP BY field, Topic, word))
  WHERE rank <= 100)
"""

TOP_WORDS_PER_TOPIC_SQL = _TOP_SQL + "SELECT field, Topic, rank, word, n FROM top"

_COOC_SQL = _TOP_SQL + """,
docs AS (SELECT row_number() OVER () AS doc, field, Topic, text FROM texts WHERE text IS NOT NULL),
found AS (
  SELECT d.doc, t.field, t.Topic, t.word FROM docs d JOIN top t
    ON d.field = t.field AND d.Topic IS NOT DISTINCT FROM t.Topic AND {match}),
pairs AS (
  SELECT a.field, a.Topic, a.word AS word_a, b.word AS word_b, count(*) AS n
  FROM found a JOIN found b ON a.doc = b.doc GROUP BY ALL)
SELECT a.field, a.Topic, a.word AS word_a, b.word AS word_b, a.rank AS rank_a, b.rank AS rank_b,
       CAST(coalesce(p.n, 0) AS BIGINT) AS n
FROM top a JOIN top b ON a.field = b.field AND a.Topic IS NOT DISTINCT FROM b.Topic
LEFT JOIN pairs p ON p.field = a.field AND p.Topic IS NOT DISTINCT FROM a.Topic
  AND p.word_a = a.word AND p.word_b = b.word
"""

WORD_COOCCURRENCE_SQL = _COOC_SQL.replace("{match}", "contains(d.text, t.word)")
WORD_COOCCURRENCE_TOKENS_SQL = _COOC_SQL.replace("{match}", "list_contains(string_split(d.text, ' '), t.word)")

SENTIMENT_BY_TOPIC_SQL = """
SELECT Topic, count(SentimentTitle + SentimentHeadline) AS n_scored,
       sum(SentimentTitle + SentimentHeadline) AS sentiment_sum,
       avg(SentimentTitle + SentimentHeadline) AS sentiment_avg
FROM news_items GROUP BY Topic
"""

LOAD_TYPED_SQL = """
WITH t AS (
  SELECT *, CASE WHEN regexp_matches(PublishDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
                 THEN try_strptime(PublishDate, '%Y-%m-%d %H:%M:%S') END AS publish_ts
  FROM news_items)
SELECT IDLink, Title, Headline, Source, Topic, publish_ts, CAST(publish_ts AS DATE) AS publish_date,
       strftime(publish_ts, '%H:%M:%S') AS publish_time, SentimentTitle, SentimentHeadline,
       Facebook, GooglePlus, LinkedIn
FROM t
"""


def feedback_news_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole news batch job: word lists, popularity lines, sentiment and co-occurrence matrices.

    Every output is written below one folder; the result lists each output with
    its path and row count (counted from what was written).
    """
    from quarry.plans import feedback

    out_dir = out_dir or new_output_dir(spark, "news_report")
    outputs = {
        "word_count": news_word_count(spark, data_dir, out_dir=f"{out_dir}/word_count"),
        "word_count_by_topic": news_word_count_by_topic(spark, data_dir, out_dir=f"{out_dir}/word_count_by_topic"),
        "word_count_by_day": news_word_count_by_day(spark, data_dir, out_dir=f"{out_dir}/word_count_by_day"),
        "popularity_by_hour": feedback.feedback_popularity_by_hour(spark, data_dir,
                                                                   out_dir=f"{out_dir}/popularity_by_hour"),
        "popularity_by_day": feedback.feedback_popularity_by_day(spark, data_dir,
                                                                 out_dir=f"{out_dir}/popularity_by_day"),
        "cooccurrence": news_word_cooccurrence(spark, data_dir, out_dir=f"{out_dir}/cooccurrence"),
    }
    sentiment = news_sentiment_by_topic(spark, data_dir)
    write_csv_report(sentiment, f"{out_dir}/sentiment", order_by=["Topic"])
    rows = [(name, f"{out_dir}/{name}", df.count()) for name, df in outputs.items()]
    rows.append(("sentiment", f"{out_dir}/sentiment", spark.read.option("header", True).csv(f"{out_dir}/sentiment")
                 .count()))
    return spark.createDataFrame(rows, "output string, path string, n_rows bigint")
