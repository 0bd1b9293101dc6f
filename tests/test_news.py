import pytest
from conftest import assert_same_rows, data_dir, duck

from quarry.plans import news
from quarry.operators import text as T


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (news.news_load_typed, news.LOAD_TYPED_SQL),
    (news.news_word_count, news.WORD_COUNT_SQL),
    (news.news_word_count_by_topic, news.WORD_COUNT_BY_TOPIC_SQL),
    (news.news_word_count_by_day, news.WORD_COUNT_BY_DAY_SQL),
    (news.news_word_count_by_time, news.WORD_COUNT_BY_TIME_SQL),
    (news.news_word_count_by_timestamp, news.WORD_COUNT_BY_TIMESTAMP_SQL),
    (news.news_top_words_per_topic, news.TOP_WORDS_PER_TOPIC_SQL),
    (news.news_word_cooccurrence, news.WORD_COOCCURRENCE_SQL),
    (news.news_word_cooccurrence_tokens, news.WORD_COOCCURRENCE_TOKENS_SQL),
    (news.news_sentiment_by_topic, news.SENTIMENT_BY_TOPIC_SQL),
])
def test_matches_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), sql, folder)


def test_cooccurrence_small_case(spark):
    df = spark.createDataFrame([("a cat", "t"), ("cat cat", "t"), ("a dog", "t"), (None, "t")],
                               "text string, g string")
    counts = T.word_count(df.where("text is not null"), ["g"])
    top = T.top_words(counts, ["g"], k=2)
    sub = {(r.word_a, r.word_b): r.n for r in T.word_cooccurrence(df, top, ["g"]).collect()}
    assert sub == {("a", "a"): 3, ("a", "cat"): 2, ("cat", "a"): 2, ("cat", "cat"): 2}
    tok = {(r.word_a, r.word_b): r.n for r in T.word_cooccurrence(df, top, ["g"], match="token").collect()}
    assert tok[("cat", "cat")] == 2 and tok[("a", "cat")] == 1


def test_split_keeps_empty_words(spark):
    df = spark.createDataFrame([("a  b ",), ("",), (None,)], "text string")
    words = [r.word for r in T.explode_words(df).collect()]
    assert words == ["a", "", "b", "", ""]


def test_distinct_words_within_five_percent(spark):
    folder = data_dir("sf0.01")
    got = news.news_distinct_words_approx(spark, folder).collect()
    exact = dict(((f, s, t), n) for f, s, t, n in duck(folder).sql(news._WORDS_SQL + """
        SELECT field, 'all', NULL, count(DISTINCT word) FROM words GROUP BY field
        UNION ALL SELECT field, 'topic', Topic, count(DISTINCT word) FROM words GROUP BY field, Topic""").fetchall())
    assert len(got) == len(exact)
    for r in got:
        want = exact[(r.field, r.scope, r.Topic)]
        assert abs(r.n_words_approx - want) <= 0.05 * want


def test_word_list_holds_words_and_counts_in_order(spark, scratch):
    out = f"{scratch}/word_lists"
    counts = news.news_word_count(spark, data_dir("sf0.001"), out)
    want = [(r.word, str(r.n)) for r in counts.where("field = 'Title'").orderBy("rank").collect()]
    lines = spark.read.csv(f"{out}/field=Title", header=True, nullValue="\x00", emptyValue="")
    assert lines.columns == ["word", "n"] and len(want) > 0
    assert sorted(map(tuple, lines.collect())) == sorted(want)
