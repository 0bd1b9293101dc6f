import zlib

import pytest
from conftest import assert_same_rows, data_dir
from quarry.plans import articles as A
from quarry.sources.tagged import parse_articles


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (A.articles_parse, A.ARTICLES_PARSE_SQL),
    (A.article_tokens, A.ARTICLE_TOKENS_SQL),
    (A.article_regex_tokens, A.ARTICLE_REGEX_TOKENS_SQL),
])
def test_matches_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), sql, folder)


def test_parse_small_record(spark):
    content = ('<!DOCTYPE x>\n<REUTERS NEWID="1"><TOPICS><D>grain</D></TOPICS><PLACES><D>usa</D></PLACES>\n'
               '<TITLE>Harvest &amp;lt; up</TITLE><BODY>Wheat  output\n rose.&#3;</BODY></REUTERS>\n'
               '<REUTERS NEWID="2"><TOPICS></TOPICS><TEXT>no body</TEXT></REUTERS>\ntrailing')
    files = spark.createDataFrame([("a.sgm", content)], "file_name string, content string")
    rows = {r.newid: r for r in parse_articles(files).collect()}
    assert rows[1].topics == ["grain"] and rows[1].places == ["usa"]
    assert rows[1].body == "Wheat output rose." and rows[1].title == "Harvest &lt; up"
    assert rows[2].title is None and rows[2].body == "" and rows[2].topics == []


def _brute_pairs(sets, limit):
    ids = sorted(sets)
    out = {}
    for x in range(len(ids)):
        for y in range(x + 1, len(ids)):
            a, b = set(sets[ids[x]]), set(sets[ids[y]])
            d = 1 - len(a & b) / len(a | b)
            if 0 < d < limit:
                out[(ids[x], ids[y])] = d
    return out


def test_similar_pairs_recall_against_brute_force(spark):
    folder = data_dir("sf0.01")
    sets = {r.newid: r.shingles for r in A.shingled(spark, folder).collect() if r.shingles}
    want = _brute_pairs(sets, 0.6)
    got = {(r.newid_a, r.newid_b): r.distance for r in A.article_similar_pairs(spark, folder).collect()}
    assert all(0 < d < 0.6 for d in got.values())
    for pair, d in got.items():
        assert pair in want and abs(want[pair] - d) < 1e-12
    assert len(want) > 0 and len(got) >= 0.9 * len(want)


def test_neighbors_exact_and_approx(spark):
    folder = data_dir("sf0.01")
    sets = {r.newid: r.shingles for r in A.shingled(spark, folder).collect() if r.shingles}
    key = min(sets)
    a = set(sets[key])
    dist = sorted((1 - len(a & set(s)) / len(a | set(s)), i) for i, s in sets.items() if i != key)[:100]
    exact = A.article_neighbors_exact(spark, folder, key).orderBy("rank").collect()
    assert [(r.newid) for r in exact] == [i for _, i in dist]
    assert all(abs(r.distance - d) < 1e-12 for r, (d, _) in zip(exact, dist))
    approx = {r.newid: r.distance for r in A.article_neighbors_approx(spark, folder, key).collect()}
    close = [i for d, i in dist if d < 0.6]
    assert all(abs(approx[i] - d) < 1e-12 for d, i in dist if i in approx)
    assert sum(1 for i in close if i in approx) >= 0.9 * len(close)


def test_minhash_signature_shape(spark):
    folder = data_dir("sf0.001")
    sig = A.article_minhash_signatures(spark, folder).collect()
    assert sig and all(len(r.signature) == 5 and all(v is not None for v in r.signature) for r in sig)
