"""Wire-article jobs: parsing, tokens, shingle sets, MinHash and similarity search.

Articles are parsed once per job from the raw file table, then spread by id
across tasks (one file is one row, so a file's articles start in one task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import similarity as S
from quarry.operators import text as T
from quarry.operators.near_duplicates import near_duplicate_groups
from quarry.session import materialize, new_output_dir
from quarry.sources.sinks import write_csv_report, write_text_lines
from quarry.sources.tables import read_table
from quarry.sources.tagged import parse_articles

NEIGHBORS = 100
MAX_DISTANCE = 0.6


def articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed articles, spread by id and written as a compressed table.

    Parsing runs once; the table is also a hard boundary, so the optimizer
    can never fold the parsing expressions into later steps.
    """
    parsed = parse_articles(read_table(spark, data_dir, "sgml_files"))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return materialize(parsed.repartition(n, "newid"), new_output_dir(spark, "articles"))


def articles_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per article: newid, file, date text, cleaned title and body, topics, places."""
    return parse_articles(read_table(spark, data_dir, "sgml_files")).select(
        "newid", "file_name", "date_text", "title", "body", "topics", "places")


def article_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased white-space tokens of every body, with their number."""
    toks = T.tokenize(articles(spark, data_dir), "body")
    return toks.select("newid", "tokens", F.size("tokens").alias("n_tokens"))


def article_regex_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased body tokens split at every non-word character, empty pieces dropped."""
    toks = T.regex_tokenize(articles(spark, data_dir), "body")
    return toks.select("newid", "tokens", F.size("tokens").alias("n_tokens"))


def shingled(spark: SparkSession, data_dir: str) -> DataFrame:
    """(newid, shingles) for every article; sets are made from the texts when read, as they take far more room."""
    return S.shingle_table(articles(spark, data_dir), "newid", "body")


def article_shingles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hashed 5-byte shingle set of every body; the sets are also written as text lines."""
    sets = shingled(spark, data_dir).select("newid", "shingles", F.size("shingles").alias("n_shingles"))
    line = F.concat(F.col("newid").cast("string"), F.lit("\t"), F.array_join(F.col("shingles").cast("array<string>"),
                                                                             " "))
    write_text_lines(sets, out_dir or new_output_dir(spark, "article_shingles"), line)
    return sets


def article_minhash_signatures(spark: SparkSession, data_dir: str, num_hashes: int = 5,
                               seed: int = 2024) -> DataFrame:
    """Five-value MinHash signature of each non-empty shingle set, with the article id."""
    return S.minhash_signatures(shingled(spark, data_dir), "newid", "shingles", num_hashes=num_hashes, seed=seed)


def _texts(parsed: DataFrame) -> DataFrame:
    """Ids and the bytes of the bodies, from which shingle sets are made where they are needed."""
    return parsed.select("newid", F.encode("body", "UTF-8").alias("text"))


def article_similar_pairs(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          max_distance: float = MAX_DISTANCE) -> DataFrame:
    """All article pairs with 0 < Jaccard distance < 0.6, found by LSH banding; pairs also written as lines."""
    pairs = S.similarity_join(_texts(articles(spark, data_dir)), "newid", "text", max_distance=max_distance,
                              set_of=S.shingle_hasher())
    pairs = pairs.where(F.col("distance") > 0).select(F.col("id_a").alias("newid_a"), F.col("id_b").alias("newid_b"),
                                                      "distance")
    out = out_dir or new_output_dir(spark, "article_similar_pairs")
    pairs.write.parquet(f"{out}/table")
    result = spark.read.parquet(f"{out}/table")
    line = F.concat_ws("\t", F.col("newid_a").cast("string"), F.col("newid_b").cast("string"),
                       F.col("distance").cast("string"))
    write_text_lines(result, f"{out}/lines", line)
    return result


def article_near_duplicate_clusters(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                    max_distance: float = MAX_DISTANCE) -> DataFrame:
    """The group of near copies of every article, and whether it is the one to keep.

    The articles to keep are written to ``<out_dir>/corpus``.
    """
    out = out_dir or new_output_dir(spark, "article_near_duplicates")
    parsed = articles(spark, data_dir)
    groups = near_duplicate_groups(_texts(parsed), "newid", "text", max_distance, set_of=S.shingle_hasher())
    groups = materialize(groups.withColumn("keep", F.col("newid") == F.col("cluster_id")), f"{out}/groups")
    parsed.join(groups.where("keep"), "newid", "left_semi").write.parquet(f"{out}/corpus")
    return groups


def _key_set(sets: DataFrame, key_newid: int | None) -> tuple[int | None, list[int]]:
    """The key article's id and set; by default the lowest id with a non-empty set."""
    present = sets.where(F.size("shingles") > 0)
    if key_newid is None:
        first = present.agg(F.min("newid").alias("k")).collect()[0].k
        if first is None:
            return None, []
        key_newid = first
    row = present.where(F.col("newid") == key_newid).select("shingles").limit(1).collect()
    return key_newid, (list(row[0].shingles) if row else [])


def article_neighbors_exact(spark: SparkSession, data_dir: str, key_newid: int | None = None,
                            k: int = NEIGHBORS) -> DataFrame:
    """The k nearest articles to a key article by Jaccard distance, from a full scan."""
    sets = shingled(spark, data_dir)
    key, key_set = _key_set(sets, key_newid)
    if not key_set:
        return spark.createDataFrame([], "rank int, newid bigint, distance double")
    return S.exact_neighbors(sets, "newid", "shingles", key_set, key, k)


def article_neighbors_approx(spark: SparkSession, data_dir: str, key_newid: int | None = None,
                             k: int = NEIGHBORS, out_dir: str | None = None) -> DataFrame:
    """Up to k near articles sharing an LSH bucket with the key; ids also written as CSV."""
    sets = shingled(spark, data_dir)
    key, key_set = _key_set(sets, key_newid)
    if not key_set:
        return spark.createDataFrame([], "rank int, newid bigint, distance double")
    result = S.approx_neighbors(sets, "newid", "shingles", key_set, key, k)
    write_csv_report(result, out_dir or new_output_dir(spark, "article_neighbors"), order_by=["rank"])
    return result


# SQL (DuckDB) stating the expected results: the same parsing rule, record by record.
ARTICLES_SQL = r"""
WITH pieces AS (
  SELECT file_name, unnest(string_split(content, '</REUTERS>')) AS piece FROM sgml_files),
recs AS (
  SELECT file_name, substr(piece, strpos(piece, '<REUTERS')) AS r FROM pieces WHERE strpos(piece, '<REUTERS') > 0),
raw AS (
  SELECT file_name,
    CAST(NULLIF(regexp_extract(regexp_extract(r, '^<REUTERS([^>]*)>', 1), 'NEWID="([0-9]+)"', 1), '') AS BIGINT)
      AS newid,
    CASE WHEN regexp_matches(r, '(?s)<DATE>.*?</DATE>') THEN regexp_extract(r, '(?s)<DATE>(.*?)</DATE>', 1) END
      AS date_text,
    CASE WHEN regexp_matches(r, '(?s)<TITLE>.*?</TITLE>') THEN regexp_extract(r, '(?s)<TITLE>(.*?)</TITLE>', 1) END
      AS title_raw,
    CASE WHEN regexp_matches(r, '(?s)<BODY>.*?</BODY>') THEN regexp_extract(r, '(?s)<BODY>(.*?)</BODY>', 1) END
      AS body_raw,
    regexp_extract_all(regexp_extract(r, '(?s)<TOPICS>(.*?)</TOPICS>', 1), '(?s)<D>(.*?)</D>', 1) AS topics,
    regexp_extract_all(regexp_extract(r, '(?s)<PLACES>(.*?)</PLACES>', 1), '(?s)<D>(.*?)</D>', 1) AS places
  FROM recs),
named AS (
  SELECT *,
    replace(replace(replace(replace(title_raw, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', '''') AS t1,
    replace(replace(replace(replace(body_raw, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', '''') AS b1
  FROM raw),
decoded AS (
  SELECT *,
    replace(array_to_string(list_transform(string_split(t1, '&#'), lambda p, i: CASE WHEN i = 1 THEN p
      WHEN regexp_matches(p, '^[0-9]{1,7};') THEN chr(CAST(regexp_extract(p, '^([0-9]+);', 1) AS INTEGER))
        || regexp_replace(p, '^[0-9]+;', '') ELSE '&#' || p END), ''), '&amp;', '&') AS t2,
    replace(array_to_string(list_transform(string_split(b1, '&#'), lambda p, i: CASE WHEN i = 1 THEN p
      WHEN regexp_matches(p, '^[0-9]{1,7};') THEN chr(CAST(regexp_extract(p, '^([0-9]+);', 1) AS INTEGER))
        || regexp_replace(p, '^[0-9]+;', '') ELSE '&#' || p END), ''), '&amp;', '&') AS b2
  FROM named),
articles AS (
  SELECT newid, file_name, date_text,
    trim(regexp_replace(replace(t2, chr(3), ''), '\s+', ' ', 'g')) AS title,
    coalesce(trim(regexp_replace(replace(b2, chr(3), ''), '\s+', ' ', 'g')), '') AS body,
    topics, places
  FROM decoded)
"""

ARTICLES_PARSE_SQL = ARTICLES_SQL + "SELECT newid, file_name, date_text, title, body, topics, places FROM articles"

ARTICLE_TOKENS_SQL = ARTICLES_SQL + """
SELECT newid, string_split(lower(body), ' ') AS tokens, CAST(len(string_split(lower(body), ' ')) AS INTEGER)
  AS n_tokens FROM articles"""

ARTICLE_REGEX_TOKENS_SQL = ARTICLES_SQL + """
SELECT newid, list_filter(string_split_regex(lower(body), '[^a-z0-9_]'), lambda x: x <> '') AS tokens,
  CAST(len(list_filter(string_split_regex(lower(body), '[^a-z0-9_]'), lambda x: x <> '')) AS INTEGER) AS n_tokens
FROM articles"""
