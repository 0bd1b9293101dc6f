"""Judging web addresses by a list of hosts and folders.

A blocked Bloom filter of the list turns away almost every address that no entry
fits; what passes meets the list itself in an exact join, so a false positive of
the filter never reaches the result.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

#: Entries and what they say of addresses on their host, its subdomains and below their folder.
RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
MAX_BLOCKS = 1 << 17
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def _bits(site: Column, folder: Column, blocks: int) -> tuple[Column, Column]:
    """Block of an entry, and its four bits there."""
    h = F.xxhash64(site, folder)
    mask = F.lit(0).cast("long")
    for k in range(4):
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"),
                                              F.shiftrightunsigned(h, 40 + 6 * k).bitwiseAND(F.lit(63)).cast("int")))
    return F.pmod(h.bitwiseAND(F.lit((1 << 40) - 1)), F.lit(blocks)).cast("int"), mask


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    ``rules`` has ``rule`` (host and folder, ending in a slash) and ``verdict``.
    A rule fits its host and all subdomains if the path starts with its folder;
    the longest wins, and of equally long ones that with the longer host. Where
    none fits, or the address is null or has no ``://``, ``rule`` is null and the
    verdict is ``default``. Repeated rows are judged alike; columns of ``pages``
    that have the name of a result column are replaced.

    The filter holds 16 bits an entry up to ``MAX_BLOCKS`` words (1 MB); a longer
    list lets more false positives through to the join, nothing else.
    """
    entries = rules.select(
        F.substring_index("rule", "/", 1).alias("site"), F.expr("substring(rule, instr(rule, '/'))").alias("folder"),
        F.col("rule").alias("found"), F.col("verdict").alias("says")).where("rule like '%/'").dropDuplicates(["found"])
    slashes = F.size(F.split("folder", "/", -1)) - 1
    labels = F.size(F.split("site", r"\.", -1))
    number, depth, width = entries.agg(F.count("*"), F.max(slashes), F.max(labels)).first()
    blocks = min(MAX_BLOCKS, max(1, number // 4))
    block, mask = _bits(F.col("site"), F.col("folder"), blocks)
    words = [0] * blocks
    for k, word in entries.groupBy(block).agg(F.bit_or(mask)).collect():
        words[k] = word
    bloom = F.from_json(F.lit(json.dumps(words)), "array<bigint>")

    host, path = host_and_path(F.col(url_col))
    own = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    judged = pages.select(*own, host.alias("host"), path.alias("path"))
    parts, steps = F.split("host", r"\.", -1), F.split("path", "/", -1)
    longest, deepest = F.least(F.size(parts), F.lit(width or 0)), F.least(F.size(steps) - 1, F.lit(depth or 0))
    site = F.explode(F.when(longest > 0, F.transform(
        F.sequence(F.lit(1), longest), lambda n: F.array_join(F.slice(parts, -n, n), "."))))
    folder = F.explode(F.when(deepest > 0, F.transform(
        F.sequence(F.lit(1), deepest), lambda n: F.concat(F.array_join(F.slice(steps, 1, n), "/"), F.lit("/")))))
    block, mask = _bits(F.col("site"), F.col("folder"), blocks)
    hits = (judged.select("host", "path").distinct().select("host", "path", site.alias("site"))
            .select("*", folder.alias("folder")).where(F.get(bloom, block).bitwiseAND(mask) == mask))
    best = (hits.join(entries, ["site", "folder"]).groupBy("host", "path")
            .agg(F.max(F.struct(F.length("found"), F.length("site"), "found", "says")).alias("best")))
    return (judged.join(best, ["host", "path"], "left")
            .select(*own, "host", "path", F.col("best.found").alias("rule"),
                    F.coalesce("best.says", F.lit(default)).alias("verdict")))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, spark.createDataFrame(RULES, "rule string, verdict string")).drop("url")


JUDGED_PAGES_SQL = """
WITH parts AS (
  SELECT page_id, translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path
  FROM (SELECT page_id, CASE WHEN instr(url, '://') > 0 THEN substr(url, instr(url, '://') + 3) ELSE '' END AS rest FROM pages)),
rules(site, folder, says) AS (VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
  ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow'))
SELECT page_id, host, path,
  (SELECT site || folder FROM rules WHERE (host = site OR ends_with(host, '.' || site)) AND starts_with(path, folder)
   ORDER BY length(site || folder) DESC LIMIT 1) AS rule,
  coalesce((SELECT says FROM rules WHERE (host = site OR ends_with(host, '.' || site)) AND starts_with(path, folder)
   ORDER BY length(site || folder) DESC LIMIT 1), 'allow') AS verdict
FROM parts
"""
