"""Tagged wire articles: records between '<REUTERS' and '</REUTERS>'.

Two entry points share one record parser: ``parse_articles`` splits a table of
(file_name, content) rows, and ``read_tagged_corpus`` reads raw files of a
folder tree with the opening tag as line separator, so a large file is split
across tasks instead of held as one string. Parsing is pure Spark SQL
(regular expressions and array functions), no Python per record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.scalars import clean_text, decode_entities

OPENING_TAG, CLOSING_TAG = "<REUTERS", "</REUTERS>"


def _inner(record: Column, tag: str) -> Column:
    return F.regexp_extract(record, rf"(?s)<{tag}>(.*?)</{tag}>", 1)


def has_element(record: Column, tag: str) -> Column:
    """Whether a record holds a start and an end tag of this name."""
    return record.rlike(rf"(?s)<{tag}>.*?</{tag}>")


def _d_values(record: Column, tag: str) -> Column:
    block = F.regexp_extract(record, rf"(?s)<{tag}>(.*?)</{tag}>", 1)
    return F.regexp_extract_all(block, F.lit(r"(?s)<D>(.*?)</D>"), F.lit(1))


def parse_records(df: DataFrame, record_col: str = "record", keep: tuple[str, ...] = ("file_name",)) -> DataFrame:
    """One article per record text: newid, date, cleaned title and body, topics, places.

    ``record_col`` holds text that starts somewhere before a '<REUTERS' tag; text
    before the tag (and records without one) is ignored.
    """
    start = F.locate("<REUTERS", F.col(record_col))
    rec = F.substring(F.col(record_col), start, F.lit(1 << 30))
    framed = df.where(start > 0).select(*keep, rec.alias("__rec"))
    r = F.col("__rec")
    head = F.regexp_extract(r, r"^<REUTERS([^>]*)>", 1)
    newid = F.regexp_extract(head, r'NEWID="([0-9]+)"', 1)
    return framed.select(
        F.when(newid != "", newid.try_cast("long")).alias("newid"),
        *keep,
        F.when(has_element(r, "DATE"), _inner(r, "DATE")).alias("date_text"),
        F.when(has_element(r, "TITLE"), clean_text(decode_entities(_inner(r, "TITLE")))).alias("title"),
        F.when(has_element(r, "BODY"), clean_text(decode_entities(_inner(r, "BODY")))).otherwise(F.lit("")).alias("body"),
        _d_values(r, "TOPICS").alias("topics"),
        _d_values(r, "PLACES").alias("places"),
    )


def parse_articles(files: DataFrame, content_col: str = "content") -> DataFrame:
    """Splits each file's content at the closing tag and parses every record.

    Each file is one row, so one task handles one file; the articles are then
    spread evenly by id for the heavy per-article work downstream.
    """
    pieces = F.split(F.col(content_col), CLOSING_TAG, -1)
    closed = F.slice(pieces, 1, F.greatest(F.size(pieces) - 1, F.lit(0)))  # text after the last tag is no record
    pieces = files.select("file_name", F.explode(closed).alias("record"))
    return parse_records(pieces)


def read_tagged_corpus(spark: SparkSession, folder: str, glob: str = "*.sgm",
                       encoding: str = "UTF-8") -> DataFrame:
    """Reads every matching file below ``folder`` and parses its articles.

    Files are cut at the opening tags while they are read, so several tasks share a
    large file and none holds more than one article at a time. Text outside of
    articles, and an article that never ends, are left out. Raw bytes are decoded
    with ``encoding`` (``ISO-8859-1`` for Latin-1 files).
    """
    raw = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
           .option("lineSep", OPENING_TAG).text(folder))
    piece = F.decode(F.col("value").cast("binary"), encoding)
    record = F.concat(F.lit(OPENING_TAG), F.substring_index(piece, CLOSING_TAG, 1))
    closed = raw.where(F.col("value").contains(CLOSING_TAG))
    return parse_records(closed.select(F.col("_metadata.file_name").alias("file_name"), record.alias("record")))
