"""Preparing a corpus for training: clear languages, no near copies, no benchmarks, no personal data, packed.

Every stage takes ``(spark, docs, data_dir)`` and returns a table that is written
before the next one reads it. All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import decontamination, language_id, packing, pii, simhash
from quarry.session import materialize, new_output_dir
from quarry.sources.tables import read_table


def keep_clear_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops texts without a letter and those between two languages."""
    return language_id.keep_identified(docs, language_id.fit_languages(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves the document with the smallest id of each near-duplicate group."""
    return simhash.one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark text, also with other numbers or names."""
    return decontamination.without_benchmark(docs, read_table(spark, data_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data by their kind and brings ``n_chars`` up to date."""
    masked = pii.mask_personal_data(docs, pii.fit_spans(pii.labelled_windows(docs)))
    return masked.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places the tokens of all documents in sequences of 4096."""
    return packing.pack(packing.token_pieces(docs, packing.tokenizer_text()))


STAGES = [
    ("language_id", keep_clear_languages),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to ``documents`` and returns where each piece of what is left lies."""
    docs = read_table(spark, data_dir, "documents")
    folder = new_output_dir(spark, "corpus")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"{folder}/{name}")
    return docs
