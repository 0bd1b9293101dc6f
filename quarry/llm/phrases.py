"""Phrases of words that stand together more often than their parts suggest.

A phrase of up to four words is counted without listing phrases of every length.
Each word opens one window of four columns: itself and the three words that
follow, padded where its piece of text ends. Only these longest windows are
counted; Spark's ROLLUP over the columns then adds them up to the counts of all
shorter beginnings, and of the whole language.

Most windows of a large corpus are unique, and would all be shuffled. A phrase
can't be frequent if two or three neighbouring words in it are not, so these are
counted first, by hash. Windows are also padded from the first rare run on, which
changes no count that reaches the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.bits import BITS, byte_table, has_bit
from quarry.session import checkpoint
from quarry.sources.tables import read_table

LONGEST = 4
LEAST = 30
COVERED = 80
FIRST = 2000
SCALE = 2_000_000
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
SPACES = b" \t"
TEXT_BYTES = 1 << 22
KIND = np.zeros(256, np.uint8)
KIND[list(SPACES)], KIND[list(PIECE_ENDS)] = 1, 2
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def words_of(texts: list[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of some texts, and for each the number of the piece it stands in."""
    data = LOWER[np.frombuffer(b"\n".join(texts), np.uint8)]
    kind = KIND[data]
    inside = np.r_[False, kind == 0, False]
    start, end = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
    offsets = np.r_[0, np.cumsum(end - start)].astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(offsets), pa.py_buffer(data[kind == 0]))
    return words.dictionary_encode(), np.cumsum(kind == 2)[start] if len(start) else start


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.DictionaryArray, np.ndarray]]:
    """Words and pieces of (language, text) rows, a few megabytes of one language at a time."""
    held: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            held.setdefault(lang, []).append(text.as_py())
            sizes[lang] = sizes.get(lang, 0) + len(held[lang][-1])
            if sizes[lang] >= TEXT_BYTES:
                yield lang, *words_of(held.pop(lang))
                sizes[lang] = 0
    for lang, texts in held.items():
        yield lang, *words_of(texts)


def _runs(lang: str, words: pa.DictionaryArray, piece: np.ndarray, longest: int,
          often: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 2, 3 ... ``longest`` words: which starts can be frequent, and the hashes of all.

    ``often`` has the tables of frequent runs known so far, those of two words first.
    """
    own = np.array([xxhash.xxh3_64_intdigest(w.as_buffer()) for w in words.dictionary], np.uint64)
    own = own[words.indices.to_numpy()]
    mixed, open_ = own ^ np.uint64(xxhash.xxh3_64_intdigest(lang)), np.ones(len(own), bool)
    for size in range(2, min(longest, len(own)) + 1):
        mixed = (mixed[:-1] * np.uint64(0xD6E8FEB86659FD93) + own[size - 1:]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
        open_ = open_[:-1] & open_[1:] & (piece[:len(mixed)] == piece[size - 1:])
        if size - 2 < len(often):
            open_ &= has_bit(often[size - 2], mixed)
        yield open_, mixed


def frequent_runs(texts: DataFrame, least: int, size: int, often: list[np.ndarray]) -> np.ndarray:
    """A packed table of bits, set at the hash of every run of ``size`` words found ``least`` times.

    A rare run can meet a set bit, a frequent one never misses its own.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, piece in _by_language(batches):
            for k, (open_, run) in enumerate(_runs(lang, words, piece, size, often), 2):
                if k == size:
                    run, n = np.unique(run[open_], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(run.view(np.int64)), pa.array(n)], names=["run", "n"])

    found = texts.mapInArrow(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return byte_table(found.select(F.col("run").alias("hash")), BITS, packed=True)


def windows(texts: DataFrame, often: list[np.ndarray], longest: int) -> DataFrame:
    """``lang``, ``w1`` and the words that follow it, and ``n``; columns after the end of a window are empty."""
    names = [f"w{i + 1}" for i in range(longest)]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, piece in _by_language(batches):
            if not len(words):
                continue
            code = words.indices.to_numpy().astype(np.int64) + 1
            lead = np.zeros((longest, len(code)), np.int64)
            lead[0] = code
            for k, (open_, _) in enumerate(_runs(lang, words, piece, longest, often), 1):
                lead[k, :len(open_)] = np.where(open_, code[k:], 0)
            size, key = len(words.dictionary) + 1, lead[0]
            for column in lead[1:]:
                key = np.unique(key, return_inverse=True)[1] * size + column
            _, first, n = np.unique(key, return_index=True, return_counts=True)
            text = pa.concat_arrays([pa.array([""], pa.large_string()), words.dictionary]).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, len(n)), *(text.take(pa.array(column[first])) for column in lead), pa.array(n)],
                names=["lang", *names, "n"])

    return texts.mapInArrow(find, ", ".join(["lang string", *(f"{w} string" for w in names), "n long"]))


def phrase_counts(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, text_col: str = "text",
                  lang_col: str = "lang") -> DataFrame:
    """``lang, size, phrase, f``: all phrases of up to ``longest`` words that occur ``least`` times or more.

    ``phrase`` holds the words joined by spaces. The row of size 0 has the number
    of words of the language. Letters A-Z are lower-cased; a phrase never spans one
    of ``. , ; : ! ?`` or a line end. A null text is empty, a null language ``und``.
    """
    texts = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"),
                        F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"))
    names = [f"w{i + 1}" for i in range(longest)]
    often: list[np.ndarray] = []
    for size in range(2, longest):
        often.append(frequent_runs(texts, least, size, often))
    counted = windows(texts, often, longest).groupBy("lang", *names).agg(F.sum("n").alias("n"))
    sums = counted.rollup("lang", *names).agg(F.sum("n").alias("f"), F.grouping_id().alias("rolled"))
    size = F.lit(longest) - F.length(F.bin("rolled")) * (F.col("rolled") > 0).cast("int")
    last = F.element_at(F.array(F.lit("-"), *names), F.col("size") + 1)
    return (sums.withColumn("size", size)
            .where((F.col("size") >= 0) & (last != "") & ((F.col("size") == 0) | (F.col("f") >= least)))
            .select("lang", "size", F.array_join(F.slice(F.array(*names), 1, F.col("size")), " ").alias("phrase"), "f"))


def _part(phrase: Column, start: Column | int, size: Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), start, size), " ")


def collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, covered: int = COVERED,
                 first: int = FIRST, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``first`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts at its weakest cut, ``n``
    all words of the language; ``score`` is ``a / (l + r)`` in two-millionths, rounded
    down. A phrase goes if a longer one that holds it has ``covered`` percent of its
    occurrences. Repeated rows count each time; an empty table gives an empty result.
    """
    counts = checkpoint(phrase_counts(docs, least, longest, text_col, lang_col))
    found = counts.where("size > 1").withColumnRenamed("f", "a")
    wide = "decimal(20,0)"

    cuts = found.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumn("left", _part(F.col("phrase"), 1, F.col("k"))).withColumn(
        "right", _part(F.col("phrase"), F.col("k") + 1, F.col("size") - F.col("k")))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("f").alias(count)).where("size > 0"),
                         ["lang", side])
    score = F.expr(f"cast(a as {wide}) * {SCALE} div (cast(l as {wide}) + r)")
    weakest = cuts.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "k", "a", "l", "r")).alias("cut"))

    inner = found.where("size > 2").withColumn("k", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
    inner = inner.withColumn("at", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("k") + 1)))
    longer = (inner.select("lang", _part(F.col("phrase"), F.col("at"), F.col("k")).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))

    totals = counts.where("size = 0").select("lang", F.col("f").alias("n"))
    kept = (weakest.join(longer, ["lang", "phrase"], "left")
            .where(F.expr(f"longer is null or cast(longer as {wide}) * 100 < cast(cut.a as {wide}) * {covered}"))
            .select("lang", "phrase", "cut.a", "cut.l", "cut.r", "cut.score"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= first)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n",
                                            F.col("score").cast("long").alias("score"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language of ``documents``."""
    return collocations(read_table(spark, data_dir, "documents"))
