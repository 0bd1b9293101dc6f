"""Language identification with error-correcting output codes.

Every language has a codeword of -1 and +1. For each bit a logistic classifier on
hashed character trigrams learns to tell the languages with +1 from those with
-1. A text gets the language whose codeword loses least against all bits at once,
so a few wrong bits do no harm; if two codewords are nearly as good, the text is
flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from quarry.llm.samples import held_out, share
from quarry.sources.tables import read_table

BUCKETS = 4096
ROWS_PER_LANGUAGE = 400
UNKNOWN = "und"
AMBIGUOUS_MARGIN = 0.1


def trigram_profile(text: str | None) -> np.ndarray | None:
    """Hashed trigram counts of the lower-cased text, scaled to length 1; None without a letter."""
    if not text or not any(map(str.isalpha, text)):
        return None
    c = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), "<u4")
    h = (c[:-2] * np.uint32(961) + c[1:-1] * np.uint32(31) + c[2:]) * np.uint32(2654435761)
    counts = np.bincount(h >> np.uint32(20), minlength=BUCKETS).astype(np.float32)
    return counts / np.sqrt((counts * counts).sum())


def codewords(classes: int, seed: int = 3) -> np.ndarray:
    """One row of -1 and +1 for each class: all distinct splits of few classes, or else far-apart random ones."""
    if classes <= 5:
        splits = [[1] + [1 if s >> i & 1 else -1 for i in range(classes - 1)] for s in range(2 ** (classes - 1) - 1)]
        return np.array(splits or [[1]]).T
    rng = np.random.default_rng(seed)
    bits = int(np.ceil(10 * np.log2(classes)))
    drawn = [rng.choice([-1, 1], (classes, bits)) for _ in range(200)]
    return max(drawn, key=lambda c: -(c @ c.T - 2 * bits * np.eye(classes)).max())


@dataclass
class LanguageModel:
    """Languages, their codewords, and weights, offsets and reliability of each bit's classifier."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray
    trust: np.ndarray

    def decide(self, text: str | None) -> tuple[str, float, bool]:
        """Language, probability and whether another language is nearly as likely."""
        profile = trigram_profile(text)
        if profile is None or not self.languages:
            return UNKNOWN, 0.0, True
        margins = profile @ self.weights + self.offsets
        loss = (self.trust * np.logaddexp(0, -self.codes * margins)).sum(1)
        order = np.argsort(loss, kind="stable")
        likely = np.exp(loss[order[0]] - loss)
        close = len(order) > 1 and loss[order[1]] - loss[order[0]] < AMBIGUOUS_MARGIN
        return self.languages[order[0]], float(1 / likely.sum()), bool(close)


def fit_bits(profiles: np.ndarray, labels: np.ndarray, languages: list[str], steps: int = 300) -> LanguageModel:
    """Fits the classifiers of all bits together, languages weighing the same."""
    codes = codewords(len(languages))
    target = codes[labels].astype(np.float32)
    weight = (1 / np.bincount(labels, minlength=len(languages))[labels] / len(languages)).astype(np.float32)[:, None]
    w = np.zeros((BUCKETS, codes.shape[1]), np.float32)
    b = np.zeros(codes.shape[1], np.float32)
    pace_w, pace_b = np.zeros_like(w), np.zeros_like(b)
    for _ in range(steps):
        slope = weight * target / (1 + np.exp(np.clip(target * (profiles @ w + b), -50, 50)))
        pace_w, pace_b = 0.9 * pace_w + profiles.T @ slope - 1e-5 * w, 0.9 * pace_b + slope.sum(0)
        w, b = w + 20 * pace_w, b + 2 * pace_b
    right = (weight * ((profiles @ w + b) * target > 0)).sum(0)
    return LanguageModel(languages, codes, w, b, np.maximum(right - 0.5, 0.01) * 2)


def fit_languages(docs: DataFrame, text_col: str = "text", label_col: str = "lang",
                  rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Learns from about ``rows_per_language`` labelled rows of each language, drawn by a hash of the id.

    Rows that :func:`held_out` names, null labels and texts without a letter are
    not used. Profiles are made by the tasks, so that whatever length the texts
    have, 16 KB for each drawn row reach Spark's driver.
    """
    known = docs.where(~held_out() & F.col(label_col).isNotNull())
    counts = {lang: n for lang, n in known.groupBy(label_col).agg(F.count("*")).collect()}
    if not counts:
        return LanguageModel([], codewords(1), np.zeros((BUCKETS, 1)), np.zeros(1), np.ones(1))
    part = F.lit(1.0)
    for lang, n in counts.items():
        part = F.when(F.col(label_col) == lang, F.lit(rows_per_language / n)).otherwise(part)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [(lang, p.tobytes()) for lang, text in zip(*(c.to_pylist() for c in batch.columns))
                    if (p := trigram_profile(text)) is not None]
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in made], pa.string()),
                                              pa.array([x[1] for x in made], pa.binary())], names=["lang", "profile"])

    drawn = known.where(share() < part).select(F.col(label_col).cast("string").alias("lang"), text_col)
    rows = sorted(map(tuple, drawn.mapInArrow(run, "lang string, profile binary").collect()))
    languages = sorted({lang for lang, _ in rows})
    if not languages:
        return LanguageModel([], codewords(1), np.zeros((BUCKETS, 1)), np.zeros(1), np.ones(1))
    profiles = np.stack([np.frombuffer(p, np.float32) for _, p in rows])
    return fit_bits(profiles, np.array([languages.index(lang) for lang, _ in rows]), languages)


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Adds ``lang_pred``, ``score`` and ``ambiguous`` to every row, read from the whole text alone.

    A text that is null or has no letter is ``und`` with score 0 and counts as
    ambiguous. Columns of ``docs`` with these names are replaced.
    """
    made = [StructField("lang_pred", StringType()), StructField("score", DoubleType()),
            StructField("ambiguous", BooleanType())]
    docs = docs.drop(*[f.name for f in made])
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.decide(t.as_py()) for t in batch.column(at)]
            columns = [pa.array([f[i] for f in found], kind)
                       for i, kind in enumerate((pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns],
                                             names=[*batch.schema.names, *(f.name for f in made)])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, *made]))


def keep_identified(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """The rows whose text has a clear language; all columns stay as they are."""
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([not model.decide(t.as_py())[2] for t in batch.column(at)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from two thirds of them."""
    docs = read_table(spark, data_dir, "documents")
    found = identify(docs.select("doc_id", "text"), fit_languages(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")
