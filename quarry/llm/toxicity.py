"""Toxic words and documents by a linear-chain conditional random field.

Documents are labelled, words are not. Words, beginnings and endings that occur
in toxic documents far more often than chance allows mark the toxic words of the
drawn documents; the field then learns from these labelled words how much each
feature says and how toxic words follow one another. Forward and backward
messages give every word its probability, and a document's score comes from its
most toxic word and the expected number of such words.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.samples import held_out, share
from quarry.sources.tables import read_table

SAMPLE_DOCUMENTS = 8000
#: Labelled windows that the field learns from, spread evenly over those of the drawn documents.
SAMPLE_WINDOWS = 5000
TOXIC_FROM = 0.7
WORD = re.compile(r"\w+")
WINDOW = 12
CACHED_WORDS = 300_000
#: A word has itself, up to five beginnings and up to three endings as features.
MOST_FEATURES = 9


def word_features(word: str) -> list[str]:
    """The word itself, its beginnings and its endings."""
    return [word, *("^" + word[:n] for n in range(3, min(8, len(word)))),
            *(word[-n:] + "$" for n in range(3, min(6, len(word))))]


@dataclass
class ToxicField:
    """Log-odds of features and of a plain word, log transitions, and the weights of a document's score."""

    features: dict[str, float]
    plain: float
    moves: np.ndarray
    final: np.ndarray
    known: dict[str, float] = field(default_factory=dict)

    def weigh(self, word: str) -> float:
        """What the features of a word add to its log-odds; 0 for a plain word."""
        found = self.known.get(word)
        if found is None:
            if len(self.known) >= CACHED_WORDS:
                self.known.clear()
            get = self.features.get
            self.known[word] = found = float(sum(get(f, 0.0) for f in word_features(word)))
        return found

    def marginals(self, weights: list[float]) -> dict[int, float]:
        """Probability of being toxic for every word that is not plain, and those next to it.

        Over plain words the messages settle at a fixed value, from where the
        words up to the next one with features need no look.
        """
        marked = [i for i, w in enumerate(weights) if w]
        a = np.exp(self.moves).tolist()
        base, n = float(np.exp(self.plain)), len(weights)

        def pass_on(places: list[int], step: int, move) -> dict[int, float]:
            ratio, at, seen = 1.0, 0 if step > 0 else n - 1, {}
            queue = iter(places)
            following = next(queue, None)
            while 0 <= at < n:
                before = ratio
                seen[at] = before
                own = base * float(np.exp(weights[at])) if weights[at] else base
                ratio = move(before * own)
                at += step
                if following is not None and at * step > following * step:
                    following = next(queue, None)
                if abs(ratio - before) <= 1e-9 * ratio:
                    if following is None:
                        break
                    at = max(at, following) if step > 0 else min(at, following)
            return seen

        ahead = pass_on(marked, 1, lambda r: (a[0][1] + r * a[1][1]) / (a[0][0] + r * a[1][0]))
        back = pass_on(marked[::-1], -1, lambda r: (a[1][0] + r * a[1][1]) / (a[0][0] + r * a[0][1]))
        odds = {i: ahead[i] * back[i] * base * float(np.exp(weights[i])) for i in ahead.keys() & back.keys()}
        return {i: o / (1 + o) for i, o in odds.items()}

    def judge(self, text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
        """Score of a text and start, end and probability of its toxic words."""
        low = (text or "").lower()
        weights = list(map(self.weigh, WORD.findall(low)))
        if not any(weights):
            return self.score(0.0, 0.0), []
        likely = self.marginals(weights)
        spans = []
        if len(low) == len(text):  # else lower-casing moved the offsets
            low = text
        for i, m in enumerate(WORD.finditer(low)):
            if likely.get(i, 0.0) >= 0.5:
                spans.append((m.start(), m.end(), likely[i]))
        return self.score(max(likely.values()), sum(p for p in likely.values() if p > 0.01)), spans

    def score(self, most: float, number: float) -> float:
        return float(1 / (1 + np.exp(-self.final @ (1.0, most, np.log1p(number)))))


def number_words(texts: Iterable[str | None]) -> tuple[list[str], list[np.ndarray]]:
    """The distinct words of all texts and, for each text, the numbers of its words in order."""
    numbers: dict[str, int] = {}
    docs = [np.array([numbers.setdefault(w, len(numbers)) for w in WORD.findall((text or "").lower())], np.int32)
            for text in texts]
    return list(numbers), docs


def telling_features(words: list[str], docs: list[np.ndarray], labels: list[int]) -> dict[str, float]:
    """Features whose share of toxic documents no chance explains, with that share.

    ``docs`` and ``labels`` are the numbered words and the label of each document.
    Only words of toxic documents can bring in features; each document counts a
    feature once.
    """
    usual = sum(labels) / max(1, len(labels))
    if not 0 < usual < 1:
        return {}
    in_toxic = np.zeros(len(words), bool)
    for own, label in zip(docs, labels):
        if label:
            in_toxic[own] = True
    names: dict[str, int] = {}
    for i in np.flatnonzero(in_toxic):
        for f in word_features(words[i]):
            names.setdefault(f, len(names))
    table = np.full((len(words), MOST_FEATURES), len(names), np.int32)
    for i, w in enumerate(words):
        found = [names.get(f, len(names)) for f in word_features(w)]
        table[i, :len(found)] = found
    counts = np.zeros((2, len(names) + 1), np.int64)
    for own, label in zip(docs, labels):
        counts[label, np.unique(table[np.unique(own)])] += 1
    candidates = np.count_nonzero(counts[1, :-1] >= 4)
    least = np.log(candidates + 1) + 6
    found = {}
    for f, i in names.items():
        a, z = int(counts[1, i]), int(counts[0, i])
        if a < 4 or a / (a + z) <= usual:
            continue
        share_toxic = a / (a + z)
        gain = a * np.log(share_toxic / usual) + (z * np.log((1 - share_toxic) / (1 - usual)) if z else 0)
        if gain > least:
            found[f] = share_toxic
    return found


def fit_field(features: np.ndarray, labels: np.ndarray, number: int, steps: int = 120) -> tuple[np.ndarray, float, np.ndarray]:
    """Maximises the likelihood of labelled windows by gradient ascent over forward and backward messages.

    ``features`` holds, for each window and word, indices of its features, padded
    with ``number``. Returns feature weights, the plain log-odds and transitions.
    """
    w, plain, moves = np.zeros(number + 1), -2.0, np.zeros((2, 2))
    n, length, _ = features.shape
    speed = [np.zeros_like(w), 0.0, np.zeros_like(moves)]
    size = [np.zeros_like(w), 0.0, np.zeros_like(moves)]
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[:, :-1].ravel(), labels[:, 1:].ravel()), 1)
    for step in range(1, steps + 1):
        odds = plain + w[features].sum(2)
        emit = np.stack([np.zeros_like(odds), odds], -1)
        ahead, back = np.zeros((length, n, 2)), np.zeros((length, n, 2))
        ahead[0] = emit[:, 0]
        for t in range(1, length):
            ahead[t] = emit[:, t] + np.logaddexp(ahead[t - 1][:, :1] + moves[0], ahead[t - 1][:, 1:] + moves[1])
            k = length - 1 - t
            later = emit[:, k + 1] + back[k + 1]
            back[k] = np.logaddexp(later[:, :1] + moves[:, 0], later[:, 1:] + moves[:, 1])
        total = np.logaddexp(ahead[-1][:, 0], ahead[-1][:, 1])
        likely = np.exp(ahead[:, :, 1] + back[:, :, 1] - total).T
        rest = labels - likely
        pairs = np.zeros((2, 2))
        for i in range(2):
            for j in range(2):
                pairs[i, j] = np.exp(ahead[:-1, :, i] + moves[i, j] + emit[:, 1:, j].T + back[1:, :, j] - total).sum()
        slope_w = np.bincount(features.ravel(), np.repeat(rest.ravel(), features.shape[2]), number + 1)
        slopes = [slope_w / n - 1e-4 * w, rest.sum() / n, (seen - pairs) / n - 1e-2 * moves]
        values = [w, plain, moves]
        for i, g in enumerate(slopes):
            speed[i] = 0.9 * speed[i] + 0.1 * g
            size[i] = 0.99 * size[i] + 0.01 * g * g
            values[i] = values[i] + 0.1 * speed[i] / (1 - 0.9 ** step) / (np.sqrt(size[i] / (1 - 0.99 ** step)) + 1e-8)
        w, plain, moves = values
        w[number] = 0.0
    return w, float(plain), moves


def fit_score(facts: np.ndarray, labels: np.ndarray, steps: int = 500) -> np.ndarray:
    """Logistic weights (constant, most toxic word, number of toxic words) for a document's score."""
    x, w = np.column_stack([np.ones(len(facts)), facts]), np.array([-2.0, 2.0, 1.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-x @ w))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.5 * np.eye(3)
        w = w + 0.5 * np.linalg.solve(curve, x.T @ (labels - p) - 0.5 * w)
    return w


def fit_toxicity(rows: list[tuple[str, int]]) -> ToxicField:
    """Learns the field from whole texts with a label of 0 or 1."""
    words, docs = number_words(text for text, _ in rows)
    labels = [int(label) for _, label in rows]
    telling = telling_features(words, docs, labels)
    names = {f: i for i, f in enumerate(sorted(telling))}
    model = ToxicField({}, -6.0, np.zeros((2, 2)), np.array([np.log((sum(labels) + 1) / (len(labels) + 2)), 0.0, 0.0]))
    if not names:
        return model
    tagged = [[names[f] for f in word_features(w) if f in names] for w in words]
    known = np.array([bool(found) for found in tagged])
    shares = np.array([telling[f] for f in names])
    sure = np.array([any(shares[i] >= 0.8 for i in found) for found in tagged])
    windows, marks = [], []
    for own, label in zip(docs, labels):
        near = np.flatnonzero(known[own]).tolist()
        starts = {max(0, min(i - WINDOW // 2, len(own) - WINDOW)) for i in near[::max(1, len(near) // 8)]} | {0}
        for s in sorted(starts):
            part = own[s:s + WINDOW]
            if len(part) == WINDOW:
                windows.append([tagged[w] for w in part])
                marks.append((sure[part] & bool(label)).astype(int))
    if not windows:
        return model
    even = np.unique(np.linspace(0, len(windows) - 1, SAMPLE_WINDOWS).astype(int)).tolist()
    windows, marks = [windows[i] for i in even], [marks[i] for i in even]
    wide = max(1, max(len(f) for part in windows for f in part))
    padded = np.array([[f + [len(names)] * (wide - len(f)) for f in part] for part in windows])
    weights, plain, moves = fit_field(padded, np.array(marks), len(names))
    model = ToxicField({f: float(weights[i]) for f, i in names.items()}, plain, moves, np.zeros(3))
    weighed = np.array([model.weigh(w) if found else 0.0 for w, found in zip(words, tagged)])
    facts = []
    for own in docs:
        found = weighed[own].tolist()
        likely = model.marginals(found) if any(found) else {0: 0.0}
        facts.append((max(likely.values()), np.log1p(sum(p for p in likely.values() if p > 0.01))))
    model.final = fit_score(np.array(facts), np.array(labels))
    model.known.clear()
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> list[tuple[str, int]]:
    """Text and label of about ``documents`` rows, drawn by a hash of the id from those not held out."""
    usable = labels.where(~held_out() & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    part = share() < documents / max(1, usable.count())
    drawn = docs.select("doc_id", "text").where(part).join(usable.where(part), "doc_id")
    return [(r.text, r.toxic) for r in sorted(drawn.collect(), key=lambda r: (r.doc_id, r.text or ""))]


def score_toxicity(docs: DataFrame, model: ToxicField, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``score`` and ``spans`` (start, end, probability of toxic words) of every row's whole text.

    Null and empty texts get the score of a text without toxic words.
    """
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.judge(t.as_py()) for t in batch.column(1)]
            spans = [[{"start": s, "end": e, "probability": p} for s, e, p in f[1]] for f in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([f[0] for f in found], pa.float64()),
                                              pa.array(spans, kind)], names=[id_col, "score", "spans"])

    name = docs.select(id_col).schema[0].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {name}, score double, spans array<struct<start: int, end: int, probability: double>>")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labels of two thirds of the rows."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(labelled_sample(docs, read_table(spark, data_dir, "labels")))
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
        "spans")
