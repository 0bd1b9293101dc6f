"""Personal data in texts: exact patterns, and a character model for what they miss.

Patterns find e-mail addresses, IP addresses, card and phone numbers. A
bidirectional LSTM with a conditional random field on top learns from labelled
spans what such data look like and adds spans that no pattern fits.

All four kinds hold a digit or an at sign, so only the surroundings of these
characters are read by the model. They are cut into overlapping windows; where
windows overlap, each character gets its label from the window in which it lies
furthest from an edge.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.samples import share
from quarry.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
TRIGGER = re.compile(r"[0-9@]")

WINDOW, OVERLAP, CONTEXT = 64, 32, 16
TAGS = 1 + 2 * len(KINDS)  # outside; then first and further characters of each kind
SYMBOLS = 130
SAMPLE_DOCUMENTS = 20000
SAMPLE_WINDOWS = 1500

Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Start, end and kind of everything that fits a pattern, by start and then kind.

    Matches of one kind are the leftmost that do not overlap. IP parts are at most
    255; cards have 12 to 19 digits with a right check digit, phones 9 to 15.
    """
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        m = DOMAIN.match(text, at) if start < at else None
        if m:
            found.append((start, free := m.end(), "email"))
        at = text.find("@", max(at + 1, free))
    if TRIGGER.search(text):
        for m in IP.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p[-9:]) <= 255 for p in m[0].split(".")):
                found.append((*m.span(), "ip"))
        for m in CARD.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append((*m.span(), "card"))
        for m in PHONE.finditer(text):
            if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
                found.append((*m.span(), "phone"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def symbols(text: str) -> np.ndarray:
    """Characters as numbers: ASCII as it is, other letters 128, everything else 129."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    for i in np.flatnonzero(codes > 127).tolist():
        codes[i] = 128 if text[i].isalpha() else 129
    return codes


def windows_of(text: str) -> list[int]:
    """Starts of the windows that cover every digit and at sign with its surroundings."""
    starts, end = [], -1
    for m in TRIGGER.finditer(text):
        if not starts or m.start() >= end - CONTEXT:
            after = end - OVERLAP if starts and m.start() - CONTEXT < end else m.start() - CONTEXT
            starts.append(max(0, after))
            end = starts[-1] + WINDOW
            while m.start() >= end - CONTEXT:
                starts.append(end - OVERLAP)
                end = starts[-1] + WINDOW
    return starts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


@dataclass
class SpanModel:
    """Character vectors, the LSTM of each direction, output weights and tag transitions."""

    weights: dict[str, np.ndarray]

    @classmethod
    def fresh(cls, size: int = 12, hidden: int = 20, seed: int = 1) -> SpanModel:
        rng = np.random.default_rng(seed)
        shapes = {"chars": (SYMBOLS, size), "out": (2 * hidden + 1, TAGS), "moves": (TAGS, TAGS)}
        shapes |= {f"cell{d}": (size + hidden + 1, 4 * hidden) for d in (0, 1)}
        made = {k: rng.normal(0, 0.2 if k != "moves" else 0.01, s) for k, s in shapes.items()}
        for d in (0, 1):
            made[f"cell{d}"][-1, hidden:2 * hidden] = 1.0  # remember at first
        return cls(made)

    def run(self, codes: np.ndarray) -> tuple[np.ndarray, list]:
        """Tag scores of a batch of windows (time first), and what the gradients need."""
        x = self.weights["chars"][codes.T]
        length, n, _ = x.shape
        hidden = self.weights["cell0"].shape[1] // 4
        both, kept = np.ones((length, n, 2 * hidden + 1)), []
        for d in (0, 1):
            w, h, c, steps = self.weights[f"cell{d}"], np.zeros((n, hidden)), np.zeros((n, hidden)), []
            for t in range(length) if d == 0 else range(length - 1, -1, -1):
                joined = np.concatenate([x[t], h, np.ones((n, 1))], 1)
                z = joined @ w
                gates, fresh = _sigmoid(z[:, :3 * hidden]), np.tanh(z[:, 3 * hidden:])
                i, f, o = gates[:, :hidden], gates[:, hidden:2 * hidden], gates[:, 2 * hidden:]
                before, c = c, f * c + i * fresh
                bent = np.tanh(c)
                h = o * bent
                both[t, :, d * hidden:(d + 1) * hidden] = h
                steps.append((t, joined, i, f, o, fresh, before, bent))
            kept.append(steps)
        return both @ self.weights["out"], [both, kept]

    def slopes(self, codes: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean log-likelihood of the tags of a batch, and its gradients."""
        scores, (both, kept) = self.run(codes)
        length, n, _ = scores.shape
        moves = self.weights["moves"]
        ahead, back = np.zeros_like(scores), np.zeros_like(scores)

        def total(x: np.ndarray, axis: int) -> np.ndarray:
            top = x.max(axis, keepdims=True)
            return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)

        ahead[0] = scores[0]
        for t in range(1, length):
            ahead[t] = scores[t] + total(ahead[t - 1][:, :, None] + moves, 1)
            k = length - 1 - t
            back[k] = total(moves + (scores[k + 1] + back[k + 1])[:, None, :], 2)
        norm = total(ahead[-1], 1)
        rest = -np.exp(ahead + back - norm[:, None])
        rows, times = np.arange(n), np.arange(length)[:, None]
        rest[times, rows, tags.T] += 1
        pairs = np.zeros_like(moves)
        for t in range(1, length):
            pairs -= np.exp(ahead[t - 1][:, :, None] + moves + (scores[t] + back[t] - norm[:, None])[:, None, :]).sum(0)
        np.add.at(pairs, (tags[:, :-1].ravel(), tags[:, 1:].ravel()), 1)
        right = scores[times, rows, tags.T].sum() + moves[tags[:, :-1], tags[:, 1:]].sum() - norm.sum()

        rest /= n
        made = {"moves": pairs / n, "out": np.einsum("tnh,tnk->hk", both, rest), "chars": np.zeros((SYMBOLS, self.weights["chars"].shape[1]))}
        into = rest @ self.weights["out"].T
        hidden, size = self.weights["cell0"].shape[1] // 4, made["chars"].shape[1]
        for d in (0, 1):
            w, dw = self.weights[f"cell{d}"], np.zeros_like(self.weights[f"cell{d}"])
            dh, dc = np.zeros((n, hidden)), np.zeros((n, hidden))
            for t, joined, i, f, o, fresh, before, bent in reversed(kept[d]):
                dh = dh + into[t, :, d * hidden:(d + 1) * hidden]
                dc = dc + dh * o * (1 - bent * bent)
                dz = np.concatenate([dc * fresh * i * (1 - i), dc * before * f * (1 - f), dh * bent * o * (1 - o),
                                     dc * i * (1 - fresh * fresh)], 1)
                dw += joined.T @ dz
                dx = dz @ w.T
                np.add.at(made["chars"], codes[:, t], dx[:, :size])
                dh, dc = dx[:, size:size + hidden], dc * f
            made[f"cell{d}"] = dw
        return float(right / n), made

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The likeliest tags of every window."""
        scores, _ = self.run(codes)
        best, came = scores[0], []
        for t in range(1, len(scores)):
            step = best[:, :, None] + self.weights["moves"]
            came.append(step.argmax(1))
            best = scores[t] + step.max(1)
        tags = [best.argmax(1)]
        for origin in reversed(came):
            tags.append(np.take_along_axis(origin, tags[-1][:, None], 1)[:, 0])
        return np.stack(tags[::-1], 1)

    def spans(self, texts: list[str], at_once: int = 512) -> list[list[Span]]:
        """Spans of each text, put together from all its windows."""
        places = [(i, s) for i, text in enumerate(texts) for s in windows_of(text)]
        found: list[list[Span]] = [[] for _ in texts]
        lines: dict[int, dict[int, tuple[int, int]]] = {}
        for k in range(0, len(places), at_once):
            part = places[k:k + at_once]
            codes = np.full((len(part), WINDOW), 32)
            for row, (i, s) in zip(codes, part):
                own = symbols(texts[i][s:s + WINDOW])
                row[:len(own)] = own
            for (i, s), tags in zip(part, self.decode(codes)):
                line = lines.setdefault(i, {})
                for j, tag in enumerate(tags[:len(texts[i]) - s].tolist()):
                    depth = min(j, WINDOW - 1 - j)
                    if depth > line.get(s + j, (-1, 0))[0]:
                        line[s + j] = depth, tag
        for i, line in lines.items():
            start, kind, last = 0, 0, -2
            for at, (_, tag) in [*sorted(line.items()), (len(texts[i]) + 2, (0, 0))]:
                goes_on = tag and tag % 2 == 0 and (tag + 1) // 2 == kind and at == last + 1
                if kind and not goes_on:
                    found[i].append((start, last + 1, KINDS[kind - 1]))
                    kind = 0
                if tag and not goes_on:
                    start, kind = at, (tag + 1) // 2
                last = at
        return found


def fit_spans(examples: list[tuple[str, list[Span]]], steps: int = 250, batch: int = 48, seed: int = 2) -> SpanModel:
    """Trains on texts with labelled spans.

    Each window is drawn with its digits and the letters of its e-mail addresses
    changed at random, so the model learns forms and not the values it has seen.
    """
    rng, model = np.random.default_rng(seed), SpanModel.fresh()
    codes, tags = [], []
    for text, spans in examples:
        marks = np.zeros(len(text) + WINDOW, np.int64)
        for s, e, kind in reversed(spans):
            marks[s:e] = 2 * KINDS.index(kind) + 2
            marks[s] -= 1
        for s in windows_of(text):
            own = symbols(text[s:s + WINDOW])
            codes.append(np.pad(own, (0, WINDOW - len(own)), constant_values=32))
            tags.append(marks[s:s + WINDOW])
    if not codes:
        return model
    codes, tags = np.array(codes), np.array(tags)
    personal = tags.any(1)
    weight = np.where(personal, 1 / max(1, personal.sum()), 1 / max(1, (~personal).sum()))
    speed = {k: np.zeros_like(v) for k, v in model.weights.items()}
    size = {k: np.zeros_like(v) for k, v in model.weights.items()}
    for step in range(1, steps + 1):
        drawn = rng.choice(len(codes), batch, p=weight / weight.sum())
        own, marks = codes[drawn].copy(), tags[drawn]
        digit = (own >= 48) & (own <= 57)
        own[digit] = rng.integers(48, 58, digit.sum())
        letter = (own >= 97) & (own <= 122) & (marks > 0)
        own[letter] = rng.integers(97, 123, letter.sum())
        _, slopes = model.slopes(own, marks)
        scale = min(1.0, 5.0 / np.sqrt(sum((g * g).sum() for g in slopes.values())))
        for k, g in slopes.items():
            speed[k] = 0.9 * speed[k] + 0.1 * g * scale
            size[k] = 0.99 * size[k] + 0.01 * (g * scale) ** 2
            model.weights[k] += 0.02 * speed[k] / (1 - 0.9 ** step) / (np.sqrt(size[k] / (1 - 0.99 ** step)) + 1e-8)
    return model


def labelled_windows(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                     documents: int = SAMPLE_DOCUMENTS, windows: int = SAMPLE_WINDOWS) -> list[tuple[str, list[Span]]]:
    """Stretches around digits and at signs with the spans that the patterns find, as examples to learn from.

    They come from about ``documents`` rows drawn by a hash of the id; of each
    kind of stretch, with and without personal data, ``windows`` are kept.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for text in batch.column(0).to_pylist():
                spans = pattern_spans(text or "")
                for s in windows_of(text or ""):
                    inside = [x for x in spans if x[0] < s + WINDOW and x[1] > s]
                    if all(s <= x[0] and x[1] <= s + WINDOW for x in inside):
                        made.append((text[s:s + WINDOW], " ".join(f"{a - s}:{b - s}:{k}" for a, b, k in inside)))
            yield pa.RecordBatch.from_arrays([pa.array([m[i] for m in made], pa.string()) for i in (0, 1)],
                                             names=["stretch", "spans"])

    part = documents / max(1, docs.count())
    found = docs.where(share(id_col) < part).select(text_col).mapInArrow(run, "stretch string, spans string")
    personal = F.col("spans") != ""
    order = F.xxhash64("stretch"), "stretch", "spans"
    rows = [r for kept in (personal, ~personal) for r in found.where(kept).orderBy(*order).limit(windows).collect()]
    return [(r.stretch, [(int(a), int(b), k) for a, b, k in (x.split(":") for x in r.spans.split())]) for r in rows]


def all_spans(texts: list[str], model: SpanModel) -> Iterator[tuple[list[Span], list[Span]]]:
    """For every text the pattern spans, and these with the model's spans that touch none of them."""
    for text, more in zip(texts, model.spans(texts)):
        base = pattern_spans(text)
        new = [s for s in more if s[1] - s[0] >= 7 and all(s[1] <= b[0] or b[1] <= s[0] for b in base)]
        yield base, sorted(base + new, key=lambda s: (s[0], KINDS.index(s[2])))


def find_personal_data(docs: DataFrame, model: SpanModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``base`` (pattern spans) and ``spans`` (all) of every row; null texts are empty.

    A span is ``kind:start:end`` in characters, end exclusive.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = all_spans([t or "" for t in batch.column(1).to_pylist()], model)
            lists = [[[f"{k}:{s}:{e}" for s, e, k in spans] for spans in pair] for pair in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([x[i] for x in lists], pa.list_(pa.string())) for i in (0, 1))],
                names=[id_col, "base", "spans"])

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, base array<string>, spans array<string>")


def mask_personal_data(docs: DataFrame, model: SpanModel, text_col: str = "text") -> DataFrame:
    """The rows with every span in the text replaced by its kind, as in ``<email>``; all columns stay."""
    at = docs.columns.index(text_col)

    def clean(text: str, spans: list[Span]) -> str:
        parts, done = [], 0
        for s, e, kind in spans:
            if s >= done:
                parts += text[done:s], f"<{kind}>"
            done = max(done, e)
        return "".join(parts) + text[done:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at).to_pylist()
            found = all_spans([t or "" for t in texts], model)
            cleaned = [t if t is None else clean(t, spans) for t, (_, spans) in zip(texts, found)]
            yield batch.set_column(at, text_col, pa.array(cleaned, batch.schema.field(at).type))

    return docs.mapInArrow(run, docs.schema)


def _count(kind: str) -> Column:
    """Number of pattern spans of one kind."""
    return F.size(F.filter("base", lambda span: span.startswith(f"{kind}:"))).cast("long")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = read_table(spark, data_dir, "documents")
    found = find_personal_data(docs, fit_spans(labelled_windows(docs)))
    counts = [_count(kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(F.array_join("base", ","), 256).alias("base_sha256"),
                        F.array_join("spans", ",").alias("spans"))
