"""Benchmark questions in documents, found also when their numbers and names were changed.

Texts become templates: numbers, names and units are replaced by typed
placeholders. Runs of template words are joined by hash; where they meet, equal
values that were replaced must have got equal new ones, as they do when a
question is given other parameters.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

WINDOW = 8
LEAST_WORDS = 13
NUMBER, NAME, UNIT = "<number>", "<name>", "<unit>"
#: The form of a text that is compared by its exact words.
EXACT = 2
#: Units that may follow a number.
UNITS = frozenset("""
    mm cm m km in ft yd mi mg g kg lb oz ml l gal s sec min h hr hrs ms
    percent degrees meters metres kilometers kilometres miles feet inches yards grams kilograms pounds ounces
    liters litres gallons seconds minutes hours days weeks months years dollars cents euros
""".split())
TOKEN = re.compile(r"[^\W\d_]+|\d+(?:[.,]\d+)*|[.!?:\n]")
FILTER_BITS = 1 << 22
CACHED_WORDS = 300_000
SHARED = "hash long, at int, slots array<struct<at: int, value: string>>, form int, size int"


def template(text: str | None, opening: bool = True) -> tuple[list[str], dict[int, str]]:
    """Template words of a text, and the replaced value at each placeholder.

    A capitalised word within a sentence is a name, and names in a row are one; a
    word of :data:`UNITS` right after a number is a unit. Other words are
    lower-cased, marks dropped. ``opening`` tells whether the text begins a sentence.
    """
    words, slots = [], {}
    for token in TOKEN.findall(text or ""):
        if token.islower():
            kind = UNIT if token in UNITS and words and words[-1] is NUMBER else None
        elif token[0].isdigit():
            kind = NUMBER
        elif not token[0].isalpha():
            opening = True
            continue
        else:
            kind = NAME if not opening and token[0].isupper() else None
        if kind is NAME and words and words[-1] is NAME:
            slots[len(words) - 1] += " " + token
            continue
        if kind:
            slots[len(words)] = token
        words.append(kind or token.lower())
        opening = False
    return words, slots


class _Hashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


def window_hashes(words: list[str], known: _Hashes, window: int = WINDOW) -> np.ndarray:
    """One hash for each run of ``window`` words; a shorter text is one run."""
    if not words:
        return np.zeros(0, np.uint64)
    h = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    window = min(window, len(h))
    out = np.zeros(len(h) - window + 1, np.uint64)
    for k in range(window):
        out = (out ^ h[k:k + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
    return out


def exact_words(text: str | None) -> list[str]:
    """All words of a text in lower case, marked so that they never equal template words."""
    return ["=" + token.lower() for token in TOKEN.findall(text or "") if token.isalpha() or token[0].isdigit()]


def template_windows(texts: DataFrame, id_col: str, text_col: str = "text", window: int = WINDOW,
                     passing: bytes | None = None, runs: list[tuple[int, int]] | None = None) -> DataFrame:
    """``id_col, hash, at, slots, form, size`` for the windows of every text; ``at`` is the place of the first word.

    Form 0 is the template of the text, form 1 that of the text pasted into a
    sentence, where its first word may be a name. Windows of these with fewer than
    three plain words say too little and are left out; texts that have such
    windows also get form 2, their exact words. A text shorter than ``window`` is
    one window. ``size`` is the number of words in windows.

    ``runs`` asks for windows of the given forms and lengths only. ``passing`` is a
    bitmap over hashes: windows whose bit is 0 are left out.
    """
    bits = None if passing is None else np.frombuffer(passing, np.uint8)
    slot = pa.list_(pa.struct([("at", pa.int32()), ("value", pa.string())]))
    forms = (0, 1, EXACT) if runs is None else sorted({form for form, _ in runs})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Hashes()
        for batch in batches:
            row, hashes, places, values, form, size = [], [], [], [], [], []
            for i, text in enumerate(batch.column(1)):
                text, unclear = text.as_py(), False
                for n in forms:
                    if n == EXACT and runs is None and not unclear:
                        continue
                    words, slots = (exact_words(text), {}) if n == EXACT else template(text, opening=n == 0)
                    before, covered = len(row), set()
                    lengths = [min(window, len(words))] if runs is None else [k for f, k in runs if f == n]
                    for length in (k for k in lengths if 0 < k <= len(words)):
                        found = window_hashes(words, known, length)
                        at = np.arange(len(found))
                        if bits is not None:
                            b = found % np.uint64(FILTER_BITS)
                            at = np.flatnonzero(bits[b >> np.uint64(3)] >> (b & np.uint64(7)).astype(np.uint8) & 1)
                        for k in at.tolist():
                            inside = [{"at": j, "value": slots[j]} for j in range(k, k + length) if j in slots]
                            if n != EXACT and length - len(inside) < 3:
                                unclear = True
                                continue
                            row.append(i)
                            hashes.append(found[k])
                            places.append(k)
                            values.append(inside)
                            covered.update(range(k, k + length))
                    form += [n] * (len(row) - before)
                    size += [len(covered)] * (len(row) - before)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int64())), pa.array(np.array(hashes, np.uint64).view(np.int64)),
                 pa.array(places, pa.int32()), pa.array(values, slot), pa.array(form, pa.int32()),
                 pa.array(size, pa.int32())], names=[id_col, "hash", "at", "slots", "form", "size"])

    kind = texts.select(id_col).schema[0].dataType.simpleString()
    return texts.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, {SHARED}")


def hash_bitmap(windows: DataFrame) -> bytes:
    """A bitmap of fixed size (512 KB) with the bits of all hashes set, put together by the tasks."""
    place = F.pmod(F.conv(F.hex("hash"), 16, 10).cast("decimal(20,0)"), F.lit(FILTER_BITS)).cast("int")
    bits = np.zeros(FILTER_BITS, np.uint8)
    bits[[r[0] for r in windows.select(place).distinct().collect()]] = 1
    return np.packbits(bits, bitorder="little").tobytes()


def copied_words(places: list[int], slots: list[dict], window: int, least_words: int) -> tuple[int, int]:
    """How many words at these ``places`` are copied, and how many values differ in them.

    Each run of touching windows is judged by itself. It counts if equal values
    that changed have all become the same one; otherwise only its stretches of
    ``least_words`` or more between changed values do. A name at the edge of a run
    may go on outside it, so values there contradict nothing.
    """
    words, changed, places = 0, set(), sorted(places)
    breaks = [0, *(n for n in range(1, len(places)) if places[n] > places[n - 1] + window), len(places)]
    for first, after in zip(breaks, breaks[1:]):
        start, end = places[first], places[after - 1] + window
        differ = {}
        for s in slots:
            old, new = s["old"], s["new"]
            goes_on = (s["at"] == start and f" {new}".endswith(f" {old}")
                       or s["at"] == end - 1 and f"{new} ".startswith(f"{old} "))
            if start <= s["at"] < end and old != new and not goes_on:
                differ[s["at"]] = (old, new)
        inner = {at: pair for at, pair in differ.items() if start < at < end - 1}
        if len(set(inner.values())) == len({old for old, _ in inner.values()}):
            words += end - start
            changed.update(differ.values())
        else:
            cuts = [start - 1, *sorted(inner), end]
            kept = [(a, b) for a, b in zip(cuts, cuts[1:]) if b - a - 1 >= least_words]
            words += sum(b - a - 1 for a, b in kept)
            changed.update(pair for at, pair in differ.items() if any(a < at < b for a, b in kept))
    return words, len(changed)


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 window: int = WINDOW, least_words: int = LEAST_WORDS) -> DataFrame:
    """``id_col, item_id, words, item_words, changed`` for each document that holds a benchmark text.

    A document holds one if, at one place, ``least_words`` template words of it (or
    all, if it has fewer) are copied as :func:`copied_words` counts them. Texts that
    are mostly numbers and names are compared by their exact words.
    ``changed`` is the number of values that differ. Null and empty texts hold
    nothing; repeated rows count as one.
    """
    items = benchmark.select("item_id", F.col(text_col).alias("text"))
    theirs = template_windows(items, "item_id", window=window)
    form = F.when(F.col("form") == EXACT, EXACT).otherwise(0)
    runs = [tuple(r) for r in theirs.select(form, F.least("size", F.lit(window))).distinct().collect()]
    ours = template_windows(docs, id_col, text_col, window, hash_bitmap(theirs), runs)
    shift = (F.col("d.at") - F.col("b.at")).alias("shift")
    met = ours.alias("d").join(theirs.alias("b"), F.col("d.hash") == F.col("b.hash")).select(
        F.col(f"d.{id_col}").alias(id_col), "b.item_id", "b.form", "b.size", shift, F.col("b.at").alias("at"),
        F.arrays_zip(F.col("b.slots.at").alias("at"), F.col("b.slots.value").alias("old"),
                     F.col("d.slots.value").alias("new")).alias("slots"))
    places = met.groupBy(id_col, "item_id", "form", "size", "shift").agg(
        F.collect_set("at").alias("at"), F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [copied_words(at, slots, min(window, size), least_words)
                     for size, at, slots in zip(*(batch.column(c).to_pylist() for c in ("size", "at", "slots")))]
            words, changed = np.array(found, np.int32).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(words), batch.column("size"), pa.array(changed)],
                names=[id_col, "item_id", "words", "item_words", "changed"])

    kinds = [f"`{c}` {places.schema[c].dataType.simpleString()}" for c in (id_col, "item_id")]
    held = places.mapInArrow(judge, ", ".join([*kinds, "words int, item_words int, changed int"])).where(
        F.col("words") >= F.least(F.lit(least_words), F.col("item_words")))
    best = F.max(F.struct("words", (-F.col("changed")).alias("kept"), "item_words")).alias("best")
    return held.groupBy(id_col, "item_id").agg(best).select(
        id_col, "item_id", "best.words", "best.item_words", (-F.col("best.kept")).alias("changed"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows whose text holds no benchmark text; all columns stay as they are."""
    row = F.xxhash64(text_col)
    found = contaminated(docs.select(row.alias("__row"), text_col), benchmark, "__row", text_col)
    return docs.join(found.select("__row").distinct(), row == F.col("__row"), "left_anti")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark text, with that text's id."""
    return contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
