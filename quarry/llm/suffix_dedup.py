"""Removing long byte strings that occur more than once, by difference-cover suffix sorting.

Sorting all suffixes of a corpus at once would shuffle many times its size.
Instead, every string of the wanted length names a fixed place in itself, its
*anchor*: the run of a few bytes there with the least hash. Equal strings have
equal anchors, so each class of equal anchors can be sorted by itself:

1. Starts in a row that share an anchor form a stretch. Stretches found twice are
   repeated as a whole; those whose anchor occurs once hold no repeat.
2. The rest, the edges of repeated passages, are gathered by class. A task sorts
   the suffixes of many classes: it sorts the triples at two of three places,
   recurses on their names, merges the remaining suffixes and compares the
   prefixes of neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.session import checkpoint
from quarry.sources.tables import read_table

LENGTH = 400
#: Stretches of one class that a task sorts; larger classes are compared by counting.
CLASS_STRETCHES = 1000
BLOCK_BYTES = 500_000
MIX = np.uint64(0x9E3779B97F4A7C15)
RUNS = "array<struct<start: int, end: int>>"


def suffix_array(codes: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order, by the difference cover {1, 2} of places modulo 3. Codes are positive."""
    n = len(codes)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: codes[i:].tolist()), np.int64)
    text = np.zeros(n + 4, np.int64)
    text[:n] = codes
    # A text of length 1 modulo 3 gets one more sampled place, so that triples of the two residues never run on.
    sampled = np.concatenate([np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)])
    names = _names(text[sampled], text[sampled + 1], text[sampled + 2])
    if names.max() < len(sampled):
        order = suffix_array(names)
    else:
        order = np.argsort(names)
    rank = np.zeros(n + 4, np.int64)
    rank[sampled[order]] = np.arange(1, len(order) + 1)
    sampled = sampled[order]
    sampled = sampled[sampled < n]
    others = np.arange(0, n, 3)
    others = others[np.argsort(text[others] * (n + 2) + rank[others + 1])]

    place = np.arange(len(others))
    for residue in (1, 2):
        ours = sampled[sampled % 3 == residue]
        parts = [text, rank] if residue == 1 else [text, text, rank]
        both = np.concatenate([ours, others])
        keys = _names(*(p[both + k] for k, p in enumerate(parts)))
        place += np.searchsorted(keys[:len(ours)], keys[len(ours):])
    merged = np.empty(n, np.int64)
    free = np.ones(n, bool)
    free[place] = False
    merged[place], merged[free] = others, sampled
    return merged


def _names(*parts: np.ndarray) -> np.ndarray:
    """Numbers from 1 that order rows as their parts do; equal rows have equal numbers."""
    key, size = parts[0], int(parts[0].max()) + 1
    for part in parts[1:]:
        wide = int(part.max()) + 1
        if size * wide >= 1 << 62:
            key = np.unique(key, return_inverse=True)[1]
            size = int(key.max()) + 1
        key, size = key * wide + part, size * wide
    return np.unique(key, return_inverse=True)[1] + 1


def repeated_starts(strings: list[bytes], length: int) -> list[np.ndarray]:
    """For every string, which of its substrings of ``length`` bytes start anywhere else in any of them."""
    text = np.frombuffer(b"\0".join(strings) + bytes(length + 8), np.uint8)
    sizes = np.array([len(s) for s in strings])
    begin = np.cumsum(sizes + 1) - sizes - 1
    codes = text[:begin[-1] + sizes[-1]].astype(np.int64) + 2
    codes[begin[1:] - 1] = 1
    whole = np.zeros(len(codes), bool)
    for b, n in zip(begin.tolist(), sizes.tolist()):
        whole[b:b + max(0, n - length + 1)] = True
    order = suffix_array(codes)
    left = np.flatnonzero(whole[order[:-1]] & whole[order[1:]])
    words = np.lib.stride_tricks.sliding_window_view(text, 8)
    for k in [*range(0, length - 7, 8), max(0, length - 8)]:
        a, b = words[order[left] + k], words[order[left + 1] + k]
        same = a == b
        left = left[same[:, :length].all(1)]
    found = np.zeros(len(codes), bool)
    found[order[left]] = found[order[left + 1]] = True
    return [found[b:b + max(0, n - length + 1)] for b, n in zip(begin.tolist(), sizes.tolist())]


def stretches(data: bytes, length: int) -> Iterator[tuple[int, int, int, int]]:
    """First start, last start, anchor place and anchor hash of the stretches of a text."""
    gram = 1
    while gram * 2 <= min(32, length // 4):
        gram *= 2
    if len(data) < length:
        return
    h = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)
    k = 1
    while k < gram:
        h = (h[:-k] * np.uint64(0xD6E8FEB86659FD93) + h[k:]) * MIX
        h ^= h >> np.uint64(32)
        k *= 2
    least = (h >> np.uint64(32) << np.uint64(32)) | np.arange(len(h), dtype=np.uint64)
    span, k = length - gram + 1, 1
    while k < span:
        step = min(k, span - k)
        least = np.minimum(least[:-step], least[step:])
        k += step
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    yield from zip(first.tolist(), [*(first[1:] - 1).tolist(), len(at) - 1], at[first].tolist(),
                   h[at[first]].view(np.int64).tolist())


def _runs(starts: np.ndarray, offset: int, length: int) -> list[dict[str, int]]:
    """The bytes covered by the marked starts."""
    edges = np.flatnonzero(np.diff(np.r_[0, starts.astype(np.int8), 0]))
    return [{"start": offset + s, "end": offset + e - 1 + length} for s, e in zip(edges[::2].tolist(), edges[1::2].tolist())]


def _by_bands(texts: DataFrame, length: int) -> DataFrame:
    """Repeated runs of the open stretches of large classes, as ``id, key, runs``.

    Starts at the same distance from the anchor, taken in bands of a few, have most
    of their bytes in common. Bands found twice are repeated as a whole, those whose
    common bytes occur once hold no repeat, and only the starts of the other bands
    are compared one by one. All of it is counting, so no task has to hold a class.
    """
    size = min(16, length // 4)
    last = F.length("part") - length
    bands = texts.select("*", F.explode(F.sequence(F.floor((F.col("back") - last) / size),
                                                   F.floor(F.col("back") / size))).alias("band"))
    at = (F.col("back") - F.col("band") * size).cast("int")
    s, e = F.greatest(F.lit(0), at - (size - 1)), F.least(last, at)
    bands = bands.select("id", "key", "open", "anchor", "band", (F.col("first") + s).alias("first"),
                         F.md5(F.substr("part", at + 1, F.lit(length - size + 1))).alias("common"),
                         F.substr("part", s + 1, e - s + length).alias("part"))
    band = ["anchor", "band", "common"]
    same = bands.groupBy(*band, "part").agg(F.count("*").alias("n"), F.min(F.struct("id", "key", "first", "open")).alias("one"))
    whole = bands.where("open").join(same.where("n > 1").select(*band, "part"), [*band, "part"])
    mixed = same.groupBy(*band).agg(F.count("*").alias("m"), F.min("n").alias("least")).where("m > 1 and least = 1")
    each = same.join(mixed, band).select(
        "one.id", "one.key", (F.col("one.open") & (F.col("n") == 1)).alias("open"), "one.first", "part",
        F.explode(F.sequence(F.lit(0), last)).alias("i"))
    each = each.select("id", "key", "open", (F.col("first") + F.col("i")).alias("first"),
                       F.substr("part", F.col("i") + 1, F.lit(length)).alias("part"))
    often = each.groupBy("part").agg(F.count("*").alias("n")).where("n > 1")
    single = each.where("open").join(often, "part")
    run = F.array(F.struct(F.col("first").alias("start"), (F.col("first") + F.length("part")).alias("end"))).alias("runs")
    return whole.select("id", "key", run).union(single.select("id", "key", run))


def repeated_runs(docs: DataFrame, length: int, class_stretches: int = CLASS_STRETCHES) -> DataFrame:
    """``id, key, runs``: byte runs covered by strings of ``length`` bytes that occur more than once.

    ``docs`` has ``id`` (any value), ``key`` (a hash of the text) and ``data``
    (the bytes). Rows without a repeat are missing.
    """
    fields = [docs.schema["id"], docs.schema["key"]]
    made = StructType.fromDDL("first int, last int, back int, anchor long, high long, low long").fields

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, contents = [], []
            for i, data in enumerate(batch.column(2).to_pylist()):
                for first, last, place, anchor in stretches(data, length):
                    rows.append((i, first, last, place - first, anchor))
                    contents.append(xxhash.xxh3_128_digest(data[first:last + length]))
            row, first, last, back, anchor = np.array(rows, np.int64).reshape(-1, 5).T
            high, low = np.frombuffer(b"".join(contents), "<i8").reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(pa.array(row)) for c in (0, 1)),
                 *(pa.array(c, pa.int32()) for c in (first, last, back)), *(pa.array(c) for c in (anchor, high, low))],
                names=["id", "key", *(f.name for f in made)])

    found = checkpoint(docs.mapInArrow(find, StructType([*fields, *made])))
    content = ["high", "low"]
    often = found.groupBy("anchor").agg(F.count("*").alias("all")).where("all > 1").select("anchor")
    contents = checkpoint(found.join(often, "anchor").groupBy(*content).agg(
        F.min("anchor").alias("anchor"), F.count("*").alias("n"),
        F.min(F.struct("id", "key", "first", "last", "back")).alias("one")))
    whole = found.select("id", "key", "first", "last", *content).join(
        contents.where("n > 1").select(*content), content).select("id", "key", F.array(F.struct(
            F.col("first").alias("start"), (F.col("last") + length).alias("end"))).alias("runs"))

    classes = contents.groupBy("anchor").agg(F.count("*").alias("members"), F.min("n").alias("least"))
    edges = contents.join(classes.where("members > 1 and least = 1"), "anchor").select(
        "anchor", "members", (F.col("n") == 1).alias("open"), F.col("one.id").alias("e_id"),
        F.col("one.key").alias("e_key"), "one.first", "one.last", "one.back")
    texts = docs.join(edges, (F.col("key") == F.col("e_key")) & F.col("id").eqNullSafe(F.col("e_id"))).select(
        "id", "key", "anchor", "members", "open", "first", "back",
        F.expr(f"substring(data, first + 1, last - first + {length})").alias("part"))
    total = edges.agg(F.sum(F.col("last") - F.col("first") + length)).first()[0] or 0
    blocks = max(1, total // BLOCK_BYTES)

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        marks = repeated_starts(block["part"].to_list(), length)
        runs = [_runs(m, x, length) for m, x in zip(marks, block["first"])]
        made = pd.DataFrame({"id": block["id"], "key": block["key"], "runs": pd.Series(runs, block.index, dtype=object)})
        return made[block["open"] & made["runs"].map(bool)]

    spans = StructType([*fields, *StructType.fromDDL(f"runs {RUNS}").fields])
    small = (texts.where(F.col("members") <= class_stretches)
             .groupBy(F.pmod(F.xxhash64("anchor"), F.lit(blocks)).alias("block")).applyInPandas(compare, spans))
    large = _by_bands(texts.where(F.col("members") > class_stretches), length)
    return whole.union(small).union(large).groupBy("id", "key").agg(F.flatten(F.collect_list("runs")).alias("runs"))


def remove_repeats(docs: DataFrame, length: int = LENGTH, text_col: str = "text", id_col: str = "doc_id",
                   class_stretches: int = CLASS_STRETCHES) -> DataFrame:
    """``id_col``, ``kept`` (the remaining bytes) and ``removed`` (start and end of cut runs) for every row.

    Every byte covered by a string of ``length`` UTF-8 bytes that also starts
    anywhere else is removed, in all its places; strings never span two texts.
    Null texts are empty, texts shorter than ``length`` stay as they are, and of
    repeated rows nothing that long is left. A cut may fall within a character.
    """
    if length < 8:
        raise ValueError("length must be at least 8 bytes")
    data = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(data).alias("key"), data.alias("data"))
    runs = repeated_runs(rows, length, class_stretches).select(
        F.col("id").alias("r_id"), F.col("key").alias("r_key"), "runs")
    joined = rows.join(runs, (F.col("key") == F.col("r_key")) & F.col("id").eqNullSafe(F.col("r_id")), "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed = [], []
            for text, own in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                merged, rest, done = [], [], 0
                for r in sorted(own or [], key=lambda r: r["start"]):
                    if merged and r["start"] <= merged[-1]["end"]:
                        merged[-1]["end"] = max(merged[-1]["end"], r["end"])
                    else:
                        merged.append(r)
                for r in merged:
                    rest.append(text[done:r["start"]])
                    done = r["end"]
                kept.append(b"".join([*rest, text[done:]]))
                removed.append(merged)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.binary()),
                                              pa.array(removed, batch.schema.field(2).type)], names=[id_col, "kept", "removed"])

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    return joined.select("id", "data", "runs").mapInArrow(cut, f"`{id_col}` {kind}, kept binary, removed {RUNS}")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur twice."""
    left = remove_repeats(read_table(spark, data_dir, "documents"))
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r.end - r.start)
    return left.select("doc_id", (F.length("kept") + size).alias("n_bytes"), size.alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
