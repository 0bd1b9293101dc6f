"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Comparing all fingerprints is avoided by a coarser picture of them: cut the 64
bits into 32 segments and keep only the number of ones in each (0, 1 or 2). The
Manhattan distance between two such count vectors never exceeds the number of
bits in which the fingerprints differ, so vectors further apart than the limit
need no look at the fingerprints.

Counts are written as runs of ones (0: ``00``, 1: ``01``, 2: ``11``), which makes
the Manhattan distance the number of differing bits of two 64-bit codes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quarry.llm.components import connected_components
from quarry.session import checkpoint
from quarry.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
PAIR_LOW = 0x5555555555555555
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of one UTF-8 text as an unsigned 64-bit number.

    A-Z is lower-cased and the text cut at ASCII white space. Every run of
    ``words`` words, repeats included, is hashed; a bit is set if it is set in
    more than half of the hashes. A shorter text is one run; one without words,
    like null, has fingerprint 0.
    """
    parts = (text or b"").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    length = np.fromiter(map(len, parts), np.int64, len(parts))
    end = np.cumsum(length + 1) - 1
    starts = (end - length)[:max(1, len(parts) - words + 1)]
    ends = end[min(words, len(parts)) - 1:]
    ones = np.zeros(64, np.int64)
    for i in range(0, len(starts), SHINGLES_AT_ONCE):
        spans = zip(starts[i:i + SHINGLES_AT_ONCE].tolist(), ends[i:i + SHINGLES_AT_ONCE].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], SEED) for s, e in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS, text_col: str = "text",
                 keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of every row and its SimHash as a signed long ``fingerprint``."""
    schema = StructType([*docs.select(*keep).schema.fields, StructField("fingerprint", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), words) for t in batch.column(len(keep))], "<u8")
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], pa.array(found.view("<i8"))],
                                             names=[*keep, "fingerprint"])

    return docs.select(*keep, F.col(text_col).cast("binary").alias("__text")).mapInArrow(run, schema)


def _code(fp: Column) -> Column:
    """The segment counts of a fingerprint, each written as a run of ones."""
    low, high = fp.bitwiseAND(F.lit(PAIR_LOW)), F.shiftrightunsigned(fp, 1).bitwiseAND(F.lit(PAIR_LOW))
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def near_groups(points: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Groups distinct fingerprints that are linked, directly or by others, at ``max_bits`` or fewer bits.

    ``points`` has one long column ``fingerprint``. Returns ``fingerprint, label``;
    the label is one fingerprint of the group.

    1. Fingerprints equal but for one run of ``max_bits`` bits are all linked to
       one another. Each is tied to the smallest of them, so a dense family of
       near copies costs one row for each member and run instead of all pairs.
    2. The segments form ``max_bits + 4`` blocks. Count vectors within the
       Manhattan limit agree on at least 4 blocks, so the cells of a grid over
       every choice of 4 blocks bring all of them together. Cells whose members
       are already one group are dropped; in the others, pairs from different
       groups are held against the Manhattan limit, then compared exactly.
    """
    if not 0 <= max_bits <= 8:
        raise ValueError("max_bits must lie between 0 and 8")
    fp = F.col("fingerprint")
    if max_bits == 0:
        return points.select(fp, fp.alias("label"))
    every = (1 << 64) - 1
    runs = [_signed(every & ~(((1 << max_bits) - 1) << i)) for i in range(0, 64, max_bits)]
    same = points.select(fp, F.posexplode(F.array(*[fp.bitwiseAND(F.lit(m)) for m in runs])).alias("run", "rest"))
    hubs = same.groupBy("run", "rest").agg(F.min("fingerprint").alias("b"), F.count("*").alias("n")).where("n > 1")
    dense = connected_components(
        same.join(hubs, ["run", "rest"]).select(fp.alias("a"), "b"))

    labelled = checkpoint(points.join(dense, fp == F.col("node"), "left")
                          .select(fp, F.coalesce("label", fp).alias("label")).withColumn("code", _code(fp)))
    edges = [2 * round(32 * i / (max_bits + 4)) for i in range(max_bits + 5)]
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    grids = list(combinations(range(len(blocks)), 4))
    cells = labelled.select("fingerprint", "label", "code", F.posexplode(F.array(
        *[F.col("code").bitwiseAND(F.lit(_signed(sum(blocks[i] for i in g)))) for g in grids])).alias("grid", "cell"))
    cell = Window.partitionBy("grid", "cell")
    mixed = (cells.withColumn("low", F.min("label").over(cell)).withColumn("high", F.max("label").over(cell))
             .where("low < high").drop("low", "high"))
    skipped = F.element_at(F.array(*[F.lit(_signed(sum(b for i, b in enumerate(blocks[:g[-1]]) if i not in g)))
                                     for g in grids]), F.col("x.grid") + 1)
    apart = F.col("x.code").bitwiseXOR(F.col("y.code"))
    first = F.lit(True)
    for b in blocks:
        block = F.lit(_signed(b))
        first &= (skipped.bitwiseAND(block) == 0) | (apart.bitwiseAND(block) != 0)
    met = mixed.alias("x").join(
        mixed.alias("y"),
        (F.col("x.grid") == F.col("y.grid")) & (F.col("x.cell") == F.col("y.cell"))
        & (F.col("x.label") < F.col("y.label"))
        & (F.bit_count(apart) <= max_bits)
        & (F.bit_count(F.col("x.fingerprint").bitwiseXOR(F.col("y.fingerprint"))) <= max_bits)
        & first)
    merged = connected_components(met.select(F.col("x.label").alias("a"), F.col("y.label").alias("b")))
    return (labelled.join(merged.withColumnRenamed("label", "top"), F.col("label") == F.col("node"), "left")
            .select("fingerprint", F.coalesce("top", "label").alias("label")))


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, text_col: str = "text",
                    id_col: str = "doc_id", keep: tuple[str, ...] = ()) -> DataFrame:
    """Every row's id, ``keep`` columns, ``fingerprint``, ``component_id`` and ``label``.

    ``component_id`` is the smallest id that can be reached over links, a row's
    own included. Null, empty and blank texts share fingerprint 0 and are linked
    like others. Rows with a null id take part and get the smallest id that is
    not null, or null if there is none; ``label`` tells groups apart even then. Repeated rows each get a result row; an
    empty table gives an empty result.
    """
    marks = checkpoint(fingerprints(docs, words, text_col, (id_col, *keep)))
    by_print = marks.groupBy("fingerprint").agg(F.min(id_col).alias("least"))
    named = checkpoint(by_print.join(near_groups(by_print.select("fingerprint"), max_bits), "fingerprint"))
    least = named.groupBy("label").agg(F.min("least").alias("component_id"))
    return (marks.join(named.select("fingerprint", "label"), "fingerprint").join(least, "label")
            .select(id_col, *keep, "fingerprint", "component_id", "label"))


def one_of_each_group(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, text_col: str = "text",
                      id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` with one row left of each near-duplicate group: that with the smallest id.

    A row with a null id stays only if its group has no other; of repeated rows one stays.
    """
    key = F.xxhash64(text_col)
    marks = near_duplicates(docs.select(id_col, text_col, key.alias("__key")), words, max_bits, text_col, id_col, ("__key",))
    rows = marks.groupBy("label", id_col, "__key").agg(F.count("*").alias("__copies"))
    first = F.min(F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("__id"), "__key", "__copies"))
    stay = checkpoint(rows.groupBy("label").agg(first.alias("one")).select("one.__id", "one.__key", "one.__copies"))
    kept = docs.join(stay, (key == F.col("__key")) & F.col(id_col).eqNullSafe(F.col("__id")))
    once = kept.where("__copies = 1")
    if not stay.where("__copies > 1").isEmpty():
        once = once.union(kept.where("__copies > 1").dropDuplicates(["__id", "__key"]))
    return once.select(*docs.columns)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (hex) and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
