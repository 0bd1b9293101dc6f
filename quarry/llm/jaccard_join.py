"""Linking documents that share most of their word shingles.

Two sets can only reach the wanted similarity if they share a given number of
shingles, so they also share some among the first few of any common order:

1. A look at the first quarter of each set, in the order of their hashes, sets aside
   the documents whose shingles are mostly found nowhere else. They have no partner.
2. The others are ordered by frequency, rare shingles first. Small sets list all pairs
   of shingles among their first few; pairs seldom meet by chance, but their number
   grows with the square of the set. Large sets enter one inverted list for each of
   their first shingles, which are longer. The boundary is where listing pairs
   starts to cost more than the longer lists.
3. Sets that meet, directly or over others, form a family, and a task compares the sets
   of a family in full. There may be thousands of near copies, so it follows links from
   set to set and looks only at those not reached yet. Families too large for a task
   are compared list by list, and the longest lists in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.bits import BITS, byte_table, has_bit
from quarry.llm.components import connected_components
from quarry.session import checkpoint
from quarry.sources.tables import read_table

WORDS = 5
PERCENT = 80
#: Largest set that may be treated as small.
SMALL = 200
#: Sets that a task compares at once.
TASK_SETS = 4000
LEVEL_BITS = 24
MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: bytes | None, words: int = WORDS) -> np.ndarray:
    """Sorted hashes of all runs of ``words`` words; a shorter text is one run, one without words has none."""
    parts = (text or b"").lower().split()
    if not parts:
        return np.zeros(0, np.uint64)
    joined = b" ".join(parts)
    length = np.fromiter(map(len, parts), np.int64, len(parts))
    end = np.cumsum(length + 1) - 1
    starts, ends = (end - length)[:max(1, len(parts) - words + 1)], end[min(words, len(parts)) - 1:]
    return np.unique(np.fromiter((xxhash.xxh3_64_intdigest(joined[s:e]) for s, e in zip(starts.tolist(), ends.tolist())),
                                 np.uint64, len(starts)))


def _spare(n: int, percent: int) -> int:
    """How many shingles of a set of ``n`` its partners may lack."""
    return n - -(-percent * n // 100)


def marks(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``id``, ``row``, size ``n``, 128-bit name (``high``, ``low``) and ``some`` of the shingles of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names, some = [], [], []
            for text in batch.column(2):
                found = shingle_set(text.as_py(), words)
                sizes.append(len(found))
                names.append(xxhash.xxh3_128_digest(found.tobytes()))
                some.append(found[:_spare(len(found), percent) + max(1, len(found) // 20)].view(np.int64))
            high, low = np.frombuffer(b"".join(names), "<i8").reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int32()), pa.array(high), pa.array(low),
                 pa.array(some, pa.list_(pa.int64()))], names=["id", "row", "n", "high", "low", "some"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, row long, n int, high long, low long, some array<long>")


def _open_sets(docs: DataFrame, found: DataFrame, words: int, percent: int) -> DataFrame:
    """``node, high, low, n, shingles`` of each distinct set that may have a partner, and perhaps of some others.

    ``node`` is the hash of one of its rows.
    """
    once = (found.select("low", F.explode("some").alias("shingle")).groupBy("shingle")
            .agg(F.min("low").alias("low"), F.max("low").alias("other")).where("low = other")
            .groupBy("low").agg(F.count("*").alias("once")))
    least = F.greatest(F.lit(1), F.floor(F.ceil(F.col("n") * percent / 100) / 20))
    sets = found.where("n > 0").groupBy("high", "low").agg(
        F.first("n").alias("n"), F.first(F.size("some")).alias("looked"), F.min("row").alias("row"))
    kept = sets.join(once, "low", "left").where(F.col("looked") - F.coalesce("once", F.lit(0)) >= least)
    table = byte_table(kept.select(F.col("row").alias("hash")), BITS, packed=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = np.unique(batch.column(1).to_numpy(), return_index=True)[1]
            batch = batch.take(pa.array(first[has_bit(table, batch.column(1).to_numpy()[first].view(np.uint64))]))
            sets = [shingle_set(t.as_py(), words) for t in batch.column(2)]
            names = b"".join(xxhash.xxh3_128_digest(s.tobytes()) for s in sets)
            high, low = np.frombuffer(names, "<i8").reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array(high), pa.array(low), pa.array([len(s) for s in sets], pa.int32()),
                 pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                names=["node", "high", "low", "n", "shingles"])

    return checkpoint(docs.mapInArrow(run, "node long, high long, low long, n int, shingles array<long>").where("n > 0"))


def _first(shingles: np.ndarray, levels: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` rarest shingles and the levels of their frequency."""
    level = levels[shingles >> np.uint64(64 - LEVEL_BITS)]
    order = np.lexsort((shingles, level))[:count]
    return shingles[order], level[order]


def size_boundary(sets: DataFrame, levels: np.ndarray, percent: int) -> int:
    """The size up to which listing pairs of shingles costs less than the inverted lists of single ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, costs = batch.column(0).to_numpy(), []
            for n, shingles in zip(sizes.tolist(), batch.column(1)):
                spare = _spare(n, percent)
                _, level = _first(shingles.values.to_numpy().view(np.uint64), levels, spare + 1)
                costs.append(float((2.0 ** level).sum() - (spare + 2) * (spare + 1) / 2))
            yield pa.RecordBatch.from_arrays([pa.array(sizes), pa.array(costs, pa.float64())], names=["n", "saved"])

    small = sets.where(F.col("n") <= SMALL).select("n", "shingles").mapInArrow(run, "n int, saved double")
    saved = {r.n: r.saved for r in small.groupBy("n").agg(F.sum("saved").alias("saved")).collect()}
    total = np.cumsum([0.0, *(saved.get(n, 0.0) for n in range(1, SMALL + 1))])
    return int(total.argmax())


def _lists(sets: DataFrame, levels: np.ndarray, boundary: int, percent: int) -> DataFrame:
    """``list, node``: every list that a set enters."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sizes = [], []
            for n, shingles in zip(batch.column(1).to_pylist(), batch.column(2)):
                own, _ = _first(shingles.values.to_numpy().view(np.uint64), levels, _spare(n, percent) + 2)
                lists = [own[:_spare(n, percent) + 1]] if 100 * n >= percent * (boundary + 1) else []
                if n <= boundary and len(own) > 1:
                    one, other = np.array(list(combinations(np.sort(own), 2)), np.uint64).T
                    lists.append((one * MIX ^ other) * MIX)
                keys += lists
                sizes.append(sum(map(len, lists)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([*keys, np.zeros(0, np.uint64)]).view(np.int64)),
                 pa.array(np.repeat(batch.column(0).to_numpy(), sizes))], names=["list", "node"])

    return sets.select("node", "n", "shingles").mapInArrow(run, "list long, node long")


def linked(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Enough of the links between some sets to connect all that are linked, directly or by others."""
    size = np.array([len(s) for s in sets])
    code = np.unique(np.concatenate(sets), return_inverse=True)[1]
    start = np.cumsum(size) - size
    seen = np.zeros(code.max() + 1, np.int32)
    left, links = np.arange(1, len(sets)), []
    code_left, reached = code[size[0]:], [0]
    while len(left):
        if not reached:
            reached, code_left, left = [int(left[0])], code_left[size[left[0]]:], left[1:]
            continue
        x = reached.pop()
        own = code[start[x]:start[x] + size[x]]
        seen[own] = 1
        shared = np.add.reduceat(seen[code_left], np.cumsum(size[left]) - size[left])
        seen[own] = 0
        near = 100 * shared >= percent * (size[x] + size[left] - shared)
        if near.any():
            reached += left[near].tolist()
            links += [(x, y) for y in left[near].tolist()]
            code_left, left = code_left[np.repeat(~near, size[left])], left[~near]
    return links


def _families(lists: DataFrame, task_sets: int) -> DataFrame:
    """``family, node``: sets to compare with one another; a set may be in several families."""
    first = lists.groupBy("list").agg(F.min("node").alias("b"), F.max("node").alias("top")).where("b < top").select("list", "b")
    met = connected_components(lists.join(first, "list").select(F.col("node").alias("a"), "b"))
    sizes = met.groupBy("label").agg(F.count("*").alias("members"))
    families = checkpoint(met.join(sizes, "label"))
    small = families.where(F.col("members") <= task_sets).select(F.col("label").alias("family"), "node")

    large = lists.join(families.where(F.col("members") > task_sets).select("node"), "node")
    mark = F.xxhash64("node")
    same = [F.count("*").alias("members"), F.bit_xor(mark).alias("mix"), F.sum(F.shiftright(mark, 24)).alias("sum")]
    once = (large.groupBy("list").agg(*same).where("members > 1")
            .groupBy("members", "mix", "sum").agg(F.min("list").alias("list")).select("list", "members"))
    blocks = F.ceil(F.col("members") / task_sets).cast("int")
    own = F.pmod(F.hash("node"), blocks)
    dealt = large.join(once, "list").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    return small.union(dealt.select(F.xxhash64("list", F.least("own", "other"), F.greatest("own", "other")), "node"))


def _links(sets: DataFrame, families: DataFrame, percent: int) -> DataFrame:
    """``a, b``: links between the sets of each family."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, np.ndarray]]:
        for batch in batches:
            for name, node, shingles in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                yield name, node, shingles.values.to_numpy()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in groupby(rows(batches), key=lambda r: r[0]):
            _, nodes, shingles = zip(*group)
            found = linked(list(shingles), percent) if len(nodes) > 1 else []
            if found:
                a, b = np.array(nodes)[np.array(found)].T
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    n = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (families.join(sets.select("node", "shingles"), "node").select("family", "node", "shingles")
            .repartition(n, "family").sortWithinPartitions("family").mapInArrow(compare, "a long, b long"))


def similar_documents(docs: DataFrame, words: int = WORDS, percent: int = PERCENT, text_col: str = "text",
                      id_col: str = "doc_id", task_sets: int = TASK_SETS) -> DataFrame:
    """Every row's id, ``n_shingles`` and ``component_id``, the smallest id reachable over links.

    Two texts are linked if the shingles they share are at least ``percent`` percent of all
    that either has. A-Z is lower-cased and words end at ASCII white space. A text
    with fewer than ``words`` words is one shingle; one without words, like null, has none
    and is linked with nothing. Repeated rows are linked. A null id counts as larger than
    all others: such a row gets the smallest id of its group, or null. An empty
    table gives an empty result.
    """
    if not 50 < percent <= 100:
        raise ValueError("percent must lie above 50 and not above 100")
    text = F.col(text_col).cast("binary")
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text).alias("row"), text.alias("text"))
    found = checkpoint(marks(rows, words, percent))
    sets = _open_sets(rows, found, words, percent)
    counted = sets.select(F.explode("shingles").alias("hash")).groupBy("hash").agg(F.count("*").alias("n")).where("n > 1")
    levels = byte_table(counted.select("hash", F.floor(F.log2("n")).cast("int").alias("level")), LEVEL_BITS)
    lists = checkpoint(_lists(sets, levels, size_boundary(sets, levels, percent), percent))
    groups = connected_components(_links(sets, _families(lists, task_sets), percent))
    named = sets.select("node", "high", "low").join(groups, "node").groupBy("high", "low").agg(F.min("label").alias("label"))

    members = found.where("n > 0").groupBy("high", "low").agg(F.min("id").alias("least")).join(named, ["high", "low"], "left")
    joined = members.where("label is not null").groupBy("label").agg(F.min("least").alias("top"))
    tops = members.join(joined, "label", "left").select("high", "low", F.coalesce("top", "least").alias("component_id"))
    some = found.where("n > 0").join(tops, ["high", "low"]).select("id", "n", "component_id")
    return (some.union(found.where("n = 0").select("id", "n", "id"))
            .select(F.col("id").alias(id_col), F.col("n").cast("long").alias("n_shingles"), "component_id"))


def document_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingles and group of similar texts of every document."""
    return similar_documents(read_table(spark, data_dir, "documents"))
