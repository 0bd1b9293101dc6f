"""The tree of shared beginnings of conversations, for reusing what a model has already read.

Conversations become sequences of turn hashes and are sorted, so that those with
a common beginning stand side by side. Between neighbours only the number of
common turns is kept. A beginning of ``d`` turns then covers the places around it
over which this number never falls below ``d``: a sparse table of range minima
lets every beginning search its left and right end by itself, in any order.

The sorted sequences are cut into blocks. Beginnings that run over the edge of a
block are reported by each block for its own part and summed afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint

HASH = 16
#: Turns after which a task closes a block.
BLOCK_TURNS = 1 << 20
NODE = ("depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends binary, "
        "parent_conv_id long, part binary, parent_part binary")


def sequences(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``sequence`` (16 bytes a turn), ``chars`` (characters of each text) and ``ends`` of every conversation.

    ``turns`` has ``conv_id`` (long), ``turn``, ``role`` and ``text``. Turns are taken in
    the order of ``turn``, null first; equal ones, repeated rows included, all count, in a
    fixed order. A null role or text is empty. Rows without ``conv_id`` belong to no
    conversation. ``ids`` may name conversations that have no turns. ``ends`` is the same
    for conversations that are equal throughout. One conversation's hashes must fit in a task.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    one = F.struct("turn", F.md5(F.concat(F.length(role), F.lit(":"), role, text)).alias("hash"),
                   F.char_length(text).alias("chars"))
    rows = turns.select("conv_id", one.alias("one"))
    if ids is not None:
        rows = rows.unionByName(ids.select("conv_id"), allowMissingColumns=True)
    listed = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("one")).alias("all"))
    sequence = F.unhex(F.array_join("all.hash", ""))
    return listed.select("conv_id", sequence.alias("sequence"), F.col("all.chars").alias("chars"),
                         F.unhex(F.md5(sequence)).alias("ends"))


class RangeMinimum:
    """Minima of all runs of 1, 2, 4 ... numbers."""

    def __init__(self, numbers: np.ndarray):
        self.levels = [numbers]
        while 2 << len(self.levels) - 1 <= len(numbers):
            last, half = self.levels[-1], 1 << len(self.levels) - 1
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def right(self, at: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The last place reached from ``at`` over numbers of at least ``bound`` to its right."""
        at = at.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            table = self.levels[k]
            far = (at + 1 < len(table)) & (table[np.minimum(at + 1, len(table) - 1)] >= bound)
            at += far.astype(np.int64) << k
        return at

    def left(self, at: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The first place from which numbers of at least ``bound`` lead to ``at``, its own included."""
        at = at.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            first = at + 1 - (1 << k)
            far = (first > 0) & (self.levels[k][np.maximum(first, 0)] >= bound)
            at -= far.astype(np.int64) << k
        return at

    def least(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The minimum from ``first`` to ``last``, both included."""
        k = np.frexp((last - first + 1).astype(float))[1] - 1
        found = np.empty(len(k), np.int64)
        for level in np.unique(k):
            own = k == level
            table = self.levels[level]
            found[own] = np.minimum(table[first[own]], table[last[own] + 1 - (1 << int(level))])
        return found


def common_turns(one: bytes, other: bytes) -> int:
    """How many turns two sequences have in common at their beginning."""
    n = min(len(one), len(other))
    apart = np.flatnonzero(np.frombuffer(one[:n], "V16") != np.frombuffer(other[:n], "V16"))
    return int(apart[0]) if len(apart) else n // HASH


def _shared(turns: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Common turns of each sequence but the first with the one before it."""
    common = np.minimum(size[1:], size[:-1])
    pair = np.repeat(np.arange(len(common)), common)
    step = np.arange(len(pair)) - np.repeat(np.cumsum(common) - common, common)
    apart = np.flatnonzero((turns[start[1:][pair] + step] != turns[start[:-1][pair] + step]).any(1))
    changed, first = np.unique(pair[apart], return_index=True)
    common[changed] = step[apart[first]]
    return common


def _parts(sequence: bytes, depth: int) -> list[bytes]:
    """A name for each beginning of up to ``depth`` turns."""
    state, names = hashlib.md5(), []
    for d in range(depth + 1):
        names.append(state.digest())
        state.update(sequence[d * HASH:(d + 1) * HASH])
    return names


def block_nodes(block: list[tuple[bytes, np.ndarray, int, int]], before: int, after: int) -> pa.RecordBatch:
    """The beginnings found in a block of sorted, distinct (sequence, chars, copies, smallest id).

    ``before`` and ``after`` are the turns that the first and last sequence have in
    common with their neighbours outside, -1 if there is none.
    """
    data, chars, copies, ids = zip(*block)
    size = np.array([len(s) // HASH for s in data])
    start = np.cumsum(size) - size
    turns = np.frombuffer(b"".join(data), "<u8").reshape(-1, 2)
    shared = np.r_[before, _shared(turns, start, size), after]
    minima = RangeMinimum(shared)

    # Each place proposes the beginnings it doesn't share with the place before; the first one proposes all of its own.
    lowest = np.r_[0, shared[1:-1] + 1]
    n = size - lowest + 1
    offset = np.cumsum(n) - n
    place = np.repeat(np.arange(len(size)), n)
    depth = np.arange(len(place)) - offset[place] + lowest[place]
    last = minima.right(place, depth)
    last = np.minimum(last, len(size) - 1)

    parent = np.arange(len(place)) - 1
    up = depth == lowest[place]
    above = minima.left(place[up], depth[up] - 1)
    parent[up] = offset[above] + depth[up] - 1 - lowest[above]
    new = (depth > shared[place]) & (depth > 0)

    def total(values: np.ndarray, first: np.ndarray) -> np.ndarray:
        sums = np.r_[0, np.cumsum(values)]
        return sums[last + 1] - sums[first]

    copies = np.array(copies, np.int64)
    upto = np.r_[0, np.cumsum(np.concatenate(chars).astype(np.int64))]
    whole = upto[start + size] - upto[start]
    own = whole - (upto[start + np.maximum(shared[:-1], 0)] - upto[start])
    earlier = upto[start[place] + np.maximum(depth - 1, 0)] - upto[start[place]]
    here = whole[place] - (upto[start[place] + np.maximum(np.maximum(depth - 1, shared[place]), 0)] - upto[start[place]])
    n_convs = total(copies, place)
    saved = total(copies * whole, place) - n_convs * earlier - here - total(own, place + 1)
    conv = RangeMinimum(np.array(ids, np.int64)).least(place, last)

    left, right = (place == 0) & (depth <= before), (last == len(size) - 1) & (depth <= after)
    first_parts, last_parts = _parts(data[0], before), _parts(data[-1], after)
    part = [first_parts[d] if a else last_parts[d] if b else None for a, b, d in zip(left.tolist(), right.tolist(), depth.tolist())]
    ends = [hashlib.md5(data[p]).digest() if e else None for p, e in zip(place.tolist(), (depth == size[place]).tolist())]
    top = depth == 0
    split = (left | right)[parent] & ~top
    return pa.RecordBatch.from_arrays(
        [pa.array(depth), pa.array(conv), pa.array(n_convs), pa.array(np.bincount(parent[new], minlength=len(place))),
         pa.array(total(shared[1:] < size, place)), pa.array(saved), pa.array(ends, pa.binary()),
         pa.array(conv[parent], mask=top | split), pa.array(part, pa.binary()),
         pa.array([part[p] if s else None for p, s in zip(parent.tolist(), split.tolist())], pa.binary())],
        names=[f.split()[0] for f in NODE.split(", ")])


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and last row of a partition."""
    first = last = None
    for batch in batches:
        if len(batch):
            first, last = first or batch.slice(0, 1), batch.slice(len(batch) - 1)
    if first:
        yield pa.RecordBatch.from_arrays([first.column(0), first.column(1), last.column(1)], names=["slice", "first", "last"])


def _borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many turns each partition has in common with the one before."""
    previous = None
    for batch in batches:
        for number, first, last in zip(*(c.to_pylist() for c in batch.columns)):
            common = -1 if previous is None else common_turns(previous, first)
            yield pa.RecordBatch.from_pydict({"slice": pa.array([number], pa.int32()), "common": pa.array([common], pa.int32())})
            previous = last


def prefix_trie(conversations: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row for every distinct beginning of the ``sequences`` of some conversations.

    ``depth`` is its number of turns, ``conv_id`` the smallest conversation that
    starts with it (both together name it), ``parent_conv_id`` that of the beginning
    one turn shorter. ``n_convs`` counts its conversations, ``n_children`` the ways it
    goes on, ``n_leaves`` the beginnings below it that don't go on. ``saved_tokens``
    adds up, over all of these, the characters of the last text for every conversation
    but one: what need not be read again. ``ends`` names the conversations that stop
    here, as in ``sequences``; it is null if there are none. Without conversations
    there are no rows.
    """
    spark = conversations.sparkSession
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct = conversations.groupBy("sequence").agg(F.first("chars").alias("chars"), F.count("*").alias("copies"),
                                                     F.min("conv_id").alias("conv_id"))
    ordered = checkpoint(distinct.repartitionByRange(slices, "sequence").sortWithinPartitions("sequence").select(
        F.spark_partition_id().alias("slice"), "sequence", "chars", "copies", "conv_id"))
    edges = ordered.select("slice", "sequence").mapInArrow(_edges, "slice int, first binary, last binary")
    borders = edges.repartition(1).sortWithinPartitions("slice").mapInArrow(_borders, "slice int, common int").collect()
    common = {b.slice: b.common for b in borders}
    following = dict(zip([b.slice for b in borders], [*(b.common for b in borders[1:]), -1]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, before, number = [], 0, None, None
        for batch in batches:
            columns = batch.column(1), batch.column(2), batch.column(3), batch.column(4)
            for i in range(len(batch)):
                number = batch.column(0)[i].as_py()
                sequence, chars, copies, conv_id = (c[i] for c in columns)
                sequence = sequence.as_py()
                if before is None:
                    before = common[number]
                if held >= block_turns:
                    after = common_turns(block[-1][0], sequence)
                    yield block_nodes(block, before, after)
                    block, held, before = [], 0, after
                block.append((sequence, chars.values.to_numpy(), copies.as_py(), conv_id.as_py()))
                held += len(sequence) // HASH + 1
        if block:
            yield block_nodes(block, before, following[number])

    found = checkpoint(ordered.mapInArrow(find, NODE))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    split = checkpoint(found.where("part is not null").groupBy("part", "depth").agg(
        F.min("conv_id").alias("conv_id"), *sums, F.max("ends").alias("ends"), F.max("parent_part").alias("parent_part")))
    columns = ["depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends"]
    above = split.select(F.col("part").alias("parent_part"), F.col("conv_id").alias("parent_conv_id"))
    below = found.where("part is null and parent_part is not null").select(*columns, "parent_part").union(
        split.where("depth > 0").select(*columns, "parent_part"))
    return (found.where("part is null and parent_part is null").select(*columns, "parent_conv_id")
            .unionByName(below.join(above, "parent_part").drop("parent_part"))
            .unionByName(split.where("depth = 0").select(*columns), allowMissingColumns=True))
