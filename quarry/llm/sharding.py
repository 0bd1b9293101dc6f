"""Dealing linked documents to shards by balanced label propagation.

Documents with equal text are linked. Each document starts on a shard of its own
hash; in every round the members of a group move to the shard that already holds
most of them, as far as that shard has room. Documents without links then fill
the shards to counts that differ by one at most; where there are too few of
them, the smallest groups move on, whole but for one at each border.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.relational import global_row_number
from quarry.session import checkpoint
from quarry.sources.tables import read_table

SHARDS = 8
ROUNDS = 6


def _share(*cols) -> Column:
    """A repeatable number from 0 to 1 for the given values."""
    return F.pmod(F.xxhash64(*cols), F.lit(1 << 30)) / float(1 << 30)


def accepted_parts(moves: dict[tuple[int, int], int], room: int, shards: int) -> list[float]:
    """The largest part of the rows asking for each shard that leaves none with more than ``room``.

    ``moves`` counts rows by the shard they are on and the one they ask for. Rows
    that leave make room for others at once, so full shards can swap.
    """
    held = [sum(n for (a, _), n in moves.items() if a == s) for s in range(shards)]
    asked = [sum(n for (a, b), n in moves.items() if a != b == s) for s in range(shards)]
    parts = [1.0] * shards
    for _ in range(100):
        left = [sum(n * parts[b] for (a, b), n in moves.items() if a == s != b) for s in range(shards)]
        parts = [min(1.0, max(0.0, room - h + out) / n) if n else 1.0 for h, out, n in zip(held, left, asked)]
    return parts


def propagate(linked: DataFrame, room: int, shards: int, rounds: int = ROUNDS) -> DataFrame:
    """Brings each group of ``linked`` (with ``link``, ``item`` and ``shard``) together; adds its size as ``members``.

    ``room`` is how many linked rows a shard should hold. Of the moves asked for,
    a shard accepts the part that fits, whole groups chosen by their hash. When a
    round no longer helps, or after the last, groups that are still split gather
    where most of their rows are, even if that shard is full. Only counts for
    pairs of shards reach Spark's driver.
    """
    before = float("inf")
    for n in range(rounds + 1):
        votes = linked.groupBy("link", "shard").agg(F.count("*").alias("n"))
        home = votes.groupBy("link").agg(F.max_by("shard", F.struct("n", F.xxhash64("link", "shard"))).alias("home"),
                                         F.sum("n").alias("members"))
        wishes = linked.join(home, "link")
        moves = {(a, b): rows for a, b, rows in wishes.groupBy("shard", "home").agg(F.count("*")).collect()}
        away = sum(rows for (a, b), rows in moves.items() if a != b)
        if n == rounds or not 0 < away < before:
            break
        before = away
        part = F.element_at(F.array(*map(F.lit, accepted_parts(moves, room, shards))), F.col("home") + 1)
        moved = F.when(_share("link", F.lit(n)) < part, F.col("home")).otherwise(F.col("shard"))
        linked = checkpoint(wishes.withColumn("shard", moved).drop("home", "members"))
    return wishes.withColumn("shard", F.col("home")).drop("home")


def shard_documents(docs: DataFrame, shards: int = SHARDS, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``id_col, size, text_crc32, shard, slot`` for every row; shard sizes differ by one row at most.

    ``size`` is the number of UTF-8 bytes plus one. Slots count from 0 without
    gaps in every shard. A null text is empty, and null texts are linked to one
    another and to empty ones. Groups larger than half a shard are cut into even
    parts first, so a text that fills a third of the table spreads over as few
    shards as hold it. Repeated rows are members of one group; null ids are dealt
    like others.
    """
    data = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    rows = checkpoint(docs.select(
        F.col(id_col), (F.octet_length(data) + 1).cast("long").alias("size"), F.crc32(data).alias("text_crc32"),
        F.xxhash64(data, F.crc32(data)).alias("link")).withColumn("item", F.monotonically_increasing_id()))
    total = rows.count()
    quota = [total // shards + (s < total % shards) for s in range(shards)]
    copies = rows.groupBy("link").agg(F.count("*").alias("copies")).where("copies > 1")
    rows = rows.join(copies, "link", "left")
    parts = F.ceil(F.col("copies") / max(1.0, total / shards / 2))
    start = F.pmod(F.xxhash64("item"), F.lit(shards)).cast("int").alias("shard")
    kept = [id_col, "size", "text_crc32", "item"]
    linked = rows.where("copies > 1").select(
        *kept, F.xxhash64("link", F.floor(_share("item") * parts)).alias("link"), start)
    placed = propagate(checkpoint(linked), min(quota), shards)
    alone = rows.where("copies is null").select(*kept, F.lit(None).cast("long").alias("link"), start,
                                               F.lit(None).cast("long").alias("members"))
    # Large groups come first in a shard, so what exceeds its quota is documents without links, then small groups.
    order = [F.col("members").desc_nulls_last(), F.col("link").asc(), F.col("item").asc()]
    ranked = checkpoint(global_row_number(placed.select(alone.columns).union(alone), ["shard"], order, "slot", start=0))
    held = dict(ranked.groupBy("shard").agg(F.count("*")).collect())
    surplus = F.lit(0).cast("long")
    shard, slot = F.lit(None).cast("int"), F.lit(None).cast("long")
    over = 0
    for s in range(shards):
        surplus = F.when(F.col("shard") == s, F.col("slot") - quota[s] + over).otherwise(surplus)
        over += max(0, held.get(s, 0) - quota[s])
    taken = 0
    for s in range(shards):
        free = max(0, quota[s] - held.get(s, 0))
        here = (F.col("surplus") >= taken) & (F.col("surplus") < taken + free)
        shard = F.when(here, F.lit(s)).otherwise(shard)
        slot = F.when(here, F.col("surplus") - taken + held.get(s, 0)).otherwise(slot)
        taken += free
    limit = F.element_at(F.array(*[F.lit(q) for q in quota]), F.col("shard") + 1)
    fits = F.col("slot") < limit
    return ranked.withColumn("surplus", surplus).select(
        id_col, "size", "text_crc32", F.when(fits, F.col("shard")).otherwise(shard).alias("shard"),
        F.when(fits, F.col("slot")).otherwise(slot).alias("slot"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents on 8 shards of equal row counts, copies together."""
    dealt = shard_documents(read_table(spark, data_dir, "documents"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
