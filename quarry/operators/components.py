"""Components of a graph: nodes joined by links, or strongly connected ones and how others hang on the largest."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.graph import fixed_partitions, partitioned_links
from quarry.operators.relational import global_row_number
from quarry.session import materialize, new_output_dir

TRIMS = 2
JUMP_EVERY = 2
#: Rounds in which most nodes of a large component find each other.
FIRST_ROUNDS = 6
#: Links that are followed to their end in one task; about a hundred megabytes.
TASK_LINKS = 1_000_000


def _kept(df: DataFrame) -> DataFrame:
    """Writes a table and reads it back.

    A checkpoint would hand on the estimated sizes of the joins behind it. They multiply
    in every round of a loop, until the numbers themselves take all the time.
    """
    return materialize(df, new_output_dir(df.sparkSession, "components"))


def _spread(links: DataFrame, task_links: int, most: int | None = None) -> DataFrame:
    """``node, f, b`` for both ends of all links: the least node that reaches a node, and the least that it reaches.

    Links are ``src, dst``. They are gathered by node once, in both directions, and stay where they are. Only nodes
    whose labels fell in the last round pass them on. Every few rounds a label is replaced by the label of the node
    that it names, which shortens the way along chains. At most ``task_links`` links are followed in one task.
    After ``most`` rounds labels may still be too high, but they name nodes that do reach, or are reached.
    """
    if links.count() <= task_links:
        return _kept(links.repartition(1).mapInPandas(_spread_in_task, "node long, f long, b long"))
    spark, node = links.sparkSession, F.col("node")
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with fixed_partitions(spark):
        ahead, outs = partitioned_links(links, n_parts)
        back, ins = partitioned_links(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")), n_parts)
        labels = _kept(outs.select(F.col("node_id").alias("node"), F.col("slots").alias("outs")).join(
            ins.select(F.col("node_id").alias("node"), F.col("slots").alias("ins")), "node").select(
            node, node.alias("f"), node.alias("b"), F.lit(True).alias("fell"), "outs", "ins"))
    rounds = 0
    while rounds != most and not labels.where("fell").isEmpty():
        with fixed_partitions(spark):
            labels = _kept(_lowered(labels.withColumn("fell", F.lit(False))
                                    .join(_passed_on(ahead, labels, "f", "outs"), "node", "left")
                                    .join(_passed_on(back, labels, "b", "ins"), "node", "left")))
        rounds += 1
        if rounds % JUMP_EVERY == 0:
            far = labels.join(labels.select(F.col("node").alias("f"), F.col("f").alias("new_f")).where("new_f < f"), "f", "left")
            far = far.join(labels.select(F.col("node").alias("b"), F.col("b").alias("new_b")).where("new_b < b"), "b", "left")
            labels = _kept(_lowered(far))
    return labels.select("node", "f", "b")


def _passed_on(links: DataFrame, labels: DataFrame, label: str, slots: str) -> DataFrame:
    """The least label that each node gets from those whose labels fell."""
    sent = labels.where("fell").select(F.col("node").alias("src"), label,
                                       F.explode(F.sequence(F.lit(0), F.col(slots) - 1)).alias("slot"))
    return (links.join(sent.hint("shuffle_hash"), ["src", "slot"]).select(label, F.explode("targets").alias("node"))
            .groupBy("node").agg(F.min(label).alias(f"new_{label}")))


def _lowered(joined: DataFrame) -> DataFrame:
    """Takes over lower labels and marks the nodes where there are any."""
    fell = F.coalesce(F.col("new_f") < F.col("f"), F.lit(False)) | F.coalesce(F.col("new_b") < F.col("b"), F.lit(False))
    return joined.select("node", F.least("f", "new_f").alias("f"), F.least("b", "new_b").alias("b"),
                         (F.col("fell") | fell).alias("fell"), "outs", "ins")


def _spread_in_task(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    links = pd.concat([pd.DataFrame({"src": [], "dst": []}, dtype="int64"), *parts])
    nodes, at = np.unique(links[["src", "dst"]].to_numpy().T.ravel(), return_inverse=True)
    src, dst = at[:len(links)], at[len(links):]
    f, b, before = np.arange(len(nodes)), np.arange(len(nodes)), None
    while before != (before := (f.sum(), b.sum())):
        np.minimum.at(f, dst, f[src])
        np.minimum.at(b, src, b[dst])
        f, b = f[f], b[b]
    yield pd.DataFrame({"node": nodes, "f": nodes[f], "b": nodes[b]})


def _trimmed(links: DataFrame) -> DataFrame:
    """Drops links from nodes that nothing links to and to nodes without links: no cycle runs over them."""
    links = _kept(links)
    for _ in range(TRIMS):
        links = _kept(links.join(links.select(F.col("dst").alias("src")).distinct(), "src", "left_semi")
                           .join(links.select(F.col("src").alias("dst")).distinct(), "dst", "left_semi").select("src", "dst"))
    return links


def _joined(links: DataFrame, roots: DataFrame) -> DataFrame:
    """The links that are left when each ``node`` of ``roots`` becomes one with its ``root``."""
    for end in ("src", "dst"):
        links = links.join(roots.withColumnRenamed("node", end), end, "left").withColumn(end, F.coalesce("root", end)).drop("root")
    return _kept(links.where("src != dst").distinct())


def connected_components(links: DataFrame, a: str, b: str, task_links: int = TASK_LINKS) -> DataFrame:
    """``node, component`` of every node at either end of a link, whose direction does not count.

    ``component`` is the smallest node that can be reached.
    """
    ahead = links.select(F.col(a).alias("src"), F.col(b).alias("dst"))
    both = _kept(ahead.union(ahead.select("dst", "src")))
    return _spread(both, task_links).select("node", F.col("f").alias("component"))


def strong_components(edges: DataFrame, src: str = "src", dst: str = "dst", task_links: int = TASK_LINKS) -> DataFrame:
    """``node_id, component, component_size, role`` of every node.

    Nodes of a component reach each other both ways; ``component`` is its smallest id.
    The core is the largest component, that with the smallest id if there are several.
    ``role`` is ``core``, ``in`` (reaches the core), ``out`` (reached from it) or ``other``.
    Links with a null end are ignored.

    Nodes are numbered, the best linked first. Each round finds the least number
    that reaches a node and the least that it reaches. Where both are the same, that
    node's component is found. Other nodes share a component only if both numbers
    agree, so all links between different ones go before the next round. In a large
    graph, nodes that meet early become one node before that: few links are then left
    for the many rounds that chains need. Roles are read off the same labels after
    every component has become one node, the core being the least of all.
    """
    links = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).where("src IS NOT NULL AND dst IS NOT NULL")
    ends = links.select(F.explode(F.array(F.struct(F.col("src").alias("id"), F.lit(1).alias("o"), F.lit(0).alias("i")),
                                          F.struct(F.col("dst").alias("id"), F.lit(0).alias("o"), F.lit(1).alias("i")))).alias("e"))
    degrees = ends.groupBy("e.id").agg(F.least(F.sum("e.o"), F.sum("e.i")).alias("deg"))
    nodes = _kept(global_row_number(degrees, [], [F.desc("deg"), F.asc("id")], "node").select("id", "node"))
    links = links.where("src != dst").distinct()
    for end in ("src", "dst"):
        links = links.join(nodes.withColumnRenamed("id", end), end).drop(end).withColumnRenamed("node", end)
    links, rooted = _kept(links), nodes.withColumnRenamed("node", "root")
    if links.count() > task_links:
        met = _kept(_spread(links, task_links, FIRST_ROUNDS).where("f = b AND f < node").select("node", F.col("f").alias("root")))
        links, rooted = _joined(links, met), _rerooted(rooted, met)

    left, found = links, None
    while not (left := _trimmed(left)).isEmpty():
        labels = _spread(left, task_links)
        met = labels.where("f = b").select("node", F.col("f").alias("root"))
        found = met if found is None else _kept(found.union(met))
        open_ = labels.where("f != b")
        left = (left.join(open_.withColumnRenamed("node", "src"), "src")
                .join(open_.select(F.col("node").alias("dst"), F.col("f").alias("g"), F.col("b").alias("c")), "dst")
                .where("f = g AND b = c").select("src", "dst"))
    if found is not None:
        links, rooted = _joined(links, found), _rerooted(rooted, found)
    sizes = rooted.groupBy("root").agg(F.min("id").alias("component"), F.count(F.lit(1)).alias("component_size"))
    core = sizes.orderBy(F.desc("component_size"), "component").first()
    root = core.root if core else 0
    ends = [F.when(F.col(end) != root, F.col(end)).otherwise(0).alias(end) for end in ("src", "dst")]
    near = _spread(_kept(links.select(*ends)), task_links).withColumnRenamed("node", "root")
    role = (F.when(F.col("root") == root, "core").when(F.col("f") == 0, "out").when(F.col("b") == 0, "in")
            .otherwise("other"))
    told = sizes.join(near, "root", "left").select("root", "component", "component_size", role.alias("role"))
    return rooted.join(told, "root").select(F.col("id").alias("node_id"), "component", "component_size", "role")


def _rerooted(rooted: DataFrame, roots: DataFrame) -> DataFrame:
    """Takes over the roots that were found for earlier roots."""
    further = roots.select(F.col("node").alias("root"), F.col("root").alias("further"))
    return _kept(rooted.join(further, "root", "left").select("id", F.coalesce("further", "root").alias("root")))
