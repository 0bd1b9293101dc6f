"""Text analytics: word splitting, term frequencies, top words and co-occurrence.

Words are the pieces between single spaces, with case, punctuation and empty
pieces kept. Counting explodes words and aggregates with a partial (map-side)
aggregate; co-occurrence matches each text against its group's top-word list
inside the row, so texts are never shuffled by their (possibly huge) group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.scalars import split_words
from quarry.operators.relational import global_row_number, top_k_per_group


def field_texts(df: DataFrame, fields: Sequence[str], keep: Sequence[str] = (), field_col: str = "field",
                text_col: str = "text") -> DataFrame:
    """One row per input row and text field: (keep..., field, text)."""
    pairs = F.array(*[F.struct(F.lit(f).alias(field_col), F.col(f).alias(text_col)) for f in fields])
    return df.select(*keep, F.inline(pairs))


def explode_words(df: DataFrame, text: str = "text", word_col: str = "word") -> DataFrame:
    """One row per word occurrence; NULL text gives no rows, '' gives one empty word."""
    return df.select(*[c for c in df.columns if c != text], F.explode(split_words(text)).alias(word_col))


def word_count(df: DataFrame, keys: Sequence[str], text: str = "text", count_col: str = "n") -> DataFrame:
    """Occurrences of every word per key group."""
    return explode_words(df.select(*keys, text), text).groupBy(*keys, "word").agg(F.count(F.lit(1)).alias(count_col))


def rank_words(counts: DataFrame, group_cols: Sequence[str], count_col: str = "n", rank_col: str = "rank") -> DataFrame:
    """Ranks every word of each group by count descending, then word (code point order)."""
    ranked = global_row_number(counts, group_cols, [F.col(count_col).desc(), F.col("word").asc()], rank_col)
    return ranked.withColumn(rank_col, F.col(rank_col).cast("int"))


def top_words(counts: DataFrame, group_cols: Sequence[str], k: int = 100, count_col: str = "n") -> DataFrame:
    """The k most frequent words of each group, ranked from 1 (ties by word)."""
    out = top_k_per_group(counts, group_cols, [F.col(count_col).desc(), F.col("word").asc()], k)
    return out.withColumn("rank", F.col("rank").cast("int"))


def word_cooccurrence(texts: DataFrame, top: DataFrame, group_cols: Sequence[str], text: str = "text",
                      match: str = "substring") -> DataFrame:
    """Co-occurrence counts of each group's top words over the group's texts.

    ``top`` holds (group..., word, rank) with at most k words per group. Each
    group's words travel as one array to every text of the group (the array
    table has one row per group, so Spark broadcasts it while it is small), the words found in
    the text are picked inside the row, and each text emits at most k*k pairs
    before a partial aggregate. ``match='substring'`` finds a word anywhere in
    the text, ``match='token'`` only as a whole space-separated word. Zero cells
    come from the per-group k x k grid.
    """
    lists = top.groupBy(*group_cols).agg(
        F.array_sort(F.collect_list(F.struct(F.col("rank").alias("rank"), F.col("word").alias("word"))))
        .alias("__words"))
    t = texts.where(F.col(text).isNotNull()).select(*group_cols, text)
    joined = t.alias("t").join(lists.alias("w"), [F.col(f"t.{c}").eqNullSafe(F.col(f"w.{c}")) for c in group_cols])
    if match == "substring":
        found = F.filter(F.col("__words"), lambda w: F.col(f"t.{text}").contains(w["word"]))
    elif match == "token":
        tokens = F.array_distinct(split_words(F.col(f"t.{text}")))
        found = F.filter(F.col("__words"), lambda w: F.array_contains(tokens, w["word"]))
    else:
        raise ValueError(f"unknown match rule {match!r}")
    matched = joined.select(*[F.col(f"t.{c}").alias(c) for c in group_cols], found.alias("__found"))
    pairs = (matched.select(*group_cols, F.explode("__found").alias("a"), "__found")
             .select(*group_cols, "a", F.explode("__found").alias("b")))
    counts = pairs.groupBy(*group_cols, F.col("a.word").alias("word_a"), F.col("b.word").alias("word_b")) \
        .agg(F.count(F.lit(1)).alias("n"))
    grid = (lists.select(*group_cols, F.explode("__words").alias("a"), "__words")
            .select(*group_cols, "a", F.explode("__words").alias("b"))
            .select(*group_cols, F.col("a.word").alias("word_a"), F.col("b.word").alias("word_b"),
                    F.col("a.rank").alias("rank_a"), F.col("b.rank").alias("rank_b")))
    cond = [grid[c].eqNullSafe(counts[c]) for c in group_cols] + \
        [grid["word_a"] == counts["word_a"], grid["word_b"] == counts["word_b"]]
    out = grid.join(counts, cond, "left")
    return out.select(*[grid[c] for c in group_cols], grid["word_a"], grid["word_b"], grid["rank_a"],
                      grid["rank_b"], F.coalesce(counts["n"], F.lit(0)).cast("long").alias("n"))


def tokenize(df: DataFrame, text: str, out: str = "tokens") -> DataFrame:
    """Lower-cases and splits at white space (single-spaced text: at each space)."""
    return df.withColumn(out, F.split(F.lower(F.col(text)), r"\s", -1))


def regex_tokenize(df: DataFrame, text: str, out: str = "tokens", pattern: str = "[^a-z0-9_]") -> DataFrame:
    """Lower-cases, splits at every character matching ``pattern`` and drops empty pieces."""
    pieces = F.split(F.lower(F.col(text)), pattern, -1)
    return df.withColumn(out, F.filter(pieces, lambda x: x != F.lit("")))
