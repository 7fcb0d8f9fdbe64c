"""Helpers the corpus operators share: tables, staging, whole groups inside tasks, components."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundtrail.session import work_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later steps then read finished files instead of computing the rows again,
    also after executors are lost.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_groups(
    batches: Iterable[pa.RecordBatch], keys: list[str], rows: int = 20_000
) -> Iterator[pa.Table]:
    """Join sorted batches into tables of at least ``rows`` rows that never cut a group in two."""
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(pa.Table.from_batches([batch]))
        if sum(t.num_rows for t in held) < rows:
            continue
        whole = pa.concat_tables(held)
        cut = int(group_starts(whole, keys)[-1])
        held = [whole.slice(cut)]
        if cut:
            yield whole.slice(0, cut)
    if held:
        yield pa.concat_tables(held)


def group_starts(rows: pa.Table, keys: list[str]) -> np.ndarray:
    """Where each run of equal keys begins."""
    new = np.zeros(rows.num_rows, bool)
    new[:1] = True
    for key in keys:
        values = rows[key].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def forest(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """The first node reachable from each of ``n`` nodes.

    ``near(i, rest)`` says which of ``rest`` are linked with ``i``. Each node
    is compared only with those that nothing has reached yet, so a group of
    copies takes one pass rather than all pairs.
    """
    root = np.arange(n)
    left = np.arange(n)
    while len(left):
        first, left = left[0], left[1:]
        queue = [first]
        while queue and len(left):
            hit = near(queue.pop(), left)
            root[left[hit]] = first
            queue.extend(left[hit])
            left = left[~hit]
    return root


def in_blocks(members: DataFrame, group: str, member: str, parts) -> DataFrame:
    """Deal each group of ``parts`` parts into blocks of two parts, ``block_a`` and ``block_b``.

    Every pair of a group's members meets in a block, and no task ever holds
    more than two parts. Groups of one part, nearly all, are not multiplied.
    """
    part = F.pmod(F.xxhash64(member), F.col("_parts"))
    return (
        members.withColumn("_parts", parts.cast("long"))
        .withColumn("_part", part)
        .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1)))
        .withColumn("block_a", F.least("_part", "_other"))
        .withColumn("block_b", F.greatest("_part", "_other"))
        .drop("_parts", "_part", "_other")
    )


def components(links: DataFrame) -> DataFrame:
    """Connected components of the links ``(a, b)``: one row ``(node, root)`` per linked node.

    ``root`` is the smallest node of the component; the root itself has a row
    too. Alternates large-star and small-star steps, whose number grows with
    the logarithm of the longest path; each step is staged.
    """
    edges = staged(
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct(), "links"
    )
    while not _all_stars(edges):
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        edges = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        edges = staged(edges, "large-star")
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        edges = (
            edges.join(least, "u")
            .select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.u", "e.v")
            .where("u > v")
            .distinct()
        )
        edges = staged(edges, "small-star")
    named = edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return named.union(named.select("root", "root").distinct())


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node hangs on one root and no root hangs on another."""
    roles = edges.select(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select("v", F.lit(0), F.lit(1))
    )
    per_node = roles.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return per_node.where("up > 1 or (up = 1 and down = 1)").isEmpty()
