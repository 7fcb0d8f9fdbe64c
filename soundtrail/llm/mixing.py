"""Mixing sources to target weights by pivotal rounding.

A source whose target is 1.3 times its size takes each document once and
three tenths of them twice. Which ones is decided by pivotal rounding: two
documents with open copy shares meet, a random transfer of words makes one
share 0 or 1, and the other goes on with the rest. Blocks of documents are
settled in parallel; what each leaves open meets in the next, smaller level.
The one left open at the end is rounded to the nearest whole copy.

A document that holds more than a thousandth of its source could trade with no
other and would be left open. Such documents, of which a source has fewer than
a thousand, are drawn first, one after another from the largest. The others
then supply the words still missing, so a source misses its target by less than
one small document wherever that is possible.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from soundtrail.llm.common import staged, table

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
BLOCK = 200
LARGE = 1000  # documents above this fraction of their source are drawn first

# Draw copies x by x: t words are still to be taken from documents of s words in
# all. Luck decides between the two whole numbers of copies around t / s, unless
# the rest couldn't make up for that choice and could for the other.
_DRAW = """
aggregate(docs, struct(cast(target as double) as t, cast(source_size as double) as s, array_repeat(struct(0L as id, 0 as more), 0) as done),
  (a, x) -> transform(array(struct(
        cast(floor(least(a.t / a.s, {most} - 1)) as int) as low, a.t / a.s as r, a.s - x.s as rest,
        pmod(xxhash64(x.id, {seed}), 1048576) / 1048576D as luck)), d ->
    transform(array(struct(
        greatest(0D, a.t - d.low * x.s - {most} * d.rest, d.low * x.s - a.t) as fewer,
        greatest(0D, a.t - (d.low + 1) * x.s - {most} * d.rest, (d.low + 1) * x.s - a.t) as more)), miss ->
      transform(array(d.low + case when d.luck < d.r - d.low then cast(miss.more <= miss.fewer as int) else cast(miss.more < miss.fewer as int) end), c ->
        struct(greatest(0D, least(a.t - c * x.s, {most} * d.rest)) as t, d.rest as s, array_append(a.done, struct(x.id as id, c as more)) as done)
      )[0])[0])[0])
"""

# One meeting: a = the open document so far, x = the next one. `up` words can
# go from x to a, `down` words from a to x; the chances keep both expected
# shares as they are. `p` is a share, `s` a size in words.
_MEET = """
aggregate(docs, struct(cast(null as bigint) as id, 0L as s, 0D as p, array_repeat(struct(0L as id, 0 as more), 0) as done),
  (a, x) -> case when a.s = 0 then struct(x.id as id, x.s as s, x.p as p, a.done as done) else
    transform(array(struct(
        least((1 - a.p) * a.s, x.p * x.s) as up, least(a.p * a.s, (1 - x.p) * x.s) as down,
        pmod(xxhash64(a.id, x.id, {seed}), 1048576) / 1048576D as luck)), d ->
      transform(array(case when d.luck * (d.up + d.down) < d.down then d.up else -d.down end), t ->
        transform(array(struct(a.p + t / a.s as pa, x.p - t / x.s as px)), n ->
          case when least(n.pa, 1 - n.pa) < 1e-9
            then struct(x.id as id, x.s as s, least(1D, greatest(0D, n.px)) as p,
                        array_append(a.done, struct(a.id as id, cast(round(n.pa) as int) as more)) as done)
            else struct(a.id as id, a.s as s, n.pa as p,
                        array_append(a.done, struct(x.id as id, cast(round(n.px) as int) as more)) as done)
          end)[0])[0])[0] end)
"""


def source_targets(sizes: DataFrame, weights=WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """Per source: ``source_size``, ``n_docs`` and ``target`` in words.

    Sources in code point order, null last, take the weights in turn and
    share the total of all sizes by them. A target stops at ``most`` times
    the source's size; the excess is shared again by weight. One row per
    source goes through one task, never documents.
    """
    per = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"), F.max(F.lit(1)).alias("one")
    )
    rank = F.row_number().over(Window.partitionBy("one").orderBy(F.col("source").asc_nulls_last())) - 1
    level = Window.partitionBy("one").orderBy("cap_per_weight", "rank")
    everything = Window.partitionBy("one")
    before = level.rowsBetween(Window.unboundedPreceding, -1)
    full = F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    used = F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    # The share per unit of weight if all smaller caps are reached and no other.
    share = (F.sum("source_size").over(everything) - full) / (F.sum("weight").over(everything) - used)
    return (
        per.withColumn("rank", rank)
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") % len(weights) + 1).cast("int")))
        .withColumn("cap", F.col("source_size") * float(most))
        .withColumn("cap_per_weight", F.col("cap") / F.col("weight"))
        .withColumn("share", share)
        .withColumn("share", F.min(F.when(F.col("share") < F.col("cap_per_weight"), F.struct("cap_per_weight", "rank", "share"))).over(everything)["share"])
        .select("source", "source_size", "n_docs", F.least("cap", F.coalesce(F.col("share") * F.col("weight"), F.col("cap"))).alias("target"))
    )


def mix_sources(docs: DataFrame, seed: int = 7, weights=WEIGHTS, most: float = MOST_COPIES, keys: tuple[str, ...] = ()) -> DataFrame:
    """How often the mix takes each document: ``doc_id size source_size target copies taken``.

    ``size`` counts the words, runs without ASCII white space; null and empty
    texts have none and are taken 0 times. The same input and seed always
    give the same mix. Every row has its own count, also where rows share an
    id or have none. Columns named in ``keys`` are passed on.
    """
    words = F.size(F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != ""))
    sizes = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        "source",
        F.greatest(words, F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc_id", "source", "text").alias("mark"),
        *keys,
    )
    # Equal rows are numbered, so that each is drawn for itself; which of them
    # gets which number makes no difference to the mix.
    nth = F.row_number().over(Window.partitionBy("mark").orderBy("size"))
    sizes = staged(sizes.withColumn("mark", F.xxhash64("mark", nth)), "sizes")
    targets = staged(source_targets(sizes, weights, most), "targets")

    def with_source(rows: DataFrame, per_source: DataFrame) -> DataFrame:
        per_source = F.broadcast(per_source) if targets.count() <= 10_000 else per_source
        return rows.join(per_source, rows["source"].eqNullSafe(per_source["source"])).drop(per_source["source"])

    large = F.col("size") * LARGE > F.col("source_size")
    entry = F.struct((-F.col("size")).alias("o"), F.xxhash64("mark", F.lit(seed)).alias("u"), F.col("mark").alias("id"), F.col("size").alias("s"))
    drawn = (
        with_source(sizes, targets).where(large).groupBy("source", "target", "source_size")
        .agg(F.sort_array(F.collect_list(entry)).alias("docs"))
        .select(F.col("source").alias("_source"), F.expr(_DRAW.format(seed=seed, most=int(most))).alias("m"))
    )
    drawn = staged(drawn, "large")
    left = targets.join(drawn, targets["source"].eqNullSafe(drawn["_source"]), "left").select(
        *targets.columns, F.coalesce("m.t", "target").alias("to_take"), F.coalesce("m.s", "source_size").alias("of")
    )
    ratio = F.when(F.col("of") > 0, F.col("to_take") / F.col("of")).otherwise(0.0)
    planned = (
        with_source(sizes, staged(left, "left"))
        .withColumn("whole", F.when(large, 0).otherwise(F.floor(ratio + 1e-9)).cast("int"))
        .withColumn("share", F.when(large, 0.0).otherwise(F.greatest(F.lit(0.0), ratio - F.floor(ratio + 1e-9))))
    )
    open_docs = planned.where("size > 0 and share > 0")
    rest = open_docs.groupBy("source", F.col("mark").alias("id"), "n_docs").agg(
        F.max("size").alias("s"), F.max("share").alias("p")
    )
    largest = targets.agg(F.max("n_docs")).first()[0] or 0
    levels, settled = max(1, math.ceil(math.log(max(largest, 2), BLOCK))), None
    for level in range(levels):
        blocks = F.ceil(F.col("n_docs") / float(BLOCK) ** (level + 1)) if level < levels - 1 else F.lit(1)
        met = (
            rest.withColumn("block", F.pmod(F.xxhash64("id", F.lit(seed + level)), blocks))
            .groupBy("source", "block")
            .agg(
                F.max("n_docs").alias("n_docs"),
                F.sort_array(F.collect_list(F.struct((-F.col("s")).alias("o"), F.xxhash64("id", F.lit(seed)).alias("u"), "id", "s", "p"))).alias("docs"),
            )
            .withColumn("m", F.expr(_MEET.format(seed=seed)))
            .select("source", "n_docs", "m")
        )
        met = staged(met, "pivotal")
        done = met.select("source", F.explode("m.done").alias("d")).select("source", "d.id", "d.more")
        settled = done if settled is None else settled.union(done)
        rest = met.select("source", F.col("m.id").alias("id"), "n_docs", F.col("m.s").alias("s"), F.col("m.p").alias("p")).where("id is not null")
    last = rest.select("source", "id", F.round("p").cast("int").alias("more"))
    first = drawn.select(F.col("_source").alias("source"), F.explode("m.done").alias("d")).select("source", "d.id", "d.more")
    extra = settled.union(last).union(first).select(F.col("source").alias("_source"), F.col("id").alias("_id"), "more")
    copies = F.when(F.col("size") > 0, F.col("whole") + F.coalesce("more", F.lit(0))).otherwise(0)
    return (
        planned.join(extra, (F.col("mark") == F.col("_id")) & F.col("source").eqNullSafe(F.col("_source")), "left")
        .withColumn("copies", copies.cast("int"))
        .select("doc_id", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"), *keys)
    )


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    return mix_sources(table(spark, folder, "documents"))


def take_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it."""
    rows = staged(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    copies = mix_sources(rows, keys=("_row",)).select("_row", "copies").where("copies > 0")
    return (
        rows.join(copies, "_row")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select(*docs.columns)
    )
