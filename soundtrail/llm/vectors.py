"""Near-duplicate vectors by NN-descent.

A neighbour graph starts from vectors that random hyperplanes sort next to
each other and improves by comparing neighbours of neighbours. Equal vectors
take part as one, however many they are. Lists hold
the ``LIST`` best neighbours only. Where a list is full of links, which may
hide others, the search goes on with a second list for neighbours outside the
vector's group, until no such list is full of links; each group is then
searched in blocks. An audit against all vectors measures the recall and asks
for another start while it is too low.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from soundtrail.llm.common import components, forest, group_starts, in_blocks, staged, table, whole_groups

THRESHOLD = 0.98
LIST = 10
STARTS = 10
PLANES = 24
PART = 4_000
# The lists have settled when a round adds less than this share to their cosines.
SETTLED = 0.001
# Audited vectors of groups that outgrow a list, and of all others, of which few have links.
AUDITED, AUDITED_APART = 400, 2_000
RECALL = 0.95
PAIRS = "a long, b long, cos double, inside boolean"


def unit(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The vectors of a list column, all of one size, scaled to length 1 in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    values = values / np.abs(values).max(1, keepdims=True)
    return values / np.sqrt((values * values).sum(1, keepdims=True))


def _scatter(seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.asarray(batch.column("size"))
            for own in np.unique(size):
                part = batch.filter(pa.array(size == own))
                v = unit(part.column("v"))
                for start in range(STARTS):
                    planes = np.random.default_rng((seed, start, int(own))).normal(size=(v.shape[1], PLANES))
                    code = (v @ planes > 0) @ (1 << np.arange(PLANES))[::-1]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(v), start)), pa.array(code), *(part.column(c) for c in ("label", "size", "id", "home", "v"))],
                        names=["start", "code", "label", "size", "id", "home", "v"],
                    )

    return run


def _pairs(a: np.ndarray, b: np.ndarray, cos: np.ndarray, inside: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)), pa.array(cos), pa.array(inside)], names=["a", "b", "cos", "inside"]
    )


def _next_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each vector with those that follow it, and its group, in the order of the hyperplanes."""
    for rows in batches:
        ids, homes = rows["id"].to_numpy(), rows["home"].to_numpy()
        starts = np.append(group_starts(rows, ["start", "label", "size"]), len(ids))
        for begin, end in zip(starts[:-1], starts[1:]):
            v, own, home = unit(rows["v"].slice(begin, end - begin)), ids[begin:end], homes[begin:end]
            ends = np.append(np.flatnonzero(home[1:] != home[:-1]) + 1, len(own))
            after = ends[np.searchsorted(ends, np.arange(len(own)), "right")]
            for step in range(LIST):
                a = np.flatnonzero(after + step < len(own))
                b = after[a] + step
                if len(a):
                    yield _pairs(own[a], own[b], (v[a] * v[b]).sum(1), home[a] == home[b])


def _among_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the neighbours of one vector with each other."""
    for rows in whole_groups(batches, ["of", "part"]):
        ids, homes, inner, outer = (rows[c].to_numpy() for c in ("id", "home", "inner", "outer"))
        starts = np.append(group_starts(rows, ["of", "part"]), len(ids))
        a, b, cos, inside = [], [], [], []
        for begin, end in zip(starts[:-1], starts[1:]):
            v = unit(rows["v"].slice(begin, end - begin))
            i, j = np.triu_indices(end - begin, 1)
            c = (v @ v.T)[i, j]
            i, j = begin + i, begin + j
            same = homes[i] == homes[j]
            better = c > np.where(same, np.minimum(inner[i], inner[j]), np.minimum(outer[i], outer[j]))
            a.append(ids[i[better]])
            b.append(ids[j[better]])
            cos.append(c[better])
            inside.append(same[better])
        yield _pairs(*map(np.concatenate, (a, b, cos, inside)))


def _count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the links inside a block, copies included, and connect the members that have one.

    Pairs of the same part meet in several blocks; they count where both
    parts are the same.
    """
    keys = ["root", "block_a", "block_b"]
    for rows in whole_groups(batches, keys, 2_000):
        starts = np.append(group_starts(rows, keys), rows.num_rows)
        for begin, end in zip(starts[:-1], starts[1:]):
            own = rows.slice(begin, end - begin)
            v, ids, part, copies = unit(own["v"]), *(own[c].to_numpy() for c in ("id", "part", "copies"))
            mixed = own["block_a"][0].as_py() != own["block_b"][0].as_py()
            links = np.zeros(len(ids), np.int64)
            for at in range(0, len(ids), 500):
                linked = (v[at : at + 500] @ v.T >= THRESHOLD) & (ids[at : at + 500, None] != ids)
                if mixed:
                    linked &= part[at : at + 500, None] != part
                links[at : at + 500] = linked @ copies
            root = forest(len(ids), lambda i, rest, v=v: v[rest] @ v[i] >= THRESHOLD)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links), pa.array(ids[root])], names=["id", "n", "root"])


def _best(pairs: DataFrame) -> DataFrame:
    """The nearest neighbours of every vector inside and outside its group: ``id``, ``of``, ``cos``, ``inside``."""
    both = pairs.select(F.col("a").alias("id"), F.col("b").alias("of"), "cos", "inside").union(pairs.select("b", "a", "cos", "inside"))
    both = both.groupBy("id", "of", "inside").agg(F.max("cos").alias("cos")).select("id", "of", "cos", "inside")
    rank = F.row_number().over(Window.partitionBy("id", "inside").orderBy(F.desc("cos"), "of"))
    return both.withColumn("rank", rank).where(F.col("rank") <= LIST).drop("rank")


def _descend(graph: DataFrame, vectors: DataFrame) -> DataFrame:
    """One round: neighbours of neighbours join, and better ones enter the lists."""
    # The worst neighbour of a full list; anything is better than a free place.
    worst = lambda own: F.when(F.count_if(own) >= LIST, F.min(F.when(own, F.col("cos")))).otherwise(-2.0)
    floor = graph.groupBy("id").agg(worst(F.col("inside")).alias("inner"), worst(~F.col("inside")).alias("outer"))
    around = graph.select("of", "id").union(graph.select("id", "of")).distinct()
    # A vector that is in very many lists has its neighbours dealt into parts.
    degree = around.groupBy("of").agg(F.count(F.lit(1)).alias("degree"))
    around = (
        around.join(degree, "of")
        .withColumn("part", F.pmod(F.xxhash64("id", "of"), F.ceil(F.col("degree") / (4 * LIST))))
        .select("of", "part", "id")
        .join(floor, "id")
        .join(vectors.select("id", "home", "v"), "id")
    )
    found = (
        around.repartition("of", "part")
        .sortWithinPartitions("of", "part")
        .mapInArrow(_among_neighbours, PAIRS)
        .union(graph)
    )
    return staged(_best(found), "neighbours")


def _closeness(graph: DataFrame) -> float:
    """The sum of all cosines in the lists, which grows as they fill and improve."""
    return graph.agg(F.sum(F.col("cos") + 1)).first()[0] or 0.0


def _at_home(vectors: DataFrame, groups: DataFrame) -> DataFrame:
    """The vectors with the group that each is in; one without links is its own."""
    return staged(
        vectors.drop("home").join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("home", F.coalesce("root", "id")).drop("root"),
        "at-home",
    )


def _hides_links(graph: DataFrame) -> bool:
    """Whether any list of neighbours outside the group is full of links."""
    links = graph.where(~F.col("inside") & (F.col("cos") >= THRESHOLD))
    return not links.groupBy("id").count().where(F.col("count") >= LIST).isEmpty()


def near_duplicate_vectors(
    rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """One row per input row: id, ``n_links``, ``component_id``, ``kept``.

    Vectors with the same label and size are linked at a cosine of at least
    0.98. Null labels, null and zero vectors and vectors with null or
    non-finite members are linked with nothing. ``component_id`` is the
    smallest id that links lead to. Ids are whole numbers; of rows that share
    one, an arbitrary vector counts.
    """
    good = (
        F.col("label").isNotNull()
        & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("v", lambda x: x != 0)
    )
    every = staged(
        rows.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(label_col).alias("key"), F.col(label_col).alias("label"), F.col(vector_col).alias("v"))
        .where(good & F.col("id").isNotNull())
        .select("id", F.col("key").alias("label"), F.size("v").alias("size"), "v")
        .dropDuplicates(["id"])
        .withColumns({"h1": F.xxhash64("label", "v"), "h2": F.xxhash64(F.lit(1), "label", "v")}),
        "all-vectors",
    )
    vectors = staged(
        every.groupBy("h1", "h2")
        .agg(F.min(F.struct("id", "label", "size", "v")).alias("c"), F.count(F.lit(1)).alias("copies"))
        .select("h1", "h2", "copies", "c.*", F.col("c.id").alias("home")),
        "vectors",
    )
    graph, seed, audits = None, 0, 0
    while True:
        order = ["start", "label", "size", "code", F.xxhash64("id")]
        pairs = (
            vectors.mapInArrow(_scatter(seed), "start long, code long, label long, size int, id long, home long, v " + dict(vectors.dtypes)["v"])
            .repartitionByRange(*order)
            .sortWithinPartitions(*order)
            .mapInArrow(_next_in_order, PAIRS)
        )
        if graph is not None:
            home = vectors.select("id", "home")
            known = graph.drop("inside").join(home, "id").join(home.toDF("of", "home_of"), "of")
            pairs = pairs.union(known.select("id", "of", "cos", F.col("home") == F.col("home_of")))
        graph = staged(_best(pairs), "neighbours")
        was, now = -1.0, _closeness(graph)
        while now - was > SETTLED * now:
            graph = _descend(graph, vectors)
            was, now = now, _closeness(graph)
        seed += 1
        # Groups only grow: the lists may have lost links inside them.
        links = graph.where(F.col("cos") >= THRESHOLD).select("id", "of").union(vectors.where("home != id").select("id", "home"))
        groups = components(links.toDF("a", "b"))
        if not _hides_links(graph):
            counted = _links(groups, vectors)
            audits += 1
            if _recall(counted, groups, vectors) >= RECALL:
                break
            if audits == 10:
                raise RuntimeError("the neighbour graph stays incomplete after ten starts")
        vectors = _at_home(vectors, groups)
    found = counted.groupBy("id").agg(F.sum("n").alias("n"))
    roots = components(counted.select(F.col("id").alias("a"), F.col("root").alias("b")))
    linked = (
        vectors.select("h1", "h2", "id", "copies")
        .join(found, "id", "left")
        .join(roots, F.col("id") == F.col("node"), "left")
        .select("h1", "h2", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "id").alias("root"))
        .where("n_links > 0")
    )
    linked = every.select("id", "h1", "h2").join(linked, ["h1", "h2"]).drop("h1", "h2")
    return (
        rows.select(F.col(id_col).cast("long").alias("id"))
        .join(linked, "id", "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("root", "id").alias("component_id"),
            F.coalesce(F.coalesce("root", "id") == F.col("id"), F.lit(True)).alias("kept"),
        )
    )


def _links(groups: DataFrame, vectors: DataFrame) -> DataFrame:
    """Count every linked vector's links in its group: ``id``, ``n``, ``root`` per block."""
    sizes = groups.groupBy("root").agg(F.count(F.lit(1)).alias("total"))
    members = groups.join(sizes, "root").withColumn("parts", F.ceil(F.col("total") / PART))
    members = members.withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))
    members = in_blocks(members, "root", "node", F.col("parts")).select("root", "block_a", "block_b", "part", F.col("node").alias("id"))
    order = ["root", "block_a", "block_b"]
    blocks = members.join(vectors.select("id", "v", "copies"), "id").repartition(*order).sortWithinPartitions(*order, "id")
    return staged(blocks.mapInArrow(_count_links, "id long, n long, root long"), "links")


def _recall(counted: DataFrame, groups: DataFrame, vectors: DataFrame) -> float:
    """Share of its links that an audited vector has on average, in large groups or apart from them, whichever is less.

    Audited vectors are compared with all others; those without links don't count.
    """
    large = groups.join(groups.groupBy("root").count().where(F.col("count") > LIST), "root").select(F.col("node").alias("id"))
    choice = [F.xxhash64("id"), F.col("id")]
    own = vectors.select("id", "label", "size", "v")
    asked = [
        own.join(large, "id", how).orderBy(*choice).limit(n).toArrow() for how, n in (("left_semi", AUDITED), ("left_anti", AUDITED_APART))
    ]
    inside = set(asked[0]["id"].to_pylist())
    queries = []
    for part in asked:
        sizes = part["size"].to_numpy()
        for s in np.unique(sizes):
            same = part.filter(pa.array(sizes == s))
            for at in range(0, same.num_rows, AUDITED):
                q = same.slice(at, AUDITED)
                queries.append((int(s), q["id"].to_numpy(), q["label"].to_numpy(), unit(q["v"])))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.asarray(batch.column("size"))
            parts = {int(s): batch.filter(pa.array(size == s)) for s in np.unique(size)}
            units = {s: unit(part.column("v")) for s, part in parts.items()}
            for s, ids, labels, q in queries:
                if s in parts:
                    own, label, copies = (np.asarray(parts[s].column(c)) for c in ("id", "label", "copies"))
                    linked = (q @ units[s].T >= THRESHOLD) & (labels[:, None] == label) & (ids[:, None] != own)
                    n = linked @ copies
                    yield pa.RecordBatch.from_arrays([pa.array(ids[n > 0]), pa.array(n[n > 0])], names=["id", "n"])

    truth = vectors.mapInArrow(compare, "id long, n long").groupBy("id").agg(F.sum("n").alias("all"))
    known = counted.groupBy("id").agg(F.sum("n").alias("n"))
    shares: dict[bool, list[float]] = {True: [], False: []}
    for row in truth.join(known, "id", "left").collect():
        shares[row["id"] in inside].append((row["n"] or 0) / row["all"])
    return min((sum(own) / len(own) for own in shares.values() if own), default=1.0)


def document_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every embedding."""
    return near_duplicate_vectors(table(spark, folder, "embeddings"))
