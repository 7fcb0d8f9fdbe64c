"""Near-duplicate documents by MinHash bands and sequential Bayesian verification.

1. Every text becomes its set of five-word shingles and a signature of
   minimal hashes. Equal sets are one class from here on, however many copies
   there are.
2. Bands of five hashes bring candidates together. Their signatures are
   compared in batches; a pair is given up as soon as the chance that it
   still reaches the threshold falls below ``MISS``.
3. Classes that survive form groups. Inside each, links are confirmed on the
   full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundtrail.llm.common import components, forest, group_starts, in_blocks, staged, table, whole_groups
from soundtrail.llm.textbytes import mix, shingles, slices, text_bytes

PERCENT = 75
BANDS, ROWS = 30, 5
HASHES = BANDS * ROWS
MISS = 1e-4
# Most class members, and most shingles, that one part of a group holds.
PART_MEMBERS = 8_000
PART_SHINGLES = 2_000_000

_RANDOM = np.random.default_rng(75)
_FACTORS = _RANDOM.integers(1, 2**32 - 1, HASHES, dtype=np.uint32) | np.uint32(1)
_SALTS = _RANDOM.integers(0, 2**32 - 1, HASHES, dtype=np.uint32)
_BAND = _RANDOM.integers(1, 2**64 - 1, (BANDS, ROWS), dtype=np.uint64) | np.uint64(1)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The minimal value of the shingles under each of the hash functions."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, 2**32 - 1, np.uint32)
    for begin in range(0, len(short), 4096):
        part = (short[begin : begin + 4096, None] ^ _SALTS) * _FACTORS
        part ^= part >> np.uint32(15)
        part *= np.uint32(0x2C1B3C6D)
        np.minimum(least, part.min(0), out=least)
    return least


def least_matches(batch: int = ROWS * 6) -> dict[int, int]:
    """After each batch of hashes, the fewest matches that leave a pair in play.

    With a uniform prior over similarities, fewer matches mean that the
    posterior chance of reaching the threshold is below ``MISS``. Two
    one-byte hashes also agree by accident, once in 256 times.
    """
    similarity = (np.arange(2000) + 0.5) / 2000
    agree = similarity + (1 - similarity) / 256
    bounds = {}
    for n in range(batch, HASHES + 1, batch):
        m = np.arange(n + 1)[:, None]
        weight = m * np.log(agree) + (n - m) * np.log1p(-agree)
        weight = np.exp(weight - weight.max(1, keepdims=True))
        chance = weight[:, similarity >= PERCENT / 100].sum(1) / weight.sum(1)
        bounds[n] = int(np.argmax(chance >= MISS))
    return bounds


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["id", "n_shingles", "set_a", "set_b", "signature", "bands"]
    for batch in slices(batches, "text"):
        sets = shingles(*text_bytes(batch.column("text")))
        marks = np.array([signature(s) for s in sets])
        keys = np.array([mix((m.reshape(BANDS, ROWS).astype(np.uint64) * _BAND).sum(1) + _BAND[:, 0]) for m in marks])
        sums = [[mix(s ^ np.uint64(k)).sum(dtype=np.uint64) for s in sets] for k in (1, 2)]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id"),
                pa.array([len(s) for s in sets], pa.int64()),
                *(pa.array(np.array(x, np.uint64).view(np.int64)) for x in sums),
                pa.array([m.astype(np.uint8).tobytes() for m in marks], pa.binary()),
                pa.ListArray.from_arrays(
                    pa.array(np.arange(len(sets) + 1, dtype=np.int32) * BANDS), pa.array(keys.reshape(-1).view(np.int64))
                ),
            ],
            names=names,
        )


def _similar_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links ``(a, b)`` that connect the members of each bucket that may reach the threshold."""
    bounds = list(least_matches().items())
    keys = ["key", "block_a", "block_b"]
    for rows in whole_groups(batches, keys):
        ids = rows["id"].to_numpy()
        marks = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint8).reshape(-1, HASHES)
        starts = np.append(group_starts(rows, keys), len(ids))
        a, b = [], []
        for begin, end in zip(starts[:-1], starts[1:]):
            own = marks[begin:end]

            def near(i: int, rest: np.ndarray, own=own) -> np.ndarray:
                alive, matches, seen = np.arange(len(rest)), np.zeros(len(rest), np.int64), 0
                for n, least in bounds:
                    matches = matches + (own[rest[alive], seen:n] == own[i, seen:n]).sum(1)
                    alive, matches, seen = alive[matches >= least], matches[matches >= least], n
                return np.isin(np.arange(len(rest)), alive)

            root = forest(end - begin, near)
            found = np.flatnonzero(root != np.arange(end - begin))
            a.append(ids[begin + found])
            b.append(ids[begin + root[found]])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])


def _equal_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links ``(a, b)`` that connect the members of each group whose full sets reach the threshold."""
    keys = ["root", "block_a", "block_b"]
    for rows in whole_groups(batches, keys, 500):
        ids = rows["id"].to_numpy()
        starts = np.append(group_starts(rows, keys), len(ids))
        a, b = [], []
        for begin, end in zip(starts[:-1], starts[1:]):
            sets = [s for part in slices(rows.slice(begin, end - begin).to_batches(), "text") for s in shingles(*text_bytes(part.column("text")))]
            root = linked_sets(sets)
            found = np.flatnonzero(root != np.arange(end - begin))
            a.append(ids[begin + found])
            b.append(ids[begin + root[found]])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])


def linked_sets(sets: list[np.ndarray]) -> np.ndarray:
    """The first set that each set is linked with, directly or over others."""
    size = np.array([len(s) for s in sets])
    _, code = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(size)
    own = [code[e - n : e] for e, n in zip(ends, size)]
    mark = np.zeros(len(code) + 1, bool)
    state = {"n": -1}

    def near(i: int, rest: np.ndarray) -> np.ndarray:
        # The codes of the remaining sets are kept back to back; sets that
        # were reached in the meantime are left out once they are half.
        if state["n"] < 0 or len(rest) < state["n"] / 2:
            state.update(n=len(rest), of=rest, flat=np.concatenate([own[k] for k in rest]), at=np.cumsum(size[rest]) - size[rest])
        mark[own[i]] = True
        common = np.add.reduceat(mark[state["flat"]], state["at"], dtype=np.int64)
        mark[own[i]] = False
        common = common[np.searchsorted(state["of"], rest)]
        return 100 * common >= PERCENT * (size[rest] + size[i] - common)

    return forest(len(sets), near)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document row: id, ``n_shingles``, ``component_id``, ``kept``.

    Two documents are linked when their shingle sets have a Jaccard
    similarity of at least 0.75; ``component_id`` is the smallest id that
    links lead to. Texts without words, null ones included, are linked with
    nothing. Ids are whole numbers; rows that share an id are kept or dropped
    together, and rows without one are left out.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    schema = "id long, n_shingles long, set_a long, set_b long, signature binary, bands array<long>"
    all_rows = staged(texts.mapInArrow(_describe, schema), "signatures")
    classes = staged(
        all_rows.where("n_shingles > 0")
        .groupBy("set_a", "set_b")
        .agg(F.min(F.struct("id", "n_shingles", "signature", "bands")).alias("c"), F.max("id").alias("last"))
        .select("set_a", "set_b", "c.*", "last"),
        "classes",
    )

    banded = classes.select("id", F.explode("bands").alias("key"))
    shared = banded.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    met = banded.join(shared, "key").join(classes.select("id", "signature"), "id")
    met = in_blocks(met, "key", "id", F.ceil(F.col("n") / PART_MEMBERS)).drop("n")
    order = ["key", "block_a", "block_b"]
    maybe = met.repartition(*order).sortWithinPartitions(*order, "id").mapInArrow(_similar_signatures, "a long, b long")

    order = ["root", "block_a", "block_b"]
    groups = staged(components(maybe).join(classes.select(F.col("id").alias("node"), "n_shingles"), "node"), "groups")
    sizes = groups.groupBy("root").agg(F.sum("n_shingles").alias("total"))
    members = in_blocks(groups.join(sizes, "root"), "root", "node", F.ceil(F.col("total") / PART_SHINGLES))
    own = texts.dropDuplicates(["id"]) if _repeats(all_rows) else texts
    # The list of members grows with the corpus, so it is never broadcast.
    members = members.select("node", *order).hint("merge").join(own, F.col("node") == F.col("id"))
    sure = (
        members.select("id", "text", *order)
        .repartition(*order)
        .sortWithinPartitions(*order, "id")
        .mapInArrow(_equal_sets, "a long, b long")
    )
    found = components(sure)
    named = classes.join(found, F.col("id") == F.col("node"), "left").select(
        "set_a", "set_b", F.coalesce("root", "id").alias("component_id")
    )
    return (
        all_rows.select("id", "n_shingles", "set_a", "set_b")
        .join(named, ["set_a", "set_b"], "left")
        .withColumn("component_id", F.coalesce("component_id", "id"))
        .select(F.col("id").alias(id_col), "n_shingles", "component_id", (F.col("component_id") == F.col("id")).alias("kept"))
    )


def _repeats(rows: DataFrame) -> bool:
    """Whether any id stands in several rows."""
    return not rows.groupBy("id").count().where("count > 1").isEmpty()


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicates(table(spark, folder, "documents"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near-duplicates: the one with the smallest id, rows without an id last.

    Every row counts for itself, so a document that was loaded twice stays
    once, and different texts under one id don't share their fate.
    """
    rows = staged(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "_row")
    groups = near_duplicates(rows, "_row").select("_row", "component_id")
    kept = rows.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(F.min(order)["_row"].alias("_row"))
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)
