"""Removing long repeated byte strings with a distributed, sparse suffix array.

Sorting a suffix for every byte would multiply the corpus. Equal strings of
``LENGTH`` bytes have the same smallest 96-byte gram, so the text is cut into
stretches that share this gram (the anchor):

1. Count the anchors. Suffixes under an anchor that occurs once can't repeat.
2. Send the other stretches to buckets by anchor. Sampled splitters cut the
   order into even ranges; very frequent anchors are dealt into parts first.
3. Each bucket sorts the suffixes of its stretches by their leading tokens
   with multikey quicksort and marks equal neighbours.
4. What the parts of a frequent anchor leave open is compared across them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from soundtrail.llm.common import table, whole_groups
from soundtrail.llm.textbytes import RollingHash, mix, slices, text_bytes

LENGTH = 400
GRAM = 96
# Most stretches of one anchor that are sorted together.
PART = 10_000
# Bytes of text that are hashed at once; this takes over a hundred times as much memory.
PIECE = 1 << 20
_NO_ID = -(2**63)


def _slide(values: np.ndarray, width: int, pick: np.ufunc, none: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over every window of ``width`` values."""
    n = len(values) - width + 1
    if n < 1:
        return values[:0]
    padded = np.full(-(-len(values) // width) * width, none, values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    before = pick.accumulate(blocks, axis=1).reshape(-1)
    after = pick.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return pick(after[:n], before[width - 1 : width - 1 + n])


class Stretches:
    """Texts cut into stretches whose ``length``-byte strings share an anchor."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, length: int = LENGTH):
        gram = min(GRAM, max(1, length // 2))
        self.grams = RollingHash(data).windows(gram) | np.uint64(1)
        reach = length - gram + 1
        anchor = _slide(self.grams, reach, np.minimum, 2**64 - 1)
        # Strings that would run into the next text get no anchor.
        room = np.repeat(offsets[1:], np.diff(offsets))[: len(anchor)] - np.arange(len(anchor))
        anchor = np.where(room >= length, anchor, np.uint64(0))
        owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        padded = np.concatenate([np.zeros(reach - 1, np.uint64), anchor, np.zeros(reach - 1, np.uint64)])
        is_anchor = _slide(padded, reach, np.maximum, 0)[: len(self.grams)] == self.grams
        self.spots = np.flatnonzero(is_anchor)
        self.spot_owner = owner[self.spots]
        new = np.ones(len(anchor), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (owner[1 : len(anchor)] != owner[: len(anchor) - 1])
        begin = np.flatnonzero(new)
        end = np.append(begin[1:], len(anchor))[: len(begin)]
        real = anchor[begin] > 0
        self.begin, self.end = begin[real], end[real]
        self.anchor = anchor[self.begin]
        self.owner = owner[self.begin]


def _count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", PIECE):
        cut = Stretches(*text_bytes(batch.column("text")))
        pairs = np.stack([cut.spot_owner.astype(np.uint64), cut.grams[cut.spots]], 1)
        order = np.lexsort((pairs[:, 1], pairs[:, 0]))
        pairs = pairs[order]
        new = np.ones(len(pairs), bool)
        new[1:] = (pairs[1:] != pairs[:-1]).any(1)
        first = np.flatnonzero(new)
        rows = pairs[first, 0].astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id").take(pa.array(rows)),
                batch.column("h").take(pa.array(rows)),
                pa.array(np.ascontiguousarray(pairs[first, 1]).view(np.int64)),
                pa.array(np.diff(np.append(first, len(pairs)))),
            ],
            names=["id", "h", "anchor", "n"],
        )


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches under the anchors that the row lists."""
    for batch in slices(batches, "text", PIECE):
        data, offsets = text_bytes(batch.column("text"))
        cut = Stretches(data, offsets)
        anchors = batch.column("anchors")
        flat = anchors.flatten()
        salt = np.uint64(0x9E3779B97F4A7C15)
        of = np.repeat(np.arange(batch.num_rows, dtype=np.uint64), np.asarray(anchors.value_lengths()))
        wanted = np.asarray(flat.field("anchor")).view(np.uint64) ^ (of * salt)
        order = np.argsort(wanted)
        key = cut.anchor ^ (cut.owner.astype(np.uint64) * salt)
        place = order[np.minimum(np.searchsorted(wanted, key, sorter=order), len(order) - 1)]
        hit = wanted[place] == key
        rows, begin, end = cut.owner[hit], cut.begin[hit], cut.end[hit]
        parts = np.asarray(flat.field("parts"))[place[hit]]
        part = mix((np.asarray(batch.column("id"))[rows] + begin).view(np.uint64)) % parts.astype(np.uint64)
        whole = data.tobytes()
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id").take(pa.array(rows)),
                batch.column("h").take(pa.array(rows)),
                pa.array(cut.anchor[hit].view(np.int64)),
                pa.array(part.view(np.int64)),
                pa.array(parts > 1),
                pa.array(begin - offsets[rows]),
                pa.array([whole[a : b + LENGTH - 1] for a, b in zip(begin, end)], pa.binary()),
            ],
            names=["id", "h", "anchor", "part", "split", "start", "text"],
        )


def multikey_quicksort(tokens: list[np.ndarray], small: int = 1 << 15) -> np.ndarray:
    """The order of suffixes given as columns of leading tokens.

    Splits three ways around a pivot on one token; only those equal to the
    pivot go on to the next token. Small parts are sorted directly.
    """
    order = np.arange(len(tokens[0]))
    todo = [(0, len(order), 0)]
    while todo:
        begin, end, depth = todo.pop()
        own = order[begin:end]
        if end - begin <= small or depth == len(tokens) - 1:
            order[begin:end] = own[np.lexsort([t[own] for t in reversed(tokens[depth:])])]
            continue
        values = tokens[depth][own]
        pivot = np.sort(values[:: max(1, len(values) // 99)])[50]
        less, more = values < pivot, values > pivot
        a, b = begin + int(less.sum()), end - int(more.sum())
        order[begin:end] = np.concatenate([own[less], own[~less & ~more], own[more]])
        todo += [(begin, a, depth), (a, b, depth + 1), (b, end, depth)]
    return order


def _leading_tokens(stretches: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
    """Two hashes for the string at every start, and the number of starts of each stretch."""
    half, first, second, counts = LENGTH // 2, [], [], []
    for piece in slices([stretches], "text", PIECE):
        data, offsets = text_bytes(piece.column("text"))
        count = np.diff(offsets) - LENGTH + 1
        start = np.repeat(offsets[:-1] - np.cumsum(count) + count, count) + np.arange(count.sum())
        hashed = RollingHash(data)
        first.append(hashed(start, start + half))
        second.append(hashed(start + half, start + LENGTH))
        counts.append(count)
    return [np.concatenate(first), np.concatenate(second)], np.concatenate(counts)


def _sort_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of starts whose strings repeat, and the open starts under anchors in several parts.

    Rows with a ``key`` are open: one start each, to be compared with other
    parts. Those without an id stand for strings already known to repeat.
    """
    for batch in whole_groups(slices(batches, "text", PIECE), ["anchor", "part"], 2_500):
        tokens, count = _leading_tokens(batch)
        first = np.cumsum(count) - count
        owner = np.repeat(np.arange(len(count)), count)
        order = multikey_quicksort(tokens)
        same = np.zeros(len(order) + 1, bool)
        same[1:-1] = (tokens[0][order[1:]] == tokens[0][order[:-1]]) & (tokens[1][order[1:]] == tokens[1][order[:-1]])
        twice = np.zeros(len(order), bool)
        twice[order] = same[1:] | same[:-1]

        edge = np.zeros(len(order) + 1, bool)
        edge[1:-1] = owner[1:] == owner[:-1]
        begin = np.flatnonzero(twice & ~(edge[:-1] & np.append(False, twice[:-1])))
        end = np.flatnonzero(twice & ~(edge[1:] & np.append(twice[1:], False))) + 1
        split = batch["split"].to_numpy()
        lone = np.flatnonzero(split[owner] & ~twice)
        known = order[np.flatnonzero(same[1:] & ~same[:-1])]
        known = known[split[owner[known]]]

        at = np.concatenate([begin, lone, known])
        key = (tokens[0] ^ (tokens[1] * np.uint64(0x9E3779B97F4A7C15))).view(np.int64)
        rows = owner[at]
        nameless = np.arange(len(at)) >= len(begin) + len(lone)
        starts = batch["start"].to_numpy()[owner[at]] + at - first[owner[at]]
        size = np.ones(len(at), np.int64)
        size[: len(begin)] = end - begin
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(batch["id"].to_numpy()[rows], mask=nameless),
                pa.array(batch["h"].to_numpy()[rows]),
                pa.array(starts),
                pa.array(size),
                pa.array(key[at], mask=np.arange(len(at)) < len(begin)),
            ],
            names=["id", "h", "start", "size", "key"],
        )


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", PIECE):
        data, offsets = text_bytes(batch.column("text"))
        kept, spans = [], []
        for runs, begin, end in zip(batch.column("runs"), offsets[:-1], offsets[1:]):
            text = data[begin:end]
            if not runs.is_valid:
                kept.append(text.tobytes())
                spans.append([])
                continue
            change = np.zeros(len(text) + 1, np.int32)
            own = np.array([(r["start"], r["start"] + r["size"] + LENGTH - 1) for r in runs.as_py()])
            np.add.at(change, own[:, 0], 1)
            np.add.at(change, own[:, 1], -1)
            gone = np.cumsum(change[:-1]) > 0
            edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
            kept.append(text[~gone].tobytes())
            spans.append([{"begin": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
        kind = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(np.diff(offsets)), pa.array(kept, pa.binary()), pa.array(spans, kind)],
            names=["id", "n_bytes", "kept", "spans"],
        )


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte that lies in a 400-byte string occurring twice or more.

    One row per document row: id, ``n_bytes``, ``kept`` (the bytes that are
    left) and ``spans`` (the maximal removed runs). All occurrences go, the
    first included; strings never cross texts, and what counts is the input.
    Null texts are empty. Rows are told apart by id and text, so repeated or
    missing ids do no harm. Ids are whole numbers.
    """
    texts = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("id"),
        F.xxhash64(text_col).alias("h"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    found = texts.where(F.octet_length("text") >= LENGTH).mapInArrow(_count_anchors, "id long, h long, anchor long, n long")
    repeated = found.groupBy("anchor").agg(F.sum("n").alias("total")).where("total > 1")
    repeated = repeated.select("anchor", F.ceil(F.col("total") / PART).alias("parts"))
    wanted = found.join(repeated, "anchor").groupBy("id", "h").agg(F.collect_list(F.struct("anchor", "parts")).alias("anchors"))
    stretches = texts.join(wanted, ["id", "h"]).mapInArrow(
        _cut_out, "id long, h long, anchor long, part long, split boolean, start long, text binary"
    )
    runs = (
        stretches.repartitionByRange("anchor", "part")
        .sortWithinPartitions("anchor", "part")
        .mapInArrow(_sort_bucket, "id long, h long, start long, size long, key long")
        .withColumn("decided", F.col("key").isNull())
        .withColumn("key", F.coalesce("key", F.xxhash64("id", "h", "start")))
        .withColumn("met", F.count(F.lit(1)).over(Window.partitionBy("key", "decided")))
        .where("id is not null and (decided or met > 1)")
        .groupBy("id", "h")
        .agg(F.collect_list(F.struct("start", "size")).alias("runs"))
    )
    return (
        texts.join(runs, ["id", "h"], "left")
        .mapInArrow(_remove, "id long, n_bytes long, kept binary, spans array<struct<begin:long,end:long>>")
        .withColumn("id", F.nullif("id", F.lit(_NO_ID)))
        .withColumnRenamed("id", id_col)
    )


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without long strings that occur elsewhere too."""
    return remove_repeats(table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        # A cut may fall inside a character; what is left of it is replaced here.
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )
