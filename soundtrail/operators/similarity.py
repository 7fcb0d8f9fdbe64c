"""Albums with similar audiences, and suggestions made from them.

Counting shared listeners by emitting every pair of a listener's albums works
for listeners with few albums only. Pairs of albums are therefore dealt into
blocks of album ranges. Devices with few albums send their pairs, already
counted, to the blocks; of the others, each album's listeners are sent as
numbers, and a matrix product within the block counts them for all its pairs.
A device that played every album thus costs one entry per album and block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundtrail.operators.ranking import top_n_per_group
from soundtrail.sinks.writers import written_once

# Devices with more albums than this are counted by matrix products.
MANY_ALBUMS = 100
BLOCK = 1000
_GROUP = 2048  # devices in one matrix product, on average
_PAIRS = 1 << 62  # sorts behind all groups


def album_audiences(plays: DataFrame) -> DataFrame:
    """The distinct (album_id, device_id) of plays with a device."""
    return plays.where("device_id is not null and album_id is not null").select("album_id", "device_id").distinct()


class _Block:
    """Shared listeners of the albums of one part with those of another (or the same)."""

    def __init__(self, key: tuple[int, int]):
        self.key, self.albums, self.listeners = key, ({}, {}), ([], [])
        self.shared = None

    def add(self, group: int, rows: pa.Table) -> None:
        sides = rows["side"].to_numpy()
        names = rows["album_id"].to_pylist()
        if group < 0:  # comes first, sorted by name
            for side, name, n in zip(sides, names, rows["n"].to_pylist()):
                self.albums[side][name] = len(self.albums[side])
                self.listeners[side].append(n)
            self.shared = np.zeros((len(self.albums[0]), len(self.albums[1])), np.int64)
        elif group == _PAIRS:
            first = [self.albums[0][a] for a in names]
            second = [self.albums[1][b] for b in rows["other_id"].to_pylist()]
            np.add.at(self.shared, (first, second), rows["n"].to_numpy())
            if self.key[0] == self.key[1]:
                np.add.at(self.shared, (second, first), rows["n"].to_numpy())
        else:
            # One column for each device that played any of these albums.
            numbers = np.sort(pc.unique(pc.list_flatten(rows["devices"])).to_numpy())
            heard = [np.zeros((len(a), len(numbers)), np.float32) for a in self.albums]
            for side, name, devices in zip(sides, names, rows["devices"]):
                heard[side][self.albums[side][name], np.searchsorted(numbers, devices.values.to_numpy())] = 1
            self.shared += np.rint(heard[0] @ heard[1].T).astype(np.int64)

    def best(self, top: int, least: int) -> Iterator[pa.RecordBatch]:
        """The ``top`` most similar albums of the other part, for each album."""
        sides = ((0, self.shared), (1, self.shared.T)) if self.key[0] != self.key[1] else ((0, self.shared),)
        for side, shared in sides:
            mine, others = (np.array(list(self.albums[s]), object) for s in (side, 1 - side))
            either = np.add.outer(*(np.array(self.listeners[s]) for s in (side, 1 - side))) - shared
            similar = np.where(shared >= least, shared / np.maximum(either, 1), -1.0)
            if self.key[0] == self.key[1]:
                np.fill_diagonal(similar, -1.0)
            # What is better than an album's last place stays; of what equals it, the first by name, as columns are sorted.
            last = np.maximum(np.partition(similar, -top, 1)[:, -top, None], 0) if top < len(others) else 0
            better, equal = similar > last, similar == last
            equal &= np.cumsum(equal, 1, np.int32) <= top - better.sum(1, keepdims=True)
            row, at = np.nonzero(better | equal)
            columns = [pa.array(mine[row], pa.string()), pa.array(others[at], pa.string()), pa.array(shared[row, at]), pa.array(similar[row, at])]
            yield pa.RecordBatch.from_arrays(columns, names=["album_id", "similar_album_id", "shared_listeners", "similarity"])


def _blocks(batches: Iterable[pa.RecordBatch], top: int, least: int) -> Iterator[pa.RecordBatch]:
    """Run over rows sorted by block and group, holding one block's matrix and one group at a time."""
    block, held, at = None, [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(c).to_numpy() for c in ("part_a", "part_b", "device_group")], 1)
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist(), len(keys)]
        for a, b in zip(cuts, cuts[1:]):
            key = tuple(keys[a].tolist())
            if key != at and held:
                block.add(at[2], pa.Table.from_batches(held))
                held = []
            if at is None or key[:2] != at[:2]:
                if block:
                    yield from block.best(top, least)
                block = _Block(key[:2])
            at = key
            held.append(batch.slice(a, b - a))
            if key[2] == _PAIRS:  # pairs add up, so they needn't be held together
                block.add(_PAIRS, pa.Table.from_batches(held))
                held = []
    if block:
        if held:
            block.add(at[2], pa.Table.from_batches(held))
        yield from block.best(top, least)


def similar_albums(audiences: DataFrame, top: int = 10, least: int = 2, many: int = MANY_ALBUMS, block: int = BLOCK) -> DataFrame:
    """The ``top`` albums most similar to each album, by listeners of both over listeners of either.

    Only albums with at least ``least`` common listeners are related. Equal
    similarities rank by album id. ``audiences`` holds distinct (album_id,
    device_id). All devices and albums count; ``many`` and ``block`` change
    the work, not the result.
    """
    albums = audiences.groupBy("album_id").agg(F.count(F.lit(1)).alias("n"))
    parts = max(1, -(-albums.count() // block))
    part = lambda album: F.pmod(F.xxhash64(album), F.lit(parts)).cast("int")
    # Not null: with each row added to a batch for Python, Spark passes over all nulls since the last list again.
    nobody = F.array().cast("array<long>")

    # An album's listeners are shared out by device; a device's albums are at most the catalogue.
    chosen = audiences.groupBy("device_id").agg(F.array_sort(F.collect_set("album_id")).alias("albums")).where(F.size("albums") > 1)
    # Staged, since both kinds of devices are read from it and their numbers must not change between tasks.
    chosen = written_once(chosen.select(F.monotonically_increasing_id().alias("d"), "albums"), "albums-by-device")
    few = chosen.where(F.size("albums") <= many).select("albums", F.posexplode("albums").alias("i", "album_id"))
    rest = F.slice("albums", F.col("i") + 2, F.size("albums"))
    pairs = few.select("album_id", F.explode(rest).alias("other_id")).groupBy("album_id", "other_id").agg(F.count(F.lit(1)).alias("n"))
    swapped = part("album_id") > part("other_id")
    pairs = pairs.select(
        F.when(swapped, F.col("other_id")).otherwise(F.col("album_id")).alias("album_id"),
        F.when(swapped, F.col("album_id")).otherwise(F.col("other_id")).alias("other_id"),
        "n",
    )
    pairs = pairs.select(
        part("album_id").alias("part_a"), part("other_id").alias("part_b"), F.lit(_PAIRS).alias("device_group"), F.lit(0).alias("side"),
        "album_id", "other_id", "n", nobody.alias("devices"),
    )

    # Groups are filled whatever the partitions, as each costs a row per album and block.
    loyal = chosen.where(F.size("albums") > many)
    groups = max(1, -(-loyal.count() // _GROUP))
    members = loyal.select(F.pmod(F.xxhash64("d"), F.lit(groups)).alias("device_group"), "d", F.explode("albums").alias("album_id"))
    members = members.groupBy("device_group", "album_id").agg(F.lit(0).cast("long").alias("n"), F.collect_list("d").alias("devices"))
    info = albums.select(F.lit(-1).cast("long").alias("device_group"), "album_id", "n", nobody.alias("devices"))
    own = part("album_id")
    sent = info.unionByName(members).select("*", own.alias("own"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("other"))
    # An album stands on both sides of the block of its own part.
    sides = F.when(F.col("own") == F.col("other"), F.array(F.lit(0), F.lit(1))).otherwise(F.array((F.col("own") > F.col("other")).cast("int")))
    sent = sent.select(
        F.least("own", "other").alias("part_a"), F.greatest("own", "other").alias("part_b"), "device_group", F.explode(sides).alias("side"),
        "album_id", F.lit(None).cast("string").alias("other_id"), "n", "devices",
    )

    found = (
        sent.unionByName(pairs)
        .repartition("part_a", "part_b")
        .sortWithinPartitions("part_a", "part_b", "device_group", "album_id")
        .mapInArrow(lambda b: _blocks(b, top, least), "album_id string, similar_album_id string, shared_listeners long, similarity double")
    )
    ranked = top_n_per_group(found, ["album_id"], [F.col("similarity").desc(), F.col("similar_album_id").asc()], top)
    return ranked.select("album_id", "rank", "similar_album_id", "shared_listeners", "similarity")


def album_recommendations(audiences: DataFrame, similar: DataFrame, top: int = 10) -> DataFrame:
    """Up to ``top`` albums for each device that it hasn't played, by how many of its albums are similar to them."""
    votes = (
        audiences.join(similar.select("album_id", "similar_album_id"), "album_id")
        .groupBy("device_id", F.col("similar_album_id").alias("album_id"))
        .agg(F.count(F.lit(1)).alias("votes"))
        .join(audiences, ["device_id", "album_id"], "left_anti")
    )
    ranked = top_n_per_group(votes, ["device_id"], [F.col("votes").desc(), F.col("album_id").asc()], top)
    return ranked.select("device_id", "rank", "album_id", "votes")
