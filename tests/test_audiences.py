"""Similar albums, recommendations and listening paths against plain versions of them."""

import collections
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from soundtrail.operators import similarity
from soundtrail.operators.paths import listening_paths
from soundtrail.operators.sequences import carry_forward
from soundtrail.operators.similarity import album_recommendations, similar_albums


def made_up_audiences():
    """Made-up listeners; one of them played every album, and some audiences are equal."""
    r = random.Random(4)
    albums = [f"a{i}" for i in range(36)] + ["é", "b", "B"]
    heard = {(a, "every") for a in albums} | {(a, f"fan{i}") for i in range(3) for a in albums[::2]}
    heard |= {(r.choice(albums), f"d{r.randrange(60)}") for _ in range(300)}
    return sorted(heard | {("alone", "one"), ("c1", "x"), ("c1", "y"), ("c2", "x"), ("c2", "y")})


def most_similar(heard, top=10):
    by_album = collections.defaultdict(set)
    for album, device in heard:
        by_album[album].add(device)
    rows = []
    for a, mine in by_album.items():
        found = [(-len(mine & other) / len(mine | other), b.encode(), b, len(mine & other)) for b, other in by_album.items() if b != a and len(mine & other) >= 2]
        rows += [(a, rank, b, n, -s) for rank, (s, _, b, n) in enumerate(sorted(found)[:top], 1)]
    return sorted(rows)


@pytest.mark.parametrize("many, block", [(100, 1000), (5, 1000), (5, 7), (0, 10)])
def test_similar_albums_and_recommendations(spark, many, block):
    """However the work is split between pairs and matrix products, and into blocks."""
    heard = made_up_audiences()
    audiences = spark.createDataFrame(heard, "album_id string, device_id string").repartition(3)
    similar = similar_albums(audiences, many=many, block=block)
    want = most_similar(heard)
    assert sorted(map(tuple, similar.collect())) == want
    if block == 7:
        votes = collections.Counter((d, b) for a, d in heard for x, _, b, _, _ in want if x == a and (b, d) not in heard)
        best = collections.defaultdict(list)
        for (d, b), n in sorted(votes.items(), key=lambda v: (-v[1], v[0][1].encode())):
            best[d].append((b, n))
        rows = [(d, k, b, n) for d, found in best.items() for k, (b, n) in enumerate(found[:10], 1)]
        assert sorted(map(tuple, album_recommendations(audiences, similar).collect())) == sorted(rows)


def test_matrices_are_as_wide_as_their_devices(monkeypatch):
    """Numbers of devices may be far apart; memory and work follow how many there are."""
    widths, zeros = [], np.zeros
    monkeypatch.setattr(similarity.np, "zeros", lambda shape, *kind: widths.append(shape[1]) or zeros(shape, *kind))
    block = similarity._Block((0, 0))
    rows = lambda n, devices: pa.table({"side": [0, 0, 1, 1], "album_id": ["a", "b"] * 2, "n": n, "devices": pa.array(devices * 2, pa.list_(pa.int64()))})
    block.add(-1, rows([3, 2] * 2, [[], []]))
    block.add(0, rows([0] * 4, [[5, 1 << 40, 7], [1 << 40, 5]]))
    assert block.shared.tolist() == [[3, 2], [2, 2]] and widths == [2, 3, 3]
    assert [b.to_pylist() for b in block.best(10, 2)][0][0] == {"album_id": "a", "similar_album_id": "b", "shared_listeners": 2, "similarity": 2 / 3}


def test_albums_are_gathered_by_device_once(spark):
    """Whether a device has few albums or many, and with devices of a single album."""
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    heard = made_up_audiences()
    audiences = spark.createDataFrame(heard, "album_id string, device_id string").mapInArrow(counted, "album_id string, device_id string")
    similar = similar_albums(audiences, many=5)
    read.value = 0
    assert sorted(map(tuple, similar.collect())) == most_similar(heard)
    assert read.value == len(heard)  # for the number of listeners alone


def test_no_audiences(spark):
    assert similar_albums(spark.createDataFrame([], "album_id string, device_id string")).count() == 0


def test_carry_forward_across_buckets(spark):
    rows = [("a", t, None if t % 3 else t * 10) for t in range(0, 60, 4)] + [("b", 5, None), ("b", 50, 7)]
    got = carry_forward(
        spark.createDataFrame(rows, "k string, t int, v int"), ["k"], ["t"], F.floor(F.col("t") / 10), {"last": F.col("v")}
    ).collect()
    for r in got:
        earlier = [v for k, t, v in rows if k == r.k and t < r.t and v is not None]
        assert r["last"] == (earlier[-1] if earlier else None)


def paths_of(plays, least):
    """Every stretch of two or more steps of every sitting, one after another."""
    by_device, found = collections.defaultdict(set), collections.defaultdict(set)
    for device, at, album in plays:
        by_device[device].add((at, album))
    for device, own in by_device.items():
        sittings, last = [], None
        for at, album in sorted(own):
            if last is None or at - last > 1800:
                sittings.append([])
            if not sittings[-1] or sittings[-1][-1] != album:
                sittings[-1].append(album)
            last = at
        for k, steps in enumerate(sittings):
            for i in range(len(steps)):
                for j in range(i + 2, len(steps) + 1):
                    found[tuple(steps[i:j])].add((device, k))
    return {(p, len({d for d, _ in s}), len(s)) for p, s in found.items() if len({d for d, _ in s}) >= least}


def test_listening_paths(spark):
    """Made-up plays: shared sequences with noise, repeats, returns, and sittings across midnight."""
    r, plays = random.Random(9), []
    for device in range(12):
        at = 86400 * 19800 - 4000
        for album in "ABACABBDE" * 3 if device % 2 else "BACAD" * 4:
            at += r.choice([0, 60, 1800, 1801, 400])
            plays += [(f"d{device}", at, album if r.random() < 0.9 else "X")] * r.choice([1, 1, 2])
    rows = spark.createDataFrame([*plays, (None, 5, "A")], "device_id string, at long, album_id string")
    got = listening_paths(rows.withColumn("access_ts", F.timestamp_seconds("at"))).collect()
    want = paths_of(plays, 3)
    assert {(tuple(r.path), r.devices, r.sittings) for r in got} == want and len(got) == len(want) > 20
    assert max(len(p) for p, _, _ in want) > 4
