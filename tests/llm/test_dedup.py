"""Deduplication operators against plain versions, on small made-up texts."""

import math
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from soundtrail.llm import lines, near_duplicates, substrings, vectors
from tests.llm import brute

DOCS = "doc_id long, text string, id string, root string"


def made_up(seed=3, count=60):
    """Made-up texts: fresh ones, exact and near copies, shared passages, odd ones."""
    rnd = random.Random(seed)
    word = lambda: "".join(rnd.choice("abcdeé") for _ in range(rnd.randint(2, 8)))
    passage = " ".join(word() for _ in range(120))
    texts = [None, "", " \n\t ", "one", "One", "two words", "x y z v", "la " * 400, "la " * 300, passage, "a\x00b " * 200]
    while len(texts) < count:
        kind = rnd.random()
        own = [word() for _ in range(rnd.randint(1, 300))]
        if kind < 0.3:
            own = (rnd.choice(texts) or "").split(" ")
            for _ in range(rnd.randint(0, 4)):
                own[rnd.randrange(len(own))] = word()
        elif kind < 0.5:
            own.insert(rnd.randrange(len(own)), passage[rnd.randint(0, 200) :])
        texts.append(" ".join(own).replace(" a", "\na"))
    return texts


def frame(spark, texts):
    return spark.createDataFrame([(i * 3, t, "x", None) for i, t in enumerate(texts)], DOCS).repartition(3)


def test_near_duplicates_match_all_pairs(spark):
    texts = made_up()
    got = near_duplicates.near_duplicates(frame(spark, texts)).collect()
    want = brute.near_duplicates({i * 3: t for i, t in enumerate(texts)})
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_near_duplicates_of_groups_in_parts(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PART_MEMBERS", 3)
    monkeypatch.setattr(near_duplicates, "PART_SHINGLES", 500)
    test_near_duplicates_match_all_pairs(spark)


def test_repeated_ids_and_no_rows(spark):
    rows = [(1, "a b c d e f g", "", ""), (1, "a b c d e f g", "", ""), (2, "a b c d e f g", "", ""), (None, "q", "", "")]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(1, 1), (1, 1), (2, 1)]
    empty = spark.createDataFrame([], DOCS)
    assert near_duplicates.near_duplicates(empty).count() == 0
    assert substrings.remove_repeats(empty).count() == 0
    assert lines.dedup_lines(empty).count() == 0


def test_one_row_of_each_group_stays(spark):
    a, b, c = "a b c d e f g", "h i j k l m n", "o p q r s t u"
    rows = [(7, a, "x", ""), (7, a, "x", ""), (1, b, "x", ""), (2, b, "x", ""), (2, c, "y", ""), (None, c, "z", ""), (None, "", "", ""), (9, None, "", "")]
    got = near_duplicates.keep_one_of_each(spark, spark.createDataFrame(rows, DOCS).repartition(3), "")
    assert got.columns == ["doc_id", "text", "id", "root"]
    assert sorted(map(str, got.collect())) == sorted(map(str, spark.createDataFrame([rows[i] for i in (0, 2, 4, 6, 7)], DOCS).collect()))


@pytest.mark.parametrize("part", [10_000, 2])
def test_repeated_substrings_match_every_start(spark, monkeypatch, part):
    monkeypatch.setattr(substrings, "PART", part)
    texts = made_up(5)
    got = {r.doc_id: r for r in substrings.remove_repeats(frame(spark, texts)).collect()}
    for i, want in enumerate(brute.remove_repeats(texts)):
        row = got[i * 3]
        removed = sum(s.end - s.begin for s in row.spans)
        assert (row.n_bytes, removed, len(row.spans), len(row.kept)) == (*want[:3], want[0] - want[1])


@pytest.mark.parametrize("anchors", [10_000, 1])
def test_memory_for_sorting_stretches(anchors):
    """A full Arrow batch of stretches, under anchors of their own or all under one."""
    noise = np.random.default_rng(1).integers(97, 123, 10_000 * 550, dtype=np.uint8).tobytes()
    texts = [noise[i * 550 : (i + 1) * 550] for i in range(9_999)] + [noise[:550]]
    number = np.arange(10_000)
    columns = {"id": number, "h": number, "anchor": (number + 1) % 9_999 % anchors, "part": number * 0, "split": number < 0, "start": number * 0}
    order = np.argsort(columns["anchor"], kind="stable")
    rows = pa.RecordBatch.from_pydict({k: v[order] for k, v in columns.items()} | {"text": pa.array([texts[i] for i in order], pa.binary())})
    tracemalloc.start()
    found = [(r["id"], r["start"], r["size"]) for out in substrings._sort_bucket([rows]) for r in out.to_pylist()]
    peak = tracemalloc.get_traced_memory()[1] / 1e6
    tracemalloc.stop()
    assert sorted(found) == [(0, 0, 151), (9_999, 0, 151)]
    assert peak < 150


def test_line_windows(spark):
    texts = ["a\nb\nc\nd", "x\n\n a \nb\nc\ny", "a\nb", "r\nr\nr\nr\nr\nr\nr", None, "", "c\nd\ne", "b\nc\nd\ne"]
    got = {r.doc_id: r.text for r in lines.dedup_lines(frame(spark, texts)).collect()}
    assert got == brute.dedup_lines({i * 3: t for i, t in enumerate(texts)})
    assert got[3] == "x\n\ny" and got[9] == "r\nr\nr"


@pytest.mark.parametrize("part", [4_000, 7])
def test_vector_links_match_all_pairs(spark, monkeypatch, part):
    monkeypatch.setattr(vectors, "PART", part)
    rnd = random.Random(1)
    centres = [[rnd.gauss(0, 1) for _ in range(16)] for _ in range(12)]
    rows = []
    for i in range(240):
        centre = centres[rnd.randrange(12) if i % 2 else 0]
        rows.append((i, [x + rnd.gauss(0, 0.08) for x in centre], i % 3 if i % 10 else None))
    rows += [(300 + i, rows[i % 4][1], rows[i % 4][2]) for i in range(40)] + [(400 + i, [float(i // 3)] * 3, 7) for i in range(3, 9)]
    inf = float("inf")
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [None] * 16, 1), (903, [inf] * 16, 1), (904, [], 1), (905, [1.0, 2.0], 1), (906, [2.0, 4.0], 1)]
    got = vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert {r.vec_id: (r.n_links, r.component_id) for r in got.collect()} == brute.vectors(rows)


def test_links_between_tight_clusters(spark):
    rnd = random.Random(9)
    rows = []
    for cluster in range(3):
        # Neighbouring clusters lie at a cosine of about 0.985, the outer two at 0.94.
        angle = 0.173 * cluster
        centre = [math.cos(angle), math.sin(angle)] + [0.0] * 14
        rows += [(100 * cluster + i, [x + rnd.gauss(0, 0.003) for x in centre], 1) for i in range(25)]
    got = vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert {r.vec_id: (r.n_links, r.component_id) for r in got.collect()} == brute.vectors(rows)


def test_recall_is_not_hidden_by_a_large_group(spark):
    rnd = random.Random(10)
    near = lambda v: [x + rnd.gauss(0, 0.01) for x in v]
    fresh = lambda: [rnd.gauss(0, 1) for _ in range(16)]
    centre = fresh()
    vecs = [near(centre) for _ in range(60)] + [v for _ in range(20) for c in [fresh()] for v in (c, near(c))]
    table = spark.createDataFrame([(i, 1, 16, v, 1) for i, v in enumerate(vecs)], "id long, label long, size int, v array<double>, copies long")
    groups = spark.createDataFrame([(i, 0) for i in range(60)], "node long, root long")
    # All links of the large group are known, and none of the twenty pairs.
    counted = spark.createDataFrame([(i, 59, 0) for i in range(60)], "id long, n long, root long")
    assert vectors._recall(counted, groups, table) == 0
