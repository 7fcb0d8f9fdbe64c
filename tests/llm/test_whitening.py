import math

import numpy as np
import pytest

from soundtrail.llm.whitening import embedding_whitening, fit_whitening, usable_vectors

SCHEMA = "vec_id long, embedding array<float>, whitened string"


def run(spark, scratch, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.mode("overwrite").parquet(f"{scratch}/embeddings.parquet")
    return embedding_whitening(spark, scratch)


@pytest.mark.parametrize("width, spread", [(40, 0.5), (6, 1e3)])
def test_equals_a_decomposition_of_the_covariance(spark, scratch, width, spread):
    rng = np.random.default_rng(5)
    mixed = rng.normal(size=(300, width)) * np.geomspace(1, spread, width) @ rng.normal(size=(width, width))
    vectors = [*mixed.astype(np.float32).tolist()] * 2
    odd = [None, [], [None] * width, [math.nan] * width, [math.inf] * width, [1.0] * (width - 1), [1e30] * width]
    rows = [(i % 590, v, "clash") for i, v in enumerate(vectors + odd)]
    got = run(spark, scratch, rows).toPandas()

    x = np.floor(np.array(vectors, np.float32).astype(float) * 64).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(0)
    centred = x - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1][:32], directions[:, ::-1][:, :32]
    assert len(got) == n * min(32, width) and (got.n == n).all() and (got.identity_error < 1e-6).all()
    assert sorted(got[got.component == 1].deviation) == sorted(int(sum(int(a) ** 2 for a in n * row - sums)) for row in x)
    for k in range(min(32, width)):
        mine = got[got.component == k + 1]
        want = centred @ directions[:, k] / np.sqrt(values[k])
        assert min(np.abs(np.sort(mine.whitened) - np.sort(sign * want)).max() for sign in (1, -1)) < 1e-6
        assert mine.explained.iloc[0] == pytest.approx(values[k] / np.trace(centred.T @ centred / n), rel=1e-8)


def test_directions_without_variance_are_left_out(spark, scratch):
    rows = [(i, [float(i % 7), 2.0 * (i % 7), 3.0, float(i % 5)], None) for i in range(70)]
    got = run(spark, scratch, rows)
    assert sorted(r.component for r in got.select("component").distinct().collect()) == [1, 2]
    assert got.first().identity_error < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, None, None)], [(1, [1.0, 2.0], None)], [(1, [1.0], None), (1, [1.0], None)]])
def test_nothing_to_whiten(spark, scratch, rows):
    assert run(spark, scratch, rows).count() == 0


def test_general_interface(spark):
    rng = np.random.default_rng(1)
    rows = spark.createDataFrame([(i, rng.normal(size=5).tolist()) for i in range(50)], "vec_id string, embedding array<double>")
    model = fit_whitening(usable_vectors(rows), 3)
    assert model.n == 50 and model.directions.shape == (3, 5) and (np.diff(model.variances) <= 0).all()
