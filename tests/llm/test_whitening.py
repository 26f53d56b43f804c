"""Whitened vectors against the same arithmetic in numpy."""

from __future__ import annotations

import numpy as np
import pytest

from shopkpi.llm.whitening import whitened

SCHEMA = "vec_id long, vector array<long>, component string"


def test_against_numpy(spark):
    rng = np.random.default_rng(3)
    x = (rng.normal(size=(2500, 5)) @ rng.normal(size=(5, 5)) * 300 + 100_000).astype(int)
    x[:800] = x[0]  # a third of all vectors are the same
    rows = [(i, row, "") for i, row in enumerate(x.tolist())]
    odd = [(-1, None, ""), (-2, [], ""), (-3, [1, 2, None, 4, 5], ""), (-4, [1], "")]
    found = whitened(spark.createDataFrame(rows + odd, SCHEMA).repartition(7), components=3).toPandas()
    n, centred = len(x), x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    own = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    expected = centred @ directions[:, :-4:-1] / np.sqrt(values[:-4:-1])
    signs = np.sign((own * expected).sum(axis=0))
    np.testing.assert_allclose(own * signs, expected, atol=1e-9)
    first = found[found.component == 1].sort_values("vec_id")
    assert (first.deviation.to_numpy() == ((n * x - x.sum(axis=0)) ** 2).sum(axis=1)).all()
    assert set(found.n) == {n} and found.identity_error.max() < 1e-9
    assert first.explained.iloc[0] == pytest.approx(values[-1] / values.sum())


def test_odd_tables(spark):
    table = lambda rows: spark.createDataFrame(rows, SCHEMA)
    assert whitened(table([])).count() == 0
    assert whitened(table([(1, [2, 3], ""), (2, [2, 3], "")])).count() == 0  # no variance at all
    # All variance lies on one line; repeated rows and rows without id count.
    line = whitened(table([(1, [1, 2], ""), (1, [1, 2], ""), (None, [3, 6], "")])).collect()
    assert sorted((r.vec_id or 0, r.component, r.deviation) for r in line) == [(0, 1, 80), (1, 1, 20), (1, 1, 20)]


def test_deviations_beyond_a_long_are_null(spark):
    far = spark.createDataFrame([(1, [1 << 33], ""), (2, [-(1 << 33)], ""), (3, [0], "")], SCHEMA)
    assert {r.vec_id: r.deviation for r in whitened(far).collect()} == {1: None, 2: None, 3: 0}
