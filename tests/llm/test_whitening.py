"""Whitened embeddings against a full eigendecomposition on small tables."""

from __future__ import annotations

import numpy as np
import pytest

from carelake.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string, white int"


def expected(vectors: np.ndarray, components: int = 8):
    x = np.floor(1024 * vectors.astype(np.float64)) + 100_000
    away = x - x.mean(axis=0)
    covariance = away.T @ away / len(x)
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    return away @ directions / np.sqrt(values), values / np.trace(covariance), x.astype(int)


def test_equals_full_decomposition(spark):
    rng = np.random.default_rng(1)
    good = (rng.standard_normal((400, 40)) * np.linspace(0.05, 0.4, 40)).astype(np.float32)
    rows = [(i, v.tolist(), "theirs", 1) for i, v in enumerate(good)]
    rows += [(7, good[7].tolist(), "theirs", 1)] * 200  # one row holds a third of the table
    odd = [None, [], [None] + good[0].tolist()[1:], [float("nan")] + good[0].tolist()[1:], [float("inf")] * 40, [0.5] * 3]
    rows += [(1000 + i, v, None, None) for i, v in enumerate(odd)]
    got = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(5)).toPandas()

    used = np.vstack([good, np.repeat(good[7:8], 200, axis=0)])
    white, explained, x = expected(used)
    assert len(got) == 600 * 8 and set(got["n"]) == {600}
    assert got["identity_error"].max() < 1e-10
    for component, part in got.groupby("component"):
        part = part.drop_duplicates("vec_id").set_index("vec_id").loc[range(400)]
        values = part["whitened"].to_numpy()
        sign = np.sign(values @ white[:400, component - 1])
        assert np.allclose(sign * values, white[:400, component - 1], atol=1e-9)
        assert np.allclose(part["explained"], explained[component - 1], rtol=1e-10)
        exact = ((600 * x[:400] - x.sum(axis=0)) ** 2).sum(axis=1)
        assert [int(v) for v in part["deviation"]] == exact.tolist()


@pytest.mark.parametrize("size", [1, 10**6, 10**12])
def test_deviation_is_exact_at_any_size(size):
    x = np.array([[100_001, 99_000, 100_500], [100_000, 100_000, 99_999]])
    sums = np.array([100_000, 99_999, 100_001]) * size + 3
    exact = [sum((size * int(v) - int(s)) ** 2 for v, s in zip(row, sums)) for row in x]
    assert [int(v) for v in whitening.squares(x, size, sums)] == exact


def test_tables_without_variance(spark):
    for rows in ([], [(1, None, None, None)], [(i, [0.25, 0.5], None, None) for i in range(5)]):
        assert whitening.whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0


def test_fewer_directions_than_asked_for(spark):
    rows = [(i, [i / 8, 0.5, i / 4], None, None) for i in range(6)]
    got = whitening.whiten(spark.createDataFrame(rows, SCHEMA)).toPandas()
    assert set(got["component"]) == {1} and abs(got["explained"].iloc[0] - 1) < 1e-12
