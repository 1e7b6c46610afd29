"""Whitening against numpy on the same vectors."""

import numpy as np
import pytest

from fleetscope.llm import whitening


def expected(vectors):
    x = np.array([np.floor(256 * np.array(v, np.float64)) for v in vectors], np.int64)
    fit = np.unique(x, axis=0)
    values, components = np.linalg.eigh(np.cov(fit.T, bias=True).reshape(x.shape[1], -1))
    order = np.argsort(-values)
    projected = (x - fit.mean(axis=0)) @ components[:, order] / np.sqrt(np.maximum(values[order], 1e-300))
    deviation = [sum((len(fit) * int(a) - int(s)) ** 2 for a, s in zip(row, fit.sum(axis=0))) for row in x]
    return len(fit), deviation, projected, values[order] / values.sum()


def test_matches_numpy_with_copies_and_unusable_vectors(spark, monkeypatch):
    random = np.random.default_rng(5)
    vectors = (random.standard_normal((400, 6)) * [5, 3, 2, 1, 0.5, 0]).astype(np.float32).round(2)
    vectors[100:250] = vectors[7]
    unusable = [None, [], [1.0] * 5, [None] + [1.0] * 5, [float("nan")] * 6, [1.0] * 5 + [float("-inf")]]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(1000 + i, v, 1) for i, v in enumerate(unusable)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int")
    # Small blocks, so that there are several in several tasks.
    monkeypatch.setattr(whitening, "ROWS", 16)
    monkeypatch.setattr(whitening, "TOGETHER", 4)
    got = whitening.whiten(table.repartition(3), components=6).collect()
    n, deviation, projected, explained = expected(vectors)
    assert len(got) == 400 * 5  # the last dimension has no variance
    values = np.zeros((400, 5))
    for row in got:
        assert (row.n, row.deviation) == (n, deviation[row.vec_id])
        assert row.explained == pytest.approx(explained[row.component - 1])
        assert 0 <= row.identity_error < 1e-9
        values[row.vec_id, row.component - 1] = row.whitened
    signs = np.sign((values * projected[:, :5]).sum(axis=0))
    assert np.allclose(values * signs, projected[:, :5], atol=1e-9)


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]], [[1.0, 2.0]] * 3, [None]])
def test_without_variance_there_are_no_rows(spark, vectors):
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    assert whitening.whiten(table, 4).collect() == []


def test_deviation_never_overflows_in_silence():
    far = np.array([[2**33, 0]])
    with pytest.raises(OverflowError):
        whitening._deviation(far, 1, np.zeros(2, np.int64))
