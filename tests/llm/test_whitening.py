import math

import numpy as np
import pytest

from tickflow.llm.spectrum import count_above, leading_eigenpairs
from tickflow.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>"


def spectra(size):
    """Made-up spectra: apart, equal, nearly equal, and mostly zero."""
    falling = np.linspace(2, 0.1, size)
    close = np.where(np.arange(size) < size // 2, 2 - 1e-9 * np.arange(size), 0.5)
    return [falling, np.where(np.arange(size) < size // 2, 2.0, 0.5), close, np.where(np.arange(size) < 2, falling, 0)]


@pytest.mark.parametrize("size", [1, 2, 5, 40])
@pytest.mark.parametrize("scale", [1e-9, 1, 1e12])
def test_eigenpairs_equal_those_of_a_full_decomposition(size, scale):
    rng = np.random.default_rng(size)
    for spectrum in spectra(size):
        turn, _ = np.linalg.qr(rng.standard_normal((size, size)))
        matrix = (turn * spectrum * scale) @ turn.T
        matrix = (matrix + matrix.T) / 2
        exact = np.linalg.eigvalsh(matrix)[::-1]
        values, vectors = leading_eigenpairs(matrix, 4)
        assert len(values) == min(4, int((exact > 1e-12 * exact.sum()).sum()))
        assert np.allclose(values, exact[: len(values)], rtol=1e-10, atol=0)
        assert np.abs(matrix @ vectors - vectors * values).max() <= 1e-12 * np.trace(matrix)
        assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
        for shift in rng.uniform(0, 2.2 * scale, 5):
            assert count_above(matrix, shift) == (exact > shift).sum()


def plain_whitening(vectors):
    """Mean, deviations, eigenvalues and directions by numpy alone."""
    points = {key: [math.floor(256 * float(x)) for x in vector] for key, vector in vectors}
    distinct = np.array(sorted(set(map(tuple, points.values()))))
    count, sums = len(distinct), distinct.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    return points, count, sums, values[::-1], directions[:, ::-1]


def test_whitening_equals_a_plain_version(spark):
    rng = np.random.default_rng(3)
    values = (rng.standard_normal((300, 6)) * [3, 2, 1, 0.5, 0.2, 0.1] + 5).astype(np.float32).tolist()
    rows = [*enumerate(values), (300, values[0]), (301, values[0]), (None, values[1])]
    unusable = [(400, None), (401, []), (402, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (403, [float("nan")] * 6), (404, [float("inf")] * 6)]
    table = spark.createDataFrame([(*row, "x", 7) for row in rows + unusable], f"{SCHEMA}, id string, point int")
    points, count, sums, eigenvalues, directions = plain_whitening(rows)
    found = {(row.vec_id, row.component): row for row in whiten(table).collect()}
    assert set(found) == {(key, component) for key in points for component in (1, 2, 3, 4)}
    signs = {}
    for (key, component), row in found.items():
        apart = [count * x - int(total) for x, total in zip(points[key], sums)]
        want = float(np.array(apart) / count @ directions[:, component - 1] / np.sqrt(eigenvalues[component - 1]))
        assert (row.n, row.deviation) == (count, sum(x * x for x in apart))
        sign = signs.setdefault(component, np.sign(want * row.whitened))
        assert abs(row.whitened - sign * want) < 1e-8
        assert math.isclose(row.explained, eigenvalues[component - 1] / eigenvalues.sum(), rel_tol=1e-9)
        assert row.identity_error < 1e-9


def test_vectors_without_variance_and_large_ones(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], SCHEMA)).count() == 0
    line = whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [2.0, 4.0])], SCHEMA)).collect()
    assert sorted((row.vec_id, row.component, round(abs(row.whitened), 9)) for row in line) == [(1, 1, 1.0), (2, 1, 1.0)]
    large = whiten(spark.createDataFrame([(1, [2.0**50, 0.0]), (2, [0.0, 1.0])], SCHEMA)).collect()
    assert [(row.deviation, round(abs(row.whitened), 9)) for row in large] == [(None, 1.0)] * 2
