"""Whitened embeddings against a dense eigenvalue solution, on small made-up vectors."""

import numpy as np
import pytest

from panelkit.llm.whitening import leading_eigenvectors, whiten


@pytest.mark.parametrize("size, wanted", [(3, 3), (40, 8), (150, 4)])
def test_eigenvectors_match_a_dense_solution(size, wanted):
    draw = np.random.default_rng(size)
    rows = draw.normal(size=(500, size)) * np.linspace(1, 1.5, size)
    matrix = rows.T @ rows / 500
    values, found = leading_eigenvectors(lambda x: matrix @ x, size, wanted)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:wanted], rtol=1e-13)
    assert np.abs(matrix @ found - found * values).max() < 1e-12
    assert np.allclose(found.T @ found, np.eye(wanted), atol=1e-13)


def test_whitening_matches_a_dense_solution(spark):
    draw = np.random.default_rng(7)
    vectors = (draw.normal(size=(120, 12)) * np.linspace(0.2, 2, 12)).tolist()
    odd = [None, [], [None] * 12, [float("nan")] * 12, [1.0] * 11 + [float("-inf")]]
    rows = [(i, v, "x") for i, v in enumerate([*vectors, *odd, vectors[0], vectors[0]])]
    df = spark.createDataFrame(rows, "id long, vector array<float>, n string").repartition(3)
    got = {(r.id, r.component): r for r in whiten(df, "id", "vector", 5).collect()}
    used = {i: [int(np.floor(1024 * float(np.float32(c)))) + 100_000 for c in v] for i, v, _ in rows
            if v and all(c is not None and np.isfinite(c) for c in v)}
    assert set(got) == {(i, k) for i in used for k in range(1, 6)}
    n, sums = len(used), [sum(column) for column in zip(*used.values())]
    centred = np.array(list(used.values())) - np.array(sums) / n
    values, found = np.linalg.eigh(centred.T @ centred / n)
    plain = centred @ found[:, ::-1] / np.sqrt(values[::-1])
    for k in range(1, 6):
        ours = np.array([got[i, k].whitened for i in used])
        assert np.allclose(ours * np.sign(ours @ plain[:, k - 1]), plain[:, k - 1], atol=1e-9)
        assert got[0, k].explained == pytest.approx(values[-k] / values.sum())
    for i, x in used.items():
        assert int(got[i, 1].deviation) == sum((n * a - s) ** 2 for a, s in zip(x, sums)) and got[i, 1].n == n
    assert max(r.identity_error for r in got.values()) < 1e-10


@pytest.mark.parametrize("vectors", [[], [None], [[0.5, 1.0]], [[0.5, 1.0]] * 4])
def test_vectors_without_variance_give_no_rows(spark, vectors):
    df = spark.createDataFrame(list(enumerate(vectors)), "id long, vector array<double>")
    assert whiten(df, "id", "vector").count() == 0


def test_fewer_directions_than_components(spark):
    df = spark.createDataFrame([(i, [float(i), 2.0 * i, 1.0]) for i in range(9)], "id long, vector array<double>")
    assert {r.component for r in whiten(df, "id", "vector").collect()} == {1}
