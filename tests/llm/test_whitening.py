"""Leading components against numpy's eigenvalues, and whitened coordinates against a computation in one piece."""

import numpy as np
import pytest

from logweave.llm.whitening import eigenvalues_above, leading_components, whiten


def test_counts_of_eigenvalues():
    made = np.random.default_rng(1).standard_normal((9, 9))
    for matrix in (made + made.T, np.array([[0.0, 1.0], [1.0, 0.0]]), np.zeros((3, 3)), np.diag([2.0, -1.0, 2.0])):
        values = np.linalg.eigvalsh(matrix)
        for shift in np.linspace(-6, 6, 41) + 1e-3:
            assert eigenvalues_above(matrix, shift) == (values > shift).sum()


@pytest.mark.parametrize("values", [[9, 5, 4, 2, 1], [5, 5, 5, 5, 1], [3, 3 - 1e-12, 2, 2, 2], [7, 1e-3, 1e-3, 1e-6], [4, 2, 0, 0], [0, 0], [2]])
def test_components_of_close_and_equal_eigenvalues(values):
    n = len(values)
    turned, _ = np.linalg.qr(np.random.default_rng(n).standard_normal((n, n)))
    matrix = turned @ np.diag(np.array(values, float)) @ turned.T
    matrix = (matrix + matrix.T) / 2
    found, axes = leading_components(matrix, 4)
    expected = [v for v in values if v][:4]
    assert np.allclose(found, expected, rtol=1e-12, atol=1e-14)
    assert np.allclose(axes.T @ axes, np.eye(len(found)), atol=1e-12)
    assert np.allclose(matrix @ axes, axes * found, atol=1e-12)


def test_whitened_coordinates(spark):
    made = np.random.default_rng(5).standard_normal((300, 6)) * [5, 3, 2, 1, 0.5, 0.1] + 1
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(made)]
    rows += [(1000 + i, rows[0][1], None) for i in range(150)]  # copies don't count for the axes
    bad = [None, [], [1.0] * 5 + [None], [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1.0]]
    table = spark.createDataFrame(rows + [(5000 + i, v, None) for i, v in enumerate(bad)], "vec_id long, embedding array<double>, x string")
    found = whiten(table).collect()
    x = np.floor(made * 256)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    whole = (x - x.mean(0)) @ axes[:, ::-1] / np.sqrt(values[::-1])
    assert len(found) == 450 * 4
    by_row = {(r["vec_id"], r["component"]): r for r in found}
    for k in range(1, 5):
        ours = np.array([by_row[i, k]["whitened"] for i in range(300)])
        assert np.allclose(ours, whole[:, k - 1] * np.sign(ours[0] * whole[0, k - 1]), atol=1e-8)
        assert by_row[1000, k]["whitened"] == by_row[0, k]["whitened"]
        assert abs(by_row[0, k]["explained"] - values[::-1][k - 1] / values.sum()) < 1e-12
    deviation = sum((300 * int(a) - int(s)) ** 2 for a, s in zip(x[7], x.sum(0), strict=True))
    assert by_row[7, 1]["deviation"] == deviation and by_row[7, 1]["n"] == 300
    assert {r["identity_error"] < 1e-9 for r in found} == {True}


def test_tables_without_variance(spark):
    kind = "vec_id long, embedding array<float>"
    assert whiten(spark.createDataFrame([], kind)).collect() == []
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (None, None)], kind)).collect() == []
    line = whiten(spark.createDataFrame([(1, [1.0, 2.0]), (None, [3.0, 6.0])], kind)).collect()
    assert sorted(round(abs(r["whitened"]), 9) for r in line) == [1, 1] and len(line) == 2
