import numpy as np
import pytest

from postlane.llm.whitening import above, leading_pairs, whitened

SCHEMA = "vec_id long, embedding array<float>, component string, x int"


def test_counts_equal_the_spectrum():
    rnd = np.random.default_rng(2)
    for size in (1, 2, 5, 30):
        matrix = rnd.standard_normal((size, size))
        matrix = matrix + matrix.T
        spectrum = np.linalg.eigvalsh(matrix)
        for shift in [0.0, *(spectrum + 1e-6), *(spectrum - 1e-6)]:
            assert above(matrix, shift) == (spectrum > shift).sum()
    assert above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0.0) == 1  # no diagonal entry can be a pivot
    assert above(np.zeros((3, 3)), 0.0) == 0


@pytest.mark.parametrize("spectrum", [[9, 5, 2, 1, 0.5, 0.1], [4, 4, 4, 1, 1, 0], [3, 3 - 1e-9, 2, 2 - 1e-13, 1, 1],
                                      [1e12, 1, 1e-3, 0, 0, 0], [7, 0, 0, 0, 0, 0], [0] * 6])
def test_leading_pairs(spectrum):
    turn = np.linalg.qr(np.random.default_rng(3).standard_normal((6, 6)))[0]
    matrix = turn @ np.diag(np.array(spectrum, float)) @ turn.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = leading_pairs(matrix, 4)
    assert len(values) == min(4, sum(x > 1e-14 * max(spectrum) for x in spectrum))
    assert np.allclose(values, spectrum[:len(values)], rtol=1e-12, atol=1e-13 * max(spectrum))
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12 * max(1, *spectrum))


def made_rows():
    """Vectors invented for the test, with copies and unusable ones."""
    rnd = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rnd.standard_normal(6) * (5, 3, 2, 1, 1, 0.5) + 7], "a", i) for i in range(300)]
    rows += [(1000 + i, rows[3][1], None, None) for i in range(200)]
    odd = [None, [], [None] * 6, [1.0] * 5 + [None], [1.0] * 5 + [float("nan")], [1.0] * 5 + [float("-inf")], [1.0, 2.0]]
    return rows + [rows[7], (None, rows[8][1], None, None)], [(2000 + i, v, None, None) for i, v in enumerate(odd)]


def test_equals_numpy(spark):
    good, odd = made_rows()
    found = whitened(spark.createDataFrame(good + odd, SCHEMA).repartition(5), "vec_id", "embedding").toPandas()
    assert list(found) == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    x = np.floor(np.array([r[1] for r in good], np.float32).astype(float) * 256).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    covariance = np.cov(fit.T, bias=True)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:4], vectors[:, ::-1][:, :4]
    white = (x - total / n) @ vectors / np.sqrt(values)
    assert len(found) == 4 * len(good) and (found["n"] == n).all() and found["identity_error"].max() < 1e-9
    table = {(None if np.isnan(i) else int(i), c): (d, w, e) for i, c, _, d, w, e, _ in found.itertuples(index=False)}
    signs = [np.sign(table[0, c + 1][1] * white[0, c]) for c in range(4)]
    for row, (vec_id, *_) in enumerate(good):
        for c in range(4):
            deviation, value, explained = table[vec_id, c + 1]
            assert deviation == ((n * x[row] - total) ** 2).sum()
            assert abs(value - signs[c] * white[row, c]) < 1e-8
            assert abs(explained / (values[c] / np.trace(covariance)) - 1) < 1e-9


def test_nothing_to_whiten(spark):
    good, odd = made_rows()
    for rows in ([], odd[:-1], good[300:310]):
        assert whitened(spark.createDataFrame(rows, SCHEMA), "vec_id", "embedding").count() == 0


def test_deviation_beyond_64_bits_is_null(spark):
    rows = [(i, [float(x) * 2e8 for x in (i, -i)], None, None) for i in range(4)]
    assert {r["deviation"] for r in whitened(spark.createDataFrame(rows, SCHEMA), "vec_id", "embedding").collect()} == {None}
