"""Whitened embeddings against numpy, on small vectors made up here."""

import math

import numpy as np
import pytest

from starmart.llm.spectrum import eigenvalues_above, leading_eigenpairs
from starmart.llm.whitening import whiten

SCHEMA = "vec_id int, embedding array<float>, label int, n string"


@pytest.mark.parametrize(
    "values", [[3.0], [5, 5, 5, 3, 1e-3], [7, 7 - 1e-9, 2, 0, 0], [1, 1, 1, 1], [0, 0, 0], list(range(40, 0, -1))], ids=str
)
def test_eigenpairs_of_known_spectra(values):
    turn, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values), len(values))))
    matrix = turn @ np.diag(np.array(values, dtype=float)) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = leading_eigenpairs(matrix, 16)
    assert found == pytest.approx([v for v in values if v > 0][:16], rel=1e-9)
    assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-9)
    assert np.allclose(matrix @ vectors.T, vectors.T * found, atol=1e-9)
    for shift in (0.5, 4.0, 6.5):
        assert eigenvalues_above(matrix, shift) == sum(v > shift for v in values)


def test_whitening_equals_numpy(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.standard_normal((300, 20)) * np.linspace(0.1, 2, 20)).astype("float32")
    vectors[50:80] = vectors[50]
    rows = [(i, v.tolist(), 1, "clash") for i, v in enumerate(vectors)]
    bad = [None, [], [1.0], [None] * 20, [math.nan] * 20, [math.inf] + [0.0] * 19]
    rows += [(1000 + i, v, None, None) for i, v in enumerate(bad)]
    found = whiten(spark.createDataFrame(rows, SCHEMA).repartition(5)).toPandas()

    x = np.floor(vectors.astype(float) * 64).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(found) == 300 * 16 and set(found.n) == {n} and set(found.label) == {1}
    assert found.identity_error.max() < 1e-9
    for k, one in found.groupby("component"):
        one = one.sort_values("vec_id")
        assert [int(d) for d in one.deviation] == ((n * x - sums) ** 2).sum(axis=1).tolist()
        assert one.explained.iloc[0] == pytest.approx(values[-k] / values.sum(), rel=1e-9)
        own = (x - sums / n) @ axes[:, -k] / np.sqrt(values[-k])
        assert np.allclose(one.whitened, own * np.sign(own[0] * one.whitened.iloc[0]), atol=1e-7)


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0], 0, ""), (2, [1.0, 2.0], 0, "")]], ids=["empty", "one vector"])
def test_no_components_without_variance(spark, rows):
    found = whiten(spark.createDataFrame(rows, SCHEMA))
    assert found.collect() == [] and {"component", "whitened"} < set(found.columns)


def test_fewer_dimensions_than_components(spark):
    rows = [(i, [float(i % 3), float(i % 2)], 0, "") for i in range(6)]
    assert {r.component for r in whiten(spark.createDataFrame(rows, SCHEMA)).collect()} == {1, 2}
