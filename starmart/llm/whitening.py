"""Whitening of embeddings: their leading components, uncorrelated and of unit variance.

Entries are rounded to a grid, so counts, sums and distances from the mean are exact
integers. Tasks add up products of their own rows; only sums that the number of
dimensions bounds reach the driver, where the components are found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.spectrum import leading_eigenpairs
from starmart.session import shared_dir

COMPONENTS = 16
GRID = 64
OFFSET = 1_000_000
ADDING_TASKS = 8


def grid_vector(vector: Column) -> Column:
    """A vector's entries as integers; null if the vector is null or has a null or non-finite entry."""
    usable = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")) & ~F.isnan(c))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * GRID) + OFFSET))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _total(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """part(rows) summed over all rows of column x.

    Each task packs its own sum into one row, a few tasks add those, and the driver the rest.
    """

    def adder(read: Callable[[pa.RecordBatch], np.ndarray]):
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                if len(batch):
                    found = read(batch)
                    total = found if total is None else total + found
            if total is not None:
                packed = pa.ListArray.from_arrays(pa.array([0, total.size], pa.int32()), pa.array(total.ravel()))
                yield pa.RecordBatch.from_arrays([pa.array([len(total)], pa.int32()), packed], ["height", "v"])

        return add

    unpack = lambda batch: _matrix(batch.column(1)).sum(axis=0).reshape(batch.column(0)[0].as_py(), -1)
    schema = f"height int, v array<{kind}>"
    sums = vectors.select("x").mapInArrow(adder(lambda batch: np.atleast_2d(part(_matrix(batch.column(0))))), schema)
    rows = sums.repartition(ADDING_TASKS).mapInArrow(adder(unpack), schema).collect()
    return sum(np.array(r["v"]).reshape(r["height"], -1) for r in rows)


def _covariance(vectors: DataFrame, n: int, project: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Covariance of project(rows), with divisor n, centred before it is multiplied."""
    mean = _total(vectors, lambda x: project(x).sum(axis=0))[0] / n

    def products(x: np.ndarray) -> np.ndarray:
        y = project(x) - mean
        return y.T @ y

    return _total(vectors, products) / n


def whiten(embeddings: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """`embeddings` without `vector`, one row for each of up to `components` leading components.

    Added columns: component, from 1 by falling variance; n, the number of distinct
    vectors, on which all is fitted; deviation decimal(38,0), the squared distance from
    their mean on the grid, times n squared; whitened; explained, the component's share of all
    variance; identity_error, how far the whitened components' covariance is from the
    identity. Columns of these names are replaced.

    Rows whose vector is null or empty, or has a null or non-finite entry, are left out, as
    are vectors that are not of the table's commonest length. Directions without variance
    are no components: an empty table, or one that repeats a single vector, gives no rows.
    """
    shared_dir(embeddings.sparkSession)
    added = {"component", "n", "deviation", "whitened", "explained", "identity_error"}
    own = [c for c in embeddings.columns if c != vector and c not in added]
    gridded = embeddings.select(*own, grid_vector(F.col(vector)).alias("_x"))
    sizes = gridded.where(F.size("_x") > 0).groupBy(F.size("_x").alias("size")).count()
    size = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    gridded = gridded.where(F.size("_x") == (size["size"] if size else -1))
    distinct = gridded.select(F.col("_x").alias("x")).distinct().checkpoint()
    n = distinct.count()
    weights, shares, sums, error = np.empty((0, 0)), np.empty(0), [], 0.0
    if n:
        sums = _total(distinct, lambda x: x.sum(axis=0), "bigint")[0].tolist()
        whole = np.array([s // n for s in sums])
        part = np.array([s % n / n for s in sums])
        centred = lambda x: (x - whole) - part
        covariance = _covariance(distinct, n, centred)
        values, vectors = leading_eigenpairs(covariance, components)
        weights = (vectors / np.sqrt(values)[:, None]).T
        shares = values / np.trace(covariance) if len(values) else values
        if len(values):
            error = float(np.abs(_covariance(distinct, n, lambda x: centred(x) @ weights) - np.eye(len(values))).max())

    def project(x: pa.Array) -> pa.Array:
        y = centred(_matrix(x)) @ weights if len(x) else np.empty((0, 0))
        return pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * weights.shape[1], pa.int32()), pa.array(y.ravel(), pa.float64()))

    if not len(shares):
        gridded = gridded.where(F.lit(False))
    exact = "decimal(38,0)"
    distances = F.zip_with("_x", F.array(*[F.lit(s).cast("bigint") for s in sums]), lambda x, s: F.lit(n) * x - s)
    deviation = F.aggregate(
        F.transform(distances, lambda d: d.cast("decimal(19,0)")), F.lit(0).cast(exact), lambda total, d: (total + d * d).cast(exact)
    )
    return (
        gridded.withColumns({"deviation": deviation, "_whitened": F.arrow_udf(project, "array<double>")("_x")})
        .select(*own, "deviation", F.posexplode("_whitened").alias("_at", "whitened"))
        .select(
            *own,
            (F.col("_at") + 1).alias("component"),
            F.lit(n).cast("bigint").alias("n"),
            "deviation",
            "whitened",
            F.get(F.array(*[F.lit(float(s)) for s in shares]).cast("array<double>"), F.col("_at")).alias("explained"),
            F.lit(error).alias("identity_error"),
        )
    )
