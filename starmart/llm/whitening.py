"""Whitening of embedding vectors from exact integer sums.

Entries are taken as whole numbers on a grid of 1/1024.  For their cross-products
every dimension is shifted to start at zero and written as bit planes: one word
holds one bit of 64 rows.  The ones that two planes share, counted and weighted by
both places, add up to the exact product of the dimensions.  Sums stay whole numbers
until the centred covariance is complete, so the result does not depend on how the
rows are dealt, and nothing is lost where the mean is far from zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.joins import stored
from starmart.sources.tables import read_table

GRID = 1024
OFFSET = 100_000
BLOCK = 4096
#: From here on a double has no places after the point, and x is no longer exact.
LARGEST = 2.0**52 / GRID


def grid_rows(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(positions, x) for the usable vectors of each length, x as whole numbers, one row per vector."""
    present = np.flatnonzero(vectors.is_valid().to_numpy(zero_copy_only=False))
    vectors = vectors.drop_null()
    lengths = vectors.value_lengths().to_numpy()
    for length in np.unique(lengths[lengths > 0]):
        of_length = np.flatnonzero(lengths == length)
        rows = vectors.take(pa.array(of_length)).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, length)
        usable = (np.abs(rows) < LARGEST).all(axis=1)
        if usable.any():
            yield present[of_length[usable]], np.floor(GRID * rows[usable]).astype(np.int64) + OFFSET


def cross_products(values: np.ndarray) -> np.ndarray:
    """The exact sums of products of each two columns of whole numbers, from their bit planes."""
    rows, columns = values.shape
    lowest = values.min(axis=0)
    shifted = values - lowest
    places = max(int(shifted.max()).bit_length(), 1)
    bits = (shifted[:, :, None] >> np.arange(places)).astype(np.uint8) & 1
    bits = np.pad(bits.reshape(rows, -1), ((0, -rows % 64), (0, 0)))
    planes = np.ascontiguousarray(np.packbits(bits, axis=0).T).view(np.uint64)
    shared = np.empty((len(planes), len(planes)), np.int64)
    for i, plane in enumerate(planes):
        shared[i, i:] = shared[i:, i] = np.bitwise_count(planes[i:] & plane).sum(axis=1, dtype=np.int64)
    fits = 2 * places + rows.bit_length() < 63
    weights = np.array([1 << place for place in range(places)], np.int64 if fits else object)
    products = (shared.reshape(columns, places, columns, places) * weights[:, None, None] * weights).sum(axis=(1, 3)).astype(object)
    # From the shifted values back to the given ones.
    lowest, sums = lowest.astype(object), shifted.sum(axis=0).astype(object)
    return products + np.outer(lowest, sums) + np.outer(sums, lowest) + rows * np.outer(lowest, lowest)


def _scatter(column: str):
    """For each length of vectors the sums of products of (1, x), one row for each two columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, x in grid_rows(batch.column(column)):
                with_one = np.column_stack([np.ones(len(x), np.int64), x])
                for start in range(0, len(x), BLOCK):
                    totals[x.shape[1]] = totals.get(x.shape[1], 0) + cross_products(with_one[start : start + BLOCK])
        for length, total in totals.items():
            i, j = np.triu_indices(length + 1)
            texts = [str(v) for v in total[i, j]]
            yield pa.RecordBatch.from_pydict({"length": np.full(len(i), length), "i": i, "j": j, "total": texts})

    return run


def _projector(column: str, n: int, sums: np.ndarray, projection: np.ndarray):
    """Whitened values and the exact squared deviation of each vector."""
    columns = len(sums)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sums.astype(object)
        for batch in batches:
            for at, x in grid_rows(batch.column(column)):
                if x.shape[1] != columns:
                    continue
                largest = n * max(abs(int(x.min())), abs(int(x.max()))) + max(abs(s) for s in total)
                exact = np.int64 if columns * largest**2 < 2**63 else object
                centred = n * x.astype(exact) - total.astype(exact)
                squares = [int(s) if s < 2**63 else None for s in (centred * centred).sum(axis=1)]
                whitened = (centred / n).astype(float) @ projection
                yield pa.RecordBatch.from_pydict({
                    "id": batch.column("id").take(pa.array(at)),
                    "deviation": pa.array(squares, pa.int64()),
                    "whitened": pa.array(list(whitened), pa.list_(pa.float64())),
                })

    return run


def whitened_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 8) -> DataFrame:
    """(id, component, n, deviation, whitened, explained, identity_error) per usable vector and component.

    All usable vectors are fitted.  Null and empty vectors and those that hold null,
    non-finite or very large entries (2^42 and more) are left out.  Where lengths
    differ, the most frequent one is fitted and the others are left out.
    Components are numbered by falling variance.  One without variance, as when all
    vectors are equal, has null as its whitened value.  ``deviation`` is null where it
    does not fit a long.  Repeated rows and null ids count like any other; an empty
    table gives an empty result.  Other columns are not looked at.
    """
    spark = vectors.sparkSession
    id_type = vectors.schema[id_col].dataType.simpleString()
    schema = f"{id_col} {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    # One row for each two dimensions, whatever the number of vectors.
    products = rows.select("vector").mapInArrow(_scatter("vector"), "length long, i long, j long, total string")
    totals = products.groupBy("length", "i", "j").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).toPandas()
    if totals.empty:
        return spark.createDataFrame([], schema)
    counts = totals[(totals.i == 0) & (totals.j == 0)]
    length = int(counts.sort_values(["total", "length"]).length.iloc[-1])
    fitted = totals[totals.length == length]
    scatter = np.zeros((length + 1, length + 1), object)
    scatter[fitted.i, fitted.j] = scatter[fitted.j, fitted.i] = [int(t) for t in fitted.total]
    n, sums = scatter[0, 0], scatter[0, 1:]
    covariance = ((n * scatter[1:, 1:] - np.outer(sums, sums)) / (n * n)).astype(float)
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    varied = values > length * np.finfo(float).eps * max(values[0], 0)
    projection = directions / np.sqrt(np.where(varied, values, np.nan))

    projected = rows.mapInArrow(_projector("vector", n, sums, projection), f"id {id_type}, deviation long, whitened array<double>")
    projected = stored(projected, "whitened_vectors")
    used = np.flatnonzero(varied)
    pairs = [(int(i), int(j)) for i in used for j in used if i <= j]
    covariances = projected.agg(*(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs)).first() if pairs else []
    error = max((abs(c - (i == j)) for c, (i, j) in zip(covariances, pairs, strict=True)), default=0.0)
    trace = float(np.trace(covariance))
    explained = F.array(*(F.lit(float(v) / trace if trace else 0.0) for v in values))
    return projected.select("id", "deviation", F.posexplode("whitened").alias("place", "value")).select(
        F.col("id").alias(id_col), (F.col("place") + 1).alias("component"), F.lit(int(n)).cast("long").alias("n"), "deviation",
        F.when(~F.isnan("value"), F.col("value")).alias("whitened"), explained[F.col("place")].alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )


def run_whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings on their eight strongest components, each with variance one."""
    return whitened_vectors(read_table(spark, root, "embeddings"))
