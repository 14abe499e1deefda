"""Principal components of embeddings, scaled to unit variance, from exact whole-number sums.

Entries become whole numbers. Each dimension's numbers are cut into bits, and each bit's column over
thousands of rows is packed into machine words. The number of rows in which two bits are both set is then
one AND and a count of set bits, and these counts, weighted by the values of the two bits, add up to
the exact product sum of two dimensions. Sums are centred as whole numbers, so no digits are lost however
large the mean is, and partial sums may be added in any order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phenoscope.session import stored
from phenoscope.sources.tables import read_table

STEPS = 256  # whole numbers for each unit of an entry
COMPONENTS = 4
ROWS_AT_ONCE = 8192
HALF = 64  # sums travel in two parts, as 128 bits and more do not fit into one decimal
NO_VARIANCE = 1e-12  # share of the total variance from which a component counts as noise of the solver


@dataclass
class Whitening:
    """Fitted components: ``axes`` has a column for each, divided by its standard deviation."""

    n: int
    sums: list[int]
    axes: np.ndarray
    explained: list[float]


def whole_numbers(vector: Column) -> Column:
    """floor(STEPS * entry) of each entry; null if the vector is null or has a null, NaN or infinite entry."""
    entries = F.transform(vector, lambda c: c.cast("double"))
    finite = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(entries, lambda c: F.floor(c * STEPS)))


def matrix(column: pa.ListArray) -> np.ndarray:
    """Vectors of one length as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def bit_planes(numbers: np.ndarray, bits: int) -> np.ndarray:
    """For each bit and each column of unsigned ``numbers``: the bit in all rows, packed into 64-bit words."""
    padded = np.zeros((-(-len(numbers) // 64) * 64, numbers.shape[1]), np.uint64)
    padded[: len(numbers)] = numbers
    planes = [np.packbits((padded >> np.uint64(b) & np.uint64(1)).astype(bool).T, axis=1) for b in range(bits)]
    return np.ascontiguousarray(np.stack(planes)).view(np.uint64)


def product_sums(blocks: Iterator[np.ndarray], dims: int, low: int, bits: int) -> np.ndarray:
    """Exact sums of (x_i - low) * (x_j - low) over the rows of all blocks, as Python integers.

    One more dimension that is always 1 gives the sums of each dimension and the number of rows.
    """
    counts = np.zeros((2 * bits - 1, dims + 1, dims + 1), np.int64)  # by the weight of both bits together
    for block in blocks:
        shifted = block.view(np.uint64) - np.array(low).astype(np.int64).view(np.uint64)
        planes = bit_planes(np.hstack([shifted, np.ones((len(block), 1), np.uint64)]), bits)
        for b in range(bits):
            for i in range(dims + 1):
                counts[b : b + bits, i] += np.bitwise_count(planes & planes[b, i]).sum(axis=2, dtype=np.int64)
    return sum(layer.astype(object) << weight for weight, layer in enumerate(counts))


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Components of the rows of ``vectors`` (x), all of one length; None without rows.

    Components without variance are left out. One row for each pair of dimensions reaches the driver.
    """
    bounds = vectors.agg(F.min(F.array_min("x")), F.max(F.array_max("x")), F.max(F.size("x"))).first()
    low, high, dims = bounds
    if low is None:
        return None
    bits = max(1, (high - low).bit_length())

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (matrix(b.column(0).slice(at, ROWS_AT_ONCE)) for b in batches for at in range(0, b.num_rows, ROWS_AT_ONCE))
        sums = product_sums(blocks, dims, low, bits)
        i, j = np.triu_indices(dims + 1)
        halves = [pa.array([Decimal(int(h)) for h in half], pa.decimal128(38, 0)) for half in (sums[i, j] >> HALF, sums[i, j] % 2**HALF)]
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), *halves], ["i", "j", "high", "low"])

    sums = np.zeros((dims + 1, dims + 1), object)
    parts = vectors.select("x").mapInArrow(partial, "i int, j int, high decimal(38,0), low decimal(38,0)")
    for i, j, upper, lower in parts.groupBy("i", "j").agg(F.sum("high"), F.sum("low")).collect():
        sums[i, j] = sums[j, i] = (int(upper) << HALF) + int(lower)
    n, ones = sums[dims, dims], sums[dims, :dims]
    centred = n * sums[:dims, :dims] - np.outer(ones, ones)
    covariance = (centred / n**2).astype(float)
    values, axes = np.linalg.eigh(covariance)
    trace = float(np.trace(covariance))
    best = [k for k in np.argsort(-values, kind="stable")[:components] if values[k] > NO_VARIANCE * trace]
    return Whitening(n, [int(s) + n * low for s in ones], axes[:, best] / np.sqrt(values[best]), [float(values[k] / trace) for k in best])


def deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Exact sum of (n * x - sum)^2 over each row; None where a long cannot hold it."""
    farthest = max((n * max(abs(int(x.min())), abs(int(x.max()))) + abs(s) for s in sums), default=0) if x.size else 0
    if farthest**2 * len(sums) < 2**63:
        return ((n * x - np.array(sums, np.int64)) ** 2).sum(axis=1).tolist()
    exact = ((n * x.astype(object) - np.array(sums, object)) ** 2).sum(axis=1)
    return [int(d) if d < 2**63 else None for d in exact]


def transformed(x: Column, fitted: Whitening) -> Column:
    """Struct of ``deviation`` and ``whitened``, an entry for each component, of whole-number vectors."""
    kind = pa.struct([("deviation", pa.int64()), ("whitened", pa.list_(pa.float64()))])
    mean = np.array([s / fitted.n for s in fitted.sums])

    def run(column: pa.Array) -> pa.Array:
        parts = []
        for at in range(0, len(column), ROWS_AT_ONCE):
            rows = matrix(column.slice(at, ROWS_AT_ONCE))
            white = (rows - mean) @ fitted.axes
            ends = np.arange(len(rows) + 1, dtype=np.int32) * white.shape[1]
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(white.ravel()))
            parts.append(pa.StructArray.from_arrays([pa.array(deviations(rows, fitted.n, fitted.sums), pa.int64()), lists.cast(kind[1].type)], fields=list(kind)))
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    return F.arrow_udf(run, "deviation long, whitened array<double>", F.ArrowUDFType.SCALAR)(x)


def identity_error(white: DataFrame, components: int) -> float:
    """Largest absolute entry of the covariance of ``whitened`` minus the identity."""
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    found = white.agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs]).first()
    return max(abs(c - (i == j)) for c, (i, j) in zip(found, pairs))


def whiten(df: DataFrame, id_col: str, vector_col: str, components: int = COMPONENTS) -> DataFrame:
    """(id_col, component, n, deviation, whitened, explained, identity_error) for each vector and component.

    Components are fitted on each different vector once, so copies have no weight. Vectors that are null,
    empty or hold a null or non-finite entry are left out, and so are those whose length is not the most
    frequent one. Repeated rows and null ids stay. Without variance there is no component and no row.
    """
    rows = df.select(F.col(f"`{id_col}`").alias("id"), whole_numbers(F.col(f"`{vector_col}`")).alias("x")).where("size(x) > 0")
    usual = rows.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    rows = rows.where(F.size("x") == (usual.dims if usual else 0))
    different = stored(rows.select("x").distinct(), "vectors")
    fitted = fit(different, components)
    if fitted is None or not fitted.explained:
        fitted, error, found = fitted or Whitening(1, [], np.zeros((0, 0)), []), 0.0, rows.where("false")
    else:
        error, found = identity_error(different.select(transformed(F.col("x"), fitted).alias("t")).select("t.whitened"), len(fitted.explained)), rows
    found = found.select("id", transformed(F.col("x"), fitted).alias("t")).select("id", "t.deviation", F.posexplode("t.whitened").alias("at", "whitened"))
    return found.select(
        F.col("id").alias(id_col),
        (F.col("at") + 1).alias("component"),
        F.lit(fitted.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(fitted.explained or [0.0]), F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """The leading whitened components of all embeddings."""
    return whiten(read_table(spark, folder, "embeddings"), "vec_id", "embedding")
