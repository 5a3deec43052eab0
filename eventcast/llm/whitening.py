"""PCA whitening of embeddings with exact covariances.

Components are rounded down to whole steps. The cross-products of two dimensions then come from bit
planes: each bit of a dimension, over all rows, is packed into words, and the rows that two planes
share are counted by AND and popcount, weighted by the powers of two of both. The sums are whole
numbers, so they are centred without rounding before the eigenvectors are taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventcast.sources.storage import work_dir

SCALE = 64
COMPONENTS = 16
LARGEST = 1 << 40
NO_SPREAD = 1e-12


def _by_width(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows of equal vector length with their steps as a matrix."""
    width = np.array(batch.column("steps").value_lengths())
    for w in np.unique(width):
        part = batch.filter(pa.array(width == w))
        steps = np.array(part.column("steps").flatten(), np.int64).reshape(len(part), w)
        if np.any(np.abs(steps) > LARGEST):
            raise ValueError(f"scaled vector components must stay within {LARGEST}")
        yield part, steps


def bit_sliced_products(steps: np.ndarray) -> np.ndarray:
    """Sums of z z^T over the rows, z being 1 and the row's whole numbers, as Python integers."""
    rows, width = steps.shape
    low = steps.min(0)
    shifted = (steps - low).T
    bits = max(1, int(shifted.max()).bit_length())
    planes = np.stack([(shifted >> b) & 1 for b in range(bits)]).astype(bool).reshape(bits * width, rows)
    packed = np.ascontiguousarray(np.packbits(np.pad(planes, ((0, 0), (0, -rows % 64))), axis=1)).view(np.uint64)
    both = np.stack([np.bitwise_count(packed & plane).sum(1, dtype=np.int64) for plane in packed])
    weight = 1 << np.arange(bits, dtype=np.int64)
    products = np.zeros((width, width), object)
    for b in range(bits):
        inner = np.tensordot(weight, both[b * width : (b + 1) * width].reshape(width, bits, width), (0, 1))
        products += inner.astype(object) * (1 << b)
    sums = (weight @ np.bitwise_count(packed).sum(1, dtype=np.int64).reshape(bits, width)).astype(object)
    low = low.astype(object)
    total = np.zeros((width + 1, width + 1), object)
    total[0, 0] = rows
    total[0, 1:] = total[1:, 0] = sums + rows * low
    total[1:, 1:] = products + np.outer(low, sums) + np.outer(sums, low) + rows * np.outer(low, low)
    return total


def _scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for _, steps in _by_width(batch):
            width = steps.shape[1]
            totals[width] = totals.get(width, 0) + bit_sliced_products(steps)
    for width, total in totals.items():
        i, j = np.triu_indices(width + 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(i), width, np.int32)), pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)), pa.array([Decimal(v) for v in total[i, j]], pa.decimal128(38, 0))],
            ["width", "i", "j", "total"],
        )


class Whitener:
    """Mean and leading components of one vector length, from its exact sums."""

    def __init__(self, total: np.ndarray, most: int):
        self.n, self.sums = int(total[0, 0]), total[0, 1:]
        spread = self.n * total[1:, 1:] - np.outer(self.sums, self.sums)
        variance, axes = np.linalg.eigh((spread / self.n**2).astype(np.float64))
        variance, axes = variance[::-1][:most], axes[:, ::-1][:, :most]
        whole = float(np.trace(spread) / self.n**2)
        self.live = variance > NO_SPREAD * max(whole, 1e-300)
        self.explained = np.where(self.live, variance, 0.0) / whole if whole else np.zeros(len(variance))
        self.axes = axes / np.sqrt(np.where(self.live, variance, np.inf))
        self.identity_error = 0.0

    def apply(self, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distance from the mean, times n squared, and the whitened rows."""
        reach = self.n * int(np.abs(steps).max()) + max(map(abs, self.sums))
        kind = np.int64 if len(self.sums) * reach**2 < 2**63 else object
        gaps = self.n * steps.astype(kind) - self.sums.astype(kind)
        return (gaps * gaps).sum(1), (gaps / self.n).astype(np.float64) @ self.axes


def _whitened_products(fits: dict[int, Whitener]):
    """Sums of w w^T over the rows of the fit, w being 1 and the whitened row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, steps in _by_width(batch):
                _, white = fits[steps.shape[1]].apply(steps)
                z = np.column_stack([np.ones(len(white)), white])
                i, j = np.triu_indices(z.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(i), steps.shape[1], np.int32)), pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)), pa.array((z.T @ z)[i, j])],
                    ["width", "i", "j", "total"],
                )

    return run


def _transform(fits: dict[int, Whitener]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, steps in _by_width(batch):
                fit = fits[steps.shape[1]]
                deviation, white = fit.apply(steps)
                values = [[v if ok else None for v, ok in zip(row, fit.live, strict=True)] for row in white.tolist()]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id"),
                        pa.array([fit.n] * len(part), pa.int64()),
                        pa.array([Decimal(v) for v in deviation.tolist()], pa.decimal128(38, 0)),
                        pa.array(values, pa.list_(pa.float64())),
                        pa.array([fit.explained.tolist()] * len(part), pa.list_(pa.float64())),
                        pa.array([fit.identity_error] * len(part), pa.float64()),
                    ],
                    ["id", "n", "deviation", "white", "share", "identity_error"],
                )

    return run


def _matrices(products: DataFrame) -> dict[int, np.ndarray]:
    """Summed products as one symmetric matrix for each vector length; its size is that of the vectors."""
    found: dict[int, np.ndarray] = {}
    for r in products.groupBy("width", "i", "j").agg(F.sum("total").alias("total")).collect():
        matrix = found.setdefault(r["width"], np.zeros((r["width"] + 1, r["width"] + 1), object))
        matrix[r["i"], r["j"]] = matrix[r["j"], r["i"]] = int(r["total"]) if isinstance(r["total"], Decimal) else r["total"]
    return found


def whiten(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", scale: int = SCALE, most: int = COMPONENTS) -> DataFrame:
    """For every usable row and each of its `most` leading components: id_column, component (from 1),
    n, deviation, whitened, explained, identity_error.

    A component c of a vector counts as floor(scale * c). The mean and covariance are those of the
    n distinct vectors. deviation is the squared distance from the mean times n squared, exact;
    whitened the value along the component over its standard deviation, null where the component
    has none; explained the component's share of the variance; identity_error the largest
    difference between the whitened covariance, measured on the distinct vectors, and the identity.

    Rows whose vector is null or empty, or holds null or non-finite components, have no result.
    Vectors of different lengths are whitened apart. Rows that repeat an id, or have none, are kept
    as they are. Other columns are ignored. Scaled components beyond 2^40 raise an error.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = rows.where((F.size("vector") > 0) & finite).select("id", F.transform("vector", lambda c: F.floor(c * scale)).alias("steps"))
    path = work_dir(spark, "whitening")
    rows.select("steps").distinct().write.parquet(path)
    distinct = spark.read.schema("steps array<long>").parquet(path)

    fits = {w: Whitener(total, most) for w, total in _matrices(distinct.mapInArrow(_scatter, "width int, i int, j int, total decimal(38,0)")).items()}
    for width, total in _matrices(distinct.mapInArrow(_whitened_products(fits), "width int, i int, j int, total double")).items():
        fit, k = fits[width], 1 + len(fits[width].live)
        mean = (total[0, 1:k] / fit.n).astype(np.float64)
        covariance = (total[1:k, 1:k] / fit.n).astype(np.float64) - np.outer(mean, mean)
        fit.identity_error = float(np.abs(covariance - np.diag(fit.live.astype(np.float64))).max())

    kind = dict(rows.dtypes)["id"]
    found = rows.mapInArrow(_transform(fits), f"id {kind}, n long, deviation decimal(38,0), white array<double>, share array<double>, identity_error double")
    values = F.posexplode(F.arrays_zip("white", "share"))
    return found.select("id", "n", "deviation", "identity_error", values).select(
        F.col("id").alias(id_column), (F.col("pos") + 1).alias("component"), "n", "deviation",
        F.col("col.white").alias("whitened"), F.col("col.share").alias("explained"), "identity_error",
    )
