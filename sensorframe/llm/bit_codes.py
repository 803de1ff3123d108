"""One-bit quantization of unit vectors, with unbiased inner product estimates and error bounds.

Each vector is decomposed into its nearest centroid and a residual. The residual is randomly rotated into a
higher-dimensional space, and only the signs are stored. The rotation makes the quantization error independent of the
query, so its standard error follows from one scalar per vector. See Gao and Long, "RaBitQ", SIGMOD 2024.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from sensorframe.llm.vectors import PAIR_BATCH_SIZE

CODE_SCHEMA = "bits binary, centroid int, gain float, shift float, spread float"

KMEANS_ITERATIONS = 8
CODE_BATCH_SIZE = 2048
# Estimates use single precision, so every bound is widened by this much to allow for rounding error.
ROUNDING_TOLERANCE = 1e-5


def rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two so its largest magnitude is near 1. This is exact and preserves cosines."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Normalize each row to unit length. Rows must be nonzero."""
    vectors = rescale_rows(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass(frozen=True)
class Codebook:
    """Quantizer parameters: ``centroids``, one per row, and a ``rotation`` with orthonormal rows and a column per bit."""

    centroids: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_centroids: int, n_bits: int, seed: int
    ) -> Codebook:
        """Generate a random rotation and fit the centroids with k-means on a sample of unit vectors."""
        rng = np.random.default_rng(seed)
        n_dims = sample.shape[1]
        rotation = np.linalg.qr(
            rng.standard_normal((8 * math.ceil(max(n_bits, n_dims) / 8), n_dims))
        )[0].T
        if not len(sample):
            return cls(np.zeros((1, n_dims)), rotation)
        centroids = rng.permutation(sample)[:n_centroids]
        for _ in range(KMEANS_ITERATIONS):
            nearest = _nearest_centroids(sample, centroids)
            centroids = np.array(
                [
                    sample[nearest == cluster_id].mean(axis=0)
                    for cluster_id in np.unique(nearest)
                ]
            )
        return cls(centroids, rotation)

    def encode(self, vectors: np.ndarray) -> list:
        """Quantize unit vectors and return the columns of ``CODE_SCHEMA``.

        Given the centroid ``c`` and the inverse-rotated signs ``s``, the inner product with a query ``q`` is estimated
        as ``dot(c, q) + gain * dot(s, q) + shift``, with a standard error of at most ``spread * |q - c|``.
        """
        nearest = _nearest_centroids(vectors, self.centroids)
        n_bits = self.rotation.shape[1]
        centers = self.centroids[nearest]
        residuals = vectors - centers
        rotated = residuals @ self.rotation
        sq_norms = np.square(residuals).sum(axis=1)
        gains = sq_norms / np.maximum(np.abs(rotated).sum(axis=1), np.finfo(float).tiny)
        reconstructed = gains[:, None] * (
            np.where(rotated > 0, 1.0, -1.0) @ self.rotation.T
        )
        shifts = ((residuals - reconstructed) * centers).sum(axis=1)
        spreads = np.sqrt(np.maximum(n_bits * gains**2 - sq_norms, 0) / (n_bits - 1))
        bits = [row.tobytes() for row in np.packbits(rotated > 0, axis=1)]
        return [bits, nearest.astype(np.int32), *np.float32([gains, shifts, spreads])]

    def bounds(
        self, queries: np.ndarray, codes: pa.Table, n_errors: float
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield the slice, lower bounds and upper bounds for each batch of unit-length ``queries``.

        The bounds are the estimated inner products with all codes, minus and plus ``n_errors`` standard errors.
        """
        nearest, gains, shifts, spreads = (
            codes[name].to_numpy() for name in ("centroid", "gain", "shift", "spread")
        )
        packed = np.frombuffer(b"".join(codes["bits"].to_pylist()), np.uint8).reshape(
            len(codes), -1
        )
        centroids = np.float32(self.centroids)
        inv_rotation = np.float32(self.rotation.T)
        # Inverse-rotating the signs incurs the cost once per code; rotating the queries would incur it per pair.
        decoded = centroids[nearest]
        for batch in _slices(len(codes), CODE_BATCH_SIZE):
            decoded[batch] += gains[batch, None] * (
                (2 * np.float32(np.unpackbits(packed[batch], axis=1)) - 1)
                @ inv_rotation
            )
        for batch in _slices(len(queries), max(1, PAIR_BATCH_SIZE // len(codes))):
            query_batch = queries[batch, : centroids.shape[1]]
            sq_distances = (
                1
                - 2 * query_batch @ self.centroids.T
                + np.square(self.centroids).sum(axis=1)
            )
            margins = (
                np.float32(n_errors * np.sqrt(np.maximum(sq_distances, 0))).take(
                    nearest, axis=1
                )
                * spreads
                + ROUNDING_TOLERANCE
            )
            estimates = np.float32(query_batch) @ decoded.T + shifts
            yield batch, estimates - margins, estimates + margins


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (2 * vectors @ centroids.T - np.square(centroids).sum(axis=1)).argmax(axis=1)


def _slices(length: int, step: int) -> Iterator[slice]:
    return (slice(start, start + step) for start in range(0, length, step))
