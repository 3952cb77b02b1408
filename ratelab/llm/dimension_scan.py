"""Scan one list of an inverted index, pruning candidates after their first few dimensions.

Based on ADSampling (Gao and Long). Under a random rotation, the fraction of a squared distance in
the first ``d`` of ``D`` dimensions follows Beta(d/2, (D-d)/2), regardless of the vectors. A
candidate is pruned once its partial distance implies that the full distance exceeds the query's
threshold, with a given false negative probability.
"""

import functools
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

BLOCK_DIMENSIONS = 16

# Above this fraction of active pairs, a dense matrix product is faster than gathering each pair.
DENSE_FRACTION = 0.25

QUANTILE_STEPS = 1 << 14

# Prevents float32 rounding from pruning a candidate that is exactly at the threshold.
TOLERANCE = 1e-5

NO_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Space:
    """Reduces maximum inner product search to nearest neighbour search on a sphere.

    The transformed vectors have one extra dimension.
    """

    max_norm: float
    rotation: np.ndarray

    @classmethod
    def random(cls, n_dimensions: int, max_norm: float, seed: int) -> "Space":
        gaussian = np.random.default_rng(seed).standard_normal((n_dimensions + 1,) * 2)
        return cls(max_norm, np.linalg.qr(gaussian)[0])

    def of_rows(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.max_norm
        extra_dimension = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))
        return (np.column_stack([scaled, extra_dimension]) @ self.rotation).astype(
            np.float32
        )

    def of_queries(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors / safe_norms(vectors)[:, None] @ self.rotation[:-1]).astype(
            np.float32
        )


class CandidatePairs(NamedTuple):
    query: np.ndarray
    row: np.ndarray
    n_multiplications: int


def safe_norms(vectors: np.ndarray) -> np.ndarray:
    """Return L2 norms, using 1 for zero vectors to avoid division by zero."""
    norms = np.linalg.norm(vectors, axis=1)
    return np.where(norms > 0, norms, 1)


def column_blocks(rotated: np.ndarray) -> list[np.ndarray]:
    """Split the vectors into contiguous blocks of dimensions."""
    n_blocks = max(1, rotated.shape[1] // BLOCK_DIMENSIONS)
    return [
        np.ascontiguousarray(block)
        for block in np.array_split(rotated, n_blocks, axis=1)
    ]


@functools.cache
def critical_share(seen: int, n_dimensions: int, risk: float) -> float:
    """Return the ``1 - risk`` quantile of the squared distance fraction in ``seen`` dimensions."""
    if risk == 0 or seen == n_dimensions:
        return 1.0
    grid = (np.arange(QUANTILE_STEPS) + 0.5) / QUANTILE_STEPS
    log_pdf = (seen / 2 - 1) * np.log(grid) + (
        (n_dimensions - seen) / 2 - 1
    ) * np.log1p(-grid)
    cdf = np.cumsum(np.exp(log_pdf - log_pdf.max()))
    return (int(np.searchsorted(cdf, (1 - risk) * cdf[-1])) + 1) / QUANTILE_STEPS


def find_candidate_pairs(
    queries: list[np.ndarray],
    rows: list[np.ndarray],
    thresholds: np.ndarray,
    risk: float,
) -> CandidatePairs:
    """Return the (query, row) pairs that pass every test against the squared ``thresholds``.

    A pair within its threshold is pruned with probability at most ``risk``, so never if that is 0.
    Uses dense matrix products until most pairs are pruned, then reads only the active pairs.
    """
    ends = np.cumsum([block.shape[1] for block in rows]).tolist()
    fractions = [
        critical_share(end, ends[-1], risk / max(1, len(ends) - 1)) for end in ends
    ]
    bounds = (
        (thresholds * fraction + TOLERANCE).astype(np.float32) for fraction in fractions
    )
    blocks = zip(queries, rows, bounds, strict=True)

    distances = np.zeros((len(queries[0]), len(rows[0])), np.float32)
    is_active = np.ones(distances.shape, bool)
    n_multiplications = 0
    for query_block, row_block, bound in blocks:
        distances += (-2 * query_block) @ row_block.T
        distances += _squared_norms(query_block)[:, None]
        distances += _squared_norms(row_block)
        n_multiplications += len(query_block) * row_block.size
        is_active &= distances <= bound[:, None]
        if np.count_nonzero(is_active) <= DENSE_FRACTION * is_active.size:
            break

    pairs = np.flatnonzero(is_active)
    distances, (query, row) = distances.take(pairs), np.divmod(pairs, len(rows[0]))
    for query_block, row_block, bound in blocks:
        differences = query_block.take(query, axis=0)
        differences -= row_block.take(row, axis=0)
        distances += _squared_norms(differences)
        n_multiplications += differences.size
        active = np.flatnonzero(distances <= bound.take(query))
        query = query.take(active)
        row = row.take(active)
        distances = distances.take(active)
    return CandidatePairs(query, row, n_multiplications)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


class TopK:
    """Tracks the ``k`` highest scores per query, breaking ties by the smaller id."""

    def __init__(self, n_queries: int, k: int):
        self.scores = np.full((n_queries, k), -np.inf)
        self.ids = np.full((n_queries, k), NO_ID)

    def add(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        k = self.ids.shape[1]
        updated_queries = np.unique(queries)
        queries = np.concatenate([np.repeat(updated_queries, k), queries])
        ids = np.concatenate([self.ids[updated_queries].ravel(), ids])
        scores = np.concatenate([self.scores[updated_queries].ravel(), scores])
        order = np.lexsort((ids, -scores, queries))
        top_k = order[
            np.searchsorted(queries[order], updated_queries)[:, None] + np.arange(k)
        ]
        self.scores[updated_queries], self.ids[updated_queries] = (
            scores[top_k],
            ids[top_k],
        )
