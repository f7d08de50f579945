"""Scan an inverted list of vectors one block of dimensions at a time (Gao and Long, "ADSampling", 2023).

After a random rotation, the fraction of any squared distance in the first d of D dimensions follows a
Beta(d/2, (D - d)/2) distribution. A candidate is pruned as soon as its partial distance is an improbably
large fraction of the distance threshold. Distances are computed between unit vectors, and the norms
convert the inner product threshold into a distance threshold for each pair.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tagtide.llm.arrays import run_start_mask

# Allows for float32 rounding error in squared distances between unit vectors.
_ROUNDING_TOLERANCE = 1e-4
# Target number of components across all query-vector pairs in one batch.
_WORKING_COMPONENTS = 2**22
_QUANTILE_GRID = 2**16


def normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return float32 unit vectors and the original L2 norms. Input vectors must be nonzero."""
    scales = np.abs(vectors).max(axis=1, keepdims=True)
    scaled_norms = np.linalg.norm(vectors / scales, axis=1, keepdims=True)
    return (vectors / scales / scaled_norms).astype(np.float32), (
        scaled_norms * scales
    ).ravel()


def top_k_per_query(
    queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's ``k`` highest scores, breaking ties by lowest id."""
    order = np.lexsort((ids, -scores, queries))
    positions = np.arange(len(order))
    return order[
        positions - np.maximum.accumulate(positions * run_start_mask(queries[order]))
        < k
    ]


@dataclass(frozen=True)
class Rotation:
    """A random rotation, its column block boundaries, and the distance fraction to prune above after each block."""

    matrix: np.ndarray
    cuts: list[int]
    shares: list[float]

    @classmethod
    def draw(
        cls,
        dimensions: int,
        block_dimensions: int,
        significance: float,
        rng: np.random.Generator,
    ) -> "Rotation":
        """Sample a rotation. Each test wrongly prunes a candidate with probability at most ``significance``."""
        q, r = np.linalg.qr(rng.standard_normal((dimensions, dimensions)))
        split_points = list(range(block_dimensions, dimensions, block_dimensions))
        # Parameterizing the fraction as the squared sine of an angle removes the singularities from its density.
        angles = (np.arange(_QUANTILE_GRID) + 0.5) * (np.pi / 2 / _QUANTILE_GRID)
        quantiles = []
        for split in split_points:
            log_density = (split - 1) * np.log(np.sin(angles)) + (
                dimensions - split - 1
            ) * np.log(np.cos(angles))
            cumulative_mass = np.cumsum(np.exp(log_density - log_density.max()))
            angle = angles[
                np.searchsorted(
                    cumulative_mass, (1 - significance) * cumulative_mass[-1]
                )
            ]
            quantiles.append(float(np.sin(angle) ** 2) if significance else 1.0)
        return cls(
            (q * np.sign(np.diag(r))).astype(np.float32),
            split_points,
            [*quantiles, 1.0],
        )

    def column_blocks(self, unit_vectors: np.ndarray) -> list[np.ndarray]:
        """Rotate the vectors and split them into one contiguous array per block of dimensions."""
        return [
            np.ascontiguousarray(block)
            for block in np.hsplit(unit_vectors @ self.matrix, self.cuts)
        ]


@dataclass(frozen=True)
class Cell:
    """A size-bounded chunk of an inverted list: ids, original vectors, their norms and rotated column blocks."""

    ids: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray
    blocks: list[np.ndarray]

    SCHEMA = "ids binary, vectors binary, lengths binary, blocks array<binary>"

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray, rotation: Rotation) -> "Cell":
        unit_vectors, norms = normalize_vectors(vectors)
        return cls(ids, vectors, norms, rotation.column_blocks(unit_vectors))

    def to_columns(self) -> dict[str, pa.Array]:
        """Serialize the cell as a single row matching ``SCHEMA``."""
        binary_columns = {
            name: pa.array([getattr(self, name).tobytes()])
            for name in ("ids", "vectors", "lengths")
        }
        return {
            **binary_columns,
            "blocks": pa.array([[block.tobytes() for block in self.blocks]]),
        }

    @classmethod
    def from_row(cls, row: dict) -> "Cell":
        ids = np.frombuffer(row["ids"], np.int64)
        blocks = [
            np.frombuffer(block, np.float32).reshape(len(ids), -1)
            for block in row["blocks"]
        ]
        return cls(
            ids,
            np.frombuffer(row["vectors"]).reshape(len(ids), -1),
            np.frombuffer(row["lengths"]),
            blocks,
        )

    def survivors(
        self, queries: "Cell", thresholds: np.ndarray, rotation: Rotation
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and vector indices of the pairs that pass the pruning test after every block."""
        min_cosines = np.clip(
            (thresholds / queries.lengths)[:, None] / self.lengths, -np.inf, 2
        )
        max_dist = 2 - 2 * min_cosines + _ROUNDING_TOLERANCE
        left, right = queries.blocks[0], self.blocks[0]
        partial_dist = (
            (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
        )
        passed = (partial_dist <= max_dist * rotation.shares[0]) & (
            queries.ids[:, None] != self.ids
        )
        (rows, columns), partial_dist, max_dist = (
            np.nonzero(passed),
            partial_dist[passed],
            max_dist[passed],
        )
        for left, right, max_fraction in zip(
            queries.blocks[1:], self.blocks[1:], rotation.shares[1:]
        ):
            diffs = left.take(rows, axis=0) - right.take(columns, axis=0)
            partial_dist += np.einsum("ij,ij->i", diffs, diffs)
            passed = np.flatnonzero(partial_dist <= max_dist * max_fraction)
            rows = rows[passed]
            columns = columns[passed]
            partial_dist = partial_dist[passed]
            max_dist = max_dist[passed]
        return rows, columns

    def nearest(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        thresholds: np.ndarray,
        rotation: Rotation,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return top-k query indices, neighbor ids and exact scores, pruning by inner product ``thresholds``."""
        batch_size = max(1, _WORKING_COMPONENTS // self.vectors.size)
        results = []
        for start in range(0, len(ids), batch_size):
            batch = slice(start, start + batch_size)
            rows, columns = self.survivors(
                Cell.of(ids[batch], vectors[batch], rotation),
                thresholds[batch],
                rotation,
            )
            rows, scores = rows + start, (
                vectors[batch][rows] * self.vectors[columns]
            ).sum(axis=1)
            top_k = top_k_per_query(rows, self.ids[columns], scores, k)
            results.append((rows[top_k], self.ids[columns[top_k]], scores[top_k]))
        return tuple(np.concatenate(parts) for parts in zip(*results))
