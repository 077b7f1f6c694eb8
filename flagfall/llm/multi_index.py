"""The grid of an inverted multi-index (Babenko and Lempitsky, "The Inverted Multi-Index", 2012)."""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

_K_MEANS_ITERATIONS = 10
_CALIBRATION_PAIRS = 2000
_BLOCK_ROWS = 512


@dataclass(frozen=True)
class MultiIndex:
    """A codebook for each half of a unit vector, and the number of cells to probe per query.

    The cell for codes i and j has id i * `side` + j.
    """

    codebooks: tuple[np.ndarray, ...]
    probes: int

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        side: int,
        threshold: float,
        recall: float,
        held_out: float = 0.2,
    ) -> "MultiIndex":
        """Train up to `side` centroids per half and calibrate the probe count to reach `recall`.

        Centroids are closer to their training vectors than to unseen ones, so probes are calibrated
        on a `held_out` fraction of the sample. The count covers the held-out similar pairs,
        synthetic neighbours exactly at the threshold (the hardest to find), and the similar pairs of
        the whole sample. If no vector can be held out, all cells are probed.
        """
        rng = np.random.default_rng(0)
        # Train on one representative per tight cluster so that centroids do not split the cluster.
        neighbours = _first_neighbours(sample, threshold)
        is_representative = neighbours == np.arange(len(sample))
        representatives = rng.permutation(np.flatnonzero(is_representative))
        holdout_ids, train_ids = np.split(
            representatives, [int(held_out * len(representatives))]
        )
        side = max(1, min(side, len(train_ids) // 4))
        halves = np.array_split(sample[train_ids], 2, axis=1)
        index = cls(tuple(_k_means(half, side, rng) for half in halves), side * side)
        if not len(holdout_ids):
            return index

        queries = sample[
            np.resize(holdout_ids, max(len(holdout_ids), _CALIBRATION_PAIRS))
        ]
        pairs = [(queries, _rotate_to_cosine(queries, threshold, rng))]
        matched_ids = rng.permutation(np.flatnonzero(~is_representative))
        for ids in (
            matched_ids,
            matched_ids[~np.isin(neighbours[matched_ids], train_ids)],
        ):
            pairs.append(
                (
                    sample[ids[:_CALIBRATION_PAIRS]],
                    sample[neighbours[ids[:_CALIBRATION_PAIRS]]],
                )
            )
        return replace(
            index, probes=max(index._visits_needed(*pair, recall) for pair in pairs)
        )

    @property
    def side(self) -> int:
        return len(self.codebooks[0])

    def traverse(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each vector's nearest cell, then its second nearest, and so on for `probes` steps.

        This is a vectorized multi-sequence algorithm. With each half's codes sorted by distance,
        every grid row has one frontier cell, and each step selects the nearest of those.
        """
        codes, distances = [], []
        for half, codebook in zip(np.array_split(vectors, 2, axis=1), self.codebooks):
            centroid_distances = _relative_distances(half, codebook)
            codes.append(np.argsort(centroid_distances, axis=1)[:, : self.probes])
            distances.append(np.take_along_axis(centroid_distances, codes[-1], axis=1))
        row_distances = distances[0]
        column_distances = np.pad(
            distances[1], ((0, 0), (0, 1)), constant_values=np.inf
        )
        frontier = row_distances + column_distances[:, :1]
        columns = np.zeros(row_distances.shape, np.int32)
        ids = np.arange(len(vectors))
        for _ in range(self.probes):
            row = frontier.argmin(axis=1)
            column = columns[ids, row]
            yield codes[0][ids, row] * self.side + codes[1][ids, column]
            columns[ids, row] += 1
            frontier[ids, row] = (
                row_distances[ids, row] + column_distances[ids, column + 1]
            )

    def _visits_needed(self, left: np.ndarray, right: np.ndarray, recall: float) -> int:
        """Count the probes until one vector reaches the other's cell in `recall` of the pairs."""
        left_cell = next(self.traverse(left))
        right_cell = next(self.traverse(right))
        found = np.zeros(len(left), bool)
        # Add a margin of two standard errors so that the recall also holds for unseen pairs.
        required = min(
            len(found),
            recall * len(found) + 2 * np.sqrt(recall * (1 - recall) * len(found)),
        )
        for step, (left_probe, right_probe) in enumerate(
            zip(self.traverse(left), self.traverse(right))
        ):
            found |= (left_probe == right_cell) | (right_probe == left_cell)
            if found.sum() >= required:
                return step + 1
        return self.probes


def _relative_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids, minus each point's squared norm."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _k_means(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    centroids = points[rng.choice(len(points), k, replace=False)]
    blocks = np.array_split(points, len(points) // _BLOCK_ROWS + 1)
    for _ in range(_K_MEANS_ITERATIONS):
        labels = np.concatenate(
            [_relative_distances(b, centroids).argmin(axis=1) for b in blocks]
        )
        sums = np.zeros_like(centroids)
        sizes = np.bincount(labels, minlength=k)[:, None]
        np.add.at(sums, labels, points)
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return centroids


def _first_neighbours(vectors: np.ndarray, threshold: float) -> np.ndarray:
    """Return the index of each vector's first neighbour within the threshold, possibly itself."""
    vectors = vectors.astype(np.float32)
    neighbours = []
    for start in range(0, len(vectors), _BLOCK_ROWS):
        block = vectors[start : start + _BLOCK_ROWS]
        is_similar = block @ vectors[: start + len(block)].T >= threshold
        np.fill_diagonal(is_similar[:, start:], True)
        neighbours.append(is_similar.argmax(axis=1))
    return np.concatenate(neighbours)


def _rotate_to_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each vector to the given cosine similarity, in a direction in which the data varies."""
    directions = rng.permutation(vectors) - rng.permutation(vectors)
    directions += 1e-6 * rng.standard_normal(vectors.shape)
    directions -= vectors * (directions * vectors).sum(axis=1, keepdims=True)
    directions /= np.maximum(np.linalg.norm(directions, axis=1, keepdims=True), 1e-30)
    return cosine * vectors + np.sqrt(1 - cosine**2) * directions
