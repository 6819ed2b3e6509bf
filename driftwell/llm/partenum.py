"""PartEnum signatures: short hashes of a set, such that any two sufficiently similar sets share at least one.

From Arasu, Ganti and Kaushik, "Efficient exact set-similarity joins", 2006. Within a size band, the Jaccard threshold
bounds the Hamming distance between two sets. The feature domain is split into enough partitions that at least one
contains no more than `MAX_DIFFERING_CELLS` differences. Each partition is split into `CELLS` cells, with one signature
for every way of omitting `MAX_DIFFERING_CELLS` cells, so at least one signature excludes all the differences.
"""

import itertools
import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from driftwell.llm.words import GOLDEN_RATIO_64

CELLS = 3
MAX_DIFFERING_CELLS = 1

# A few extra partitions allow nearly every set to drop its empty-cell signatures.
_SLACK_RATIO = 0.1
_SUBSETS = np.array(
    list(itertools.combinations(range(CELLS), CELLS - MAX_DIFFERING_CELLS))
)


def compute_signatures(
    features: np.ndarray, threshold: Fraction, max_candidate_size: int
) -> np.ndarray:
    """Compute the signatures of a non-empty set of 64-bit hashes, for matching sets of up to `max_candidate_size`.

    Two similar sets share a signature in the size band of the larger set.
    """
    max_size = max(len(features), min(max_candidate_size, len(features) // threshold))
    return np.concatenate(
        [
            _band_signatures(features, threshold, band_max)
            for band_max in _iter_size_bands(threshold, len(features), max_size)
        ]
    )


def _iter_size_bands(
    threshold: Fraction, min_size: int, max_size: int
) -> Iterator[int]:
    """Yield the inclusive upper bound of each size band that overlaps the given range."""
    band_max = 0
    while band_max < max_size:
        band_max = (band_max + 1) * threshold.denominator // threshold.numerator
        if band_max >= min_size:
            yield band_max


def _band_signatures(
    features: np.ndarray, threshold: Fraction, band_max: int
) -> np.ndarray:
    max_distance = 2 * band_max * (1 - threshold) // (1 + threshold)
    num_partitions = (
        math.ceil((max_distance // (MAX_DIFFERING_CELLS + 1) + 1) * (1 + _SLACK_RATIO))
        + 1
    )
    cell_ids = features % (num_partitions * CELLS)
    cell_sums = np.zeros(num_partitions * CELLS, np.int64)
    np.add.at(cell_sums, cell_ids, features)
    signatures = (
        cell_sums.reshape(num_partitions, CELLS)[:, _SUBSETS].sum(axis=2).ravel()
    )
    signatures += (np.arange(len(signatures)) + (band_max << 32)) * GOLDEN_RATIO_64

    # Empty-cell signatures collide across unrelated sets. They are safe to drop if another set would need more than
    # `max_distance` differences to mismatch all the remaining signatures.
    is_nonempty = (
        np.bincount(cell_ids, minlength=len(cell_sums)).reshape(num_partitions, CELLS)
        > 0
    )
    if (
        np.minimum(is_nonempty.sum(axis=1), MAX_DIFFERING_CELLS + 1).sum()
        > max_distance
    ):
        return signatures[is_nonempty[:, _SUBSETS].any(axis=2).ravel()]
    return signatures
