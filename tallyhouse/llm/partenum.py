"""PartEnum signatures: any two sufficiently similar sets are guaranteed to share at least one.

Based on Arasu, Ganti and Kaushik, "Efficient exact set-similarity joins" (2006). Sets are bucketed into bands of
similar size, within which a Jaccard threshold bounds the Hamming distance between similar sets. The feature domain is
partitioned into enough groups that at least one contains at most `errors` differences. Each group is split into `parts`
partitions, and every combination of `parts - errors` partitions is hashed into one signature.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import combinations
from math import comb
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges
from tallyhouse.llm.words import mix64

# Using more groups than the guarantee requires lets a set skip its most frequent signatures.
_SURPLUS_FACTOR = 1.2
_MIN_BAND_RATIO = Fraction(5, 4)
_MAX_SET_SIZE = 1 << 31


class Signatures(NamedTuple):
    """One signature list for each set and each size band in which it can have a match."""

    sets: np.ndarray
    bands: np.ndarray
    lists: RaggedArray


class PartEnum:
    """The signature scheme for one Jaccard threshold. Pairs are matched in the size band of the larger set."""

    def __init__(self, threshold: float, parts: int = 3, errors: int = 1):
        if not (0 < threshold <= 1 and 0 <= errors < parts):
            raise ValueError(
                "the threshold must be above 0 and at most 1, and there must be more parts than errors"
            )
        self.threshold = Fraction(threshold).limit_denominator(10_000)
        self.parts, self.errors = parts, errors
        self._subsets = list(combinations(range(parts), parts - errors))
        upper_bounds = [1]
        while upper_bounds[-1] < _MAX_SET_SIZE / self.threshold:
            upper_bounds.append(
                int((upper_bounds[-1] + 1) * max(1 / self.threshold, _MIN_BAND_RATIO))
            )
        self._band_tops = np.array(upper_bounds)
        # The most signatures per group that 0, 1, ... differences can change, and hence how much each mismatched
        # signature adds to the lower bound on the distance.
        max_changed = [
            len(self._subsets) - comb(parts - count, errors - count)
            for count in range(errors + 1)
        ]
        self._differences_proved = np.diff(
            np.searchsorted(max_changed, np.arange(len(self._subsets) + 1))
        )

    @property
    def tolerance(self) -> Fraction:
        """Two sets are similar if and only if their Hamming distance is at most this fraction of their summed sizes."""
        return (1 - self.threshold) / (1 + self.threshold)

    def signatures(self, sets: RaggedArray) -> Signatures:
        """Compute signatures for sets of 64-bit hashes. Empty sets have no signatures."""
        set_ids, bands = self._memberships(sets.lengths())
        features = sets.take(set_ids)
        group_counts = self._groups(bands)
        part_counts = group_counts * self.parts
        sizes = features.lengths()
        part_ids = (
            (features.values >> 32) * np.repeat(part_counts.astype(np.uint64), sizes)
            >> 32
        ).astype(np.int64)
        part_sums = np.zeros(part_counts.sum(), np.uint64)
        np.add.at(
            part_sums,
            np.repeat(lengths_to_offsets(part_counts)[:-1], sizes) + part_ids,
            features.values,
        )

        group_salts = mix64(
            np.repeat((bands + 1) << 40, group_counts) + concat_ranges(0, group_counts)
        )
        projections = [
            sum(
                (part_sums[index :: self.parts] for index in subset),
                start=group_salts + subset_id,
            )
            for subset_id, subset in enumerate(self._subsets)
        ]
        lists = RaggedArray(
            mix64(np.stack(projections, axis=1).ravel()),
            lengths_to_offsets(group_counts * len(self._subsets)),
        )
        return Signatures(set_ids, bands, lists)

    def fewest_shared(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum number of signatures that a set of each size shares with any similar set."""
        set_ids, bands = self._memberships(sizes)
        max_mismatched_groups = self._most_differences(sizes[set_ids], bands) // (
            self.errors + 1
        )
        min_shared = np.full(len(sizes), _MAX_SET_SIZE)
        np.minimum.at(min_shared, set_ids, self._groups(bands) - max_mismatched_groups)
        return min_shared

    def rarest(
        self, signatures: Signatures, sizes: np.ndarray, frequencies: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield, for each list, the indices of the rarest signatures sufficient to find all matches (prefix filtering).

        `frequencies` is the number of sets in the corpus with each signature. Signatures are selected rarest first,
        until any set missing all of them would exceed the distance limit. Both sets in a similar pair therefore select
        their rarest shared signature.
        """
        max_distances = self._most_differences(sizes[signatures.sets], signatures.bands)
        for index, max_distance in enumerate(max_distances):
            start, stop = signatures.lists.offsets[index : index + 2]
            order = np.lexsort(
                (signatures.lists.values[start:stop], frequencies[start:stop])
            )
            bound_increments = np.empty(len(order), np.int64)
            by_group = np.argsort(order // len(self._subsets), kind="stable")
            bound_increments[by_group] = np.tile(
                self._differences_proved, len(order) // len(self._subsets)
            )
            yield start + order[
                : np.searchsorted(
                    np.cumsum(bound_increments), max_distance, side="right"
                )
                + 1
            ]

    def _largest_partner(self, sizes: np.ndarray) -> np.ndarray:
        return sizes * self.threshold.denominator // self.threshold.numerator

    def _memberships(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Assign each non-empty set to its own size band, and to the next one if a similar set could fall in it."""
        first_band, last_band = (
            np.searchsorted(self._band_tops, size)
            for size in (sizes, self._largest_partner(sizes))
        )
        band_counts = np.where(sizes > 0, last_band - first_band + 1, 0)
        return np.repeat(np.arange(len(sizes)), band_counts), concat_ranges(
            first_band, band_counts
        )

    def _most_differences(self, sizes: np.ndarray, bands: np.ndarray) -> np.ndarray:
        total_sizes = sizes + np.minimum(
            self._largest_partner(sizes), self._band_tops[bands]
        )
        return total_sizes * self.tolerance.numerator // self.tolerance.denominator

    def _groups(self, bands: np.ndarray) -> np.ndarray:
        min_groups = (self._most_differences(self._band_tops[bands], bands) + 1) / (
            self.errors + 1
        )
        return np.ceil(min_groups * _SURPLUS_FACTOR).astype(np.int64) + 1
