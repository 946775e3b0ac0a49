"""Suffix arrays and Burrows-Wheeler transforms (BWTs) of the strings within a single task.

Strings are concatenated, each terminated by the end marker 0; all other symbols are positive.
Suffixes are compared only up to their end marker.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from firmlink.llm.arrays import run_start_mask, lengths_to_offsets, concat_ranges


@dataclass(frozen=True)
class SuffixOrder:
    """A suffix array with the rank tables computed during prefix doubling.

    Attributes:
        order: Suffix indices in ascending lexicographic order.
        levels: For prefix lengths 1, 2, 4, ...: each suffix's rank by that prefix, and the index
            of the suffix that follows the prefix.
    """

    order: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray]]

    def common_prefixes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each pair of suffixes.

        End markers match each other. Lengths are exact up to the sort depth; for longer common
        prefixes, the result is at least that depth.
        """
        lengths = np.zeros(len(left), np.int64)
        for level, (ranks, successors) in reversed(list(enumerate(self.levels))):
            is_equal = ranks[left] == ranks[right]
            lengths += is_equal.astype(np.int64) << level
            left, right = (
                np.where(is_equal, successors[side], side) for side in (left, right)
            )
        return lengths

    def intervals(
        self, has_min_length: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Group suffixes into intervals that share a prefix of `length` symbols.

        `has_min_length` marks the suffixes with at least `length` symbols. Return those suffixes
        in sorted order, along with the interval offsets.
        """
        suffixes = self.order[has_min_length[self.order]]
        is_boundary = np.ones(len(suffixes) + 1, bool)
        is_boundary[1:-1] = self.common_prefixes(suffixes[:-1], suffixes[1:]) < length
        return suffixes, np.flatnonzero(is_boundary)


def append_end_markers(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Append an end marker to each string and return the updated symbols and offsets."""
    return np.insert(symbols, offsets[1:], 0), offsets + np.arange(len(offsets))


def long_suffix_mask(offsets: np.ndarray, min_length: int) -> np.ndarray:
    """Return a mask of the suffixes with at least `min_length` symbols before their end marker."""
    mask = np.zeros(offsets[-1], bool)
    mask[concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - min_length, 0))] = (
        True
    )
    return mask


def build_suffix_array(text: np.ndarray, depth: int) -> SuffixOrder:
    """Sort the suffixes of a terminated text by at least `depth` symbols using prefix doubling."""
    indices = np.arange(len(text))
    order, ranks = _sort_and_rank(text.astype(np.int64), indices)
    levels = [(ranks, indices + (text != 0))]
    while 1 << (len(levels) - 1) < depth:
        ranks, successors = levels[-1]
        order, ranks = _sort_and_rank(ranks * len(text) + ranks[successors], indices)
        levels.append((ranks, successors[successors]))
    return SuffixOrder(order, levels)


def burrows_wheeler(text: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the BWT of a terminated text and the text position of each BWT row.

    `longest` is the maximum string length. Equal suffixes keep the order of their strings.
    """
    positions = build_suffix_array(text, longest).order
    return text[positions - 1], positions


def merge_transforms(transforms: Sequence[np.ndarray], depth: int) -> SuffixOrder:
    """Interleave the rows of several BWTs into the row order of their combined BWT.

    Rows are indexed consecutively across the inputs. The interleave starts sorted by one symbol
    and is refined until it is correct to `depth` symbols or converges (Holt and McMillan, "Merging
    of multi-string BWTs with applications", 2014). Each pass splits every block of tied rows by
    the block reached through the inverse LF mapping; squaring that mapping doubles the depth per
    pass. Only the BWTs are read, and each keeps its row order, so a pass merges sorted runs.
    """
    first_columns, successor_arrays = [], []
    for transform, row_offset in zip(
        transforms, lengths_to_offsets(list(map(len, transforms))), strict=False
    ):
        inverse_lf = np.argsort(transform, kind="stable")
        first_columns.append(transform[inverse_lf])
        successor_arrays.append(
            row_offset
            + np.where(first_columns[-1] != 0, inverse_lf, np.arange(len(transform)))
        )

    interleave, block_ids = _merge_runs(np.concatenate(first_columns))
    levels = [(block_ids, np.concatenate(successor_arrays))]
    while 1 << (len(levels) - 1) < depth:
        block_ids, successors = levels[-1]
        if (
            len(levels) < 2
            or block_ids[interleave[-1]] != levels[-2][0][interleave[-1]]
        ):
            interleave, block_ids = _merge_runs(
                block_ids * len(block_ids) + block_ids[successors]
            )
        levels.append((block_ids, successors[successors]))
    return SuffixOrder(interleave, levels)


def _sort_and_rank(
    keys: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort order and dense ranks of the keys.

    Keys are packed with their indices when they fit, as sorting values is faster than argsort.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        return _merge_runs(keys)
    packed = np.sort(keys << index_bits | indices)
    order = packed & ((1 << index_bits) - 1)
    return order, _compute_dense_ranks(order, packed >> index_bits)


def _merge_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like `_sort_and_rank`, but use NumPy's stable sort, which detects and merges sorted runs."""
    order = np.argsort(keys, kind="stable")
    return order, _compute_dense_ranks(order, keys[order])


def _compute_dense_ranks(order: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    is_new_rank = run_start_mask(sorted_keys)
    is_new_rank[0] = False
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(is_new_rank.astype(np.int64))
    return ranks
