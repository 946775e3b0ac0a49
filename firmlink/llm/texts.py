"""Text batches stored as a flat UTF-8 byte array, with words and lines represented as spans."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from firmlink.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    mix,
    lengths_to_offsets,
    concat_ranges,
    find_true_runs,
    segment_sum,
)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_blocks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        blocks = (
            uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        return mix(blocks + remaining_bytes.astype(np.uint64) * GOLDEN_RATIO_64)

    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    tail_block_counts = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, tail_block_counts)
    byte_offsets = 8 * concat_ranges(1, tail_block_counts)
    tail_hashes = hash_blocks(
        starts[span_ids] + byte_offsets, lengths[span_ids] - byte_offsets
    )
    hashes[long_spans] += np.add.reduceat(
        tail_hashes, lengths_to_offsets(tail_block_counts)[:-1]
    )
    return hashes


@dataclass(frozen=True)
class Spans:
    """Ordered byte spans of `data`. The spans of text i have indices offsets[i]:offsets[i + 1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends - self.starts)

    def strings(self, byte_mask: np.ndarray) -> pa.Array:
        """Return the spans as Arrow strings, given a mask of the bytes they cover."""
        offsets = lengths_to_offsets(self.ends - self.starts)
        return to_binary_array(self.data[byte_mask], offsets).view(pa.string())

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash every sliding window of `size` consecutive spans within each text.

        Return the hashes, the index of each window's first span, and the per-text offsets.
        """
        window_counts = np.maximum(self.counts - size + 1, 0)
        window_starts = concat_ranges(self.offsets[:-1], window_counts)
        rolling_hashes = np.zeros(max(len(self.starts) - size + 1, 0), np.uint64)
        for i in range(size):
            rolling_hashes = (
                rolling_hashes * GOLDEN_RATIO_64
                + self.hashes[i : i + len(rolling_hashes)]
            )
        return (
            mix(rolling_hashes[window_starts]),
            window_starts,
            lengths_to_offsets(window_counts),
        )


@dataclass(frozen=True)
class Texts:
    """A batch of UTF-8 texts, where text i is data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: pa.Array) -> "Texts":
        """Wrap an Arrow string or binary array without copying its bytes. Nulls become empty."""
        values = values.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def where(self, text_mask: np.ndarray) -> "Texts":
        lengths = np.diff(self.offsets)
        return Texts(
            self.data[np.repeat(text_mask, lengths)],
            lengths_to_offsets(lengths[text_mask]),
        )

    def lowered(self) -> "Texts":
        """Return a copy with ASCII letters converted to lowercase."""
        return Texts(self.data + self.between("A", "Z") * np.uint8(32), self.offsets)

    def between(self, first: str, last: str) -> np.ndarray:
        """Return a mask of the bytes with values from `first` to `last`, inclusive."""
        return self.data - np.uint8(ord(first)) <= ord(last) - ord(first)

    def count(self, byte_mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by `byte_mask` in each text."""
        return segment_sum(byte_mask, self.offsets)

    def runs(self, byte_mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes selected by `byte_mask`, split at text boundaries."""
        return Spans(self.data, *find_true_runs(byte_mask, self.offsets))

    @cached_property
    def begins_character(self) -> np.ndarray:
        return (self.data & 0xC0) != 0x80

    @cached_property
    def in_word(self) -> np.ndarray:
        return (self.data != ord(" ")) & ~self.between("\t", "\r")

    @cached_property
    def words(self) -> Spans:
        """Word spans, delimited by ASCII whitespace."""
        return self.runs(self.in_word)
