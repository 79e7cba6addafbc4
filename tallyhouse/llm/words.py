"""Vectorized word tokenization and hashing for batches of texts."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges

WHITESPACE = b" \t\n\v\f\r"

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit integers."""
    values = values.astype(np.uint64, copy=False)
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` words. The caller must drop windows that cross text boundaries."""
    num_windows = max(len(word_hashes) - width + 1, 0)
    hashes = np.full(num_windows, width, np.uint64)
    for position in range(width):
        hashes *= _GOLDEN
        hashes += word_hashes[position : position + num_windows]
    return mix64(hashes)


class TokenizedTexts(NamedTuple):
    """A batch of ASCII-lowercased texts with their word boundaries.

    Word `i` is `texts.values[starts[i]:stops[i]]`, and text `t` has the words from `offsets[t]` to `offsets[t + 1]`.
    """

    texts: RaggedArray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITESPACE) -> Self:
        """Tokenize texts on `separators`, which must be ASCII and include a space. Null texts produce no words."""
        raw = RaggedArray.of_bytes(
            pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
        )
        translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
        # Pad the buffer so an eight-byte read from any position in a word stays in bounds.
        data = np.frombuffer(
            raw.values.tobytes().translate(translation_table) + b" " * 8, np.uint8
        )
        boundaries = np.flatnonzero(np.diff(data != ord(" "), prepend=False))
        starts = boundaries[0::2].copy()
        stops = boundaries[1::2].copy()
        return cls(
            RaggedArray(data, raw.offsets),
            starts,
            stops,
            np.searchsorted(starts, raw.offsets),
        )

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed by mixing and summing its eight-byte chunks."""
        data = self.texts.values
        chunk_counts = (self.stops - self.starts + 7) >> 3
        chunk_starts = np.repeat(self.starts, chunk_counts) + (
            concat_ranges(0, chunk_counts) << 3
        )
        remaining_bytes = (np.repeat(self.stops, chunk_counts) - chunk_starts).astype(
            np.uint64
        )
        raw_chunks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))[chunk_starts]
        trimmed_chunks = raw_chunks << (64 - 8 * np.minimum(remaining_bytes, 8))
        return np.add.reduceat(
            mix64(trimmed_chunks + remaining_bytes * _GOLDEN),
            lengths_to_offsets(chunk_counts)[:-1],
        )

    def spell(self, indices: np.ndarray) -> pa.Array:
        """Return the words at `indices` as a binary array."""
        lengths = self.stops[indices] - self.starts[indices]
        return RaggedArray(
            self.texts.values[concat_ranges(self.starts[indices], lengths)],
            lengths_to_offsets(lengths),
        ).to_binary()

    def shingle_sets(self, width: int) -> RaggedArray:
        """Return each text's distinct `width`-word shingles as sorted hashes. A shorter non-empty text is one shingle."""
        word_hashes = self.hashes()
        word_counts = self.counts()
        shingle_counts = np.where(
            word_counts < width, np.minimum(word_counts, 1), word_counts - width + 1
        )
        shingles = RaggedArray(
            np.empty(shingle_counts.sum(), np.uint64),
            lengths_to_offsets(shingle_counts),
        )
        widths = np.minimum(word_counts, width)
        for shingle_width in np.unique(widths[widths > 0]):
            text_indices = np.flatnonzero(widths == shingle_width)
            words = RaggedArray(word_hashes, self.offsets).take(text_indices)
            windows = window_hashes(words.values, shingle_width)[
                concat_ranges(words.offsets[:-1], shingle_counts[text_indices])
            ]
            shingles.values[
                concat_ranges(
                    shingles.offsets[text_indices], shingle_counts[text_indices]
                )
            ] = windows
        for text_index in np.flatnonzero(shingle_counts > 1):
            shingles.row(text_index).sort()

        is_first = np.ones(len(shingles.values), bool)
        is_first[1:] = shingles.values[1:] != shingles.values[:-1]
        is_first[shingles.offsets[:-1][shingle_counts > 0]] = True
        return RaggedArray(
            shingles.values[is_first], lengths_to_offsets(is_first)[shingles.offsets]
        )
