"""Vectorized word splitting and hashing that avoids creating a Python object per word."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dotmend.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    run_start_mask,
    mix64,
    concat_ranges,
    find_runs,
)

Texts = pa.Array | pa.ChunkedArray

SPACE = 0x20

# Per-row overhead added to the text size, so that slices of empty texts are also bounded.
ROW_BYTES = 64

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def iter_slices(texts: Texts, max_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices that exceed ``max_bytes`` by at most the size of their last row."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES
    for start, length in zip(
        *find_runs(run_start_mask(lengths_to_offsets(sizes)[:-1] // max_bytes))
    ):
        yield slice(start, start + length)


class Words:
    """A batch of texts split into words on ASCII whitespace (space, tab, LF, VT, FF and CR).

    Null texts have no words. If ``lower`` is set, only ASCII letters are lowercased.

    Attributes:
        data: UTF-8 bytes of the texts, separated and padded with spaces.
        text_bounds: Start offset of each text in ``data``, plus the offset a next text would have.
        starts, ends: Start and end offsets of each word in ``data``.
        bounds: Word offsets; text ``i`` contains words ``bounds[i]:bounds[i + 1]``.
        counts: Word count of each text.
    """

    def __init__(self, texts: Texts, lower: bool = False):
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        joined = b" ".join([b"", *encoded, b" " * 8])
        self.data = np.frombuffer(joined.lower() if lower else joined, np.uint8)
        self.text_bounds = 1 + lengths_to_offsets(
            np.fromiter(map(len, encoded), np.int64) + 1
        )
        is_whitespace = (self.data == SPACE) | (
            self.data - np.uint8(0x09) <= 0x0D - 0x09
        )
        self.starts = np.flatnonzero(is_whitespace[:-1] > is_whitespace[1:]) + 1
        self.ends = np.flatnonzero(is_whitespace[:-1] < is_whitespace[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def text_of(self, word_idx: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_idx, "right") - 1

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading it in eight-byte chunks."""
        chunks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(chunks[self.starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"))
        hashes += lengths.view(np.uint64) * GOLDEN_RATIO_64

        long_word_idx = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_word_idx] - 1) >> 3
        word_idx = np.repeat(long_word_idx, n_tail_chunks)
        offsets = 8 * concat_ranges(1, n_tail_chunks)
        tail = chunks[self.starts[word_idx] + offsets] & _LOW_BYTE_MASKS.take(
            lengths[word_idx] - offsets, mode="clip"
        )
        tail = mix64(mix64(tail) + offsets.view(np.uint64))
        hashes[long_word_idx] += np.add.reduceat(
            tail, lengths_to_offsets(n_tail_chunks)[:-1]
        )
        return hashes

    def window_counts(self, width: int) -> np.ndarray:
        """Count the n-grams of ``width`` words in each text."""
        return np.maximum(self.counts - width + 1, 0)

    def spaced(self, word_idx: np.ndarray | slice = slice(None)) -> bytes:
        """Join the selected words (default: all) with spaces, adding one more at each end."""
        lengths = self.ends[word_idx] - self.starts[word_idx] + 1
        joined = self.data[concat_ranges(self.starts[word_idx], lengths)]
        joined[np.cumsum(lengths) - 1] = SPACE
        return b" " + joined.tobytes()


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive hashes."""
    current_width = 1
    while current_width < width:
        # Combine two adjacent or overlapping windows into a wider one.
        step = min(current_width, width - current_width)
        hashes = pair_hashes(hashes[:-step], hashes[step:])
        current_width += step
    return hashes


def pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays elementwise into order-sensitive hashes."""
    combined = first * GOLDEN_RATIO_64
    combined += second
    return mix64(combined)
