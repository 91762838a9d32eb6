"""Small numpy helpers for hashes, runs of equal values and ragged arrays."""

import numpy as np

# The multipliers of the SplitMix64 generator, and its increment.
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so any of the output bits can serve as a hash."""
    mixed = values >> 30
    mixed ^= values
    mixed *= _MIX_FIRST
    mixed ^= mixed >> 27
    mixed *= _MIX_SECOND
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and each value that differs from the previous one."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def find_runs(start_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of the runs that begin where the mask is true."""
    starts = np.flatnonzero(start_mask)
    return starts, np.diff(starts, append=len(start_mask))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of a ragged array using a 64-bit dtype; empty segments sum to 0."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


class GroupIndex:
    """The indices of an array, grouped by value. Groups are in ascending order of ``keys``."""

    def __init__(self, values: np.ndarray):
        self.order = np.argsort(values)
        sorted_values = values[self.order]
        self.starts, self.sizes = find_runs(run_start_mask(sorted_values))
        self.keys = sorted_values[self.starts]

    def any_place(self) -> np.ndarray:
        """Return the index of an arbitrary element of each group."""
        return self.order[self.starts]

    def numbers(self) -> np.ndarray:
        """Return the group id of each element."""
        group_ids = np.empty(len(self.order), np.int64)
        group_ids[self.order] = np.repeat(np.arange(len(self.keys)), self.sizes)
        return group_ids

    def reduce(self, values: np.ndarray, ufunc: np.ufunc = np.add) -> np.ndarray:
        """Aggregate ``values`` by group using ``ufunc``."""
        return ufunc.reduceat(values[self.order], self.starts)
