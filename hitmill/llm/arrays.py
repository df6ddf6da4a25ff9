"""NumPy array helpers shared by several operators."""

import numpy as np


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of consecutive equal values."""
    if not len(values):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
    return np.append(0, boundaries), np.append(boundaries, len(values))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return them sorted. Requires at least one span."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    gaps = np.flatnonzero(starts[1:] > max_ends[:-1])
    return starts[np.append(0, gaps + 1)], max_ends[np.append(gaps, -1)]
