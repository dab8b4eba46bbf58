"""NumPy idioms that several operators use inside their tasks."""

import numpy as np


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it in any column. The first row does."""
    differs = np.ones(len(columns[0]), bool)
    differs[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return differs


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """`range(start, start + length)` for each pair, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(lengths.sum()) + np.repeat(starts - (ends - lengths), lengths)


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the sets of each `left` and `right`. `roots` names each set by its smallest member."""
    while (apart := roots[left] != roots[right]).any():
        left = roots[left[apart]]
        right = roots[right[apart]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((further := roots[roots]) != roots).any():
            roots[:] = further
