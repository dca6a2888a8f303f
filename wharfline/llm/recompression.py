"""Recompression (Jeż, 2015): iteratively replace runs and pairs of symbols with new symbols.

A new symbol's name is a hash of the symbols it replaces, and a hash also partitions symbols into
left and right pair members. Every task in the cluster therefore derives the same names without a
shared dictionary, and identical passages produce the same symbols except near their boundaries.

Each symbol tracks its context: the range of words that determined how it was formed. The same
context always produces the same symbol, which gives an exact bound on those boundary effects.
"""

import math
from typing import NamedTuple

import numpy as np

from wharfline.llm import arrays

NO_ANCHOR = -1


class Symbols(NamedTuple):
    """A sequence of symbols, each spanning words ``start:end`` with context ``low:high``."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, indices: np.ndarray) -> "Symbols":
        return Symbols(*(column[indices] for column in self))


def window_anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchor each window of word hashes on the longest symbol whose context fits inside it.

    Returns the symbol hashes and, for each window, the index of its anchor in that array, or
    ``NO_ANCHOR``. Selection depends only on the window's words, so identical windows either have
    the same anchor hash at the same offset or have no anchor.
    """
    n_windows = len(words) - window + 1
    if n_windows < 1:
        return np.empty(0, np.uint64), np.empty(0, np.int32)
    symbols = _interior_symbols(words, window)
    length_bits = np.uint64(window.bit_length())
    lengths = (symbols.end - symbols.start).astype(np.uint64)
    priority = (lengths << (np.uint64(64) - length_bits)) | (
        symbols.name >> length_bits
    )
    symbols = symbols.take(np.lexsort((symbols.start, priority)))
    first = np.maximum(symbols.high - window, 0)
    last = np.minimum(symbols.low, n_windows - 1)
    # Identical windows also share the context, so adding its word hashes reduces false positives.
    prefix_sums = np.append(np.uint64(0), np.cumsum(words))
    hashes = symbols.name + prefix_sums[symbols.high] - prefix_sums[symbols.low]
    return hashes, _last_covering_range(first, last, n_windows, window)


def _interior_symbols(words: np.ndarray, window: int) -> Symbols:
    """Collect symbols from all rounds that are long enough to be rare, with context in a window."""
    positions = np.arange(len(words) + 1, dtype=np.int32)
    symbols = Symbols(
        words, positions[:-1], positions[1:], positions[:-1], positions[1:]
    )
    candidates = []
    # Each round leaves about 3/4 of the symbols. At half a window long, their context is too wide.
    for level in range(max(1, math.ceil(math.log(window / 2, 4 / 3)))):
        symbols, is_pair = _compress_pairs(
            _compress_runs(symbols, words), level, len(words)
        )
        fits = (symbols.high - symbols.low <= window) & (
            symbols.end - symbols.start >= window // 8
        )
        candidates.append(symbols.take(np.flatnonzero(is_pair & fits)))
    symbols = Symbols(*map(np.concatenate, zip(*candidates)))
    return symbols.take(
        np.flatnonzero((symbols.low >= 0) & (symbols.high <= len(words)))
    )


def _compress_runs(symbols: Symbols, words: np.ndarray) -> Symbols:
    """Run-length encode the sequence, replacing each maximal run with a single symbol."""
    name, start, end, low, high = symbols
    repeats = np.flatnonzero(name[1:] == name[:-1]) + 1
    run_start = np.delete(np.arange(len(name)), repeats)
    run_end = np.append(run_start[1:], len(name))
    runs = Symbols(
        name[run_start],
        start[run_start],
        end[run_end - 1],
        low[run_start],
        high[run_start],
    )
    merged = np.flatnonzero(run_end - run_start > 1)
    runs.name[merged] = arrays.mix64(
        runs.name[merged] + arrays.mix64(run_end[merged] - run_start[merged])
    )

    # Whether a run is maximal depends on its neighbours. One adjacent word usually proves that a
    # neighbour differs. Otherwise, extend the run's context to include the neighbour's context.
    np.minimum(runs.low, runs.start - 1, out=runs.low)
    np.maximum(runs.high, runs.end + 1, out=runs.high)
    first_words = words[runs.start]
    last_words = words[runs.end - 1]
    matches_prev = np.flatnonzero(last_words[1:] == last_words[:-1]) + 1
    matches_next = np.flatnonzero(first_words[1:] == first_words[:-1])
    run_indices = np.concatenate(
        [arrays.row_indices_at(run_start, repeats), matches_prev, matches_next]
    )
    dependencies = np.concatenate(
        [repeats, run_start[matches_prev] - 1, run_end[matches_next]]
    )
    np.minimum.at(runs.low, run_indices, low[dependencies])
    np.maximum.at(runs.high, run_indices, high[dependencies])
    return runs


def _compress_pairs(
    symbols: Symbols, level: int, n_words: int
) -> tuple[Symbols, np.ndarray]:
    """Merge each left symbol that is followed by a right symbol into a single pair symbol."""
    name, start, end, low, high = symbols
    is_left = (name & np.uint64(1 << level)) > 0
    starts_pair = np.append(is_left[:-1] & ~is_left[1:], False)
    first = np.flatnonzero(~np.append(False, starts_pair[:-1]))
    is_pair = starts_pair[first]
    left = np.flatnonzero(starts_pair)
    new_name = name[first]
    new_name[is_pair] = arrays.mix64(
        name[left] * arrays.GOLDEN_GAMMA + name[left + 1] + np.uint64(level)
    )

    # A left symbol depends on its successor, and an unpaired right symbol on its predecessor.
    pairwise_low = np.minimum(np.append(np.int32(-1), low), np.append(low, low[-1]))
    pairwise_high = np.maximum(
        np.append(high[0], high), np.append(high, np.int32(n_words + 1))
    )
    boundary = first + is_left[first]
    new_start = start[first]
    new_end = np.append(new_start[1:], end[-1])
    return (
        Symbols(
            new_name,
            new_start,
            new_end,
            pairwise_low[boundary],
            pairwise_high[boundary],
        ),
        is_pair,
    )


def _last_covering_range(
    first: np.ndarray, last: np.ndarray, size: int, max_length: int
) -> np.ndarray:
    """Return the highest index of an inclusive range covering each of ``size`` positions.

    Works as a reverse sparse table: each range is split into two overlapping power-of-two blocks,
    and each block propagates its value down to its two halves.
    """
    levels = np.frexp(last - first + 1)[1] - 1
    max_index = np.full(size, NO_ANCHOR, dtype=np.int32)
    for level in reversed(range(max_length.bit_length())):
        block_size = 1 << level
        max_index[block_size:] = np.maximum(
            max_index[block_size:], max_index[:-block_size]
        )
        range_indices = np.flatnonzero(levels == level).astype(np.int32)
        np.maximum.at(max_index, first[range_indices], range_indices)
        np.maximum.at(max_index, last[range_indices] - block_size + 1, range_indices)
    return max_index
