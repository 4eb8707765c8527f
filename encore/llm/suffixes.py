"""Sparse suffix arrays: suffix selection, sorting and repeat detection.

Sorting every suffix of a corpus needs many times the corpus size. Instead, each window of ``length`` bytes gets an
anchor: the position of its minimizer, the seed (a shorter substring) with the lowest hash. Identical windows have their
anchor at the same offset, and runs of adjacent windows share an anchor (Roberts et al., "Reducing Storage Requirements
for Biological Sequence Comparison", 2004). It is therefore enough to sort the suffixes that start at anchors and the
reversed prefixes that end there.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from encore.llm.batches import changes, is_duplicate, mix_hashes

# One prime modulus per sort attempt. About one attempt in a thousand hits a hash collision.
_MODULI = (2**31 - 1,) * 64

_CHUNK_WINDOWS = 2**16
_POSITION_BITS = np.uint64(24)


class AnchorRuns(NamedTuple):
    """Runs of windows that share an anchor: the text index, seed hash, anchor position and byte range of each."""

    texts: np.ndarray
    seeds: np.ndarray
    anchors: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def max_anchor_offset(length: int) -> int:
    """Return the maximum anchor offset in a window. The seed length is a power of two up to a third of the window."""
    return length - 2 ** (max(length // 3, 1).bit_length() - 1)


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> Iterator[AnchorRuns]:
    """Yield runs that cover each window within a text exactly once. Positions are relative to the start of ``data``."""
    seeds_per_window = max_anchor_offset(length) + 1
    for chunk_start in range(0, len(data) - length + 1, _CHUNK_WINDOWS):
        seeds = data[chunk_start : chunk_start + _CHUNK_WINDOWS + length - 1].astype(
            np.uint64
        )
        width = 1
        while width <= length - seeds_per_window:
            seeds = mix_hashes(seeds[:-width]) + seeds[width:]
            width = 2 * width
        minimizers = mix_hashes(seeds) << _POSITION_BITS | np.arange(
            len(seeds), dtype=np.uint64
        )
        width = 1
        while (step := min(width, seeds_per_window - width)) > 0:
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step

        run_starts = np.flatnonzero(changes(minimizers))
        anchors = (minimizers[run_starts] % 2**_POSITION_BITS).view(np.int64)
        text_idx = offsets.searchsorted(chunk_start + anchors, "right") - 1
        starts = np.maximum(chunk_start + run_starts, offsets[text_idx])
        ends = np.minimum(
            chunk_start + np.append(run_starts[1:], len(minimizers)) - 1 + length,
            offsets[text_idx + 1],
        )
        columns = (
            text_idx,
            seeds[anchors].view(np.int64),
            chunk_start + anchors,
            starts,
            ends,
        )
        yield AnchorRuns(*(column[ends - starts >= length] for column in columns))


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, gap: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Merge spans separated by at most ``gap`` and return them in ascending order."""
    order = np.argsort(starts)
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    is_first = starts > np.roll(ends, 1) + gap
    is_first[:1] = True
    return starts[is_first], ends[np.roll(is_first, -1)]


def find_repeated_offsets(
    data: np.ndarray,
    offsets: np.ndarray,
    anchor_offsets: np.ndarray,
    buckets: np.ndarray,
    length: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum anchor offset of the windows each piece shares with another in its bucket.

    Piece p is ``data[offsets[p] : offsets[p + 1]]``, with its anchor at byte ``anchor_offsets[p]`` of the piece.
    ``buckets`` must be sorted. The maximum offset is -1 for pieces with no shared window.
    """
    padded = np.pad(data.astype(np.uint16) + 1, length + 1)
    windows = sliding_window_view(padded, length + 1)
    anchors = offsets[:-1] + anchor_offsets
    columns = np.arange(length + 1)
    forward = sort_suffixes(
        windows[anchors + length + 1] * (columns < (offsets[1:] - anchors)[:, None]),
        buckets,
    )
    backward = sort_suffixes(
        windows[anchors, ::-1] * (columns < anchor_offsets[:, None]), buckets
    )

    min_offset, max_offset = np.full((2, len(buckets)), -1)
    for offset in range(max_anchor_offset(length) + 1):
        # Two windows are equal if they share an LCP interval of the required length in both suffix arrays.
        forward_ids = _lcp_interval_ids(*forward, length - offset)
        backward_ids = _lcp_interval_ids(*backward, offset)
        pieces = np.flatnonzero((forward_ids > 0) & (backward_ids > 0))
        pieces = pieces[
            is_duplicate(
                forward_ids[pieces] * (len(buckets) + 1) + backward_ids[pieces]
            )
        ]
        min_offset[pieces[min_offset[pieces] < 0]] = max_offset[pieces] = offset
    return min_offset, max_offset


def sort_suffixes(
    suffixes: np.ndarray, buckets: np.ndarray, moduli: Iterable[int] = _MODULI
) -> tuple[np.ndarray, np.ndarray]:
    """Sort zero-terminated rows of positive symbols within each bucket. ``buckets`` must be sorted.

    Returns the sort order and the longest common prefix (LCP) array: the number of symbols each sorted row shares with
    the previous one, or -1 at the start of a bucket. Comparisons use hashes, so the result is verified symbol by symbol
    and the sort is retried with different hashes if a collision corrupted it.
    """
    is_bucket_start = changes(buckets)
    for attempt, modulus in enumerate(moduli):
        base = int(np.random.default_rng(attempt).integers(2, modulus))
        powers = np.array(
            [pow(base, exponent, modulus) for exponent in range(suffixes.shape[1])]
        )
        order = _merge_sort(
            suffixes, np.cumsum(suffixes * powers, axis=1) % modulus, is_bucket_start
        )

        rows = suffixes[order]
        prev_rows = suffixes[np.roll(order, 1)]
        lcp = ((rows != prev_rows) | (rows == 0)).argmax(axis=1)
        mismatch_idx = np.arange(len(order)), lcp
        if (is_bucket_start | (prev_rows[mismatch_idx] <= rows[mismatch_idx])).all():
            return order, np.where(is_bucket_start, -1, lcp)
    raise ValueError("hashes collided under every modulus")


def _merge_sort(
    suffixes: np.ndarray, hashes: np.ndarray, is_bucket_start: np.ndarray
) -> np.ndarray:
    """Run a bottom-up merge sort on all buckets at once, ranking each row in the adjacent run by binary search."""
    positions = np.arange(len(suffixes))
    bounds = np.append(positions[is_bucket_start], len(positions))
    bucket = np.cumsum(is_bucket_start) - 1
    start = bounds[bucket]
    end = bounds[bucket + 1]
    order = positions.copy()
    width = 1
    while width < np.diff(bounds).max(initial=0):
        rank = (positions - start) % width
        is_right = (positions - start) // width % 2 == 1
        other_start = positions - rank + np.where(is_right, -width, width)
        low = other_start.copy()
        high = np.minimum(other_start + width, end)
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            rows, other_rows = order[active], order[middle]
            lcp = _longest_common_extension(hashes, rows, other_rows)
            sorts_after = (
                suffixes[rows, lcp] + is_right[active] > suffixes[other_rows, lcp]
            )
            low[active[sorts_after]], high[active[~sorts_after]] = (
                middle[sorts_after] + 1,
                middle[~sorts_after],
            )
        order[positions - is_right * width + low - other_start] = order.copy()
        width *= 2
    return order


def _longest_common_extension(
    hashes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Binary search prefix hashes for the first column where each pair of rows differs, or the last column if none."""
    lcp = np.zeros(len(left), int)
    last_column = hashes.shape[1] - 1
    for bit in reversed(range(last_column.bit_length())):
        candidate = np.minimum(lcp + 2**bit, last_column)
        lcp = np.where(
            hashes[left, candidate - 1] == hashes[right, candidate - 1], candidate, lcp
        )
    return lcp


def _lcp_interval_ids(order: np.ndarray, lcp: np.ndarray, min_lcp: int) -> np.ndarray:
    """Assign the same id to rows that share their first ``min_lcp`` symbols. Rows with no match get 0."""
    is_first = lcp < min_lcp
    interval_ids = np.empty(len(order), int)
    interval_ids[order] = np.cumsum(is_first) * ~(is_first & np.roll(is_first, -1))
    return interval_ids
