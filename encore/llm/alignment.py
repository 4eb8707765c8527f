"""Approximate multi-pattern substring matching with a minimum length: a q-gram filter, then local banded alignment.

By the q-gram lemma, a substring of m characters that matches with at most k edits keeps at least m + 1 - q(k + 1) of
its q-grams intact, on at most k + 1 adjacent diagonals. Any match of at least twice the minimum length has a half whose
edit rate is no higher, so only shorter substrings need to be searched. Counting shared q-grams in a sliding window of
that size over overlapping diagonal bands therefore produces no false negatives (Rasmussen, Stoye and Myers, "Efficient
q-Gram Filters for Finding All Epsilon-Matches", 2006).
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from encore.llm.batches import changes, concat_ranges, slice_by_size

# Batch limits: the maximum q-gram hits held in memory, and the approximate pattern characters aligned at once.
_MOST_HITS = 2**21
_MOST_ROWS = 4096

_MULTIPLIER = np.uint32(0x9E3779B1)


class PassageMatches(NamedTuple):
    """Pattern passages found in texts. A passage merges substring matches whose minimum-length prefixes overlap.

    Attributes:
        texts: Index of the text.
        patterns: Index of the pattern.
        edits: Edit count of the passage's best match, the one with the most slack under the allowed edit rate.
        ends: End offset of the best match in the concatenated texts.
        offsets: Start offset of the best match in the pattern.
        lengths: Length of the best match in the pattern.
        firsts: Start offset of the passage's first match in the pattern.
        lasts: Start offset of the passage's last match in the pattern.
    """

    texts: np.ndarray
    patterns: np.ndarray
    edits: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    lengths: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray


class PatternIndex(NamedTuple):
    """A hash-sorted q-gram index over concatenated pattern code points. Positions in ``codes`` are called rows."""

    q: int
    edit_rate: float
    codes: np.ndarray
    starts: np.ndarray
    least: np.ndarray
    budgets: np.ndarray
    needed: np.ndarray
    occupied: np.ndarray
    gram_hashes: np.ndarray
    gram_rows: np.ndarray

    @classmethod
    def build(
        cls,
        patterns: Sequence[np.ndarray],
        q: int,
        edit_rate: float,
        min_length: int | None = None,
    ) -> "PatternIndex":
        """Index patterns of at least ``q`` code points for matching substrings of at least ``min_length``.

        Shorter patterns must match in full. If ``min_length`` is omitted, every pattern must match in full.
        """
        lengths = np.array([len(pattern) for pattern in patterns])
        codes = np.concatenate(patterns)
        starts = np.cumsum([0, *lengths])
        min_lengths = np.minimum(lengths, min_length or lengths)
        max_lengths = np.minimum(lengths, 2 * min_lengths - 1)
        sizes = np.arange(max_lengths.max() + 1)
        intact_counts = sizes + 1 - q * (_edit_budgets(sizes, q, edit_rate) + 1)
        min_hits = np.array(
            [
                intact_counts[low : high + 1].min()
                for low, high in zip(min_lengths, max_lengths)
            ]
        )

        rows = concat_ranges(starts[:-1], lengths - q + 1)
        hashes = _qgram_hashes(codes, q)[rows]
        order = np.argsort(hashes, kind="stable")
        occupied = np.zeros(2 ** min(len(hashes).bit_length() + 5, 25), bool)
        occupied[_hash_slots(hashes, occupied)] = True
        budgets = _edit_budgets(max_lengths, q, edit_rate)
        return cls(
            q,
            edit_rate,
            codes,
            starts,
            min_lengths,
            budgets,
            min_hits,
            occupied,
            hashes[order],
            rows[order],
        )

    @property
    def step(self) -> int:
        """The band stride in diagonals. Bands are twice this wide, so every alignment fits entirely within one."""
        return int(self.budgets.max()) + 1

    @property
    def window(self) -> int:
        """The maximum substring length that needs to be searched."""
        return 2 * int(self.least.max()) - 1

    def search(self, codes: np.ndarray, bounds: np.ndarray) -> PassageMatches:
        """Find the matching passages of each pattern in each text. Text t is ``codes[bounds[t] : bounds[t + 1]]``."""
        matches = [np.zeros((len(PassageMatches._fields), 0), np.int64)]
        for rows, diagonals in self._hits(codes, 0, len(codes)):
            for shift in (0, self.step):
                bands = self._promising_bands(bounds, rows, diagonals, shift)
                is_dense = np.zeros(bands.shape[1], bool)
                for chunk in slice_by_size(bands[-1], 4 * _MOST_ROWS):
                    is_dense[chunk] = self._is_dense(codes, bands[:, chunk])
                bands = bands[:, is_dense]
                for chunk in slice_by_size(bands[-1], _MOST_ROWS):
                    matches.append(
                        self._joined(self._align(codes, bounds, bands[:, chunk]))
                    )
        return PassageMatches(*self._joined(np.concatenate(matches, axis=1)))

    def _hits(
        self, codes: np.ndarray, start: int, stop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the rows and diagonals of q-gram hits in ``codes[start:stop]``, in batches that overlap by a window."""
        hashes = _qgram_hashes(codes[start:stop], self.q)
        positions = np.flatnonzero(
            self.occupied.take(_hash_slots(hashes, self.occupied))
        )
        positions = positions[np.argsort(hashes[positions])]
        hashes = hashes[positions]
        run_starts = np.flatnonzero(changes(hashes))
        hit_starts = self.gram_hashes.searchsorted(hashes[run_starts])
        counts = self.gram_hashes.searchsorted(hashes[run_starts], "right") - hit_starts
        hit_starts, counts = np.repeat(
            [hit_starts, counts], np.diff(run_starts, append=len(hashes)), axis=1
        )

        overlap = self.window + self.step
        if counts.sum() > _MOST_HITS and stop - start > 4 * overlap:
            middle = (start + stop) // 2
            yield from self._hits(codes, start, middle + overlap)
            yield from self._hits(codes, middle, stop)
        else:
            rows = self.gram_rows[concat_ranges(hit_starts, counts)]
            yield rows, np.repeat(positions + start, counts) - rows

    def _promising_bands(
        self, bounds: np.ndarray, rows: np.ndarray, diagonals: np.ndarray, shift: int
    ) -> np.ndarray:
        """Return the text index, pattern index, minimum diagonal, start row and height of each candidate band segment.

        A segment is a candidate if it has enough hits within one window. The diagonals are offset by ``shift`` and
        then split into adjacent, non-overlapping bands.
        """
        width = 2 * self.step
        window = self.window
        origin = len(self.codes) + shift
        height = len(self.codes) + window
        diagonals = diagonals + origin
        # Sort hits by band, row and diagonal. A hit is a seed if the window starting at it meets the hit threshold.
        keys = np.sort((diagonals // width * (height - 1) + rows) * width + diagonals)
        padded_keys = np.append(
            keys, np.full(self.needed.max(), np.iinfo(np.int64).max)
        )
        seeds = np.flatnonzero(
            padded_keys[self.needed.min() - 1 :][: len(keys)] - keys < window * width
        )
        pattern_ids = (
            self.starts.searchsorted(keys[seeds] // width % height, "right") - 1
        )
        has_min_hits = (
            padded_keys[seeds + self.needed[pattern_ids] - 1] - keys[seeds]
            < window * width
        )
        keys = keys[seeds[has_min_hits]]
        pattern_ids = pattern_ids[has_min_hits]

        rows = keys // width % height
        min_diags = keys // (width * height) * width - origin
        text_ids = bounds.searchsorted(rows + min_diags + keys % width, "right") - 1
        order = np.argsort(text_ids, kind="stable")
        text_ids = text_ids[order]
        pattern_ids = pattern_ids[order]
        min_diags = min_diags[order]
        rows = rows[order]
        run_starts = np.flatnonzero(
            changes(
                text_ids,
                pattern_ids,
                min_diags,
                (rows - self.starts[pattern_ids]) // _MOST_ROWS,
            )
        )
        starts = np.maximum(
            rows[run_starts] - window, self.starts[pattern_ids[run_starts]]
        )
        ends = np.minimum(
            np.maximum.reduceat(rows, run_starts) + window,
            self.starts[pattern_ids[run_starts] + 1],
        )
        return np.stack(
            [
                text_ids[run_starts],
                pattern_ids[run_starts],
                min_diags[run_starts],
                starts,
                ends - starts,
            ]
        )

    def _is_dense(self, codes: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """Flag bands that also satisfy the lemma at half the q-gram size, to reject hits from a few common phrases."""
        q, width, (pattern_ids, min_diags, start_rows, heights) = (
            (self.q + 1) // 2,
            2 * self.step,
            bands[1:],
        )
        rows = concat_ranges(start_rows, heights + width)
        band_offsets = np.cumsum(heights + width) - heights - width
        text_codes = codes.take(
            rows + np.repeat(min_diags, heights + width), mode="clip"
        )
        pattern_codes = self.codes.take(rows[: 1 - width], mode="clip")
        is_intact = sliding_window_view(text_codes, len(pattern_codes)) == pattern_codes
        for _ in range(q - 1):
            is_intact = is_intact[:, :-1] & is_intact[:, 1:]
        # An edit affects the q-grams of at most q rows, which bounds how much this sum can increase within a match.
        excess = np.append(0.0, np.cumsum(~is_intact.any(axis=0) - q * self.edit_rate))
        # Offset each band above the previous ones so the running maximum resets at band boundaries.
        excess += np.repeat(band_offsets * q, heights + width)[: len(excess)]
        running_max = np.maximum.accumulate(excess)
        counts = heights - self.least[pattern_ids] + 1
        starts = concat_ranges(band_offsets, counts)
        deltas = (
            excess[starts + np.repeat(self.least[pattern_ids] - q + 1, counts)]
            - running_max[starts]
        )
        return (
            np.minimum.reduceat(deltas, np.cumsum(counts) - counts)
            < q * (q - 1) * self.edit_rate + 0.5
        )

    def _align(
        self, codes: np.ndarray, bounds: np.ndarray, bands: np.ndarray
    ) -> np.ndarray:
        """Return the best match within the edit budget from each band row, as stacked ``PassageMatches`` fields."""
        width, (start_rows, heights) = 2 * self.step, bands[3:]
        # Concatenate the bands, ending each with a sentinel row that no alignment can cross.
        text_ids, pattern_ids, min_diags = np.repeat(bands[:3], heights + 1, axis=1)
        rows = concat_ranges(start_rows, heights + 1)
        sentinels = np.cumsum(heights + 1) - 1
        row_idx = np.arange(len(rows), dtype=np.int32)
        diag_idx = np.arange(width, dtype=np.int32)[:, None]
        positions = rows + min_diags + diag_idx
        is_match = codes.take(positions, mode="clip") == self.codes.take(
            rows, mode="clip"
        )
        is_match &= (positions >= bounds[text_ids]) & (positions < bounds[text_ids + 1])
        is_match[:, sentinels] = False
        mismatches = np.flatnonzero(~is_match)
        next_mismatch = np.repeat(mismatches, np.diff(mismatches, prepend=-1)).reshape(
            is_match.shape
        )

        # frontier[d, i] is the farthest cell reachable from row i of band diagonal d with the current edit count.
        successors = row_idx * width + diag_idx[::-1]
        min_lengths = self.least[pattern_ids]
        best = np.zeros((2, len(rows)), np.int64)
        best_slack = np.full(len(rows), -np.inf)
        for edits in range(self.budgets[pattern_ids].max() + 1):
            frontier = successors.take(next_mismatch)
            farthest = frontier.max(axis=0)
            lengths = farthest // width - row_idx
            budgets = np.minimum(
                _edit_budgets(lengths, self.q, self.edit_rate),
                self.budgets[pattern_ids],
            )
            slack = lengths * self.edit_rate - edits
            improved = np.flatnonzero(
                (lengths >= min_lengths) & (edits <= budgets) & (slack > best_slack)
            )
            best[0, improved], best[1, improved], best_slack[improved] = (
                edits,
                farthest[improved],
                slack[improved],
            )
            # Extend by one edit: a substitution, a deletion from the pattern, or an insertion in the text.
            successors[:, :-1] = frontier[:, 1:]
            np.maximum(successors[1:, :-1], frontier[:-1, 1:], out=successors[1:, :-1])
            np.maximum(successors[:-1], frontier[1:], out=successors[:-1])
            successors[:, sentinels] = frontier[:, sentinels]

        offsets = rows - self.starts[pattern_ids]
        lengths = best[1] // width - row_idx
        ends = np.minimum(
            rows + lengths + min_diags + width - 1 - best[1] % width,
            bounds[text_ids + 1],
        )
        return np.stack(
            [text_ids, pattern_ids, best[0], ends, offsets, lengths, offsets, offsets]
        )[:, best_slack > -np.inf]

    def _joined(self, matches: np.ndarray) -> np.ndarray:
        """Merge overlapping matches, returning stacked ``PassageMatches`` fields with one column per passage."""
        matches = PassageMatches(*matches)
        base_offsets = matches.texts * len(self.codes) + self.starts[matches.patterns]
        order = np.argsort(base_offsets + matches.firsts)
        matches, base_offsets = (
            PassageMatches(*(field[order] for field in matches)),
            base_offsets[order],
        )
        max_ends = np.maximum.accumulate(
            base_offsets + matches.lasts + self.least[matches.patterns]
        )
        is_new_passage = base_offsets + matches.firsts >= np.append(0, max_ends)[:-1]
        starts = np.flatnonzero(is_new_passage)
        excess = matches.edits - matches.lengths * self.edit_rate
        best = np.lexsort(
            [
                matches.offsets,
                matches.ends,
                matches.edits,
                excess,
                is_new_passage.cumsum(),
            ]
        )[starts]
        return np.vstack(
            [
                np.stack(matches[:-2])[:, best],
                matches.firsts[starts],
                np.maximum.reduceat(matches.lasts, starts),
            ]
        )


def max_qgram_size(lengths: Iterable[int], edit_rate: float) -> int:
    """Return the largest q for which the q-gram lemma supports the full edit rate at every given length."""
    return max(min(length // (int(length * edit_rate) + 1) for length in lengths), 1)


def _edit_budgets(lengths: np.ndarray, q: int, edit_rate: float) -> np.ndarray:
    """Return the maximum edits for each length, capped so the q-gram lemma guarantees at least one hit."""
    return np.minimum((lengths * edit_rate).astype(int), lengths // q - 1)


def _qgram_hashes(codes: np.ndarray, q: int) -> np.ndarray:
    hashes = np.zeros(max(len(codes) - q + 1, 0), np.uint32)
    for offset in range(q):
        hashes += codes[offset : offset + len(hashes)]
        hashes *= _MULTIPLIER
    return hashes


def _hash_slots(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    return hashes >> np.uint32(33 - len(table).bit_length())
