"""Compact windows: one row for all the passages of a text that share a min-hash.

Based on Peng, Wang and Deng, "Near-Duplicate Sequence Search at Scale for Large Language Model
Memorization Evaluation" (2023). The tokens are word n-grams. In the Cartesian tree of their hashes,
a node's hash is the minimum of its subtree, and so the min-hash of every passage in that subtree
that contains the node. Only subtrees at least as wide as a passage matter: about 2n / width for n
tokens.

A passage has a fixed number of words and is identified by its *start*, the offset of its first word.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from streetpulse.llm.common.arrays import (
    find_covered_intervals,
    concat_ranges,
    run_offsets,
)

# Word hashes are serialised with this dtype.
WORD_DTYPE = np.dtype(np.uint32)

# Extra words on each side of an excerpt, to allow for insertions and deletions.
SLACK_WORDS = 5

# Ties between equal hashes are broken by hashing their positions, which keeps the tree of a
# repetitive text shallow. The multiplier is 2^32 divided by the golden ratio (Fibonacci hashing).
_HASH_MULTIPLIER = 0x9E3779B9
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 1 << 32)
_LOW_32_MASK = np.uint64((1 << 32) - 1)
_PASSAGES_PER_BATCH = 4_096


@dataclass(frozen=True)
class PassageMatchConfig:
    """Settings for near-duplicate matching of passages that are ``words`` words long.

    Two passages match if their sets of ``ngram_words``-grams have a Jaccard similarity of at least
    ``threshold``. They are compared if at least ``agreeing`` of their ``hashes`` min-hashes are equal.
    """

    words: int = 50
    ngram_words: int = 5
    threshold: float = 0.8
    hashes: int = 4
    agreeing: int = 2

    def __post_init__(self) -> None:
        if not 1 <= self.ngram_words <= self.words < 1 << 16:
            raise ValueError(
                "a passage holds at least one n-gram and fewer than 65,536 words"
            )
        if not 1 <= self.agreeing <= self.hashes:
            raise ValueError("between one and all of the hashes must agree")

    @property
    def width(self) -> int:
        """The number of n-grams in a passage."""
        return self.words - self.ngram_words + 1

    @property
    def margin(self) -> int:
        """Extra starts to compare on each side, so an edit is not mistaken for a match boundary."""
        return self.width - int(self.threshold * self.width)


def compact_windows(hashes: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Compute the windows of a batch of texts, as rows ``text``, ``root``, ``first`` and ``end``.

    Passages starting in ``[first, end)`` have their minimum hash at ``root``. All three positions
    are relative to the text. The trees of all texts are built together, one level at a time.
    """
    positions = concat_ranges(0, np.diff(offsets)).view(np.uint64)
    keys = np.append(
        (hashes & ~_LOW_32_MASK)
        | (positions * np.uint64(_HASH_MULTIPLIER) & _LOW_32_MASK),
        _LOW_32_MASK,
    )
    text = np.arange(len(offsets) - 1)
    high = np.diff(offsets)
    low = np.zeros_like(high)
    levels = [np.zeros((4, 0), dtype=np.int64)]
    while (fits_passage := high - low >= width).any():
        text = text[fits_passage]
        low = low[fits_passage]
        high = high[fits_passage]
        min_keys = np.minimum.reduceat(
            keys, _interleave(low, high) + np.repeat(offsets[text], 2)
        )[::2]
        root = (min_keys * np.uint64(_HASH_MULTIPLIER_INVERSE) & _LOW_32_MASK).view(
            np.int64
        )
        first = np.maximum(low, root - width + 1)
        last = np.minimum(root, high - width)
        levels.append(np.stack([text, root, first, last + 1]))
        text = np.repeat(text, 2)
        low = _interleave(low, root + 1)
        high = _interleave(root, high)
    return np.concatenate(levels, axis=1)


def pack_windows(root: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Pack each window into one integer that sorts by root, to reduce shuffle size."""
    return root << 32 | (root - first) << 16 | (end - first)


def unpack_windows(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack windows into ``root``, ``first`` and ``end`` arrays."""
    root = windows >> 32
    first = root - (windows >> 16 & 0xFFFF)
    return root, first, first + (windows & 0xFFFF)


class GroupedIntervals:
    """Intervals of passage starts grouped by key, with each group offset into a disjoint range."""

    def __init__(
        self, keys: list[np.ndarray], first: np.ndarray, end: np.ndarray
    ) -> None:
        order = np.lexsort(keys)
        sorted_keys = np.stack(keys)[:, order]
        is_new_group = np.ones(len(order), dtype=bool)
        is_new_group[1:] = (sorted_keys[:, 1:] != sorted_keys[:, :-1]).any(axis=0)
        group = np.empty_like(order)
        group[order] = np.cumsum(is_new_group) - 1
        self._keys = sorted_keys[:, is_new_group]
        self._first = group << 32 | first
        self._end = group << 32 | end

    def joined(self, min_coverage: int = 1) -> tuple[np.ndarray, ...]:
        """Return the keys, ``first`` and ``end`` of spans covered ``min_coverage`` times in a group."""
        first, end = find_covered_intervals(self._first, self._end, min_coverage)
        return *self._keys[:, first >> 32], first & 0xFFFFFFFF, end & 0xFFFFFFFF

    def meets(self, min_coverage: int) -> np.ndarray:
        """Return a mask of the intervals that overlap a span from ``joined(min_coverage)``."""
        first, end = find_covered_intervals(self._first, self._end, min_coverage)
        return np.searchsorted(first, self._end) > np.searchsorted(
            end, self._first, "right"
        )


class PassageVerifier:
    """Compares the passages of one text, given as its ``ngrams``, with those of other texts."""

    def __init__(self, ngrams: np.ndarray, match: PassageMatchConfig) -> None:
        self._ngrams = ngrams
        self._width = match.width
        self._threshold = match.threshold - 1e-12

    def compare(
        self, first: int, end: int, excerpt: np.ndarray, shift: int
    ) -> tuple[np.ndarray, list[list[int]]]:
        """Compare passages starting in ``[first, end)`` with those offset by ``shift`` in ``excerpt``.

        Returns a mask of the passages that differ from their aligned counterpart, and the
        ``[first, end)`` runs of near-duplicate starts. Exact similarity requires a sort, so it is
        only computed where the upper and lower bounds are inconclusive.
        """
        span = slice(first, end + self._width - 1)
        left_pad = max(-first - shift, 0)
        ngrams = self._ngrams[span]
        aligned = excerpt[first + shift + left_pad :][: len(ngrams[left_pad:])]
        if ngrams.tobytes() == aligned.tobytes():
            return np.zeros(end - first, dtype=bool), [[first, end]]
        if len(excerpt) < self._width:
            return np.ones(end - first, dtype=bool), []

        overlap = slice(left_pad, left_pad + len(aligned))
        is_equal = np.zeros(len(ngrams), dtype=bool)
        is_equal[overlap] = ngrams[overlap] == aligned
        is_shared = is_equal.copy()
        mismatched = ngrams[~is_equal]
        sorted_excerpt = np.sort(excerpt)
        is_shared[~is_equal] = (
            sorted_excerpt.take(sorted_excerpt.searchsorted(mismatched), mode="clip")
            == mismatched
        )
        min_set_size = self._width - np.count_nonzero(
            sorted_excerpt[1:] == sorted_excerpt[:-1]
        )
        is_match = self._per_passage(is_shared) >= self._least_shared(
            self._sizes[first:end], min_set_size
        )
        if not is_match.any():
            return ~is_match, []

        # Each mismatched position adds at most two n-grams to the symmetric difference.
        num_unequal = self._per_passage(~is_equal)
        num_shared = self._per_passage(is_equal & self._fresh[span])
        undecided = np.flatnonzero(
            is_match & (num_shared <= self._threshold * (num_shared + 2 * num_unequal))
        )
        for offset in range(0, len(undecided), _PASSAGES_PER_BATCH):
            batch = undecided[offset : offset + _PASSAGES_PER_BATCH]
            has_duplicates = min_set_size < self._width or not self._fresh[span].all()
            is_match[batch] = self._similar(
                first + batch, excerpt, shift, has_duplicates
            )
        return (
            num_unequal > 0,
            (first + self._trimmed_runs(is_match, is_shared)).tolist(),
        )

    def could_be_near(
        self, is_shared: np.ndarray, min_set_size: np.ndarray | int = 0
    ) -> np.ndarray:
        """Flag the passages with enough shared n-grams to match a set of ``min_set_size`` or more."""
        return self._per_passage(is_shared) >= self._least_shared(
            self._sizes, min_set_size
        )

    def possible_starts(
        self, is_shared: np.ndarray, min_set_size: np.ndarray | int = 0
    ) -> np.ndarray:
        """Return the starts ``compare`` could accept if at most the flagged n-grams are shared."""
        is_candidate = self.could_be_near(is_shared, min_set_size)
        if not is_candidate.any():
            return is_candidate.nonzero()[0]
        first, end = self._trimmed_runs(is_candidate, is_shared).T
        return concat_ranges(first, end - first)

    def possible_for_each(
        self, is_shared: np.ndarray, min_set_sizes: np.ndarray
    ) -> np.ndarray:
        """Compute ``possible_starts`` for a batch of other texts, as one mask row per text."""
        prefix_sums = np.zeros((len(is_shared), is_shared.shape[1] + 1), dtype=np.int64)
        np.cumsum(is_shared, axis=1, out=prefix_sums[:, 1:])
        num_shared = prefix_sums[:, self._width :] - prefix_sums[:, : -self._width]
        is_candidate, is_possible = np.zeros((2, *is_shared.shape), dtype=bool)
        is_candidate[:, : num_shared.shape[1]] = num_shared >= self._least_shared(
            self._sizes, min_set_sizes[:, None]
        )
        if is_candidate.any():
            first, end = self._trimmed_runs(is_candidate.ravel(), is_shared.ravel()).T
            is_possible.ravel()[concat_ranges(first, end - first)] = True
        return is_possible[:, : num_shared.shape[1]]

    @cached_property
    def _fresh(self) -> np.ndarray:
        """A mask of the n-grams with no earlier duplicate close enough to be in the same passage."""
        order = np.argsort(self._ngrams, kind="stable")
        is_distinct = np.ones(len(self._ngrams), bool)
        is_distinct[order[1:]] = (np.diff(self._ngrams[order]) != 0) | (
            np.diff(order) >= self._width
        )
        return is_distinct

    @cached_property
    def _sizes(self) -> np.ndarray:
        """A lower bound on the number of distinct n-grams in each passage."""
        return self._per_passage(self._fresh)

    def _least_shared(
        self, sizes: np.ndarray, other_sizes: np.ndarray | int
    ) -> np.ndarray:
        """Return the minimum intersection size for sets of at least these sizes to match."""
        min_union = np.maximum(sizes, (sizes + other_sizes) / (1 + self._threshold))
        return self._threshold * np.maximum(min_union, 1)

    def _trimmed_runs(self, is_match: np.ndarray, is_shared: np.ndarray) -> np.ndarray:
        """Return runs of matching starts, trimmed to begin and end with shared n-grams.

        This keeps words that are only adjacent to a duplicate out of the match.
        """
        starts = is_match.nonzero()[0]
        shared_pos = is_shared.nonzero()[0]
        offsets = run_offsets(starts - np.arange(len(starts)))
        run_starts = shared_pos[shared_pos.searchsorted(starts[offsets[:-1]])]
        last_ngrams = shared_pos[
            shared_pos.searchsorted(starts[offsets[1:] - 1] + self._width) - 1
        ]
        run_ends = last_ngrams - self._width + 2
        return np.array([run_starts, run_ends]).T[run_starts < run_ends]

    def _similar(
        self, starts: np.ndarray, excerpt: np.ndarray, shift: int, has_duplicates: bool
    ) -> np.ndarray:
        """Check exact Jaccard similarity, by position lookup if neither side has duplicate n-grams."""
        aligned_starts = (starts + shift).clip(0, len(excerpt) - self._width)
        steps = np.arange(self._width)
        if has_duplicates:
            left = self._ngrams[starts[:, None] + steps]
            right = excerpt[aligned_starts[:, None] + steps]
            return _jaccard(left, right) >= self._threshold
        ngrams = self._ngrams[starts[0] : starts[-1] + self._width]
        order = excerpt.argsort()
        positions = order.take(excerpt[order].searchsorted(ngrams), mode="clip")
        positions[excerpt[positions] != ngrams] = -1
        relative_pos = (
            positions[starts[:, None] - starts[0] + steps] - aligned_starts[:, None]
        )
        num_shared = ((relative_pos >= 0) & (relative_pos < self._width)).sum(axis=1)
        return num_shared / (2 * self._width - num_shared) >= self._threshold

    def _per_passage(self, mask: np.ndarray) -> np.ndarray:
        prefix_sums = mask.cumsum()
        counts = prefix_sums[self._width - 1 :].copy()
        counts[1:] -= prefix_sums[: -self._width]
        return counts


def _jaccard(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the row-wise Jaccard similarity, treating each row as a set."""

    def count_distinct(rows: np.ndarray) -> np.ndarray:
        rows.sort(axis=1)
        return 1 + (rows[:, 1:] != rows[:, :-1]).sum(axis=1)

    union_size = count_distinct(np.concatenate([left, right], axis=1))
    return (count_distinct(left) + count_distinct(right) - union_size) / union_size


def _interleave(even: np.ndarray, odd: np.ndarray) -> np.ndarray:
    return np.column_stack([even, odd]).ravel()
