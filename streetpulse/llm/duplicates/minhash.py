"""Word n-gram sets, MinHash LSH banding, and vectorized exact set intersections."""

from dataclasses import dataclass
from math import ceil, log

import numpy as np
import pyarrow as pa

from streetpulse.llm.common.arrays import (
    GOLDEN_GAMMA,
    distinct,
    mix64,
    odd_multipliers,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    reduce_lists,
    run_offsets,
)
from streetpulse.llm.common.tasks import slice_by_size
from streetpulse.llm.common.words import ngrams_by_text, split_words

# N-grams that occur in more sets than this are counted with a matrix product instead of pairwise.
_RARE_NGRAM_THRESHOLD = 6
_CELLS_PER_PRODUCT = 1 << 22
_NGRAMS_PER_SORT = 1 << 18


@dataclass(frozen=True)
class Banding:
    """Two texts become candidates if all ``rows`` MinHash values match in any of the ``bands``."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Return the most selective banding that achieves ``recall`` for pairs at ``threshold``."""
        for rows in range(max_hashes, 0, -1):
            if cls(max_hashes // rows, rows).recall(threshold) >= recall:
                miss_probability = 1 - threshold**rows
                return cls(
                    (
                        ceil(log(1 - recall) / log(miss_probability))
                        if miss_probability
                        else 1
                    ),
                    rows,
                )
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that a pair with this similarity becomes a candidate."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def band_hashes(self, ngrams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row per text, with a hash of each band's index and MinHash values."""
        high_bits = (ngrams >> 32).astype(np.uint32)
        multipliers = odd_multipliers(self.bands * self.rows).astype(np.uint32)
        minhashes = np.stack(
            [
                reduce_lists(high_bits * multiplier, offsets, np.minimum)
                for multiplier in multipliers
            ]
        )
        hashes = np.arange(1, self.bands + 1, dtype=np.uint64)[:, None] * GOLDEN_GAMMA
        for row in minhashes.reshape(self.rows, self.bands, -1):
            hashes = mix64(hashes + row)
        return np.ascontiguousarray(hashes.T).view(np.int64)


def word_ngrams(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hashes of all texts and their offsets.

    A text with at least one but fewer than ``n`` words is hashed as a single n-gram.
    """
    words = split_words(texts)
    hashes, counts = words.hashes(), words.counts
    ngrams, offsets = ngrams_by_text(hashes, words.offsets, n)
    is_short = (counts > 0) & (counts < n)
    positional_hashes = hashes[
        concat_ranges(words.offsets[:-1][is_short], counts[is_short])
    ]
    positional_hashes += concat_ranges(1, counts[is_short]).view(np.uint64)
    short_text_hashes = reduce_lists(
        mix64(positional_hashes), lengths_to_offsets(counts[is_short])
    )
    return np.insert(
        ngrams, offsets[:-1][is_short], short_text_hashes
    ), offsets + lengths_to_offsets(is_short)


def ngram_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Return each text's distinct n-gram hashes in ascending order."""
    chunks = (word_ngrams(texts[rows], n) for rows in slice_by_size(texts))
    return [
        distinct(text_ngrams)
        for ngrams, offsets in chunks
        for text_ngrams in np.split(ngrams, offsets[1:-1])
    ]


def intersection_sizes(sets: list[np.ndarray], left: slice, right: slice) -> np.ndarray:
    """Return the pairwise intersection sizes between ``sets[left]`` and ``sets[right]``.

    Entries that compare a set with itself are not meaningful.
    """
    ngrams = np.concatenate(sets)
    set_ids = np.repeat(
        np.arange(len(sets), dtype=np.int32), [len(ngram_set) for ngram_set in sets]
    )
    overlaps = np.zeros((len(sets), len(sets)), dtype=np.int32)
    # Sort the n-grams one hash partition at a time to bound memory usage.
    num_partitions = ceil(len(ngrams) / _NGRAMS_PER_SORT)
    partition_ids = ngrams.astype(np.uint32) % num_partitions
    for partition_id in range(num_partitions):
        indices = np.flatnonzero(partition_ids == partition_id)
        indices = indices[np.argsort(ngrams[indices])]
        posting_offsets = run_offsets(ngrams[indices])
        postings = set_ids[indices]
        starts = posting_offsets[:-1]
        counts = np.diff(posting_offsets)
        is_rare = (counts > 1) & (counts <= _RARE_NGRAM_THRESHOLD)
        is_frequent = counts > _RARE_NGRAM_THRESHOLD
        _add_pairwise_counts(overlaps, postings, starts[is_rare], counts[is_rare])
        step = max(_CELLS_PER_PRODUCT // len(sets), 1)
        for offset in range(0, is_frequent.sum(), step):
            first = starts[is_frequent][offset : offset + step]
            count = counts[is_frequent][offset : offset + step]
            incidence = np.zeros((len(sets), len(count)), dtype=np.float32)
            incidence[postings[concat_ranges(first, count)], parent_indices(count)] = 1
            overlaps[left, right] += (incidence[left] @ incidence[right].T).astype(
                np.int32
            )
    return overlaps[left, right]


def _add_pairwise_counts(
    overlaps: np.ndarray, postings: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> None:
    pair_counts = np.repeat(counts, counts)
    left_ids = np.repeat(postings[concat_ranges(starts, counts)], pair_counts)
    right_ids = postings[concat_ranges(np.repeat(starts, counts), pair_counts)]
    np.add.at(overlaps.ravel(), left_ids * len(overlaps) + right_ids, np.int32(1))
