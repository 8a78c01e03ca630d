"""Determine whether a passage leaks a benchmark item."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from streetpulse.llm.common.arrays import (
    parent_indices,
    lookup_indices,
    concat_ranges,
    run_offsets,
)
from streetpulse.llm.common.words import ngram_hashes, ngrams_by_text


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for flagging a passage as a leak of a benchmark item.

    A passage is a leak if it quotes ``quoted_words`` consecutive words of the item. It is also a
    leak if the longest common subsequence (LCS) covers ``share`` of the item's words, or
    ``share_with_answer`` when the answer is present too. To avoid false positives from frequent
    words, such a paraphrase must match at least ``min_common`` words (all of them for shorter
    items) and ``weight_ratio`` times the required share of the item's IDF weight.
    Items with fewer than ``min_item_words`` words are too short to detect.
    """

    quoted_words: int = 13
    share: float = 0.7
    share_with_answer: float = 0.5
    weight_ratio: float = 0.7
    min_common: int = 8
    min_item_words: int = 5


class LeakEvidence(NamedTuple):
    """Evidence that a passage leaks an item. ``first_word`` is the start of the best match."""

    first_word: int
    lcs_share: float
    quoted: bool
    answer_found: bool


class Item:
    """Word hashes of a benchmark item and its answer, which defaults to the item's last words."""

    def __init__(
        self, words: np.ndarray, idf: np.ndarray, answer: np.ndarray, rules: LeakRules
    ) -> None:
        self.words = words
        self._idf = idf
        self._rules = rules
        self.answer = answer if len(answer) else words[-rules.min_item_words :]
        self._places: dict[int, int] = {}
        for position, word in enumerate(words.tolist()):
            self._places[word] = self._places.get(word, 0) | 1 << position

    def common_subsequence(self, passage: np.ndarray) -> int:
        """Return the LCS length, using a bit-parallel algorithm with one bit per item word."""
        full_mask = unmatched = (1 << len(self.words)) - 1
        for position_mask in filter(None, map(self._places.get, passage.tolist())):
            matched = unmatched & position_mask
            unmatched = (unmatched + matched | unmatched - matched) & full_mask
        return len(self.words) - unmatched.bit_count()

    def evidence_in(self, passage: np.ndarray) -> LeakEvidence | None:
        """Return the evidence that ``passage`` leaks this item, or None if it does not."""
        rules, item_length = self._rules, len(self.words)
        min_share = min(rules.share, rules.share_with_answer)
        min_lcs_length = max(
            min_share * item_length, min(rules.min_common, item_length)
        )
        if self.common_subsequence(passage) < min(min_lcs_length, rules.quoted_words):
            return None

        # A paraphrase must fit within a sliding window of 1.5 times the item's length.
        window_size = item_length + item_length // 2
        stride = max(item_length // 4, 1)
        window_starts = range(0, max(len(passage) - window_size, 0) + stride, stride)
        lcs_length, best_start = max(
            (self.common_subsequence(passage[i : i + window_size]), i)
            for i in window_starts
        )
        best_window = passage[best_start : best_start + window_size]
        idf_share = self._idf[np.isin(self.words, best_window)].sum() / self._idf.sum()

        is_quoted = _has_common_ngram(passage, self.words, rules.quoted_words)
        has_answer = _has_common_ngram(passage, self.answer, len(self.answer))
        required_share = rules.share_with_answer if has_answer else rules.share
        is_paraphrased = (
            lcs_length >= max(required_share * item_length, min_lcs_length)
            and idf_share >= rules.weight_ratio * required_share
        )
        first_word = best_start + int(np.isin(best_window, self.words).argmax())
        evidence = LeakEvidence(
            first_word, lcs_length / item_length, is_quoted, has_answer
        )
        return evidence if is_quoted or is_paraphrased else None


class QuoteIndex:
    """An inverted index of benchmark item n-grams, built from word hashes and offsets."""

    def __init__(self, words: np.ndarray, offsets: np.ndarray, ngram_size: int) -> None:
        ngrams, offsets = ngrams_by_text(words, offsets, ngram_size)
        item_idx = parent_indices(np.diff(offsets))
        item_pos = concat_ranges(0, np.diff(offsets))
        order = np.argsort(ngrams, kind="stable")
        order = order[run_offsets(ngrams[order], item_idx[order])[:-1]]
        self._length = ngram_size
        self._item = item_idx[order]
        self._place = item_pos[order]
        self._offsets = run_offsets(ngrams[order])
        self._runs = ngrams[order][self._offsets[:-1]]

    def quotes(self, words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Find the n-grams shared by the given texts and the indexed items.

        The result has four rows: text index, word position in the text, item index and word
        position in the item. Only the first match is kept for each text, item and alignment.
        """
        ngrams, offsets = ngrams_by_text(words, offsets, self._length)
        ngram_idx = lookup_indices(self._runs, ngrams)
        hits = np.flatnonzero(ngram_idx < len(self._runs))
        starts = self._offsets[ngram_idx[hits]]
        ends = self._offsets[ngram_idx[hits] + 1]
        hits = np.repeat(hits, ends - starts)
        postings = concat_ranges(starts, ends - starts)
        text_idx = np.searchsorted(offsets, hits, "right") - 1
        text_pos = hits - offsets[text_idx]
        item_idx = self._item[postings]
        item_pos = self._place[postings]
        keys = np.stack([text_pos - item_pos, item_idx, text_idx])
        order = np.lexsort(keys)
        return np.stack([text_idx, text_pos, item_idx, item_pos])[
            :, order[run_offsets(*keys[:, order])[:-1]]
        ]


def _has_common_ngram(left: np.ndarray, right: np.ndarray, words: int) -> bool:
    left_ngrams = set(ngram_hashes(left, words).tolist())
    return not left_ngrams.isdisjoint(ngram_hashes(right, words).tolist())
