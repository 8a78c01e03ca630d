"""Exact containment similarity join between text blocks and templates.

The filters are adapted for containment from Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection" (2008). Tokens are word bigrams, since related licenses differ by a single
word. They are ranked by ascending frequency. Tokens that appear in no template are dropped, as
they cannot contribute to any overlap.
"""

import numpy as np

from streetpulse.llm.common.arrays import (
    distinct,
    lengths_to_offsets,
    parent_indices,
    lookup_indices,
    concat_ranges,
    reduce_lists,
    run_offsets,
)
from streetpulse.llm.common.words import ALPHANUMERIC, ngrams_by_text, split_words

TOKEN_WORDS = 2


def tokenize_templates(templates: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token hashes of all templates and the per-template offsets."""
    words = split_words(templates, ALPHANUMERIC)
    if not templates or words.counts.min() < TOKEN_WORDS:
        raise ValueError(
            f"there must be a template, and each needs {TOKEN_WORDS} words or more"
        )
    return ngrams_by_text(words.hashes(), words.offsets, TOKEN_WORDS)


class TemplateIndex:
    """Templates stored as sets of token ranks, with an inverted index over their prefixes.

    Blocks start every ``stride`` tokens and are two strides long, so any notice up to twice the
    length of the longest template fits entirely within a block.
    """

    def __init__(
        self, templates: list[str], tokens_by_frequency: np.ndarray, threshold: float
    ) -> None:
        tokens, offsets = tokenize_templates(templates)
        self.stride = 2 * int(np.diff(offsets).max())
        self._tokens = tokens_by_frequency
        self._holds = np.zeros((len(templates), len(tokens_by_frequency)), dtype=bool)
        self._holds[
            parent_indices(np.diff(offsets)),
            lookup_indices(tokens_by_frequency, tokens),
        ] = True
        self._sizes = self._holds.sum(axis=1)
        self._needed = np.ceil(threshold * self._sizes - 1e-9).astype(int).clip(1)
        # Prefix filter: a match must contain one of the template's size - needed + 1 rarest tokens.
        self._places = self._holds.cumsum(axis=1) - 1
        in_prefix = self._holds & (
            self._places <= (self._sizes - self._needed)[:, None]
        )
        self._postings = np.nonzero(in_prefix.T)[1]
        self._posting_offsets = lengths_to_offsets(in_prefix.sum(axis=0))

    def matches(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Find the (block, template) pairs that meet the threshold.

        Returns arrays of text index, first word of the block, template index and containment.
        """
        first_block = lengths_to_offsets(-(-np.diff(offsets) // self.stride))
        blocks, ranks = self._block_sets(tokens, offsets, first_block)
        set_offsets = run_offsets(blocks)
        set_idx, template_idx = self._candidates(ranks, set_offsets)

        sizes = np.diff(set_offsets)[set_idx]
        in_template = self._holds[
            np.repeat(template_idx, sizes),
            ranks[concat_ranges(set_offsets[set_idx], sizes)],
        ]
        overlap = reduce_lists(in_template, lengths_to_offsets(sizes))
        is_match = overlap >= self._needed[template_idx]
        block_idx = blocks[set_offsets[set_idx[is_match]]]
        template_idx = template_idx[is_match]
        text_idx = np.searchsorted(first_block, block_idx, "right") - 1
        first_word = (block_idx - first_block[text_idx]) * self.stride
        return (
            text_idx,
            first_word,
            template_idx,
            overlap[is_match] / self._sizes[template_idx],
        )

    def _block_sets(
        self, tokens: np.ndarray, offsets: np.ndarray, first_block: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (block, token rank) pairs in sorted order."""
        ranks = lookup_indices(self._tokens, tokens)
        positions = np.flatnonzero(ranks < len(self._tokens))
        text_idx = np.searchsorted(offsets, positions, "right") - 1
        stride_idx = (positions - offsets[text_idx]) // self.stride
        blocks = first_block[text_idx] + np.stack(
            [stride_idx, np.maximum(stride_idx - 1, 0)]
        )
        pair_keys = distinct((blocks * len(self._tokens) + ranks[positions]).ravel())
        return np.divmod(pair_keys, len(self._tokens))

    def _candidates(
        self, ranks: np.ndarray, set_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (block set, template) pairs passing the prefix, length and positional filters."""
        posting_counts = np.diff(self._posting_offsets)[ranks]
        token_idx = parent_indices(posting_counts)
        template_idx = self._postings[
            concat_ranges(self._posting_offsets[ranks], posting_counts)
        ]
        set_idx = parent_indices(np.diff(set_offsets))[token_idx]

        length_filtered = np.flatnonzero(
            np.diff(set_offsets)[set_idx] >= self._needed[template_idx]
        )
        pair_keys = (set_idx * len(self._sizes) + template_idx)[length_filtered]
        rarest = length_filtered[np.unique(pair_keys, return_index=True)[1]]
        token_idx = token_idx[rarest]
        set_idx = set_idx[rarest]
        template_idx = template_idx[rarest]

        # Positional filter: both sets need enough tokens from their rarest shared token onward.
        template_remaining = (
            self._sizes[template_idx] - self._places[template_idx, ranks[token_idx]]
        )
        is_candidate = (
            np.minimum(set_offsets[set_idx + 1] - token_idx, template_remaining)
            >= self._needed[template_idx]
        )
        return set_idx[is_candidate], template_idx[is_candidate]
