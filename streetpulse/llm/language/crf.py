"""A linear-chain conditional random field (CRF) for word-level language tagging."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from streetpulse.llm.common.arrays import odd_multipliers, parent_indices, concat_ranges
from streetpulse.llm.common.words import ALPHABETIC, NON_SPACE, Words, split_words
from streetpulse.llm.language.chain import compute_posteriors

_FEATURE_BITS = 18
_AFFIX_BYTES = (3, 5)
_NGRAM_BYTES = (2, 3)


@dataclass(frozen=True)
class CrfTrainingConfig:
    """CRF training hyperparameters.

    Each of the ``steps`` samples a new sequence of ``runs`` runs of about ``run_words`` words.
    """

    steps: int = 100
    runs: int = 200
    run_words: int = 20
    learning_rate: float = 0.3


def extract_alphabetic_words(texts: pa.Array) -> tuple[Words, pa.Array, np.ndarray]:
    """Return the words containing a letter, the vocabulary, and each word's vocabulary index."""
    words = split_words(texts, ALPHABETIC)
    vocabulary, word_ids = words.dictionary()
    has_letter = pc.string_is_ascii(vocabulary).to_numpy(zero_copy_only=False)
    non_ascii_has_letter = pc.match_substring_regex(
        vocabulary.filter(~has_letter), r"\pL"
    )
    has_letter[~has_letter] = non_ascii_has_letter.to_numpy(zero_copy_only=False)
    mask = has_letter[word_ids]
    return (
        replace(words, starts=words.starts[mask], ends=words.ends[mask]),
        vocabulary,
        word_ids[mask],
    )


class WordFeatures:
    """Hashed features of each lowercased vocabulary entry: the word, its affixes and n-grams."""

    def __init__(self, vocabulary: pa.Array) -> None:
        words = split_words(pc.utf8_lower(vocabulary), NON_SPACE)
        word_ids = np.arange(len(vocabulary))
        lengths = words.ends - words.starts
        feature_groups = [(word_ids, words.hashes())]
        for size in _AFFIX_BYTES:
            affix_lengths = np.minimum(lengths, size)
            feature_groups.append(
                (word_ids, replace(words, ends=words.starts + affix_lengths).hashes())
            )
            feature_groups.append(
                (word_ids, replace(words, starts=words.ends - affix_lengths).hashes())
            )
        # The newlines around each word serve as boundary markers.
        byte_windows = np.ndarray(len(words.data) - 3, "<u4", words.data, strides=(1,))
        for size in _NGRAM_BYTES:
            counts = lengths + 3 - size
            ngrams = byte_windows[concat_ranges(words.starts - 1, counts)] & np.uint64(
                (1 << 8 * size) - 1
            )
            feature_groups.append((parent_indices(counts), ngrams))

        group_word_ids, values = zip(*feature_groups)
        hashes = np.concatenate(
            list(map(np.multiply, values, odd_multipliers(len(feature_groups))))
        )
        self._count = len(vocabulary)
        self._word = np.concatenate(group_word_ids)
        self._feature = (hashes >> (64 - _FEATURE_BITS)).view(np.int64)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the sum of feature weights for each label and word."""
        return np.stack(
            [
                np.bincount(self._word, row[self._feature], self._count)
                for row in weights
            ]
        )

    def gradient(self, word_gradients: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the active features and their per-label gradients, summed over words."""
        active_features, inverse = np.unique(self._feature, return_inverse=True)
        return active_features, np.stack(
            [np.bincount(inverse, row[self._word]) for row in word_gradients]
        )


@dataclass(frozen=True)
class WordTagger:
    """A CRF tagger with feature ``weights`` (one row per label) and label ``transitions``."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        labels: np.ndarray,
        training: CrfTrainingConfig = CrfTrainingConfig(),
    ) -> "WordTagger":
        """Maximize the conditional likelihood with AdaGrad. Every text must contain a letter.

        Each text has one zero-based label. Code-switched training sequences with per-word labels
        are synthesized by concatenating random runs of words from the texts.
        """
        words, vocabulary, word_ids = extract_alphabetic_words(texts)
        offsets = words.offsets
        text_idx = parent_indices(words.counts)
        n_labels = labels.max() + 1
        learning_rate = training.learning_rate
        rng = np.random.default_rng(0)
        tagger = cls(
            np.zeros((n_labels, 1 << _FEATURE_BITS), np.float32),
            np.zeros((n_labels, n_labels)),
        )
        weight_sq_grads = np.ones_like(tagger.weights)
        transition_sq_grads = np.ones((n_labels, n_labels))
        for _ in range(training.steps):
            starts = rng.integers(len(word_ids), size=training.runs)
            target_lengths = rng.geometric(1 / training.run_words, training.runs)
            chain = concat_ranges(
                starts,
                np.minimum(target_lengths, offsets[text_idx[starts] + 1] - starts),
            )
            one_hot = (labels[text_idx[chain]] == np.arange(n_labels)[:, None]).astype(
                float
            )

            unique_ids, inverse = np.unique(word_ids[chain], return_inverse=True)
            features = WordFeatures(vocabulary.take(unique_ids))
            scores = features.scores(tagger.weights)[:, inverse]
            is_chain_start = np.arange(len(chain)) == 0
            marginals, expected_transitions = compute_posteriors(
                scores, tagger.transitions, is_chain_start
            )

            residuals = np.stack(
                [np.bincount(inverse, row) for row in one_hot - marginals]
            )
            active_features, grad = features.gradient(residuals)
            weight_sq_grads[:, active_features] += grad**2
            tagger.weights[:, active_features] += (
                learning_rate * grad / weight_sq_grads[:, active_features] ** 0.5
            )
            grad = one_hot[:, :-1] @ one_hot[:, 1:].T - expected_transitions
            transition_sq_grads += grad**2
            tagger.transitions[:] += learning_rate * grad / transition_sq_grads**0.5
        return tagger

    def probabilities(self, texts: pa.Array) -> tuple[Words, np.ndarray]:
        """Return the words of ``texts`` and each word's label marginals given its whole text."""
        words, vocabulary, word_ids = extract_alphabetic_words(texts)
        is_chain_start = np.zeros(len(word_ids), dtype=bool)
        is_chain_start[words.offsets[:-1][words.counts > 0]] = True
        scores = WordFeatures(vocabulary).scores(self.weights).take(word_ids, axis=1)
        return words, compute_posteriors(scores, self.transitions, is_chain_start)[0]
