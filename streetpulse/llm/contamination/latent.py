"""TF-IDF passage vectors and their latent space, fitted with a distributed randomised SVD."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from streetpulse.llm.common.arrays import (
    distinct,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from streetpulse.llm.common.tasks import broadcast_model, sum_over_texts
from streetpulse.llm.common.words import ALPHANUMERIC, split_words

PASSAGE_WORDS = 32
_STRIDE = PASSAGE_WORDS // 2

# Number of hash buckets for terms. This value is also the padding sentinel.
_NUM_TERM_BUCKETS = 1 << 20
_OVERSAMPLING = 8


class Passages:
    """Texts split into passages with 50% overlap. Each row of ``terms`` is deduplicated."""

    def __init__(self, texts: pa.Array) -> None:
        words = split_words(pc.utf8_lower(texts), ALPHANUMERIC)
        self.words = words.hashes()
        self.offsets = words.offsets
        word_counts = words.counts
        chunk_counts = np.where(
            word_counts > 0, np.maximum(-(-word_counts // _STRIDE), 2), 0
        )
        chunk_starts = lengths_to_offsets(chunk_counts)[:-1]
        passage_counts = np.maximum(chunk_counts - 1, 0)
        chunks = np.full(
            (chunk_counts.sum(), _STRIDE), _NUM_TERM_BUCKETS, dtype=np.int32
        )
        chunks.ravel()[concat_ranges(chunk_starts * _STRIDE, word_counts)] = (
            self.words & (_NUM_TERM_BUCKETS - 1)
        )

        chunk_idx = concat_ranges(chunk_starts, passage_counts)
        self.text = parent_indices(passage_counts)
        self.first_word = concat_ranges(0, passage_counts) * _STRIDE
        self.terms = np.sort(
            np.hstack([chunks[chunk_idx], chunks[chunk_idx + 1]]), axis=1
        )
        self.terms[:, 1:][self.terms[:, 1:] == self.terms[:, :-1]] = _NUM_TERM_BUCKETS

    def words_of(self, text_idx: int) -> np.ndarray:
        """Return the word hashes of one text."""
        return self.words[self.offsets[text_idx] : self.offsets[text_idx + 1]]

    def holding(
        self, text_indices: np.ndarray, word_positions: np.ndarray
    ) -> np.ndarray:
        """Return the index of the passage containing each word with the most context after it."""
        first, end = (
            np.searchsorted(self.text, text_indices, side) for side in ("left", "right")
        )
        return np.minimum(first + word_positions // _STRIDE, end - 1)


def compute_idf(texts: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of every term over all passages of ``texts``. Padding gets 0."""

    def count_terms(totals: np.ndarray, batch: pa.Array) -> None:
        np.add.at(totals, Passages(batch).terms.ravel(), 1.0)

    doc_freq = sum_over_texts(texts, count_terms, (_NUM_TERM_BUCKETS + 1,))
    num_passages = doc_freq.sum() / PASSAGE_WORDS
    return np.append(np.log1p((num_passages + 1) / (doc_freq[:-1] + 1)), 0).astype(
        np.float32
    )


class TermWeights:
    """IDF weights for all terms, plus a matrix column index for each term in ``queries``.

    Other terms add nothing to a dot product with a query, so they only affect a passage's norm.
    """

    def __init__(self, idf: np.ndarray, queries: Passages) -> None:
        terms = distinct(queries.terms[queries.terms < _NUM_TERM_BUCKETS])
        self.idf, self.column_idf = idf, idf[terms, None]
        self.column_of = np.full(_NUM_TERM_BUCKETS + 1, -1, dtype=np.int32)
        self.column_of[terms] = np.arange(len(terms))

    def of_words(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return the IDF of each word hash."""
        return self.idf[word_hashes & (_NUM_TERM_BUCKETS - 1)]


class TfIdfMatrix:
    """A sparse TF-IDF matrix with one row per passage, L2-normalised over all its terms."""

    def __init__(self, passages: Passages, weights: TermWeights) -> None:
        values = weights.idf.take(passages.terms)
        columns = weights.column_of.take(passages.terms)
        self.norms = np.sqrt(np.einsum("ij,ij->i", values, values))
        self._column_idf = weights.column_idf
        self._columns = columns[columns >= 0]
        self._offsets = lengths_to_offsets(np.count_nonzero(columns >= 0, axis=1))

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Return ``A @ dense``, where ``A`` is this matrix."""
        sums = _sum_rows(dense * self._column_idf, self._columns, self._offsets)
        return sums / self.norms[:, None]

    def add_gram_product(self, totals: np.ndarray, dense: np.ndarray) -> None:
        """Add ``A.T @ A @ dense`` to ``totals`` in place, where ``A`` is this matrix."""
        entries = np.sort(
            self._columns.astype(np.int64) << 32
            | parent_indices(np.diff(self._offsets))
        )
        offsets = run_offsets(entries >> 32)
        columns = entries[offsets[:-1]] >> 32
        scaled = self.times(dense) / self.norms[:, None]
        totals[columns] += (
            _sum_rows(scaled, entries & 0xFFFFFFFF, offsets) * self._column_idf[columns]
        )


@dataclass(frozen=True)
class SvdConfig:
    """Randomised SVD settings: the target rank and the number of passes over the corpus."""

    rank: int = 128
    passes: int = 1


def fit_latent_basis(
    texts: DataFrame, queries: Passages, weights: TermWeights, config: SvdConfig
) -> np.ndarray:
    """Compute the top right singular vectors of the stacked corpus and query passages.

    The corpus is scaled to the same total weight as the queries, so that rare query terms are not
    lost. In each pass, tasks multiply their passages' Gram matrix by the current test matrix. The
    vectors are recovered from the final sketch with the Nystrom method (Halko, Martinsson and
    Tropp, 2011, section 5.4), which avoids the usual second pass.
    """
    num_columns = len(weights.column_idf)
    shape = num_columns, min(config.rank + _OVERSAMPLING, num_columns)
    sketch = np.random.default_rng(0).normal(size=shape)
    for _ in range(config.passes):
        test_matrix = np.linalg.qr(sketch)[0].astype(np.float32)
        sketch = _mean_gram_product(texts, weights, test_matrix) * len(queries.text)
        TfIdfMatrix(queries, weights).add_gram_product(sketch, test_matrix)
    eigenvalues, eigenvectors = np.linalg.eigh(test_matrix.T @ sketch)
    is_significant = eigenvalues > 1e-5 * eigenvalues.max()
    factor = sketch @ (
        eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    )
    basis = np.linalg.svd(factor, full_matrices=False)[0]
    return np.ascontiguousarray(basis[:, : config.rank], dtype=np.float32)


def _mean_gram_product(
    texts: DataFrame, weights: TermWeights, test_matrix: np.ndarray
) -> np.ndarray:
    broadcast = broadcast_model(texts.sparkSession, (weights, test_matrix))

    def accumulate(totals: np.ndarray, batch: pa.Array) -> None:
        passages, (term_weights, dense) = Passages(batch), broadcast.value
        TfIdfMatrix(passages, term_weights).add_gram_product(totals, dense)
        totals[-1] += len(passages.text)

    totals = sum_over_texts(
        texts, accumulate, (test_matrix.shape[0] + 1, test_matrix.shape[1])
    )
    broadcast.unpersist()
    return totals[:-1] / totals[-1].clip(1)


def _sum_rows(
    matrix: np.ndarray, indices: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Sum the rows of ``matrix`` for each segment of ``indices``. Long segments are chunked."""
    lengths = np.diff(offsets)
    if lengths.max(initial=0) > PASSAGE_WORDS:
        chunk_counts = -(-lengths // PASSAGE_WORDS)
        chunk_starts = np.repeat(
            offsets[:-1], chunk_counts
        ) + PASSAGE_WORDS * concat_ranges(0, chunk_counts)
        partial_sums = _sum_rows(matrix, indices, np.append(chunk_starts, offsets[-1]))
        return _sum_rows(
            partial_sums, np.arange(len(partial_sums)), lengths_to_offsets(chunk_counts)
        )
    longest_first = np.argsort(-lengths)
    sums = np.zeros((len(lengths), matrix.shape[1]), matrix.dtype)
    for segments in np.array_split(longest_first, len(lengths) // 512 + 1):
        starts, block = offsets[segments], sums[segments]
        active_counts = (lengths[segments] > np.arange(PASSAGE_WORDS)[:, None]).sum(
            axis=1
        )
        for step, num_active in enumerate(active_counts[active_counts > 0].tolist()):
            block[:num_active] += matrix.take(
                indices[starts[:num_active] + step], axis=0
            )
        sums[segments] = block
    return sums
