"""Scan a corpus for license names and notices in two passes, without shuffling any text."""

from collections import defaultdict
from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from streetpulse.llm.common.arrays import (
    distinct,
    list_array,
    lookup_indices,
    reduce_lists,
    run_offsets,
    struct_array,
)
from streetpulse.llm.common.corpus import select_id_and_text
from streetpulse.llm.common.tasks import split_batches, sum_over_texts
from streetpulse.llm.common.words import ALPHANUMERIC, ngrams_by_text, split_words
from streetpulse.llm.licenses.containment import (
    TOKEN_WORDS,
    TemplateIndex,
    tokenize_templates,
)
from streetpulse.llm.licenses.notices import PHRASES, TEMPLATES

# Score for a document that mentions a license but matches no notice template.
_MENTION_SCORE = 0.5

_SCHEMA = """
    doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint,
    base_labels string, labels string, score double,
    notices array<struct<label: string, block_start: bigint, containment: double>>
"""


def scan_licenses(
    documents: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    templates: Mapping[str, str] = TEMPLATES,
    threshold: float = 0.9,
) -> DataFrame:
    """Return one row per input row with the licenses that its text mentions or quotes.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased;
    ``n_words`` counts them. *Base* matches are word-for-word occurrences of the ``phrases``:
    ``n_base`` is their count, ``first_word`` and ``last_word`` are their minimum and maximum
    zero-based start positions, and ``base_labels`` lists their labels.

    ``notices`` lists the ``templates`` that have at least a ``threshold`` fraction of their word
    bigrams in one block of the text, each with its best block. ``labels`` combines their labels
    with ``base_labels``; both columns are sorted and comma-separated. ``score`` is the highest
    notice containment, 0.5 if there are only base matches, or 0 if nothing matches.

    A null text is treated as empty: no words, null positions and empty labels. Null and duplicate
    ids pass through, and an empty input produces no rows.
    """
    documents = select_id_and_text(documents)
    index = TemplateIndex(
        list(templates),
        _sort_tokens_by_frequency(documents, list(templates)),
        threshold,
    )
    hashed_phrases = [
        (split_words([phrase], ALPHANUMERIC).hashes(), label)
        for phrase, label in phrases.items()
    ]
    template_labels = pa.array(list(templates.values()))

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        return (
            _scan(batch, hashed_phrases, index, template_labels)
            for batch in split_batches(batches)
        )

    return documents.mapInArrow(scan_partition, _SCHEMA)


def _sort_tokens_by_frequency(documents: DataFrame, templates: list[str]) -> np.ndarray:
    """Return the distinct template tokens sorted by ascending corpus frequency."""
    vocabulary = distinct(tokenize_templates(templates)[0])

    def count_tokens(totals: np.ndarray, texts: pa.Array) -> None:
        words = split_words(texts, ALPHANUMERIC)
        tokens, _ = ngrams_by_text(words.hashes(), words.offsets, TOKEN_WORDS)
        totals += np.bincount(
            lookup_indices(vocabulary, tokens), minlength=len(totals) + 1
        )[:-1]

    return vocabulary[
        np.argsort(
            sum_over_texts(documents, count_tokens, vocabulary.shape), kind="stable"
        )
    ]


def _scan(
    batch: pa.RecordBatch,
    phrases: list[tuple[np.ndarray, str]],
    index: TemplateIndex,
    template_labels: pa.Array,
) -> pa.RecordBatch:
    words = split_words(batch["text"], ALPHANUMERIC)
    hashes, offsets = words.hashes(), words.offsets

    phrase_matches = [
        (_find_phrase_positions(hashes, offsets, phrase), label)
        for phrase, label in phrases
    ]
    base_labels = [
        (i, label)
        for (_, text_idx), label in phrase_matches
        for i in distinct(text_idx).tolist()
    ]
    positions = np.sort(
        np.concatenate([offsets[:0], *(starts for (starts, _), _ in phrase_matches)])
    )
    base_offsets = np.searchsorted(positions, offsets)
    n_base = np.diff(base_offsets)

    def aggregate_positions(reducer: np.ufunc) -> pa.Array:
        return pa.array(
            reduce_lists(positions, base_offsets, reducer) - offsets[:-1],
            mask=n_base == 0,
        )

    template_matches = index.matches(*ngrams_by_text(hashes, offsets, TOKEN_WORDS))
    text_idx, block_start, template_idx, containment = _select_best_blocks(
        *template_matches
    )
    notice_labels = template_labels.take(template_idx)
    notices = struct_array(
        label=notice_labels, block_start=block_start, containment=containment
    )
    notice_offsets = np.searchsorted(text_idx, range(len(offsets)))
    max_containment = reduce_lists(containment, notice_offsets, np.maximum)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": np.diff(offsets),
            "n_base": n_base,
            "first_word": aggregate_positions(np.minimum),
            "last_word": aggregate_positions(np.maximum),
            "base_labels": _join_labels(len(batch), base_labels),
            "labels": _join_labels(
                len(batch),
                [*base_labels, *zip(text_idx.tolist(), notice_labels.to_pylist())],
            ),
            "score": np.where(
                max_containment > 0, max_containment, _MENTION_SCORE * (n_base > 0)
            ),
            "notices": list_array(notice_offsets, notices),
        }
    )


def _find_phrase_positions(
    hashes: np.ndarray, offsets: np.ndarray, phrase: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and text index of each ``phrase`` match within a single text."""
    positions = np.flatnonzero(
        hashes[: max(len(hashes) - len(phrase) + 1, 0)] == phrase[0]
    )
    for i, word_hash in enumerate(phrase):
        positions = positions[hashes[positions + i] == word_hash]
    text_idx = np.searchsorted(offsets, positions, "right") - 1
    in_bounds = positions + len(phrase) <= offsets[text_idx + 1]
    return positions[in_bounds], text_idx[in_bounds]


def _select_best_blocks(
    text_idx: np.ndarray,
    block_start: np.ndarray,
    template_idx: np.ndarray,
    containment: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Select the highest-containment block per text and template, taking the earliest on ties."""
    order = np.lexsort([block_start, -containment, template_idx, text_idx])
    best = order[run_offsets(text_idx[order], template_idx[order])[:-1]]
    return text_idx[best], block_start[best], template_idx[best], containment[best]


def _join_labels(n_texts: int, matches: Iterable[tuple[int, str]]) -> list[str]:
    labels = defaultdict(set)
    for text_idx, label in matches:
        labels[text_idx].add(label)
    return [",".join(sorted(labels.get(text_idx, ()))) for text_idx in range(n_texts)]
