"""Language-agnostic document quality features: symbol usage, capitalisation and repetition."""

import re

import numpy as np
import pyarrow as pa

from streetpulse.llm.common.arrays import parent_indices, reduce_lists, run_offsets
from streetpulse.llm.common.words import NON_NEWLINE, Words, ngrams_by_text, split_words

# Byte classes in priority order. Each byte is assigned to the first pattern it matches.
_BYTE_CLASS_PATTERNS = {
    "lower": rb"[a-z]",
    "upper": rb"[A-Z]",
    "beyond_ascii": rb"[\x80-\xFF]",
    "digit": rb"[0-9]",
    "period": rb"[.]",
    "punctuation": rb"[,;:'\"()?-]",
    "symbol": rb"\S",
    "space": rb"\s",
}
_BYTE_TO_CLASS = bytes(
    next(
        class_id
        for class_id, pattern in enumerate(_BYTE_CLASS_PATTERNS.values())
        if re.match(pattern, bytes([byte]))
    )
    for byte in range(256)
)
_SHORT_WORD_BYTES = 3


def document_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return statistics by name, with one finite value per text. All are zero for an empty text."""
    words = split_words(texts)
    lines = split_words(texts, NON_NEWLINE)
    byte_classes = np.frombuffer(words.data.translate(_BYTE_TO_CLASS), dtype=np.uint8)
    return {
        **_byte_class_fractions(byte_classes, words.text_starts),
        **_shape_statistics("word", words, byte_classes),
        **_shape_statistics("line", lines, byte_classes),
        **_repetition_statistics(words, lines),
    }


def statistics_matrix(texts: pa.Array) -> np.ndarray:
    """Return the statistics as a feature matrix with one row per text."""
    return np.column_stack(list(document_statistics(texts).values())).astype(np.float32)


def _byte_class_fractions(
    byte_classes: np.ndarray, text_starts: np.ndarray
) -> dict[str, np.ndarray]:
    padded_lengths = np.diff(text_starts)
    flat_indices = (
        parent_indices(padded_lengths) * len(_BYTE_CLASS_PATTERNS)
        + byte_classes[: padded_lengths.sum()]
    )
    counts = np.bincount(
        flat_indices, minlength=len(padded_lengths) * len(_BYTE_CLASS_PATTERNS)
    ).reshape(-1, len(_BYTE_CLASS_PATTERNS))
    counts[
        :, -1
    ] -= 1  # Exclude the leading newline separator, which is not part of the text.
    fractions = counts / np.maximum(padded_lengths - 1, 1)[:, None]
    return {
        f"{name}_bytes": fractions[:, class_id]
        for class_id, name in enumerate(_BYTE_CLASS_PATTERNS)
    }


def _shape_statistics(
    unit: str, spans: Words, byte_classes: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute count, length and first/last byte class statistics for words or lines."""
    offsets = spans.offsets
    lengths = spans.ends - spans.starts
    first = byte_classes[spans.starts]
    last = byte_classes[spans.ends - 1]
    class_id = list(_BYTE_CLASS_PATTERNS).index

    def mean(values: np.ndarray) -> np.ndarray:
        return reduce_lists(values, offsets) / np.maximum(np.diff(offsets), 1)

    return {
        f"{unit}s": np.diff(offsets),
        f"{unit}_length": mean(lengths),
        f"{unit}_length_variance": mean(lengths**2) - mean(lengths) ** 2,
        f"short_{unit}s": mean(lengths <= _SHORT_WORD_BYTES),
        f"capitalised_{unit}s": mean(first == class_id("upper")),
        f"{unit}s_ending_in_period": mean(last == class_id("period")),
        f"{unit}s_ending_in_symbol": mean(last == class_id("symbol")),
    }


def _repetition_statistics(words: Words, lines: Words) -> dict[str, np.ndarray]:
    hashes, offsets = words.hashes(), words.offsets
    repeated_word_fraction, top_word_fraction = _duplicate_fractions(hashes, offsets)
    return {
        "repeated_words": repeated_word_fraction,
        "top_word": top_word_fraction,
        "repeated_trigrams": _duplicate_fractions(*ngrams_by_text(hashes, offsets, 3))[
            0
        ],
        "repeated_lines": _duplicate_fractions(lines.hashes(), lines.offsets)[0],
    }


def _duplicate_fractions(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's fraction of duplicate items, overall and for its most frequent item.

    The first occurrence of an item does not count as a duplicate.
    """
    counts = np.diff(offsets)
    composite_keys = (parent_indices(counts).view(np.uint64) << 44) | (hashes >> 20)
    runs = run_offsets(np.sort(composite_keys))
    duplicate_counts = np.diff(runs) - 1
    text_offsets = np.searchsorted(runs, offsets)
    totals = counts.clip(1)
    max_duplicates = reduce_lists(duplicate_counts, text_offsets, np.maximum)
    return (
        reduce_lists(duplicate_counts, text_offsets) / totals,
        max_duplicates / totals,
    )
