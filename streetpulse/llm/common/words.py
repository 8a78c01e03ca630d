"""Vectorized word splitting that uses byte offsets and 64-bit hashes instead of Python strings."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from streetpulse.llm.common.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    reduce_lists,
)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)


def byte_class(pattern: bytes) -> bytes:
    """Build a ``bytes.translate`` table mapping bytes that match ``pattern`` to 1, others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


# Byte classes that define a word. All include non-ASCII characters and exclude line feeds.
NON_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")
ALPHABETIC = byte_class(rb"[A-Za-z\x80-\xFF]")
NON_NEWLINE = byte_class(rb"[^\r\n]")


@dataclass(frozen=True)
class Words:
    """Word boundaries for a batch of texts stored in a single buffer.

    Word ``i`` is ``data[starts[i]:ends[i]]``; text ``j`` begins at byte ``text_starts[j]``.
    Each text in ``data`` is preceded by a line feed, and eight more pad the end of the buffer.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray

    @property
    def offsets(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.starts, self.text_starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Hash all bytes of each word, ignoring ASCII case."""
        data = self.data.lower()
        blocks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
        lengths = self.ends - self.starts
        prefixes = blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(prefixes + lengths.view(np.uint64) * GOLDEN_GAMMA)

        long_word_idx = np.flatnonzero(lengths > 8)
        num_extra_blocks = (lengths[long_word_idx] - 1) // 8
        word_idx = long_word_idx[parent_indices(num_extra_blocks)]
        block_offsets = 8 * concat_ranges(1, num_extra_blocks)
        block_lengths = np.minimum(lengths[word_idx] - block_offsets, 8)
        block_hashes = mix64(
            blocks[self.starts[word_idx] + block_offsets]
            & _LOW_BYTE_MASKS[block_lengths]
        )
        block_hashes = mix64(block_hashes + block_offsets.view(np.uint64))
        hashes[long_word_idx] += reduce_lists(
            block_hashes, lengths_to_offsets(num_extra_blocks)
        )
        return hashes

    def dictionary(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the case-sensitive vocabulary and the indices."""
        boundaries = np.zeros(2 * len(self.starts) + 1, dtype=np.int64)
        boundaries[1::2], boundaries[2::2] = self.starts, self.ends
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self.data)]
        gaps_and_words = pa.Array.from_buffers(
            pa.large_string(), len(boundaries) - 1, buffers
        )
        encoded = gaps_and_words.take(
            np.arange(1, len(boundaries) - 1, 2)
        ).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


def split_words(texts: pa.Array | list[str], alphabet: bytes = NON_SPACE) -> Words:
    """Split texts into maximal runs of bytes from ``alphabet``. A null text has no words."""
    texts = (
        pa.array(texts, pa.string())
        if isinstance(texts, list)
        else texts.cast(pa.string())
    )
    delimited = pc.binary_join_element_wise("", texts.fill_null(""), "\n")
    text_starts = lengths_to_offsets(pc.binary_length(delimited).to_numpy())
    content = (
        delimited.buffers()[2][: text_starts[-1]].to_pybytes() if len(texts) else b""
    )
    data = content + b"\n" * 8
    is_word_byte = np.frombuffer(data.translate(alphabet), dtype=bool)
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    return Words(data, boundaries[0::2] + 1, boundaries[1::2] + 1, text_starts + 1)


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each window of ``n`` consecutive word hashes, ignoring text boundaries."""
    num_ngrams = max(len(hashes) - n + 1, 0)
    combined = hashes[:num_ngrams].astype(np.uint64)
    for offset in range(1, n):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + num_ngrams]
    return mix64(combined)


def ngrams_by_text(
    hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and per-text offsets of n-grams that do not cross text boundaries."""
    counts = np.maximum(np.diff(offsets) - n + 1, 0)
    return ngram_hashes(hashes, n)[
        concat_ranges(offsets[:-1], counts)
    ], lengths_to_offsets(counts)
