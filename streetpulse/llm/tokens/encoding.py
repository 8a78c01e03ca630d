"""Encode texts as token ids, using a per-word cache to avoid retokenizing repeated words."""

import json
import os
from collections.abc import Iterable
from dataclasses import replace
from functools import cached_property
from itertools import batched, chain, compress, count, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from streetpulse.llm.common.arrays import (
    lengths_to_offsets,
    concat_ranges,
    reduce_lists,
)
from streetpulse.llm.common.words import Words, byte_class, split_words

ID_TYPE = np.dtype("<u4")

# Target total size of the texts passed to a single ``encode`` call.
BATCH_BYTES = 1 << 20

_CACHED_WORDS = 300_000
_TEXTS_PER_CALL = 128
_WORDS_PER_LINE = 64

_PUNCTUATION = '.,;:!?#$%&*"()'
_IS_PUNCTUATION = byte_class(f"[{_PUNCTUATION}]".encode())

# A tokenizer with this configuration drops whitespace and never produces a token that spans
# whitespace or joins a letter to a punctuation mark.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


class TextEncoder:
    """Encodes texts with a ``tokenizers`` file, appending ``end_id`` instead of its special tokens.

    The file is read at construction and its contents are serialised with the encoder. Relative
    paths are resolved against the ``TOKENIZER_DIR`` environment variable. If the tokenizer's
    configuration guarantees that words are encoded independently, their ids are kept in a bounded
    cache. Otherwise whole texts are tokenized. Both paths produce the same ids.
    """

    def __init__(self, tokenizer_file: str, end_id: int) -> None:
        path = Path(os.environ.get("TOKENIZER_DIR", ""), tokenizer_file)
        self.end_id = end_id
        self._definition = path.read_text(encoding="utf-8")
        self._wordwise = _supports_wordwise_encoding(json.loads(self._definition))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets. Null texts are treated as empty."""
        if self._wordwise:
            ids, offsets = self._encode_by_word(texts)
        else:
            ids, offsets = self._tokenize(texts.fill_null("").to_pylist())
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _ends_word(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        suffix = self._tokenizer.model.end_of_word_suffix
        is_word_end = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        is_word_end[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        return is_word_end

    def _tokenize(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        id_lists = []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_lists += [encoding.ids for encoding in encodings]
        lengths = np.fromiter(map(len, id_lists), np.int64)
        return np.fromiter(chain.from_iterable(id_lists), ID_TYPE), lengths_to_offsets(
            lengths
        )

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = _split_at_punctuation(split_words(texts))
        distinct_words, indices = words.dictionary()
        cache_indices = self._entries(distinct_words)
        starts = self._offsets[cache_indices]
        lengths = (self._offsets[cache_indices + 1] - starts)[indices]
        return (
            self._ids[concat_ranges(starts[indices], lengths)],
            lengths_to_offsets(lengths)[words.offsets],
        )

    def _entries(self, distinct_words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, tokenizing and caching any misses."""
        if len(self._known) > _CACHED_WORDS:
            self._forget()
        words = distinct_words.to_numpy(zero_copy_only=False)
        cache_indices = np.fromiter(
            map(self._known.get, words, repeat(-1)), np.int64, len(words)
        )
        uncached_words = words[cache_indices < 0].tolist()
        self._learn(uncached_words)
        cache_indices[cache_indices < 0] = [
            self._known[word] for word in uncached_words
        ]
        return cache_indices

    def _learn(self, words: list[str]) -> None:
        """Tokenize and cache ``words``, batching alphabetic words into lines to halve their cost.

        Every word yields at least one end-of-word token, so a line with exactly one per word can
        be split after those tokens. All other words are tokenized individually.
        """
        lines = list(batched(filter(str.isalpha, words), _WORDS_PER_LINE))
        ids, offsets = self._tokenize([" ".join(line) for line in lines])
        is_splittable = reduce_lists(self._ends_word[ids], offsets) == [
            len(line) for line in lines
        ]
        ids = ids[np.repeat(is_splittable, np.diff(offsets))]
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        self._remember(chain.from_iterable(compress(lines, is_splittable)), ids, ends)

        fallback_words = [word for word in words if not word.isalpha()]
        fallback_words += chain.from_iterable(compress(lines, ~is_splittable))
        ids, offsets = self._tokenize(fallback_words)
        self._remember(fallback_words, ids, offsets[1:])

    def _remember(
        self, words: Iterable[str], ids: np.ndarray, ends: np.ndarray
    ) -> None:
        self._known.update(zip(words, count(len(self._known))))
        self._offsets = np.concatenate([self._offsets, len(self._ids) + ends])
        self._ids = np.concatenate([self._ids, ids])

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._ids, self._offsets = np.zeros(0, ID_TYPE), np.zeros(1, np.int64)


def _supports_wordwise_encoding(config: dict) -> bool:
    steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORDWISE_NORMALIZERS
        and steps[:1] == [_WORDWISE_SPLIT]
        and all(step["type"] == "ByteLevel" for step in steps[1:])
        and bool(config["model"].get("end_of_word_suffix"))
        and not config["model"].get("dropout")
        and not any(
            token["single_word"]
            or set(token["content"]) & set(" \t\n\v\f\r" + _PUNCTUATION)
            for token in config["added_tokens"]
        )
    )


def _split_at_punctuation(words: Words) -> Words:
    """Split words where punctuation follows a Latin letter, greatly reducing their cardinality."""
    data = np.frombuffer(words.data, np.uint8)
    punct_positions = np.flatnonzero(
        np.frombuffer(words.data.translate(_IS_PUNCTUATION), bool)
    )
    prev_bytes = data[punct_positions - 1] | 0x20
    # UTF-8 sequences with lead byte 0xC3 are letters, except the multiplication and division signs.
    is_accented = (data[punct_positions - 2] == 0xC3) & (prev_bytes != 0xB7)
    split_points = punct_positions[
        ((prev_bytes >= ord("a")) & (prev_bytes <= ord("z"))) | is_accented
    ]
    insert_idx = np.searchsorted(words.starts, split_points)
    starts = np.insert(words.starts, insert_idx, split_points)
    ends = np.insert(words.ends, insert_idx - 1, split_points)
    return replace(words, starts=starts, ends=ends)
