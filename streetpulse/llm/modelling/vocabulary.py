"""Exact corpus token counts and the token classes used by the class-factored language model."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from streetpulse.llm.common.arrays import lookup_indices
from streetpulse.llm.common.tasks import split_batches
from streetpulse.llm.common.words import split_words

# The end-of-text token, appended to every text. Its value is also its class id.
END_TOKEN = 0

_NUM_ONSETS = 1 << 16
_SLICES_PER_COUNT = 12


class Tokens(NamedTuple):
    """Hashes and two-byte prefixes (``onsets``) of each text's words, followed by ``END_TOKEN``."""

    hashes: np.ndarray
    onsets: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        words = split_words(texts)
        data = np.frombuffer(words.data.lower(), np.uint8)
        offsets = words.offsets
        second_bytes = np.where(
            words.ends - words.starts > 1, data[words.starts + 1], 0
        )
        onsets = data[words.starts].astype(np.int32) << 8 | second_bytes
        return cls(
            np.insert(words.hashes().view(np.int64), offsets[1:], END_TOKEN),
            np.insert(onsets, offsets[1:], 0),
            offsets + np.arange(len(offsets)),
        )


def count_tokens(texts: DataFrame) -> DataFrame:
    """Return ``token``, ``onset`` and ``count`` for each distinct token in the ``text`` column."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_batches = (Tokens.of(batch["text"]) for batch in split_batches(batches))
        for chunk in batched(token_batches, _SLICES_PER_COUNT):
            encoded = pa.array(
                np.concatenate([tokens.hashes for tokens in chunk])
            ).dictionary_encode()
            indices = encoded.indices.to_numpy()
            onsets = np.empty(len(encoded.dictionary), np.int32)
            onsets[indices] = np.concatenate([tokens.onsets for tokens in chunk])
            yield pa.record_batch(
                {
                    "token": encoded.dictionary,
                    "onset": onsets,
                    "count": np.bincount(indices),
                }
            )

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "token bigint, onset int, count bigint"
    )
    return partial_counts.groupBy("token").agg(
        F.min("onset").alias("onset"), F.sum("count").alias("count")
    )


def get_most_frequent_tokens(counts: DataFrame, limit: int) -> pa.Table:
    """Collect at most ``limit`` rows of ``counts``, most frequent first.

    The count threshold is a power of two, and every token that meets it is included.
    """
    histogram = counts.groupBy(length(F.bin("count"))).count().collect()
    min_count, running_total = 1, 0
    for bit_length, num_tokens in sorted(histogram, reverse=True):
        running_total += num_tokens
        if running_total > limit:
            min_count = 1 << bit_length
            break
    top_tokens = counts.filter(col("count") >= min_count).toArrow()
    return top_tokens.sort_by([("count", "descending"), ("token", "ascending")])


@dataclass(frozen=True)
class TokenClasses:
    """A mapping from tokens to classes.

    ``END_TOKEN`` and the most frequent ``words`` each have their own class; other tokens are
    grouped by onset (two-byte prefix). Within its class, a token with count ``c`` has probability
    ``(c + 1) / masses[class]``. An onset class's mass includes one pseudocount for unseen tokens.
    """

    words: np.ndarray
    class_of_onset: np.ndarray
    masses: np.ndarray

    @classmethod
    def choose(
        cls,
        top_tokens: pa.Table,
        onset_stats: pa.Table,
        max_words: int,
        max_onsets: int,
    ) -> "TokenClasses":
        """Build classes from the most frequent tokens and the ``mass`` of each onset."""
        tokens = top_tokens["token"].to_numpy()
        counts = top_tokens["count"].to_numpy()
        word_indices = np.flatnonzero(tokens != END_TOKEN)[:max_words]
        onset_masses = np.zeros(_NUM_ONSETS)
        onset_masses[onset_stats["onset"].to_numpy()] = onset_stats["mass"].to_numpy()
        np.subtract.at(
            onset_masses,
            top_tokens["onset"].to_numpy()[word_indices],
            counts[word_indices] + 1,
        )

        first_onset_class = len(word_indices) + 1
        top_onsets = np.argsort(-onset_masses, kind="stable")[
            : min(max_onsets, (onset_masses > 0).sum())
        ]
        class_of_onset = np.full(
            _NUM_ONSETS, first_onset_class + len(top_onsets), dtype=np.int32
        )
        class_of_onset[top_onsets] = first_onset_class + np.arange(len(top_onsets))
        masses = np.bincount(class_of_onset, onset_masses) + 1
        masses[END_TOKEN] += onset_stats["ends"].to_numpy().sum()
        masses[1:first_onset_class] += counts[word_indices]
        return cls(
            np.insert(tokens[word_indices], 0, END_TOKEN), class_of_onset, masses
        )

    def ngrams(self, tokens: Tokens, n: int) -> np.ndarray:
        """Encode each token's class and the previous ``n - 1`` classes as a single integer.

        The context at the start of each text is padded with ``END_TOKEN``.
        """
        word_indices = lookup_indices(self.words, tokens.hashes)
        classes = np.where(
            word_indices < len(self.words),
            word_indices,
            self.class_of_onset[tokens.onsets],
        )
        ngram_ids = classes.astype(np.int64)
        lagged_classes = classes.astype(np.int64)
        for lag in range(1, n):
            lagged_classes = np.roll(lagged_classes, 1)
            lagged_classes[tokens.offsets[:-1]] = END_TOKEN
            ngram_ids += lagged_classes * len(self.masses) ** lag
        return ngram_ids
