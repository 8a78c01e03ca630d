"""A class-factored log-bilinear language model with an add-one smoothed unigram baseline.

A token's probability is P(class | previous two classes), from the neural model, times
P(token | class), from exact corpus counts. This keeps probabilities normalised for any vocabulary
size. The counts stay in a DataFrame: only those of the most frequent tokens are broadcast, and the
rare tokens in each text are looked up with a join.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from math import log, log10

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    monotonically_increasing_id,
    zeroifnull,
)

from streetpulse.llm.common.arrays import list_array, reduce_lists
from streetpulse.llm.common.corpus import select_id_and_text
from streetpulse.llm.common.tasks import broadcast_model, split_batches, sum_over_texts
from streetpulse.llm.modelling.log_bilinear import LogBilinear, NceConfig
from streetpulse.llm.modelling.vocabulary import (
    END_TOKEN,
    TokenClasses,
    Tokens,
    get_most_frequent_tokens,
    count_tokens,
)
from streetpulse.operators.skew import SkewAwareGroups
from streetpulse.workspace import write_scratch_table

_NGRAM_ORDER = 3
_CONTEXTS_PER_PRODUCT = 2_048


@dataclass(frozen=True)
class TextScorer:
    """The part of the model that is broadcast to executors. Its size is independent of the corpus."""

    classes: TokenClasses
    network: LogBilinear
    common_tokens: np.ndarray
    common_counts: np.ndarray

    @cached_property
    def class_scores(self) -> np.ndarray:
        """log10(P(last class | context) / mass of the last class) for each class n-gram."""
        num_classes = len(self.classes.masses)
        contexts = (
            np.indices((num_classes,) * (_NGRAM_ORDER - 1))
            .reshape(_NGRAM_ORDER - 1, -1)
            .T
        )
        scores = np.empty((len(contexts), num_classes))
        for start in range(0, len(contexts), _CONTEXTS_PER_PRODUCT):
            batch = slice(start, start + _CONTEXTS_PER_PRODUCT)
            scores[batch] = self.network.log_probabilities(contexts[batch]) / log(10)
        scores -= np.log10(self.classes.masses)
        return scores.ravel()

    @cached_property
    def _common(self) -> tuple[pd.Index, np.ndarray]:
        return pd.Index(self.common_tokens), np.append(
            np.log10(self.common_counts + 1.0), 0
        )

    def partial_sums(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Compute partial scores per text and list its ``rare`` tokens for a later count lookup."""
        tokens, (index, log_counts) = Tokens.of(batch["text"]), self._common
        common_indices = index.get_indexer(tokens.hashes)
        rare_positions = np.flatnonzero(common_indices < 0)
        class_log_scores = self.class_scores[self.classes.ngrams(tokens, _NGRAM_ORDER)]
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(tokens.offsets),
                "n_common": reduce_lists(common_indices >= 0, tokens.offsets),
                "common_logs": reduce_lists(log_counts[common_indices], tokens.offsets),
                "class_logs": reduce_lists(class_log_scores, tokens.offsets),
                "rare": list_array(
                    np.searchsorted(rare_positions, tokens.offsets),
                    tokens.hashes[rare_positions],
                ),
            }
        )


@dataclass(frozen=True)
class LanguageModel:
    """A word-level language model.

    Texts are split on ASCII whitespace, A-Z is lowercased, and one end token is appended per text.
    Tokens are identified by 64-bit hashes. ``train_tokens`` is the total number of training tokens,
    and ``counts`` has one row for each of the ``distinct_tokens``.
    """

    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    scorer: TextScorer

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        word_classes: int = 80,
        onset_classes: int = 78,
        broadcast_tokens: int = 1 << 19,
        config: NceConfig = NceConfig(),
    ) -> "LanguageModel":
        """Train on every token of every row in two passes. Null texts are treated as empty.

        At most ``broadcast_tokens`` token counts are collected for broadcasting. Empty input
        produces a model with an empty vocabulary.
        """
        texts = select_id_and_text(documents)
        counts = write_scratch_table(count_tokens(texts))
        aggregations = (
            F.sum("count").alias("tokens"),
            count("*").alias("distinct"),
            expr(f"sum(if(token = {END_TOKEN}, 0, count + 1)) AS mass"),
            expr(f"sum(if(token = {END_TOKEN}, count, 0)) AS ends"),
        )
        onset_stats = counts.groupBy("onset").agg(*aggregations).toArrow()
        top_tokens = get_most_frequent_tokens(counts, broadcast_tokens)
        classes = TokenClasses.choose(
            top_tokens, onset_stats, word_classes, onset_classes
        )

        def count_ngrams(ngram_counts: np.ndarray, text_batch: pa.Array) -> None:
            np.add.at(
                ngram_counts.ravel(),
                classes.ngrams(Tokens.of(text_batch), _NGRAM_ORDER),
                1.0,
            )

        ngram_counts = sum_over_texts(
            texts, count_ngrams, classes.masses.shape * _NGRAM_ORDER
        )
        network = LogBilinear.fit(ngram_counts, config)
        scorer = TextScorer(
            classes,
            network,
            top_tokens["token"].to_numpy(),
            top_tokens["count"].to_numpy(),
        )
        num_tokens, num_distinct = (
            sum(onset_stats[name].to_pylist()) for name in ("tokens", "distinct")
        )
        return cls(counts, num_tokens, num_distinct, scorer)

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` per input row.

        ``base_score`` and ``score`` are the log10 probabilities of the whole text under the
        baseline and the model. ``n_known`` counts the tokens seen in training. A null or empty text
        is a single end token. Null and duplicate ids are preserved, and empty input returns no rows.
        """
        broadcast_scorer = broadcast_model(documents.sparkSession, self.scorer)

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return map(broadcast_scorer.value.partial_sums, split_batches(batches))

        schema = """doc_id bigint, n_tokens bigint, n_common bigint,
                    common_logs double, class_logs double, rare array<bigint>"""
        partial_sums = select_id_and_text(documents).mapInArrow(
            compute_partial_sums, schema
        )
        partial_sums = write_scratch_table(
            partial_sums.withColumn("row", monotonically_increasing_id())
        )
        log_count_sum = col("common_logs") + zeroifnull("rare_logs")
        log_normaliser = log10(self.train_tokens + self.distinct_tokens + 1)
        return partial_sums.join(self._rare_sums(partial_sums), "row", "left").select(
            "doc_id",
            "n_tokens",
            (col("n_common") + zeroifnull("n_rare")).alias("n_known"),
            (log_count_sum - col("n_tokens") * log_normaliser).alias("base_score"),
            (log_count_sum + col("class_logs")).alias("score"),
        )

    def _rare_sums(self, partial_sums: DataFrame) -> DataFrame:
        """Count the rare tokens seen in training and sum their smoothed log counts, per row.

        A token that was rare in training can be a hot key in other texts, so the join is salted.
        """
        rare_tokens = partial_sums.select("row", explode("rare").alias("token"))
        joined = SkewAwareGroups(rare_tokens, ["token"]).join(
            rare_tokens, self.counts.select("token", "count")
        )
        log_count_sum = F.sum(F.log10(col("count") + 1)).alias("rare_logs")
        return joined.groupBy("row").agg(count("count").alias("n_rare"), log_count_sum)
