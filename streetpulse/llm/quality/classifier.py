"""Train a document quality classifier on labels and score a corpus in one shuffle-free pass."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from streetpulse.llm.common.arrays import list_array
from streetpulse.llm.common.corpus import (
    select_id_and_text,
    deduplicate_by_key,
    text_or_empty,
)
from streetpulse.llm.common.tasks import make_text_udf
from streetpulse.llm.quality.boosting import BoostingConfig, Forest, fit_forest
from streetpulse.llm.quality.statistics import statistics_matrix

# Minimum score (inclusive) for a document to be accepted.
MIN_SCORE = 0.7


@dataclass(frozen=True)
class QualityClassifier:
    """Scores document quality from 0 to 1 using only the text. Null texts are treated as empty."""

    forest: Forest

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        sample_rows: int = 50_000,
        config: BoostingConfig = BoostingConfig(),
    ) -> "QualityClassifier":
        """Train on ``labels``, which map each ``doc_id`` to a ``quality`` of 0 or 1.

        At most ``sample_rows`` labelled documents are sampled by id hash. Null ids and other label
        values are ignored. Rows are deduplicated by id, keeping the minimum label and the maximum
        text. If no document is labelled 0, every text scores 1.
        """
        texts = select_id_and_text(documents)
        valid_labels = (
            labels.filter(col("quality").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.min("quality").cast("int").alias("quality"))
            .join(texts.select("doc_id").distinct(), "doc_id")
        )
        sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
            sample_rows
        )
        features = make_text_udf(_compute_feature_vectors, "array<float>")(
            "text"
        ).alias("statistics")
        labelled = deduplicate_by_key(texts).join(broadcast(sampled_labels), "doc_id")
        train_table = (
            labelled.select("doc_id", "quality", features).toArrow().sort_by("doc_id")
        )
        feature_matrix = np.array(list(train_table["statistics"].to_numpy()))
        return cls(
            fit_forest(feature_matrix, train_table["quality"].to_numpy(), config)
        )

    def score(self) -> Column:
        """Return a column with the probability that each row's ``text`` has quality 1."""

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(self.forest.probabilities(statistics_matrix(texts)))

        return make_text_udf(score_batch, "double")(text_or_empty())

    def accepted(self, documents: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
        """Return rows scoring at least ``min_score``, unchanged. Rows are scored independently."""
        return documents.filter(self.score() >= min_score)


def _compute_feature_vectors(texts: pa.Array) -> pa.Array:
    matrix = statistics_matrix(texts)
    return list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())
