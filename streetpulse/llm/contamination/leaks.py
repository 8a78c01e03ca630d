"""Benchmark decontamination by latent semantic retrieval.

Makes three passes over the corpus, none of which shuffles text: compute the IDF, fit the latent
space, and score every corpus passage against every benchmark passage in that space. Candidates are
then verified against the surrounding words. A short quote may not make its passage similar enough,
so quotes are also looked up by hash. A large benchmark is partitioned, with a separate latent
space for each partition.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    make_valid_utf8,
    nvl,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from streetpulse.llm.common.corpus import IdSet, text_or_empty
from streetpulse.llm.common.tasks import broadcast_model, split_batches
from streetpulse.llm.contamination.evidence import Item, LeakRules, QuoteIndex
from streetpulse.llm.contamination.latent import (
    PASSAGE_WORDS,
    SvdConfig,
    Passages,
    TermWeights,
    TfIdfMatrix,
    compute_idf,
    fit_latent_basis,
)
from streetpulse.workspace import write_scratch_table

_COSINES_PER_BATCH = 1 << 18
_LEAK_SCHEMA = pa.schema(
    {
        "row_key": pa.int64(),
        "item_id": pa.int64(),
        "cosine": pa.float64(),
        "first_word": pa.int64(),
        "lcs_share": pa.float64(),
        "quoted": pa.bool_(),
        "answer_found": pa.bool_(),
    }
)


@dataclass(frozen=True)
class RetrievalConfig:
    """Leak detection settings. Each benchmark partition has about ``part_chars`` characters.

    A passage is a candidate if its cosine similarity is at least ``min_cosine``. A short item
    cannot fill a passage, so its threshold is scaled down by the ratio of their norms. A quote of
    ``rules.quoted_words`` consecutive words from an item is a candidate regardless of similarity.
    """

    min_cosine: float = 0.35
    part_chars: int = 400_000
    decomposition: SvdConfig = SvdConfig()
    rules: LeakRules = LeakRules()


def contamination_report(
    documents: DataFrame,
    benchmark: DataFrame,
    config: RetrievalConfig = RetrievalConfig(),
) -> DataFrame:
    """Return the ``doc_id``, a ``contaminated`` flag and the ``leaks`` of each input row.

    ``benchmark`` has an integer ``item_id``, a ``text`` and optionally an ``answer``. Case and
    ASCII punctuation are ignored. Each leak has the ``item_id``, the best passage's ``cosine``
    similarity, the zero-based ``first_word``, the fraction of the item's words matched in order
    (``lcs_share``), and flags for a long quote (``quoted``) and the answer (``answer_found``).

    Null or empty texts are never flagged, and an empty benchmark flags nothing. Null and very
    short items match nothing, and duplicate items count once. Each row of ``documents`` is checked
    independently, so null and duplicate ids pass through.
    """
    leaks = sort_array(collect_set(struct(*_LEAK_SCHEMA.names[1:]))).alias("leaks")
    leaks_by_row = (
        _find_leaks(documents, benchmark, config).groupBy("row_key").agg(leaks)
    )
    joined = documents.select("doc_id", _row_key().alias("row_key")).join(
        leaks_by_row, "row_key", "left"
    )
    return joined.selectExpr(
        "doc_id", "leaks IS NOT NULL AS contaminated", "nvl(leaks, array()) AS leaks"
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: RetrievalConfig = RetrievalConfig(),
) -> DataFrame:
    """Drop the rows that ``contamination_report`` would flag, leaving the rest unchanged."""
    contaminated_keys = IdSet(
        _find_leaks(documents, benchmark, config).select("row_key")
    )
    return contaminated_keys.drop(documents, _row_key())


class BenchmarkIndex:
    """A search index over one benchmark partition, with passages embedded in the latent space."""

    def __init__(
        self,
        items: pa.Table,
        texts: DataFrame,
        idf: np.ndarray,
        config: RetrievalConfig,
    ) -> None:
        self._ids = items["item_id"].to_pylist()
        self._min_cosine = config.min_cosine
        self._queries, answers = (
            Passages(items[name].combine_chunks()) for name in ("text", "answer")
        )
        self._weights = TermWeights(idf, self._queries)
        self._items = [
            Item(
                words,
                self._weights.of_words(words),
                answers.words_of(item_idx),
                config.rules,
            )
            for item_idx, words in enumerate(
                map(self._queries.words_of, range(len(items)))
            )
        ]
        self._quotes = QuoteIndex(
            self._queries.words, self._queries.offsets, config.rules.quoted_words
        )
        self._basis = fit_latent_basis(
            texts, self._queries, self._weights, config.decomposition
        )
        matrix = TfIdfMatrix(self._queries, self._weights)
        embeddings = matrix.times(self._basis)
        # Scale so that each query has cosine 1 with itself, regardless of projection loss.
        self._directions = (
            embeddings / (embeddings**2).sum(axis=1, keepdims=True).clip(1e-12)
        ).T
        self._query_norms = matrix.norms

    def leaks(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Find the leaks in a batch with ``row_key`` and ``text`` columns."""
        passages = Passages(batch["text"])
        row_keys = batch["row_key"].to_pylist()
        rows = []
        for (text_idx, item_idx), spans in self._stretches(passages).items():
            for first, end, cosine in _merge_spans(spans):
                if evidence := self._items[item_idx].evidence_in(
                    passages.words_of(text_idx)[first:end]
                ):
                    evidence = evidence._replace(first_word=first + evidence.first_word)
                    values = (
                        row_keys[text_idx],
                        self._ids[item_idx],
                        round(min(cosine, 1), 2),
                        *evidence,
                    )
                    rows.append(dict(zip(_LEAK_SCHEMA.names, values)))
        return pa.RecordBatch.from_pylist(rows, _LEAK_SCHEMA)

    def _stretches(self, passages: Passages) -> dict[tuple[int, int], list[tuple]]:
        """Return candidate word spans around similar passages and quotes, keyed by (text, item)."""
        matrix = TfIdfMatrix(passages, self._weights)
        spans = defaultdict(list)
        embeddings = matrix.times(self._basis)
        similar_pairs = (
            (
                passage,
                query,
                passages.first_word[passage] - self._queries.first_word[query],
                cosine,
            )
            for passage, query, cosine in self._close_pairs(matrix, embeddings)
        )
        for passage, query, start, cosine in chain(
            similar_pairs, self._quoting_pairs(passages, embeddings)
        ):
            item_idx = self._queries.text[query]
            start = int(start)
            item = self._items[item_idx]
            end = start + len(item.words) + len(item.answer) + PASSAGE_WORDS
            first = max(start - PASSAGE_WORDS, 0)
            spans[passages.text[passage], item_idx].append((first, end, cosine))
        return spans

    def _quoting_pairs(
        self, passages: Passages, embeddings: np.ndarray
    ) -> Iterator[tuple]:
        """Yield the passage, query, implied item start and cosine similarity of each quote."""
        text_idx, text_pos, item_idx, item_pos = self._quotes.quotes(
            passages.words, passages.offsets
        )
        passage_idx = passages.holding(text_idx, text_pos)
        query_idx = self._queries.holding(item_idx, item_pos)
        for passage, query, start in zip(passage_idx, query_idx, text_pos - item_pos):
            yield passage, query, start, float(
                embeddings[passage] @ self._directions[:, query]
            )

    def _close_pairs(
        self, matrix: TfIdfMatrix, embeddings: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        num_queries = len(self._query_norms)
        step = max(_COSINES_PER_BATCH // num_queries, 1)
        for start in range(0, len(embeddings), step):
            cosines = embeddings[start : start + step] @ self._directions
            norms = matrix.norms[start : start + step]
            min_thresholds = self._limit(self._query_norms, norms.max())
            passage, query = np.divmod(
                np.flatnonzero(cosines >= min_thresholds), num_queries
            )
            cosine = cosines[passage, query]
            is_similar = cosine >= self._limit(self._query_norms[query], norms[passage])
            yield from zip(
                start + passage[is_similar],
                query[is_similar],
                cosine[is_similar].tolist(),
            )

    def _limit(self, query_norms: np.ndarray, passage_norms: np.ndarray) -> np.ndarray:
        return self._min_cosine * np.minimum(query_norms / passage_norms, 1)


def _row_key() -> Column:
    return xxhash64("doc_id", text_or_empty())


def _find_leaks(
    documents: DataFrame, benchmark: DataFrame, config: RetrievalConfig
) -> DataFrame:
    spark = documents.sparkSession
    schema = from_arrow_schema(_LEAK_SCHEMA)
    texts = documents.select(_row_key().alias("row_key"), text_or_empty().alias("text"))
    idf = compute_idf(texts)
    leaks = spark.createDataFrame(_LEAK_SCHEMA.empty_table())
    for items in _partition_benchmark(benchmark, config):
        broadcast = broadcast_model(spark, BenchmarkIndex(items, texts, idf, config))
        new_leaks = texts.mapInArrow(
            lambda batches: map(broadcast.value.leaks, split_batches(batches)), schema
        )
        leaks = leaks.union(write_scratch_table(new_leaks))
        broadcast.unpersist()
    return leaks


def _partition_benchmark(
    benchmark: DataFrame, config: RetrievalConfig
) -> Iterator[pa.Table]:
    """Hash-partition the items and collect one partition at a time, skipping very short items."""
    answer = col("answer") if "answer" in benchmark.columns else lit(None)
    items = benchmark.select(
        col("item_id").cast("bigint").alias("item_id"),
        text_or_empty().alias("text"),
        nvl(make_valid_utf8(answer.cast("string")), lit("")).alias("answer"),
    )
    total_chars = items.selectExpr("sum(length(text) + length(answer))").first()[0] or 0
    num_partitions = ceil(total_chars / config.part_chars)
    for partition_id in range(num_partitions):
        partition = items.where(
            f"text != '' AND pmod(xxhash64(*), {num_partitions}) = {partition_id}"
        ).distinct()
        table = partition.toArrow().sort_by(
            [(name, "ascending") for name in items.columns]
        )
        word_counts = np.diff(Passages(table["text"].combine_chunks()).offsets)
        if len(table := table.filter(word_counts >= config.rules.min_item_words)):
            yield table


def _merge_spans(spans: list[tuple[int, int, float]]) -> list[tuple[int, int, float]]:
    """Merge overlapping spans, keeping the highest cosine similarity for each."""
    merged = []
    for first, end, cosine in sorted(spans):
        if merged and first <= merged[-1][1]:
            first, prev_end, prev_cosine = merged.pop()
            end = max(end, prev_end)
            cosine = max(cosine, prev_cosine)
        merged.append((first, end, cosine))
    return merged
