"""Exact top-k search by inner product, with exhaustive term-at-a-time accumulation."""

from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from streetpulse.llm.common.arrays import parent_indices, run_offsets
from streetpulse.llm.common.corpus import deduplicate_by_key
from streetpulse.operators.ranking import top_n_per_group

# Number of queries scored together, chosen so that the score array fits in the CPU cache.
_QUERIES_PER_BATCH = 32
_HIT_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("query_id", "vec_id", "score")]
)


def quantise(vector: Column, scale: int = 256) -> Column:
    """Convert a dense vector to sparse ``terms``: indices and nonzero weights floor(scale * x).

    Returns null if the vector is null, contains a null or non-finite component, or has a squared
    norm that exceeds 63 bits. Inner products between the remaining vectors cannot overflow.
    """
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    squared_norm_bound = aggregate(
        scaled, lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) ** 2
    )
    terms = transform(
        scaled, lambda x, i: struct(i.alias("term"), floor(x).alias("weight"))
    )
    return when(
        squared_norm_bound < 2.0**63,
        F.filter(terms, lambda entry: entry["weight"] != 0),
    )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    queries_per_block: int = 8_192,
    candidates_per_block: int = 8_192,
) -> DataFrame:
    """Find each query's top ``k`` candidates by inner product, excluding the query's own id.

    Both inputs have ``vec_id`` and ``terms``: an array of distinct integer ``term``s, each with an
    integer ``weight``. Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. Ties are
    broken by ascending id. A candidate with no matching terms scores 0 and is still ranked.

    Both inputs are hash-partitioned into blocks of roughly the given sizes, and every pair of query
    and candidate blocks is cogrouped and searched in a task. Nothing is broadcast or collected, and
    each block pair emits at most ``k`` rows per query.

    Rows with a null id or null terms are dropped, and rows are deduplicated by id, keeping the
    maximum ``terms``. Fewer than ``k`` candidates yield fewer rows, and empty input yields none.
    """
    queries, num_query_blocks = _assign_blocks(
        queries, queries_per_block, "query_block"
    )
    candidates, num_candidate_blocks = _assign_blocks(
        candidates, candidates_per_block, "candidate_block"
    )
    block_keys = "query_block", "candidate_block"
    query_groups = queries.withColumn(
        "candidate_block", _explode_block_ids(num_candidate_blocks)
    ).groupBy(*block_keys)
    candidate_groups = candidates.withColumn(
        "query_block", _explode_block_ids(num_query_blocks)
    ).groupBy(*block_keys)

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _search_block(query_block, candidate_block.sort_by("vec_id"), k)

    hits = query_groups.cogroup(candidate_groups).applyInArrow(
        search, "query_id long, vec_id long, score long"
    )
    top_hits = top_n_per_group(hits, ["query_id"], [desc("score"), "vec_id"], k)
    return top_hits.select("query_id", col("place").alias("rank"), "vec_id", "score")


def _assign_blocks(
    vectors: DataFrame, block_size: int, block_col: str
) -> tuple[DataFrame, int]:
    # Re-alias the columns so the same DataFrame can be used on both sides of the cogroup.
    aliased = vectors.selectExpr("bigint(vec_id) AS vec_id", "terms AS terms").dropna(
        subset="vec_id"
    )
    num_blocks = max(ceil(aliased.count() / block_size), 1)
    block_id = pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int")
    valid_vectors = deduplicate_by_key(aliased, "vec_id", "terms").filter(
        "terms IS NOT NULL"
    )
    return valid_vectors.withColumn(block_col, block_id), num_blocks


def _explode_block_ids(num_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(num_blocks - 1)))


class _InvertedIndex:
    """Maps each term to its postings: the rows that contain it and their weights."""

    def __init__(self, vectors: pa.Table) -> None:
        term_lists = vectors["terms"].combine_chunks()
        terms, weights = (
            term_lists.flatten().field(name).to_numpy() for name in ("term", "weight")
        )
        rows, order = parent_indices(term_lists.value_lengths().to_numpy()), np.argsort(
            terms, kind="stable"
        )
        # By Cauchy-Schwarz, an inner product fits in int32 if both squared norms do.
        fits_int32 = (
            np.bincount(rows, weights.astype(float) ** 2).max(initial=0) < 2**31 - 1
        )
        self.dtype = np.dtype(np.int32 if fits_int32 else np.int64)
        self.ids = vectors["vec_id"].to_numpy()
        terms, rows, weights = (
            terms[order],
            rows[order],
            weights[order].astype(self.dtype),
        )
        runs = pairwise(run_offsets(terms))
        self.by_term = {
            terms[start]: (rows[start:end], weights[start:end]) for start, end in runs
        }


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    if not len(queries) or not len(candidates):
        return _HIT_SCHEMA.empty_table()
    search_batch = partial(_select_top_k, index=_InvertedIndex(candidates), k=k)
    starts = range(0, len(queries), _QUERIES_PER_BATCH)
    return pa.concat_tables(
        search_batch(_InvertedIndex(queries.slice(start, _QUERIES_PER_BATCH)))
        for start in starts
    )


def _accumulate_scores(queries: _InvertedIndex, index: _InvertedIndex) -> np.ndarray:
    """Scatter each query term's weighted postings into a dense score matrix, one row per query."""
    score_dtype = np.result_type(index.dtype, queries.dtype)
    scores = np.zeros((len(index.ids), len(queries.ids)), score_dtype)
    for term in queries.by_term.keys() & index.by_term.keys():
        (query_rows, query_weights), (rows, weights) = (
            queries.by_term[term],
            index.by_term[term],
        )
        if 4 * len(query_rows) < len(queries.ids):
            scores[np.ix_(rows, query_rows)] += np.outer(weights, query_weights)
        else:
            # When many queries have the term, adding whole rows is several times faster.
            dense_weights = np.zeros(len(queries.ids), scores.dtype)
            dense_weights[query_rows] = query_weights
            scores[rows] += np.outer(weights, dense_weights)
    return np.ascontiguousarray(scores.T)


def _select_top_k(queries: _InvertedIndex, index: _InvertedIndex, k: int) -> pa.Table:
    """Select each query's top ``k`` hits with ``np.partition``.

    ``index`` is sorted by id, so taking the first of any tied scores selects the smallest ids.
    """
    scores = _accumulate_scores(queries, index)
    is_self = queries.ids[:, None] == index.ids
    scores[is_self] = np.iinfo(scores.dtype).min
    k = min(k, len(index.ids))
    kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
    is_above = scores > kth_score
    is_tied = scores == kth_score
    remaining_slots = k - is_above.sum(axis=1, keepdims=True)
    query_rows, rows = np.nonzero(
        (is_above | is_tied & (is_tied.cumsum(axis=1) <= remaining_slots)) & ~is_self
    )
    return pa.table(
        [queries.ids[query_rows], index.ids[rows], scores[query_rows, rows]],
        schema=_HIT_SCHEMA,
    )
