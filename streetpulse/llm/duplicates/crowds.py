"""Source lookup for hot probes: skewed join keys with too many candidates for a pairwise join.

Candidates with the same words around the probe are deduplicated, keeping the earliest. The rest are
split into tiles of bounded size, each with an inverted n-gram index. A passage looks up its n-grams
from rarest to most frequent in the tile (prefix filtering). Candidates not yet retrieved contain
none of the n-grams looked up so far, so the search stops once too few remain for a match. No source
is missed, and every pair is verified within its tile.
"""

from collections.abc import Iterator
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_if,
    expr,
    struct,
    when,
)

from streetpulse.llm.common.arrays import (
    distinct,
    parent_indices,
    concat_ranges,
    unpack_binary_array,
)
from streetpulse.llm.common.corpus import KeySummary, rows_per_shuffle_partition
from streetpulse.llm.common.tasks import iter_sorted_groups
from streetpulse.llm.common.words import ngram_hashes, ngrams_by_text
from streetpulse.llm.duplicates.compact_windows import (
    SLACK_WORDS,
    WORD_DTYPE,
    PassageMatchConfig,
    PassageVerifier,
)
from streetpulse.settings import ROWS_PER_KEY
from streetpulse.workspace import write_scratch_table

# Approximate row limit for each side of a tile: a ``block`` of candidates and a ``lot`` of queries.
_ROWS_PER_SIDE = 4_096
# Number of blocks searched in the first round, and its growth per round for unresolved queries.
_BLOCK_GROWTH_FACTOR = 16
_POSTINGS_PER_BATCH = 64
_TILE_KEYS = ["probe", "block", "lot"]
_QUERY_COLUMNS = ["doc_id", "place", "first", "end"]
_MATCH_COLUMNS = [
    *_QUERY_COLUMNS,
    "source_id",
    "origin",
    "run_first",
    "run_end",
    "starts_left",
]


def find_hot_probe_sources(
    queries: DataFrame,
    candidates: DataFrame,
    spans: DataFrame,
    match: PassageMatchConfig,
) -> DataFrame:
    """Return the ``source_id`` and ``origin`` of candidates that match passages in ``queries``.

    Both ``queries`` and ``candidates`` have a ``probe`` key and its position (``place``) in a span
    (``stretch``) of ``doc_id``. For a query, ``set_size`` is the maximum n-gram set size of its
    source. For a candidate, it is the candidate's minimum set size.
    """
    excerpts = _with_excerpts(
        queries.unionByName(candidates, allowMissingColumns=True), spans, match
    )
    query_key = when(col("first").isNotNull(), struct(*_QUERY_COLUMNS)).alias("asker")
    grouped = excerpts.groupBy("probe", "set_size", "lead", "words", query_key)
    excerpts = write_scratch_table(
        grouped.agg(F.min(struct("doc_id", "place")).alias("earliest")).select(
            "probe",
            "set_size",
            "lead",
            "words",
            "earliest.*",
            "asker.first",
            "asker.end",
        )
    )
    spark = excerpts.sparkSession
    rows_per_side = min(
        rows_per_shuffle_partition(spark, excerpts.count()),
        ROWS_PER_KEY.of(spark),
        _ROWS_PER_SIDE,
    )
    tile_aggs = {
        "blocks": ceil(count_if(col("first").isNull()) / rows_per_side),
        "lots": ceil(count("first") / rows_per_side),
    }
    matches, block_start = [], 0
    while True:
        block_end = max(block_start, 1) * _BLOCK_GROWTH_FACTOR
        hot_keys = KeySummary.of(
            excerpts, "probe", tile_aggs, f"blocks > {block_start} AND lots > 0"
        )
        matches.append(
            write_scratch_table(
                _search_blocks(excerpts, hot_keys, range(block_start, block_end), match)
            )
        )
        if hot_keys.table.filter(col("blocks") > block_end).isEmpty():
            break
        resolved = matches[-1].filter("starts_left = 0").select(*_QUERY_COLUMNS)
        excerpts = excerpts.join(resolved, _QUERY_COLUMNS, "left_anti")
        block_start = block_end
    matches_by_run = reduce(DataFrame.union, matches).groupBy(
        *_QUERY_COLUMNS, "run_first", "run_end"
    )
    earliest = F.min(struct("source_id", "origin")).alias("earliest")
    return matches_by_run.agg(earliest).select(*_QUERY_COLUMNS, "earliest.*")


def _with_excerpts(
    df: DataFrame, spans: DataFrame, match: PassageMatchConfig
) -> DataFrame:
    """Add the context ``words`` needed to compare at ``place``, and how many precede it (``lead``)."""
    radius = match.width - 1 + 2 * match.margin + SLACK_WORDS
    word_bytes = WORD_DTYPE.itemsize
    row_list = collect_list(struct(*df.columns))
    rows_by_span = df.groupBy("doc_id", "stretch").agg(row_list.alias("rows"))
    start_expr = "(place - stretch - lead)"
    length_expr = f"(lead + {radius + match.ngram_words})"
    excerpt_expr = f"substring(words, int({start_expr} * {word_bytes} + 1), int({length_expr} * {word_bytes}))"
    return (
        spans.selectExpr("doc_id", "first AS stretch", "words")
        .join(rows_by_span, ["doc_id", "stretch"])
        .selectExpr("words", "inline(rows)")
        .withColumn("lead", expr(f"least(place - stretch, {radius})"))
        .withColumn("words", expr(excerpt_expr))
    )


def _search_blocks(
    excerpts: DataFrame,
    hot_keys: KeySummary,
    block_range: range,
    match: PassageMatchConfig,
) -> DataFrame:
    salt_expr = "array(pmod(xxhash64(doc_id, place), {}))".format
    blocks_expr = (
        f"sequence({block_range.start}, least(blocks, {block_range.stop}) - 1)"
    )
    return (
        hot_keys.join(excerpts, "doc_id", "place")
        .selectExpr(
            "*",
            f"explode(if(first IS NULL, {salt_expr('blocks')}, {blocks_expr})) AS block",
        )
        .filter(col("block").between(block_range.start, block_range.stop - 1))
        .selectExpr(
            "*",
            f"explode(if(first IS NULL, sequence(0, lots - 1), {salt_expr('lots')})) AS lot",
        )
        .drop("key_rows", "blocks", "lots")
        .repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "doc_id", "place")
        .mapInArrow(
            partial(_search_tiles, match=match),
            ", ".join(f"{name} bigint" for name in _MATCH_COLUMNS),
        )
    )


def _search_tiles(
    batches: Iterator[pa.RecordBatch], match: PassageMatchConfig
) -> Iterator[pa.RecordBatch]:
    for tile in iter_sorted_groups(batches, _TILE_KEYS):
        search = cache(ExcerptIndex(tile.filter(tile["first"].is_null()), match).search)
        matches = []
        queries = tile.filter(tile["first"].is_valid())
        for row in queries.select(
            [*_QUERY_COLUMNS, "words", "lead", "set_size"]
        ).to_pylist():
            doc_id, position, first, end, words, probe_offset, max_set_size = (
                row.values()
            )
            excerpt_start = position - probe_offset
            sources = search(
                doc_id,
                words,
                probe_offset,
                first - excerpt_start,
                end - excerpt_start,
                max_set_size,
            )
            matches += [(doc_id, position, first, end, *source) for source in sources]
        if matches:
            yield pa.record_batch(
                [*np.array(matches, dtype=np.int64).T], _MATCH_COLUMNS
            )


class ExcerptIndex:
    """An inverted n-gram index over the candidate excerpts of one probe, ordered by ``doc_id``."""

    def __init__(self, candidates: pa.RecordBatch, match: PassageMatchConfig) -> None:
        self._match = match
        self._ids, self._places, self._leads, self._sizes = (
            candidates[name].to_numpy()
            for name in ("doc_id", "place", "lead", "set_size")
        )
        words = unpack_binary_array(candidates["words"], WORD_DTYPE)
        self._ngrams, self._offsets = ngrams_by_text(*words, match.ngram_words)
        self._vocabulary, ngram_ids = np.unique(self._ngrams, return_inverse=True)
        self._postings = distinct(
            ngram_ids << 32 | parent_indices(np.diff(self._offsets))
        )

    def search(
        self,
        doc_id: int,
        words: bytes,
        probe_offset: int,
        first: int,
        end: int,
        max_set_size: int,
    ) -> list[tuple[int, ...]]:
        """Find matches in earlier documents for an excerpt's passages starting in ``[first, end)``.

        Each result has the source's id and position, the bounds of the matched run, and the number
        of starts still unmatched.
        """
        unvisited = self._sizes[: self._ids.searchsorted(doc_id)] <= max_set_size
        if not unvisited.any():
            return []
        match, sources = self._match, []
        ngrams = ngram_hashes(np.frombuffer(words, WORD_DTYPE), match.ngram_words)
        verifier = PassageVerifier(ngrams, match)
        unmatched = np.zeros(len(ngrams) - match.width + 1, bool)
        unmatched[first:end] = True
        low = max(first - match.margin, 0)
        high = min(end + match.margin, len(unmatched))
        for candidate in self._promising(ngrams, verifier, unmatched, unvisited):
            shift = int(self._leads[candidate]) - probe_offset
            start = max(low + shift - SLACK_WORDS, 0)
            length = max(high + shift - start, 1) + match.width - 1 + SLACK_WORDS
            candidate_ngrams = self._ngrams[
                self._offsets[candidate] : self._offsets[candidate + 1]
            ][start:]
            for run in verifier.compare(
                low, high, candidate_ngrams[:length], shift - start
            )[1]:
                if unmatched[slice(*run)].any():
                    unmatched[slice(*run)] = False
                    sources.append(
                        (
                            self._ids[candidate],
                            self._places[candidate],
                            *run,
                            unmatched.sum(),
                        )
                    )
            if not unmatched.any():
                break
        return sources

    def _promising(
        self,
        ngrams: np.ndarray,
        verifier: PassageVerifier,
        unmatched: np.ndarray,
        unvisited: np.ndarray,
    ) -> Iterator[int]:
        """Yield the ``unvisited`` candidates that share enough n-grams with an ``unmatched`` passage."""
        ngram_ids = self._vocabulary.searchsorted(ngrams)
        ngram_ids[self._vocabulary.take(ngram_ids, mode="clip") != ngrams] = len(
            self._vocabulary
        )
        keys = ngram_ids << 32
        posting_starts = self._postings.searchsorted(keys)
        doc_freq = self._postings.searchsorted(keys | len(unvisited)) - posting_starts
        freq_cutoff = 0
        while len(pending := np.flatnonzero(unvisited)):
            may_be_shared = doc_freq > freq_cutoff
            starts = verifier.possible_starts(may_be_shared, self._sizes[pending].min())
            if not unmatched[starts].any():
                return
            freq_cutoff = 2 * doc_freq[may_be_shared].min()
            if freq_cutoff < len(pending):
                is_rare = may_be_shared & (doc_freq <= freq_cutoff)
                pending = distinct(
                    self._postings[
                        concat_ranges(posting_starts[is_rare], doc_freq[is_rare])
                    ]
                    & 0xFFFFFFFF
                )
                pending = pending[unvisited[pending]]
            unvisited[pending] = False
            for offset in range(0, len(pending), _POSTINGS_PER_BATCH):
                batch = pending[offset : offset + _POSTINGS_PER_BATCH]
                lookup_keys = keys | batch[:, None]
                is_shared = (
                    self._postings.take(
                        self._postings.searchsorted(lookup_keys), mode="clip"
                    )
                    == lookup_keys
                )
                is_possible = verifier.possible_for_each(is_shared, self._sizes[batch])
                for row in np.flatnonzero((is_possible & unmatched).any(axis=1)):
                    if unmatched[is_possible[row]].any():
                        yield batch[row]
                if not unmatched[starts].any():
                    return
