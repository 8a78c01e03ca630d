"""Fallback source search for passages not resolved by the first documents with their signatures.

Pairing such a passage with every document that shares a signature is quadratic in the frequency of
a common line. However, a source can miss only a few of a passage's n-grams, so it must contain one
of the rarest few, the *probes*. This prefix filter (Bayardo, Ma and Srikant, 2007) has no false
negatives, and a common line surrounded by new text gets no probe matching its other occurrences.
Probes with few postings are joined directly. Hot probes are searched in an index (see ``crowds``).
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, size, struct

from streetpulse.llm.common.arrays import (
    binary_array,
    find_covered_intervals,
    distinct,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    unpack_binary_array,
)
from streetpulse.llm.common.corpus import IdSet, KeySummary
from streetpulse.llm.common.tasks import slice_by_size
from streetpulse.llm.common.words import ngram_hashes, ngrams_by_text
from streetpulse.llm.duplicates.compact_windows import (
    SLACK_WORDS,
    WORD_DTYPE,
    GroupedIntervals,
    PassageMatchConfig,
    PassageVerifier,
    unpack_windows,
)
from streetpulse.llm.duplicates.crowds import find_hot_probe_sources
from streetpulse.workspace import write_scratch_table

_HOT_PROBE_THRESHOLD = 16
_STARTS_PER_BATCH = 4_096
_POSITIONS_PER_CANDIDATE = 256
_PROBE_COLUMNS = ["doc_id", "stretch", "probe", "largest", "place", "first", "end"]


def find_fallback_candidates(
    shared_windows: DataFrame,
    resolved_runs: DataFrame,
    load_words: Callable[[DataFrame], DataFrame],
    match: PassageMatchConfig,
) -> DataFrame:
    """Return candidates that include a source for each unresolved start position that has one.

    Only documents with shared signatures are searched. ``shared_windows`` contains the windows with
    a repeated signature, and ``resolved_runs`` the runs matched so far. ``load_words`` returns the
    word hashes for a DataFrame of document ids.
    """
    spans = write_scratch_table(
        _stretches(shared_windows, resolved_runs, load_words, match)
    )
    schema = (
        "ngram bigint, doc_id bigint, first int, place int, smallest int, open boolean"
    )
    ngrams = spans.mapInArrow(partial(_ngrams, match=match), schema)
    probes = write_scratch_table(_build_probes(spans, ngrams, match))

    postings = write_scratch_table(_find_postings(probes, ngrams, match))
    posting_counts = write_scratch_table(postings.groupBy("probe").count())
    rare_keys, hot_keys = (
        IdSet(
            posting_counts.filter(f"count {operator} {_HOT_PROBE_THRESHOLD}").select(
                "probe"
            )
        )
        for operator in ("<=", ">")
    )
    hot_matches = find_hot_probe_sources(
        hot_keys.keep(probes, "probe").withColumnRenamed("largest", "set_size"),
        hot_keys.keep(postings, "probe").withColumnRenamed("smallest", "set_size"),
        spans,
        match,
    )
    rare_matches = _join_candidate_pairs(
        rare_keys.keep(probes, "probe"), rare_keys.keep(postings, "probe")
    )
    return write_scratch_table(_candidates(rare_matches, hot_matches, probes, match))


def _listed(df: DataFrame, output_col: str, *fields: str) -> DataFrame:
    struct_list = collect_list(struct(*fields)).alias(output_col)
    return df.repartition("doc_id").groupBy("doc_id").agg(struct_list)


def _flatten_struct_lists(lists: pa.Array) -> list[np.ndarray]:
    """Flatten lists of structs into the parent row indices followed by one array per field."""
    fields = (
        field.to_numpy(zero_copy_only=False) for field in lists.flatten().flatten()
    )
    return [parent_indices(lists.value_lengths().fill_null(0).to_numpy()), *fields]


def _stretches(
    shared_windows: DataFrame,
    resolved_runs: DataFrame,
    load_words: Callable[[DataFrame], DataFrame],
    match: PassageMatchConfig,
) -> DataFrame:
    """Return word spans covering unresolved passages and passages that share their signatures.

    Each span contains the ``words`` from offset ``first``. A start position is unresolved (``open``)
    if enough of its signatures occur in earlier documents and its passage has a word outside the
    resolved passages. Spans are padded to include all the context a comparison reads.
    """
    later_docs = _listed(
        shared_windows.filter("doc_id != source_id"), "windows", "window", "signature"
    )
    later_docs = later_docs.join(
        _listed(resolved_runs, "runs", "first", "end"), "doc_id", "left"
    )
    schema = "doc_id bigint, first bigint, end bigint, signature bigint"
    unresolved = write_scratch_table(
        later_docs.mapInArrow(partial(_clip_to_unresolved_starts, match=match), schema)
    )

    relevant = IdSet(unresolved.select("signature").distinct()).keep(
        shared_windows, "signature"
    )
    relevant = _listed(relevant, "windows", "window").filter(
        size("windows") >= match.agreeing
    )
    relevant = write_scratch_table(
        relevant.join(_listed(unresolved, "open", "first", "end"), "doc_id", "left")
    )
    with_words = relevant.join(
        load_words(relevant.select("doc_id")).hint("merge"), "doc_id"
    )
    schema = "doc_id bigint, first bigint, words binary, open binary"
    return with_words.mapInArrow(partial(_extract_spans, match=match), schema)


def _clip_to_unresolved_starts(
    batches: Iterator[pa.RecordBatch], match: PassageMatchConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the intersections of windows with the unresolved start positions."""
    for batch in (
        batch[rows]
        for batch in batches
        for rows in slice_by_size(batch["windows"], 1 << 16)
    ):
        row, window, signature = _flatten_struct_lists(batch["windows"])
        first, end = (row << 32 | position for position in unpack_windows(window)[1:])
        run_row, run_first, run_end = _flatten_struct_lists(batch["runs"])
        tail = match.words - 1
        resolved_first, resolved_end = find_covered_intervals(
            run_row << 32 | run_first, run_row << 32 | run_end + tail
        )
        resolved_end -= tail
        low, high = find_covered_intervals(first, end, match.agreeing)
        low, high = find_covered_intervals(
            np.r_[low, -1, resolved_end],
            np.r_[high, resolved_first, len(batch) << 32],
            2,
        )

        first_overlap = np.searchsorted(high, first, "right")
        overlap_counts = np.searchsorted(low, end) - first_overlap
        window_idx = parent_indices(overlap_counts)
        interval_idx = concat_ranges(first_overlap, overlap_counts)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row[window_idx]),
                "first": np.maximum(first[window_idx], low[interval_idx]) & 0xFFFFFFFF,
                "end": np.minimum(end[window_idx], high[interval_idx]) & 0xFFFFFFFF,
                "signature": signature[window_idx],
            }
        )


def _extract_spans(
    batches: Iterator[pa.RecordBatch], match: PassageMatchConfig
) -> Iterator[pa.RecordBatch]:
    for batch in (
        batch[rows] for batch in batches for rows in slice_by_size(batch["words"])
    ):
        words, offsets = unpack_binary_array(batch["words"], WORD_DTYPE)
        row, first, end = _flatten_struct_lists(batch["open"])
        is_unresolved = np.zeros(len(words), dtype=np.uint8)
        is_unresolved[concat_ranges(offsets[row] + first, end - first)] = 1

        row, window = _flatten_struct_lists(batch["windows"])
        windows = GroupedIntervals([row], *unpack_windows(window)[1:])
        row, first, end = windows.joined(match.agreeing)
        padding = match.margin + SLACK_WORDS
        end = np.minimum(end + match.words - 1 + padding, np.diff(offsets)[row])
        row, first, end = GroupedIntervals(
            [row], (first - padding).clip(0), end
        ).joined()
        word_idx = concat_ranges(offsets[row] + first, end - first)
        span_offsets = lengths_to_offsets(end - first)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row),
                "first": first,
                "words": binary_array(span_offsets, words[word_idx]),
                "open": binary_array(span_offsets, is_unresolved[word_idx]),
            }
        )


def _ngrams(
    batches: Iterator[pa.RecordBatch], match: PassageMatchConfig
) -> Iterator[pa.RecordBatch]:
    """Explode spans into one row per n-gram occurrence.

    ``smallest`` is the minimum n-gram set size among the passages containing the occurrence.
    ``open`` indicates whether an unresolved passage is within the margin.
    """
    for batch in (
        batch[rows]
        for batch in batches
        for rows in slice_by_size(batch["words"], 1 << 18)
    ):
        words, word_offsets = unpack_binary_array(batch["words"], WORD_DTYPE)
        ngrams, offsets = ngrams_by_text(words, word_offsets, match.ngram_words)
        row = parent_indices(np.diff(offsets))
        position = concat_ranges(0, np.diff(offsets))
        starts = unpack_binary_array(batch["open"], np.dtype(bool))[0][
            word_offsets[row] + position
        ].nonzero()[0]
        first = batch["first"].to_numpy()[row]
        set_sizes = _count_distinct_ngrams(ngrams, match.width)
        set_sizes[position + match.width > np.diff(offsets)[row]] = match.width
        low, high = find_covered_intervals(
            starts - match.margin, starts + match.width + match.margin
        )
        low = low.clip(0)
        high = high.clip(0, len(ngrams))
        near_unresolved = np.zeros(len(ngrams), bool)
        near_unresolved[concat_ranges(low, high - low)] = True
        yield pa.record_batch(
            {
                "ngram": ngrams.view(np.int64),
                "doc_id": batch["doc_id"].take(row),
                "first": first.astype(np.int32),
                "place": (first + position).astype(np.int32),
                "smallest": _trailing_windows(set_sizes, match.width).min(axis=0),
                "open": near_unresolved,
            }
        )


def _count_distinct_ngrams(ngrams: np.ndarray, width: int) -> np.ndarray:
    """Count the distinct n-grams in the sliding window of ``width`` starting at each position."""
    order = np.argsort(ngrams, kind="stable")
    is_repeat = (np.diff(ngrams[order]) == 0) & (np.diff(order) < width)
    first = (order[1:][is_repeat] - width + 1).clip(0)
    end = order[:-1][is_repeat] + 1
    deltas = np.bincount(first, minlength=len(ngrams)) - np.bincount(
        end, minlength=len(ngrams)
    )
    return width - np.cumsum(deltas, dtype=np.int32)


def _trailing_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Return one column per value, containing that value and the ``width - 1`` preceding it."""
    return sliding_window_view(np.pad(values, (width - 1, 0), "edge"), len(values))


def _build_probes(
    spans: DataFrame, ngrams: DataFrame, match: PassageMatchConfig
) -> DataFrame:
    """Return each ``probe``, its ``place``, and the unresolved starts it covers (``first`` to ``end``)."""
    aggregations = {
        "source_id": F.min("doc_id"),
        "looped": F.min("smallest") < match.width,
    }
    ngram_stats = KeySummary.of(ngrams, "ngram", aggregations, "key_rows > 1")
    seen_ngrams = (
        ngram_stats.join(ngrams.filter("open"), "doc_id", "place")
        .filter("source_id < doc_id")
        .repartition("doc_id")
        .groupBy("doc_id", "first")
        .agg(collect_list(struct("place", "key_rows", "looped")).alias("known"))
    )
    schema = ", ".join(f"{name} bigint" for name in _PROBE_COLUMNS)
    with_words = seen_ngrams.join(spans.hint("merge"), ["doc_id", "first"])
    return with_words.mapInArrow(partial(_choose_probes, match=match), schema)


def _choose_probes(
    batches: Iterator[pa.RecordBatch], match: PassageMatchConfig
) -> Iterator[pa.RecordBatch]:
    for batch in (
        batch[rows]
        for batch in batches
        for rows in slice_by_size(batch["words"], 1 << 18)
    ):
        words, offsets = unpack_binary_array(batch["words"], WORD_DTYPE)
        is_unresolved = unpack_binary_array(batch["open"], np.dtype(bool))[0]
        doc_ids = batch["doc_id"].to_numpy()
        span_starts = batch["first"].to_numpy()
        row, position, count, repetitive_flags = _flatten_struct_lists(batch["known"])
        counts = np.zeros(len(words), dtype=np.int64)
        probe_chunks = [np.zeros((7, 0), dtype=np.int64)]
        seen_idx = offsets[row] + position - span_starts[row]
        is_repetitive = np.zeros(len(words), dtype=bool)
        counts[seen_idx], is_repetitive[seen_idx] = count, repetitive_flags
        all_ngrams = ngram_hashes(words, match.ngram_words)
        for doc_id, span_start, low, high in zip(
            doc_ids, span_starts, offsets, offsets[1:]
        ):
            span = slice(low, high - match.ngram_words + 1)
            ngrams = all_ngrams[span]
            span_counts = counts[span]
            verifier = PassageVerifier(ngrams, match)
            min_set_sizes = np.where(
                verifier.could_be_near(is_repetitive[span]), 0, match.width
            )
            starts = verifier.possible_starts(span_counts > 0, min_set_sizes)
            starts = starts[is_unresolved[low + starts]]
            if not len(starts):
                continue
            cutoffs = _frequency_cutoffs(verifier, span_counts, starts, match)
            for offset in range(0, len(starts), _STARTS_PER_BATCH):
                chunk = starts[offset : offset + _STARTS_PER_BATCH]
                rarest = _select_rarest_ngrams(
                    ngrams,
                    span_counts,
                    is_repetitive[span],
                    chunk,
                    cutoffs[chunk],
                    match,
                )
                probes = np.stack(rarest)
                span_keys = np.full_like(probes[:2], [[doc_id], [span_start]])
                probe_chunks.append(
                    [*span_keys, *probes[:2], *(span_start + probes[2:])]
                )
        yield pa.record_batch([*np.concatenate(probe_chunks, axis=1)], _PROBE_COLUMNS)


def _frequency_cutoffs(
    verifier: PassageVerifier,
    counts: np.ndarray,
    starts: np.ndarray,
    match: PassageMatchConfig,
) -> np.ndarray:
    """Compute a cutoff at each of ``starts`` such that more frequent n-grams alone cannot match.

    The guarantee applies only to non-repetitive sources.
    """
    cutoff = _HOT_PROBE_THRESHOLD
    cutoffs = np.full(len(counts), cutoff)
    while len(starts) and (is_frequent := counts > cutoff).any():
        can_match = np.zeros(len(counts), dtype=bool)
        can_match[verifier.possible_starts(is_frequent, match.width)] = True
        starts = starts[can_match[starts]]
        cutoff = 2 * counts[is_frequent].min()
        cutoffs[starts] = cutoff
    return cutoffs


def _select_rarest_ngrams(
    ngrams: np.ndarray,
    counts: np.ndarray,
    is_repetitive: np.ndarray,
    starts: np.ndarray,
    cutoffs: np.ndarray,
    match: PassageMatchConfig,
) -> tuple[np.ndarray, ...]:
    """Return the ``probe``, ``largest``, ``place``, ``first`` and ``end`` columns for ``starts``.

    ``counts`` is 0 for n-grams absent from earlier documents. A source missing all rarer n-grams
    can match only if its set size is at most ``largest``. Bitwise-inverted probes match repetitive
    sources, whose n-grams are flagged in ``is_repetitive``. Every other source contains an n-gram
    within the start's frequency cutoff, so probes above the cutoff are replaced by such n-grams
    from the margins.
    """
    order = np.lexsort([ngrams, counts])
    frequency_rank = np.empty(len(ngrams), dtype=np.int64)
    frequency_rank[order] = parent_indices(np.diff(run_offsets(ngrams[order])))
    positions = starts[:, None] + np.arange(match.width)
    sorted_keys = np.sort(frequency_rank[positions] << 32 | positions, axis=1)
    positions, rank = sorted_keys & 0xFFFFFFFF, np.cumsum(
        np.diff(sorted_keys >> 32, prepend=-1) > 0, axis=1
    )

    set_size = rank[:, -1:]
    threshold = match.threshold - 1e-12
    max_overlap = set_size - rank + 1
    row, column = (
        (max_overlap >= threshold * set_size) & (counts[positions] > 0)
    ).nonzero()
    positions, max_overlap = positions[row, column], max_overlap[row, column]
    max_set_size = (max_overlap / threshold + max_overlap - set_size[row, 0]).astype(
        np.int64
    )
    max_set_size, is_rare = (
        np.minimum(max_set_size, match.width),
        counts[positions] <= cutoffs[row],
    )
    is_regular = max_set_size == match.width

    replaced_rows = distinct(row[is_regular & ~is_rare])
    steps = np.arange(match.margin)
    margin_positions = starts[replaced_rows, None] + np.concatenate(
        [-1 - steps, match.width + steps]
    )
    margin_positions = margin_positions.clip(0, len(ngrams) - 1)
    is_replacement = (counts[margin_positions] > 0) & (
        counts[margin_positions] <= cutoffs[replaced_rows, None]
    )
    regular_positions = np.concatenate(
        [positions[is_regular & is_rare], margin_positions[is_replacement]]
    )
    regular_rows = np.concatenate(
        [row[is_regular & is_rare], replaced_rows[is_replacement.nonzero()[0]]]
    )
    row, max_set_size, positions = [
        values[is_repetitive[positions]] for values in (row, max_set_size, positions)
    ]
    covered_starts = starts[np.concatenate([row, regular_rows])]
    probes = [
        np.concatenate([~ngrams[positions], ngrams[regular_positions]]).view(np.int64),
        np.concatenate([max_set_size, np.full(len(regular_positions), match.width)]),
        np.concatenate([positions, regular_positions]),
    ]
    return GroupedIntervals(probes, covered_starts, covered_starts + 1).joined()


def _find_postings(
    probes: DataFrame, ngrams: DataFrame, match: PassageMatchConfig
) -> DataFrame:
    """Return each ``probe``'s occurrences within the id and set size bounds of its query passages."""
    join_key = f"if(smallest < {match.width}, ~ngram, ngram) AS probe"
    postings = ngrams.selectExpr(
        join_key, "doc_id", "first AS stretch", "place", "smallest"
    )
    probe_bounds = KeySummary.of(
        probes, "probe", {"last": F.max("doc_id"), "largest": F.max("largest")}
    )
    return (
        probe_bounds.join(
            IdSet(probe_bounds.table.select("probe")).keep(postings, "probe"),
            "doc_id",
            "place",
        )
        .filter("doc_id < last AND smallest <= largest")
        .select(*postings.columns)
    )


def _join_candidate_pairs(probes: DataFrame, postings: DataFrame) -> DataFrame:
    sources = postings.selectExpr(
        "probe", "doc_id AS source_id", "place AS origin", "smallest"
    )
    return (
        KeySummary.of(probes, "probe", {})
        .extended(sources, "probe")
        .join(probes, "doc_id", "place")
        .filter("source_id < doc_id AND smallest <= largest")
    )


def _candidates(
    rare_matches: DataFrame,
    hot_matches: DataFrame,
    probes: DataFrame,
    match: PassageMatchConfig,
) -> DataFrame:
    """Return one candidate per alignment of a document section with a source.

    The hot probe search stops at the first sources it finds, so those are checked against every
    probed start position in the section.
    """
    section = expr(f"place DIV {_POSITIONS_PER_CANDIDATE}").alias("section")
    alignment_cols = [
        "doc_id",
        "source_id",
        (col("origin") - col("place")).alias("shift"),
        section,
    ]
    bounds = [
        expr(f"greatest(min(first) - {match.margin}, 0) AS first"),
        expr(f"max(end) + {match.margin} AS end"),
    ]
    sections = probes.groupBy("doc_id", section).agg(*bounds)
    return (
        hot_matches.select(*alignment_cols)
        .distinct()
        .join(sections, ["doc_id", "section"])
        .unionByName(rare_matches.groupBy(*alignment_cols).agg(*bounds))
        .select("doc_id", "source_id", "shift", "first", "end")
    )
