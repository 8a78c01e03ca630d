"""Detect and remove passages that are exact or near duplicates of text in an earlier document.

1. Shuffle each document's compact windows by their min-hash, the *signature*. Each window is
   initially paired only with the first window that has its signature, so the row count is linear,
   not quadratic, in the number of documents that share a passage.
2. Interval-join the windows within each document. They become candidates where enough of them
   agree on one source, or where all of them have some source.
3. Verify the candidates against the source's words. Only word hashes are shuffled, and for a
   source only those of the relevant excerpt.
4. In a passage made of common phrases, each signature may point to a different, unrelated source,
   or to the wrong position in the right one. Resolve the remaining cases by an exact match on the
   hash of the whole passage.
5. Check unresolved passages against every occurrence in the other documents that share their
   signatures, until each is verified or runs out of candidates (see ``holders``).
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    count,
    sort_array,
    struct,
)

from streetpulse.functions.evaluation import add_pushdown_barrier
from streetpulse.llm.common.arrays import (
    binary_array,
    mix64,
    odd_multipliers,
    lengths_to_offsets,
    parent_indices,
    duplicate_mask,
    unpack_binary_array,
)
from streetpulse.llm.common.corpus import (
    IdSet,
    KeySummary,
    select_id_and_text,
    deduplicate_by_key,
    text_or_empty,
)
from streetpulse.llm.common.tasks import slice_by_size, split_batches
from streetpulse.llm.common.words import ngram_hashes, ngrams_by_text, split_words
from streetpulse.llm.duplicates.compact_windows import (
    SLACK_WORDS,
    WORD_DTYPE,
    GroupedIntervals,
    PassageMatchConfig,
    PassageVerifier,
    compact_windows,
    pack_windows,
    unpack_windows,
)
from streetpulse.llm.duplicates.holders import find_fallback_candidates
from streetpulse.workspace import write_scratch_table

PASSAGES_TYPE = "array<struct<first_word: bigint, n_words: bigint, source_id: bigint>>"


def find_repeated_passages(
    documents: DataFrame, match: PassageMatchConfig = PassageMatchConfig()
) -> DataFrame:
    """Return ``doc_id`` and ``passages`` for documents that repeat text from one with a lower id.

    Passages are sorted and do not overlap. Each has a zero-based ``first_word``, ``n_words`` and
    the ``source_id`` of a document it duplicates. Words are split on ASCII whitespace, and A to Z
    are lowercased. Repeats within a single document are ignored.

    Exact duplicates are always found. With the default number of hashes, recall is 97% for an
    isolated passage right at the threshold, and higher for longer or more similar ones. Partial or
    less similar copies in other documents do not reduce recall.

    Null, empty and short texts have no passages. Rows are deduplicated by id, keeping the text that
    sorts last. Rows with a null id are ignored.
    """
    documents = deduplicate_by_key(
        select_id_and_text(documents).filter("doc_id IS NOT NULL")
    )
    sources, shared_windows = _find_shared_windows(documents, match)
    candidates = write_scratch_table(_candidates(sources, shared_windows, match))
    checked_runs = write_scratch_table(_checked(documents, candidates, match))

    unverified_runs = checked_runs.filter("NOT verified").selectExpr(
        "doc_id", "first", "end", "value AS passage"
    )
    exact_sources = KeySummary.of(
        unverified_runs, "passage", {"source_id": F.min("doc_id")}, "key_rows > 1"
    )
    exact_matches = exact_sources.join(unverified_runs, "doc_id", "first").filter(
        "doc_id != source_id"
    )
    near_matches = _select_verified_runs(checked_runs)
    resolved = write_scratch_table(
        near_matches.union(exact_matches.select(*near_matches.columns))
    )

    fallback = find_fallback_candidates(
        shared_windows, resolved, partial(_get_word_hashes, documents), match
    )
    if not fallback.isEmpty():
        resolved = resolved.union(
            write_scratch_table(
                _select_verified_runs(_checked(documents, fallback, match))
            )
        )
    runs = sort_array(collect_list(struct("first", "end", "source_id"))).alias("runs")
    by_document = resolved.groupBy("doc_id").agg(runs)

    def to_passages(run_lists: pa.Array) -> pa.Array:
        return pa.array(
            [_runs_to_passages(doc_runs.as_py(), match.words) for doc_runs in run_lists]
        )

    passages = arrow_udf(to_passages, PASSAGES_TYPE)("runs")
    return by_document.select("doc_id", passages.alias("passages"))


def remove_repeated_passages(
    documents: DataFrame,
    match: PassageMatchConfig = PassageMatchConfig(),
    report_as: str = "passages",
) -> DataFrame:
    """Remove repeated passages from ``text`` and list them in the ``report_as`` column.

    Passages come from ``find_repeated_passages``, so the first document containing one keeps it.
    Each is removed with its trailing whitespace, and a fully duplicated text becomes empty. Other
    texts (including nulls) and other columns are unchanged. Rows are deduplicated by id; rows with
    a null id pass through.
    """
    documents = deduplicate_by_key(documents)
    repeated_passages = write_scratch_table(find_repeated_passages(documents, match))
    affected_ids = IdSet(repeated_passages.select("doc_id"))
    packed = affected_ids.keep(documents).select(
        "doc_id", text_or_empty().alias("text"), struct("*").alias("row")
    )
    stripped_text = arrow_udf(_strip_passages, "string")("text", "passages")
    stripped = add_pushdown_barrier(
        packed.join(repeated_passages, "doc_id").withColumn("text", stripped_text),
        "text",
    )
    row = (
        col("row").withField("text", col("text")).withField(report_as, col("passages"))
    )
    updated = stripped.select(row.alias("row")).select("row.*")
    return (
        affected_ids.drop(documents)
        .withColumn(report_as, array().cast(PASSAGES_TYPE))
        .union(updated)
    )


def _find_shared_windows(
    documents: DataFrame, match: PassageMatchConfig
) -> tuple[KeySummary, DataFrame]:
    """Return the repeated signatures, with their lowest id as ``source_id``, and their windows.

    The windows are computed twice, which is cheaper than materializing them.
    """
    schema = "signature bigint, doc_id bigint, window bigint, recurs boolean"
    windows = documents.mapInArrow(partial(_windows, match=match), schema)
    sources = KeySummary.of(
        windows, "signature", {"source_id": F.min("doc_id")}, "key_rows > 1"
    )
    return sources, write_scratch_table(
        sources.join(windows, "doc_id", "window").drop("key_rows")
    )


def _candidates(
    sources: KeySummary, shared_windows: DataFrame, match: PassageMatchConfig
) -> DataFrame:
    """Return start positions ``first`` to ``end`` that may match ``source_id`` at offset ``shift``.

    Positions and offsets are in words. A row whose source is the document itself marks starts that
    signature matching cannot reach: each signature either has an earlier source, or ``recurs`` in
    the document and so may point to another position in it.
    """
    source_windows = shared_windows.filter("doc_id = source_id").groupBy("signature")
    origins = source_windows.agg(
        F.min("window").alias("origin"), count("*").alias("source_rows")
    )
    repeated_windows = shared_windows.filter("doc_id != source_id OR recurs").drop(
        "source_id", "recurs"
    )
    pairs_by_document = (
        sources.extended(origins, "signature")
        .join(repeated_windows, "doc_id", "window")
        .filter("source_rows < key_rows")
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(collect_list(struct("window", "source_id", "origin")).alias("pairs"))
    )
    schema = "doc_id bigint, source_id bigint, shift bigint, first bigint, end bigint"
    return pairs_by_document.mapInArrow(partial(_join_intervals, match=match), schema)


def _windows(
    batches: Iterator[pa.RecordBatch], match: PassageMatchConfig
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = split_words(batch["text"])
        ids = batch["doc_id"].to_numpy()
        ngrams, offsets = ngrams_by_text(
            words.hashes(), words.offsets, match.ngram_words
        )
        is_duplicate = duplicate_mask(ngrams, offsets)
        for multiplier in odd_multipliers(match.hashes):
            hashes = ngrams * multiplier
            text_idx, root, first, end = compact_windows(hashes, offsets, match.width)
            yield pa.record_batch(
                {
                    "signature": hashes[offsets[text_idx] + root].view(np.int64),
                    "doc_id": ids[text_idx],
                    "window": pack_windows(root, first, end),
                    "recurs": is_duplicate[offsets[text_idx] + root],
                }
            )


def _join_intervals(
    batches: Iterator[pa.RecordBatch], match: PassageMatchConfig
) -> Iterator[pa.RecordBatch]:
    column_names = ["doc_id", "source_id", "shift", "first", "end"]
    for batch in (
        batch[rows]
        for batch in batches
        for rows in slice_by_size(batch["pairs"], 1 << 16)
    ):
        doc_ids = np.repeat(
            batch["doc_id"].to_numpy(), batch["pairs"].value_lengths().to_numpy()
        )
        window, source_ids, origin = (
            field.to_numpy() for field in batch["pairs"].flatten().flatten()
        )
        root, first, end = unpack_windows(window)
        shift = unpack_windows(origin)[0] - root

        by_document = GroupedIntervals([doc_ids], first, end)
        by_source = GroupedIntervals([doc_ids, source_ids], first, end)
        is_candidate = by_source.meets(match.agreeing) | by_document.meets(match.hashes)
        is_candidate &= source_ids != doc_ids
        group_keys = [
            doc_ids[is_candidate],
            source_ids[is_candidate],
            shift[is_candidate],
        ]
        yield pa.record_batch(
            [
                *GroupedIntervals(
                    group_keys, first[is_candidate], end[is_candidate]
                ).joined()
            ],
            column_names,
        )
        doc_ids, first, end = by_document.joined(match.hashes)
        yield pa.record_batch(
            [doc_ids, doc_ids, np.zeros_like(doc_ids), first, end], column_names
        )


def _checked(
    documents: DataFrame, candidates: DataFrame, match: PassageMatchConfig
) -> DataFrame:
    """Verify candidates against their sources and return runs of start positions.

    ``value`` is the source id for a ``verified`` run, and the passage hash otherwise.
    """
    cross_doc_candidates = candidates.filter("source_id != doc_id")
    sources = KeySummary.of(cross_doc_candidates, "source_id", {})
    source_words = _get_word_hashes(documents, sources.table.select("source_id")).toDF(
        "source_id", "words"
    )
    start = f"greatest(first + shift - {SLACK_WORDS}, 0)"
    length = f"greatest(end + shift - {start}, 1) + {match.words - 1 + SLACK_WORDS}"
    itemsize = WORD_DTYPE.itemsize
    excerpt = (
        f"substring(words, int({start} * {itemsize} + 1), int(({length}) * {itemsize}))"
    )
    excerpts = (
        sources.extended(source_words, "source_id")
        .join(cross_doc_candidates, "doc_id")
        .selectExpr(
            "doc_id",
            "source_id",
            f"shift - {start} AS shift",
            "first",
            "end",
            f"{excerpt} AS excerpt",
        )
        .unionByName(candidates.filter("source_id = doc_id"), allowMissingColumns=True)
    )
    candidate_list = collect_list(
        struct("source_id", "first", "end", "shift", "excerpt")
    )
    by_document = (
        excerpts.repartition("doc_id")
        .groupBy("doc_id")
        .agg(candidate_list.alias("candidates"))
    )
    # A broadcast join would chain two Python operators in one task, doubling the Python workers.
    doc_words = _get_word_hashes(
        documents, candidates.select("doc_id").distinct()
    ).hint("merge")
    candidates_with_words = by_document.join(doc_words, "doc_id")
    schema = "doc_id bigint, first bigint, end bigint, value bigint, verified boolean"
    return candidates_with_words.mapInArrow(
        partial(_verify_candidates, match=match), schema
    )


def _select_verified_runs(checked_runs: DataFrame) -> DataFrame:
    return checked_runs.filter("verified").selectExpr(
        "doc_id", "first", "end", "value AS source_id"
    )


def _get_word_hashes(documents: DataFrame, ids: DataFrame) -> DataFrame:
    return (
        IdSet(ids)
        .keep(documents)
        .mapInArrow(_hash_words, "doc_id bigint, words binary")
    )


def _hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = split_words(batch["text"])
        hashes = binary_array(words.offsets, words.hashes().astype(WORD_DTYPE))
        yield pa.record_batch({"doc_id": batch["doc_id"], "words": hashes})


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], match: PassageMatchConfig
) -> Iterator[pa.RecordBatch]:
    multipliers = odd_multipliers(match.words)
    for batch in (
        batch[rows] for batch in batches for rows in slice_by_size(batch["words"])
    ):
        documents = zip(
            batch["words"].to_pylist(),
            _iter_sorted_candidates(batch["candidates"], match),
        )
        doc_runs = [
            _verify_document(words, candidates, multipliers, match)
            for words, candidates in documents
        ]
        doc_ids = np.repeat(
            batch["doc_id"].to_numpy(), [runs.shape[1] for runs in doc_runs]
        )
        first, end, value, verified = np.concatenate(doc_runs, axis=1)
        columns = [doc_ids, first, end, value, verified.astype(bool)]
        yield pa.record_batch(columns, ["doc_id", "first", "end", "value", "verified"])


def _iter_sorted_candidates(
    candidates: pa.Array, match: PassageMatchConfig
) -> Iterator[list[tuple]]:
    """Yield each document's candidates, sorted by source and position, with excerpt n-grams."""
    *fields, excerpts = candidates.flatten().flatten()
    fields, counts = [
        field.to_numpy() for field in fields
    ], candidates.value_lengths().to_numpy()
    ngrams, offsets = ngrams_by_text(
        *unpack_binary_array(excerpts.fill_null(b""), WORD_DTYPE), match.ngram_words
    )
    has_excerpt = excerpts.is_valid().to_numpy(zero_copy_only=False)
    rows = np.column_stack([*fields, has_excerpt, offsets[:-1], offsets[1:]])
    rows = rows[np.lexsort([*fields[::-1], parent_indices(counts)])]
    for doc_rows in np.split(rows, lengths_to_offsets(counts)[1:-1]):
        yield [
            (*row, ngrams[start:end] if is_valid else None)
            for *row, is_valid, start, end in doc_rows.tolist()
        ]


def _verify_document(
    word_bytes: bytes,
    candidates: list[tuple],
    multipliers: np.ndarray,
    match: PassageMatchConfig,
) -> np.ndarray:
    """Verify one document's candidates, trying earlier sources first.

    Returns an array whose rows are ``first``, ``end``, ``value`` and ``verified``. Near duplicates
    are hashed too, since they may be the first occurrence of that exact wording.
    """
    words = np.frombuffer(word_bytes, WORD_DTYPE)
    verifier = PassageVerifier(ngram_hashes(words, match.ngram_words), match)
    unverified = np.ones(len(words), dtype=bool)
    runs = [np.zeros((4, 0), dtype=np.int64)]
    no_exact_match = unverified.copy()
    for source_id, first, end, shift, excerpt in candidates:
        end = min(end, len(words) - match.words + 1)
        if not (no_exact_match if excerpt is None else unverified)[first:end].any():
            continue
        if excerpt is None:
            starts = first + np.flatnonzero(no_exact_match[first:end])
            passage_hashes = _hash_passages(
                words[first : end + match.words - 1], multipliers
            )
            runs.append(
                [
                    starts,
                    starts + 1,
                    passage_hashes[starts - first],
                    np.zeros_like(starts),
                ]
            )
            continue
        differs, similar_runs = verifier.compare(first, end, excerpt, shift)
        no_exact_match[first:end] &= differs
        for run_first, run_end in similar_runs:
            if unverified[run_first:run_end].any():
                unverified[run_first:run_end] = False
                runs.append([[run_first], [run_end], [source_id], [1]])
    return np.concatenate(runs, axis=1)


def _hash_passages(words: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Compute a multilinear hash of each sliding window of ``len(multipliers)`` words."""
    return np.convolve(mix64(words.astype(np.uint64)), multipliers, "valid").view(
        np.int64
    )


def _runs_to_passages(runs: list[dict], words: int) -> list[dict]:
    """Convert sorted runs of start positions into non-overlapping word spans."""
    passages, prev_end = [], 0
    for run in runs:
        first = max(run["first"], prev_end)
        end = run["end"] + words - 1
        if end <= prev_end:
            continue
        if (
            passages
            and first == prev_end
            and passages[-1]["source_id"] == run["source_id"]
        ):
            first = passages.pop()["first_word"]
        passages.append(
            {"first_word": first, "n_words": end - first, "source_id": run["source_id"]}
        )
        prev_end = end
    return passages


def _strip_passages(texts: pa.Array, passages: pa.Array) -> pa.Array:
    stripped_texts = []
    for rows in slice_by_size(texts):
        words = split_words(texts[rows])
        starts_by_text = np.split(words.starts, words.offsets[1:-1])
        for text_idx, doc_passages in enumerate(passages[rows].to_pylist()):
            cursor = words.text_starts[text_idx]
            end = words.text_starts[text_idx + 1] - 1
            starts = np.append(starts_by_text[text_idx], end)
            segments = []
            for passage in doc_passages:
                segments.append(words.data[cursor : starts[passage["first_word"]]])
                cursor = starts[passage["first_word"] + passage["n_words"]]
            text = b"".join([*segments, words.data[cursor:end]])
            stripped_texts.append(text.rstrip() if cursor == end else text)
    return pa.array(stripped_texts, pa.string())
