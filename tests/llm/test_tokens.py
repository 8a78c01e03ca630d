"""Round-trip tests for tokenization, packing and token files against the tokenizers library."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from streetpulse.llm.queries import (
    END_ID,
    TOKENIZER_FILE,
    packed_sequences,
    token_file_listing,
)
from streetpulse.llm.tokens import encoding
from streetpulse.llm.tokens.encoding import TextEncoder
from streetpulse.llm.tokens.files import read_token_files, write_token_files
from streetpulse.llm.tokens.frame_of_reference import PackedValues, encode
from streetpulse.llm.tokens.packing import (
    OpenWindows,
    Piece,
    assemble_sequences,
    pack,
    pack_documents,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_text_df,
    reference_token_ids,
    with_clashing_columns,
)
from tests.support.results import collect_dicts, collect_sorted_tuples

FRAGMENTS = [*"aZs'.,! \n\t1Σé́ \u0085\x1c", *"İÉ×÷(#<", "'re", "<|endoftext|>"]
TEXTS = st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join)


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(TOKENIZER_FILE, END_ID)


@pytest.fixture
def odd_rows(prose):
    texts = [*EDGE_CASE_TEXTS, prose.text(30_000), *(prose.text(n) for n in range(150))]
    rows = list(zip(prose.random.sample(range(-(2**40), 2**40), len(texts)), texts))
    return [*rows, rows[20], (rows[21][0], "same id"), (None, "no id")]


def encode_to_lists(encoder, texts):
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [
        doc_token_ids.tolist() for doc_token_ids in np.split(token_ids, offsets[1:-1])
    ]


def as_bytes(token_ids):
    return np.array(token_ids, "<u4").tobytes()


@settings(deadline=None, max_examples=25)
@given(st.lists(TEXTS, min_size=10, max_size=40))
def test_cached_encoding_matches_reference_tokenizer(encoder, texts):
    assert encode_to_lists(encoder, texts) == reference_token_ids(texts)


@pytest.mark.parametrize("file", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_edge_case_encoding_matches_reference_when_cache_is_full(
    monkeypatch, prose, file
):
    monkeypatch.setattr(encoding, "_CACHED_WORDS", 50)
    random_texts = ["".join(prose.random.choices(FRAGMENTS, k=60)) for _ in range(500)]
    encoder = TextEncoder(file, END_ID)
    texts = [*EDGE_CASE_TEXTS, *random_texts, prose.text(300, "es")]
    assert (
        encode_to_lists(encoder, texts)
        == encode_to_lists(encoder, texts)
        == reference_token_ids(texts, file)
    )


def test_piece_placement_minimizes_sum_of_squares():
    rng, windows, level_counts = random.Random(0), OpenWindows(20), Counter()

    def simulate_placement(level, size):
        return (
            level_counts
            - Counter([level])
            + Counter([level + size] if level + size < 20 else [])
        )

    for size in rng.choices(range(1, 21), k=600):
        candidate_levels = [level for level in [0, *level_counts] if level + size <= 20]
        best_level = min(
            candidate_levels,
            key=lambda level: (
                sum(n * n for n in simulate_placement(level, size).values()),
                -level,
            ),
        )
        assert windows.best_level(size) == best_level
        assert bool(windows.place(Piece(0, size, 0, np.zeros(size)))) == (
            best_level + size == 20
        )
        level_counts = simulate_placement(best_level, size)


@given(st.lists(st.integers(1, 70)), st.sampled_from([3, 1000]))
def test_packing_preserves_tokens_and_minimizes_window_count(sizes, max_open_windows):
    documents = [
        Piece(doc_id, size, 0, np.arange(size)) for doc_id, size in enumerate(sizes)
    ]
    windows = list(pack(documents, 32, max_open_windows))
    packed_tokens = [
        (piece.doc_id, piece.start + i, token_id)
        for window in windows
        for piece in window
        for i, token_id in enumerate(piece.ids)
    ]
    assert sorted(packed_tokens) == [
        (doc_id, i, i) for doc_id, size in enumerate(sizes) for i in range(size)
    ]
    window_lengths = [sum(len(piece.ids) for piece in window) for window in windows]
    assert all(0 < length <= 32 for length in window_lengths)
    assert max_open_windows == 3 or len(windows) == -(-sum(sizes) // 32)


def test_packed_sample_is_contiguous_with_high_utilization(spark, sample, sample_table):
    documents = sample_table("documents")
    token_ids_by_doc = dict(
        zip(
            (row["doc_id"] for row in documents),
            reference_token_ids(row["text"] for row in documents),
        )
    )
    pieces = collect_dicts(packed_sequences(spark, sample.data_dir))
    for key_col, offset_col in (("doc_id", "start"), ("sequence_id", "offset")):
        token_counts = Counter()
        for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
            assert piece[offset_col] == token_counts[piece[key_col]]
            token_counts[piece[key_col]] += piece["length"]
    assert max(token_counts.values()) == 4096
    assert (
        token_counts.total()
        == sum(map(len, token_ids_by_doc.values()))
        > 0.99 * 4096 * len(token_counts)
    )
    for piece in pieces:
        token_ids = token_ids_by_doc[piece["doc_id"]]
        assert piece["doc_tokens"] == len(token_ids)
        assert piece["ids_crc32"] == zlib.crc32(
            as_bytes(token_ids[piece["start"] :][: piece["length"]])
        )


def test_packing_edge_case_rows_is_lossless_and_order_independent(
    spark, encoder, odd_rows
):
    def pack_rows(rows):
        return pack_documents(
            with_clashing_columns(make_text_df(spark, rows)).coalesce(1),
            encoder,
            capacity=256,
        )

    pieces_df = pack_rows(odd_rows)
    assert collect_sorted_tuples(pieces_df) == collect_sorted_tuples(
        pack_rows(odd_rows[::-1])
    )
    actual_tokens = Counter()
    sequences = defaultdict(bytes)
    for piece in sorted(collect_dicts(pieces_df), key=lambda piece: piece["offset"]):
        actual_tokens.update(
            (piece["doc_id"], *pair)
            for pair in enumerate(np.frombuffer(piece["ids"], "<u4"), piece["start"])
        )
        sequences[piece["sequence_id"]] += piece["ids"]
    token_id_lists = reference_token_ids(text for _, text in odd_rows)
    assert actual_tokens == Counter(
        (doc_id, *pair)
        for (doc_id, _), token_ids in zip(odd_rows, token_id_lists)
        for pair in enumerate(token_ids)
    )
    assembled = {
        row["sequence_id"]: row["ids"]
        for row in collect_dicts(assemble_sequences(pieces_df, 256, pad_id=7))
    }
    assert assembled == {
        sequence_id: (token_bytes + as_bytes([7] * 256))[:1024]
        for sequence_id, token_bytes in sequences.items()
    }


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 9) | st.integers(0, 2**32 - 1), max_size=60),
    st.integers(1, 12),
    st.sampled_from([0, 50, 95, 100]),
    st.data(),
)
def test_packed_values_round_trip_for_any_range(values, repeats, percentile, data):
    values = np.repeat(np.array(values, dtype=np.uint32), repeats)
    packed = PackedValues(encode(values, percentile))
    start, end = sorted(data.draw(st.integers(0, len(values))) for _ in range(2))
    assert packed.read(0, len(values)).tolist() == values.tolist()
    assert packed.read(start, end).tolist() == values[start:end].tolist()


def test_outliers_do_not_increase_block_bit_width():
    values = (1_000_000 + np.arange(256_000) % 16).astype(np.uint32)
    values[::50] = 2**32 - 1
    encoded = encode(values)
    assert len(encoded) < 0.75 * len(values)
    assert len(encode(values, percentile=100)) > 4 * len(values)
    assert (PackedValues(encoded).read(0, len(values)) == values).all()


def test_token_files_store_edge_case_rows_in_order_and_ignore_orphan_files(
    spark, encoder, odd_rows, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    documents_df = with_clashing_columns(make_text_df(spark, odd_rows))
    write_token_files(documents_df, encoder, str(tmp_path), tokens_per_file=2_000)
    files = sorted(tmp_path.glob("*.pfor"))
    (tmp_path / "left-by-a-lost-task.pfor").write_bytes(files[0].read_bytes())
    assert len(files) > 12

    sorted_rows = sorted(
        odd_rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    )
    token_id_lists = reference_token_ids(text for _, text in sorted_rows)
    starts = accumulate(map(len, token_id_lists), initial=0)
    expected = [
        (start, doc_id, len(token_ids), as_bytes(token_ids))
        for start, (doc_id, _), token_ids in zip(starts, sorted_rows, token_id_lists)
    ]
    stored_df = read_token_files(spark, str(tmp_path)).select(
        "start", "doc_id", "n_tokens", "ids"
    )
    assert collect_sorted_tuples(stored_df) == expected

    with pytest.raises(FileExistsError):
        write_token_files(documents_df, encoder, str(tmp_path))
    files[3].write_bytes(files[3].read_bytes()[:-1])
    with pytest.raises(Exception, match="damaged"):
        stored_df.collect()


def test_sample_token_file_listing_matches_reference(spark, sample, sample_table):
    documents = sorted(sample_table("documents"), key=lambda row: row["doc_id"])
    token_id_lists = reference_token_ids(row["text"] for row in documents)
    starts = accumulate(map(len, token_id_lists), initial=0)
    expected = [
        (row["doc_id"], start, len(token_ids), zlib.crc32(as_bytes(token_ids)))
        for row, start, token_ids in zip(documents, starts, token_id_lists)
    ]
    assert collect_sorted_tuples(token_file_listing(spark, sample.data_dir)) == expected


def test_empty_table(spark, encoder, tmp_path):
    assert pack_documents(make_text_df(spark, []), encoder).collect() == []
    write_token_files(make_text_df(spark, []), encoder, str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).collect() == []
