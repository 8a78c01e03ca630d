"""Tests for the corpus pipeline, with one injected test case per stage."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import CLASHING_COLUMNS, TextGenerator, reference_token_ids
from tests.support.results import collect_dicts, collect_sorted_tuples

COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "n_chars": pa.int64(),
}


def make_documents_table(rows) -> pa.Table:
    records = [
        {"doc_id": doc_id, "text": text, "n_chars": len(text or "")}
        for doc_id, text in rows
    ]
    return pa.Table.from_pylist(
        records, pa.schema(COLUMNS | dict.fromkeys(CLASHING_COLUMNS, pa.string()))
    )


def write_input_tables(data_dir, rows, labels, benchmark_texts) -> str:
    tables = {
        "documents": make_documents_table(rows),
        "labels": pa.table(
            {
                "doc_id": pa.array(labels, pa.int64()),
                "quality": pa.array(labels.values(), pa.int32()),
            }
        ),
        "benchmark": pa.table(
            {
                "item_id": pa.array(range(len(benchmark_texts)), pa.int64()),
                "text": pa.array(benchmark_texts, pa.string()),
            }
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def test_applies_every_stage_and_packs_clean_documents(spark, prose, tmp_path):
    clean_docs = {n: prose.text(150) for n in range(60)}
    low_quality_docs = {
        n: " ".join(f"{word.upper()}###" for word in prose.words(n))
        for n in range(100, 130)
    }
    passage = " ".join(clean_docs[3].split()[20:90])
    benchmark_text = prose.text(30)
    unique_text = prose.text(120)
    injected_docs = {
        200: clean_docs[1],
        201: prose.edited(clean_docs[2], 1),
        202: f"{unique_text}\n{passage}",
        203: f"{prose.text(100)} {benchmark_text}",
    }
    labels = dict.fromkeys(range(50), 1) | dict.fromkeys(range(100, 125), 0)
    rows = [
        *(clean_docs | low_quality_docs | injected_docs).items(),
        (4, clean_docs[4]),
    ]
    token_ids_by_doc = defaultdict(list)
    pieces = collect_dicts(
        corpus_pipeline.run(
            spark, write_input_tables(tmp_path, rows, labels, [benchmark_text])
        )
    )
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        token_ids_by_doc[piece["doc_id"]] += np.frombuffer(piece["ids"], "<u4").tolist()
    expected = clean_docs | {202: unique_text}
    assert token_ids_by_doc == dict(
        zip(expected, reference_token_ids(expected.values()))
    )


def test_passage_deduplication_avoids_all_pairs_comparison(spark, prose, compared):
    # Synthetic documents, each with unique text and a near-duplicate of the same passage.
    passage, rows = prose.words(150), []
    for doc_id in range(400):
        words = passage.copy()
        for edit in range(3):
            del words[prose.random.randrange(len(words))]
            words[prose.random.randrange(len(words))] = f"{doc_id}x{edit}"
        rows.append((doc_id, " ".join([*prose.words(60, "es"), *words])))
    deduplicated_df = corpus_pipeline.cut_repeats(
        spark, spark.createDataFrame(make_documents_table(rows)), "unused"
    )
    output_texts = dict(collect_sorted_tuples(deduplicated_df.select("doc_id", "text")))
    assert output_texts[0] == rows[0][1]
    assert sum(output_texts[doc_id] != text for doc_id, text in rows) > 200
    assert sum(compared[1:]) < 20 * len(rows)


def test_passage_deduplication_updates_n_chars_and_drops_only_emptied_documents(spark):
    passage = TextGenerator().text(70)
    rows = [
        (None, passage),
        (1, passage),
        (2, f"é {passage}"),
        (3, passage),
        (4, ""),
        (5, None),
    ]
    documents_df = spark.createDataFrame(make_documents_table(rows))
    deduplicated_df = corpus_pipeline.cut_repeats(spark, documents_df, "unused")
    assert deduplicated_df.dtypes == documents_df.dtypes
    unchanged = passage, len(passage)
    expected = [
        (None, *unchanged),
        (1, *unchanged),
        (2, "é", 1),
        (4, "", 0),
        (5, None, 0),
    ]
    assert (
        collect_sorted_tuples(deduplicated_df.select("doc_id", "text", "n_chars"))
        == expected
    )


@pytest.mark.parametrize(
    "rows", [[], [(None, None), (1, ""), (2, None)]], ids=["empty", "nulls"]
)
def test_empty_corpus_and_empty_texts_pass_through(spark, tmp_path, rows):
    pieces_df = corpus_pipeline.run(spark, write_input_tables(tmp_path, rows, {}, []))
    assert collect_sorted_tuples(pieces_df.select("doc_id", "length")) == [
        (doc_id, 1) for doc_id, _ in rows
    ]
