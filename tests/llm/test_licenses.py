"""Tests for the license scan against reference SQL and brute-force template matching."""

from fractions import Fraction

import pytest
from pytest import approx

from streetpulse.llm.licenses.scan import scan_licenses
from streetpulse.llm.queries import document_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_text_df,
    make_ngrams,
    plain_words,
    with_clashing_columns,
)
from tests.support.results import (
    assert_same_rows,
    collect_dicts,
    collect_sorted_tuples,
    drop_columns,
)


def test_sample_corpus(spark, sample):
    rows = collect_dicts(document_licenses(spark, sample.data_dir))
    assert_same_rows(
        drop_columns(rows, "labels", "score"), sample.rows("license_mentions")
    )
    assert all(
        set(row["base_labels"].split(",")) <= {"", *row["labels"].split(",")}
        for row in rows
    )
    assert {row["labels"] for row in rows} >= {
        "",
        "apache",
        "gpl",
        "mit",
        "cc-by,cc-by-nc",
    }


@pytest.mark.parametrize("threshold", [0.5, 0.7, 1.0])
def test_block_filtering_matches_brute_force(spark, prose, threshold):
    def generate_text(num_words):
        return " ".join(
            prose.random.choices("abcdefgh", [8, 6, 4, 3, 2, 1, 1, 1], k=num_words)
        )

    templates = {
        generate_text(num_words): f"t{num_words}" for num_words in range(2, 14)
    }
    texts = [generate_text(num_words) for num_words in range(200)]
    rows = collect_dicts(
        scan_licenses(make_text_df(spark, enumerate(texts)), {}, templates, threshold)
    )
    for row in rows:
        bigrams, expected = make_ngrams(texts[row["doc_id"]].split(), 2), []
        for template, label in templates.items():
            template_bigrams = set(make_ngrams(template.split(), 2))
            block_starts = range(0, len(bigrams), 24)
            block_scores = [
                (
                    Fraction(
                        len(template_bigrams & set(bigrams[start : start + 48])),
                        len(template_bigrams),
                    ),
                    -start,
                )
                for start in block_starts
            ]
            containment, negated_start = max(block_scores, default=(0, 0))
            if containment >= Fraction(str(threshold)):
                expected.append(
                    {
                        "label": label,
                        "block_start": -negated_start,
                        "containment": approx(containment),
                    }
                )
        assert row["notices"] == expected
    assert len(rows) == 200 and any(row["notices"] for row in rows)


def test_license_names_notices_and_edge_cases(spark, prose):
    wrapped_notice = """ * Permission is hereby granted, free of cost, to any person obtaining a copy
 * of this software and associated documentation files (the "Software"), to deal
 * in the Software without restriction"""
    expected = {
        "CC-BY cc_by, MIT\nLicense; ccby": (3, 0, 4, "cc-by,mit", "cc-by,mit", 0.5),
        "éMIT license and apache": (0, None, None, "", "", 0),
        "license: under the terms of the GNU Lesser General Public License": (
            0,
            None,
            None,
            "",
            "lgpl",
            1,
        ),
        wrapped_notice: (0, None, None, "", "mit", approx(25 / 27)),
        prose.text(70_000)
        + " Released under the MIT License.": (1, 70_003, 70_003, "mit", "mit", 1),
        **dict.fromkeys(EDGE_CASE_TEXTS, (0, None, None, "", "", 0)),
    }
    rows = [(None, "x"), (0, next(iter(expected))), *enumerate(expected)]
    licenses_df = scan_licenses(
        with_clashing_columns(make_text_df(spark, rows)).coalesce(1)
    ).drop("notices")
    assert collect_sorted_tuples(licenses_df) == [
        (doc_id, len(plain_words(text)), *expected[text]) for doc_id, text in rows
    ]


def test_empty_table_and_all_null_texts(spark):
    assert scan_licenses(make_text_df(spark, [])).collect() == []
    assert collect_sorted_tuples(scan_licenses(make_text_df(spark, {1: None}))) == [
        (1, 0, 0, None, None, "", "", 0, [])
    ]
