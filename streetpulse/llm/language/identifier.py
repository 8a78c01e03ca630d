"""Train a language identifier on labelled documents and apply it to a corpus without a shuffle."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    create_map,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from streetpulse.llm.common.arrays import (
    list_array,
    parent_indices,
    reduce_lists,
    run_offsets,
    struct_array,
)
from streetpulse.llm.common.corpus import text_or_empty, with_fields
from streetpulse.llm.common.tasks import SLICE_BYTES, broadcast_model, make_text_udf
from streetpulse.llm.language.crf import CrfTrainingConfig, WordTagger
from streetpulse.operators.ranking import top_n_per_group

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_RESULT_SCHEMA = """struct<
    lang_pred: string, score: double,
    spans: array<struct<lang: string, start_byte: bigint, end_byte: bigint>>
>"""


@dataclass(frozen=True)
class LanguageIdentifier:
    """Classifies texts into the ``languages`` it was trained on, using only the text as input."""

    languages: tuple[str, ...]
    tagger: WordTagger

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        sample_rows: int = 8_000,
        excerpt_chars: int = 2_000,
        training: CrfTrainingConfig = CrfTrainingConfig(),
    ) -> "LanguageIdentifier":
        """Train on documents with a non-null ``lang``, which may have up to 256 distinct values.

        Samples at most ``sample_rows`` documents, with an equal quota per language. Longer texts
        are cut to ``excerpt_chars`` characters from a random offset. Excerpts without a letter are
        ignored. If there is no training data, the only language is ``und``.
        """
        sample = _sample_excerpts(documents, sample_rows, excerpt_chars).toArrow()
        sample = sample.filter(pc.match_substring_regex(sample["text"], r"\pL"))
        if not len(sample):
            sample = pa.table({"lang": [UNDETERMINED], "text": [UNDETERMINED]})
        sample = sample.sort_by([("lang", "ascending"), ("text", "ascending")])
        langs = sample["lang"].combine_chunks().dictionary_encode()
        tagger = WordTagger.fit(
            sample["text"].combine_chunks(), langs.indices.to_numpy(), training
        )
        return cls(tuple(langs.dictionary.to_pylist()), tagger)

    def label(self, documents: DataFrame) -> DataFrame:
        """Add or replace the ``lang_pred``, ``score`` and ``spans`` columns.

        ``lang_pred`` is the language with the largest expected fraction of the words, with ties
        broken by order in ``languages``, and ``score`` is that fraction. ``spans`` lists the
        single-language segments as half-open UTF-8 byte ranges. A text that is null or has no
        letter gets ``und``, score 0 and no spans. Rows are labelled independently.
        """
        model_broadcast = broadcast_model(documents.sparkSession, self)
        slice_bytes = 8 * SLICE_BYTES // max(len(self.languages), 4)
        label_udf = make_text_udf(
            lambda texts: model_broadcast.value.label_texts(texts),
            _RESULT_SCHEMA,
            slice_bytes,
        )
        return with_fields(documents, label_udf(text_or_empty()))

    def label_texts(self, texts: pa.Array) -> pa.StructArray:
        """Compute the same fields as ``label`` for an in-memory array of texts."""
        words, probabilities = self.tagger.probabilities(texts)
        lang_names = pa.array([*self.languages, UNDETERMINED])
        word_counts = words.counts
        lang_scores = (
            reduce_lists(probabilities.T, words.offsets) / word_counts.clip(1)[:, None]
        )
        word_labels = probabilities.argmax(axis=0)
        text_idx = parent_indices(word_counts)
        span_offsets = run_offsets(text_idx, word_labels)
        text_starts = words.text_starts[text_idx[span_offsets[:-1]]]
        spans = struct_array(
            lang=lang_names.take(word_labels[span_offsets[:-1]]),
            start_byte=words.starts[span_offsets[:-1]] - text_starts,
            end_byte=words.ends[span_offsets[1:] - 1] - text_starts,
        )
        return struct_array(
            lang_pred=lang_names.take(
                np.where(
                    word_counts > 0, lang_scores.argmax(axis=1), len(self.languages)
                )
            ),
            score=lang_scores.max(axis=1).clip(0, 1),
            spans=list_array(np.searchsorted(span_offsets, words.offsets), spans),
        )


def _sample_excerpts(
    documents: DataFrame, sample_rows: int, excerpt_chars: int
) -> DataFrame:
    """Sample excerpts per language, downsampling by hash to about twice the quota before ranking."""
    labelled = documents.select(
        "doc_id",
        col("lang").cast("string").alias("lang"),
        text_or_empty().alias("text"),
    ).filter("lang IS NOT NULL")
    lang_counts = labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not lang_counts:
        return labelled.select("lang", "text").limit(0)
    quota = max(sample_rows // len(lang_counts), 1)
    lang_count_col = create_map(*(lit(value) for row in lang_counts for value in row))[
        col("lang")
    ]
    bucket = pmod(xxhash64("doc_id", "text"), lang_count_col)
    max_start = greatest(length("text") - excerpt_chars + 1, lit(1))
    start = (pmod(xxhash64("text"), max_start) + 1).cast("int")
    excerpt = substring("text", start, excerpt_chars).alias("text")
    sampled = labelled.filter(bucket < 2 * quota).select(
        "lang", bucket.alias("draw"), excerpt
    )
    return top_n_per_group(sampled, ["lang"], ["draw", "text"], quota).select(
        "lang", "text"
    )
