"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory containing
the quality labels and the benchmark. Every stage except the last preserves its input columns.
Quality filtering runs first because it is the cheapest way to shrink the corpus. Document-level
deduplication runs before passage-level deduplication so that far fewer passages are compared.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, size, when

from streetpulse.llm.contamination.leaks import drop_contaminated
from streetpulse.llm.duplicates.jaccard_join import drop_near_duplicates
from streetpulse.llm.duplicates.passages import remove_repeated_passages
from streetpulse.llm.queries import (
    END_ID,
    TOKENIZER_FILE,
    fit_quality_classifier,
    read_corpus_table,
)
from streetpulse.llm.tokens.encoding import TextEncoder
from streetpulse.llm.tokens.packing import pack_documents
from streetpulse.workspace import new_scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the quality classifier. Null text is scored as an empty string."""
    return fit_quality_classifier(spark, sf_dir).accepted(docs)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, and one row per duplicate id.

    Rows with no words or a null id are retained.
    """
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that also occur under a smaller id, and drop documents this leaves empty.

    ``n_chars`` is recomputed for shortened texts, and duplicate ids are reduced to one row. All
    other rows are unchanged, including those with a null id or null or empty text.
    """
    report_col = f"passages_{uuid4().hex}"
    has_removals = size(report_col) > 0
    deduped = remove_repeated_passages(docs, report_as=report_col).filter(
        ~has_removals | (col("text") != "")
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        deduped = deduped.withColumn(
            "n_chars", when(has_removals, length).otherwise(col("n_chars"))
        )
    return deduped.drop(report_col)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that quote or paraphrase a benchmark item. Null and empty texts are retained."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row into 4,096-token sequences; return segments with token ids and a checksum."""
    segments = pack_documents(docs, TextEncoder(TOKENIZER_FILE, END_ID))
    return segments.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", keep_one_of_each_class),
    ("substring_dedup", cut_repeats),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
