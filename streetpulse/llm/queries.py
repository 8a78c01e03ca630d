"""Queries that run the operators on a directory of tables with production settings.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding), each stored as
``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, coalesce, col, crc32, lit, size

from streetpulse.llm.common.tasks import limit_arrow_batches
from streetpulse.llm.contamination.leaks import contamination_report
from streetpulse.llm.duplicates.jaccard_join import jaccard_join
from streetpulse.llm.duplicates.passages import remove_repeated_passages
from streetpulse.llm.language.identifier import LanguageIdentifier
from streetpulse.llm.licenses.scan import scan_licenses
from streetpulse.llm.modelling.scoring import LanguageModel
from streetpulse.llm.quality.classifier import MIN_SCORE, QualityClassifier
from streetpulse.llm.search import quantise, top_k_search
from streetpulse.llm.tokens.encoding import TextEncoder
from streetpulse.llm.tokens.files import read_token_files, write_token_files
from streetpulse.llm.tokens.packing import pack_documents
from streetpulse.sources.tables import table_path
from streetpulse.workspace import new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``, limiting the session's Arrow batch size for long texts."""
    limit_arrow_batches(spark)
    return spark.read.parquet(table_path(data_dir, name))


def held_out(num_folds: int) -> Column:
    """Flag documents in the holdout fold, the one of ``num_folds`` that is excluded from training.

    Fold assignment depends only on the id. Documents with a null id are held out.
    """
    fold = crc32(col("doc_id").cast("string")) % num_folds
    return coalesce(fold == 2, lit(True)).alias("held_out")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return jaccard_join(read_corpus_table(spark, data_dir, "documents"))


def fit_quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Train the quality classifier on the labels, holding out one of four folds."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out(4))
    return QualityClassifier.fit(
        read_corpus_table(spark, data_dir, "documents"), labels
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label."""
    score = fit_quality_classifier(spark, data_dir).score().alias("score")
    scored = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", held_out(4), score
    )
    return scored.withColumn("predicted", (col("score") >= MIN_SCORE).cast("int"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and count its language spans.

    One of four folds is held out from training.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    labelled = LanguageIdentifier.fit(documents.filter(~held_out(4))).label(documents)
    num_spans = size("spans").alias("n_spans")
    return labelled.select("doc_id", held_out(4), "lang_pred", "score", num_spans)


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document and report what was removed."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    removed_words = aggregate(
        "passages.n_words", lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    deduplicated = remove_repeated_passages(documents)
    return deduplicated.select(
        "doc_id", "text", removed_words.alias("removed_words"), "passages"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained on six of seven folds."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = LanguageModel.fit(documents.filter(~held_out(7)))
    train_tokens = lit(model.train_tokens).cast("bigint").alias("train_tokens")
    return model.score(documents).select(
        "doc_id",
        held_out(7),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by quantised inner product for every 50th ``vec_id``."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantise(col("embedding")).alias("terms"))
    return top_k_search(vectors.filter("vec_id % 50 = 0"), vectors)


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_file: str = TOKENIZER_FILE
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each chunk's position and checksum."""
    documents = read_corpus_table(spark, data_dir, "documents")
    chunks = pack_documents(documents, TextEncoder(tokenizer_file, END_ID))
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def token_file_listing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str = TOKENIZER_FILE,
) -> DataFrame:
    """Write the corpus as token files, read them back and list each document with a checksum."""
    output_path = output_dir or new_scratch_path(spark, "tokens")
    documents = read_corpus_table(spark, data_dir, "documents")
    write_token_files(documents, TextEncoder(tokenizer_file, END_ID), output_path)
    stored = read_token_files(spark, output_path)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses that each document names or quotes."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).drop(
        "notices"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark item count and maximum overlap."""
    tables = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return contamination_report(*tables).selectExpr(
        "doc_id",
        "contaminated",
        "size(array_distinct(leaks.item_id)) AS n_items",
        "nvl(array_max(leaks.lcs_share), 0) AS score",
        "leaks",
    )
