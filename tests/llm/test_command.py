"""Tests for the corpus job CLI."""

from streetpulse.llm.__main__ import main
from streetpulse.llm.tokens.files import read_token_files
from tests.llm.corpora import make_text_df
from tests.support.results import collect_sorted_tuples


def test_job_writes_result_table_and_token_files(spark, tmp_path):
    make_text_df(spark, {2: "two words", 1: None}).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(
        ["token_file_listing", "--data", str(tmp_path), "--output", str(tmp_path)],
        spark,
    )
    listing_df = spark.read.parquet(f"{tmp_path}/token_file_listing").drop("ids_crc32")
    tokens_df = read_token_files(spark, f"{tmp_path}/tokens").drop("ids")
    assert (
        collect_sorted_tuples(listing_df)
        == collect_sorted_tuples(tokens_df)
        == [(1, 0, 1), (2, 1, 3)]
    )
