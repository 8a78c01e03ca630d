"""Run one corpus job over a folder of tables and store its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from streetpulse.llm import queries
from streetpulse.session import create_session

_JOBS = (
    queries.near_duplicate_classes,
    queries.texts_without_repeats,
    queries.quality_scores,
    queries.document_languages,
    queries.language_model_scores,
    queries.document_licenses,
    queries.benchmark_contamination,
    queries.nearest_embeddings,
    queries.packed_sequences,
    queries.token_file_listing,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a job, writing results to ``<output>/<job>`` and token files to ``<output>/tokens``."""
    parser = argparse.ArgumentParser(prog="streetpulse.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in _JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--data", required=True, help="the folder of input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="the absolute path or URI for results"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)

    paths = [args.data]
    if args.job is queries.token_file_listing:
        paths.append(f"{args.output}/tokens")
    result_df = args.job(spark or create_session(), *paths)
    result_df.write.parquet(f"{args.output}/{args.job.__name__}")


if __name__ == "__main__":
    main()
