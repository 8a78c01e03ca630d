"""Shared storage for intermediate results, so that they survive executor failures."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from streetpulse.parallel import parallel_map

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise ValueError(
                    f"set {SHARED_FOLDER_SETTING} to a folder on shared storage"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="streetpulse-")
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialise(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a reliable checkpoint, for plans that read them several times."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialise_all(*dfs: DataFrame) -> list[DataFrame]:
    """Run ``materialise`` on independent DataFrames concurrently."""
    spark = dfs[0].sparkSession
    get_shared_folder(spark)
    return parallel_map(spark, materialise, dfs)


def write_scratch_table(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``rows`` to a Parquet table in the shared directory and read it back.

    Iterative jobs use this to truncate lineage: a table has accurate size statistics, while a
    checkpoint inherits an estimate that compounds with every join.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "scratch")
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lineage is kept to recompute lost partitions."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
