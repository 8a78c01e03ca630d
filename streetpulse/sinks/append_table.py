"""An append-only Parquet table that commits each load exactly once."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from streetpulse.sinks.folders import Folder

_LOAD_PREFIX = "load="


class AppendTable:
    """A directory with one ``load=<name>`` partition per load, readable by any Parquet reader.

    Each load is staged under ``_drafts``, which readers ignore, and committed by a rename.
    Partial writes are therefore never visible, and duplicate loads are skipped.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.folder = Folder(spark, path)
        self.folder.make()

    def append(self, df: DataFrame, load: str) -> None:
        """Append ``df`` unless ``load`` is already committed."""
        if self.holds(load):
            return
        staging_dir = f"_drafts/{uuid.uuid4().hex}"
        df.select(self.schema.names).write.parquet(self.folder / staging_dir)
        self.folder.publish(staging_dir, _LOAD_PREFIX + load)

    def copy_from(self, source: "AppendTable") -> None:
        """Copy missing loads from ``source`` in a single job, preserving their names.

        An interrupted copy is therefore safe to retry, and a load that the feed replays is still
        detected as a duplicate.
        """
        if not (missing_loads := sorted(set(source.loads()) - set(self.loads()))):
            return
        staging_dir = f"_drafts/{uuid.uuid4().hex}"
        df = source.read(with_load=True).filter(col("load").isin(missing_loads))
        df.write.partitionBy("load").parquet(self.folder / staging_dir)
        for partition in (_LOAD_PREFIX + load for load in missing_loads):
            self.folder.make(f"{staging_dir}/{partition}")
            self.folder.publish(f"{staging_dir}/{partition}", partition)

    def holds(self, load: str) -> bool:
        """Return whether ``load`` is committed."""
        return self.folder.has(_LOAD_PREFIX + load)

    def loads(self) -> list[str]:
        """Return the names of all committed loads."""
        partitions = (
            name for name in self.folder.names() if name.startswith(_LOAD_PREFIX)
        )
        return [name.removeprefix(_LOAD_PREFIX) for name in partitions]

    def read(self, with_load: bool = False) -> DataFrame:
        """Read all committed loads, including the ``load`` column if ``with_load`` is set."""
        schema = StructType(list(self.schema)).add("load", "string")
        df = self.spark.read.schema(schema).parquet(self.folder.path)
        return df if with_load else df.drop("load")
