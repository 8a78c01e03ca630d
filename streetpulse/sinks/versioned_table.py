"""A Parquet table with atomic partition overwrites and appends.

A plain Parquet overwrite deletes the old data before the new data is committed, and cannot read
from its own output path. Here each commit writes to a new directory, and a small versioned
manifest then lists the directories of each partition. Readers see the previous version until the
manifest exists, and a commit only writes the affected partitions. Concurrent writers are not
supported.
"""

import json
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from streetpulse.sinks.folders import Folder
from streetpulse.workspace import cached, new_scratch_path

_PARTITION_COLUMN = "part"


@dataclass(frozen=True)
class _Manifest:
    """A table version: each partition's directories as of the commit identified by ``load``."""

    version: int = 0
    schema: dict | None = None
    load: str | None = None
    partitions: dict[str, list[str]] = field(default_factory=dict)


class VersionedTable:
    """A table partitioned by ``partition``, a non-null, low-cardinality expression such as a date.

    A commit may be tagged with a ``load_id``. Replaying the most recent load, as a stream
    does after a failure, is then a no-op.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition: Column,
    ) -> None:
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.folder = Folder(spark, path)
        self._partition = partition.cast("string").alias(_PARTITION_COLUMN)
        self._known = _read_latest_manifest(self.folder)

    @property
    def partitions(self) -> set[str]:
        """The names of the non-empty partitions."""
        return set(self._manifest.partitions)

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._manifest.version

    def is_repeat(self, load_id: str | None) -> bool:
        """Return whether the latest commit has this load id."""
        return load_id is not None and load_id == self._manifest.load

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition names for the rows in ``df``."""
        return {name for (name,) in df.select(self._partition).distinct().collect()}

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later commits do not affect it."""
        dirs = self._manifest.partitions
        selected = dirs if partitions is None else sorted(dirs.keys() & set(partitions))
        return self._read_folders(
            [folder for name in selected for folder in dirs[name]]
        )

    def replace(
        self,
        partitions: Collection[str],
        df: DataFrame,
        load_id: str | None = None,
        regroup: bool = True,
    ) -> None:
        """Atomically drop ``partitions`` and append each row of ``df`` to its own partition.

        ``regroup`` rebalances the rows into evenly sized files, splitting large partitions.
        Disable it if each task already holds rows for only a few partitions.
        """
        base_manifest = self._manifest
        if self.is_repeat(load_id):
            return
        commit_dir = f"data/{uuid.uuid4().hex}"
        keyed_df = df.select(*self.schema.names, self._partition)
        output_df = (
            keyed_df.hint("rebalance", _PARTITION_COLUMN) if regroup else keyed_df
        )
        output_df.write.partitionBy(_PARTITION_COLUMN).parquet(self.folder / commit_dir)
        self._commit(base_manifest, commit_dir, partitions, load_id)

    def put(
        self,
        name: str,
        writer: DataFrameWriter,
        to_drop: Collection[str],
        load_id: str | None,
    ) -> None:
        """Write partition ``name`` with ``writer``, atomically replacing partitions ``to_drop``."""
        base_manifest = self._manifest
        commit_dir = f"data/{uuid.uuid4().hex}"
        writer.parquet(self.folder / f"{commit_dir}/{_PARTITION_COLUMN}={name}")
        self._commit(base_manifest, commit_dir, to_drop, load_id)

    def merge(
        self,
        updates: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        load_id: str | None = None,
    ) -> set[str]:
        """Upsert ``updates``, using ``merge_fn`` to reduce the union of existing and new rows.

        Only the affected partitions are read and rewritten. Returns their names.
        """
        updates = updates.select(self.schema.names)
        if not self.partitions:
            self.replace((), merge_fn(updates), load_id)
            return self.partitions
        with cached(updates):
            affected = self.partitions_of(updates)
            if affected:
                self.replace(
                    affected, merge_fn(self.read(affected).union(updates)), load_id
                )
        return affected

    def superseded(self) -> list[str]:
        """List unreferenced data directories, which can be vacuumed between runs."""
        active = {
            folder
            for folders in self._manifest.partitions.values()
            for folder in folders
        }
        commits = [
            self._partition_folders(f"data/{name}")
            for name in self.folder.names("data")
        ]
        return [
            self.folder / name
            for commit in commits
            for name in commit
            if name not in active
        ]

    @property
    def _manifest(self) -> _Manifest:
        if self.folder.has(_manifest_name(self._known.version + 1)):
            self._known = _read_latest_manifest(self.folder)
        return self._known

    def _commit(
        self,
        base_manifest: _Manifest,
        commit_dir: str,
        to_drop: Collection[str],
        load_id: str | None,
    ) -> None:
        partitions = {
            name: dirs
            for name, dirs in base_manifest.partitions.items()
            if name not in to_drop
        }
        for folder in self._partition_folders(commit_dir):
            name = unquote(folder.partition("=")[2])
            partitions[name] = [*partitions.get(name, []), folder]
        manifest = _Manifest(
            base_manifest.version + 1, self.schema.jsonValue(), load_id, partitions
        )
        self.folder.write_text(f"{commit_dir}/_manifest", json.dumps(asdict(manifest)))
        self.folder.publish(f"{commit_dir}/_manifest", _manifest_name(manifest.version))
        self._known = manifest

    def _partition_folders(self, commit_dir: str) -> list[str]:
        return [
            f"{commit_dir}/{name}"
            for name in self.folder.names(commit_dir)
            if name.startswith(_PARTITION_COLUMN)
        ]

    def _read_folders(self, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        df = reader.parquet(*(self.folder / folder for folder in folders))
        return df if folders else df.limit(0)


def read_table(
    spark: SparkSession, path: str, partitions: Collection[str] | None = None
) -> DataFrame:
    """Read the latest version of the table at ``path``, using the schema in its manifest."""
    manifest = _read_latest_manifest(Folder(spark, path))
    if manifest.schema is None:
        raise FileNotFoundError(f"no table has been committed at {path}")
    table = VersionedTable(spark, path, StructType.fromJson(manifest.schema), lit(None))
    return table.read(partitions)


def refresh_table(
    df: DataFrame, output_dir: str | None, name: str, divided_by: str | None = None
) -> VersionedTable:
    """Overwrite the table ``name`` with ``df``, creating it if it does not exist."""
    spark = df.sparkSession
    path = f"{output_dir}/{name}" if output_dir else new_scratch_path(spark, name)
    partition = col(divided_by) if divided_by else lit("all")
    table = VersionedTable(spark, path, df.schema, partition)
    table.replace(table.partitions, df, regroup=False)
    return table


def _read_latest_manifest(folder: Folder) -> _Manifest:
    names = [name for name in folder.names("manifests") if name.endswith(".json")]
    if not names:
        return _Manifest()
    fields = json.loads(folder.read_text(f"manifests/{names[-1]}"))
    return _Manifest(
        fields["version"], fields["schema"], fields["load"], fields["partitions"]
    )


def _manifest_name(version: int) -> str:
    return f"manifests/{version:012d}.json"
