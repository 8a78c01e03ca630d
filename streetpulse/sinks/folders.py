"""File operations for table commits, on any Hadoop file system that Spark is configured for.

Like streaming checkpoints, commits rely on atomic renames. This module never deletes files.
"""

from pyspark.sql import SparkSession


class Folder:
    """A directory whose contents are accessed by relative path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same directory on every executor."""
        return self._files.makeQualified(self._at("")).toUri().toASCIIString()

    def make(self, name: str = "") -> None:
        self._files.mkdirs(self._at(name))

    def has(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entries of directory ``name``, or an empty list if it is missing."""
        if not self.has(name):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._at(name))
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        stream = self._files.create(self._at(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish(self, staging_path: str, name: str) -> None:
        """Commit a staged file or directory by renaming it to ``name``, which must not exist."""
        if self.has(name):
            raise FileExistsError(f"another writer has published {self / name}")
        if not self._files.rename(self._at(staging_path), self._at(name)):
            raise OSError(f"could not rename {self / staging_path} to {self / name}")

    def _at(self, name: str):
        return self._hadoop_path(self / name)
