"""Output sinks: tables with atomic commits, the console, and search indexes."""

from typing import Protocol

from pyspark.sql import DataFrame


class Sink(Protocol):
    """A destination for a job's output."""

    def append(self, df: DataFrame, load: str) -> None:
        """Write the batch identified by ``load``. After a failure, the same load is retried."""
