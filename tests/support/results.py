"""Collecting results and comparing them with what plain SQL says."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from streetpulse.statements import SqlRegistry


class SqlTables:
    """A data folder in DuckDB. Each statement is computed once, when first asked for."""

    def __init__(self, data_dir: str, statements: SqlRegistry | None = None) -> None:
        self.data_dir = data_dir
        self._statements = statements or SqlRegistry()
        self._database = duckdb.connect(config={"temp_directory": ""})
        for table in Path(data_dir).glob("*.parquet"):
            files = f"{table}/*.parquet" if table.is_dir() else table
            self._database.execute(f"CREATE VIEW {table.stem} AS FROM '{files}'")

    def rows(self, name: str, select: str = "*", where: str = "true") -> list[dict]:
        for part, text in self._statements.parts(name).items():
            self._database.execute(f"CREATE TABLE IF NOT EXISTS {part} AS {text}")
        found = self._database.sql(f"SELECT {select} FROM {name} WHERE {where}")
        return [dict(zip(found.columns, row)) for row in found.fetchall()]

    def mapping(self, name: str, select: str, where: str = "true") -> dict:
        """The last selected column by the one before it, or by a tuple of all before it."""
        rows = [tuple(row.values()) for row in self.rows(name, select, where)]
        return {row[:-1] if len(row) > 2 else row[0]: row[-1] for row in rows}


def collect_dicts(frame: DataFrame) -> list[dict]:
    """The rows as dictionaries, with times in UTC and without a zone."""
    return [
        {name: _to_naive_utc(value) for name, value in row.items()}
        for row in frame.toArrow().to_pylist()
    ]


def collect_sorted_tuples(frame: DataFrame) -> list[tuple]:
    """The rows as tuples, sorted."""
    return sorted((tuple(row.values()) for row in collect_dicts(frame)), key=_sort_key)


def drop_columns(rows: Iterable[dict], *columns: str) -> list[dict]:
    return [
        {name: value for name, value in row.items() if name not in columns}
        for row in rows
    ]


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """The same columns and rows in any order, floats within a hundred-millionth."""
    if actual and expected:
        assert list(actual[0]) == list(expected[0])
    for ours, theirs in zip(
        sorted(actual, key=_row_key), sorted(expected, key=_row_key)
    ):
        assert _is_close(ours, theirs), f"\n     got {ours}\nexpected {theirs}"
    assert len(actual) == len(expected)


def _to_naive_utc(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime)
        else value
    )


def _row_key(row: dict) -> tuple:
    return _sort_key(sorted(row.values(), key=lambda value: isinstance(value, float)))


def _sort_key(value) -> tuple:
    if isinstance(value, dict):
        return _sort_key(list(value.values()))
    if isinstance(value, list | tuple):
        return "list", [_sort_key(item) for item in value]
    if isinstance(value, int | float):
        return "number", round(value, 6)
    return type(value).__name__, "" if value is None else value


def _is_close(ours, theirs) -> bool:
    if type(ours) is not type(theirs):
        return False
    if isinstance(ours, dict):
        return list(ours) == list(theirs) and all(
            map(_is_close, ours.values(), theirs.values())
        )
    if isinstance(ours, list):
        return len(ours) == len(theirs) and all(map(_is_close, ours, theirs))
    if isinstance(ours, float):
        return math.isclose(ours, theirs, rel_tol=1e-10, abs_tol=1e-8)
    return ours == theirs
