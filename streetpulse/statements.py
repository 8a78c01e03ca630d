"""Reference SQL implementations of the jobs, used to cross-check their results.

Each job has a ``.sql`` file of the same name next to its code, written in DuckDB SQL against views
of the input tables. It defines the expected output as simply as possible, without regard for
scale. A file may select from another by name. Timestamps are timezone-naive UTC.
"""

import re
from collections.abc import Iterator, Mapping
from pathlib import Path

_SOURCE_TABLE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


class SqlRegistry(Mapping[str, str]):
    """Maps query names to self-contained SQL, loaded from this package and ``extra_dirs``."""

    def __init__(self, *extra_dirs: Path) -> None:
        search_dirs = (Path(__file__).parent, *extra_dirs)
        files = (file for directory in search_dirs for file in directory.rglob("*.sql"))
        self._texts = {
            file.stem: file.read_text(encoding="utf-8").strip() for file in files
        }

    def __getitem__(self, name: str) -> str:
        ctes = (
            f"{cte} AS MATERIALIZED (\n{self._texts[cte]}\n)"
            for cte in self.parts(name)
        )
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"

    def __iter__(self) -> Iterator[str]:
        return iter(self._texts)

    def __len__(self) -> int:
        return len(self._texts)

    def parts(self, name: str) -> dict[str, str]:
        """Return the SQL for ``name`` and its transitive dependencies, in topological order."""
        dependencies = {}
        for source in _SOURCE_TABLE_PATTERN.findall(self._texts[name]):
            if source in self._texts and source != name:
                dependencies |= self.parts(source)
        return dependencies | {name: self._texts[name]}
