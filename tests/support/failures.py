"""Fault injection helpers."""

from itertools import count

import pytest

from streetpulse.sinks.folders import Folder


def fail_commits(monkeypatch: pytest.MonkeyPatch, *commit_numbers: int) -> None:
    """Make the given commits fail before publishing. Numbering starts at 1 and spans all tables."""
    commit_counter = count(1)
    original_publish = Folder.publish

    def publish_or_fail(folder: Folder, staging_name: str, name: str) -> None:
        if next(commit_counter) in commit_numbers:
            raise OSError("storage failure made up for the test")
        original_publish(folder, staging_name, name)

    monkeypatch.setattr(Folder, "publish", publish_or_fail)
