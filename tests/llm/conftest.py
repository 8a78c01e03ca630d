"""Fixtures for the corpus operators."""

import pyarrow.parquet as pq
import pytest

from streetpulse.llm.common.corpus import MAX_BROADCAST_IDS
from streetpulse.llm.duplicates import passages
from streetpulse.settings import ROWS_PER_KEY
from tests.llm.corpora import TextGenerator


@pytest.fixture
def prose() -> TextGenerator:
    return TextGenerator()


@pytest.fixture
def as_if_huge(configure) -> None:
    """Force the large-table code paths on small tables: salted joins and no broadcasts."""
    configure(ROWS_PER_KEY, 20)
    configure(MAX_BROADCAST_IDS, 2)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 37)


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the row count of each candidate passage table joined with its sources' words."""
    candidate_counts = []
    original_checked = passages._checked

    def spy_checked(documents, candidates, match):
        candidate_counts.append(candidates.count())
        return original_checked(documents, candidates, match)

    monkeypatch.setattr(passages, "_checked", spy_checked)
    return candidate_counts


@pytest.fixture(scope="session")
def sample_table(sample):
    return lambda name: pq.read_table(f"{sample.data_dir}/{name}.parquet").to_pylist()
