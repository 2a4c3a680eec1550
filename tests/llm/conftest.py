"""Fixtures for loading the sample corpus and disabling broadcast joins."""

import pyarrow.parquet as pq
import pytest

from heritor.operators.measuring import BROADCAST_LIMIT_SETTING


@pytest.fixture(scope="session")
def sample_texts(sample) -> dict[int, str]:
    docs = pq.read_table(f"{sample.path}/documents.parquet").to_pylist()
    return {doc["doc_id"]: doc["text"] or "" for doc in docs}


@pytest.fixture
def no_broadcast(configure):
    """Disable broadcast joins to simulate a corpus that is too large to broadcast."""
    configure(
        {BROADCAST_LIMIT_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
