import pytest

from hangarcast.llm.jobs import read_table


@pytest.fixture(scope="session")
def corpus_dir(medium_fleet) -> str:
    return medium_fleet


@pytest.fixture(scope="session")
def corpus(spark, corpus_dir) -> dict:
    """Return the sample documents keyed by `doc_id`."""
    return {
        row.doc_id: row for row in read_table(spark, corpus_dir, "documents").collect()
    }
