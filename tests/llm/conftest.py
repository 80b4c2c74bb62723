"""Shared table fixtures for the corpus tests."""

import pytest

from tests.llm.corpus import write_corpus


@pytest.fixture
def corpus(tmp_path_factory):
    """Return a function that writes corpus tables to a temp directory; omitted tables are empty."""
    return lambda **rows_by_table: write_corpus(
        tmp_path_factory.mktemp("corpus"), **rows_by_table
    )


@pytest.fixture(scope="session")
def sample_dir(data_dir):
    return str(data_dir / "sf0.01")
