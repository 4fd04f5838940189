"""Shared corpus fixtures for the LLM tests."""

import pytest

from tests.llm.made_up import edge_case_documents, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    """The edge-case documents, with missing, duplicate and conflicting labels."""
    labels = [
        (1, 1, 0),
        (1, 1, 1),
        (4, None, None),
        (None, 0, 1),
        (500, 1, 0),
        (7, 1, 0),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), edge_case_documents(), labels
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("nothing"))
