import pytest

from tests.llm.corpus import (
    make_edge_case_documents,
    make_edge_case_pages,
    make_edge_case_vectors,
    write_corpus,
)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    tables = {
        "documents": make_edge_case_documents(),
        "pages": make_edge_case_pages(),
        "embeddings": make_edge_case_vectors(),
    }
    return write_corpus(tmp_path_factory.mktemp("odd-corpus"), **tables)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(scope="session", params=["sample_dir", "odd_corpus", "empty_corpus"])
def corpus(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def no_broadcast(set_conf):
    """Disable automatic broadcast joins so that join plans match those for a large corpus."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
