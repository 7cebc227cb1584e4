import pytest

from stakeline.llm.queries import TOKENIZER
from tests.llm.corpora import (
    make_edge_case_corpus,
    load_reference_encoder,
    write_corpus,
)


@pytest.fixture(scope="session")
def odd_docs():
    return make_edge_case_corpus()


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory, odd_docs):
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(120)] + [
        (None, 1),
        (3, None),
        (5, 0),
        (5, 0),
        (999, 1),
    ]
    return write_corpus(tmp_path_factory.mktemp("odd-corpus"), odd_docs, labels)


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"), [])


@pytest.fixture(scope="session")
def token_ids():
    return load_reference_encoder(TOKENIZER)


@pytest.fixture
def small_batches(spark):
    """Reduce the Arrow batch size so small groups span multiple batches, as large groups would."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
