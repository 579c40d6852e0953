"""Fixtures that provide document directories for the corpus queries."""

import os

import pyarrow.parquet as pq
import pytest

from tests.llm import corpora


@pytest.fixture(scope="session")
def made_up_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    pq.write_table(
        corpora.table(corpora.generate_corpus()), data_dir / "documents.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="session")
def no_documents_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("no-documents")
    pq.write_table(corpora.table({}), data_dir / "documents.parquet")
    return str(data_dir)


@pytest.fixture(params=["made_up", "sample"])
def corpus_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def texts(corpus_dir):
    documents = pq.read_table(f"{corpus_dir}/documents.parquet").to_pydict()
    return dict(zip(documents["doc_id"], documents["text"], strict=True))


@pytest.fixture
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of tokenizer files")
