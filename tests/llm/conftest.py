import pyarrow.parquet as pq
import pytest
from hypothesis import settings

from tillwright.llm.vocabularies import (
    RANKS_FILE,
    WORD_PIECES_FILE,
    read_token_ranks,
    read_word_pieces,
    get_tokenizer_path,
)

settings.register_profile("repeatable", deadline=None, derandomize=True, database=None)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def ranks():
    return read_token_ranks(get_tokenizer_path(RANKS_FILE))


@pytest.fixture(scope="session")
def word_pieces():
    return read_word_pieces(get_tokenizer_path(WORD_PIECES_FILE))


@pytest.fixture(scope="session")
def sample_documents(sample_store):
    return (
        pq.read_table(f"{sample_store}/documents.parquet").sort_by("doc_id").to_pydict()
    )
