import pyarrow.parquet as pq
import pytest

from edgemate.llm import read_tokenizer
from edgemate.llm.queries import TOKENIZER
from tests.llm.corpus import make_documents, make_edge_case_rows, with_clashing_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_clashing_columns(
        make_documents(spark, make_edge_case_rows()).repartition(3)
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_documents(spark, [])


@pytest.fixture(scope="session")
def tokenizer():
    return read_tokenizer(TOKENIZER)


@pytest.fixture(scope="session")
def encode(tokenizer):
    """Return a reference encoder that converts a full text to token ids in one tokenizer call."""
    encoder = tokenizer.load()
    return lambda text: encoder.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    """Return the stored documents keyed by ``doc_id``."""
    rows = pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row for row in rows}
