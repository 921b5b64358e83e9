import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.llm import made_up


@pytest.fixture(scope="session")
def tokenizer_dir():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def corpus_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def corpus_texts(corpus_dir):
    documents = pq.read_table(f"{corpus_dir}/documents.parquet").to_pydict()
    return dict(zip(documents["doc_id"], documents["text"]))


@pytest.fixture(scope="session")
def odd_docs(spark):
    return made_up.with_clashing_columns(made_up.table(spark, made_up.edge_case_rows()))


@pytest.fixture(scope="session")
def no_docs(spark):
    return made_up.table(spark, [])
