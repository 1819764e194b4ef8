import os

import pytest
from tokenizers import Tokenizer

from soletra.llm.tokenization import DEFAULT_TOKENIZER
from tests.llm.helpers import create_documents_df, edge_case_rows, with_clashing_columns


@pytest.fixture(scope="session")
def odd_documents(spark):
    return with_clashing_columns(create_documents_df(spark, edge_case_rows()))


@pytest.fixture(scope="session")
def no_documents(spark):
    return create_documents_df(spark, [])


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
