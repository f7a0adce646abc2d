"""Fixtures for the corpus tests: the project's tokenizer and a reference encoder from the ``tokenizers`` package."""

import os

import pytest
from tokenizers import Tokenizer

from account_pulse.llm.bpe import DEFAULT_TOKENIZER_FILE, BytePairTokenizer


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            f"set TOKENIZER_DIR to the folder that holds {DEFAULT_TOKENIZER_FILE}",
            pytrace=False,
        )
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def tokenizer(spark, tokenizer_dir):
    return BytePairTokenizer.load(spark)


@pytest.fixture(scope="session")
def expected_ids(tokenizer_dir):
    reference = Tokenizer.from_file(os.path.join(tokenizer_dir, DEFAULT_TOKENIZER_FILE))
    return lambda text: reference.encode(text or "", add_special_tokens=False).ids
