"""Shared tokenizer fixtures."""

import pytest
from tokenizers import Tokenizer

from slipbook.llm.tokenizer import BYTE_PAIR_FILE, BytePairEncoder, get_tokenizer_path


@pytest.fixture(scope="session")
def encoder(spark):
    return BytePairEncoder(spark, parse_special=True)


@pytest.fixture(scope="session")
def plain_ids():
    """Return a function that computes reference token ids with the `tokenizers` library."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_PAIR_FILE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
