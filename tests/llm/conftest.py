"""Shared fixtures for the corpus operator tests."""

import random

import pytest
from tokenizers import Tokenizer

from starmart.llm.tokenizing import get_default_tokenizer_file


@pytest.fixture
def pick():
    return random.Random(11)


@pytest.fixture(scope="session")
def tokenizer_file():
    return get_default_tokenizer_file()


@pytest.fixture(scope="session")
def plain_ids(tokenizer_file):
    """Return a function that encodes a whole text to token ids directly with the tokenizer."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
