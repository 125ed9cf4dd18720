"""Fixture for the public tokenizer used in the packing tests."""

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_stem() -> str:
    """Return the path to the byte-level BPE vocabulary, without a file extension."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
