import os

import pytest
from tokenizers import Tokenizer

from waymark.llm.queries import get_default_tokenizer_path


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "Set TOKENIZER_DIR to the folder of tokenizer files.", pytrace=False
        )
    return get_default_tokenizer_path()


@pytest.fixture(scope="session")
def encode(tokenizer_path):
    """Return a function that encodes text to reference token IDs using the ``tokenizers`` library directly."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
