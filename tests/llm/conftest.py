import os

import pytest
from tokenizers import Tokenizer

from tidemark.llm import recipe


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tokenizer(spark):
    return recipe.tokenizer(spark)


@pytest.fixture(scope="session")
def library() -> Tokenizer:
    """Load the same tokenizer directly with the ``tokenizers`` library, as a reference implementation."""
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
