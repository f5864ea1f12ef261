import pytest

from holdfast.llm.jobs import vocabulary_path
from holdfast.llm.tokenizing import Tokenizer


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
