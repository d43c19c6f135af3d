import pytest
from tokenizers import Tokenizer

from tests.llm.support import tokenizer_path
from venuelens.llm.vocabulary import load_vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return load_vocabulary(tokenizer_path())


@pytest.fixture(scope="session")
def library():
    return Tokenizer.from_file(tokenizer_path())
