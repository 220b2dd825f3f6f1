from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from tillflow.llm.queries import VOCABULARY_FILE, load_word_vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return load_word_vocabulary()


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
