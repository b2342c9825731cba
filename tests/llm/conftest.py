import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tillstone.llm.tokenizing import DEFAULT_TOKENIZER_FILE


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE))
    )
