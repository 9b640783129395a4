import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from quotemill.llm.vocabulary import DEFAULT_FILE


@pytest.fixture(scope="session")
def token_ids():
    """Return a reference encoder that maps text to token IDs using the `tokenizers` library."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
