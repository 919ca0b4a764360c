from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from trackfence.llm.support.vocabularies import resolve_vocabulary_path
from trackfence.llm.tokens import BytePairEncoder, load_encoder


@pytest.fixture(scope="session")
def encoder() -> BytePairEncoder:
    return load_encoder()


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that encodes text to reference token ids using the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path("byte_bpe_50k.json")))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
