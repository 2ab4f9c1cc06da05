"""The tokenizer folder for tests of operators that encode texts."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizers_folder() -> str:
    return os.environ["TOKENIZER_DIR"]
