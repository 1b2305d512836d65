from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def corpus() -> str:
    """Path to the provided test corpus of 1,000 documents."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"
