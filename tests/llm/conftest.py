"""Fixtures for the corpus operators."""

import pytest


@pytest.fixture(scope="session")
def small_corpus(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture
def without_broadcasts(as_if_large, monkeypatch):
    """Disable size-based broadcasts so that joins shuffle as they would on a large corpus."""
    monkeypatch.setattr("tillwork.operators.lookup.BROADCAST_ROWS", -1)
