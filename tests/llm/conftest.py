"""Shared configuration for the corpus operator tests."""

import pytest
from hypothesis import HealthCheck, settings

from repurchase.llm import census

settings.register_profile(
    "repeatable",
    derandomize=True,
    deadline=None,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("repeatable")


@pytest.fixture(autouse=True)
def small_portions(monkeypatch):
    """Reduce the chunk size so that even blocks of small tables are processed in multiple chunks."""
    monkeypatch.setattr(census, "_PORTION_BYTES", 25_000)
