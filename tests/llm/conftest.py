"""Fixtures for the corpus operators."""

import pytest

from eventloom.operators import joins


@pytest.fixture
def nothing_fits_broadcast(monkeypatch):
    """Force the large-table code paths: shuffle instead of broadcast joins, and hot key salting."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 5)
