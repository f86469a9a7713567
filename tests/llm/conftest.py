"""Fixtures for the corpus operators."""

import pytest

from quotemill.llm import frames


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request, monkeypatch):
    """Run a test with broadcast joins, then with the salted joins used for lookups too large to broadcast."""
    if request.param == "salted":
        monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", -1)
