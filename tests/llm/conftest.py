"""Fixtures for the text operators."""

import pytest

from barloom.operators import skew


@pytest.fixture
def at_scale(monkeypatch, cut_long_series):
    """Force the large-corpus code paths by disabling side table broadcasts and lowering the hot key threshold."""
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
