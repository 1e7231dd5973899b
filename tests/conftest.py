"""Shared fixtures for the test suite."""

from __future__ import annotations

import pytest

from support import make_spark


@pytest.fixture(scope="session")
def spark():
    session = make_spark()
    yield session
    session.stop()
