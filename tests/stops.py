"""Fault injection: fail a job at a chosen point to simulate losing a node."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest


@contextmanager
def stopping(
    owner, name: str, when: Callable[..., bool] | None = None, after=False
) -> Iterator:
    """Patch `owner.name` to raise before it runs (or after, if `after`), and assert the block fails."""
    original = getattr(owner, name)

    def inject_failure(*args, **kwargs):
        if when is not None and not when(*args, **kwargs):
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError("stopped by the test")

    with patch.object(owner, name, inject_failure), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
