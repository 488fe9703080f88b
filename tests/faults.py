"""Fault injection for simulating a job crash at a chosen point."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest


@contextmanager
def stopped_at(target_class: type, method_name: str, call: int = 1) -> Iterator[None]:
    """Raise an error in place of the method's ``call``-th invocation and assert that the block fails with it."""
    original = getattr(target_class, method_name)
    call_counter = count(1)

    def inject_failure(*args: object, **kwargs: object) -> object:
        if next(call_counter) == call:
            raise InterruptedError("stopped by the test")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(target_class, method_name, inject_failure)
        yield
