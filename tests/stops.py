"""Fault injection for simulating a job crash at a chosen step."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest


@contextmanager
def stopping_in(
    target: type, method_name: str, after_calls: int = 0, finished: bool = False
) -> Iterator:
    """Patch a method to raise after `after_calls` successful calls and expect the block to fail.

    If `finished` is true, the failing call runs the original method before raising.
    """
    original, calls = getattr(target, method_name), []

    def inject_failure(*args, **kwargs):
        calls.append(method_name)
        result = (
            original(*args, **kwargs) if finished or len(calls) <= after_calls else None
        )
        if len(calls) > after_calls:
            raise InterruptedError("stopped by the test")
        return result

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(target, method_name, inject_failure)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
