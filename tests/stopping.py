"""Fault injection helpers that simulate a node failure at a chosen point in a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest


class SimulatedCrash(Exception):
    pass


@contextmanager
def stopped_at(owner: object, name: str, call: int = 1) -> Iterator[None]:
    """Patch function `name` on `owner` to crash on its `call`-th call, and assert that the block raises that error."""
    original = getattr(owner, name)
    call_counter = count(1)

    def crash_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise SimulatedCrash("stopped by the test")
        return original(*args, **kwargs)

    # Match on the message because streaming queries wrap the error in their own exception type.
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(owner, name, crash_on_nth_call)
        yield
