"""Fault injection helpers for tests."""

import itertools
from collections.abc import Callable


class SimulatedOutage(Exception):
    pass


def fail_once(func: Callable, after: int = 0) -> Callable:
    """Wrap ``func`` to raise :class:`SimulatedOutage` once, letting the first ``after`` calls through."""
    call_counter = itertools.count()

    def wrapper(*args, **kwargs):
        if next(call_counter) == after:
            raise SimulatedOutage
        return func(*args, **kwargs)

    return wrapper
