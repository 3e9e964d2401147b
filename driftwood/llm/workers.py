"""What a Python worker keeps from one task to the next."""

from __future__ import annotations

from collections.abc import Callable, Hashable

_held: dict[Hashable, object] = {}


def held(key: Hashable, make: Callable[[], object]) -> object:
    """The object that this worker made for ``key``, or a new one.

    Spark reuses workers for later stages, and objects remember words that they have met.  A worker holds only the
    one asked for last, so what finished stages remembered doesn't add up.
    """
    if key not in _held:
        _held.clear()
        _held[key] = make()
    return _held[key]
