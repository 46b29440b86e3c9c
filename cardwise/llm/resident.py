"""Large objects that a worker process keeps between tasks, one at a time."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

_kept: dict[tuple, Any] = {}


def resident(make: Callable[..., Any], *names: str) -> Any:
    """What ``make`` gives for these names, made once in each worker process; the last other object is let go."""
    key = (make, *names)
    if key not in _kept:
        _kept.clear()
        _kept[key] = make(*names)
    return _kept[key]


def let_go() -> None:
    """Free what is kept: for tasks that need the memory for themselves."""
    _kept.clear()
