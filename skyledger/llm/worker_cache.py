"""One object that a Python worker keeps from task to task.

Spark reuses workers, so what one operator keeps would stay in memory while the
next one runs. Operators therefore share one place, and those that need no cache
empty it.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Hashable
from typing import Any

import pyarrow as pa

_kept: dict[Hashable, Any] = {}


def kept(key: Hashable, make: Callable[[], Any]) -> Any:
    """The object kept under ``key``; anything else that was kept goes."""
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]


def forget() -> None:
    _kept.clear()
    give_back()


def give_back() -> None:
    """Returns freed memory to the system, so that idle workers leave room for those of the next step."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)
