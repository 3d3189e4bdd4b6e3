"""Memory of reused workers: each keeps the cache of one operator at a time."""

from __future__ import annotations

import ctypes
from typing import Protocol


class Clearable(Protocol):
    def clear(self) -> None: ...


_holder: Clearable | None = None


def _give_back() -> None:
    """Return freed memory to the system, which the C library else keeps for this worker alone."""
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # other C libraries than GNU's have none
    if trim:
        trim(0)


def claim(cache: Clearable) -> None:
    """Let ``cache`` be the one that this worker keeps, and empty the one that another operator left."""
    global _holder
    if _holder is not None and _holder is not cache:
        _holder.clear()
        _give_back()
    _holder = cache
