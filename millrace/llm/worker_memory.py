"""Limit a Python worker's memory usage to what its current step needs.

Spark reuses Python workers. Their caches persist across tasks, as does the freed memory that numpy
and Arrow each retain. Without cleanup, a worker accumulates the memory used by all of a job's steps.
"""

import ctypes
import sys
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache
from typing import ClassVar

import pyarrow as pa

_caches: list = []


def step_cache(function: Callable) -> Callable:
    """Cache a function's latest result across tasks until another step begins."""
    _caches.append(lru_cache(maxsize=1)(function))
    return _caches[-1]


def release_freed_memory() -> None:
    """Release this worker's freed memory to the operating system."""
    pa.default_memory_pool().release_unused()
    # malloc_trim is only available in glibc.
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))


@dataclass(frozen=True)
class Step:
    """A job step identifier, created on the driver and serialized to the step's tasks."""

    id: uuid.UUID = field(default_factory=uuid.uuid4)
    _current: ClassVar["Step | None"] = None

    def begin(self) -> None:
        """Clear step caches and release freed memory, unless this step is already active."""
        if Step._current == self:
            return
        Step._current = self
        for cache in _caches:
            cache.cache_clear()
        release_freed_memory()
