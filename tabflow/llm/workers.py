"""Memory of Python workers.  Spark keeps them for later tasks, so what one task leaves behind is missing in the next."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

import pyarrow as pa


def give_back_memory() -> None:
    """Return freed memory to the system, which the allocators would otherwise keep."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def frees_memory(work: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``work`` over the batches of a task, giving back its memory when the task ends."""

    @wraps(work)
    def run(batches: Iterator) -> Iterator:
        yield from work(batches)
        give_back_memory()

    return run


@contextmanager
def no_cycle_search() -> Iterator[None]:
    """Pause Python's search for reference cycles, which thousands of new tuples would start again and again."""
    enabled = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if enabled:
            gc.enable()
