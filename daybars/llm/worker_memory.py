"""Limit the memory footprint of Python workers, which outlive tasks and share executor memory with the JVM."""

import ctypes
import sys
from collections.abc import Callable, Hashable, Iterator
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import TaskContext

Built = TypeVar("Built")

# Objects cached by this worker's tasks, keyed by stage id. Holds at most one stage at a time.
_stage_cache: dict[int | None, dict] = {}


def get_stage_cache() -> dict:
    """Return this worker's cache for the current stage. The first call in a stage evicts the previous cache."""
    task_context = TaskContext.get()
    stage_id = task_context.stageId() if task_context else None
    if stage_id not in _stage_cache:
        _stage_cache.clear()
        return_free_memory()
    return _stage_cache.setdefault(stage_id, {})


def get_or_build_for_stage(factory: Callable[..., Built], *args: Hashable) -> Built:
    """Return ``factory(*args)``, cached across consecutive tasks of the same stage on this worker."""
    cache, key = get_stage_cache(), (factory, *args)
    if key not in cache:
        cache[key] = factory(*args)
        return_free_memory()
    return cache[key]


@contextmanager
def one_heap() -> Iterator[None]:
    """Temporarily switch Arrow to the system allocator, which NumPy also uses.

    Arrow's default pool retains every intermediate allocation of a growing array.
    """
    previous_pool = pa.default_memory_pool()
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield
    finally:
        pa.set_memory_pool(previous_pool)


def return_free_memory() -> None:
    """Release freed memory still held by this process back to the OS."""
    pa.default_memory_pool().release_unused()
    # Only glibc needs an explicit trim, and only glibc provides malloc_trim.
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
