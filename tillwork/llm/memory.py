"""Release unused Python worker memory between tasks."""

import ctypes
from collections.abc import Callable
from contextlib import suppress

import pyarrow as pa

from tillwork.llm.arrays import Batches


def releasing(step: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """Decorate a `mapInArrow` function to release freed memory to the OS when it finishes.

    Spark reuses Python workers, and their allocators retain freed memory. Without this, every
    worker on an executor, even an idle one, would stay at its peak memory usage across a chain
    of operators.
    """

    def wrapper(batches: Batches) -> Batches:
        yield from step(batches)
        pa.default_memory_pool().release_unused()
        # NumPy allocates through libc, and `malloc_trim` is only available in glibc.
        with suppress(OSError, AttributeError):
            ctypes.CDLL("libc.so.6").malloc_trim(0)

    return wrapper
