"""Garbage collection tuning for Python workers, which Spark reuses across tasks."""

import gc

# The interpreter may freeze a few hundred objects by itself; the array libraries have far more.
_GC_FREEZE_THRESHOLD = 10_000


def freeze_gc_once() -> None:
    """Exclude the imported libraries from cyclic garbage collection, once per worker.

    A worker runs a collection after every task, which delays the next task.
    """
    if gc.get_freeze_count() < _GC_FREEZE_THRESHOLD:
        gc.freeze()
