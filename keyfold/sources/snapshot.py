"""One snapshot of a table for the several actions of a load.

``memory`` persists the rows in executor memory and disk: fast, and released on exit;
a lost executor's blocks are recomputed from the source, which a load leaves untouched
until its final, staged write.  ``reliable`` copies the rows to the shared work folder,
so the snapshot survives executor loss even if the source changes; the copy is removed
on exit.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from keyfold.sinks.files import stage
from keyfold.sources.workspace import remove_work_folder


@contextmanager
def snapshot(df: DataFrame, mode: str = "memory") -> Iterator[DataFrame]:
    """Yield a frame whose every action sees the same rows; release it afterwards."""
    if mode == "memory":
        held = df.persist(StorageLevel.MEMORY_AND_DISK)
        held.count()  # materialise every partition once
        try:
            yield held
        finally:
            held.unpersist()
    elif mode == "reliable":
        held, folder = stage(df, "snapshot")
        try:
            yield held
        finally:
            remove_work_folder(df.sparkSession, folder)
    else:
        raise ValueError(f"mode must be 'memory' or 'reliable', not {mode!r}")
