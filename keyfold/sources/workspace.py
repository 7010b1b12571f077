"""The shared work folder and the few file-system steps a safe load needs.

Staging output and stream checkpoints must live where every executor
and a restarted driver can reach them.  The folder is the one the cluster names in
``spark.checkpoint.dir``.  Only a local-mode session without that setting gets a fresh
temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

_OWN_FOLDERS: set[str] = set()
# The staged copies of the load that runs in this thread; loads in other threads have
# their own list.
_TRANSIENT: ContextVar[list[str] | None] = ContextVar("transient", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if folder:
        return folder
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="keyfold-"))
    else:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, purpose: str, transient: bool = False) -> str:
    """A new, unique folder path under the shared folder; nothing is created yet.

    A ``transient`` folder (a staged copy) is removed when the enclosing
    :func:`transient_scope` completes."""
    path = f"{shared_folder(spark)}/keyfold-work/{purpose}-{uuid.uuid4().hex[:12]}"
    _OWN_FOLDERS.add(path)
    current = _TRANSIENT.get()
    if transient and current is not None:
        current.append(path)
    return path


@contextmanager
def transient_scope(spark: SparkSession) -> Iterator[None]:
    """Remove the transient folders made inside the block once it completes.  After a
    failure they stay, so staged contents can still be recovered."""
    own: list[str] = []
    token = _TRANSIENT.set(own)
    try:
        yield
    finally:
        _TRANSIENT.reset(token)
    for path in own:
        if path in _OWN_FOLDERS and path_exists(spark, path):
            remove_work_folder(spark, path)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it does not exist."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def make_folder(spark: SparkSession, path: str) -> None:
    fs, p = _fs_path(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs_path(spark, src)
    _, d = _fs_path(spark, dst)
    if not fs.rename(s, d):
        raise OSError(f"could not rename {src} to {dst}")


def read_note(spark: SparkSession, path: str) -> str:
    """Contents of a small text file; empty when there is none."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return ""
    stream = fs.open(p)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, replacing its contents."""
    fs, p = _fs_path(spark, path)
    stream = fs.create(p, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def remove_work_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that :func:`new_work_folder` handed out in this run.

    Any other path is refused: a load never deletes what it was given.
    """
    if path not in _OWN_FOLDERS:
        raise ValueError(f"refusing to delete a folder this run did not create: {path}")
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)
    _OWN_FOLDERS.discard(path)
