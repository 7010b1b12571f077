"""Tables that can be read at any moment, also while a load replaces them.

A load never touches files that a reader may be using.  It writes complete new files to a
folder of its own under ``<table>/_loads`` and then adds a small numbered note that names
the folders which now make up the table.  Readers follow the newest note, so they see the
table either before the load or after it, and earlier versions stay readable.  A load that
stops leaves no note, and with it no trace in the table.

A folder of plain files that has no notes yet is the table as it is; its files stay where
they are when the first load takes over.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from keyfold.sources.workspace import list_children, make_folder, read_note, rename, write_note

# Spark's readers pass over names that start with an underscore, so a plain read of an
# older table's folder never meets the files of a load.
LOADS = "_loads"
_NOTE = "version-"
WHOLE = ""


class ConcurrentLoadError(RuntimeError):
    """Another load has replaced the table in the meantime; run this one again."""


@dataclass(frozen=True)
class Version:
    """What a note says: for each part of the table (``WHOLE``, or the name of a partition
    folder) the load whose folder holds it."""

    number: int
    parts: dict[str, str]


def version_numbers(spark: SparkSession, table: str) -> list[int]:
    """Numbers of the versions that can be read, oldest first."""
    notes = [n for n in list_children(spark, f"{table}/{LOADS}") if n.startswith(_NOTE) and n.endswith(".json")]
    return sorted(int(n[len(_NOTE) : -len(".json")]) for n in notes)


def read_version(spark: SparkSession, table: str, number: int | None = None) -> Version | None:
    """The newest version, or the one asked for; ``None`` if no load has finished yet."""
    known = version_numbers(spark, table)
    if number is None:
        if not known:
            return None
        number = known[-1]
    elif number not in known:
        raise ValueError(f"{table} has no version {number}")
    note = read_note(spark, f"{table}/{LOADS}/{_NOTE}{number:09d}.json")
    return Version(number, json.loads(note))


def folder_of(table: str, load: str, part: str = WHOLE) -> str:
    return f"{table}/{LOADS}/{load}" + (f"/{part}" if part else "")


def write_load(spark: SparkSession, table: str, write: Callable[[str], None]) -> str:
    """Have ``write`` fill a new folder of the table, which no reader follows yet; returns
    the load's name.  The ``name=value`` form lets Spark read parts of several loads as
    one partitioned dataset."""
    load = f"load={uuid.uuid4().hex[:12]}"
    make_folder(spark, f"{table}/{LOADS}")
    write(folder_of(table, load))
    return load


def publish(spark: SparkSession, table: str, parts: dict[str, str], after: Version | None) -> Version:
    """Make ``parts`` the table's newest version, provided that ``after`` still is.

    The note is written under another name and renamed, so it appears complete or not at
    all."""
    number = after.number + 1 if after else 1
    note = f"{table}/{LOADS}/{_NOTE}{number:09d}.json"
    newest = version_numbers(spark, table)[-1:]
    if newest != ([after.number] if after else []):
        raise ConcurrentLoadError(f"{table} is at version {newest}, not {number - 1}")
    draft = f"{table}/{LOADS}/draft-{uuid.uuid4().hex[:12]}"
    write_note(spark, draft, json.dumps(parts, sort_keys=True))
    rename(spark, draft, note)
    return Version(number, parts)


def replace_whole(spark: SparkSession, table: str, write: Callable[[str], None]) -> Version:
    """Replace the whole table by what ``write`` writes to the folder it is given; it may
    read the table's current contents."""
    before = read_version(spark, table)
    return publish(spark, table, {WHOLE: write_load(spark, table, write)}, before)


def current_folder(spark: SparkSession, table: str, number: int | None = None) -> str:
    """The folder that holds a table stored as a whole, in its newest version or the one
    asked for."""
    version = read_version(spark, table, number)
    return folder_of(table, version.parts[WHOLE]) if version else table


def outdated_folders(spark: SparkSession, table: str, keep: int = 1) -> list[str]:
    """Folders that the newest ``keep`` versions don't use.  The library never deletes
    them, as readers may still be at work there; delete them while no load runs."""
    used = {f for n in version_numbers(spark, table)[-keep:] for f in _folders(table, read_version(spark, table, n))}
    held = []
    for load in list_children(spark, f"{table}/{LOADS}"):
        if load.startswith("load="):
            parts = [p for p in list_children(spark, folder_of(table, load)) if "=" in p] or [WHOLE]
            held += [folder_of(table, load, part) for part in parts]
    return [folder for folder in held if folder not in used]


def _folders(table: str, version: Version) -> list[str]:
    return [folder_of(table, load, part) for part, load in version.parts.items()]
