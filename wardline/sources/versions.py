"""Versioned outputs that a failed run cannot corrupt.

Spark's overwrite mode deletes the old files before the new ones exist, so a failed run leaves
nothing to read. This module stages new files first, then writes a small commit file listing the
*parts*, the files or subfolders that make up the current output::

    features/
        _commits/00000002.json
        v00000001-5f0c9a1e/part-...
        v00000002-b7d2403c/part-...

Data from earlier runs is never deleted: superseded parts are left to the owner's retention policy.
Each output supports only one writer at a time.
"""

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import SparkSession

from wardline.sources.files import Location

# Readers ignore names that start with an underscore.
_SUPERSEDED = "_superseded"


@dataclass(frozen=True)
class Version:
    """A snapshot of an output. ``parts`` maps part names, oldest first, to the number of writes in each.

    A Parquet table also has a ``schema`` and an optional ``key``. ``label`` identifies the committed write.
    """

    number: int = 0
    parts: dict[str, int] = field(default_factory=dict)
    schema: dict | None = None
    key: list[str] = field(default_factory=list)
    label: str | None = None

    def next_part(self) -> str:
        """Generate a subfolder name unique to this attempt to write the next version."""
        return f"v{self.number + 1:08d}-{uuid.uuid4().hex[:8]}"


class VersionLog:
    """Commit log for an output folder. Commits are looked up by name, so a long history doesn't slow writes."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = Location(spark, folder)
        self._newest = Version()

    def latest(self) -> Version:
        """Return the latest version, or version 0 if nothing has been committed."""
        number, step = self._newest.number, 1
        while step:
            if self._commit_file(number + step).exists():
                number, step = number + step, 2 * step
            else:
                step //= 2
        if number > self._newest.number:
            self._newest = Version(**json.loads(self._commit_file(number).read_text()))
        return self._newest

    def has(self, label: str) -> bool:
        """Return whether any commit has this label."""
        return self.latest().label == label or self._marker(label).exists()

    def superseded(self) -> list[str]:
        """Return the paths of parts no longer needed by new readers or in-progress writes."""
        latest = self.latest()
        archive_dir = self.folder / _SUPERSEDED
        unreferenced = (
            part
            for part in self.folder.children("v" + "[0-9]" * 8 + "-*")
            if part not in latest.parts
        )
        parts = [
            self.folder / part
            for part in unreferenced
            if int(part[1:9]) <= latest.number
        ]
        return [
            location.path
            for location in [
                *parts,
                *(archive_dir / name for name in archive_dir.children("*")),
            ]
        ]

    def commit(self, version: Version, label: str) -> None:
        """Commit ``version``, raising ``FileExistsError`` if a concurrent writer committed first."""
        previous = self.latest()
        if previous.number != version.number - 1:
            raise FileExistsError(f"Another job is writing to {self.folder.path}")
        # Write the previous label's marker before superseding its commit, so a crash can't lose the label.
        if previous.label and not (marker := self._marker(previous.label)).exists():
            marker.write_text("")
        labelled_version = replace(version, label=_validate_label(label))
        self._commit_file(version.number).write_text(
            json.dumps(asdict(labelled_version))
        )
        self._newest = labelled_version

    def _commit_file(self, number: int) -> Location:
        return self.folder / f"_commits/{number:08d}.json"

    def _marker(self, label: str) -> Location:
        return self.folder / f"_commits/labels/{_validate_label(label)}"


@contextmanager
def replacing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path whose contents replace the output in ``folder`` if the block succeeds.

    New files go directly in ``folder``, so readers unaware of the commit log see each row once. The
    previous output moves to ``_superseded``, and files not written by this library are left in place.
    """
    log = VersionLog(spark, folder)
    previous = log.latest()
    with log.folder.passing_child("_incoming") as temp_dir:
        staging_dir = temp_dir / "output"
        yield staging_dir.path
        new_parts = {
            name: 1 for name in staging_dir.children("*") if name != "_SUCCESS"
        }
        if conflicts := [
            name
            for name in log.folder.children("*")
            if name in new_parts and name not in previous.parts
        ]:
            raise FileExistsError(f"{folder} already holds {', '.join(conflicts)}")
        # List both old and new parts until the swap completes, so the next run can clean up after a crash.
        log.commit(
            Version(previous.number + 1, {**previous.parts, **new_parts}), "swap"
        )
        for name in previous.parts:
            if (log.folder / name).exists():
                (log.folder / name).move_to(
                    log.folder / f"{_SUPERSEDED}/{previous.number:08d}/{name}"
                )
        for name in new_parts:
            (staging_dir / name).move_to(log.folder / name)
        log.commit(Version(previous.number + 2, new_parts), "replace")


def register_run(spark: SparkSession, folder: str) -> int:
    """Record the start of a run of the job that writes to ``folder`` and return its run number."""
    log = VersionLog(spark, f"{folder}/_runs")
    run_number = log.latest().number + 1
    log.commit(Version(run_number), "run")
    return run_number


def _validate_label(label: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9_-]+", label):
        raise ValueError(
            f"A label may hold only letters, digits, '_' and '-': {label!r}"
        )
    return label
