"""Write-audit-publish: versioned output directories with atomic commits and retained history.

A job writes to a new, timestamped directory that readers cannot see. Publishing commits it by
adding a small numbered pointer file, so a job that fails earlier has no visible effect. No data is
renamed or deleted, so this also works on object stores. Each root supports one writer at a time.
"""

from __future__ import annotations

import posixpath
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from loanlens.errors import OutputExistsError, MissingInputError
from loanlens.sources import filesystem


@dataclass(frozen=True)
class Version:
    """One version of an output. ``notes`` holds lightweight metadata published with it."""

    number: int
    path: str
    notes: dict = field(default_factory=dict)
    published_at: datetime | None = None

    @property
    def name(self) -> str:
        """The version's directory name, relative to the root."""
        return posixpath.basename(self.path)


class VersionedFolder:
    """A versioned output directory whose readers always see one complete snapshot."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _pointer(self, number: int) -> str:
        return f"{self.root}/_published/{number:08d}.json"

    def count(self) -> int:
        """Return the number of published versions, which is also the current version number.

        Version numbers are contiguous, so exponential search finds the latest without listing them.
        """

        def is_unpublished(number: int) -> bool:
            return not filesystem.exists(self.spark, self._pointer(number))

        upper_bound = 1
        while not is_unpublished(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_unpublished
        )

    def version(self, number: int) -> Version:
        """Return the published version with the given number, whether current or superseded."""
        pointer = filesystem.read_json(self.spark, self._pointer(number))
        published_at = datetime.fromisoformat(pointer["published_at"])
        return Version(
            number, f"{self.root}/{pointer['folder']}", pointer["notes"], published_at
        )

    def history(self, after: int = 0) -> list[Version]:
        """Return the published versions with a number greater than ``after``, oldest first."""
        return [self.version(number) for number in range(after + 1, self.count() + 1)]

    def current(self) -> Version | None:
        """Return the latest published version, or ``None`` if there is none."""
        number = self.count()
        return self.version(number) if number else None

    def require(self) -> Version:
        """Return the current version, or raise ``MissingInputError`` if nothing is published."""
        current = self.current()
        if current is None:
            raise MissingInputError(f"nothing has been published at {self.root}")
        return current

    def draft(self, overwrite: bool = False) -> Version:
        """Assign the next version's number and staging path. Call this before doing any work."""
        published_count = self.count()
        if published_count and not overwrite:
            raise OutputExistsError(
                f"{self.root} is published; use overwrite to replace it"
            )
        dir_name = f"{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"
        return Version(published_count + 1, f"{self.root}/{dir_name}")

    def publish(self, draft: Version) -> None:
        """Commit a draft. Fails if another version was published after the draft was created."""
        pointer = {
            "folder": draft.name,
            "published_at": datetime.now(UTC).isoformat(),
            "notes": draft.notes,
        }
        filesystem.write_json(self.spark, self._pointer(draft.number), pointer)

    def confirm(self) -> None:
        """Republish the current data as a new version to record that it is still valid."""
        current = self.require()
        self.publish(replace(current, number=current.number + 1))

    @contextmanager
    def publishing(self, overwrite: bool = False) -> Iterator[Version]:
        """Yield a draft, and publish it unless the block raises."""
        draft = self.draft(overwrite)
        yield draft
        self.publish(draft)
