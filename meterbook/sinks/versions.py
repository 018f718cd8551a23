"""Versioned manifests that list the Parquet folders in a table.

Overwriting Parquet in place can lose data if the job fails and exposes partial writes to readers.
Data is therefore always written to a new folder, and becomes visible only when a manifest that
references it is committed.
"""

import json
import uuid
from dataclasses import asdict, dataclass, field

from meterbook.sinks.files import Folder


@dataclass(frozen=True)
class Version:
    """A table snapshot. Version 0 is the table before its first write.

    Attributes:
        folders: The Parquet folders, relative to the table root.
        schema: The table schema as a DDL string.
        changed_in: The version number that last modified each partition.
        marks: Progress metadata committed atomically with the data.
    """

    number: int = 0
    folders: list[str] = field(default_factory=list)
    schema: str | None = None
    changed_in: dict[str, int] = field(default_factory=dict)
    marks: dict[str, int | None] = field(default_factory=dict)

    def changed_since(self, number: int) -> list[str]:
        """Return the partitions modified after version ``number``."""
        return [
            partition
            for partition, last_modified in self.changed_in.items()
            if last_modified > number
        ]


class VersionLog:
    """A table's commit log, stored as ``versions/<number>/manifest.json``."""

    def __init__(self, folder: Folder) -> None:
        self._folder = folder
        self._known = Version()

    def get(self, number: int) -> Version:
        """Load version ``number`` from its manifest."""
        return Version(**self._manifest(number)["version"])

    def latest(self) -> Version:
        """Return the latest version.

        Version numbers are contiguous, so an exponential search avoids listing the log directory.
        """
        cached_version = self._known
        number, step = cached_version.number, 1
        while step:
            if self._folder.has(f"versions/{number + step}/manifest.json"):
                number, step = number + step, step * 2
            else:
                step //= 2
        if number != cached_version.number:
            cached_version = self._known = self.get(number)
        return cached_version

    def publish(self, version: Version) -> bool:
        """Commit ``version``. Return False if another writer already committed that number.

        A rename never overwrites a non-empty directory, so exactly one writer succeeds.
        """
        writer_id = uuid.uuid4().hex
        staging_dir = f"versions/draft-{writer_id}"
        manifest = json.dumps({"writer": writer_id, "version": asdict(version)})
        self._folder.write_text(f"{staging_dir}/manifest.json", manifest)
        self._folder.rename(staging_dir, f"versions/{version.number}")
        return self._manifest(version.number)["writer"] == writer_id

    def _manifest(self, number: int) -> dict:
        return json.loads(self._folder.read_text(f"versions/{number}/manifest.json"))
