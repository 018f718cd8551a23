"""A Parquet table with atomic commits that rewrite only the affected partitions."""

import random
import time
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from meterbook.operators.frames import empty_frame
from meterbook.schema import to_ddl
from meterbook.sinks.files import Folder
from meterbook.sinks.versions import Version, VersionLog

_COMPACT_ABOVE_FOLDERS = 32
_MAX_ATTEMPTS = 50
_LONGEST_PAUSE_SECONDS = 30
_LONGEST_WRITE = timedelta(days=7)
_PARTITION = "part"

# Incoming row count per partition for a write.
Extent = Mapping[str, int]
CommitMetadata = Mapping[str, int | None]
Transform = Callable[[DataFrame], DataFrame]


class WriteConflict(RuntimeError):
    """Raised when concurrent writes to the same partitions exhaust the commit retries."""


@dataclass(frozen=True)
class Seed:
    """A table's initial data: ``rows`` transformed by ``prepare``.

    The seed is stored as part of the first write, which avoids writing the table twice.
    """

    rows: DataFrame
    prepare: Transform = lambda rows: rows


class Table:
    """A table at ``path`` that supports concurrent readers and writers.

    Args:
        schema: The DDL schema, required only to read the table before its first write.
        partition: An expression for each row's partition key, usually a date.
        seed: The table's initial data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        partition: Column | None = None,
        seed: Seed | None = None,
    ) -> None:
        self.spark = spark
        self.partition = partition
        self._schema = schema
        self._seed = seed
        self._folder = Folder(spark, path)
        self._log = VersionLog(self._folder)

    def version(self) -> Version:
        """Return the latest table version."""
        return self._log.latest()

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version().number > 0

    def mark(self, name: str) -> int | None:
        """Return the latest commit metadata value for ``name``."""
        return self.version().marks.get(name)

    def read(
        self, partitions: Collection[str] | None = None, version: Version | None = None
    ) -> DataFrame:
        """Read a snapshot of some or all partitions, isolated from later writes."""
        version = version or self.version()
        df = self._scan(version, partitions)
        if partitions is None or version.number:
            return df
        return df.filter(self.partition.isin(list(partitions)))

    def read_matching(self, predicate: Callable[[str], bool]) -> DataFrame:
        """Read partitions whose name matches ``predicate``. An uncommitted seed is read in full."""
        version = self.version()
        partitions = set(map(_partition_of, version.folders))
        return self._scan(version, list(filter(predicate, partitions)))

    def extent(self, rows: DataFrame) -> Extent:
        """Count ``rows`` per partition. Date partitioning keeps the collected result small."""
        return dict(rows.groupBy(self.partition).count().collect())

    def create(self) -> None:
        """Create the table if it doesn't exist, writing the seed if there is one."""
        self.record({})

    def record(self, marks: CommitMetadata) -> None:
        """Commit metadata without changing any rows."""
        self.rewrite(lambda df: df, {}, marks)

    def overwrite(
        self, rows: DataFrame, marks: CommitMetadata | None = None
    ) -> DataFrame:
        """Overwrite the whole table and return the committed snapshot."""
        folders = self._write(rows)
        while True:
            latest = self.version()
            metadata = {**latest.marks, **(marks or {})}
            version = Version(
                latest.number + 1, folders, to_ddl(dict(rows.dtypes)), marks=metadata
            )
            if self._log.publish(version):
                return self.read(version=version)

    def rewrite(
        self,
        transform: Transform,
        partition_counts: Extent | None = None,
        marks: CommitMetadata | None = None,
        affected: Transform | None = None,
    ) -> None:
        """Replace existing rows with the result of applying ``transform`` to them.

        ``transform`` receives the partitions in ``partition_counts`` (the whole table if None), or
        the full seed if it is uncommitted. It must pass through unchanged rows, and is retried on
        the latest data if another writer commits to the same partitions first.

        ``affected`` selects the existing rows that ``transform`` may modify. Target partitions
        with no such rows keep their files: they aren't passed to ``transform``, and its output is
        appended to them.
        """
        self._commit(
            transform, partition_counts, marks or {}, replace=True, affected=affected
        )

    def append(
        self,
        rows: DataFrame,
        partition_counts: Extent | None = None,
        marks: CommitMetadata | None = None,
        key: str | None = None,
    ) -> None:
        """Append ``rows``. If ``key`` is given, skip rows whose key is already stored.

        ``partition_counts`` must cover all of ``rows``. If omitted, it takes an extra scan.
        """

        def get_new_rows(existing_df: DataFrame) -> DataFrame:
            return rows.join(existing_df.select(key), key, "left_anti") if key else rows

        partition_counts = (
            self.extent(rows) if partition_counts is None else partition_counts
        )
        if _find_fragmented_partitions(
            _folders_for_partitions(self.version(), partition_counts)
        ):
            self.rewrite(
                lambda df: df.unionByName(get_new_rows(df)), partition_counts, marks
            )
        else:
            self._commit(get_new_rows, partition_counts, marks or {}, replace=False)

    def superseded_folders(self, keep_versions: int) -> list[str]:
        """List folders superseded before the last ``keep_versions``, or left by failed writes."""
        versions = [
            self._log.get(number) for number in range(self.version().number, 0, -1)
        ]
        retained_versions = versions[: max(keep_versions, 1)]
        retained = {
            folder for version in retained_versions for folder in version.folders
        }
        referenced = {folder for version in versions for folder in version.folders}
        committed_writes = {folder.split("/")[1] for folder in referenced}
        cutoff = f"{datetime.now(UTC) - _LONGEST_WRITE:%Y%m%d}"
        writes = self._folder.children("data") if self._folder.has("data") else []
        orphaned = {
            f"data/{name}"
            for name in writes
            if name < cutoff and name not in committed_writes
        }
        return [
            self._folder / folder
            for folder in sorted((referenced - retained) | orphaned)
        ]

    def _scan(self, version: Version, partitions: Collection[str] | None) -> DataFrame:
        if version.number == 0 and self._seed:
            return self._seed.prepare(self._seed.rows)
        schema = self._schema or version.schema
        if schema is None:
            raise FileNotFoundError(f"no table at {self._folder.path}")
        paths = [
            self._folder / folder
            for folder in _folders_for_partitions(version, partitions)
        ]
        if not paths:
            return empty_frame(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _commit(
        self,
        transform: Transform,
        partition_counts: Extent | None,
        marks: CommitMetadata,
        replace: bool,
        affected: Transform | None = None,
    ) -> None:
        if self._seed and not replace:
            self.create()
        for attempt in range(_MAX_ATTEMPTS):
            if self._try_commit(transform, partition_counts, marks, replace, affected):
                return
            time.sleep(
                random.uniform(0, min(0.25 * 2**attempt, _LONGEST_PAUSE_SECONDS))
            )
        raise WriteConflict(
            f"gave up on {self._folder.path} after {_MAX_ATTEMPTS} attempts"
        )

    def _try_commit(
        self,
        transform: Transform,
        partition_counts: Extent | None,
        marks: CommitMetadata,
        replace: bool,
        affected: Transform | None,
    ) -> bool:
        """Attempt an optimistic commit. Return False if a concurrent write changed the input."""
        snapshot = self.version()
        is_seeding = snapshot.number == 0 and self._seed is not None
        target_partitions = None if is_seeding else partition_counts
        is_metadata_only = target_partitions is not None and not target_partitions
        if is_metadata_only and snapshot.number and not marks:
            return True

        snapshot_folders = _folders_for_partitions(snapshot, target_partitions)
        input_partitions = target_partitions
        if affected and target_partitions and snapshot_folders:
            input_partitions = {
                *self.extent(affected(self._scan(snapshot, target_partitions))),
                *_find_fragmented_partitions(snapshot_folders),
            }
        added_folders = []
        schema = snapshot.schema or self._schema
        if not is_metadata_only:
            df = transform(self._scan(snapshot, input_partitions))
            added_folders = self._write(df)
            schema = to_ddl(dict(df.dtypes))

        removed_folders = (
            set(_folders_for_partitions(snapshot, input_partitions))
            if replace
            else set()
        )
        changed_partitions = (
            {*map(_partition_of, [*removed_folders, *added_folders])} - {""}
            if partition_counts is None
            else partition_counts
        )
        while (
            _folders_for_partitions(latest := self.version(), target_partitions)
            == snapshot_folders
        ):
            number = latest.number + 1
            version = Version(
                number=number,
                folders=[
                    folder for folder in latest.folders if folder not in removed_folders
                ]
                + added_folders,
                schema=schema,
                changed_in=latest.changed_in
                | dict.fromkeys(changed_partitions, number),
                marks={**latest.marks, **marks},
            )
            if self._log.publish(version):
                return True
        return False

    def _write(self, rows: DataFrame) -> list[str]:
        folder = f"data/{datetime.now(UTC):%Y%m%d}-{uuid.uuid4().hex}"
        if self.partition is None:
            rows.write.parquet(self._folder / folder)
            return [folder]
        # Rebalance to split skewed partitions across tasks and coalesce small ones.
        rebalanced_df = rows.withColumn(_PARTITION, self.partition).hint(
            "rebalance", col(_PARTITION)
        )
        rebalanced_df.write.partitionBy(_PARTITION).parquet(self._folder / folder)
        child_paths = (f"{folder}/{child}" for child in self._folder.children(folder))
        return [path for path in child_paths if _partition_of(path)]


def _partition_of(folder: str) -> str:
    """Return the partition value in a folder path, or an empty string if unpartitioned."""
    return folder.partition(f"/{_PARTITION}=")[2]


def _find_fragmented_partitions(folders: list[str]) -> list[str]:
    """Return the partitions whose folder count exceeds the compaction threshold."""
    folder_counts = Counter(map(_partition_of, folders))
    return [
        partition
        for partition, count in folder_counts.items()
        if count > _COMPACT_ABOVE_FOLDERS
    ]


def _folders_for_partitions(
    version: Version, partitions: Collection[str] | None
) -> list[str]:
    """Return the data folders for ``partitions``, or all folders if None."""
    if partitions is None:
        return version.folders
    partition_set = set(partitions)
    return [
        folder for folder in version.folders if _partition_of(folder) in partition_set
    ]
