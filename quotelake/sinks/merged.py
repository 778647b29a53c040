"""Partitioned Parquet tables with atomic merges.

Overwriting a partition while reading it would lose rows if the job failed midway. Instead, each
change writes the affected partitions to a new ``load=<id>`` folder, and takes effect when a
numbered commit file references them. Readers never see a partial change.
"""

import json
import logging
import time
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from quotelake import filesystem
from quotelake.errors import StorageError
from quotelake.schemas import Schema, to_ddl
from quotelake.workspace import create_small_df

log = logging.getLogger(__name__)

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class Commit:
    """A table snapshot: the load IDs for each partition value, and the labels of all changes.

    ``pins`` holds the commit numbers of other tables that are consistent with this commit.
    """

    partition: str
    number: int = 0
    loads: dict[str, list[str]] = field(default_factory=dict)
    labels: list[str] = field(default_factory=list)
    pins: dict[str, int] = field(default_factory=dict)


class MergedTable:
    """A table as of its latest commit. Supports only one writer at a time.

    ``partition`` names a non-null integer or date column of ``layout``. Opening the table ``at``
    an earlier commit reads that snapshot, and writing to it discards the later commits' changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: Schema,
        partition: str,
        at: int | None = None,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.layout = layout
        self.partition = partition
        latest = filesystem.last_number(spark, self._commit_file)
        self.commit = replace(
            self._read_commit(latest if at is None else at), number=latest
        )
        if self.commit.partition != partition:
            raise StorageError(
                f"{path} is partitioned by {self.commit.partition}, not {partition}"
            )
        self._written: set[str] = set()
        self._superseded_at: dict[str, float] = {}

    def reopened(self) -> "MergedTable":
        """Return a new instance of this table that includes commits from other writers."""
        return MergedTable(self.spark, self.path, self.layout, self.partition)

    def folder(self, load_id: str, partition_value: str) -> str:
        """Return the path of a partition's folder within a load."""
        return f"{self.path}/load={load_id}/{self.partition}={partition_value}"

    def folders(self, partitions: Iterable | None = None) -> list[str]:
        """List the folders referenced by the current commit, optionally only for ``partitions``."""
        loads = self.commit.loads
        selected = (
            loads if partitions is None else set(map(str, partitions)) & set(loads)
        )
        return [
            self.folder(load, value)
            for value in sorted(selected)
            for load in loads[value]
        ]

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        return self.read_folders(self.folders(partitions))

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        """Read the rows in the given table folders."""
        if not folders:
            return create_small_df(self.spark, [], self.layout)
        reader = self.spark.read.schema(to_ddl({**self.layout, "load": "string"}))
        return (
            reader.option("basePath", self.path).parquet(*folders).select(*self.layout)
        )

    def replace(
        self, df: DataFrame, partitions: Iterable, label: str | None = None
    ) -> None:
        """Overwrite the given partitions with ``df``."""
        updates = {str(value): [] for value in partitions}
        if updates:
            updates |= {value: [load] for value, load in self.write_load(df).items()}
        if updates or label not in (None, *self.commit.labels):
            self.commit_loads(updates, label)

    def merge(
        self,
        source_df: DataFrame,
        partitions: Sequence,
        merge_fn: MergeFunction,
        label: str | None = None,
    ) -> None:
        """Overwrite ``partitions`` with ``merge_fn(stored_df, source_df)``.

        ``partitions`` must include every partition present in ``source_df``.
        """
        self.replace(merge_fn(self.read(partitions), source_df), partitions, label)

    def write_load(self, df: DataFrame, prefix: str = "") -> dict[str, str]:
        """Stage rows as an uncommitted load and return its ID keyed by partition value."""
        load_id = prefix + uuid.uuid4().hex
        path = f"{self.path}/load={load_id}"
        df.select(*self.layout).write.partitionBy(self.partition).parquet(path)
        names = filesystem.list_folder(self.spark, path)
        partition_values = [name.partition("=")[2] for name in names if "=" in name]
        if not partition_values:
            filesystem.remove_temp_folder(self.spark, path)
        self._written.update(self.folder(load_id, value) for value in partition_values)
        return dict.fromkeys(partition_values, load_id)

    def commit_loads(
        self,
        updates: Mapping[str, list[str]],
        label: str | None = None,
        pins: Mapping[str, int] | None = None,
    ) -> None:
        """Atomically replace the list of loads for each partition in ``updates``."""
        old_folders = set(self.folders(updates))
        parent = self.commit
        loads = {
            value: ids for value, ids in {**parent.loads, **updates}.items() if ids
        }
        labels = sorted({*parent.labels, label} - {None})
        commit = Commit(
            self.partition,
            parent.number + 1,
            loads,
            labels,
            {**parent.pins, **(pins or {})},
        )

        draft_path = f"{self.path}/_commits/draft-{uuid.uuid4().hex}.json"
        filesystem.write_text(
            self.spark, draft_path, json.dumps(asdict(commit), sort_keys=True)
        )
        filesystem.publish_file(
            self.spark, draft_path, self._commit_file(commit.number)
        )
        self.commit = commit
        superseded = (old_folders - set(self.folders(updates))) & self._written
        self._written -= superseded
        self._superseded_at |= dict.fromkeys(superseded, time.monotonic())
        log.info(
            "%s: commit %d changed %d partition(s)",
            self.path,
            commit.number,
            len(updates),
        )

    def expire(self, grace_seconds: float = 0) -> None:
        """Delete folders this instance wrote and then superseded at least ``grace_seconds`` ago."""
        for folder, superseded_at in list(self._superseded_at.items()):
            if time.monotonic() - superseded_at >= grace_seconds:
                filesystem.remove_temp_folder(self.spark, folder)
                del self._superseded_at[folder]

    def expirable(self) -> list[str]:
        """List unreferenced folders, which are safe to delete while no job is running."""
        loads = (
            name
            for name in filesystem.list_folder(self.spark, self.path)
            if "=" in name
        )
        existing_folders = (
            f"{self.path}/{load}/{name}"
            for load in loads
            for name in filesystem.list_folder(self.spark, f"{self.path}/{load}")
            if "=" in name
        )
        return sorted(set(existing_folders) - set(self.folders()))

    def _read_commit(self, number: int) -> Commit:
        if not number:
            return Commit(self.partition)
        return Commit(
            **json.loads(filesystem.read_text(self.spark, self._commit_file(number)))
        )

    def _commit_file(self, number: int) -> str:
        return f"{self.path}/_commits/{number}.json"
