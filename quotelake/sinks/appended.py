"""Exactly-once file appends to plain folders.

Each batch is staged, committed by writing a receipt (its commit record), then moved into place.
If a run is interrupted after the commit, the next run completes the move. Unlike the output of
Spark's streaming file sink, these folders can be read by any tool and appended to by other jobs.
"""

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrameWriter, SparkSession

from quotelake import filesystem
from quotelake.workspace import run_concurrently


@dataclass(frozen=True)
class Appender:
    """Appends to folders under ``root``, storing commit records in the ``receipts`` subfolder."""

    spark: SparkSession
    root: str
    receipts: str

    def receipt_file(self, name: str | int) -> str:
        """Return the path of a batch's commit record, a single-line JSON file."""
        return f"{self.root}/{self.receipts}/{name}.json"

    def receipt(self, name: str | int) -> dict | None:
        """Return a batch's commit record, or None if it was never committed."""
        text = filesystem.read_text(self.spark, self.receipt_file(name))
        return text and json.loads(text)

    def last_number(self) -> int:
        """Return the last committed batch number, assuming sequential names starting at 1."""
        return filesystem.last_number(self.spark, self.receipt_file)

    def append(
        self,
        name: str | int,
        writers: Mapping[str, DataFrameWriter],
        pre_commit_hook: Callable[[], Mapping | None] = dict,
        **metadata,
    ) -> None:
        """Append each writer's files to its folder in order, recording ``metadata`` in the commit.

        After staging, ``pre_commit_hook`` returns any metadata known only after the write. It can
        set ``folders`` to restrict which folders are appended to, or return None to abort.

        Raises ``StorageError`` without appending anything if batch ``name`` is already committed.
        """
        staging_id = f"{name}.{uuid.uuid4().hex}"
        staging_path = f"{self._staging}/{staging_id}"
        write_tasks = [
            partial(writer.save, f"{staging_path}/{folder}")
            for folder, writer in writers.items()
        ]
        run_concurrently(self.spark, *write_tasks)

        if (write_metadata := pre_commit_hook()) is not None:
            commit_record = {
                "stage": staging_id,
                "folders": list(writers),
                **metadata,
                **write_metadata,
            }
            filesystem.write_text(
                self.spark, f"{staging_path}/_receipt", json.dumps(commit_record)
            )
            filesystem.publish_file(
                self.spark, f"{staging_path}/_receipt", self.receipt_file(name)
            )
            self._move(staging_id, commit_record["folders"])
        filesystem.remove_temp_folder(self.spark, staging_path)

    def finish(self) -> None:
        """Recover committed but interrupted batches by moving their remaining files into place."""
        for staging_id in filesystem.list_folder(self.spark, self._staging):
            commit_record = self.receipt(staging_id.rpartition(".")[0])
            if commit_record and commit_record["stage"] == staging_id:
                self._move(staging_id, commit_record["folders"])

    @property
    def _staging(self) -> str:
        return f"{self.root}/_staged"

    def _move(self, staging_id: str, folders: Sequence[str]) -> None:
        for folder in folders:
            staging_path = f"{self._staging}/{staging_id}/{folder}"
            for name in filesystem.list_folder(self.spark, staging_path):
                if "=" in name:
                    self._move(staging_id, [f"{folder}/{name}"])
                elif name.startswith("part-"):
                    target_path = f"{self.root}/{folder}/{name}"
                    filesystem.publish_file(
                        self.spark, f"{staging_path}/{name}", target_path
                    )
