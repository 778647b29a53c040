"""Date-partitioned datasets that overwrite a partition only when its content changes.

Each partition stores its fingerprint and data file count in a marker file that Spark readers skip.
The marker is invalidated before a write and restored afterwards, so an interrupted write always
causes a rewrite, never a false "unchanged". Only one job at a time may write a given partition.
"""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from quotelake import filesystem
from quotelake.functions.json_text import canonical_json
from quotelake.operators.fingerprints import compute_content_fingerprints
from quotelake.schemas import Schema, to_ddl
from quotelake.workspace import create_small_df

log = logging.getLogger(__name__)

WRITTEN = "written"
UNCHANGED = "unchanged"

# JSON lines repeat their keys, so gzip compresses them about tenfold. Partitions up to this size
# are not worth compressing and stay human-readable.
MAX_UNCOMPRESSED_LINES = 100_000

# Gzip is not splittable, so each file is read by a single task.
_LINES_PER_FILE = 500_000

_REWRITE_MARKER = "being rewritten"

# Exclude the run timestamp from fingerprints; otherwise a retry would never match.
_AUDIT_COLUMNS = ("ingested_at",)

DateLike = date | str


@dataclass(frozen=True)
class WriteResult:
    """Write status and resulting row count for one date partition."""

    status: str
    row_count: int


@dataclass(frozen=True)
class DatePartitionedDataset:
    """A Snappy Parquet or canonical JSON Lines dataset under ``<path>/<date_column>=<date>``.

    A JSON write is gzipped if any partition it writes exceeds ``MAX_UNCOMPRESSED_LINES``.
    Compression does not affect fingerprints or how partitions are read.
    """

    spark: SparkSession
    path: str
    file_format: Literal["parquet", "json"]
    layout: Schema
    date_column: str = "as_of"

    def folder(self, day: DateLike) -> str:
        """Return the partition path for a date."""
        return f"{self.path}/{self.date_column}={day}"

    def read(self, days: Iterable[DateLike]) -> DataFrame:
        """Read the given date partitions with the dataset schema, failing on malformed records."""
        schema = {**self.layout, self.date_column: "date"}
        partition_paths = [self.folder(day) for day in days]
        if not partition_paths:
            return create_small_df(self.spark, [], schema)
        reader = self.spark.read.schema(to_ddl(schema)).options(
            basePath=self.path, mode="FAILFAST"
        )
        return reader.format(self.file_format).load(partition_paths)

    def write_if_changed(
        self, df: DataFrame, content: DataFrame | None = None
    ) -> dict[date, WriteResult]:
        """Write the new or changed date partitions of ``df``. Scans ``df`` twice.

        If the data has several representations, pass its canonical form as ``content``.
        """
        summary = self.summarize(df if content is None else content).collect()
        changed = self.changed_partitions(
            {day: fingerprint for day, _, fingerprint in summary}
        )
        use_gzip = any(
            day in changed and row_count > MAX_UNCOMPRESSED_LINES
            for day, row_count, _ in summary
        )
        self.replace(df, changed, use_gzip)
        return {
            day: WriteResult(WRITTEN if day in changed else UNCHANGED, row_count)
            for day, row_count, _ in summary
        }

    def summarize(self, df: DataFrame) -> DataFrame:
        """Return the row count and fingerprint of each date partition in ``df``."""
        content_columns = sorted(set(df.columns) - {self.date_column, *_AUDIT_COLUMNS})
        return compute_content_fingerprints(df, [self.date_column], content_columns)

    def changed_partitions(
        self, fingerprints: Mapping[DateLike, str]
    ) -> dict[DateLike, str]:
        """Filter ``fingerprints`` to dates whose stored fingerprint is missing or different."""
        return {
            day: fingerprint
            for day, fingerprint in fingerprints.items()
            if self.fingerprint(day) != fingerprint
        }

    def fingerprint(self, day: DateLike) -> str | None:
        """Return a partition's stored fingerprint.

        Returns None if it is missing, the write was interrupted or the file count has changed.
        """
        marker_text = filesystem.read_text(self.spark, self._fingerprint_file(day))
        if marker_text is None:
            return None
        fingerprint = marker_text.partition(" ")[0]
        return fingerprint if marker_text == self._seal(day, fingerprint) else None

    def replace(
        self,
        df: DataFrame,
        fingerprints: Mapping[DateLike, str],
        use_gzip: bool = False,
    ) -> None:
        """Overwrite only the partitions listed in ``fingerprints`` with their rows from ``df``."""
        if not fingerprints:
            return
        for day in fingerprints:
            if filesystem.exists(self.spark, self._fingerprint_file(day)):
                filesystem.write_text(
                    self.spark, self._fingerprint_file(day), _REWRITE_MARKER
                )

        partition_dates = [lit(str(day)).cast("date") for day in fingerprints]
        self._overwrite_dates(
            df.filter(col(self.date_column).isin(*partition_dates)), use_gzip
        )

        for day, fingerprint in sorted(fingerprints.items()):
            marker_text = self._seal(day, fingerprint)
            filesystem.write_text(self.spark, self._fingerprint_file(day), marker_text)
            log.info("wrote %s", self.folder(day))

    def _overwrite_dates(self, df: DataFrame, use_gzip: bool) -> None:
        if self.file_format == "json":
            payload_df = df.drop(self.date_column)
            record = struct(*(f"`{name}`" for name in payload_df.columns))
            json_line = canonical_json(record, payload_df.schema)
            writer = df.select(self.date_column, json_line.alias("line")).write.format(
                "text"
            )
            if use_gzip:
                writer = writer.options(
                    compression="gzip", maxRecordsPerFile=_LINES_PER_FILE
                )
                writer = writer.option("zlib.compress.level", "BEST_SPEED")
        else:
            writer = df.write.format("parquet").option("compression", "snappy")
        writer = writer.partitionBy(self.date_column).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").save(self.path)

    def _seal(self, day: DateLike, fingerprint: str) -> str:
        file_count = filesystem.count_files(self.spark, f"{self.folder(day)}/part-*")
        return f"{fingerprint} in {file_count} file(s)"

    def _fingerprint_file(self, day: DateLike) -> str:
        return f"{self.folder(day)}/_fingerprint"
