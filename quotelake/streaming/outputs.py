"""Paths, readers and writers for the accepted and quarantine tables under an output root."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, timestamp_millis

from quotelake import filesystem
from quotelake.functions.json_text import LOSSLESS_WRITE_OPTIONS
from quotelake.operators.messages import (
    classify_messages,
    deduplicate_accepted_bars,
    kafka_message_id,
    to_quarantine_records,
)
from quotelake.operators.selection import union_sources
from quotelake.schemas import (
    ACCEPTED_BAR_SCHEMA,
    LINEAGE_SCHEMA,
    QUARANTINED_MESSAGE_SCHEMA,
    to_ddl,
)
from quotelake.sinks.appended import Appender
from quotelake.sinks.layered import HASH_BUCKET, LayeredTable, hash_bucket
from quotelake.sinks.merged import MergedTable
from quotelake.workspace import run_concurrently, create_small_df

DEFAULT_PREVIEW_ROWS = 20

# Manifest in each compacted directory, listing the small files it replaces.
SOURCES_FILE = "_sources"

_ID_INDEX_SCHEMA = {"event_id": "string", "delivery": "string", HASH_BUCKET: "int"}
_PROGRESS_SCHEMA = {
    "run_label": "string",
    "query_name": "string",
    "trigger": "bigint",
    "input_rows": "bigint",
    "stored_rows": "bigint",
    "watermark": "bigint",
    "late_rows": "bigint",
    "duplicate_rows": "bigint",
}


@dataclass(frozen=True)
class Output:
    """One of the consumer's two tables, and the streaming query that writes it."""

    name: str
    query_name: str

    @property
    def folder(self) -> str:
        """The table's path relative to the output root."""
        return f"{self.name}/market_prices"


ACCEPTED = Output("accepted", "accepted-market-prices")
QUARANTINE = Output("quarantine", "quarantined-market-prices")


def build_bar_writer(
    rows: DataFrame, select_bars: Callable[[DataFrame], DataFrame] = lambda rows: rows
) -> DataFrameWriter:
    """Build a writer that produces one file per date, splitting dates too large for one task.

    ``select_bars`` extracts the bars from ``rows`` after the rebalance, in the write tasks.
    """
    bars = select_bars(rows.hint("rebalance", "event_date")).select(
        *ACCEPTED_BAR_SCHEMA
    )
    return bars.write.format("parquet").partitionBy("event_date")


def dated_name(path: str) -> str:
    """Return a data file's name prefixed with its date partition directory."""
    return "/".join(path.split("/")[-2:])


@dataclass(frozen=True)
class StreamOutputs:
    """The consumer's two tables. Both use explicit schemas, so they can be read when empty."""

    spark: SparkSession
    root: str

    @property
    def accepted_path(self) -> str:
        """Path of the accepted table: Parquet, partitioned by ``event_date``."""
        return self._path(ACCEPTED.folder)

    @property
    def quarantine_path(self) -> str:
        """Path of the quarantine table: JSON Lines."""
        return self._path(QUARANTINE.folder)

    @property
    def checkpoint_root(self) -> str:
        """The consumer's default checkpoint location."""
        return self._path("checkpoints")

    def accepted(self) -> DataFrame:
        """Read all accepted bars, from compacted files and small files not yet compacted."""
        compacted = self.compacted()
        if not compacted.folders():
            return self.read_bars([self.accepted_path])
        return compacted.read().unionByName(
            self.read_bars(self.small_files(compacted=False))
        )

    def compacted(self) -> MergedTable:
        """Return the table of compacted files that replace the accepted table's small files."""
        return MergedTable(
            self.spark,
            self._path("accepted/compacted"),
            ACCEPTED_BAR_SCHEMA,
            "event_date",
        )

    def compacted_sources(self, directories: Sequence[str]) -> list[str]:
        """List the small files these compacted directories replace, as ``partition/file`` paths."""
        manifests = (
            filesystem.read_text(self.spark, f"{directory}/{SOURCES_FILE}")
            for directory in directories
        )
        return [name for manifest in manifests for name in manifest.split()]

    def small_files(self, compacted: bool) -> list[str]:
        """List the appended files still in use or, if ``compacted``, those safe to delete."""
        compacted_names = set(self.compacted_sources(self.compacted().folders()))
        files = map(unquote, self.read_bars([self.accepted_path]).inputFiles())
        return sorted(
            path for path in files if (dated_name(path) in compacted_names) == compacted
        )

    def read_bars(self, paths: Sequence[str]) -> DataFrame:
        """Read bars from specific appended files or from the whole table directory."""
        if not paths:
            return create_small_df(self.spark, [], ACCEPTED_BAR_SCHEMA)
        reader = self.spark.read.schema(to_ddl(ACCEPTED_BAR_SCHEMA))
        return reader.option("basePath", self.accepted_path).parquet(*paths)

    def quarantine(self) -> DataFrame:
        """Read all rejected messages."""
        return self.spark.read.schema(to_ddl(QUARANTINED_MESSAGE_SCHEMA)).json(
            self.quarantine_path
        )

    def progress(self) -> DataFrame:
        """Read the metrics for every micro-batch of the consumer's queries."""
        progress_dir = self._path("progress")
        metrics = create_small_df(self.spark, [], _PROGRESS_SCHEMA)
        if filesystem.exists(self.spark, progress_dir):
            metrics = self.spark.read.schema(to_ddl(_PROGRESS_SCHEMA)).json(
                progress_dir, recursiveFileLookup=True
            )
        return metrics.withColumn("watermark", timestamp_millis("watermark"))

    def progress_by_run(self) -> DataFrame:
        """Sum the :meth:`progress` counts per run label and query, with the latest watermark."""
        aggregates = (
            (F.max if name == "watermark" else F.sum)(name).alias(name)
            for name in (
                "input_rows",
                "stored_rows",
                "watermark",
                "late_rows",
                "duplicate_rows",
            )
        )
        return self.progress().groupBy("run_label", "query_name").agg(*aggregates)

    def appender(self, output: Output) -> Appender:
        """Return the appender that commits micro-batches to the given output."""
        return Appender(
            self.spark, self.root.rstrip("/"), f"progress/{output.query_name}"
        )

    def id_index(self, name: str) -> LayeredTable:
        """Return a deduplication index that maps each event id to the batch that registered it."""
        path = self._path(f"accepted/{name}_ids")
        return LayeredTable(
            self.spark, path, _ID_INDEX_SCHEMA, HASH_BUCKET, ["event_id"]
        )

    @staticmethod
    def id_claims(bars: DataFrame, delivery_id: str) -> DataFrame:
        """Convert bars to :meth:`id_index` rows."""
        return bars.select(
            "event_id", lit(delivery_id).alias("delivery"), hash_bucket("event_id")
        )

    def insert(self, bars: DataFrame) -> None:
        """Append bars with new, distinct ids to the accepted table from a batch job.

        Their ids are indexed first, so the consumer drops resends from its next micro-batch on.
        """
        self.id_index("recovered").upsert(self.id_claims(bars, "replay"))
        build_bar_writer(bars).mode("append").save(self.accepted_path)

    def rebuild(self, messages: DataFrame) -> None:
        """Create both tables from a table of retained messages. Neither may exist yet."""
        classified = classify_messages(messages)
        accepted_writer = deduplicate_accepted_bars(classified).write.partitionBy(
            "event_date"
        )
        quarantine_writer = to_quarantine_records(classified).write.options(
            **LOSSLESS_WRITE_OPTIONS
        )
        run_concurrently(
            self.spark,
            lambda: accepted_writer.parquet(self.accepted_path),
            lambda: quarantine_writer.json(self.quarantine_path),
        )

    def records(self) -> DataFrame:
        """Union both tables, with ``destination``, ``record_key``, outcome and lineage columns."""
        bar_columns = ("symbol", "event_time", "event_date", "close", "volume")
        rejected = self.quarantine().select(
            lit("quarantine").alias("destination"),
            kafka_message_id().alias("record_key"),
            "rejection_reason",
            *LINEAGE_SCHEMA,
        )
        bars = self.accepted().select(
            lit("accepted").alias("destination"),
            col("event_id").alias("record_key"),
            *bar_columns,
            *LINEAGE_SCHEMA,
        )
        combined = union_sources(rejected, bars)
        return combined.select(
            "destination",
            "record_key",
            "rejection_reason",
            *bar_columns,
            *LINEAGE_SCHEMA,
        )

    def _path(self, relative_path: str) -> str:
        return f"{self.root.rstrip('/')}/{relative_path}"


@dataclass(frozen=True)
class OutputSummary:
    """Row counts and previews of both tables."""

    accepted_rows: int
    quarantined_rows: int
    earliest_bars: DataFrame
    some_rejections: DataFrame


def inspect_outputs(
    spark: SparkSession, output_root: str, rows: int = DEFAULT_PREVIEW_ROWS
) -> OutputSummary:
    """Count both tables, and preview the earliest accepted bars and some rejected messages."""
    outputs = StreamOutputs(spark, output_root)
    accepted = outputs.accepted()
    quarantine = outputs.quarantine()
    lineage_columns = ("kafka_partition", "kafka_offset")
    sort_columns = ("event_time", "event_id")
    position = row_number().over(Window.orderBy(*sort_columns)).alias("position")
    return OutputSummary(
        *run_concurrently(spark, accepted.count, quarantine.count),
        earliest_bars=accepted.orderBy(*sort_columns)
        .limit(rows)
        .select(position, "event_id", "symbol", "event_time", *lineage_columns),
        some_rejections=quarantine.limit(rows).select(
            "rejection_reason", "message_key", "raw_value", *lineage_columns
        ),
    )
