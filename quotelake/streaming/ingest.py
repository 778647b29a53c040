"""Streaming consumer: write each valid bar once and quarantine invalid messages with a reason.

The two outputs are separate, named queries, each with its own checkpoint. A micro-batch's rows and
metrics are committed atomically, so a restart neither loses nor duplicates them.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    current_timestamp,
    greatest,
    isnotnull,
    isnull,
    lit,
    reduce,
    spark_partition_id,
    struct,
    timestamp_millis,
    try_add,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from quotelake import filesystem
from quotelake.errors import StorageError
from quotelake.functions.json_text import LOSSLESS_WRITE_OPTIONS
from quotelake.functions.rules import Rules
from quotelake.functions.times import utc_date
from quotelake.operators.messages import classify_messages, to_quarantine_records
from quotelake.schemas import ACCEPTED_BAR_SCHEMA, MESSAGE_SCHEMA, to_ddl
from quotelake.sinks.layered import LayeredTable, hash_bucket
from quotelake.streaming.control import (
    DEFAULT_TRIGGER,
    Checkpoint,
    start_foreach_batch_query,
    supervise_queries,
)
from quotelake.streaming.outputs import (
    ACCEPTED,
    QUARANTINE,
    Output,
    StreamOutputs,
    build_bar_writer,
)

DEFAULT_WATERMARK_DELAY = "30 minutes"

_VALUE_COUNTS_TYPE = "array<struct<values: timestamp, counts: bigint>>"


@dataclass(frozen=True)
class BatchProgress:
    """Metrics for one micro-batch of one output. The watermark is in epoch milliseconds."""

    input_rows: int
    stored_rows: int
    watermark: int | None = None
    late_rows: int = 0
    duplicate_rows: int = 0


@dataclass(frozen=True)
class ObservedWrite:
    """A micro-batch's ``writer`` and a ``progress`` callback, valid once the write completes."""

    writer: DataFrameWriter
    progress: Callable[[], BatchProgress]

    def outcome(self) -> dict | None:
        """Return commit metadata: None if no rows were read, no folders if none were written."""
        progress = self.progress()
        if not progress.input_rows:
            return None
        return asdict(progress) | ({} if progress.stored_rows else {"folders": []})


def run_ingest(
    messages: DataFrame,
    output_root: str,
    checkpoint_root: str | None = None,
    watermark_delay: str = DEFAULT_WATERMARK_DELAY,
    trigger: str = DEFAULT_TRIGGER,
    *,
    more_rules: Rules | None = None,
    check_stored_ids: bool = False,
    run_label: str | None = None,
) -> int:
    """Consume a stream of messages until it is drained or either query terminates.

    An id is evicted from the deduplication state once a duplicate of its bar would be late. If
    publishers may reuse an id for a later event time, ``check_stored_ids`` maintains an index of
    all stored ids and drops those duplicates too. Once enabled, it must stay enabled, or the index
    will miss the ids written by runs without it.

    Each micro-batch's metrics are recorded under ``run_label`` for :meth:`StreamOutputs.progress`.
    Returns the number of messages this run dropped as late.
    """
    outputs = StreamOutputs(messages.sparkSession, output_root)
    consumer = Consumer(outputs, checkpoint_root, trigger, run_label)
    classified = classify_messages(messages, more_rules)
    with ExitStack() as stack:
        accepted_query = consumer.write_accepted_stream(
            classified, watermark_delay, check_stored_ids
        )
        stack.callback(accepted_query.stop)
        supervise_queries(
            [accepted_query, consumer.write_quarantine_stream(classified)], trigger
        )
    return consumer.late_rows


def deduplicate_bars(
    classified: DataFrame, watermark_delay: str = DEFAULT_WATERMARK_DELAY
) -> DataFrame:
    """Deduplicate accepted bars by event id, with state bounded by the watermark.

    Bars at or behind the watermark are dropped. All symbols share it, so one bar dated far ahead
    makes every symbol late; ``compute_watermark_delay_losses`` measures the impact. The ``tally``
    rows from :func:`drop_local_duplicates` have no event time, so they are never dropped.
    """
    event_time = when(isnull("rejection_reason"), col("event_time"))
    bars = classified.withColumns(
        {"event_time": event_time, "event_date": utc_date(event_time)}
    )
    # A new stream's watermark starts at the Unix epoch; clamp so pre-1970 bars are not late.
    watermark_time = when(
        isnull("tally"), greatest("event_time", timestamp_millis(lit(1)))
    )
    return (
        drop_local_duplicates(bars.select(*ACCEPTED_BAR_SCHEMA))
        .withColumns({"clock": watermark_time, "is_bar": isnull("tally")})
        .withWatermark("clock", watermark_delay)
        .dropDuplicatesWithinWatermark(["event_id", "is_bar"])
        .drop("clock", "is_bar")
    )


def drop_local_duplicates(bars: DataFrame) -> DataFrame:
    """Keep each bar's first occurrence per Arrow batch, and drop rows with a null event time.

    Streaming deduplication shuffles all rows of an id to one task and has no map-side combine.
    This adds one, so a publisher that keeps resending one bar cannot skew a task. Duplicates must
    also match on event time, which leaves the watermark unaffected.

    To keep metrics complete, each batch also yields a row with a unique id, whose ``tally`` holds
    the input row count per event time.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        dedup_keys = ["event_id", "event_time"]
        for batch_index, batch in enumerate(batches):
            tally_id, batch = f"{batch['task'][0]}/{batch_index}", batch.drop_columns(
                "task"
            )
            time_counts = batch["event_time"].value_counts()
            tally = pa.ListArray.from_arrays([0, len(time_counts)], time_counts)
            null_row = {
                column.name: pa.nulls(1, column.type) for column in batch.schema
            }
            yield pa.record_batch(null_row | {"event_id": [tally_id], "tally": tally})

            indexed = pa.table(batch.select(dedup_keys)).append_column(
                "row", pa.arange(0, len(batch))
            )
            grouped = indexed.drop_null().group_by(dedup_keys, use_threads=False)
            first_indices = (
                grouped.aggregate([("row", "min")])["row_min"].combine_chunks().sort()
            )
            yield batch.take(first_indices).append_column(
                "tally", pa.nulls(len(first_indices), tally.type)
            )

    # In a stream, current_timestamp() is the micro-batch timestamp, so it is stable across retries.
    task_id = concat_ws("/", unix_micros(current_timestamp()), spark_partition_id())
    output_schema = dict(bars.dtypes) | {"tally": _VALUE_COUNTS_TYPE}
    return bars.withColumn("task", task_id).mapInArrow(
        deduplicate_batches, to_ddl(output_schema)
    )


@dataclass
class Consumer:
    """Starts one run's output queries and counts dropped late rows in ``late_rows``."""

    outputs: StreamOutputs
    checkpoint_root: str | None = None
    trigger: str = DEFAULT_TRIGGER
    run_label: str | None = None
    late_rows: int = 0

    def write_accepted_stream(
        self,
        classified: DataFrame,
        watermark_delay: str = DEFAULT_WATERMARK_DELAY,
        check_stored_ids: bool = False,
    ) -> StreamingQuery:
        """Start appending bars to the accepted table, except those that a replay has recovered."""
        stored_ids = self.outputs.id_index("stored") if check_stored_ids else None

        def prepare_write(
            batch_df: DataFrame, delivery_id: str, batch_id: int
        ) -> ObservedWrite:
            watermark = self._checkpoint(ACCEPTED).late_watermark(batch_id)
            observation = Observation()

            # Observe in the result stage, the only one where Spark counts a retried task just once.
            def observe_and_filter(rebalanced: DataFrame) -> DataFrame:
                return rebalanced.observe(
                    observation, *_build_batch_metrics(watermark)
                ).filter(isnull("tally"))

            def get_progress() -> BatchProgress:
                messages, accepted, late, stored = observation.get.values()
                return BatchProgress(
                    messages, stored, watermark, late, accepted - late - stored
                )

            new_rows = self._without_claimed_ids(batch_df, delivery_id, stored_ids)
            return ObservedWrite(
                build_bar_writer(new_rows, observe_and_filter), get_progress
            )

        return self._start(
            ACCEPTED, deduplicate_bars(classified, watermark_delay), prepare_write
        )

    def write_quarantine_stream(self, classified: DataFrame) -> StreamingQuery:
        """Start appending rejected messages to the quarantine, even late or duplicate ones."""

        def prepare_write(
            batch_df: DataFrame, _delivery_id: str, _batch_id: int
        ) -> ObservedWrite:
            observation = Observation()
            observed = batch_df.observe(
                observation,
                count("*").alias("input_rows"),
                count("rejected").alias("stored_rows"),
            )
            writer = to_quarantine_records(observed.select("rejected.*")).write.options(
                **LOSSLESS_WRITE_OPTIONS
            )
            return ObservedWrite(
                writer.format("json"), lambda: BatchProgress(**observation.get)
            )

        rejected = when(
            isnotnull("rejection_reason"), struct(*MESSAGE_SCHEMA, "rejection_reason")
        )
        return self._start(
            QUARANTINE, classified.select(rejected.alias("rejected")), prepare_write
        )

    def _checkpoint(self, output: Output) -> Checkpoint:
        root = self.checkpoint_root or self.outputs.checkpoint_root
        return Checkpoint(self.outputs.spark, f"{root}/{output.name}")

    def _without_claimed_ids(
        self, batch_df: DataFrame, delivery_id: str, stored_ids: LayeredTable | None
    ) -> DataFrame:
        """Drop bars whose ids another batch has indexed, and upsert the rest into ``stored_ids``.

        Id lookups take several passes, so the batch is cached when an index is in use.
        """
        if not stored_ids and self.outputs.id_index("recovered").is_new():
            return batch_df
        bars = batch_df.persist().filter(isnull("tally"))
        if bars.isEmpty():
            return batch_df
        for index in self._indexes_in_use(stored_ids):
            existing_ids = index.matching(
                bars.select("event_id", hash_bucket("event_id"))
            )
            bars = bars.join(
                existing_ids.filter(col("delivery") != delivery_id), "event_id", "anti"
            )
        if stored_ids and not bars.isEmpty():
            stored_ids.upsert(self.outputs.id_claims(bars, delivery_id))
        return bars.unionByName(batch_df.filter(isnotnull("tally")))

    def _indexes_in_use(self, stored_ids: LayeredTable | None) -> list[LayeredTable]:
        """Return the non-empty id indexes, backfilling a new ``stored_ids`` from accepted bars."""
        if stored_ids and not stored_ids.layers.commit.number:
            stored_ids.upsert(
                self.outputs.id_claims(self.outputs.accepted(), "earlier").distinct()
            )
        indexes = self.outputs.id_index("recovered"), stored_ids
        return [index for index in indexes if index and not index.is_new()]

    def _start(
        self, output: Output, stream: DataFrame, prepare_write: Callable
    ) -> StreamingQuery:
        checkpoint = self._checkpoint(output)
        appender = self.outputs.appender(output)
        output_dir = f"{appender.root}/{output.folder}"
        if filesystem.exists(appender.spark, f"{output_dir}/_spark_metadata"):
            raise StorageError(
                f"{output_dir} has a file sink's log, which would hide added files"
            )
        filesystem.make_folder(appender.spark, output_dir)
        appender.finish()

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            delivery_id = f"{checkpoint.query_id()}-{batch_id}"
            if appender.receipt(delivery_id):
                # A committed batch rerun after a restart must still be read to update the state.
                batch_df.write.format("noop").mode("append").save()
                return
            run_metadata = {
                "query_name": output.query_name,
                "run_label": self.run_label,
            }
            try:
                write = prepare_write(batch_df, delivery_id, batch_id)
                writers = {output.folder: write.writer}
                appender.append(
                    delivery_id,
                    writers,
                    write.outcome,
                    trigger=batch_id,
                    **run_metadata,
                )
                self.late_rows += write.progress().late_rows
            finally:
                batch_df.unpersist()

        return start_foreach_batch_query(
            stream, write_batch, checkpoint.path, self.trigger, output.query_name
        )


def _build_batch_metrics(watermark: int | None) -> list[Column]:
    """Build aggregates that count a micro-batch's input, accepted, late and stored rows."""

    def sum_counts(predicate: Callable[[Column], Column]) -> Column:
        counts = F.filter("tally", lambda entry: predicate(entry["values"]))["counts"]
        return coalesce(F.sum(reduce(counts, lit(0).cast("long"), try_add)), lit(0))

    watermark_time = timestamp_millis(lit(watermark).cast("long"))
    return [
        sum_counts(lambda _: lit(True)).alias("messages"),
        sum_counts(isnotnull).alias("accepted"),
        sum_counts(lambda event_time: event_time <= watermark_time).alias("late"),
        count_if(isnull("tally")).alias("stored"),
    ]
