"""Start streaming queries and await their termination."""

import json
import threading
import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quotelake import filesystem

DEFAULT_TRIGGER = "5 seconds"

# Use instead of a trigger interval to process all available data, then stop.
DRAIN = "drain"

_POLL_SECONDS = 0.05
_QUERY_NAME_LOCK = threading.Lock()


@dataclass(frozen=True)
class Checkpoint:
    """Reader for the checkpoint metadata that Spark writes before running a micro-batch."""

    spark: SparkSession
    path: str

    def query_id(self) -> str:
        """Return the query ID, which is stable across restarts."""
        return json.loads(filesystem.read_text(self.spark, f"{self.path}/metadata"))[
            "id"
        ]

    def late_watermark(self, batch_id: int) -> int | None:
        """Return a batch's late-data cutoff in milliseconds: the previous batch's watermark."""
        if not batch_id:
            return None
        offset_log = filesystem.read_text(
            self.spark, f"{self.path}/offsets/{batch_id - 1}"
        )
        return json.loads(offset_log.splitlines()[1])["batchWatermarkMs"] or None


def start_query(
    writer: DataStreamWriter, checkpoint: str, trigger: str
) -> StreamingQuery:
    """Start a query that resumes from ``checkpoint``. ``trigger`` is an interval, or ``DRAIN``."""
    trigger_options = (
        {"availableNow": True} if trigger == DRAIN else {"processingTime": trigger}
    )
    return writer.trigger(**trigger_options).start(checkpointLocation=checkpoint)


def start_foreach_batch_query(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    checkpoint: str,
    trigger: str,
    name: str,
    mode: str = "append",
) -> StreamingQuery:
    """Start a named query that passes each micro-batch and its batch ID to ``write_batch``.

    Adaptive query execution is disabled in a stream's own session, so each batch is passed in the
    caller's session, where small shuffle partitions are coalesced and skewed ones are split. If an
    active query already uses ``name``, the checkpoint path is appended to it.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        view = f"delivery_{uuid.uuid4().hex}"
        batch_df.createGlobalTempView(view)
        try:
            write_batch(spark.table(f"global_temp.{view}"), batch_id)
        finally:
            spark.catalog.dropGlobalTempView(view)

    writer = stream_df.writeStream.outputMode(mode).foreachBatch(process_batch)
    with _QUERY_NAME_LOCK:
        if any(query.name == name for query in spark.streams.active):
            name = f"{name} at {checkpoint}"
        return start_query(writer.queryName(name), checkpoint, trigger)


def supervise_queries(queries: Sequence[StreamingQuery], trigger: str) -> None:
    """Wait for a group of related queries, and stop all of them on exit.

    If any query fails, all are stopped and the error is raised. With an interval trigger, a query
    that stops cleanly also stops the others, to keep their outputs in sync. With ``DRAIN``, each
    query runs to completion.
    """
    should_stop = all if trigger == DRAIN else any
    try:
        while not should_stop([_has_terminated(query) for query in queries]):
            time.sleep(_POLL_SECONDS)
    finally:
        for query in queries:
            query.stop()


def _has_terminated(query: StreamingQuery) -> bool:
    """Return whether a query has terminated, raising its exception if it failed.

    Never blocks, so the caller stays responsive to Ctrl+C.
    """
    if query.isActive:
        return False
    query.awaitTermination()
    return True
