"""Queries that publish bars or replay the retained topic through a streaming job."""

import logging
from datetime import UTC, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit

from quotelake.errors import RunRefused
from quotelake.jobs.publish import publish_chosen_bars, run_publish
from quotelake.operators.bars import get_latest_bars
from quotelake.operators.messages import (
    accepted_bars,
    classify_messages,
    parse_messages,
)
from quotelake.operators.reconciliation import find_undelivered_bars
from quotelake.plans import inputs
from quotelake.scaling.running import running_sum, with_running_aggregates
from quotelake.schemas import (
    BAR_VALUES,
    FIVE_MINUTES,
    LINEAGE_SCHEMA,
    MESSAGE_SCHEMA,
    PRICE_RECORD_SCHEMA,
    Schema,
)
from quotelake.sources.tables import read_table
from quotelake.sources.topic import read_sent_messages
from quotelake.streaming import monitors, prices
from quotelake.streaming.control import DRAIN, supervise_queries
from quotelake.streaming.ingest import Consumer, run_ingest
from quotelake.streaming.outputs import StreamOutputs
from quotelake.workspace import materialize, new_temp_path, create_small_df

log = logging.getLogger(__name__)

# An hour after the exchange closes.
PUBLISH_TIME = datetime.combine(inputs.REPORT_DATE, time(21), UTC)

_OFFSETS_PER_BUCKET = 100_000

_PUBLISHED_SCHEMA: Schema = {
    "message_key": "string",
    "position": "int",
    "raw_value": "string",
    **{
        name: PRICE_RECORD_SCHEMA[name]
        for name in ("event_id", "event_time", "close", "volume")
    },
}


def publish_recent_bars(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    ingested_at: datetime = PUBLISH_TIME,
) -> DataFrame:
    """Publish and return the three latest bars for each configured symbol.

    Returns an empty DataFrame if the run is rejected.
    """
    try:
        sent_df = run_publish(
            read_table(spark, data_dir, "intraday_bars"),
            read_table(spark, data_dir, "symbol_scope"),
            output_root or new_temp_path(spark, "topics"),
            ingested_at=ingested_at,
        )
    except RunRefused as exc:
        log.warning("%s", exc)
        return create_small_df(spark, [], _PUBLISHED_SCHEMA)
    return sent_df.select(*_PUBLISHED_SCHEMA)


def republish_missing_bars(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Republish five-minute provider bars that were never accepted, then read the topic back."""
    destination = output_root or new_temp_path(spark, "topics")
    provider_df = get_latest_bars(
        inputs.read_price_records(spark, data_dir, FIVE_MINUTES)
    )
    accepted_df = accepted_bars(
        inputs.read_classified_messages(spark, data_dir), "event_id"
    )
    missing_df = materialize(find_undelivered_bars(accepted_df, provider_df))
    sent_df = create_small_df(spark, [], MESSAGE_SCHEMA)
    if not missing_df.isEmpty():
        publish_chosen_bars(missing_df, destination)
        sent_df = read_sent_messages(spark, destination)

    offset_bucket = floor(col("kafka_offset") / _OFFSETS_PER_BUCKET)
    sent_df = with_running_aggregates(
        sent_df, ["message_key"], offset_bucket, ["kafka_offset"], n=running_sum(lit(1))
    )
    position = col("n").cast("int").alias("position")
    return parse_messages(sent_df).select(
        "event_id", "message_key", position, "raw_value", "event_time", *BAR_VALUES
    )


def ingest_price_stream(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Run the consumer and return the accepted bars and quarantined messages."""
    messages_df, root = _prepare_replay(spark, data_dir, output_root)
    run_ingest(messages_df, root, trigger=DRAIN)
    return StreamOutputs(spark, root).records().drop("kafka_timestamp")


def quarantine_messages(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Quarantine rejected messages and return them with their rejection reason and lineage."""
    messages_df, root = _prepare_replay(spark, data_dir, output_root)
    outputs = StreamOutputs(spark, root)
    consumer = Consumer(outputs, trigger=DRAIN)
    supervise_queries(
        [consumer.write_quarantine_stream(classify_messages(messages_df))], DRAIN
    )
    return outputs.quarantine().select(
        *LINEAGE_SCHEMA,
        "message_key",
        "raw_value",
        "rejection_reason",
        "quarantined_at",
    )


def stream_hourly_bars(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Aggregate streamed five-minute bars into hourly bars."""
    return prices.hourly_bars_view(*_prepare_replay(spark, data_dir, output_root)).run()


def stream_latest_prices(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Return the latest price per symbol from a table maintained by the stream."""
    return prices.latest_prices_view(
        *_prepare_replay(spark, data_dir, output_root)
    ).run()


def stream_sector_turnover(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Compute traded value per configured sector in 30-minute windows."""
    scope_df = read_table(spark, data_dir, "symbol_scope")
    return prices.sector_turnover_view(
        *_prepare_replay(spark, data_dir, output_root), scope_df
    ).run()


def stream_price_jumps(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Detect price moves of over 2% between consecutive bars, regardless of arrival order."""
    return prices.price_jumps_view(*_prepare_replay(spark, data_dir, output_root)).run()


def stream_rejection_rates(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Compute the rejection rate per topic partition over a 30-minute sliding window."""
    return monitors.rejection_rates_view(
        *_prepare_replay(spark, data_dir, output_root)
    ).run()


def stream_feed_sessions(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Sessionize messages by key; gaps between sessions indicate feed outages."""
    return monitors.feed_sessions_view(
        *_prepare_replay(spark, data_dir, output_root)
    ).run()


def stream_recovered_messages(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Report which rejected messages were recovered by a valid resend within 30 minutes."""
    return monitors.recovered_messages_view(
        *_prepare_replay(spark, data_dir, output_root)
    ).run()


def _prepare_replay(
    spark: SparkSession, data_dir: str, output_root: str | None
) -> tuple[DataFrame, str]:
    """Return the retained topic as a streaming DataFrame, along with the output root."""
    return inputs.read_message_stream(spark, data_dir), output_root or new_temp_path(
        spark, "stream"
    )
