"""Queries over the retained price topic, read as a table."""

from pyspark.sql import DataFrame, SparkSession

from quotelake.jobs import upkeep
from quotelake.operators import feed_audit, messages, topic_health
from quotelake.plans import inputs
from quotelake.schemas import ACCEPTED_BAR_SCHEMA, KAFKA_COORDINATES
from quotelake.sources.tables import read_table
from quotelake.streaming.control import DRAIN
from quotelake.streaming.ingest import run_ingest
from quotelake.streaming.outputs import StreamOutputs
from quotelake.workspace import materialize, new_temp_path


def classify_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's Kafka coordinates and first rejection reason (null if valid)."""
    return inputs.read_classified_messages(spark, data_dir).select(
        *KAFKA_COORDINATES, "rejection_reason"
    )


def first_accepted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the accepted table from the topic, keeping the first valid message per event ID."""
    bars = messages.deduplicate_accepted_bars(
        inputs.read_classified_messages(spark, data_dir)
    )
    return inputs.select_output_columns(
        bars, *dict.fromkeys(("event_id", *ACCEPTED_BAR_SCHEMA))
    )


def message_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages by key and outcome (accepted, duplicate or the rejection reason)."""
    return feed_audit.count_message_outcomes(
        inputs.read_classified_messages(spark, data_dir)
    )


def dropped_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars whose corrections were dropped as duplicates because they reuse the event ID."""
    return feed_audit.find_dropped_corrections(
        inputs.read_classified_messages(spark, data_dir)
    )


def audit_accepted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accepted bars that the stricter batch rules would reject or assign a different ID."""
    return feed_audit.audit_accepted_bars(
        inputs.read_classified_messages(spark, data_dir)
    )


def watermark_delay_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages and bars that each candidate watermark delay would have dropped."""
    return feed_audit.compute_watermark_delay_losses(
        inputs.read_classified_messages(spark, data_dir)
    )


def lost_bars_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bars lost per symbol at the default watermark delay, to show what to republish."""
    return feed_audit.count_lost_bars_by_symbol(
        inputs.read_classified_messages(spark, data_dir)
    )


def future_dated_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find future-dated messages that advance the watermark and cause other bars to be dropped."""
    return feed_audit.find_future_dated_bars(
        inputs.read_classified_messages(spark, data_dir)
    )


def sample_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample up to 20 messages per rejection reason for manual review."""
    rejected = messages.to_quarantine_records(
        inputs.read_classified_messages(spark, data_dir)
    )
    return feed_audit.sample_quarantine(materialize(rejected))


def replay_quarantine(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Ingest the topic, then recover quarantined bars that are valid after normalization."""
    outputs = StreamOutputs(spark, output_root or new_temp_path(spark, "stream"))
    run_ingest(inputs.read_message_stream(spark, data_dir), outputs.root, trigger=DRAIN)
    return upkeep.replay_quarantine(outputs)


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing offset ranges in each topic partition."""
    return topic_health.find_offset_gaps(read_table(spark, data_dir, "price_messages"))


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload fields and JSON types by day, including fields the consumer ignores."""
    return topic_health.profile_payload_schema_drift(
        inputs.read_retained_messages(spark, data_dir)
    )


def heavy_message_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that each account for at least 1% of the topic's messages."""
    return topic_health.find_hot_message_keys(
        read_table(spark, data_dir, "price_messages")
    )


def approx_distinct_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted messages and estimate distinct bars and symbols, per day and overall."""
    accepted = messages.accepted_bars(inputs.read_classified_messages(spark, data_dir))
    return topic_health.approx_distinct_bars(accepted)


def approx_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the hourly median and tail latency from event time to Kafka timestamp."""
    accepted = messages.accepted_bars(inputs.read_classified_messages(spark, data_dir))
    return topic_health.approx_delivery_lag(accepted)
