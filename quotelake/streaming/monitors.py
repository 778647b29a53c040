"""Live views of the feed's health.

The two windowed views retain state for every window by default. If the input has a watermark on
``kafka_timestamp``, they evict closed windows and drop late messages for them.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lag, window

from quotelake.functions.times import MINUTE, add_seconds
from quotelake.operators.feed_audit import (
    get_messages_with_event_id,
    recovered_messages,
)
from quotelake.operators.messages import classify_messages
from quotelake.schemas import KAFKA_COORDINATES
from quotelake.streaming.views import (
    DAYS,
    Derivation,
    DerivedTable,
    LiveView,
    TimePartitioning,
    TimeSeriesKey,
    read_current_rows,
    get_state_table,
)
from quotelake.workspace import materialize


def _message_counts() -> list[Column]:
    return [count("*").alias("messages"), count("rejection_reason").alias("rejected")]


def rejection_rates_view(
    messages: DataFrame,
    root: str,
    length: str = "30 minutes",
    slide: str = "10 minutes",
) -> LiveView:
    """Build a view of the rejection rate per topic partition over sliding windows."""
    key_columns = ("kafka_topic", "kafka_partition", "window_start")
    rates = (
        classify_messages(messages)
        .groupBy(
            "kafka_topic", "kafka_partition", window("kafka_timestamp", length, slide)
        )
        .agg(*_message_counts(), count_if("malformed").alias("malformed"))
        .withColumn("window_start", col("window.start"))
        .select(
            *key_columns,
            "messages",
            "rejected",
            "malformed",
            (col("rejected") / col("messages")).alias("rejection_rate"),
            DAYS.of("window_start"),
        )
    )
    table = get_state_table(rates, f"{root}/rates", DAYS.column, key_columns)
    return LiveView(root, rates, table.upsert, read=lambda: read_current_rows(table))


def feed_sessions_view(
    messages: DataFrame, root: str, max_pause_seconds: int = 30 * MINUTE
) -> LiveView:
    """Build a view of sessions per message key, split by gaps over ``max_pause_seconds``.

    The stream pre-aggregates messages in tumbling windows of that length, which cannot contain a
    session gap. Sessionization then reads only a few dozen rows per day, even for a hot key.
    """
    window_counts = (
        classify_messages(messages.filter(isnotnull("message_key")))
        .groupBy(
            "message_key", window("kafka_timestamp", f"{max_pause_seconds} seconds")
        )
        .agg(
            F.min("kafka_timestamp").alias("first_sent"),
            F.max("kafka_timestamp").alias("last_sent"),
            *_message_counts(),
        )
        .select("*", DAYS.of("window.start"))
        .withColumn("window", col("window.start"))
    )
    table = get_state_table(
        window_counts, f"{root}/stretches", DAYS.column, ["message_key", "window"]
    )
    return LiveView(
        root,
        window_counts,
        store=table.upsert,
        read=lambda: _merge_into_sessions(read_current_rows(table), max_pause_seconds),
    )


def _merge_into_sessions(window_counts: DataFrame, max_pause_seconds: int) -> DataFrame:
    key_window = Window.partitionBy("message_key").orderBy("first_sent")
    is_new_session = col("first_sent") > add_seconds(
        lag("last_sent").over(key_window), max_pause_seconds
    )
    return (
        window_counts.withColumn("after_pause", is_new_session)
        .withColumn("session", count_if("after_pause").over(key_window))
        .groupBy("message_key", "session")
        .agg(
            F.min("first_sent").alias("first_sent"),
            F.max("last_sent").alias("last_sent"),
            F.sum("messages").alias("messages"),
            F.sum("rejected").alias("rejected"),
        )
        .drop("session")
    )


def recovered_messages_view(
    messages: DataFrame, root: str, periods: TimePartitioning = DAYS
) -> LiveView:
    """Build a view matching rejected messages by event id to any valid resend within 30 minutes."""
    messages_with_id = get_messages_with_event_id(classify_messages(messages))
    row_key = TimeSeriesKey(KAFKA_COORDINATES, "kafka_timestamp")
    recovery_seconds = 30 * MINUTE
    compute = partial(recovered_messages, within_seconds=recovery_seconds)
    rule = Derivation(compute, row_key, ["event_id"], recovery_seconds, reach=1)
    results = DerivedTable(messages_with_id, row_key, root, rule, periods)
    return LiveView(
        root,
        messages_with_id,
        lambda batch_df: results.update(materialize(batch_df)),
        results.read,
    )
