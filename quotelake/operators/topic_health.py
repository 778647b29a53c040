"""Health metrics for the Kafka price topic: offset gaps, schema drift, load and delivery lag."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    max_by,
    min_by,
    percentile_approx,
    shiftright,
    unix_micros,
    xxhash64,
)

from quotelake.functions.json_text import deduplicate_keys, member_types
from quotelake.functions.times import HOUR, MICROS_PER_SECOND, floor_time, utc_date
from quotelake.schemas import PRICE_RECORD_SCHEMA

# Compare offsets within blocks of 2**10, then blocks of 2**30, then the whole Kafka partition.
_BLOCK_BITS = (10, 30, None)

# 2**14 HyperLogLog registers give a standard error of 0.8% on distinct counts.
_SKETCH_BITS = 14

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the missing offset ranges between messages in each topic partition.

    A topic has few partitions, so sorting each in one task would not scale. Instead, gaps are
    found within blocks of offsets, and each block is reduced to its range for the next level.
    """
    partition_cols = ["kafka_topic", "kafka_partition"]
    offset_ranges = messages.select(
        *partition_cols,
        col("kafka_offset").alias("first"),
        col("kafka_offset").alias("last"),
        col("kafka_timestamp").alias("first_sent"),
        col("kafka_timestamp").alias("last_sent"),
    )
    adjacent_pairs = None
    for bits in _BLOCK_BITS:
        block_key = [] if bits is None else [shiftright("first", bits)]
        offset_window = Window.partitionBy(*block_key, *partition_cols).orderBy("first")
        pairs = offset_ranges.select(
            *partition_cols,
            F.lag("last").over(offset_window).alias("before"),
            col("first").alias("after"),
            F.lag("last_sent").over(offset_window).alias("sent_before"),
            col("first_sent").alias("sent_after"),
        )
        adjacent_pairs = (
            pairs if adjacent_pairs is None else adjacent_pairs.unionByName(pairs)
        )
        offset_ranges = offset_ranges.groupBy(*block_key, *partition_cols).agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            min_by("first_sent", "first").alias("first_sent"),
            max_by("last_sent", "last").alias("last_sent"),
        )

    prev_offset = col("before")
    next_offset = col("after")
    return adjacent_pairs.filter(prev_offset + 1 < next_offset).select(
        *partition_cols,
        (prev_offset + 1).alias("first_missing"),
        (next_offset - 1).alias("last_missing"),
        (next_offset - prev_offset - 1).alias("missing_count"),
        "sent_before",
        "sent_after",
    )


def profile_payload_schema_drift(messages: DataFrame) -> DataFrame:
    """Count messages per day, top-level field and JSON type, flagging the expected fields.

    Producers send few distinct schemas, so aggregate by schema before exploding the fields.
    """
    schema_counts = messages.groupBy(
        utc_date(col("kafka_timestamp")).alias("sent_date"),
        member_types(col("raw_value")).alias("members"),
    ).agg(count("*").alias("messages"))
    return (
        schema_counts.withColumn("member", explode(deduplicate_keys(col("members"))))
        .groupBy(
            "sent_date",
            col("member.key").alias("field"),
            col("member.value").alias("json_type"),
        )
        .agg(F.sum("messages").alias("messages"))
        .withColumn("expected", col("field").isin(*PRICE_RECORD_SCHEMA))
    )


def find_hot_message_keys(messages: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return the keys that account for at least ``min_percent`` of all keyed messages.

    Partial aggregation already reduces a hot key to one row per task, so exact counts are used.
    """
    keyed_messages = messages.filter(isnotnull("message_key"))
    return (
        keyed_messages.groupBy("message_key")
        .agg(count("*").alias("estimated_messages"))
        .withColumn("total_messages", keyed_messages.agg(count("*")).scalar())
        .filter(col("estimated_messages") * 100 >= col("total_messages") * min_percent)
    )


def approx_distinct_bars(accepted: DataFrame) -> DataFrame:
    """Count messages and estimate distinct bars and symbols, per send date and for ``all`` days."""

    def build_sketch(col_name: str) -> Column:
        # Hash the values first because HLL sketches ignore empty strings.
        return hll_sketch_agg(xxhash64(col_name), _SKETCH_BITS).alias(col_name)

    def estimate_distinct(col_name: str) -> Column:
        return hll_sketch_estimate(hll_union_agg(col_name))

    daily = accepted.groupBy(utc_date(col("kafka_timestamp")).alias("day")).agg(
        count("*").alias("messages"), build_sketch("event_id"), build_sketch("symbol")
    )
    return (
        daily.withColumn(
            "period", explode(array(col("day").cast("string"), lit("all")))
        )
        .groupBy("period")
        .agg(
            F.sum("messages").alias("messages"),
            estimate_distinct("event_id").alias("distinct_bars"),
            estimate_distinct("symbol").alias("distinct_symbols"),
        )
    )


def approx_delivery_lag(accepted: DataFrame) -> DataFrame:
    """Return hourly approximate quantiles and exact maximum of event-to-send lag, in seconds."""
    lag = (
        unix_micros("kafka_timestamp") - unix_micros("event_time")
    ) / MICROS_PER_SECOND
    hourly = accepted.groupBy(
        floor_time(col("kafka_timestamp"), HOUR).alias("hour_start")
    ).agg(
        count("*").alias("messages"),
        percentile_approx(lag, list(_QUANTILES.values()), _QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
        F.max(lag).alias("max_lag"),
    )
    quantiles = (
        col("quantiles")[index].alias(name) for index, name in enumerate(_QUANTILES)
    )
    return hourly.select("hour_start", "messages", *quantiles, "max_lag")
