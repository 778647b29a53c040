"""Audits of Kafka message outcomes and the data quality of stored bars.

The ``classified`` input is the result of :func:`quotelake.operators.messages.classify_messages`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    inline,
    isnotnull,
    isnull,
    lit,
    sequence,
    sha2,
    stack,
    struct,
    unix_micros,
    when,
)

from quotelake.functions.identity import event_id
from quotelake.functions.rules import all_violations
from quotelake.functions.text import is_invalid_identifier, normalize_identifier
from quotelake.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    period_number,
    add_seconds,
)
from quotelake.operators.messages import (
    accepted_bars,
    deduplicate_accepted_bars,
    kafka_message_id,
)
from quotelake.scaling.keyed import join_lookup, flag_first_per_key, top_per_key
from quotelake.scaling.projection import evaluate_once
from quotelake.scaling.running import running_max, running_min, with_running_aggregates
from quotelake.schemas import (
    ARRIVAL_ORDER,
    BAR_VALUES,
    FIVE_MINUTES,
    LINEAGE_SCHEMA,
    MAX_SYMBOL_LENGTH,
    KAFKA_COORDINATES,
)
from quotelake.workspace import materialize

CANDIDATE_DELAY_MINUTES = (5, 10, 30, 60, 240, 1440)

_RESEND_PERIOD = 10 * MINUTE


def count_message_outcomes(classified: DataFrame) -> DataFrame:
    """Count each key's messages by outcome: ``ACCEPTED``, ``DUPLICATE`` or a rejection reason."""
    messages = classified.select(
        "message_key", "event_id", "rejection_reason", *LINEAGE_SCHEMA
    )
    flagged = flag_first_per_key(
        messages, ["event_id", "rejection_reason"], ARRIVAL_ORDER, "is_first"
    )
    valid_outcome = when(col("is_first"), "ACCEPTED").otherwise("DUPLICATE")
    return flagged.groupBy(
        coalesce("message_key", lit("(none)")).alias("message_key"),
        coalesce("rejection_reason", valid_outcome).alias("outcome"),
    ).agg(
        count("*").alias("messages"),
        F.min("kafka_timestamp").alias("first_sent"),
        F.max("kafka_timestamp").alias("last_sent"),
    )


def find_dropped_corrections(classified: DataFrame) -> DataFrame:
    """Find bars sent with conflicting values, where deduplication kept only the first message."""
    message = struct(*ARRIVAL_ORDER, "symbol", "event_time", "close", "volume")
    versions = (
        accepted_bars(classified)
        .groupBy("event_id", *BAR_VALUES)
        .agg(
            count("*").alias("messages"),
            F.min(message).alias("kept"),
            F.max(message).alias("last"),
        )
    )
    bars = versions.groupBy("event_id").agg(
        F.sum("messages").alias("messages"),
        count("*").alias("versions"),
        F.min("kept").alias("kept"),
        F.max("last").alias("last"),
    )
    return bars.filter(col("versions") > 1).select(
        "event_id",
        "kept.symbol",
        "kept.event_time",
        "messages",
        "versions",
        col("kept.close").alias("kept_close"),
        col("kept.volume").alias("kept_volume"),
        col("last.close").alias("last_close"),
        col("last.volume").alias("last_volume"),
    )


def audit_accepted_bars(classified: DataFrame) -> DataFrame:
    """Return stored bars that fail the batch pipeline's stricter rules, with their ``findings``."""
    bars = deduplicate_accepted_bars(
        classified, "event_id", "symbol", "event_time", "adjusted_close", "zoneless"
    )
    symbol = col("symbol")
    normalized = normalize_identifier(symbol)
    findings = all_violations(
        {
            "BAD_SYMBOL": is_invalid_identifier(symbol, normalized, MAX_SYMBOL_LENGTH)
            | (symbol != normalized),
            "NO_ZONE": col("zoneless"),
            "BAD_ADJUSTED_CLOSE": col("adjusted_close") <= 0,
            "WRONG_ID": col("event_id") != col("expected_id"),
        }
    )
    expected_id = event_id(normalized, lit(FIVE_MINUTES), col("event_time"))
    return (
        bars.select("*", evaluate_once(expected_id=expected_id))
        .select(
            "event_id",
            "symbol",
            "event_time",
            findings.alias("findings"),
            "expected_id",
        )
        .filter(col("findings") != "")
    )


def compute_message_lateness(
    classified: DataFrame, trigger_seconds: int = 5
) -> DataFrame:
    """Compute how far each accepted message lags the maximum event time of all earlier triggers.

    ``micros_behind`` is negative for messages newer than that time, and null in the first trigger.
    """
    messages = materialize(
        accepted_bars(classified).select(
            "event_id",
            "symbol",
            unix_micros("event_time").alias("event_micros"),
            period_number(col("kafka_timestamp"), trigger_seconds).alias("trigger"),
        )
    )

    # Emit two rows per trigger: a null probe row that reads the running maximum, and the trigger's
    # own maximum event time, which takes effect from the next trigger.
    trigger = col("trigger")
    trigger_rows = (
        messages.groupBy("trigger")
        .agg(F.max("event_micros").alias("newest"))
        .select(stack(lit(2), trigger, lit(None), trigger + 1, "newest"))
        .toDF("trigger", "offered")
    )
    hour = floor(trigger * trigger_seconds / HOUR)
    max_event_times = (
        with_running_aggregates(
            trigger_rows, [], hour, ["trigger"], front=running_max(col("offered"))
        )
        .filter(isnull("offered"))
        .select("trigger", "front")
    )
    return join_lookup(messages, max_event_times, ["trigger"]).select(
        "event_id",
        "symbol",
        (col("front") - col("event_micros")).alias("micros_behind"),
    )


def compute_watermark_delay_losses(
    classified: DataFrame, delay_minutes: Sequence[int] = CANDIDATE_DELAY_MINUTES
) -> DataFrame:
    """For each watermark delay, count late messages and bars lost because every copy is late."""
    lateness = coalesce("micros_behind", lit(-1))
    bars = (
        compute_message_lateness(classified)
        .groupBy("event_id")
        .agg(
            count("*").alias("messages"),
            *(
                count_if(lateness >= d * MINUTE * MICROS_PER_SECOND).alias(f"late_{d}")
                for d in delay_minutes
            ),
        )
    )
    losses = (
        struct(
            lit(d).alias("delay_minutes"),
            coalesce(F.sum(f"late_{d}"), lit(0)).alias("late_messages"),
            count_if(col(f"late_{d}") == col("messages")).alias("lost_bars"),
            count("*").alias("total_bars"),
        )
        for d in delay_minutes
    )
    return bars.agg(array(*losses).alias("losses")).select(inline("losses"))


def count_lost_bars_by_symbol(
    classified: DataFrame, delay_minutes: int = 30
) -> DataFrame:
    """Count each symbol's total bars and those with no on-time message at this watermark delay."""
    is_on_time = (
        coalesce("micros_behind", lit(-1)) < delay_minutes * MINUTE * MICROS_PER_SECOND
    )
    return (
        compute_message_lateness(classified)
        .groupBy("symbol", "event_id")
        .agg(bool_or(is_on_time).alias("kept"))
        .groupBy("symbol")
        .agg(count("*").alias("total_bars"), count_if(~col("kept")).alias("lost_bars"))
    )


def find_future_dated_bars(classified: DataFrame, delay_minutes: int = 30) -> DataFrame:
    """Find accepted messages whose event time advances the watermark past their Kafka timestamp.

    On-time bars for every symbol are then dropped as late until ``blocks_until``.
    """
    blocks_until = add_seconds(col("event_time"), -delay_minutes * MINUTE)
    return (
        accepted_bars(classified, *LINEAGE_SCHEMA, "event_id", "symbol", "event_time")
        .withColumn("blocks_until", blocks_until)
        .filter(col("blocks_until") > col("kafka_timestamp"))
    )


def sample_quarantine(rejected: DataFrame, per_reason: int = 20) -> DataFrame:
    """Return a deterministic sample per rejection reason, with the reason's ``population`` size."""
    sample_key = sha2(kafka_message_id(), 256)
    sample = top_per_key(
        rejected, ["rejection_reason"], [sample_key], per_reason, "position"
    )
    reason_counts = rejected.groupBy("rejection_reason").agg(
        count("*").alias("population")
    )
    return sample.join(reason_counts, "rejection_reason").select(
        "rejection_reason",
        "position",
        "population",
        *KAFKA_COORDINATES,
        "message_key",
        "raw_value",
    )


def get_messages_with_event_id(classified: DataFrame) -> DataFrame:
    """Return the lineage and rejection reason of well-formed messages with an ``event_id``."""
    identified = classified.filter(~col("malformed") & isnotnull("event_id"))
    return identified.select(
        *KAFKA_COORDINATES, "event_id", "rejection_reason", "kafka_timestamp"
    )


def recovered_messages(
    identified: DataFrame, within_seconds: int = 30 * MINUTE
) -> DataFrame:
    """Return rejected messages with the time of their next valid resend as ``recovered_at``.

    ``recovered_at`` is null if no valid resend arrived within ``within_seconds``. Scanning each
    event id's messages in reverse time order finds the next valid one without a pairwise join.
    """
    sent_at = col("kafka_timestamp")
    rejected = identified.filter(isnotnull("rejection_reason"))

    # Only messages sent shortly after a rejection with the same event id need to be scanned.
    period = period_number(sent_at, _RESEND_PERIOD)
    last_period = period_number(add_seconds(sent_at, within_seconds), _RESEND_PERIOD)
    periods = explode(sequence(period, last_period)).alias("period")
    resend_keys = rejected.select("event_id", periods)
    candidates = join_lookup(
        identified.withColumn("period", period),
        resend_keys.distinct(),
        resend_keys.columns,
        "left_semi",
    )
    send_times = candidates.groupBy("event_id", "kafka_timestamp").agg(
        F.min(when(isnull("rejection_reason"), sent_at)).alias("valid_at")
    )
    with_next_valid = with_running_aggregates(
        send_times,
        ["event_id"],
        -period_number(sent_at, MINUTE),
        [sent_at.desc()],
        next_valid=running_min(col("valid_at")),
    )
    recovered_at = when(
        col("next_valid") <= add_seconds(sent_at, within_seconds), col("next_valid")
    )
    recoveries = with_next_valid.select(
        "event_id", "kafka_timestamp", recovered_at.alias("recovered_at")
    )
    return join_lookup(rejected, recoveries, ["event_id", "kafka_timestamp"])
