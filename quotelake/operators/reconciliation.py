"""Reconcile the streaming and batch pipelines."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
)

from quotelake.functions.aggregates import ohlcv_aggregates
from quotelake.functions.rules import any_of, first_violation
from quotelake.functions.text import normalize_identifier
from quotelake.functions.times import (
    MINUTE,
    exchange_date,
    floor_time,
    timestamp_literal,
    add_seconds,
)
from quotelake.operators.selection import get_scope_names
from quotelake.scaling.keyed import first_per_key
from quotelake.schemas import BAR_SECONDS, PRICES

# Columns that must match in both pipelines. Adjusted closes are restated too often to compare.
COMPARED_COLUMNS = (*PRICES, "volume")


def reconcile_stream_with_provider(
    stream_bars: DataFrame, provider_bars: DataFrame
) -> DataFrame:
    """Return the event ids that are missing from either side or have mismatched values."""

    def nest_values(bars: DataFrame, name: str) -> DataFrame:
        return bars.select(
            "event_id", struct("symbol", "event_time", *COMPARED_COLUMNS).alias(name)
        )

    provider = col("provider")
    stream = col("stream")
    status = first_violation(
        {
            "PROVIDER_ONLY": stream.isNull(),
            "STREAM_ONLY": provider.isNull(),
            "DIFFERENT": any_of(
                provider[name] != stream[name] for name in COMPARED_COLUMNS
            ),
        }
    )
    return (
        nest_values(provider_bars, "provider")
        .join(nest_values(stream_bars, "stream"), "event_id", "full")
        .select(
            "event_id",
            status.alias("status"),
            coalesce(provider, stream)["symbol"].alias("symbol"),
            coalesce(provider, stream)["event_time"].alias("event_time"),
            provider["close"].alias("provider_close"),
            stream["close"].alias("stream_close"),
            provider["volume"].alias("provider_volume"),
            stream["volume"].alias("stream_volume"),
        )
        .filter(isnotnull("status"))
    )


def find_undelivered_bars(
    stream_bars: DataFrame, provider_bars: DataFrame
) -> DataFrame:
    """Return provider bars whose event ids are not in ``stream_bars``, which may have duplicates."""
    return provider_bars.join(
        stream_bars.select("event_id").distinct(), "event_id", "anti"
    )


def reconcile_intraday_with_daily(
    stream_bars: DataFrame, history: DataFrame
) -> DataFrame:
    """Aggregate five-minute-aligned stream bars by day and compare them with the daily bars."""
    event_time = col("event_time")
    aligned_bars = stream_bars.filter(
        event_time == floor_time(event_time, BAR_SECONDS)
    ).select(
        normalize_identifier(col("symbol")).alias("symbol"),
        "event_time",
        "event_id",
        *COMPARED_COLUMNS,
    )
    daily_rollup = (
        first_per_key(aligned_bars, ["symbol", "event_time"], ["event_id"])
        .groupBy("symbol", exchange_date(event_time).alias("trade_date"))
        .agg(*ohlcv_aggregates("event_time"))
    )

    daily = col("daily")
    mismatch = first_violation(
        {
            "NO_DAILY_BAR": daily.isNull(),
            "PRICE_DIFFERS": any_of(col(name) != daily[name] for name in PRICES),
            "VOLUME_DIFFERS": ~col("volume").eqNullSafe(daily["volume"]),
        }
    )
    daily_bars = history.select(
        "symbol", "trade_date", struct(*COMPARED_COLUMNS).alias("daily")
    )
    return daily_rollup.join(daily_bars, ["symbol", "trade_date"], "left").select(
        "symbol",
        "trade_date",
        "bars",
        *COMPARED_COLUMNS,
        daily["close"].alias("daily_close"),
        daily["volume"].alias("daily_volume"),
        coalesce(mismatch, lit("MATCH")).alias("status"),
    )


def check_symbol_freshness(
    scope: DataFrame,
    daily_bars: DataFrame,
    stream_bars: DataFrame,
    check_time: datetime,
    max_staleness_seconds: int = 30 * MINUTE,
) -> DataFrame:
    """Report each configured symbol's latest batch and stream bars and staleness at ``check_time``.

    Stream bars with an event time or Kafka timestamp after ``check_time`` are ignored, so a
    future-dated bar cannot mask an outage.
    """
    now = timestamp_literal(check_time)
    latest_batch = daily_bars.groupBy("symbol").agg(
        F.max("trade_date").alias("last_trade_date")
    )
    latest_stream = (
        stream_bars.filter(greatest("event_time", "kafka_timestamp") <= now)
        .groupBy(normalize_identifier(col("symbol")).alias("symbol"))
        .agg(F.max("event_time").alias("last_bar_time"))
    )

    def is_stale(column_name: str, cutoff: Column) -> Column:
        return isnull(column_name) | (col(column_name) < cutoff)

    return (
        get_scope_names(scope, "symbol")
        .join(latest_batch, "symbol", "left")
        .join(latest_stream, "symbol", "left")
        .withColumns(
            {
                "batch_stale": is_stale("last_trade_date", exchange_date(now)),
                "stream_stale": is_stale(
                    "last_bar_time", add_seconds(now, -max_staleness_seconds)
                ),
            }
        )
    )
