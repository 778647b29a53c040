"""Publish each configured symbol's latest five-minute bars, or caller-supplied bars."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    row_number,
)

from quotelake.errors import RunRefused
from quotelake.functions.text import normalize_identifier
from quotelake.functions.times import HOUR, timestamp_literal, iso_utc, period_number
from quotelake.operators.bars import check_bars, to_price_records, standardize_bars
from quotelake.operators.messages import encode_messages
from quotelake.operators.selection import require_all_symbols, restrict_to_scope
from quotelake.scaling.keyed import latest_per_key
from quotelake.scaling.running import running_sum, with_running_aggregates
from quotelake.schemas import (
    BAR_VALUES,
    DEFAULT_TOPIC,
    FIVE_MINUTES,
    PRICES,
    RESPONSE_ORDER,
)
from quotelake.sinks.topic import publish_bars
from quotelake.workspace import materialize

DEFAULT_BARS_PER_SYMBOL = 3


def get_recent_bars(
    responses: DataFrame, scope: DataFrame, bars_per_symbol: int
) -> DataFrame:
    """Return the last rows of each configured symbol's latest response.

    ``position`` numbers each symbol's rows in ascending ``row_no`` order.
    """
    normalized = responses.withColumn("name", normalize_identifier(col("symbol")))
    symbol_window = Window.partitionBy("name")
    recent_bars = (
        latest_per_key(normalized, ["name"], RESPONSE_ORDER, bars_per_symbol)
        .withColumn("newest", F.max("fetch_id").over(symbol_window))
        .filter(col("fetch_id") == col("newest"))
        .withColumn("position", row_number().over(symbol_window.orderBy("row_no")))
    )
    return restrict_to_scope(
        recent_bars.select(*responses.columns, "position"), scope, "symbol"
    )


def prepare_messages(
    responses: DataFrame,
    scope: DataFrame,
    bars_per_symbol: int = DEFAULT_BARS_PER_SYMBOL,
    ingested_at: datetime | None = None,
) -> DataFrame:
    """Return the recent bars as price records with their encoded messages.

    Raises ``RunRefused`` if there are no bars, any bar is invalid, or a symbol is missing,
    since a partial set would mislead consumers. Older rows are dropped first and not validated.
    """
    recent_bars = get_recent_bars(responses, scope, bars_per_symbol)
    checked = materialize(check_bars(standardize_bars(recent_bars, FIVE_MINUTES)))

    require_all_symbols(checked, scope)
    _require_valid(checked)
    return _build_messages(to_price_records(checked), ingested_at)


def run_publish(
    responses: DataFrame,
    scope: DataFrame,
    destination: str,
    topic: str = DEFAULT_TOPIC,
    bars_per_symbol: int = DEFAULT_BARS_PER_SYMBOL,
    ingested_at: datetime | None = None,
) -> DataFrame:
    """Validate the recent bars, publish them to a broker or directory, and return the messages."""
    messages = prepare_messages(responses, scope, bars_per_symbol, ingested_at)
    publish_bars(
        messages.select("message_key", "position", "raw_value"), destination, topic
    )
    return messages


def publish_chosen_bars(
    bars: DataFrame,
    destination: str,
    topic: str = DEFAULT_TOPIC,
    ingested_at: datetime | None = None,
) -> DataFrame:
    """Validate ``bars``, publish them in event-time order per symbol, and return the messages.

    ``bars`` must have ``symbol``, ``interval``, ``event_time``, the price columns and ``volume``.
    IDs are recomputed. Raises ``RunRefused`` before publishing anything if the input is
    empty or any bar is invalid.
    """
    adjusted_close = (
        col("adjusted_close") if "adjusted_close" in bars.columns else lit(None)
    )
    standardized = bars.select(
        "symbol",
        "interval",
        iso_utc(col("event_time")).alias("time_text"),
        *(col(name).cast("double") for name in PRICES),
        adjusted_close.cast("double").alias("adj_close"),
        "volume",
    )
    checked = materialize(
        check_bars(standardized).withColumn("copy", monotonically_increasing_id())
    )
    _require_valid(checked)
    numbered = with_running_aggregates(
        to_price_records(checked),
        ["symbol"],
        period_number(col("event_time"), HOUR),
        ["event_time", "interval", *BAR_VALUES, "copy"],
        position=running_sum(lit(1)),
    )
    messages = materialize(_build_messages(numbered.drop("copy"), ingested_at))
    publish_bars(
        messages.select("message_key", "position", "raw_value"), destination, topic
    )
    return messages


def _require_valid(checked: DataFrame) -> None:
    total_count, invalid_count = checked.agg(
        count("*"), count_if(col("violations") != "")
    ).first()
    if invalid_count or not total_count:
        raise RunRefused(
            f"{invalid_count} of {total_count} bar(s) are bad"
            if invalid_count
            else "nothing to publish"
        )


def _build_messages(records: DataFrame, ingested_at: datetime | None) -> DataFrame:
    ingested_at_col = timestamp_literal(ingested_at or datetime.now(UTC))
    return encode_messages(records.withColumn("ingested_at", ingested_at_col))
