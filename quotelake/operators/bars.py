"""Conversion of raw provider rows to typed price records with stable ids.

``standardize_bars`` maps any provider layout to common column names. ``check_bars`` parses the
timestamp and applies the validation rules. From its output, ``validate_bars`` returns the invalid
rows and ``normalize_bars`` converts the valid rows to price records.
"""

import math
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, isnull, least, lit, nanvl, when

from quotelake.functions.identity import event_id
from quotelake.functions.rules import Rules, all_violations, any_of
from quotelake.functions.text import is_invalid_identifier, normalize_identifier
from quotelake.functions.times import exchange_date, has_zone, iso_utc, localize, to_utc
from quotelake.scaling.keyed import last_per_key
from quotelake.scaling.projection import evaluate_once
from quotelake.schemas import (
    BAR_VALUES,
    EXCHANGE_ZONE,
    INTERVALS,
    MAX_SYMBOL_LENGTH,
    PRICE_SOURCE,
    PRICES,
    PROVIDER_VALUES_SCHEMA,
    RESPONSE_ORDER,
)


def standard_header(header: str) -> str:
    """Normalize a provider column name, e.g. ``Adj Close`` to ``adj_close``."""
    return header.lower().replace(" ", "_")


def standardize_bars(
    df: DataFrame, interval: str, symbol: str | None = None
) -> DataFrame:
    """Map provider rows to ``symbol``, ``interval``, ``time_text`` and the six value columns.

    The time comes from ``datetime``, falling back to ``date``. If set, ``symbol`` overrides the
    input column. NaN values and missing value columns become null. Other columns pass through.
    """
    df = df.toDF(*map(standard_header, df.columns))
    dtypes = dict(df.dtypes)
    time_column = "datetime" if "datetime" in dtypes else "date"
    time = col(time_column)
    time_text = (
        iso_utc(time) if dtypes[time_column] == "timestamp" else time.cast("string")
    )
    return df.withColumns(
        {
            "symbol": col("symbol") if symbol is None else lit(symbol),
            "interval": lit(interval),
            "time_text": time_text,
            **{
                name: _to_double(name if name in dtypes else None)
                for name in PROVIDER_VALUES_SCHEMA
            },
        }
    ).drop(time_column)


@cache
def _to_double(column: str | None) -> Column:
    null = lit(None).cast("double")
    return nanvl(col(column).cast("double"), null) if column else null


def has_inconsistent_ohlc() -> Column:
    """Return true if ``high`` is not the maximum OHLC price or ``low`` is not the minimum."""
    return (col("high") < greatest(*PRICES)) | (col("low") > least(*PRICES))


def bar_rules() -> Rules:
    """Return the bar validation rules, in the order violations are reported."""

    def is_out_of_range(price: Column) -> Column:
        return (price <= 0) | (price >= math.inf)

    has_invalid_price = any_of(
        isnull(name) | is_out_of_range(col(name)) for name in PRICES
    )
    volume = col("volume")
    return {
        "BAD_SYMBOL": is_invalid_identifier(
            col("symbol"), col("normal_symbol"), MAX_SYMBOL_LENGTH
        ),
        "BAD_INTERVAL": isnull("interval") | ~col("interval").isin(*INTERVALS),
        "BAD_TIME": isnull("event_time"),
        "BAD_PRICE": has_invalid_price,
        "BAD_ADJUSTED_CLOSE": is_out_of_range(col("adj_close")),
        "BAD_VOLUME": volume.isNull() | (volume <= -1) | (volume >= 2.0**63),
        "BAD_OHLC": has_inconsistent_ohlc() & ~has_invalid_price,
    }


def check_bars(standardized: DataFrame) -> DataFrame:
    """Add ``normal_symbol``, ``event_time`` and ``violations``, which is empty for a valid bar."""
    parsed_time, normalized, violations = _validation_steps()
    checked_bars = (
        standardized.select("*", parsed_time)
        .select("*", normalized)
        .select("*", violations)
    )
    return checked_bars.drop("_reading")


@cache
def _validation_steps() -> tuple[Column, Column, Column]:
    text = col("time_text")
    parsed_time = col("_reading")
    normalized = evaluate_once(
        normal_symbol=normalize_identifier(col("symbol")),
        event_time=when(has_zone(text), parsed_time).otherwise(
            localize(parsed_time, EXCHANGE_ZONE)
        ),
    )
    return (
        to_utc(text).alias("_reading"),
        normalized,
        all_violations(bar_rules()).alias("violations"),
    )


def validate_bars(standardized: DataFrame) -> DataFrame:
    """Return the invalid bars with their original values and all their ``violations``."""
    return check_bars(standardized).filter(col("violations") != "")


@cache
def price_record_columns() -> dict[str, Column]:
    """Return the column expressions that convert a checked, valid bar to a price record."""
    symbol = col("normal_symbol")
    return {
        "symbol": symbol,
        "trade_date": exchange_date(col("event_time")),
        "adjusted_close": col("adj_close"),
        "volume": col("volume").try_cast("bigint"),
        "source": lit(PRICE_SOURCE),
        "event_id": event_id(symbol, col("interval"), col("event_time")),
    }


def to_price_records(checked_bars: DataFrame) -> DataFrame:
    """Convert the valid rows from ``check_bars`` to price records, without deduplicating."""
    valid_bars = checked_bars.filter(col("violations") == "")
    records = valid_bars.withColumns(price_record_columns())
    return records.drop("normal_symbol", "time_text", "adj_close", "violations")


def normalize_bars(standardized: DataFrame) -> DataFrame:
    """Return valid bars with normalized symbol, UTC time, exchange date, integer volume and id."""
    return to_price_records(check_bars(standardized))


def get_latest_bars(records: DataFrame, *value_cols: str) -> DataFrame:
    """Return the latest version of each bar, with ``value_cols`` (all value columns by default).

    Deduplicating on the natural key means each ``event_id`` is hashed once and never shuffled.
    """
    key_cols = ("symbol", "interval", "event_time")
    candidates = records.select(*key_cols, *RESPONSE_ORDER, *(value_cols or BAR_VALUES))
    latest = last_per_key(candidates, key_cols, RESPONSE_ORDER).drop(*RESPONSE_ORDER)
    return latest.withColumn("event_id", event_id(*map(col, key_cols)))
