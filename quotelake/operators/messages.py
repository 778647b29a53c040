"""Serialize, parse and validate price messages. Parsing never fails on malformed input.

Everything up to ``to_quarantine_records`` supports both streaming and batch DataFrames.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    current_timestamp,
    from_json,
    isnotnull,
    isnull,
    least,
    lower,
    struct,
    to_json,
)

from quotelake.functions.json_text import LOSSLESS_WRITE_OPTIONS, STRICT_READ_OPTIONS
from quotelake.functions.rules import Rules, any_of, first_violation
from quotelake.functions.text import normalize_identifier, strip_space
from quotelake.functions.times import has_zone, to_utc, utc_date
from quotelake.operators.bars import has_inconsistent_ohlc
from quotelake.scaling.keyed import first_per_key
from quotelake.scaling.projection import evaluate_once
from quotelake.schemas import (
    ACCEPTED_BAR_SCHEMA,
    ARRIVAL_ORDER,
    FIVE_MINUTES,
    KAFKA_COORDINATES,
    PRICE_RECORD_SCHEMA,
    PRICE_SOURCE,
    PRICES,
    QUARANTINED_MESSAGE_SCHEMA,
    to_ddl,
)

_TIME_FIELDS = ("event_time", "ingested_at")
_OPTIONAL_FIELDS = ("adjusted_close",)

# Rejection reasons that normalizing case and whitespace can fix.
NORMALIZABLE_REASONS = (
    "KEY_SYMBOL_MISMATCH",
    "UNSUPPORTED_INTERVAL",
    "UNSUPPORTED_SOURCE",
)


def kafka_message_id() -> Column:
    """Return the unique message id, formatted as ``topic/partition/offset``."""
    return concat_ws("/", *KAFKA_COORDINATES)


def encode_messages(records: DataFrame) -> DataFrame:
    """Add ``message_key`` (the symbol) and ``raw_value`` (the record as JSON) to price records."""
    return records.withColumns(
        {
            "message_key": col("symbol"),
            "raw_value": to_json(struct(*PRICE_RECORD_SCHEMA), LOSSLESS_WRITE_OPTIONS),
        }
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse the JSON payload into columns, using null for missing or unparseable fields.

    ``malformed`` flags a payload that is not a JSON object or has a field of the wrong type.
    ``zoneless`` flags a timestamp without a time zone, which is interpreted as UTC.
    """
    payload, fields, malformed = _parsing_steps()
    parsed = messages.select("*", payload).select("*", fields).select("*", malformed)
    return parsed.drop(
        "_payload", "_unparsed", *(f"_has_{name}" for name in _TIME_FIELDS)
    )


@cache
def _parsing_steps() -> tuple[Column, Column, Column]:
    # Read timestamps as strings first, because the JSON reader would also accept numeric values.
    string_fields = dict.fromkeys((*_TIME_FIELDS, "unparsed"), "string")
    payload = from_json(
        "raw_value", to_ddl(PRICE_RECORD_SCHEMA | string_fields), STRICT_READ_OPTIONS
    )
    raw_fields = {name: col(f"_payload.{name}") for name in PRICE_RECORD_SCHEMA}
    fields = evaluate_once(
        **raw_fields | {name: to_utc(raw_fields[name]) for name in _TIME_FIELDS},
        **{f"_has_{name}": raw_fields[name].isNotNull() for name in _TIME_FIELDS},
        _unparsed=isnotnull("_payload.unparsed")
        & (strip_space(col("raw_value")) != ""),
        zoneless=any_of(~has_zone(raw_fields[name]) for name in _TIME_FIELDS),
    )
    has_invalid_time = any_of(
        col(f"_has_{name}") & isnull(name) for name in _TIME_FIELDS
    )
    return (
        payload.alias("_payload"),
        fields,
        (col("_unparsed") | has_invalid_time).alias("malformed"),
    )


@cache
def message_rules() -> Rules:
    """Return the rejection rules for parsed messages, most severe first.

    These are less strict than the rules for provider bars: the event id is not verified, the
    symbol is not normalized, and a null message key does not count as a mismatch.
    """
    required_fields = (
        name for name in PRICE_RECORD_SCHEMA if name not in _OPTIONAL_FIELDS
    )
    return {
        "MALFORMED_JSON": col("malformed"),
        "MISSING_OR_INVALID_FIELD": any_of(map(isnull, required_fields)),
        "KEY_SYMBOL_MISMATCH": col("message_key") != col("symbol"),
        "UNSUPPORTED_INTERVAL": col("interval") != FIVE_MINUTES,
        "UNSUPPORTED_SOURCE": col("source") != PRICE_SOURCE,
        "NON_POSITIVE_PRICE": least(*PRICES) <= 0,
        "NEGATIVE_VOLUME": col("volume") < 0,
        "INVALID_OHLC": has_inconsistent_ohlc(),
    }


def check_messages(parsed: DataFrame, extra_rules: Rules | None = None) -> DataFrame:
    """Set ``rejection_reason`` on parsed messages; ``extra_rules`` apply after the default rules."""
    rules = {**message_rules(), **(extra_rules or {})}
    return parsed.withColumn("rejection_reason", first_violation(rules))


def classify_messages(
    messages: DataFrame, extra_rules: Rules | None = None
) -> DataFrame:
    """Parse and validate messages. ``rejection_reason`` is null for accepted messages."""
    return check_messages(parse_messages(messages), extra_rules)


def normalize_messages(parsed: DataFrame) -> DataFrame:
    """Normalize case and trim whitespace in the key, symbol, interval and source."""
    return parsed.withColumns(
        {
            **{
                name: normalize_identifier(col(name))
                for name in ("message_key", "symbol")
            },
            **{name: lower(strip_space(col(name))) for name in ("interval", "source")},
        }
    )


def accepted_bars(classified: DataFrame, *columns: str) -> DataFrame:
    """Return accepted messages as bars, selecting ``columns`` (default: ``ACCEPTED_BAR_SCHEMA``)."""
    accepted = classified.filter(isnull("rejection_reason"))
    with_event_date = accepted.withColumn("event_date", utc_date(col("event_time")))
    return with_event_date.select(*(columns or ACCEPTED_BAR_SCHEMA))


def to_quarantine_records(
    classified: DataFrame, now: Column | None = None
) -> DataFrame:
    """Return rejected messages unmodified, with their rejection reason and quarantine timestamp."""
    rejected = classified.filter(isnotnull("rejection_reason"))
    quarantined = rejected.withColumn(
        "quarantined_at", current_timestamp() if now is None else now
    )
    return quarantined.select(*QUARANTINED_MESSAGE_SCHEMA)


def deduplicate_accepted_bars(classified: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate accepted messages by event id, keeping the first to arrive.

    Pass only the required ``columns`` to keep the others out of the shuffle.
    """
    columns = columns or tuple(ACCEPTED_BAR_SCHEMA)
    bars = accepted_bars(
        classified, *dict.fromkeys(("event_id", *ARRIVAL_ORDER, *columns))
    )
    return first_per_key(bars, ["event_id"], ARRIVAL_ORDER).select(*columns)
