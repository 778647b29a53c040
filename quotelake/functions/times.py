"""Date and timestamp expressions, all independent of the Spark session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    lpad,
    octet_length,
    pmod,
    replace,
    substring,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    to_utc_timestamp,
    unix_micros,
    unix_seconds,
    when,
)

from quotelake.schemas import EXCHANGE_ZONE

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 3_600
DAY = 86_400

# Accepted formats. Spark's casts allow many more, but do check that the fields are in range.
_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?+"
_ZONE_PATTERN = r"(?:Z|[+-]\d{2}:\d{2})?+"
_DATE_LENGTH = len("YYYY-MM-DD")


def timestamp_literal(value: datetime) -> Column:
    """Return a timestamp literal. Naive datetimes are ambiguous, so they raise ``ValueError``."""
    if value.utcoffset() is None:
        raise ValueError(f"{value} has no time zone")
    return lit(value.isoformat()).cast("timestamp")


def parse_day(text: Column) -> Column:
    """Parse a valid date in strict ``YYYY-MM-DD`` format, or return null."""
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def has_zone(text: Column) -> Column:
    """Check whether a well-formed timestamp string ends in ``Z`` or a UTC offset."""
    has_offset = (octet_length(text) > _DATE_LENGTH) & substring(text, -6, 1).isin(
        "+", "-"
    )
    return text.endswith("Z") | has_offset


def to_utc(text: Column) -> Column:
    """Parse an ISO date or datetime string as a timestamp, or return null.

    Date-only values map to midnight. Values without a zone are read as UTC; see :func:`localize`.
    """
    well_formed = text.rlike(
        rf"\A{_DATE_PATTERN}(?:[ T]{_TIME_PATTERN}{_ZONE_PATTERN})?+\z"
    )
    suffix = when(has_zone(text), "").when(octet_length(text) > _DATE_LENGTH, "Z")
    return when(
        well_formed, concat(text, suffix.otherwise("T00:00:00Z")).try_cast("timestamp")
    )


def localize(local_time: Column, zone: str) -> Column:
    """Reinterpret a timestamp parsed as UTC as wall-clock time in ``zone``.

    Returns null for nonexistent or ambiguous times at a DST transition, detected where one
    wall-clock hour is not one elapsed hour. The zone's DST shift must be exactly one hour.
    """
    utc_time = to_utc_timestamp(local_time, zone)
    one_hour_later = to_utc_timestamp(add_seconds(local_time, HOUR), zone)
    return when(one_hour_later == add_seconds(utc_time, HOUR), utc_time)


def add_seconds(time: Column, seconds: Column | int) -> Column:
    """Add elapsed seconds to a timestamp."""
    return timestamp_micros(
        unix_micros(time) + lit(seconds).cast("bigint") * MICROS_PER_SECOND
    )


def period_number(time: Column, seconds: int) -> Column:
    """Return the index of the fixed-length period containing a timestamp, from the Unix epoch."""
    return floor(unix_seconds(time) / seconds)


def floor_time(time: Column, seconds: int) -> Column:
    """Round a timestamp down to the start of its UTC period of the given length."""
    return timestamp_seconds(period_number(time, seconds) * seconds)


def utc_date(time: Column) -> Column:
    """Return the date of a timestamp in UTC."""
    return date_from_unix_date(period_number(time, DAY).cast("int"))


def exchange_date(time: Column) -> Column:
    """Return the date of a timestamp in the exchange's time zone."""
    return utc_date(from_utc_timestamp(time, EXCHANGE_ZONE))


def exchange_seconds(time: Column) -> Column:
    """Return the wall-clock time in the exchange's time zone, as whole seconds after midnight."""
    return pmod(unix_seconds(from_utc_timestamp(time, EXCHANGE_ZONE)), lit(DAY))


def iso_utc(time: Column) -> Column:
    """Write ``2026-09-22T20:00:00+00:00``, with six fraction digits unless all are zero."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    truncated = timestamp_add("SECOND", unix_seconds(time), epoch).cast("string")
    micros = pmod(unix_micros(time), lit(MICROS_PER_SECOND))
    fraction = when(micros == 0, "").otherwise(
        concat(lit("."), lpad(micros.cast("string"), 6, "0"))
    )
    return concat(replace(truncated, lit(" "), lit("T")), fraction, lit("+00:00"))
