"""Deterministic record ids, hashed from the natural key so a retry or correction keeps its id."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, sha2

from quotelake.functions.times import iso_utc
from quotelake.schemas import PRICE_SOURCE, SERIES_SOURCE


def event_id(symbol: Column, interval: Column, event_time: Column) -> Column:
    """Return the SHA-256 of ``source|symbol|interval|time``. The symbol must be normalized."""
    return _digest(PRICE_SOURCE, symbol, interval, iso_utc(event_time))


def observation_id(
    series_id: Column,
    observation_date: Column,
    realtime_start: Column,
    realtime_end: Column,
) -> Column:
    """Return the SHA-256 of source, series, period and vintage, so each vintage has its own id."""
    dates = (
        day.cast("string") for day in (observation_date, realtime_start, realtime_end)
    )
    return _digest(SERIES_SOURCE, series_id, *dates)


def _digest(source: str, *parts: Column) -> Column:
    # concat propagates nulls; concat_ws would skip a null part and produce a valid-looking id.
    tokens = [token for part in parts for token in (lit("|"), part)]
    return sha2(concat(lit(source), *tokens), 256)
