"""DuckDB reference SQL for the shared inputs. Timestamps are timezone-naive UTC."""

_WHITESPACE_PATTERN = r"[\s\pZ\x0b\x1c-\x1f\x85]"
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?"

ARRIVAL_ORDER = "kafka_timestamp, kafka_topic, kafka_partition, kafka_offset"
VALUE_COLUMNS = "open, high, low, close, adjusted_close, volume"


def strip_whitespace(text: str) -> str:
    """Build SQL that strips leading and trailing whitespace."""
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def normal(identifier: str) -> str:
    """Build SQL that normalizes an identifier by trimming and uppercasing it."""
    return f"upper({strip_whitespace(identifier)})"


def day(text: str) -> str:
    """Build SQL that parses a string as a date, returning null if invalid."""
    format_check = (
        rf"regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') AND {text} >= '0001'"
    )
    return f"CASE WHEN {format_check} THEN TRY_CAST({text} AS DATE) END"


def number(text: str) -> str:
    """Build SQL that parses a string as a finite double, returning null if invalid."""
    format_check = (
        rf"regexp_full_match({text}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
    )
    value = f"TRY_CAST({text} AS DOUBLE)"
    return f"CASE WHEN {format_check} AND isfinite({value}) THEN {value} END"


def has_timezone(text: str) -> str:
    """Build SQL that checks whether a timestamp string ends in ``Z`` or a UTC offset."""
    return rf"regexp_matches({text}, '(Z|[+-]\d\d:\d\d)$')"


def time(text: str) -> str:
    """Build SQL that parses a timestamp (UTC if it has no offset), returning null if invalid."""
    return f"""
        CASE WHEN NOT regexp_full_match({text}, '{_TIMESTAMP_PATTERN}') OR {text} < '0001' THEN NULL
             WHEN {has_timezone(text)} THEN timezone('UTC', TRY_CAST({text} AS TIMESTAMPTZ))
             ELSE TRY_CAST({text} AS TIMESTAMP) END"""


def to_new_york_time(timestamp: str) -> str:
    """Build SQL that converts a UTC timestamp to New York local time."""
    return f"timezone('America/New_York', timezone('UTC', {timestamp}))"


def event_id(symbol: str, interval: str, timestamp: str) -> str:
    """Build SQL that computes a price record's event ID."""
    iso_time = (
        f"replace(strftime({timestamp}, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '')"
    )
    return f"sha256('yfinance|' || {symbol} || '|' || {interval} || '|' || {iso_time})"


def checked_observations_sql(relation: str) -> str:
    """Build a query that validates raw observation rows and adds a ``violations`` column."""
    return f"""
    SELECT *, concat_ws(',',
        CASE WHEN length(series_id) > 50 OR {strip_whitespace("series_id")} = '' THEN 'BAD_SERIES_ID' END,
        CASE WHEN {day("date")} IS NULL THEN 'BAD_DATE' END,
        CASE WHEN value IS DISTINCT FROM '.' AND {number("value")} IS NULL THEN 'BAD_VALUE' END,
        CASE WHEN {day("realtime_start")} IS NULL OR {day("realtime_end")} IS NULL
             THEN 'BAD_VINTAGE_DATE' END,
        CASE WHEN {day("realtime_end")} < {day("realtime_start")} THEN 'REVERSED_VINTAGE' END
    ) AS violations
    FROM {relation}"""


CHECKED_BARS_SQL = f"""
WITH given AS (
    SELECT '1d' AS bar_interval, * RENAME (date AS time_text) FROM daily_bars
    UNION ALL BY NAME
    SELECT '5m' AS bar_interval, * RENAME (datetime AS time_text) FROM intraday_bars
), readings AS (
    SELECT *, {time("time_text")} AS reading,
        coalesce(least(open, high, low, close) > 0 AND isfinite(open) AND isfinite(high)
                 AND isfinite(low) AND isfinite(close), false) AS priced
    FROM given
), seasons AS (
    SELECT *, {to_new_york_time("reading + INTERVAL 4 HOUR")} = reading AS in_summer,
              {to_new_york_time("reading + INTERVAL 5 HOUR")} = reading AS in_winter
    FROM readings
), timed AS (
    SELECT *, CASE WHEN {has_timezone("time_text")} THEN reading
                   WHEN in_summer AND NOT in_winter THEN reading + INTERVAL 4 HOUR
                   WHEN in_winter AND NOT in_summer THEN reading + INTERVAL 5 HOUR END AS event_time
    FROM seasons
)
SELECT *, concat_ws(',',
    CASE WHEN length(symbol) > 20 OR {strip_whitespace("symbol")} = '' THEN 'BAD_SYMBOL' END,
    CASE WHEN event_time IS NULL THEN 'BAD_TIME' END,
    CASE WHEN NOT priced THEN 'BAD_PRICE' END,
    CASE WHEN isinf(adj_close) OR adj_close <= 0 THEN 'BAD_ADJUSTED_CLOSE' END,
    CASE WHEN volume IS NULL OR NOT isfinite(volume) OR trunc(volume) < 0 OR volume >= pow(2, 63)
         THEN 'BAD_VOLUME' END,
    CASE WHEN priced AND (high < greatest(open, low, close) OR low > least(open, high, close))
         THEN 'BAD_OHLC' END
) AS violations
FROM timed
"""

PRICE_RECORDS_SQL = f"""
SELECT bar_interval, fetch_id, row_no, as_of, {normal("bar.symbol")} AS symbol, event_time,
    {to_new_york_time("event_time")}::DATE AS trade_date, open, high, low, close,
    CASE WHEN NOT isnan(adj_close) THEN adj_close END AS adjusted_close,
    TRY_CAST(trunc(volume) AS BIGINT) AS volume, 'yfinance' AS source,
    {event_id(normal("bar.symbol"), "bar_interval", "event_time")} AS event_id
FROM ({CHECKED_BARS_SQL}) bar
WHERE violations = ''
"""

DAILY_RECORDS_SQL = f"SELECT * FROM ({PRICE_RECORDS_SQL}) WHERE bar_interval = '1d'"

LATEST_INTRADAY_BARS_SQL = f"""
SELECT * FROM ({PRICE_RECORDS_SQL}) WHERE bar_interval = '5m'
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY fetch_id DESC, row_no DESC) = 1
"""

PRICE_HISTORY_SQL = f"""
SELECT symbol, trade_date, event_id, {VALUE_COLUMNS},
    min(as_of) OVER (PARTITION BY symbol, trade_date) AS first_as_of, as_of AS last_as_of
FROM ({DAILY_RECORDS_SQL})
QUALIFY row_number() OVER (
    PARTITION BY symbol, trade_date ORDER BY as_of DESC, fetch_id DESC, row_no DESC) = 1
"""

SECTORS_SQL = f"""
SELECT {normal("listed.symbol")} AS symbol, min(sector) AS sector
FROM symbol_scope listed GROUP BY 1
"""

OBSERVATION_COLUMNS = f"""
    {normal("given.series_id")} AS series_id, {day("date")} AS observation_date,
    {number("given.value")} AS value, {day("given.realtime_start")} AS realtime_start,
    {day("given.realtime_end")} AS realtime_end, 'fred' AS source,
    sha256(concat_ws('|', 'fred', {normal("given.series_id")}, date,
                     given.realtime_start, given.realtime_end)) AS observation_id"""

OBSERVATIONS_SQL = f"""
SELECT {OBSERVATION_COLUMNS} FROM ({checked_observations_sql("series_vintages")}) given
WHERE violations = ''
"""

LATEST_VINTAGES_SQL = f"""
SELECT * FROM ({OBSERVATIONS_SQL})
QUALIFY row_number() OVER (PARTITION BY series_id, observation_date
    ORDER BY realtime_start DESC, realtime_end DESC, value DESC NULLS LAST) = 1
"""


def selected_observations_sql(dates_sql: str) -> str:
    """Build a query for in-scope observations and violations per ``as_of`` in ``dates_sql``."""
    return f"""
    SELECT as_of, judged.*
    FROM ({checked_observations_sql("series_vintages")}) judged
    JOIN ({dates_sql}) ON {day("date")} BETWEEN as_of - 365 AND as_of
        AND as_of BETWEEN {day("realtime_start")} AND {day("realtime_end")}
    WHERE {normal("series_id")} IN (SELECT {normal("series_id")} FROM series_scope)"""


_NUMBER_FIELDS = ("open", "high", "low", "close", "adjusted_close")
_MISTYPED_NUMBER = " OR ".join(
    f"json_type(payload, '$.{name}') NOT IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')"
    for name in _NUMBER_FIELDS
)

PARSED_MESSAGES_SQL = f"""
WITH payloads AS MATERIALIZED (
    SELECT * REPLACE (timezone('UTC', kafka_timestamp) AS kafka_timestamp),
        CASE WHEN json_valid(raw_value) THEN raw_value::JSON END AS payload
    FROM price_messages
), texts AS (
    SELECT *, payload ->> 'symbol' AS symbol, payload ->> 'interval' AS bar_interval,
        payload ->> 'source' AS source, payload ->> 'event_id' AS event_id,
        payload ->> 'event_time' AS event_text, payload ->> 'ingested_at' AS ingested_text,
        {", ".join(f"TRY_CAST(payload ->> '{n}' AS DOUBLE) AS {n}" for n in _NUMBER_FIELDS)},
        CASE WHEN json_type(payload, '$.volume') IN ('BIGINT', 'UBIGINT')
             THEN TRY_CAST(payload ->> 'volume' AS BIGINT) END AS volume
    FROM payloads
), typed AS (
    SELECT *, {time("event_text")} AS event_time, {time("ingested_text")} AS ingested_at FROM texts
)
SELECT *, coalesce(
    ({strip_whitespace("raw_value")} <> '' AND json_type(payload) IS DISTINCT FROM 'OBJECT')
    OR {_MISTYPED_NUMBER}
    OR (json_type(payload, '$.volume') <> 'NULL' AND volume IS NULL)
    OR (event_text IS NOT NULL AND event_time IS NULL)
    OR (ingested_text IS NOT NULL AND ingested_at IS NULL), false) AS malformed
FROM typed
"""

REJECTION_REASON = """
    CASE WHEN malformed THEN 'MALFORMED_JSON'
         WHEN symbol IS NULL OR bar_interval IS NULL OR event_time IS NULL OR open IS NULL
              OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL OR source IS NULL
              OR ingested_at IS NULL OR event_id IS NULL THEN 'MISSING_OR_INVALID_FIELD'
         WHEN message_key <> symbol THEN 'KEY_SYMBOL_MISMATCH'
         WHEN bar_interval <> '5m' THEN 'UNSUPPORTED_INTERVAL'
         WHEN source <> 'yfinance' THEN 'UNSUPPORTED_SOURCE'
         WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'NON_POSITIVE_PRICE'
         WHEN volume < 0 THEN 'NEGATIVE_VOLUME'
         WHEN high < greatest(open, low, close) OR low > least(open, high, close)
              THEN 'INVALID_OHLC' END"""

CLASSIFIED_MESSAGES_SQL = f"""
SELECT *, {REJECTION_REASON} AS rejection_reason FROM ({PARSED_MESSAGES_SQL})
"""

ACCEPTED_MESSAGES_SQL = f"""
SELECT * FROM ({CLASSIFIED_MESSAGES_SQL}) WHERE rejection_reason IS NULL
"""

STREAMED_BARS_SQL = f"""
SELECT *, event_time::DATE AS event_date FROM ({ACCEPTED_MESSAGES_SQL})
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY {ARRIVAL_ORDER}) = 1
"""
