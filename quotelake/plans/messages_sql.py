"""DuckDB SQL equivalents of the queries in :mod:`quotelake.plans.messages`."""

from quotelake.plans.inputs_sql import (
    ACCEPTED_MESSAGES_SQL,
    ARRIVAL_ORDER,
    CLASSIFIED_MESSAGES_SQL,
    PARSED_MESSAGES_SQL,
    REJECTION_REASON,
    STREAMED_BARS_SQL,
    VALUE_COLUMNS,
    event_id,
    normal,
    strip_whitespace,
    has_timezone,
)

CLASSIFY_MESSAGES_SQL = f"""
SELECT kafka_topic, kafka_partition, kafka_offset, rejection_reason
FROM ({CLASSIFIED_MESSAGES_SQL})
"""

FIRST_ACCEPTED_BARS_SQL = f"""
SELECT event_id, symbol, bar_interval, event_time, {VALUE_COLUMNS}, source, ingested_at,
    kafka_topic, kafka_partition, kafka_offset, kafka_timestamp, event_date
FROM ({STREAMED_BARS_SQL})
"""

MESSAGE_OUTCOME_COUNTS_SQL = f"""
WITH outcomes AS (
    SELECT coalesce(message_key, '(none)') AS message_key, kafka_timestamp,
        CASE WHEN rejection_reason IS NOT NULL THEN rejection_reason
             WHEN row_number() OVER (PARTITION BY rejection_reason, event_id ORDER BY {ARRIVAL_ORDER}) = 1
             THEN 'ACCEPTED' ELSE 'DUPLICATE' END AS outcome
    FROM ({CLASSIFIED_MESSAGES_SQL})
)
SELECT message_key, outcome, count(*) AS messages,
    min(kafka_timestamp) AS first_sent, max(kafka_timestamp) AS last_sent
FROM outcomes GROUP BY ALL
"""

DROPPED_CORRECTIONS_SQL = f"""
SELECT event_id, first(symbol ORDER BY {ARRIVAL_ORDER}) AS symbol,
    first(event_time ORDER BY {ARRIVAL_ORDER}) AS event_time,
    count(*) AS messages, count(DISTINCT ({VALUE_COLUMNS})) AS versions,
    first(close ORDER BY {ARRIVAL_ORDER}) AS kept_close, first(volume ORDER BY {ARRIVAL_ORDER}) AS kept_volume,
    last(close ORDER BY {ARRIVAL_ORDER}) AS last_close, last(volume ORDER BY {ARRIVAL_ORDER}) AS last_volume
FROM ({ACCEPTED_MESSAGES_SQL}) GROUP BY event_id HAVING versions > 1
"""

AUDIT_ACCEPTED_BARS_SQL = f"""
SELECT event_id, symbol, event_time, concat_ws(',',
    CASE WHEN length(symbol) NOT BETWEEN 1 AND 20 OR symbol <> {normal("symbol")}
         THEN 'BAD_SYMBOL' END,
    CASE WHEN NOT ({has_timezone("event_text")} AND {has_timezone("ingested_text")}) THEN 'NO_ZONE' END,
    CASE WHEN adjusted_close <= 0 THEN 'BAD_ADJUSTED_CLOSE' END,
    CASE WHEN event_id <> expected_id THEN 'WRONG_ID' END) AS findings, expected_id
FROM (
    SELECT *, {event_id(normal("symbol"), "'5m'", "event_time")} AS expected_id
    FROM ({STREAMED_BARS_SQL})
)
WHERE findings <> ''
"""

MESSAGE_HIGH_WATERMARKS_SQL = f"""
SELECT event_id, symbol, event_time,
    max(event_time) OVER (ORDER BY epoch_us(kafka_timestamp) // 5000000
                          RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
FROM ({ACCEPTED_MESSAGES_SQL})
"""

WATERMARK_DELAY_LOSSES_SQL = f"""
WITH delays AS (SELECT unnest([5, 10, 30, 60, 240, 1440]) AS delay_minutes), bars AS (
    SELECT delay_minutes, event_id, count(*) AS messages,
        count(*) FILTER (event_time <= front - to_minutes(delay_minutes)) AS late
    FROM ({MESSAGE_HIGH_WATERMARKS_SQL}), delays GROUP BY 1, 2
)
SELECT delay_minutes, coalesce(sum(late), 0)::BIGINT AS late_messages,
    count(*) FILTER (late = messages) AS lost_bars, count(event_id) AS total_bars
FROM delays LEFT JOIN bars USING (delay_minutes) GROUP BY delay_minutes
"""

LOST_BARS_BY_SYMBOL_SQL = f"""
SELECT symbol, count(DISTINCT event_id) AS total_bars,
    total_bars - count(DISTINCT event_id)
        FILTER (front IS NULL OR event_time > front - INTERVAL 30 MINUTE) AS lost_bars
FROM ({MESSAGE_HIGH_WATERMARKS_SQL}) GROUP BY symbol
"""

FUTURE_DATED_BARS_SQL = f"""
SELECT kafka_topic, kafka_partition, kafka_offset, kafka_timestamp, event_id, symbol, event_time,
    event_time - INTERVAL 30 MINUTE AS blocks_until
FROM ({ACCEPTED_MESSAGES_SQL}) WHERE blocks_until > kafka_timestamp
"""

SAMPLE_QUARANTINE_SQL = f"""
SELECT rejection_reason,
    (row_number() OVER (PARTITION BY rejection_reason
        ORDER BY sha256(concat_ws('/', kafka_topic, kafka_partition, kafka_offset))
    ))::INTEGER AS position,
    count(*) OVER (PARTITION BY rejection_reason) AS population,
    kafka_topic, kafka_partition, kafka_offset, message_key, raw_value
FROM ({CLASSIFIED_MESSAGES_SQL}) WHERE rejection_reason IS NOT NULL QUALIFY position <= 20
"""

REPLAY_QUARANTINE_SQL = f"""
WITH classified AS ({CLASSIFIED_MESSAGES_SQL}), repaired AS (
    SELECT * REPLACE (
        {normal("message_key")} AS message_key, {normal("symbol")} AS symbol,
        lower({strip_whitespace("bar_interval")}) AS bar_interval, lower({strip_whitespace("source")}) AS source)
    FROM classified
    WHERE rejection_reason IN ('KEY_SYMBOL_MISMATCH', 'UNSUPPORTED_INTERVAL', 'UNSUPPORTED_SOURCE')
)
SELECT kafka_topic, kafka_partition, kafka_offset, event_id, rejection_reason AS old_reason,
    CASE WHEN new_reason IS NOT NULL THEN new_reason
         WHEN event_id IN (SELECT event_id FROM classified WHERE rejection_reason IS NULL)
         THEN 'ALREADY_ACCEPTED'
         WHEN row_number() OVER (PARTITION BY new_reason, event_id ORDER BY {ARRIVAL_ORDER}) = 1
         THEN 'RECOVERED' ELSE 'DUPLICATE' END AS outcome
FROM (SELECT *, {REJECTION_REASON} AS new_reason FROM repaired)
"""

OFFSET_GAPS_SQL = """
SELECT kafka_topic, kafka_partition, lag(kafka_offset) OVER offsets + 1 AS first_missing,
    kafka_offset - 1 AS last_missing, kafka_offset - first_missing AS missing_count,
    timezone('UTC', lag(kafka_timestamp) OVER offsets) AS sent_before,
    timezone('UTC', kafka_timestamp) AS sent_after
FROM price_messages
WINDOW offsets AS (PARTITION BY kafka_topic, kafka_partition ORDER BY kafka_offset)
QUALIFY missing_count > 0
"""

PAYLOAD_FIELD_DRIFT_SQL = f"""
WITH members AS (
    SELECT *, unnest(json_keys(payload)) AS field, unnest(json_type(payload, '$.*')) AS kind,
        generate_subscripts(json_keys(payload), 1) AS place
    FROM ({PARSED_MESSAGES_SQL}) WHERE json_type(payload) = 'OBJECT'
), standing AS (
    SELECT * FROM members
    QUALIFY place = max(place) OVER (PARTITION BY kafka_topic, kafka_partition, kafka_offset, field)
)
SELECT kafka_timestamp::DATE AS sent_date, field,
    CASE WHEN kind = 'VARCHAR' THEN 'string'
         WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
         ELSE lower(kind) END AS json_type,
    count(*) AS messages,
    field IN ('symbol', 'interval', 'event_time', 'open', 'high', 'low', 'close', 'adjusted_close',
              'volume', 'source', 'ingested_at', 'event_id') AS expected
FROM standing GROUP BY 1, 2, 3
"""

HEAVY_MESSAGE_KEYS_SQL = """
SELECT message_key, count(*) AS estimated_messages,
    (sum(count(*)) OVER ())::BIGINT AS total_messages
FROM price_messages WHERE message_key IS NOT NULL GROUP BY message_key
QUALIFY estimated_messages * 100 >= total_messages
"""

# Exact results that the two approximate queries must match within tolerance.
EXACT_DISTINCT_BARS_SQL = f"""
SELECT coalesce(sent_date, 'all') AS period, count(*) AS messages,
    count(DISTINCT event_id) AS distinct_bars, count(DISTINCT symbol) AS distinct_symbols
FROM (SELECT *, kafka_timestamp::DATE::VARCHAR AS sent_date FROM ({ACCEPTED_MESSAGES_SQL}))
GROUP BY ROLLUP (sent_date) HAVING messages > 0
"""

SORTED_DELIVERY_LAGS_SQL = f"""
SELECT date_trunc('hour', kafka_timestamp) AS hour_start,
    list_sort(list((epoch_us(kafka_timestamp) - epoch_us(event_time)) / 1e6)) AS lags
FROM ({ACCEPTED_MESSAGES_SQL}) GROUP BY 1
"""
