"""DuckDB SQL equivalents of the queries in :mod:`quotelake.plans.streams`."""

from quotelake.plans.inputs_sql import (
    ACCEPTED_MESSAGES_SQL,
    ARRIVAL_ORDER,
    CLASSIFIED_MESSAGES_SQL,
    LATEST_INTRADAY_BARS_SQL,
    PRICE_RECORDS_SQL,
    SECTORS_SQL,
    STREAMED_BARS_SQL,
    VALUE_COLUMNS,
    normal,
)

# Bars to republish, excluding the JSON message payload.
UNDELIVERED_BARS_SQL = f"""
SELECT event_id, symbol AS message_key,
    (row_number() OVER (PARTITION BY symbol ORDER BY event_time))::INTEGER AS position,
    event_time, {VALUE_COLUMNS}
FROM ({LATEST_INTRADAY_BARS_SQL})
WHERE event_id NOT IN (SELECT event_id FROM ({ACCEPTED_MESSAGES_SQL}))
"""

# Bars sent by the publisher, excluding the JSON message payload.
PUBLISHED_BARS_SQL = f"""
WITH configured AS ({SECTORS_SQL}), taken AS (
    SELECT fetch_id, row_no, {normal("symbol")} AS message_key FROM intraday_bars
    WHERE message_key IN (SELECT symbol FROM configured)
    QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY message_key)
        AND row_number() OVER (PARTITION BY message_key, fetch_id ORDER BY row_no DESC) <= 3
), records AS (
    SELECT * FROM taken JOIN ({PRICE_RECORDS_SQL}) USING (fetch_id, row_no)
    WHERE bar_interval = '5m'
)
SELECT message_key, (row_number() OVER (PARTITION BY symbol ORDER BY row_no))::INTEGER AS position,
    event_id, event_time, {VALUE_COLUMNS}
FROM records
WHERE (SELECT count(*) FROM records) = (SELECT count(*) FROM taken)
    AND (SELECT count(DISTINCT message_key) FROM taken) = (SELECT count(*) FROM configured)
"""

# The quarantine table, excluding the processing timestamp.
REJECTED_MESSAGES_SQL = f"""
SELECT kafka_topic, kafka_partition, kafka_offset, kafka_timestamp, message_key, raw_value,
    rejection_reason
FROM ({CLASSIFIED_MESSAGES_SQL}) WHERE rejection_reason IS NOT NULL
"""

# Candidate rows before deduplication. The consumer stores one per destination and record key.
STORABLE_RECORDS_SQL = f"""
WITH classified AS ({CLASSIFIED_MESSAGES_SQL})
SELECT 'accepted' AS destination, event_id AS record_key, rejection_reason, symbol, event_time,
    event_time::DATE AS event_date, close, volume, kafka_topic, kafka_partition, kafka_offset,
    kafka_timestamp
FROM classified WHERE rejection_reason IS NULL
UNION ALL
SELECT 'quarantine', concat_ws('/', kafka_topic, kafka_partition, kafka_offset), rejection_reason,
    NULL, NULL, NULL, NULL, NULL, kafka_topic, kafka_partition, kafka_offset, kafka_timestamp
FROM classified WHERE rejection_reason IS NOT NULL
"""

STREAM_HOURLY_BARS_SQL = f"""
SELECT symbol, date_trunc('hour', event_time) AS hour_start,
    first(open ORDER BY event_time, event_id) AS open, max(high) AS high, min(low) AS low,
    last(close ORDER BY event_time, event_id) AS close,
    TRY_CAST(sum(volume) AS BIGINT) AS volume, count(*) AS bars
FROM ({STREAMED_BARS_SQL}) GROUP BY 1, 2
"""

STREAM_LATEST_PRICES_SQL = f"""
SELECT symbol, event_id, event_time, close, volume, kafka_timestamp FROM ({ACCEPTED_MESSAGES_SQL})
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY event_time DESC, {ARRIVAL_ORDER}) = 1
"""

STREAM_SECTOR_TURNOVER_SQL = f"""
SELECT coalesce(sector, 'Unknown') AS sector,
    time_bucket(INTERVAL 30 MINUTE, event_time) AS window_start, count(*) AS bars,
    TRY_CAST(sum(volume) AS BIGINT) AS volume, sum(close * volume) AS turnover
FROM ({STREAMED_BARS_SQL}) bar
LEFT JOIN ({SECTORS_SQL}) listed ON listed.symbol = {normal("bar.symbol")}
GROUP BY 1, 2
"""

STREAM_PRICE_JUMPS_SQL = f"""
WITH bars AS ({STREAMED_BARS_SQL})
SELECT bar.event_id, previous.event_id AS previous_id, bar.symbol, bar.event_time,
    previous.close AS previous_close, bar.close, bar.close / previous.close - 1 AS price_change
FROM bars bar JOIN bars previous
    ON previous.symbol = bar.symbol AND previous.event_time + INTERVAL 5 MINUTE = bar.event_time
WHERE abs(price_change) > 0.02
"""

STREAM_REJECTION_RATES_SQL = f"""
WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, kafka_timestamp) - to_minutes(unnest([0, 10, 20]))
        AS window_start
    FROM ({CLASSIFIED_MESSAGES_SQL})
)
SELECT kafka_topic, kafka_partition, window_start, count(*) AS messages,
    count(rejection_reason) AS rejected,
    count(*) FILTER (rejection_reason = 'MALFORMED_JSON') AS malformed,
    rejected / messages AS rejection_rate
FROM windowed GROUP BY 1, 2, 3
"""

STREAM_FEED_SESSIONS_SQL = f"""
WITH pauses AS (
    SELECT *, kafka_timestamp > INTERVAL 30 MINUTE
        + lag(kafka_timestamp) OVER (PARTITION BY message_key ORDER BY kafka_timestamp) AS paused
    FROM ({CLASSIFIED_MESSAGES_SQL}) WHERE message_key IS NOT NULL
), numbered AS (
    SELECT *,
        count(*) FILTER (paused) OVER (PARTITION BY message_key ORDER BY kafka_timestamp) AS spell
    FROM pauses
)
SELECT message_key, min(kafka_timestamp) AS first_sent, max(kafka_timestamp) AS last_sent,
    count(*) AS messages, count(rejection_reason) AS rejected
FROM numbered GROUP BY message_key, spell
"""

STREAM_RECOVERED_MESSAGES_SQL = f"""
WITH classified AS ({CLASSIFIED_MESSAGES_SQL})
SELECT kafka_topic, kafka_partition, kafka_offset, event_id, rejection_reason, kafka_timestamp,
    (SELECT min(resend.kafka_timestamp) FROM classified resend
     WHERE resend.rejection_reason IS NULL AND resend.event_id = rejected.event_id
        AND resend.kafka_timestamp BETWEEN rejected.kafka_timestamp
            AND rejected.kafka_timestamp + INTERVAL 30 MINUTE) AS recovered_at
FROM classified rejected WHERE rejection_reason <> 'MALFORMED_JSON' AND event_id IS NOT NULL
"""
