"""DuckDB reference SQL for :mod:`quotelake.plans.intraday`."""

from quotelake.plans.inputs_sql import (
    LATEST_INTRADAY_BARS_SQL,
    PRICE_HISTORY_SQL,
    SECTORS_SQL,
    STREAMED_BARS_SQL,
    to_new_york_time,
    normal,
)

RECONCILE_STREAM_WITH_PROVIDER_SQL = f"""
SELECT event_id,
    CASE WHEN s.event_id IS NULL THEN 'PROVIDER_ONLY'
         WHEN p.event_id IS NULL THEN 'STREAM_ONLY' ELSE 'DIFFERENT' END AS status,
    coalesce(p.symbol, s.symbol) AS symbol, coalesce(p.event_time, s.event_time) AS event_time,
    p.close AS provider_close, s.close AS stream_close,
    p.volume AS provider_volume, s.volume AS stream_volume
FROM ({LATEST_INTRADAY_BARS_SQL}) p FULL JOIN ({STREAMED_BARS_SQL}) s USING (event_id)
WHERE (p.open, p.high, p.low, p.close, p.volume)
    IS DISTINCT FROM (s.open, s.high, s.low, s.close, s.volume)
"""

RECONCILE_INTRADAY_WITH_DAILY_SQL = f"""
WITH on_grid AS (
    SELECT *, {normal("symbol")} AS name FROM ({STREAMED_BARS_SQL})
    WHERE epoch_us(event_time) % 300000000 = 0
    QUALIFY event_id = min(event_id) OVER (PARTITION BY name, event_time)
), days AS (
    SELECT name AS symbol, {to_new_york_time("event_time")}::DATE AS trade_date, count(*) AS bars,
        arg_min(open, event_time) AS open, max(high) AS high, min(low) AS low,
        arg_max(close, event_time) AS close, TRY_CAST(sum(volume) AS BIGINT) AS volume
    FROM on_grid GROUP BY 1, 2
)
SELECT s.*, d.close AS daily_close, d.volume AS daily_volume,
    CASE WHEN d.close IS NULL THEN 'NO_DAILY_BAR'
         WHEN (s.open, s.high, s.low, s.close) <> (d.open, d.high, d.low, d.close)
         THEN 'PRICE_DIFFERS'
         WHEN s.volume IS DISTINCT FROM d.volume THEN 'VOLUME_DIFFERS' ELSE 'MATCH' END AS status
FROM days s LEFT JOIN ({PRICE_HISTORY_SQL}) d USING (symbol, trade_date)
"""

SYMBOL_FRESHNESS_SQL = f"""
WITH batch AS (
    SELECT symbol, max(trade_date) AS last_trade_date FROM ({PRICE_HISTORY_SQL}) GROUP BY 1
), stream AS (
    SELECT {normal("bar.symbol")} AS symbol, max(event_time) AS last_bar_time
    FROM ({STREAMED_BARS_SQL}) bar
    WHERE event_time <= '2026-09-25 20:05:00' AND kafka_timestamp <= '2026-09-25 20:05:00'
    GROUP BY 1
)
SELECT symbol, last_trade_date, last_bar_time,
    coalesce(last_trade_date < '2026-09-25', true) AS batch_stale,
    coalesce(last_bar_time < '2026-09-25 19:35:00', true) AS stream_stale
FROM ({SECTORS_SQL}) LEFT JOIN batch USING (symbol) LEFT JOIN stream USING (symbol)
"""

FILL_INTRADAY_GRID_SQL = f"""
WITH bars AS (
    SELECT symbol, event_id, event_time, close, volume, {to_new_york_time("event_time")} AS clock
    FROM ({STREAMED_BARS_SQL}) WHERE clock::TIME >= '09:30' AND clock::TIME < '16:00'
), slots AS (
    SELECT symbol, day, day + to_minutes(570 + 5 * unnest(range(78))) AS starts
    FROM (SELECT DISTINCT symbol, clock::DATE AS day FROM bars)
)
SELECT slots.symbol, timezone('UTC', timezone('America/New_York', starts)) AS slot_start,
    count(*) FILTER (clock >= starts) AS bars,
    TRY_CAST(coalesce(sum(volume) FILTER (clock >= starts), 0) AS BIGINT) AS volume,
    last(close ORDER BY event_time, event_id) AS close
FROM slots LEFT JOIN bars
    ON bars.symbol = slots.symbol AND clock::DATE = day AND clock < starts + INTERVAL 5 MINUTE
GROUP BY slots.symbol, starts
"""

SESSION_VWAP_SQL = f"""
SELECT event_id, symbol, event_time, TRY_CAST(sum(volume) OVER so_far AS BIGINT) AS session_volume,
    sum((high + low + close) / 3 * volume) OVER so_far / nullif(sum(volume) OVER so_far, 0) AS vwap
FROM ({STREAMED_BARS_SQL})
WINDOW so_far AS (PARTITION BY symbol, event_date ORDER BY event_time)
"""

PRICE_SPIKES_SQL = f"""
WITH moves AS (
    SELECT event_id, symbol, event_time, ln(close / open) AS move FROM ({STREAMED_BARS_SQL})
), distances AS (
    SELECT *, abs(move - median(move) OVER (PARTITION BY symbol)) AS distance FROM moves
    QUALIFY count(*) OVER (PARTITION BY symbol) >= 20
)
SELECT event_id, symbol, event_time, move,
    distance / nullif(median(distance) OVER (PARTITION BY symbol), 0) AS score
FROM distances QUALIFY score > 10
"""
