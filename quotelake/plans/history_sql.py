"""DuckDB reference SQL for :mod:`quotelake.plans.history`."""

from quotelake.plans.inputs_sql import (
    DAILY_RECORDS_SQL,
    PRICE_HISTORY_SQL,
    VALUE_COLUMNS,
)

UPSERT_DAILY_BARS_SQL = PRICE_HISTORY_SQL

DAILY_BAR_VERSIONS_SQL = f"""
WITH per_run AS (
    SELECT *, ({VALUE_COLUMNS}) AS content FROM ({DAILY_RECORDS_SQL})
    QUALIFY row_number() OVER (
        PARTITION BY symbol, trade_date, as_of ORDER BY fetch_id DESC, row_no DESC) = 1
), changes AS (
    SELECT * FROM per_run
    QUALIFY content IS DISTINCT FROM
        lag(content) OVER (PARTITION BY symbol, trade_date ORDER BY as_of)
)
SELECT symbol, trade_date, (row_number() OVER bar)::INTEGER AS version, {VALUE_COLUMNS},
    as_of AS valid_from, lead(as_of) OVER bar AS valid_to
FROM changes
WINDOW bar AS (PARTITION BY symbol, trade_date ORDER BY as_of)
"""

SNAPSHOT_DIFF_SQL = f"""
WITH snapshots AS (
    SELECT as_of, symbol, event_id, ({VALUE_COLUMNS}) AS content FROM ({DAILY_RECORDS_SQL})
    QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY as_of, symbol)
        AND row_no = max(row_no) OVER (PARTITION BY as_of, fetch_id, event_id)
), runs AS (
    SELECT as_of, lag(as_of) OVER (ORDER BY as_of) AS previous_as_of
    FROM (SELECT DISTINCT as_of FROM snapshots) QUALIFY previous_as_of IS NOT NULL
), newer AS (
    SELECT runs.*, symbol, event_id, content AS now FROM runs JOIN snapshots USING (as_of)
), older AS (
    SELECT runs.*, symbol, event_id, content AS was
    FROM runs JOIN snapshots ON snapshots.as_of = previous_as_of
)
SELECT as_of, symbol, previous_as_of,
    count(*) FILTER (older.event_id IS NULL) AS added,
    count(*) FILTER (newer.event_id IS NULL) AS removed,
    count(*) FILTER (newer.event_id = older.event_id AND now IS DISTINCT FROM was) AS changed,
    count(*) FILTER (now IS NOT DISTINCT FROM was) AS unchanged
FROM newer FULL JOIN older USING (as_of, previous_as_of, symbol, event_id)
GROUP BY 1, 2, 3
"""

MISSING_TRADING_DAYS_SQL = f"""
WITH history AS ({PRICE_HISTORY_SQL}), steps AS (
    SELECT symbol, trade_date,
        lag(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date) AS since
    FROM history
)
SELECT symbol, min(day) AS first_missing, max(day) AS last_missing, count(*) AS missing_days
FROM steps JOIN (SELECT DISTINCT trade_date AS day FROM history) ON since < day AND day < trade_date
GROUP BY symbol, trade_date
"""

ADJUSTMENT_EVENTS_SQL = f"""
WITH reply AS (
    SELECT symbol, trade_date, adjusted_close / close AS factor FROM ({DAILY_RECORDS_SQL})
    QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY symbol)
        AND row_no = max(row_no) OVER (PARTITION BY symbol, fetch_id, trade_date)
), steps AS (
    SELECT symbol, trade_date, lag(trade_date) OVER days AS previous_date,
        factor / lag(factor) OVER days AS ratio
    FROM reply WHERE factor IS NOT NULL
    WINDOW days AS (PARTITION BY symbol ORDER BY trade_date)
)
SELECT *, CASE WHEN ratio > 1.2 OR ratio < 0.8 THEN 'SPLIT' ELSE 'DIVIDEND' END AS kind
FROM steps WHERE abs(ratio - 1) > 0.001
"""
