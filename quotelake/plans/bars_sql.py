"""DuckDB reference SQL for :mod:`quotelake.plans.bars`."""

from quotelake.plans.inputs_sql import (
    DAILY_RECORDS_SQL,
    CHECKED_BARS_SQL,
    PRICE_RECORDS_SQL,
    SECTORS_SQL,
    VALUE_COLUMNS,
    normal,
)

VALIDATE_BARS_SQL = f"""
SELECT bar_interval, fetch_id, row_no, symbol, violations
FROM ({CHECKED_BARS_SQL}) WHERE violations <> ''
"""

NORMALIZE_BARS_SQL = PRICE_RECORDS_SQL

MISSING_SYMBOLS_SQL = f"""
WITH answered AS (SELECT DISTINCT as_of, {normal("symbol")} AS name FROM daily_bars)
SELECT run.as_of, symbol,
    (SELECT max(as_of) FROM answered WHERE name = symbol AND as_of < run.as_of) AS last_seen
FROM (SELECT DISTINCT as_of FROM daily_bars) run, ({SECTORS_SQL})
WHERE NOT EXISTS (FROM answered WHERE name = symbol AND as_of = run.as_of)
"""

# Reproduce the fingerprint query's row counts and matches by comparing contents, not hashes.
IDENTICAL_RESPONSES_SQL = f"""
WITH contents AS (
    SELECT fetch_id, count(*) AS row_count,
        list_sort(list((symbol, event_time, {VALUE_COLUMNS}))) AS content
    FROM ({DAILY_RECORDS_SQL}) GROUP BY fetch_id
)
SELECT fetch_id, row_count, min(fetch_id) OVER (PARTITION BY content) AS same_as FROM contents
"""


def _column_profile_sql(table: str, time_column: str) -> str:
    column_types = {"fetch_id": "bigint", "row_no": "bigint", "as_of": "date"}
    column_types |= dict.fromkeys(("symbol", time_column), "string")
    column_types |= dict.fromkeys(
        ("open", "high", "low", "close", "adj_close", "volume"), "double"
    )
    return " UNION ALL ".join(f"""
        SELECT '{table}' AS table_name, '{name}' AS column_name, '{data_type}' AS data_type,
            count(*) AS row_count,
            count(*) FILTER ({name} IS NULL {f"OR isnan({name})" if data_type == "double" else ""})
                AS missing_count
        FROM {table}""" for name, data_type in column_types.items())


PROFILE_BAR_COLUMNS_SQL = f"""
{_column_profile_sql("daily_bars", "date")} UNION ALL {_column_profile_sql("intraday_bars", "datetime")}
"""
