"""DuckDB SQL equivalents of the queries in :mod:`quotelake.plans.snapshots`."""

from quotelake.plans.inputs_sql import (
    CHECKED_BARS_SQL,
    OBSERVATION_COLUMNS,
    PRICE_RECORDS_SQL,
    SECTORS_SQL,
    VALUE_COLUMNS,
    normal,
    selected_observations_sql,
)


def snapshot_ctes(agg_func: str = "max") -> str:
    """Build the snapshot CTEs for all run dates.

    ``agg_func`` is the SQL aggregate applied to ``fetch_id`` to select each symbol's response.
    ``prices`` and ``observations`` hold the candidate curated records; ``runs`` holds the counts.
    """
    return f"""
    dates AS (SELECT DISTINCT as_of FROM daily_bars),
    configured AS ({SECTORS_SQL}),
    taken AS (
        SELECT as_of, fetch_id, row_no, violations, {normal("symbol")} AS name
        FROM ({CHECKED_BARS_SQL})
        WHERE bar_interval = '1d' AND name IN (SELECT symbol FROM configured)
        QUALIFY fetch_id = {agg_func}(fetch_id) OVER (PARTITION BY as_of, name)
    ),
    prices AS (
        SELECT * FROM ({PRICE_RECORDS_SQL}) SEMI JOIN taken USING (fetch_id, row_no)
        WHERE bar_interval = '1d' AND trade_date BETWEEN as_of - 365 AND as_of
    ),
    selected AS ({selected_observations_sql("FROM dates")}),
    observations AS (SELECT as_of, {OBSERVATION_COLUMNS} FROM selected given WHERE violations = ''),
    tallies AS (
        SELECT as_of,
            (SELECT count(*) FROM configured)
                - (SELECT count(DISTINCT name) FROM taken WHERE as_of = dates.as_of)
                AS missing_symbols,
            (SELECT count(*) FROM taken WHERE as_of = dates.as_of AND violations <> '') AS bad_bars,
            (SELECT count(*) FROM selected WHERE as_of = dates.as_of AND violations <> '')
                AS bad_observations,
            (SELECT count(*) FROM prices WHERE as_of = dates.as_of) AS price_count,
            (SELECT count(*) FROM observations WHERE as_of = dates.as_of) AS observation_count
        FROM dates
    ),
    runs AS (
        SELECT *, missing_symbols + bad_bars + bad_observations = 0
            AND price_count > 0 AND observation_count > 0 AS complete
        FROM tallies
    )"""


DAILY_SNAPSHOT_SQL = f"""
WITH {snapshot_ctes()},
run AS (SELECT as_of FROM runs WHERE complete AND as_of = DATE '2026-09-25')
SELECT 'market_prices' AS dataset, event_id AS record_id, symbol AS name,
    trade_date AS record_date, close AS value
FROM prices JOIN run USING (as_of)
UNION ALL
SELECT 'economic_observations', observation_id, series_id, observation_date, value
FROM observations JOIN run USING (as_of)
"""

BACKFILL_SNAPSHOTS_SQL = f"""
WITH {snapshot_ctes()}
SELECT as_of, strftime(as_of, 'batch-%Y%m%d') AS run_id,
    CASE WHEN complete THEN 'complete' ELSE 'refused' END AS status,
    missing_symbols, bad_bars, bad_observations,
    CASE WHEN complete THEN price_count END AS market_prices,
    CASE WHEN complete THEN observation_count END AS economic_observations
FROM runs
"""

REBUILD_PRICES_FROM_RAW_SQL = f"""
WITH {snapshot_ctes()}
SELECT as_of, event_id, symbol, event_time, {VALUE_COLUMNS}
FROM prices JOIN runs USING (as_of) WHERE missing_symbols + bad_bars = 0
"""

REBUILD_OBSERVATIONS_FROM_RAW_SQL = f"""
WITH selected AS ({selected_observations_sql("SELECT DATE '2026-09-25' AS as_of")})
SELECT {OBSERVATION_COLUMNS}, as_of FROM selected given
WHERE NOT EXISTS (FROM selected WHERE violations <> '')
"""


def _manifest_count_sql(dataset: str) -> str:
    json_path = f"'$.counts.{dataset}'"
    return f"""CASE WHEN json_type(manifest, {json_path}) IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(manifest ->> {json_path} AS BIGINT) END"""


VERIFY_MANIFESTS_SQL = f"""
WITH latest AS MATERIALIZED (
    SELECT bucket_name, as_of, CASE WHEN json_valid(body) THEN body::JSON END AS manifest
    FROM audit_manifests
    QUALIFY row_number() OVER (
        PARTITION BY bucket_name, as_of ORDER BY written_at DESC, version_id DESC) = 1
), parts AS (
    SELECT *, {_manifest_count_sql("market_prices")} AS prices,
        {_manifest_count_sql("economic_observations")} AS observations,
        [name FOR name IN ['economic_curated', 'fred_raw', 'market_curated', 'market_raw']
              IF NOT list_contains(coalesce(json_keys(manifest, '$.objects'), []), name)] AS lacking
    FROM latest
), judged AS (
    SELECT *,
        CASE WHEN json_type(manifest) IS DISTINCT FROM 'OBJECT' THEN 'UNREADABLE'
             WHEN (manifest ->> 'as_of') IS DISTINCT FROM as_of::VARCHAR THEN 'AS_OF_MISMATCH'
             WHEN prices IS NULL THEN 'NO_PRICE_COUNT'
             WHEN observations IS NULL THEN 'NO_OBSERVATION_COUNT'
             WHEN len(lacking) > 0 THEN 'MISSING_OBJECTS'
             ELSE 'READY' END AS verdict
    FROM parts
)
SELECT bucket_name, as_of, verdict,
    CASE WHEN verdict = 'MISSING_OBJECTS' THEN array_to_string(lacking, ',') END AS missing_objects,
    CASE WHEN verdict = 'READY' THEN manifest ->> 'run_id' END AS run_id,
    CASE WHEN verdict = 'READY' THEN prices END AS market_prices,
    CASE WHEN verdict = 'READY' THEN observations END AS economic_observations
FROM judged
"""

DATES_TO_BACKFILL_SQL = f"""
WITH verdicts AS ({VERIFY_MANIFESTS_SQL}), due AS (
    SELECT bucket_name, unnest(generate_series(
        min(as_of), (SELECT max(as_of) FROM verdicts), INTERVAL 1 DAY))::DATE AS as_of
    FROM verdicts GROUP BY bucket_name
)
SELECT bucket_name, as_of, coalesce(verdict, 'ABSENT') AS reason,
    (SELECT max(as_of) FROM verdicts past WHERE past.verdict = 'READY'
        AND past.bucket_name = due.bucket_name AND past.as_of < due.as_of) AS last_ready
FROM due LEFT JOIN verdicts USING (bucket_name, as_of)
WHERE isodow(as_of) <= 5 AND verdict IS DISTINCT FROM 'READY'
"""

MANIFEST_COUNT_DROPS_SQL = f"""
WITH counts AS (
    SELECT bucket_name, as_of, unnest(['market_prices', 'economic_observations']) AS dataset,
        unnest([market_prices, economic_observations]) AS records
    FROM ({VERIFY_MANIFESTS_SQL}) WHERE verdict = 'READY'
)
SELECT *, lag(as_of) OVER runs AS previous_as_of, lag(records) OVER runs AS previous_records
FROM counts
WINDOW runs AS (PARTITION BY bucket_name, dataset ORDER BY as_of)
QUALIFY previous_records > 0 AND records < previous_records * 0.9::DOUBLE
"""
