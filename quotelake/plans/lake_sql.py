"""DuckDB reference SQL for :mod:`quotelake.plans.lake`. Compares records rather than hashes."""

from quotelake.plans.inputs_sql import VALUE_COLUMNS
from quotelake.plans.snapshots_sql import VERIFY_MANIFESTS_SQL

_DATASET_KEY = "bucket_name, as_of, dataset"

_LAKE_CTES = f"""
WITH sealed AS MATERIALIZED (
    SELECT * FROM ({VERIFY_MANIFESTS_SQL.replace("audit_manifests", "lake_manifests")})
    JOIN (SELECT bucket_name, as_of, max(written_at) AS sealed_at FROM lake_manifests GROUP BY ALL)
        USING (bucket_name, as_of)
    WHERE verdict = 'READY'
), standing AS MATERIALIZED (
    SELECT {_DATASET_KEY}, file_name, version_id, is_now
    FROM lake_files JOIN (SELECT *, unnest([false, true]) AS is_now FROM sealed)
        USING (bucket_name, as_of)
    WHERE is_now OR written_at <= sealed_at
    QUALIFY row_number() OVER (
        PARTITION BY {_DATASET_KEY}, file_name, is_now ORDER BY written_at DESC, version_id DESC
    ) = 1 AND NOT deleted
), records AS MATERIALIZED (
    SELECT * FROM standing JOIN (
        SELECT version_id, 'market_curated' AS dataset, to_json(row(
            symbol, bar_interval, source, event_id, epoch_us(event_time), {VALUE_COLUMNS}
        ))::VARCHAR AS record
        FROM lake_prices
        UNION ALL
        SELECT version_id, 'economic_curated', to_json(row(
            series_id, source, observation_id, observation_date, realtime_start, realtime_end, value
        ))::VARCHAR
        FROM lake_observations
        UNION ALL
        SELECT version_id, unnest(['market_raw', 'fred_raw']), line FROM lake_raw_lines
    ) USING (version_id, dataset)
), surplus AS (
    SELECT {_DATASET_KEY}, file_name, record, sum(CASE WHEN is_now THEN 1 ELSE -1 END) AS copies
    FROM records GROUP BY ALL
), changes AS (
    SELECT {_DATASET_KEY}, sum(greatest(-copies, 0)) AS lacking, sum(greatest(copies, 0)) AS extra
    FROM (SELECT {_DATASET_KEY}, record, sum(copies) AS copies FROM surplus GROUP BY ALL) GROUP BY ALL
), files AS (
    SELECT {_DATASET_KEY}, bool_or(stood) AS had_files, bool_or(stands) AS has_files,
        string_agg(file_name, ',' ORDER BY file_name) FILTER (NOT stands) AS lost,
        string_agg(file_name, ',' ORDER BY file_name) FILTER (NOT stood) AS added,
        string_agg(file_name, ',' ORDER BY file_name)
            FILTER (stood AND stands AND differs) AS edited
    FROM (
        SELECT {_DATASET_KEY}, file_name, bool_or(NOT is_now) AS stood, bool_or(is_now) AS stands
        FROM standing GROUP BY ALL
    ) LEFT JOIN (
        SELECT {_DATASET_KEY}, file_name, bool_or(copies <> 0) AS differs FROM surplus GROUP BY ALL
    ) USING ({_DATASET_KEY}, file_name)
    GROUP BY ALL
), counts AS (
    SELECT {_DATASET_KEY}, run_id,
        CASE dataset WHEN 'market_curated' THEN market_prices
                     WHEN 'economic_curated' THEN economic_observations END AS manifest_rows,
        count(*) FILTER (NOT is_now) AS sealed_rows, count(*) FILTER (is_now) AS stored_rows
    FROM (
        SELECT *,
            unnest(['market_raw', 'fred_raw', 'market_curated', 'economic_curated']) AS dataset
        FROM sealed
    ) LEFT JOIN records USING ({_DATASET_KEY})
    GROUP BY ALL
), findings AS (
    SELECT *, CASE WHEN has_files IS NOT true THEN 'MISSING'
                   WHEN lacking + extra > 0 THEN 'CHANGED'
                   WHEN stored_rows <> manifest_rows THEN 'MISCOUNTED' ELSE 'INTACT' END AS verdict
    FROM counts LEFT JOIN files USING ({_DATASET_KEY}) LEFT JOIN changes USING ({_DATASET_KEY})
)"""

# The audit results, excluding the fingerprint columns.
LAKE_FINDINGS_SQL = f"""{_LAKE_CTES}
SELECT {_DATASET_KEY}, verdict, manifest_rows, sealed_rows, stored_rows,
    coalesce(lost, '') AS lost_files, coalesce(added, '') AS added_files,
    coalesce(edited, '') AS edited_files
FROM findings
"""

RESTORE_SNAPSHOTS_SQL = f"""{_LAKE_CTES}
SELECT {_DATASET_KEY}, if(whole, 'RESTORED', 'NEEDS_BACKFILL') AS outcome,
    if(whole, coalesce(lacking, 0), 0)::BIGINT AS rows_gained,
    if(whole, coalesce(extra, 0), 0)::BIGINT AS rows_removed,
    if(whole, sealed_rows, stored_rows) AS stored_rows
FROM (
    SELECT *, bool_and(had_files IS true AND (sealed_rows = manifest_rows) IS NOT false)
        OVER (PARTITION BY bucket_name, as_of) AS whole
    FROM findings
)
WHERE verdict <> 'INTACT'
"""

LOAD_WAREHOUSE_SQL = f"""{_LAKE_CTES}, complete AS (
    SELECT bucket_name, as_of, run_id FROM counts
    GROUP BY ALL HAVING bool_and(stored_rows = manifest_rows)
), listed AS (
    SELECT version_id, row_no, 'market_curated' AS dataset, 'market_prices' AS target,
        event_id AS record_id, symbol AS name,
        timezone('America/New_York', event_time)::DATE AS record_date, close AS value
    FROM lake_prices
    UNION ALL
    SELECT version_id, row_no, 'economic_curated', 'economic_observations',
        observation_id, series_id, observation_date, value
    FROM lake_observations
)
SELECT bucket_name, target AS dataset, record_id, name, record_date, value, as_of, run_id
FROM standing JOIN complete USING (bucket_name, as_of) JOIN listed USING (version_id, dataset)
WHERE is_now AND record_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY bucket_name, target, record_id ORDER BY as_of DESC, version_id DESC, row_no DESC
) = 1
"""
