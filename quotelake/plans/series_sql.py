"""DuckDB SQL equivalents of the queries in :mod:`quotelake.plans.series`."""

from quotelake.plans.inputs_sql import (
    LATEST_VINTAGES_SQL,
    OBSERVATION_COLUMNS,
    OBSERVATIONS_SQL,
    day,
    checked_observations_sql,
    normal,
    number,
    selected_observations_sql,
)

SERIES_ENTRIES_SQL = """
WITH bodies AS MATERIALIZED (
    SELECT document_id, as_of, CASE WHEN json_valid(body) THEN body::JSON END AS body
    FROM series_documents
), members AS (
    SELECT document_id, as_of, unnest(json_keys(body)) AS series_key,
        unnest(json_extract(body, '$.*')) AS entry,
        generate_subscripts(json_keys(body), 1) AS place
    FROM bodies WHERE json_type(body) = 'OBJECT'
)
SELECT *, json_extract(entry, '$.observations[*]') AS elements FROM members
QUALIFY bool_and(json_type(entry) IN ('OBJECT', 'NULL')) OVER (PARTITION BY document_id)
    AND place = max(place) OVER (PARTITION BY document_id, series_key)
    AND json_type(entry) = 'OBJECT'
"""

FLATTEN_SERIES_DOCUMENTS_SQL = f"""
SELECT document_id, series_key, position::INTEGER AS position, as_of,
    element ->> 'date' AS date, element ->> 'value' AS value,
    element ->> 'realtime_start' AS realtime_start, element ->> 'realtime_end' AS realtime_end
FROM (
    SELECT *, unnest(elements) AS element, generate_subscripts(elements, 1) AS position
    FROM ({SERIES_ENTRIES_SQL})
)
"""

PROFILE_SERIES_SQL = f"""
SELECT series_id, entry ->> '$.metadata.title' AS title,
    entry ->> '$.metadata.frequency' AS frequency, entry ->> '$.metadata.units' AS units,
    count(DISTINCT document_id) OVER (PARTITION BY series_id) AS documents,
    len(elements) AS observations,
    len([1 FOR element IN elements IF (element ->> 'value') = '.']) AS missing_markers
FROM (SELECT *, {normal("series_key")} AS series_id FROM ({SERIES_ENTRIES_SQL}))
QUALIFY row_number() OVER (
    PARTITION BY series_id ORDER BY as_of DESC, document_id DESC, series_key DESC) = 1
"""

VALIDATE_OBSERVATIONS_SQL = f"""
SELECT series_id, date, value, realtime_start, realtime_end, violations
FROM ({checked_observations_sql("series_vintages")}) WHERE violations <> ''
"""

NORMALIZE_OBSERVATIONS_SQL = OBSERVATIONS_SQL

_POINTS_IN_TIME = """
SELECT unnest(['2026-03-31', '2026-06-30', '2026-09-22', '2026-09-25']::DATE[]) AS as_of
"""

OBSERVATIONS_AS_OF_SQL = f"""
SELECT * EXCLUDE (source) FROM (
    SELECT as_of, {OBSERVATION_COLUMNS} FROM ({selected_observations_sql(_POINTS_IN_TIME)}) given
    WHERE violations = ''
)
"""

# Observations contained in the series documents written to the raw layer.
LANDED_OBSERVATIONS_SQL = f"""
SELECT {normal("series_id")} AS name, date, realtime_end, realtime_start, value
FROM ({selected_observations_sql("SELECT DATE '2026-09-25' AS as_of")})
"""

LATEST_OBSERVATIONS_SQL = f"""
SELECT series_id,
    (row_number() OVER (PARTITION BY series_id ORDER BY observation_date DESC))::INTEGER AS recency,
    observation_date, value, realtime_start
FROM ({LATEST_VINTAGES_SQL}) QUALIFY recency <= 10
"""

_DOCUMENT_ROWS = (
    f"(SELECT *, series_key AS series_id FROM ({FLATTEN_SERIES_DOCUMENTS_SQL}))"
)

MERGE_SERIES_HISTORY_SQL = f"""
WITH typed AS (
    SELECT {normal("series_key")} AS series_id, {day("date")} AS observation_date, as_of,
        {number("given.value")} AS value, document_id, position, series_key
    FROM ({checked_observations_sql(_DOCUMENT_ROWS)}) given WHERE violations = ''
), sightings AS (
    SELECT * FROM typed
    QUALIFY row_number() OVER (PARTITION BY series_id, observation_date, as_of
        ORDER BY document_id DESC, position DESC, series_key DESC) = 1
), changes AS (
    SELECT * FROM sightings
    WINDOW seen AS (PARTITION BY series_id, observation_date ORDER BY as_of)
    QUALIFY row_number() OVER seen = 1 OR value IS DISTINCT FROM lag(value) OVER seen
)
SELECT series_id, observation_date, as_of AS known_from,
    coalesce(lead(as_of) OVER (PARTITION BY series_id, observation_date ORDER BY as_of) - 1,
             DATE '9999-12-31') AS known_to,
    value
FROM changes
"""

VINTAGE_CONFLICTS_SQL = f"""
WITH ordered AS (
    SELECT *, (row_number() OVER earlier)::INTEGER AS position,
        max(realtime_end) OVER earlier AS covered_to
    FROM (SELECT DISTINCT * FROM ({OBSERVATIONS_SQL}))
    WINDOW earlier AS (
        PARTITION BY series_id, observation_date
        ORDER BY realtime_start, realtime_end, value NULLS FIRST
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT series_id, observation_date, position,
    CASE WHEN realtime_start <= covered_to THEN 'OVERLAP' ELSE 'GAP' END AS kind,
    realtime_start, realtime_end, covered_to
FROM ordered WHERE realtime_start <= covered_to OR realtime_start > covered_to + 1
"""

OBSERVATION_REVISIONS_SQL = f"""
SELECT series_id, observation_date, count(*) AS vintages,
    min(realtime_start) AS first_known,
    first(value ORDER BY realtime_start, realtime_end, value) AS first_value,
    max(realtime_start) AS latest_known,
    last(value ORDER BY realtime_start, realtime_end, value) AS latest_value,
    latest_value - "first_value" AS revision,
    (first_known - observation_date)::INTEGER AS release_lag_days
FROM (SELECT DISTINCT * FROM ({OBSERVATIONS_SQL}) WHERE value IS NOT NULL)
GROUP BY series_id, observation_date
"""

SERIES_FRESHNESS_SQL = f"""
WITH periods AS (
    SELECT series_id, observation_date, min(realtime_start) AS released,
        released - lag(released) OVER (PARTITION BY series_id ORDER BY released) AS wait,
        observation_date - lag(observation_date)
            OVER (PARTITION BY series_id ORDER BY observation_date) AS spacing
    FROM ({OBSERVATIONS_SQL}) WHERE value IS NOT NULL AND realtime_start <= '2026-09-25'
    GROUP BY series_id, observation_date
)
SELECT series_id, max(observation_date) AS last_period, max(released) AS last_release,
    coalesce(nullif(max(wait), 0), max(spacing))::INTEGER AS longest_wait_days,
    CASE WHEN last_release IS NULL THEN 'NO_DATA'
         WHEN longest_wait_days IS NULL THEN 'UNKNOWN_RHYTHM'
         WHEN DATE '2026-09-25' - last_release > 2 * longest_wait_days THEN 'OVERDUE'
         ELSE 'CURRENT' END AS status
FROM (SELECT DISTINCT {normal("listed.series_id")} AS series_id FROM series_scope listed)
LEFT JOIN periods USING (series_id)
GROUP BY series_id
"""

SERIES_MONTHLY_CHANGE_SQL = f"""
WITH months AS (
    SELECT series_id, date_trunc('month', observation_date)::DATE AS month_start,
        count(*) AS observations, arg_max(value, observation_date) AS value
    FROM ({LATEST_VINTAGES_SQL}) WHERE value IS NOT NULL GROUP BY 1, 2
)
SELECT months.*, past.value AS year_ago,
    (months.value - past.value) / nullif(abs(past.value), 0) AS yearly_change
FROM months LEFT JOIN months past
    ON past.series_id = months.series_id AND past.month_start + INTERVAL 1 YEAR = months.month_start
"""
