import json
from collections import defaultdict
from datetime import date
from pathlib import Path

import pytest

from quotelake.operators.documents import flatten_series
from quotelake.operators.observations import (
    check_observations,
    normalize_observations,
    select_vintages_as_of,
)
from quotelake.operators.revisions import check_series_freshness
from quotelake.plans import series as queries
from quotelake.plans.series_sql import LANDED_OBSERVATIONS_SQL
from quotelake.sources.files import read_series_documents
from quotelake.sources.tables import read_table
from tests.builders import AS_OF, make_observation, sha256, table
from tests.support import sort_rows, collect_rows, sql_rows


def test_reports_all_rule_violations_in_order(spark):
    cases = [
        ("", make_observation(value=".", realtime_end="2026-09-02")),
        ("BAD_SERIES_ID", make_observation(series_id="S" * 51)),
        ("BAD_DATE", make_observation("2026-9")),
        ("BAD_VALUE", make_observation(value=None)),
        ("BAD_VINTAGE_DATE", make_observation(realtime_end="")),
        (
            "BAD_SERIES_ID,BAD_DATE,BAD_VALUE,REVERSED_VINTAGE",
            make_observation(None, "..", series_id=" ", realtime_end="2026-09-01"),
        ),
    ]
    validated_df = check_observations(
        table(spark, "series_vintages", [row for _, row in cases])
    )
    assert [row.violations for row in validated_df.collect()] == [
        violations for violations, _ in cases
    ]


def test_missing_value_marker_normalizes_to_null_not_zero(spark):
    rows = [make_observation(value=".", series_id="rate "), make_observation(value="0")]
    records = normalize_observations(table(spark, "series_vintages", rows)).collect()
    assert [(row.series_id, row.value) for row in records] == [
        ("RATE", None),
        ("RATE", 0.0),
    ]
    assert records[0].observation_id == records[1].observation_id


def test_as_of_window_and_vintage_bounds_are_inclusive(spark):
    rows = [
        make_observation("2025-09-24", "too old"),
        make_observation("2025-09-25", "oldest"),
        make_observation("2026-09-25", "newest"),
        make_observation("2026-09-26", "projection"),
        make_observation(
            value="one day", realtime_start="2026-09-25", realtime_end="2026-09-25"
        ),
        make_observation(value="replaced", realtime_end="2026-09-24"),
        make_observation(value="unpublished", realtime_start="2026-09-26"),
    ]
    selected_df = select_vintages_as_of(
        table(spark, "series_vintages", rows), [AS_OF, AS_OF]
    )
    assert collect_rows(selected_df, "value") == [
        ("newest",),
        ("oldest",),
        ("one day",),
    ]


def test_reads_documents_from_partition_directories(spark, tmp_path):
    body = json.dumps(
        {"rate": {"observations": [make_observation(value="."), {}]}}, indent=2
    )
    partition_dir = tmp_path / "as_of=2026-09-18"
    partition_dir.mkdir()
    (partition_dir / "whole.json").write_text(body)
    # Deliberately truncated to produce malformed JSON.
    (partition_dir / "partial.json").write_text(body[:-1])
    observations_df = flatten_series(read_series_documents(spark, str(tmp_path)))
    assert collect_rows(
        observations_df, "as_of", "series_key", "position", "value"
    ) == [
        (date(2026, 9, 18), "rate", 1, "."),
        (date(2026, 9, 18), "rate", 2, None),
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_landed_series_are_canonical_json(spark, request, root, tables):
    data_dir = request.getfixturevalue(tables)
    fields = ("date", "realtime_end", "realtime_start", "value")
    expected_by_series = defaultdict(list)
    for series_id, *values in sort_rows(sql_rows(LANDED_OBSERVATIONS_SQL, data_dir)):
        expected_by_series[series_id].append(dict(zip(fields, values)))
    catalog_rows = read_table(spark, data_dir, "series_catalog").collect()
    scope_rows = read_table(spark, data_dir, "series_scope").collect()
    catalog = {row.id: row.asDict() for row in catalog_rows}
    scope = {row.series_id.strip().upper() for row in scope_rows}

    landed_rows = queries.land_raw_series(spark, data_dir, root).collect()

    assert sorted(row.series_id for row in landed_rows) == sorted(scope)
    for name, document, observation_count, digest in landed_rows:
        entry = {
            "metadata": catalog.get(name),
            "observations": expected_by_series[name],
        }
        expected_json = json.dumps(
            entry, sort_keys=True, separators=(",", ":"), ensure_ascii=False
        )
        assert (document, observation_count, digest) == (
            expected_json,
            len(expected_by_series[name]),
            sha256(expected_json),
        )

    files = Path(root, "raw/fred/as_of=2026-09-25").glob("part-*")
    records = [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]
    stored_by_series = {
        record["series_id"]: record["observations"] for record in records
    }
    assert stored_by_series == {name: expected_by_series[name] for name in scope}
    assert {(record["provider"], *record["window"].values()) for record in records} == {
        ("fred", "2026-09-25", "2025-09-25", "2026-09-25")
    }


def test_freshness_falls_back_to_observation_frequency_without_release_cadence(spark):
    release_dates = {
        "ONCE": "2022-02-01",
        "BULK": "2026-09-24",
        "STALE_BULK": "2022-04-01",
    }
    rows = [
        make_observation(
            f"2022-0{month}-01", series_id=name, realtime_start=release_date
        )
        for name, release_date in release_dates.items()
        for month in ((1,) if name == "ONCE" else (1, 2, 3))
    ]
    scope = table(
        spark,
        "series_scope",
        [{"series_id": name} for name in (*release_dates, "NONE")],
    )
    observations_df = normalize_observations(table(spark, "series_vintages", rows))
    freshness_df = check_series_freshness(observations_df, scope, AS_OF)
    assert collect_rows(freshness_df, "series_id", "longest_wait_days", "status") == [
        ("BULK", 31, "CURRENT"),
        ("NONE", None, "NO_DATA"),
        ("ONCE", None, "UNKNOWN_RHYTHM"),
        ("STALE_BULK", 31, "OVERDUE"),
    ]
