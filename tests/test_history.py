import json
from datetime import date

import pytest

from quotelake import filesystem
from quotelake.analytics import daily
from quotelake.errors import RunRefused, StorageError
from quotelake.jobs.history import (
    load_daily_bars,
    load_series_documents,
    price_history_table,
    series_history_table,
)
from quotelake.operators.bars import normalize_bars, standardize_bars
from quotelake.plans import market_sql
from quotelake.plans.history import upsert_daily_bars
from quotelake.sinks.merged import MergedTable
from quotelake.workspace import create_small_df
from tests.builders import make_bar, make_observation, make_response, table
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    collect_rows,
    inject_crash,
    get_file_mtimes,
)

MONDAY, TUESDAY, WEDNESDAY, THURSDAY = (date(2026, 9, day) for day in range(21, 25))

FIRST = make_response(
    "ACME",
    9,
    [make_bar("2025-12-31"), make_bar("2026-09-17"), make_bar("2026-09-18")],
    MONDAY,
)
INVALID = make_bar("2026-09-17", low=0.0)
CORRECTED = make_bar("2026-09-18", adj_close=None)
SECOND_RESPONSE = make_response(
    "acme", 1, [INVALID, CORRECTED, make_bar("2026-09-21")], TUESDAY
)
EXPECTED_MERGED_ROWS = [
    (date(2025, 12, 31), MONDAY, MONDAY, 9.5),
    (date(2026, 9, 17), MONDAY, MONDAY, 9.5),
    (date(2026, 9, 18), MONDAY, TUESDAY, None),
    (date(2026, 9, 21), TUESDAY, TUESDAY, 9.5),
]

SCHEMA = {"key": "string", "amount": "int", "part": "int"}


@pytest.fixture(scope="module")
def stored_history(spark, odd_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("history"))
    upsert_daily_bars(spark, odd_dir, path)
    return price_history_table(spark, path).read()


def load_bars(spark, root, rows):
    history = price_history_table(spark, root)
    bars_df = normalize_bars(standardize_bars(table(spark, "daily_bars", rows), "1d"))
    load_daily_bars(history, bars_df)
    return collect_rows(
        history.read(), "trade_date", "first_as_of", "as_of", "adjusted_close"
    )


def load_values(spark, root, values_by_date):
    documents = [
        {"document_id": 1, "as_of": as_of}
        | {
            "body": json.dumps(
                {"rate": {"observations": [make_observation(value=value)]}}
            )
        }
        for as_of, value in values_by_date.items()
    ]
    history = series_history_table(spark, root)
    load_series_documents(history, table(spark, "series_documents", documents))
    return collect_rows(history.read(), "known_from", "known_to", "value")


def test_load_rewrites_only_affected_quarter_partitions(spark, root):
    load_bars(spark, root, FIRST)
    unaffected_dirs = price_history_table(spark, root).folders([20254])
    assert load_bars(spark, root, SECOND_RESPONSE) == EXPECTED_MERGED_ROWS
    assert price_history_table(spark, root).folders([20254]) == unaffected_dirs != []


def test_loads_are_idempotent_and_order_independent(spark, root):
    load_bars(spark, root, SECOND_RESPONSE)
    assert load_bars(spark, root, FIRST) == EXPECTED_MERGED_ROWS
    mtimes = get_file_mtimes(root)
    assert load_bars(spark, root, FIRST + SECOND_RESPONSE) == EXPECTED_MERGED_ROWS
    assert get_file_mtimes(root) == mtimes


def test_load_deletes_own_superseded_dirs_and_lists_others_as_expirable(spark, root):
    load_bars(spark, root, FIRST)
    previous_dirs = price_history_table(spark, root).folders([20263])
    updates = [
        row | {"as_of": day}
        for day in (TUESDAY, WEDNESDAY, THURSDAY)
        for row in SECOND_RESPONSE
    ]
    assert len(load_bars(spark, root, updates)) == len(EXPECTED_MERGED_ROWS)
    assert price_history_table(spark, root).expirable() == previous_dirs


def test_crashed_load_leaves_table_unchanged(spark, root, monkeypatch):
    before = load_bars(spark, root, FIRST)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash(patch, filesystem, "publish_file")
        load_bars(spark, root, SECOND_RESPONSE)
    assert load_bars(spark, root, []) == before
    assert load_bars(spark, root, SECOND_RESPONSE) == EXPECTED_MERGED_ROWS


@pytest.mark.parametrize(
    "analysis, sql",
    [
        (daily.rolling_price_stats, market_sql.ROLLING_PRICE_STATS_SQL),
        (daily.resample_daily_bars, market_sql.RESAMPLE_DAILY_BARS_SQL),
        (daily.max_drawdown, market_sql.MAX_DRAWDOWN_SQL),
    ],
    ids=["rolling", "resampled", "drawdown"],
)
def test_analytics_on_stored_history_match_sql(stored_history, odd_dir, analysis, sql):
    assert_matches_sql(analysis(stored_history), sql, odd_dir)


def test_revisions_close_versions_and_reloads_are_idempotent(spark, root):
    load_values(spark, root, {MONDAY: "1", TUESDAY: "1.00"})
    versions = load_values(spark, root, {WEDNESDAY: ".", THURSDAY: "1"})
    assert versions == [
        (MONDAY, TUESDAY, 1),
        (WEDNESDAY, WEDNESDAY, None),
        (THURSDAY, date.max, 1),
    ]
    mtimes = get_file_mtimes(root)
    assert load_values(spark, root, {TUESDAY: "1.00", WEDNESDAY: "."}) == versions
    assert get_file_mtimes(root) == mtimes


def test_unchanged_snapshot_rewrites_no_rows(spark, root):
    load_values(spark, root, {MONDAY: "1"})
    partition_dirs = series_history_table(spark, root).folders()
    load_values(spark, root, {TUESDAY: "1"})
    history = series_history_table(spark, root)
    assert (history.folders(), history.commit.labels) == (
        partition_dirs,
        [str(MONDAY), str(TUESDAY)],
    )


def test_revision_history_rejects_out_of_order_date(spark, root):
    load_values(spark, root, {TUESDAY: "1"})
    with pytest.raises(RunRefused, match="has reached 2026-09-22"):
        load_values(spark, root, {MONDAY: "2"})


def test_stale_writer_is_rejected_and_reopening_reads_latest_commit(spark, root):
    writer, other_writer = (MergedTable(spark, root, SCHEMA, "part") for _ in range(2))
    for amount in range(3):
        updates_df = create_small_df(
            spark, [("moving", amount, amount), (f"k{amount}", 0, 0)], SCHEMA
        )
        writer.merge(
            updates_df,
            range(3),
            lambda old_df, new_df: old_df.join(new_df, "key", "anti").union(new_df),
        )

    with pytest.raises(StorageError, match="another job"):
        other_writer.replace(updates_df, range(3))
    other_writer = other_writer.reopened()
    assert collect_rows(other_writer.read()) == [
        ("k0", 0, 0),
        ("k1", 0, 0),
        ("k2", 0, 0),
        ("moving", 2, 2),
    ]
    assert other_writer.folders([1]) == []
