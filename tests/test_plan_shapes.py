"""Test physical plan properties that query results on small inputs cannot reveal."""

import re

import pytest

from quotelake.plans import bars, history, intraday, market, messages, series, snapshots
from quotelake.sources.tables import read_table, table_path
from tests.support import get_query_plan, settings

# The JVM does not JIT-compile methods larger than this, so they run several times slower.
MAX_METHOD_BYTES = 8000

QUERIES = [
    bars.validate_bars,
    bars.normalize_bars,
    bars.import_bar_files,
    history.daily_bar_versions,
    intraday.fill_intraday_grid,
    intraday.reconcile_intraday_with_daily,
    intraday.session_vwap,
    market.rolling_price_stats,
    market.sector_daily_summary,
    messages.dropped_corrections,
    messages.first_accepted_bars,
    messages.message_outcome_counts,
    messages.offset_gaps,
    series.observations_as_of,
    series.vintage_conflicts,
    snapshots.verify_manifests,
]


@pytest.mark.parametrize("query", QUERIES)
def test_plan_is_parallel_and_jit_compilable(spark, odd_dir, query):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result = query(spark, odd_dir)
        plan = get_query_plan(result)
        codegen = get_query_plan(result, "codegen")
    assert not re.search("Cartesian|NestedLoop|SinglePartition|EvalPython", plan)
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen)))
        < MAX_METHOD_BYTES
    )


def test_string_columns_are_parsed_once(spark, odd_dir):
    with settings(spark, {"spark.sql.debug.maxToStringFields": "1000"}):
        assert (
            get_query_plan(messages.first_accepted_bars(spark, odd_dir)).count(
                "from_json"
            )
            == 1
        )
        assert get_query_plan(market.daily_returns(spark, odd_dir)).count("RLIKE") == 1


def test_unused_id_hashes_are_pruned(spark, odd_dir):
    assert "sha2" not in get_query_plan(market.resample_daily_bars(spark, odd_dir))


def test_per_symbol_windows_share_one_shuffle(spark, odd_dir):
    plan = get_query_plan(market.rolling_price_stats(spark, odd_dir))
    assert len(re.findall(r"hashpartitioning\(symbol#\d+, \d+\)", plan)) == 1
    assert plan.count("ENSURE_REQUIREMENTS") == 2


def test_point_in_time_filters_are_pushed_down(spark, odd_dir):
    plan = get_query_plan(series.observations_as_of(spark, odd_dir), "formatted")
    assert "GreaterThanOrEqual(date,2025-03-31)" in plan
    assert "LessThanOrEqual(realtime_start,2026-09-25)" in plan


@pytest.mark.parametrize("query", [messages.offset_gaps, messages.heavy_message_keys])
def test_unused_payload_column_is_pruned(spark, odd_dir, query):
    assert "raw_value" not in get_query_plan(query(spark, odd_dir), "formatted")


def test_table_with_enough_splits_is_not_shuffled(spark, sample_dir, root):
    table_name = "price_messages"
    parallelism = spark.sparkContext.defaultParallelism
    read_table(spark, sample_dir, table_name).repartition(parallelism).write.parquet(
        table_path(root, table_name)
    )
    assert "Exchange" not in get_query_plan(
        read_table(spark, root, table_name, spread_by="kafka_offset")
    )
