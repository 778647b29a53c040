import re
from datetime import date, timedelta
from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, floor

from quotelake import workspace
from quotelake.analytics.intraday import session_vwap
from quotelake.plans import inputs
from quotelake.plans.intraday_sql import SESSION_VWAP_SQL
from quotelake.scaling import keyed
from quotelake.scaling.calendar import max_over_active_intervals
from quotelake.scaling.components import connected_components
from quotelake.scaling.keyed import (
    first_per_key,
    join_lookup,
    last_per_key,
    latest_per_key,
    flag_first_per_key,
)
from quotelake.scaling.medians import exact_medians
from quotelake.scaling.running import (
    running_max,
    running_sum,
    with_global_row_number,
    with_running_aggregates,
)
from quotelake.workspace import broadcast_if_small, create_small_df
from tests.support import (
    assert_matches_sql,
    sort_rows,
    get_query_plan,
    collect_rows,
    settings,
)

PAIR_SCHEMA = {"key": "string", "number": "bigint"}


def test_first_and_last_per_key_return_whole_rows_and_sort_nulls_first(spark):
    rows = [("a", 2, None), ("a", None, "x"), ("a", 1, "y"), (None, 5, "z")]
    df = create_small_df(spark, rows, PAIR_SCHEMA | {"note": "string"})
    assert collect_rows(first_per_key(df, ["key"], ["number"])) == [rows[3], rows[1]]
    last_df = last_per_key(df, ["key"], ["number"], count("*").alias("rows"))
    assert collect_rows(last_df) == [(*rows[3], 1), (*rows[0], 3)]


def test_flags_exactly_one_first_row_per_key(spark, monkeypatch):
    monkeypatch.setattr(keyed, "SALTS", 7)
    rows = [(key, number) for key in ("a", None) for number in range(100, 3, -1)]
    flagged_df = flag_first_per_key(
        create_small_df(spark, rows, PAIR_SCHEMA), ["key"], ["number"], "first"
    )
    assert collect_rows(flagged_df) == sort_rows(
        (key, number, number == 4) for key, number in rows
    )


def test_latest_per_key_limits_rows_before_shuffle(spark):
    df = spark.range(1000).withColumn("key", col("id") % 2)
    latest_df = latest_per_key(df, ["key"], ["id"], 2)
    assert "Partial" in get_query_plan(latest_df).split("Exchange")[-1]
    assert collect_rows(latest_df, "id", "recency") == [
        (996, 2),
        (997, 2),
        (998, 1),
        (999, 1),
    ]
    with pytest.raises(ValueError, match="least is 1"):
        latest_per_key(df, ["key"], ["id"], 0)


def test_uses_skew_join_when_lookup_is_too_large_to_broadcast(spark):
    skewed_df = spark.range(0, 90_000, numPartitions=8).withColumn(
        "key", col("id") % 3 * col("id")
    )
    key_counts_df = skewed_df.groupBy("key").agg(count("*").alias("size"))
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        joined_df = join_lookup(skewed_df, key_counts_df, ["key"])
        aggregated_df = joined_df.groupBy("key").agg(
            F.max("size").alias("size"), F.max("id")
        )
        hot_keys_df = aggregated_df.filter("size > 2")
        assert hot_keys_df.collect() == [(0, 30_000, 89_997)]
        assert "skew=true" in get_query_plan(hot_keys_df)


def test_running_aggregates_span_buckets_and_include_ties(spark):
    rng = Random(1)
    rows = [(key, rng.randrange(-40, 40), rng.randrange(9)) for key in "ab" * 100]
    result = with_running_aggregates(
        create_small_df(spark, rows, PAIR_SCHEMA | {"amount": "int"}),
        ["key"],
        floor(col("number") / 7),
        ["number"],
        total=running_sum(col("amount")),
        most=running_max(col("amount")),
    )
    window_frames = [
        [a for k, n, a in rows if k == key and n <= number] for key, number, _ in rows
    ]
    expected = [
        (*row, sum(amounts), max(amounts)) for row, amounts in zip(rows, window_frames)
    ]
    assert collect_rows(result) == sorted(expected)


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = with_global_row_number(spark.range(500), [desc("id")], "position")
        assert collect_rows(numbered_df) == [(i, 500 - i) for i in range(500)]


def test_medians_are_exact_for_any_group_size(spark):
    rng = Random(2)
    groups = {
        "one": [3.0],
        "small": [1.0, 4.0],
        "even": [rng.gauss(0, 1) for _ in range(400)],
        "odd": [rng.gauss(0, 1) for _ in range(401)],
        "outliers": [-1e9, 1e9, *(rng.random() for _ in range(300))],
        "tied": [0.0] * 300 + [rng.gauss(0, 1) for _ in range(100)],
        "split": [1.0] * 50 + [2.0] * 50,
        "constant": [7.0] * 50,
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    df = create_small_df(spark, rows, {"key": "string", "x": "double"})
    expected = sorted(
        (key, median(values), len(values)) for key, values in groups.items()
    )
    assert collect_rows(exact_medians(df, "key", "x", max_values=10)) == expected


def test_max_over_active_intervals_matches_range_join(spark):
    rng = Random(3)
    days = [date.min, *(date(2026, 1, 1) + timedelta(n) for n in range(150)), date.max]
    intervals = [("open", date.min, date.max, 0), ("open", days[70], date.max, 1)]
    intervals += [
        (f"k{n % 20}", *rng.choices(days, k=2), rng.randrange(99)) for n in range(80)
    ]
    schema = {"key": "string", "first": "date", "last": "date", "value": "int"}
    result = max_over_active_intervals(
        create_small_df(spark, zip(days), {"day": "date"}),
        create_small_df(spark, intervals, schema),
        "key",
        *map(col, ("first", "last", "value")),
    )
    expected = {}
    for key, start, end, value in sorted(intervals, key=lambda interval: interval[3]):
        expected |= {(day, key): value for day in days if start <= day <= end}
    assert collect_rows(result) == sorted(
        (*group_key, value) for group_key, value in expected.items()
    )


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = Random(4).sample(range(100, 300), 200)
    edges = [*zip(chain, chain[1:]), *((50, leaf) for leaf in range(10, 50))]
    edges += [(1, 2), (2, 3), (3, 1), (2, 1), (3, 3)]
    result = connected_components(
        create_small_df(spark, edges, {"a": "int", "b": "int"}), "a", "b"
    )
    components = (range(1, 4), range(10, 51), range(100, 300))
    assert collect_rows(result) == [
        (node, nodes[0]) for nodes in components for node in nodes
    ]


def test_vwap_matches_sql_for_oversized_sessions(spark, odd_dir):
    bars_df = inputs.read_streamed_bars(
        spark, odd_dir, "event_date", "high", "low", "close", "volume"
    )
    assert_matches_sql(
        session_vwap(bars_df, max_session_bars=3), SESSION_VWAP_SQL, odd_dir
    )


def test_size_estimates_do_not_grow_across_iterative_joins(spark):
    df, estimate_lengths = spark.range(10), []
    for _ in range(4):
        df = broadcast_if_small(df.join(df.distinct(), "id"))
        estimate_lengths.append(
            max(
                map(len, re.findall("sizeInBytes=([^,)]+)", get_query_plan(df, "cost")))
            )
        )
    assert len(set(estimate_lengths)) == 1


def test_broadcasts_only_when_measured_size_is_within_threshold(spark, monkeypatch):
    def get_join_plan():
        return get_query_plan(
            spark.range(10**9).join(broadcast_if_small(spark.range(1000)), "id")
        )

    assert "Broadcast" in get_join_plan()
    monkeypatch.setattr(workspace, "BROADCAST_BYTES", 1000)
    assert "Broadcast" not in get_join_plan()


def test_uses_fallback_join_hint_when_too_large_to_broadcast(spark, monkeypatch):
    def get_join_plan():
        lookup_df = broadcast_if_small(spark.range(1000), otherwise="shuffle_hash")
        return get_query_plan(spark.range(10**9).join(lookup_df, "id"))

    assert "Broadcast" in get_join_plan()
    monkeypatch.setattr(workspace, "BROADCAST_BYTES", 1000)
    assert "ShuffledHashJoin" in get_join_plan()
