"""Tests that streaming views converge regardless of batching, message order or restarts."""

from datetime import timedelta
from inspect import signature
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from quotelake import filesystem
from quotelake.errors import StorageError
from quotelake.plans import streams_sql
from quotelake.sources.tables import read_table
from quotelake.sources.topic import read_message_files
from quotelake.streaming import monitors, prices
from quotelake.streaming.views import HOURS
from tests.builders import (
    NOON,
    write_message_file,
    message,
    minutes,
    assign_offsets,
    make_payload,
)
from tests.odd_tables import make_edge_case_tables
from tests.support import assert_matches_sql, collect_rows, inject_crash, to_naive_utc

VIEWS = {
    prices.hourly_bars_view: streams_sql.STREAM_HOURLY_BARS_SQL,
    prices.latest_prices_view: streams_sql.STREAM_LATEST_PRICES_SQL,
    prices.sector_turnover_view: streams_sql.STREAM_SECTOR_TURNOVER_SQL,
    prices.price_jumps_view: streams_sql.STREAM_PRICE_JUMPS_SQL,
    monitors.rejection_rates_view: streams_sql.STREAM_REJECTION_RATES_SQL,
    monitors.feed_sessions_view: streams_sql.STREAM_FEED_SESSIONS_SQL,
    monitors.recovered_messages_view: streams_sql.STREAM_RECOVERED_MESSAGES_SQL,
}
MIDNIGHT = NOON.replace(hour=0)


@pytest.fixture
def restart(spark, tmp_path, root):
    """Return a helper that publishes messages, restarts a view from its checkpoint and drains it."""

    def run(view, messages, **view_kwargs):
        write_message_file(tmp_path / "topic", messages)
        return view(
            read_message_files(spark, str(tmp_path / "topic")), root, **view_kwargs
        ).run()

    return run


@pytest.mark.parametrize("view", VIEWS)
def test_out_of_order_batches_match_single_batch_result(spark, odd_dir, restart, view):
    available_kwargs = {
        "scope": read_table(spark, odd_dir, "symbol_scope"),
        "periods": HOURS,
    }
    view_kwargs = {
        name: available_kwargs[name]
        for name in available_kwargs.keys() & signature(view).parameters
    }
    messages = make_edge_case_tables()["price_messages"]
    restart(view, messages[::2], **view_kwargs)
    assert_matches_sql(
        restart(view, messages[1::2], **view_kwargs), VIEWS[view], odd_dir
    )


def test_view_rejects_partitioning_change_on_restart(restart):
    restart(prices.hourly_bars_view, assign_offsets([message(make_payload())]))
    with pytest.raises(StorageError, match="by day, not hour"):
        restart(prices.hourly_bars_view, [], periods=HOURS)


def test_watermark_drops_messages_for_closed_windows(restart):
    def watermarked_view(messages_df, root):
        watermarked_df = messages_df.withWatermark("kafka_timestamp", "1 hour")
        return monitors.feed_sessions_view(watermarked_df, root)

    on_time, within_watermark, too_late = assign_offsets(
        message("", sent=NOON - minutes(n)) for n in (0, 20, 200)
    )
    restart(watermarked_view, [on_time])
    assert collect_rows(
        restart(watermarked_view, [within_watermark, too_late]), "messages"
    ) == [(2,)]


def test_bar_moves_partition_when_earlier_duplicate_arrives(restart, monkeypatch):
    day_before = NOON - timedelta(1)
    later, earlier = assign_offsets(
        [
            message(make_payload(NOON, event_id="same")),
            message(make_payload(day_before, event_id="same"), sent=NOON - minutes(1)),
        ]
    )
    restart(prices.hourly_bars_view, [later])

    # Crash after the bars are stored but before the results are published.
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_crash(
            patch,
            filesystem,
            "publish_file",
            lambda _, staged_path, path: "/results/" in path,
        )
        restart(prices.hourly_bars_view, [earlier])

    hourly_df = restart(prices.hourly_bars_view, [])
    assert collect_rows(hourly_df, "hour_start", "bars") == [
        (to_naive_utc(day_before), 1)
    ]


def test_detects_price_jump_across_midnight_with_out_of_order_bars(restart):
    after_jump, before_jump = assign_offsets(
        [
            message(make_payload(MIDNIGHT, close=11)),
            message(make_payload(MIDNIGHT - minutes(5))),
        ]
    )
    assert restart(prices.price_jumps_view, [after_jump]).collect() == []
    jumps_df = restart(prices.price_jumps_view, [before_jump])
    assert collect_rows(jumps_df, "previous_close", "close") == [(10, 11)]


def test_resend_recovers_message_rejected_on_previous_day(restart):
    rejected, resent = assign_offsets(
        [
            message(make_payload(low=0), sent=MIDNIGHT - minutes(30)),
            message(make_payload(), sent=MIDNIGHT),
        ]
    )
    view = monitors.recovered_messages_view
    assert collect_rows(restart(view, [rejected]), "recovered_at") == [(None,)]
    assert collect_rows(restart(view, [resent]), "recovered_at") == [
        (to_naive_utc(MIDNIGHT),)
    ]


def test_replayed_or_late_messages_do_not_change_latest_price(restart):
    newest, late = assign_offsets(
        [message(make_payload(close=11)), message(make_payload(NOON - minutes(5)))]
    )
    expected_rows = collect_rows(restart(prices.latest_prices_view, [newest]))
    assert (
        collect_rows(restart(prices.latest_prices_view, [newest, late]))
        == expected_rows
    )


@pytest.mark.parametrize("view", VIEWS)
def test_single_message_writes_few_rows_to_large_partition(
    spark, odd_dir, restart, root, view
):
    def count_rows_on_disk():
        return sum(
            pq.read_metadata(file).num_rows for file in Path(root).rglob("*.parquet")
        )

    def make_bar_message(symbol, bar_index):
        event_time = NOON + minutes(5 * bar_index)
        invalid_fields = {"volume": -1} if bar_index == 3 else {}
        return message(
            make_payload(
                event_time, symbol, close=10 + bar_index % 2, **invalid_fields
            ),
            symbol,
            event_time,
        )

    needs_scope = view is prices.sector_turnover_view
    view_kwargs = (
        {"scope": read_table(spark, odd_dir, "symbol_scope")} if needs_scope else {}
    )
    *initial_batch, last_message = assign_offsets(
        make_bar_message(f"S{n}", i) for i in range(30) for n in range(60)
    )
    restart(view, initial_batch, **view_kwargs)
    count_before = count_rows_on_disk()
    restart(view, [last_message], **view_kwargs)

    assert 1 <= count_rows_on_disk() - count_before <= 3
    is_windowed = view in (monitors.rejection_rates_view, monitors.feed_sessions_view)
    assert Path(root, "checkpoint/state").exists() == is_windowed
