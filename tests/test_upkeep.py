from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import upper

from quotelake import filesystem
from quotelake.errors import StorageError
from quotelake.jobs import upkeep
from quotelake.jobs.upkeep import (
    compact_accepted,
    build_compaction_report,
    replay_quarantine,
)
from quotelake.operators.messages import accepted_bars
from quotelake.sinks.merged import MergedTable
from quotelake.sources.topic import read_message_files
from quotelake.streaming.control import DRAIN
from quotelake.streaming.ingest import run_ingest
from quotelake.streaming.outputs import StreamOutputs
from quotelake.workspace import materialize
from tests.builders import (
    NOON,
    write_message_file,
    message,
    minutes,
    assign_offsets,
    make_payload,
    table,
)
from tests.support import (
    SimulatedCrash,
    get_query_plan,
    collect_rows,
    inject_crash,
    get_file_mtimes,
)

MESSAGES = assign_offsets(
    [
        message(make_payload(event_id="stored")),
        message(make_payload(event_id="stored", volume=1), key="acme"),
        message(
            make_payload(event_id="new", volume=2, source="YFinance"),
            sent=NOON + minutes(1),
        ),
        message(make_payload(event_id="new", volume=3, symbol=" acme", interval="5M ")),
        message(make_payload(event_id="daily", interval="1D")),
        message(make_payload(event_id="hopeless", volume=-1)),
        *(message(make_payload(NOON + timedelta(1) + minutes(n))) for n in range(40)),
    ]
)


@pytest.fixture
def streamed(spark, tmp_path, root):
    write_message_file(tmp_path / "topic", MESSAGES)
    run_ingest(read_message_files(spark, str(tmp_path / "topic")), root, trigger=DRAIN)
    return StreamOutputs(spark, root)


@pytest.fixture
def rebuilt(spark, root):
    outputs = StreamOutputs(spark, root)
    outputs.rebuild(table(spark, "price_messages", MESSAGES))
    return outputs


@pytest.mark.parametrize("origin", ["streamed", "rebuilt"])
def test_replay_inserts_recovered_bars_once(request, origin):
    outputs = request.getfixturevalue(origin)
    rows_before = outputs.accepted().collect()

    assert collect_rows(replay_quarantine(outputs), "kafka_offset", "outcome") == [
        (1, "ALREADY_ACCEPTED"),
        (2, "DUPLICATE"),
        (3, "RECOVERED"),
        (4, "UNSUPPORTED_INTERVAL"),
    ]
    rows_after = outputs.accepted().collect()
    (inserted,) = set(rows_after) - set(rows_before)
    assert len(rows_after) == len(rows_before) + 1
    assert (
        inserted.symbol,
        inserted.interval,
        inserted.volume,
        inserted.kafka_offset,
    ) == ("ACME", "5m", 3, 3)

    assert ("RECOVERED",) not in collect_rows(replay_quarantine(outputs), "outcome")
    assert outputs.accepted().count() == len(rows_after)


def test_recovered_bar_is_in_accepted_table_and_resend_is_deduplicated(
    spark, tmp_path, root
):
    def ingest(*messages):
        write_message_file(tmp_path / "topic", assign_offsets(messages))
        run_ingest(
            read_message_files(spark, str(tmp_path / "topic")), root, trigger=DRAIN
        )

    ingest(*MESSAGES[:4])
    replay_quarantine(StreamOutputs(spark, root))
    ingest(
        message(make_payload(event_id="new")), message(make_payload(event_id="later"))
    )
    stored_rows = collect_rows(
        spark.read.parquet(f"{root}/accepted/market_prices"), "event_id", "volume"
    )
    assert stored_rows == [("later", 100), ("new", 3), ("stored", 100)]


def test_replay_aborts_when_consumer_concurrently_stores_resend(
    spark, streamed, tmp_path, monkeypatch
):
    def accepted_bars_after_resend(recovered_df):
        resend = message(make_payload(NOON + timedelta(2), event_id="new"))
        write_message_file(tmp_path / "topic", assign_offsets([resend]))
        run_ingest(
            read_message_files(spark, str(tmp_path / "topic")),
            streamed.root,
            trigger=DRAIN,
        )
        return accepted_bars(recovered_df)

    with monkeypatch.context() as patch, pytest.raises(
        StorageError, match="pause the consumer"
    ):
        patch.setattr(upkeep, "accepted_bars", accepted_bars_after_resend)
        replay_quarantine(streamed)
    assert ("RECOVERED",) not in collect_rows(replay_quarantine(streamed), "outcome")
    assert collect_rows(streamed.accepted().filter("event_id = 'new'"), "volume") == [
        (100,)
    ]


@pytest.fixture
def scattered(spark, streamed):
    """Return the stream outputs with four extra small files in the second date partition."""
    bars_df = streamed.accepted().filter("event_date = '2026-09-23'")
    extra_df = materialize(
        bars_df.withColumn("event_id", upper("event_id")).repartition(4)
    )
    extra_df.write.mode("append").partitionBy("event_date").parquet(
        streamed.accepted_path
    )
    return streamed


def test_compaction_preserves_rows_and_resumes_after_crash(scattered, monkeypatch):
    expected_rows = collect_rows(scattered.accepted())
    source_mtimes = get_file_mtimes(scattered.accepted_path)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash(
            patch, filesystem, "write_text", lambda _, path, text: "2026-09-23" in path
        )
        compact_accepted(scattered)
    assert collect_rows(scattered.accepted()) == expected_rows

    report_df = build_compaction_report(scattered, compact_accepted(scattered))
    assert collect_rows(report_df, "bars", "files_before", "files_after") == [
        (1, 1, 1),
        (80, 5, 1),
    ]
    assert get_file_mtimes(scattered.accepted_path) == source_mtimes
    assert collect_rows(scattered.accepted()) == expected_rows
    assert ["/compacted/" in path for path in scattered.accepted().inputFiles()] == [
        True,
        True,
    ]


def test_compacted_source_files_can_be_deleted_while_table_grows(scattered):
    compact_accepted(scattered)
    replay_quarantine(scattered)
    expected_rows = collect_rows(scattered.accepted())
    expirable_files = scattered.small_files(compacted=True)
    assert (len(expected_rows), len(expirable_files)) == (82, 6)
    for path in expirable_files:
        Path(path.removeprefix("file:")).unlink()

    assert compact_accepted(scattered).rewritten == ["2026-09-22"]
    assert compact_accepted(scattered).rewritten == []
    assert collect_rows(scattered.accepted()) == expected_rows


def test_compaction_splits_large_partition_into_multiple_files(scattered):
    part_files = Path(scattered.accepted_path, "event_date=2026-09-23").glob(
        "*.parquet"
    )
    target_bytes = sum(part_file.stat().st_size for part_file in part_files) // 3 + 1
    compaction = compact_accepted(
        scattered, target_bytes, [(NOON + timedelta(1)).date()]
    )
    assert collect_rows(
        build_compaction_report(scattered, compaction), "bars", "files_after"
    ) == [(80, 3)]


def test_compaction_and_report_avoid_sorting_bars(spark, scattered, monkeypatch):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_write_load = MergedTable.write_load
    writer_limits = []

    def write_load_spy(merged_table, df):
        writer_limits.append(spark.conf.get(conf_key))
        return original_write_load(merged_table, df)

    monkeypatch.setattr(MergedTable, "write_load", write_load_spy)
    plan = get_query_plan(
        build_compaction_report(scattered, compact_accepted(scattered))
    )
    assert "Sort" not in plan and "Expand" not in plan
    assert (writer_limits, spark.conf.get(conf_key)) == (["2"], "0")
