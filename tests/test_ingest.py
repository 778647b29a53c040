from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from quotelake import filesystem
from quotelake.operators.messages import classify_messages
from quotelake.plans import streams as queries
from quotelake.plans.streams_sql import REJECTED_MESSAGES_SQL, STORABLE_RECORDS_SQL
from quotelake.sources.topic import read_message_files
from quotelake.streaming.control import DRAIN, start_query, supervise_queries
from quotelake.streaming.ingest import Consumer, run_ingest, drop_local_duplicates
from quotelake.streaming.outputs import StreamOutputs, inspect_outputs
from quotelake.workspace import create_small_df
from tests.builders import (
    NOON,
    write_message_file,
    message,
    minutes,
    assign_offsets,
    make_payload,
)
from tests.support import (
    assert_matches_sql,
    collect_rows,
    settings,
    sql_rows,
    inject_crash,
    get_file_mtimes,
    to_naive_utc,
)


def make_bar_message(offset_minutes, **overrides):
    return message(make_payload(NOON + minutes(offset_minutes), **overrides))


def count_query_jobs(spark, query):
    supervise_queries([query], DRAIN)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(query.runId))


def test_restart_restores_offsets_dedup_state_and_watermark(spark, tmp_path, root):
    topic = tmp_path / "topic"
    outputs = StreamOutputs(spark, root)

    def publish_and_ingest(*messages):
        write_message_file(topic, assign_offsets(messages))
        late_count = run_ingest(
            read_message_files(spark, str(topic)), root, trigger=DRAIN
        )
        stored = collect_rows(outputs.accepted(), "event_time", "volume")
        return [
            ((time - to_naive_utc(NOON)) / minutes(1), volume)
            for time, volume in stored
        ], late_count

    # The last payload is deliberately truncated.
    first = publish_and_ingest(
        make_bar_message(0),
        make_bar_message(0),
        make_bar_message(-10),
        message(make_payload()[:-1]),
    )
    assert first == ([(-10, 100), (0, 100)], 0)
    initial_mtimes = get_file_mtimes(outputs.accepted_path)

    # The watermark is now at -30 minutes. A rejected bar with a much later event time doesn't advance it.
    second = publish_and_ingest(
        make_bar_message(0, volume=5),
        make_bar_message(-25),
        make_bar_message(-30),
        make_bar_message(45),
        make_bar_message(999, low=0),
    )
    assert second == ([(-25, 100), (-10, 100), (0, 100), (45, 100)], 1)

    third = publish_and_ingest(
        make_bar_message(-45), make_bar_message(20), make_bar_message(-999, low=0)
    )
    assert third == ([(-25, 100), (-10, 100), (0, 100), (20, 100), (45, 100)], 1)
    assert initial_mtimes.items() <= get_file_mtimes(outputs.accepted_path).items()
    reasons = collect_rows(outputs.quarantine(), "rejection_reason")
    assert reasons == [
        ("MALFORMED_JSON",),
        ("NON_POSITIVE_PRICE",),
        ("NON_POSITIVE_PRICE",),
    ]
    assert {path.name for path in Path(root, "checkpoints").iterdir()} == {
        "accepted",
        "quarantine",
    }


def test_counts_all_messages_beyond_recent_progress_limit(spark, tmp_path, root):
    topic = tmp_path / "topic"
    truncated = message("{")
    stream_options = {"maxFilesPerTrigger": "1"}
    write_message_file(
        topic, assign_offsets([make_bar_message(0), make_bar_message(0), truncated])
    )
    run_ingest(
        read_message_files(spark, str(topic)), root, trigger=DRAIN, run_label="first"
    )
    for _ in range(3):
        write_message_file(
            topic,
            assign_offsets(
                [
                    make_bar_message(-30),
                    make_bar_message(-30),
                    make_bar_message(-5),
                    make_bar_message(0),
                    truncated,
                ]
            ),
        )
    with settings(spark, {"spark.sql.streaming.numRecentProgressUpdates": "1"}):
        stream = read_message_files(spark, str(topic), stream_options)
        assert run_ingest(stream, root, trigger=DRAIN, run_label="second") == 6

    assert collect_rows(StreamOutputs(spark, root).progress_by_run()) == [
        ("first", "accepted-market-prices", 3, 1, None, 0, 1),
        ("first", "quarantined-market-prices", 3, 1, None, 0, 0),
        (
            "second",
            "accepted-market-prices",
            15,
            1,
            to_naive_utc(NOON - minutes(30)),
            6,
            5,
        ),
        ("second", "quarantined-market-prices", 15, 3, None, 0, 0),
    ]


def test_counts_accepted_bars_without_extra_jobs(spark, tmp_path, root):
    write_message_file(
        tmp_path / "topic",
        assign_offsets(
            [make_bar_message(0), make_bar_message(0), make_bar_message(5, low=0)]
        ),
    )
    classified_df = classify_messages(
        read_message_files(spark, str(tmp_path / "topic"))
    )
    outputs = StreamOutputs(spark, root)
    query = Consumer(outputs, trigger=DRAIN).write_accepted_stream(classified_df)

    # Each micro-batch runs one job to repartition its rows by date and one to write them.
    assert 0 < count_query_jobs(spark, query) <= 2 * len(query.recentProgress)
    assert collect_rows(
        outputs.progress(), "input_rows", "stored_rows", "duplicate_rows"
    ) == [(3, 1, 1)]


def test_counts_rejected_messages_without_extra_jobs(spark, tmp_path, root):
    write_message_file(
        tmp_path / "topic",
        assign_offsets(
            [make_bar_message(0), *[message(None, key=None)] * 2, message("")]
        ),
    )
    classified_df = classify_messages(
        read_message_files(spark, str(tmp_path / "topic"))
    )
    outputs = StreamOutputs(spark, root)
    query = Consumer(outputs, trigger=DRAIN).write_quarantine_stream(classified_df)

    assert count_query_jobs(spark, query) == 1
    assert collect_rows(outputs.progress(), "input_rows", "stored_rows") == [(4, 3)]
    stored = collect_rows(
        outputs.quarantine(), "kafka_offset", "message_key", "raw_value"
    )
    assert stored == [(1, None, None), (2, None, None), (3, "ACME", "")]


def test_batch_without_rejections_writes_no_quarantine_file(spark, tmp_path, root):
    for messages in ([make_bar_message(0)], []):
        write_message_file(tmp_path / "topic", assign_offsets(messages))
        run_ingest(
            read_message_files(spark, str(tmp_path / "topic")), root, trigger=DRAIN
        )

    outputs = StreamOutputs(spark, root)
    assert not get_file_mtimes(outputs.quarantine_path)
    assert collect_rows(outputs.progress(), "input_rows", "stored_rows") == [
        (1, 0),
        (1, 1),
    ]


@pytest.mark.parametrize("check_stored_ids", [False, True])
def test_batch_without_new_bars_writes_only_metrics(
    spark, tmp_path, root, check_stored_ids
):
    topic = tmp_path / "topic"
    outputs = StreamOutputs(spark, root)

    def publish_and_ingest(label, *messages):
        write_message_file(topic, assign_offsets(messages))
        stream = read_message_files(spark, str(topic))
        run_ingest(
            stream,
            root,
            trigger=DRAIN,
            check_stored_ids=check_stored_ids,
            run_label=label,
        )

    publish_and_ingest("keyless", message(make_payload(), key=None))
    initial_mtimes = get_file_mtimes(f"{root}/accepted")
    publish_and_ingest("empty")
    publish_and_ingest(
        "odd",
        message(None),
        message(""),
        make_bar_message(5, event_id=None),
        make_bar_message(0),
        make_bar_message(-30),
    )

    progress_df = outputs.progress_by_run().filter(
        "query_name = 'accepted-market-prices'"
    )
    assert collect_rows(progress_df.drop("query_name")) == [
        ("keyless", 1, 1, None, 0, 0),
        ("odd", 5, 0, to_naive_utc(NOON - minutes(30)), 1, 1),
    ]
    assert get_file_mtimes(
        f"{root}/accepted"
    ) == initial_mtimes and not get_file_mtimes(f"{root}/_staged")


def test_bar_dropped_by_id_index_counts_as_duplicate(spark, tmp_path, root):
    for bars in ([("a", 0), ("b", 300)], [("a", 305), ("c", 305), ("d", 0)]):
        write_message_file(
            tmp_path / "topic",
            assign_offsets(
                make_bar_message(offset_minutes, event_id=event_id)
                for event_id, offset_minutes in bars
            ),
        )
        stream = read_message_files(spark, str(tmp_path / "topic"))
        run_ingest(stream, root, trigger=DRAIN, check_stored_ids=True)

    progress_df = (
        StreamOutputs(spark, root)
        .progress()
        .filter("query_name = 'accepted-market-prices'")
    )
    counts = collect_rows(
        progress_df, "input_rows", "stored_rows", "late_rows", "duplicate_rows"
    )
    assert counts == [(2, 2, 0, 0), (3, 1, 1, 1)]


@pytest.mark.parametrize("unreached", ["/progress/accepted", "/event_date=2026-09-23/"])
def test_batch_is_stored_and_counted_exactly_once_after_crash(
    spark, tmp_path, root, monkeypatch, unreached
):
    def drain_topic():
        run_ingest(
            read_message_files(spark, str(tmp_path / "topic")), root, trigger=DRAIN
        )

    write_message_file(
        tmp_path / "topic",
        assign_offsets(make_bar_message(60 * hours) for hours in range(20)),
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_crash(
            patch,
            filesystem,
            "publish_file",
            lambda _, staged_path, path: unreached in path,
        )
        drain_topic()
    write_message_file(tmp_path / "topic", assign_offsets([make_bar_message(60 * 19)]))
    drain_topic()

    outputs = StreamOutputs(spark, root)
    assert (
        outputs.accepted().count() == 20 and len(outputs.accepted().inputFiles()) == 2
    )
    counts = collect_rows(
        outputs.progress_by_run(), "input_rows", "stored_rows", "duplicate_rows"
    )
    assert counts == [(21, 0, 0), (21, 20, 1)]


@pytest.mark.parametrize(
    "unreached", ["/progress/quarantined", "/quarantine/market_prices/"]
)
def test_rejections_are_stored_exactly_once_after_crash(
    spark, tmp_path, root, monkeypatch, unreached
):
    def drain_topic():
        run_ingest(
            read_message_files(spark, str(tmp_path / "topic")), root, trigger=DRAIN
        )

    write_message_file(
        tmp_path / "topic",
        assign_offsets(
            [make_bar_message(0), make_bar_message(5, low=0), message(None)]
        ),
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_crash(
            patch,
            filesystem,
            "publish_file",
            lambda _, staged_path, path: unreached in path,
        )
        drain_topic()
    drain_topic()

    outputs = StreamOutputs(spark, root)
    assert collect_rows(outputs.quarantine(), "kafka_offset") == [(1,), (2,)]
    assert collect_rows(outputs.progress_by_run(), "input_rows", "stored_rows") == [
        (3, 1),
        (3, 2),
    ]


def test_id_evicted_from_state_counts_as_new_unless_stored_ids_are_checked(
    spark, tmp_path, root
):
    def publish_and_ingest(*batches, **options):
        for bars in batches:
            write_message_file(
                tmp_path / "topic",
                assign_offsets(
                    make_bar_message(offset_minutes, event_id=event_id)
                    for event_id, offset_minutes in bars
                ),
            )
        stream = read_message_files(
            spark, str(tmp_path / "topic"), {"maxFilesPerTrigger": "1"}
        )
        run_ingest(stream, root, trigger=DRAIN, **options)
        stored = collect_rows(StreamOutputs(spark, root).accepted(), "event_id")
        return "".join(event_id for (event_id,) in stored)

    publish_and_ingest([("a", 0), ("b", 0), ("c", 300)])
    assert publish_and_ingest([("a", 305)]) == "aabc"
    single_run_batches = (
        [("b", 310), ("d", 310), ("e", 600)],
        [("f", 605)],
        [("d", 610)],
    )
    assert publish_and_ingest(*single_run_batches, check_stored_ids=True) == "aabcdef"


def test_adversarial_payloads_do_not_crash_consumer(spark, tmp_path, root):
    # Synthetic adversarial payloads.
    times = (
        "0001-01-01T00:00:00+14:00",
        "1582-10-10",
        "9999-12-31T23:59:59.999999-12:00",
    )
    valid = [make_payload(event_time=time, event_id=time) for time in times]
    valid.append(
        make_payload(event_id="\0\ud800", volume=2**63 - 1).replace("15.0", "1e999")
    )
    invalid = [
        '{"a":' * 5000 + "1" + "}" * 5000,
        "[" * 99_999,
        '{"volume":' + "9" * 5000 + "}",
    ]
    write_message_file(
        tmp_path / "topic", assign_offsets(map(message, valid + invalid))
    )

    run_ingest(read_message_files(spark, str(tmp_path / "topic")), root, trigger=DRAIN)

    summary = inspect_outputs(spark, root)
    assert (summary.accepted_rows, summary.quarantined_rows) == (
        len(valid),
        len(invalid),
    )


def test_inspect_outputs_handles_empty_quarantine(spark, tmp_path, root):
    write_message_file(
        tmp_path / "topic",
        assign_offsets(
            [make_bar_message(5), make_bar_message(0), make_bar_message(10)]
        ),
    )
    messages = read_message_files(spark, str(tmp_path / "topic"))
    run_ingest(messages, root, str(tmp_path / "progress"), trigger=DRAIN)

    summary = inspect_outputs(spark, root, rows=2)
    assert (summary.accepted_rows, summary.quarantined_rows) == (3, 0)
    assert collect_rows(summary.earliest_bars, "position", "kafka_offset") == [
        (1, 1),
        (2, 0),
    ]
    assert summary.some_rejections.collect() == []
    assert Path(root, "accepted/market_prices/event_date=2026-09-22").is_dir()
    assert not Path(root, "checkpoints").exists()


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_each_bar_and_each_rejection_is_stored_once(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    stored = collect_rows(queries.ingest_price_stream(spark, data_dir))
    storable = {row[:-1] for row in sql_rows(STORABLE_RECORDS_SQL, data_dir)}
    assert set(stored) <= storable
    assert [row[:2] for row in stored] == sorted({row[:2] for row in storable})


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_rejected_messages_are_quarantined_unchanged(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    started_at = to_naive_utc(datetime.now(UTC))
    quarantined_df = queries.quarantine_messages(spark, data_dir)
    assert_matches_sql(
        quarantined_df.drop("quarantined_at"), REJECTED_MESSAGES_SQL, data_dir
    )
    assert all(
        time >= started_at for (time,) in collect_rows(quarantined_df, "quarantined_at")
    )


def test_drops_local_duplicates_before_shuffle(spark):
    rows = [("stuck", NOON, n) for n in range(500)] + [
        ("stuck", NOON + minutes(5), 500)
    ]
    schema = {"event_id": "string", "event_time": "timestamp", "number": "int"}
    deduplicated_df = drop_local_duplicates(
        create_small_df(spark, rows, schema).coalesce(1)
    )
    assert collect_rows(deduplicated_df, "number", "tally.counts") == [
        (None, [500, 1]),
        (0, None),
        (500, None),
    ]


def test_supervisor_stops_remaining_query_when_one_terminates(spark, tmp_path):
    rate_stream = spark.readStream.format("rate").load()
    first_query, second_query = (
        start_query(
            rate_stream.writeStream.format("noop"), str(tmp_path / name), "1 minute"
        )
        for name in ("one", "other")
    )
    first_query.stop()
    supervise_queries([first_query, second_query], "1 minute")
    assert not second_query.isActive
