import json
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from quotelake.errors import RunRefused
from quotelake.jobs.publish import publish_chosen_bars, run_publish
from quotelake.plans import streams as queries
from quotelake.plans.streams_sql import PUBLISHED_BARS_SQL, UNDELIVERED_BARS_SQL
from quotelake.schemas import BAR_VALUES, MESSAGE_SCHEMA, PRICE_RECORD_SCHEMA, to_ddl
from quotelake.sinks.topic import to_kafka_records, publish_bars
from quotelake.sources.topic import read_messages
from quotelake.streaming.control import DRAIN
from quotelake.streaming.ingest import run_ingest
from quotelake.streaming.outputs import StreamOutputs
from quotelake.workspace import create_small_df
from tests.builders import NOON, make_bar, minutes, prices, make_response, table
from tests.support import (
    assert_matches_sql,
    sort_rows,
    collect_rows,
    sql_rows,
    to_naive_utc,
)

BARS = [
    make_bar((NOON + minutes(5 * n)).isoformat(), volume=float(n)) for n in range(5)
]
OUTGOING_MESSAGE_SCHEMA = {
    "message_key": "string",
    "position": "int",
    "raw_value": "string",
}


def publish(spark, destination, rows, symbols=("ACME",), **options):
    scope = table(spark, "symbol_scope", [{"symbol": symbol} for symbol in symbols])
    return run_publish(
        table(spark, "intraday_bars", rows), scope, destination, **options
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_bars_are_serialized_losslessly(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    published = []
    for row in queries.publish_recent_bars(spark, data_dir).collect():
        payload = json.loads(row.raw_value)
        assert list(payload) == list(PRICE_RECORD_SCHEMA)
        assert (payload["symbol"], payload["interval"]) == (row.message_key, "5m")
        assert payload["ingested_at"] == "2026-09-25T21:00:00.000000Z"
        assert (
            payload["event_time"]
            == row.event_time.isoformat(timespec="microseconds") + "Z"
        )
        values = (payload[name] for name in BAR_VALUES)
        published.append(
            (
                row.message_key,
                row.position,
                payload["event_id"],
                row.event_time,
                *values,
            )
        )
    assert sort_rows(published) == sort_rows(sql_rows(PUBLISHED_BARS_SQL, data_dir))


def test_ingest_deduplicates_republished_bars_keeping_first(spark, tmp_path, root):
    completed_bar = BARS[4] | prices(0.1 + 0.2) | {"adj_close": None}
    rows = [
        *make_response(
            "acme",
            1,
            [
                make_bar("junk, but too old to be taken"),
                *BARS[:4],
                completed_bar,
                BARS[4],
            ],
        ),
        *make_response("BOLT", 2, BARS),
        *make_response("BOLT", 3, BARS[:1]),
    ]
    topics_dir = str(tmp_path / "topics")
    for _ in range(2):
        publish(spark, topics_dir, rows, ("ACME", "BOLT"))
    run_ingest(read_messages(spark, topics_dir), root, trigger=DRAIN)

    outputs = StreamOutputs(spark, root)
    assert collect_rows(
        outputs.accepted(), "symbol", "volume", "close", "adjusted_close"
    ) == [
        ("ACME", 3, 10.0, 9.5),
        ("ACME", 4, 0.1 + 0.2, None),
        ("BOLT", 0, 10.0, 9.5),
    ]
    assert outputs.quarantine().isEmpty()

    topic_df = spark.read.schema(to_ddl(MESSAGE_SCHEMA)).json(
        f"{topics_dir}/market-prices"
    )
    published = topic_df.sort("kafka_offset").collect()
    acme_closes = [
        json.loads(row.raw_value)["close"]
        for row in published
        if row.message_key == "ACME"
    ]
    assert acme_closes == [10.0, 0.1 + 0.2, 10.0] * 2
    for partition in {row.kafka_partition for row in published}:
        offsets = [
            row.kafka_offset for row in published if row.kafka_partition == partition
        ]
        assert offsets == list(range(len(offsets)))


@pytest.mark.parametrize(
    "problem, rows, symbols",
    [
        (
            "nothing for 1 symbol.*BOLT",
            make_response("ACME", 1, BARS),
            ("ACME", "bolt"),
        ),
        ("1 of 3", make_response("ACME", 1, [*BARS, make_bar(volume=-1.0)]), ("ACME",)),
        ("nothing to publish", make_response("ACME", 1, BARS), ()),
    ],
)
def test_incomplete_or_invalid_batch_is_not_published(
    spark, root, problem, rows, symbols
):
    with pytest.raises(RunRefused, match=problem):
        publish(spark, root, rows, symbols)
    assert not Path(root).exists()


def test_publish_does_not_read_existing_message_files(spark, root):
    messages_df = create_small_df(
        spark, [("ACME", 1, "one"), ("ACME", 2, "two")], OUTGOING_MESSAGE_SCHEMA
    )
    publish_bars(messages_df, root)
    existing_files = set(Path(root, "market-prices").glob("part-*"))
    for file in existing_files:
        # Corrupt the file so that any attempt to read it fails.
        file.write_bytes(b"no gzip stream")
    publish_bars(messages_df, root)
    new_files = [
        str(file)
        for file in set(Path(root, "market-prices").glob("part-*")) - existing_files
    ]
    assert collect_rows(spark.read.json(new_files), "kafka_offset") == [(2,), (3,)]


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_republish_delivers_all_missing_bars(spark, request, tmp_path, root, tables):
    data_dir = request.getfixturevalue(tables)
    topics_dir = str(tmp_path / "topics")
    published_df = queries.republish_missing_bars(spark, data_dir, topics_dir)
    assert_matches_sql(published_df.drop("raw_value"), UNDELIVERED_BARS_SQL, data_dir)
    if tables == "empty_dir":
        assert not Path(topics_dir).exists()
    else:
        run_ingest(read_messages(spark, topics_dir), root, trigger=DRAIN)
        accepted_df = StreamOutputs(spark, root).accepted()
        assert collect_rows(accepted_df, "event_id") == collect_rows(
            published_df, "event_id"
        )


@pytest.mark.parametrize(
    "problem, lows", [("1 of 2", [1.0, -1.0]), ("nothing to publish", [])]
)
def test_publish_chosen_bars_rejects_invalid_or_empty_batch(spark, root, problem, lows):
    rows = [
        ("ACME", "5m", NOON, 2.0, 3.0, low, 2.0, None, 7, None, None, None)
        for low in lows
    ]
    with pytest.raises(RunRefused, match=problem):
        publish_chosen_bars(create_small_df(spark, rows, PRICE_RECORD_SCHEMA), root)
    assert not Path(root).exists()


def test_at_least_one_bar_per_symbol_is_required(spark, root):
    with pytest.raises(ValueError):
        publish(spark, root, make_response("ACME", 1, BARS), bars_per_symbol=0)


def test_kafka_sink_writes_ordered_utf8_records_with_idempotent_producer(
    spark, monkeypatch
):
    messages_df = create_small_df(
        spark, [("É", 3, "é3"), ("É", 1, "é1"), ("É", 2, "é2")], OUTGOING_MESSAGE_SCHEMA
    )
    records = [
        (bytes(key), bytes(value))
        for key, value in to_kafka_records(messages_df).collect()
    ]
    assert records == [
        ("É".encode(), f"é{position}".encode()) for position in (1, 2, 3)
    ]

    captured_options = {}
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda _, **options: captured_options.update(options)
    )
    publish_bars(messages_df, "kafka://a:9092,b:9092")
    assert captured_options == {
        "format": "kafka",
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "topic": "market-prices",
        "kafka.acks": "all",
        "kafka.enable.idempotence": "true",
    }


def test_kafka_source_starts_at_latest_offsets_and_fails_on_data_loss(
    spark, monkeypatch
):
    schema = {"key": "binary", "value": "binary", "topic": "string", "partition": "int"}
    schema |= {"offset": "bigint", "timestamp": "timestamp", "timestampType": "int"}
    kafka_df = create_small_df(
        spark, [(None, "é".encode(), "prices", 2, 7, NOON, 0)], schema
    )
    captured_options = {}
    monkeypatch.setattr(
        DataStreamReader,
        "load",
        lambda _, **options: captured_options.update(options) or kafka_df,
    )

    messages_df = read_messages(
        spark, "kafka://a:9092", "prices", {"minPartitions": "64"}
    )

    assert messages_df.dtypes == list(MESSAGE_SCHEMA.items())
    assert messages_df.collect() == [(None, "é", "prices", 2, 7, to_naive_utc(NOON))]
    assert captured_options == {
        "format": "kafka",
        "kafka.bootstrap.servers": "a:9092",
        "subscribe": "prices",
        "startingOffsets": "latest",
        "failOnDataLoss": "true",
        "minPartitions": "64",
    }
