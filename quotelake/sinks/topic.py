"""Publish messages to the price topic, backed by a Kafka broker or a folder."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, encode, lit, pmod, xxhash64

from quotelake import filesystem
from quotelake.functions.json_text import LOSSLESS_WRITE_OPTIONS
from quotelake.scaling.running import running_sum, with_running_aggregates
from quotelake.schemas import DEFAULT_TOPIC, MESSAGE_SCHEMA, to_ddl
from quotelake.sinks.appended import Appender
from quotelake.sources.topic import parse_bootstrap_servers, topic_folder

# Wait for all in-sync replicas, and let the broker deduplicate batches resent by a retry.
PRODUCER_OPTIONS = {"kafka.acks": "all", "kafka.enable.idempotence": "true"}

FOLDER_TOPIC_PARTITIONS = 3
_NUMBERING_GROUPS = 4_096


def publish_bars(
    messages: DataFrame, destination: str, topic: str = DEFAULT_TOPIC
) -> None:
    """Publish each ``raw_value`` keyed by ``message_key``. Raises if any delivery fails.

    All messages for a key are sent by a single task, ordered by ``position``.
    """
    servers = parse_bootstrap_servers(destination)
    if servers is None:
        _append_message_files(messages, destination, topic)
    else:
        options = {
            "kafka.bootstrap.servers": servers,
            "topic": topic,
            **PRODUCER_OPTIONS,
        }
        to_kafka_records(messages).write.save(format="kafka", **options)


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Encode messages as UTF-8 ``key`` and ``value`` columns, in send order."""
    return _partition_and_sort_by_key(messages).select(
        encode("message_key", "UTF-8").alias("key"),
        encode("raw_value", "UTF-8").alias("value"),
    )


def _partition_and_sort_by_key(messages: DataFrame) -> DataFrame:
    return messages.repartition("message_key").sortWithinPartitions(
        "message_key", "position"
    )


def _append_message_files(messages: DataFrame, destination: str, topic: str) -> None:
    """Append messages with Kafka metadata, continuing from the offsets in the last receipt."""
    appender = Appender(
        messages.sparkSession, destination.rstrip("/"), f"_offsets/{topic}"
    )
    appender.finish()
    last_batch = appender.last_number()
    offsets = (
        appender.receipt(last_batch)["offsets"]
        if last_batch
        else _get_initial_offsets(appender, topic)
    )

    partitioned_df = messages.withColumn(
        "kafka_partition", pmod(F.hash("message_key"), lit(FOLDER_TOPIC_PARTITIONS))
    )
    numbered_df = with_running_aggregates(
        partitioned_df,
        ["kafka_partition"],
        pmod(xxhash64("message_key"), lit(_NUMBERING_GROUPS)),
        ["message_key", "position"],
        number=running_sum(lit(1)),
    )
    last_offset = lit(offsets)[col("kafka_partition")]
    records_df = numbered_df.withColumns(
        {
            "kafka_topic": lit(topic),
            "kafka_offset": last_offset + col("number"),
            "kafka_timestamp": current_timestamp(),
        }
    )
    # Gzip files are not splittable, so readers also see each key's messages in order.
    writer = (
        _partition_and_sort_by_key(records_df)
        .select(*MESSAGE_SCHEMA)
        .write.format("json")
    )
    counts = dict(partitioned_df.groupBy("kafka_partition").count().collect())
    appender.append(
        last_batch + 1,
        {topic: writer.options(compression="gzip", **LOSSLESS_WRITE_OPTIONS)},
        offsets=[
            offset + counts.get(partition, 0)
            for partition, offset in enumerate(offsets)
        ],
    )


def _get_initial_offsets(appender: Appender, topic: str) -> list[int]:
    """Return each partition's highest offset before the first append, or -1 if it is empty."""
    max_offsets, folder = {}, topic_folder(appender.root, topic)
    if filesystem.exists(appender.spark, folder):
        existing_df = appender.spark.read.schema(to_ddl(MESSAGE_SCHEMA)).json(folder)
        valid_df = existing_df.filter(
            col("kafka_partition").between(0, FOLDER_TOPIC_PARTITIONS - 1)
        )
        max_offsets = dict(
            valid_df.groupBy("kafka_partition").agg(F.max("kafka_offset")).collect()
        )
    return [
        max_offsets.get(partition, -1) for partition in range(FOLDER_TOPIC_PARTITIONS)
    ]
