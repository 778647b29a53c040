"""Read the price topic as a stream of messages.

A topic is backed either by a Kafka broker, addressed as ``kafka://host:port[,host:port...]``, or
by a folder with one subfolder of message files per topic.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quotelake.functions.json_text import STRICT_READ_OPTIONS
from quotelake.schemas import DEFAULT_TOPIC, MESSAGE_SCHEMA, to_ddl

BROKER_SCHEME = "kafka://"

# Maps each message column to its field in Spark's Kafka source.
_RECORD_FIELDS = {
    "message_key": "key",
    "raw_value": "value",
    "kafka_topic": "topic",
    "kafka_partition": "partition",
    "kafka_offset": "offset",
    "kafka_timestamp": "timestamp",
}


def parse_bootstrap_servers(address: str) -> str | None:
    """Return the bootstrap servers of a broker address, or None for a folder path."""
    return (
        address.removeprefix(BROKER_SCHEME)
        if address.startswith(BROKER_SCHEME)
        else None
    )


def topic_folder(address: str, topic: str) -> str:
    """Return the folder that contains a topic's message files."""
    return f"{address.rstrip('/')}/{topic}"


def read_messages(
    spark: SparkSession,
    source: str,
    topic: str = DEFAULT_TOPIC,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream a topic from a broker or a folder. ``options`` are passed to the Spark source."""
    servers = parse_bootstrap_servers(source)
    if servers is None:
        return read_message_files(spark, topic_folder(source, topic), options)
    return read_kafka_topic(spark, servers, topic, options)


def read_kafka_topic(
    spark: SparkSession,
    servers: str,
    topic: str = DEFAULT_TOPIC,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Subscribe to a Kafka topic. Requires the ``spark-sql-kafka-0-10`` package.

    The first run starts at the latest offsets and later runs resume from their checkpoint. If
    retention has removed unread messages, the stream fails instead of skipping them.
    """
    kafka_options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "latest",
        "failOnDataLoss": "true",
        **(options or {}),
    }
    return decode_records(spark.readStream.load(format="kafka", **kafka_options))


def decode_records(records: DataFrame) -> DataFrame:
    """Decode each Kafka record's key and value as UTF-8, keeping its Kafka metadata."""
    return records.select(
        *(
            col(field).cast(MESSAGE_SCHEMA[name]).alias(name)
            for name, field in _RECORD_FIELDS.items()
        )
    )


def read_message_files(
    spark: SparkSession, folder: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Stream messages from plain or compressed JSON Lines files as they arrive."""
    read_options = {**STRICT_READ_OPTIONS, "timeZone": "UTC", **(options or {})}
    return (
        spark.readStream.schema(to_ddl(MESSAGE_SCHEMA))
        .options(**read_options)
        .json(folder)
    )


def read_sent_messages(
    spark: SparkSession, address: str, topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """Read all messages currently in a folder-backed topic as a batch DataFrame."""
    return spark.read.schema(to_ddl(MESSAGE_SCHEMA)).json(topic_folder(address, topic))
