"""Read user-supplied files: CSV exports, saved JSON documents and the scope config."""

import re
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    shiftleft,
    shiftrightunsigned,
    unix_seconds,
    xxhash64,
)

from quotelake import filesystem
from quotelake.errors import RunRefused
from quotelake.schemas import Schema
from quotelake.sources.tables import TABLE_SCHEMAS
from quotelake.workspace import create_small_df


def _read_whole_files(spark: SparkSession, path: str, partition_ddl: str) -> DataFrame:
    reader = spark.read.schema(f"value string, {partition_ddl}")
    return reader.text(path, wholetext=True).withColumn(
        "file", col("_metadata.file_path")
    )


def read_bar_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV exports under ``<path>/bar_interval=<interval>/symbol=<symbol>/``.

    Returns one row per ``file``, for :func:`quotelake.operators.bar_files.import_bar_files`.
    """
    files_df = _read_whole_files(spark, path, "bar_interval string, symbol string")
    return files_df.select(
        "file", "symbol", "bar_interval", col("value").alias("content")
    )


def read_series_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read the JSON documents under ``<path>/as_of=<date>/``, one row per ``file``.

    A document's ID has its modification time (in seconds) in the high bits and a hash of its path
    in the low bits, so the later of two documents for the same date takes precedence.
    """
    modified_seconds = unix_seconds("_metadata.file_modification_time")
    document_id = shiftleft(modified_seconds, 31) + shiftrightunsigned(
        F.hash("file"), 1
    )
    return _read_whole_files(spark, path, "as_of date").select(
        "file", document_id.alias("document_id"), "as_of", col("value").alias("body")
    )


def read_bar_paths(
    spark: SparkSession, files: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Read CSV exports given as ``(path, symbol, interval)`` tuples.

    ``file_id`` is a hash of the symbol, interval and content, so it does not depend on the file
    name and copies are deduplicated.
    """
    df = _read_labelled_files(
        spark, files, {"symbol": "string", "bar_interval": "string"}
    )
    return df.toDF(*TABLE_SCHEMAS["bar_files"], "path")


def read_document_paths(
    spark: SparkSession, files: Sequence[tuple[str, date]]
) -> DataFrame:
    """Read JSON documents given as ``(path, as_of)`` tuples, assigning hash-based IDs."""
    df = _read_labelled_files(spark, files, {"as_of": "date"})
    return df.toDF(*TABLE_SCHEMAS["series_documents"], "path")


def _read_labelled_files(
    spark: SparkSession, files: Sequence[tuple], label_schema: Schema
) -> DataFrame:
    entries = [
        (filesystem.qualify_path(spark, path), *labels) for path, *labels in files
    ]
    paths = sorted({path for path, *_ in entries})
    for path in paths:
        if path.rpartition("/")[2].startswith(("_", ".")) or not filesystem.exists(
            spark, path
        ):
            raise RunRefused(
                f"{path} is absent, or has a name that Spark takes for hidden"
            )

    contents_df = create_small_df(spark, [], {"path": "string", "content": "binary"})
    if paths:
        escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
        contents_df = spark.read.load(escaped_paths, "binaryFile")
    text = coalesce(col("content").cast("string"), lit("")).alias("text")
    df = create_small_df(spark, entries, {"path": "string", **label_schema}).join(
        contents_df, "path", "left"
    )
    deduplicated_df = df.groupBy(*label_schema, text).agg(F.min("path"))
    return deduplicated_df.select(xxhash64(*label_schema, "text"), "*")


def read_scope(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read the symbol scope and series scope from a local YAML file. Requires PyYAML.

    The file lists ``market.symbols``, each with a symbol and a sector, and ``economics.series``,
    each with a series ID and a description.
    """
    import yaml

    # BaseLoader keeps every value as a string; other loaders parse symbols such as ON as booleans.
    config = yaml.load(Path(path).read_text(encoding="utf-8"), Loader=yaml.BaseLoader)

    def create_scope_df(entries: list[dict], table_name: str) -> DataFrame:
        schema = TABLE_SCHEMAS[table_name]
        return create_small_df(
            spark, ([entry.get(c) for c in schema] for entry in entries), schema
        )

    return (
        create_scope_df(config["market"]["symbols"], "symbol_scope"),
        create_scope_df(config["economics"]["series"], "series_scope"),
    )
