"""Read the input tables at ``<data_dir>/<name>.parquet``, each a file or a folder of files."""

from pyspark.sql import DataFrame, SparkSession

from quotelake import filesystem
from quotelake.schemas import (
    DAILY,
    FIVE_MINUTES,
    MESSAGE_SCHEMA,
    OBSERVATION_RECORD_SCHEMA,
    RAW_OBSERVATION_SCHEMA,
    PRICE_RECORD_SCHEMA,
    SERIES_METADATA_SCHEMA,
    Schema,
    to_ddl,
    get_response_schema,
)

# Columns identifying an object version in a bucket, and a record's position within that version.
_VERSION_SCHEMA: Schema = {
    "version_id": "bigint",
    "bucket_name": "string",
    "as_of": "date",
    "written_at": "timestamp",
}
_FILE_ROW_SCHEMA: Schema = {"version_id": "bigint", "row_no": "bigint"}

TABLE_SCHEMAS: dict[str, Schema] = {
    "daily_bars": get_response_schema(DAILY),
    "intraday_bars": get_response_schema(FIVE_MINUTES),
    "price_messages": MESSAGE_SCHEMA,
    "bar_files": {
        "file_id": "bigint",
        "symbol": "string",
        "bar_interval": "string",
        "content": "string",
    },
    "symbol_scope": {"symbol": "string", "sector": "string"},
    "series_scope": {"series_id": "string", "description": "string"},
    "series_vintages": {"series_id": "string", **RAW_OBSERVATION_SCHEMA},
    "series_catalog": SERIES_METADATA_SCHEMA,
    "series_documents": {"document_id": "bigint", "as_of": "date", "body": "string"},
    "audit_manifests": {**_VERSION_SCHEMA, "body": "string"},
    "lake_manifests": {**_VERSION_SCHEMA, "body": "string"},
    "lake_files": {
        **_VERSION_SCHEMA,
        "dataset": "string",
        "file_name": "string",
        "deleted": "boolean",
    },
    "lake_prices": {
        **_FILE_ROW_SCHEMA,
        **{
            name.replace("interval", "bar_interval"): dtype
            for name, dtype in PRICE_RECORD_SCHEMA.items()
        },
    },
    "lake_observations": {**_FILE_ROW_SCHEMA, **OBSERVATION_RECORD_SCHEMA},
    "lake_raw_lines": {**_FILE_ROW_SCHEMA, "line": "string"},
}

RESPONSE_TABLES = {DAILY: "daily_bars", FIVE_MINUTES: "intraday_bars"}

# Minimum on-disk size that justifies a separate parsing task.
_BYTES_PER_TASK = 128 * 2**10


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread_by: str | None = None
) -> DataFrame:
    """Read a table with its fixed schema.

    These tables compress so well that a single split can be expensive to parse. Before parsing,
    pass a column to repartition on as ``spread_by``; a table with enough splits is never shuffled.
    """
    df = spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
        table_path(data_dir, name)
    )
    return _repartition_if_needed(df, spread_by, data_dir, name) if spread_by else df


def read_responses(spark: SparkSession, data_dir: str, interval: str) -> DataFrame:
    """Read a provider response table with its fixed schema plus any extra stored columns."""
    name = RESPONSE_TABLES[interval]
    dtypes = spark.read.parquet(table_path(data_dir, name)).dtypes
    extra_columns = {
        column: dtype
        for column, dtype in dtypes
        if column.lower() not in TABLE_SCHEMAS[name]
    }
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[name] | extra_columns)).parquet(
        table_path(data_dir, name)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, spread_by: str | None = None
) -> DataFrame:
    """Read a table as a stream. Existing files form the first micro-batch."""
    # A file stream takes a folder or a glob pattern, and only a glob can match a single file.
    pattern = table_path(data_dir, "{" + name + "}")
    df = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(pattern)
    return _repartition_if_needed(df, spread_by, data_dir, name) if spread_by else df


def _repartition_if_needed(
    df: DataFrame, key: str, data_dir: str, name: str
) -> DataFrame:
    """Repartition a table by ``key`` if that would more than double its parallelism."""
    spark = df.sparkSession
    num_splits = read_table(spark, data_dir, name).rdd.getNumPartitions()
    num_tasks = spark.sparkContext.defaultParallelism
    if num_tasks > 2 * num_splits:
        num_tasks = min(
            num_tasks,
            filesystem.get_size_bytes(spark, table_path(data_dir, name))
            // _BYTES_PER_TASK,
        )
    return df.repartition(num_tasks, key) if num_tasks > 2 * num_splits else df
