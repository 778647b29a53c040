"""Schemas and reader for corpus tables at ``<data_dir>/<name>.parquet`` (file or directory)."""

from pyspark.sql import DataFrame, SparkSession

from quotelake import filesystem
from quotelake.schemas import Schema, to_ddl
from quotelake.sources.tables import table_path

CORPUS_TABLES: dict[str, Schema] = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "benchmark": {"item_id": "bigint", "text": "string"},
    "labels": {"doc_id": "bigint", "quality": "bigint", "toxic": "bigint"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
}

# Minimum on-disk bytes that justify a task, and the row group size used to estimate input splits.
_BYTES_PER_TASK = 2**20
_BYTES_PER_ROW_GROUP = 128 * 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, repartitioning it if too few input splits would leave cores idle."""
    path = table_path(data_dir, name)
    df = spark.read.schema(to_ddl(CORPUS_TABLES[name])).parquet(path)
    num_files = len(df.inputFiles())
    num_cores = spark.sparkContext.defaultParallelism
    if num_cores <= 2 * num_files:
        return df
    size_bytes = filesystem.get_size_bytes(spark, path)
    num_partitions = min(num_cores, size_bytes // _BYTES_PER_TASK)
    num_splits = max(num_files, size_bytes // _BYTES_PER_ROW_GROUP)
    return df.repartition(num_partitions) if num_partitions > 2 * num_splits else df
