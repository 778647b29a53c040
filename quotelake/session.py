"""SparkSession setup with defaults tuned for these jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Results do not depend on these settings; any session returns the same rows.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Spark's default batch sizes assume small rows. Batches of whole documents would use tens of
# megabytes each, both off-heap and in every Python worker, where Spark cannot spill them.
LONG_TEXT_DEFAULTS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}

# These take effect only at application startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "quotelake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session. ``settings`` and spark-submit options override ``SESSION_DEFAULTS``."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    defaults = dict(SESSION_DEFAULTS)
    if spark.sparkContext.master.startswith("local"):
        # Streams keep a state store per partition; the default of 200 would overload one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    set_defaults(spark, defaults)
    return spark


def set_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    """Apply defaults for config keys that are not already set on the session."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
