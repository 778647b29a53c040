"""Queries that merge overlapping daily responses and track changes between them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quotelake.jobs.history import load_daily_bars, price_history_table
from quotelake.operators import price_history
from quotelake.plans import inputs
from quotelake.schemas import BAR_VALUES, DAILY
from quotelake.workspace import new_temp_path


def upsert_daily_bars(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Upsert each run into the price history table and return the latest version of every bar."""
    table = price_history_table(
        spark, output_root or new_temp_path(spark, "price-history")
    )
    load_daily_bars(table, inputs.read_price_records(spark, data_dir, DAILY))
    last_as_of = col("as_of").alias("last_as_of")
    return table.read().select(
        *price_history.BAR_KEY, "event_id", *BAR_VALUES, "first_as_of", last_as_of
    )


def daily_bar_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each daily bar with its validity range in run dates (SCD Type 2)."""
    return price_history.build_daily_bar_versions(
        inputs.read_price_records(spark, data_dir, DAILY)
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bars added, removed and restated per symbol between consecutive runs."""
    return price_history.diff_snapshots(
        inputs.read_price_records(spark, data_dir, DAILY)
    )


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each symbol's history: consecutive trading days without a valid bar."""
    return price_history.find_missing_trading_days(
        inputs.read_price_records(spark, data_dir, DAILY)
    )


def adjustment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer dividends and splits from each symbol's adjusted close prices."""
    return price_history.detect_adjustment_events(
        inputs.read_price_records(spark, data_dir, DAILY)
    )
