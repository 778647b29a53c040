"""Queries over the price provider's responses and exported files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quotelake.operators import bar_files, bars, fingerprints, profiling, selection
from quotelake.plans import inputs
from quotelake.schemas import BAR_VALUES, DAILY, INTERVALS, RESPONSE_ORDER
from quotelake.sources.tables import RESPONSE_TABLES, read_table, table_path


def validate_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider bar that fails validation, with all its rule violations."""
    invalid_bars = bars.validate_bars(
        inputs.read_provider_bars(spark, data_dir, *INTERVALS)
    )
    return inputs.select_output_columns(
        invalid_bars, "interval", *RESPONSE_ORDER, "symbol", "violations"
    )


def normalize_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert valid daily and five-minute provider rows to typed records with stable IDs."""
    return inputs.select_output_columns(
        inputs.read_price_records(spark, data_dir, *INTERVALS),
        *("interval", *RESPONSE_ORDER, "as_of", "symbol", "event_time", "trade_date"),
        *(*BAR_VALUES, "source", "event_id"),
    )


def import_bar_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every data line of the CSV exports, with its parsed price record if valid."""
    files = read_table(spark, data_dir, "bar_files", spread_by="file_id")
    return inputs.select_output_columns(bar_files.import_bar_files(files))


def missing_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the configured symbols with no provider data, per run date."""
    return selection.find_missing_symbols(
        read_table(spark, data_dir, "daily_bars"),
        read_table(spark, data_dir, "symbol_scope"),
        inputs.read_run_dates(spark, data_dir),
    )


def fingerprint_daily_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each daily response to distinguish retries from corrections."""
    return fingerprints.fingerprint_responses(
        inputs.read_price_records(spark, data_dir, DAILY)
    )


def profile_bar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile type, row count and missing values for each column stored in the provider tables."""
    profiles = (
        profiling.profile_columns(
            spark.read.parquet(table_path(data_dir, name))
        ).select(lit(name).alias("table_name"), "*")
        for name in RESPONSE_TABLES.values()
    )
    return selection.union_sources(*profiles)
