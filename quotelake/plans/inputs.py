"""Input readers and default settings shared across queries."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quotelake.functions.text import normalize_identifier
from quotelake.functions.times import exchange_date
from quotelake.operators.bars import normalize_bars, standardize_bars
from quotelake.operators.messages import classify_messages, deduplicate_accepted_bars
from quotelake.operators.observations import normalize_observations
from quotelake.operators.price_history import build_daily_history
from quotelake.operators.selection import union_sources
from quotelake.scaling.calendar import collect_distinct_periods
from quotelake.schemas import DAILY, TIME_COLUMNS
from quotelake.sources.tables import RESPONSE_TABLES, read_table, stream_table

# The default run date that queries report on.
REPORT_DATE = date(2026, 9, 25)

BENCHMARK_SYMBOL = "ZQBENCH"
RATE_SERIES = "ZRATE10Y"
PRICE_INDEX_SERIES = "ZPRICEIDX"

# Common columns for listings that combine prices and observations.
LISTING_COLUMNS = ("record_id", "name", "record_date", "value")


def read_run_dates(spark: SparkSession, data_dir: str) -> list[date]:
    """Return the dates on which daily bars were requested from the provider."""
    return collect_distinct_periods(read_table(spark, data_dir, "daily_bars"), "as_of")


def read_provider_bars(
    spark: SparkSession, data_dir: str, *intervals: str
) -> DataFrame:
    """Read and standardize provider bars for the given intervals, without validating them."""

    def read_interval(interval: str) -> DataFrame:
        df = read_table(
            spark, data_dir, RESPONSE_TABLES[interval], spread_by=TIME_COLUMNS[interval]
        )
        return standardize_bars(df, interval)

    return union_sources(*map(read_interval, intervals))


def read_price_records(
    spark: SparkSession, data_dir: str, *intervals: str
) -> DataFrame:
    """Read valid provider bars for the given intervals as normalized price records."""
    return normalize_bars(read_provider_bars(spark, data_dir, *intervals))


def read_price_history(
    spark: SparkSession, data_dir: str, *value_cols: str
) -> DataFrame:
    """Return one bar per symbol and day, as it would appear in the price history table."""
    return build_daily_history(read_price_records(spark, data_dir, DAILY), *value_cols)


def read_series_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the economic data provider's documents, partitioned for parsing."""
    return read_table(spark, data_dir, "series_documents", spread_by="document_id")


def read_archived_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the economic data provider's archived vintages, partitioned for parsing."""
    return read_table(spark, data_dir, "series_vintages", spread_by="date")


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all vintages of the valid economic observations."""
    return normalize_observations(read_archived_vintages(spark, data_dir))


def read_series_observations(
    spark: SparkSession, data_dir: str, *series_ids: str
) -> DataFrame:
    """Read valid observations for the given series, filtering out other series before parsing."""
    df = read_table(spark, data_dir, "series_vintages")
    return normalize_observations(
        df.filter(normalize_identifier(df["series_id"]).isin(*series_ids))
    )


def read_retained_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the topic's retained messages, partitioned for parsing."""
    return read_table(spark, data_dir, "price_messages", spread_by="kafka_offset")


def read_classified_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the topic's retained messages and classify them as accepted or rejected."""
    return classify_messages(read_retained_messages(spark, data_dir))


def read_streamed_bars(
    spark: SparkSession, data_dir: str, *value_cols: str
) -> DataFrame:
    """Return ID, symbol, time and ``value_cols`` for the topic's accepted, deduplicated bars."""
    classified = read_classified_messages(spark, data_dir)
    return deduplicate_accepted_bars(
        classified, "event_id", "symbol", "event_time", *value_cols
    )


def read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic's retained messages as a stream."""
    return stream_table(spark, data_dir, "price_messages", spread_by="kafka_offset")


def union_curated_records(prices: DataFrame, observations: DataFrame) -> DataFrame:
    """Union curated prices and observations, adding ``dataset`` and the ``LISTING_COLUMNS``."""

    def add_listing_columns(df: DataFrame, dataset: str, *columns: Column) -> DataFrame:
        return df.withColumns(
            {"dataset": lit(dataset), **dict(zip(LISTING_COLUMNS, columns))}
        )

    price_cols = (
        col("event_id"),
        col("symbol"),
        exchange_date(col("event_time")),
        col("close"),
    )
    observation_cols = map(
        col, ("observation_id", "series_id", "observation_date", "value")
    )
    return union_sources(
        add_listing_columns(prices, "market_prices", *price_cols),
        add_listing_columns(observations, "economic_observations", *observation_cols),
    )


def select_output_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Select output columns, renaming ``interval`` to ``bar_interval`` to avoid the SQL keyword."""
    return df.select(*(columns or ("*",))).withColumnRenamed("interval", "bar_interval")
