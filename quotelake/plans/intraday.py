"""Queries that analyze streamed bars and reconcile them with provider data."""

from datetime import UTC, datetime, time

from pyspark.sql import DataFrame, SparkSession

from quotelake.analytics import intraday
from quotelake.operators import reconciliation
from quotelake.operators.bars import get_latest_bars
from quotelake.operators.reconciliation import COMPARED_COLUMNS
from quotelake.plans import inputs
from quotelake.schemas import DAILY, FIVE_MINUTES
from quotelake.sources.tables import read_table

# Five minutes after the exchange closes.
FRESHNESS_CHECK_TIME = datetime.combine(inputs.REPORT_DATE, time(20, 5), UTC)


def reconcile_stream_with_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars that differ between stream and provider and need republishing or correction."""
    return reconciliation.reconcile_stream_with_provider(
        inputs.read_streamed_bars(spark, data_dir, *COMPARED_COLUMNS),
        get_latest_bars(
            inputs.read_price_records(spark, data_dir, FIVE_MINUTES), *COMPARED_COLUMNS
        ),
    )


def reconcile_intraday_with_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed bars by day and compare them with the batch pipeline's daily bars."""
    return reconciliation.reconcile_intraday_with_daily(
        inputs.read_streamed_bars(spark, data_dir, *COMPARED_COLUMNS),
        inputs.read_price_history(spark, data_dir, *COMPARED_COLUMNS),
    )


def symbol_freshness(
    spark: SparkSession, data_dir: str, check_time: datetime = FRESHNESS_CHECK_TIME
) -> DataFrame:
    """Report batch and streaming data freshness for each configured symbol."""
    return reconciliation.check_symbol_freshness(
        read_table(spark, data_dir, "symbol_scope"),
        inputs.read_price_records(spark, data_dir, DAILY),
        inputs.read_streamed_bars(spark, data_dir, "kafka_timestamp"),
        check_time,
    )


def fill_intraday_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each session to a full five-minute grid, marking gaps and forward-filling prices."""
    return intraday.fill_intraday_grid(
        inputs.read_streamed_bars(spark, data_dir, "close", "volume")
    )


def session_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running volume-weighted average price per symbol and trading day."""
    bars = inputs.read_streamed_bars(
        spark, data_dir, "event_date", "high", "low", "close", "volume"
    )
    return intraday.session_vwap(bars)


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed bars that pass validation but whose returns are outliers for their symbol."""
    return intraday.detect_price_spikes(
        inputs.read_streamed_bars(spark, data_dir, "open", "close")
    )
