"""Analytics and modeling queries over the price history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotelake.analytics import (
    anomalies,
    clustering,
    correlation,
    daily,
    economy,
    factors,
    forecasting,
)
from quotelake.analytics.daily import RETURN_PRICE_COLUMNS
from quotelake.operators.bars import get_latest_bars
from quotelake.plans import inputs
from quotelake.schemas import FIVE_MINUTES, INTERVALS, PRICES
from quotelake.sources.tables import read_table

FIRST_FORECAST_DAY = date(2026, 9, 1)


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns per symbol, adjusted for dividends and splits where available."""
    history = inputs.read_price_history(spark, data_dir, *RETURN_PRICE_COLUMNS)
    return daily.daily_returns(history).drop(*RETURN_PRICE_COLUMNS)


def rolling_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-bar moving average, volatility and trailing-year range per symbol and day."""
    history = inputs.read_price_history(
        spark, data_dir, *RETURN_PRICE_COLUMNS, "high", "low"
    )
    return daily.rolling_price_stats(history)


def resample_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars into weekly and monthly bars."""
    return daily.resample_daily_bars(inputs.read_price_history(spark, data_dir))


def sector_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily return, breadth and turnover per sector and across all configured symbols."""
    returns = daily.daily_returns(
        inputs.read_price_history(spark, data_dir, *RETURN_PRICE_COLUMNS, "volume")
    )
    return daily.sector_daily_summary(
        returns, read_table(spark, data_dir, "symbol_scope")
    )


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five gainers and losers for each day."""
    return daily.top_movers(daily_returns(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum drawdown and its recovery date for each symbol."""
    return daily.max_drawdown(
        inputs.read_price_history(spark, data_dir, *RETURN_PRICE_COLUMNS)
    )


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price EMAs and exponentially weighted volatility over each symbol's full history."""
    return daily.exponential_averages(
        inputs.read_price_history(spark, data_dir, *RETURN_PRICE_COLUMNS)
    )


def prices_with_economic_context(
    spark: SparkSession,
    data_dir: str,
    rate_series: str = inputs.RATE_SERIES,
    price_index_series: str = inputs.PRICE_INDEX_SERIES,
) -> DataFrame:
    """Join daily closes to the point-in-time rate and price index, and adjust for inflation."""
    return economy.prices_with_economic_context(
        inputs.read_price_history(spark, data_dir, "close"),
        inputs.read_series_observations(
            spark, data_dir, rate_series, price_index_series
        ),
        rate_series,
        price_index_series,
    )


def market_and_rate_betas(
    spark: SparkSession,
    data_dir: str,
    benchmark: str = inputs.BENCHMARK_SYMBOL,
    rate_series: str = inputs.RATE_SERIES,
) -> DataFrame:
    """Estimate each symbol's betas to benchmark returns and interest rate changes."""
    returns = daily_returns(spark, data_dir)
    rates = inputs.read_series_observations(spark, data_dir, rate_series)
    return economy.market_and_rate_betas(returns, rates, benchmark, rate_series)


def correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of symbols in the same sector with highly correlated daily returns."""
    scope = read_table(spark, data_dir, "symbol_scope")
    return correlation.find_correlated_pairs(daily_returns(spark, data_dir), scope)


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of highly correlated symbols, such as related listings."""
    return correlation.find_comovement_groups(correlated_pairs(spark, data_dir))


def leading_return_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's loading on the leading common factor of daily returns."""
    return factors.leading_return_factor(daily_returns(spark, data_dir))


def forecast_volume(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_FORECAST_DAY
) -> DataFrame:
    """Return actual and predicted log volume from ``first_day`` on, training on earlier bars."""
    return forecasting.forecast_volume(
        inputs.read_price_history(spark, data_dir, "volume"), first_day
    )


def cluster_trading_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into four clusters by intraday volume profile."""
    bars = get_latest_bars(
        inputs.read_price_records(spark, data_dir, FIVE_MINUTES), "volume"
    )
    return clustering.cluster_profiles(clustering.build_trading_profiles(bars))


def score_bar_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank valid provider bars by anomaly score relative to their symbol and market."""
    bars = get_latest_bars(
        inputs.read_price_records(spark, data_dir, *INTERVALS), *PRICES, "volume"
    )
    return inputs.select_output_columns(anomalies.score_bar_anomalies(bars))
