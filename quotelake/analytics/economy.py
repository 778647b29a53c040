"""Analytics on economic series, both standalone and joined to prices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    greatest,
    isnotnull,
    lag,
    max_by,
    month,
    struct,
    trunc,
    try_divide,
    when,
    year,
)

from quotelake.operators.observations import get_latest_vintages
from quotelake.operators.price_history import BAR_KEY
from quotelake.scaling.calendar import max_over_active_intervals, join_by_day
from quotelake.workspace import materialize

MONTHS_PER_YEAR = 12

# Two factors are treated as collinear when their squared correlation is this close to 1.
_COLLINEARITY_TOLERANCE = 1e-12


def series_monthly_change(observations: DataFrame) -> DataFrame:
    """Return each series' last value per month (latest vintage) and its year-over-year change."""
    monthly_values = (
        get_latest_vintages(observations)
        .filter(isnotnull("value"))
        .groupBy("series_id", trunc("observation_date", "month").alias("month_start"))
        .agg(
            count("*").alias("observations"),
            max_by("value", "observation_date").alias("value"),
        )
    )
    month_number = year("month_start") * MONTHS_PER_YEAR + month("month_start")
    year_ago_window = (
        Window.partitionBy("series_id")
        .orderBy(month_number)
        .rangeBetween(-MONTHS_PER_YEAR, -MONTHS_PER_YEAR)
    )
    return monthly_values.withColumn(
        "year_ago", F.max("value").over(year_ago_window)
    ).withColumn(
        "yearly_change", try_divide(col("value") - col("year_ago"), F.abs("year_ago"))
    )


def prices_with_economic_context(
    history: DataFrame,
    observations: DataFrame,
    rate_series: str,
    price_index_series: str,
) -> DataFrame:
    """Join each bar to the latest rate and price index published as of its trade date.

    The join is point-in-time, so later revisions never leak into earlier dates. ``real_close`` is
    the close deflated to index level 100.
    """
    closes = materialize(history.select(*BAR_KEY, "close"))
    series_id = col("series_id")
    as_of_values = max_over_active_intervals(
        closes.select("trade_date").distinct(),
        observations.filter(
            series_id.isin(rate_series, price_index_series) & isnotnull("value")
        ),
        key="series_id",
        first=greatest("observation_date", "realtime_start"),
        last=col("realtime_end"),
        value=struct("observation_date", "realtime_start", "value"),
    )
    indicators = as_of_values.groupBy("trade_date").agg(
        F.max(when(series_id == rate_series, col("greatest"))).alias("rate"),
        F.max(when(series_id == price_index_series, col("greatest"))).alias("index"),
    )
    return join_by_day(closes, indicators, "trade_date", "left").select(
        *closes.columns,
        col("rate.value").alias("rate"),
        col("rate.observation_date").alias("rate_date"),
        col("index.value").alias("price_index"),
        col("index.observation_date").alias("price_index_date"),
        try_divide(col("close") * 100, "index.value").alias("real_close"),
    )


def market_and_rate_betas(
    returns: DataFrame,
    observations: DataFrame,
    benchmark: str,
    rate_series: str,
    min_days: int = 30,
) -> DataFrame:
    """Regress each symbol's returns on the benchmark return and the daily rate change.

    Two-factor least squares has a closed form in the means and covariances, so one aggregation
    fits all symbols. A symbol is omitted if the factors are collinear over its trading days.
    """
    previous_rate = lag("value").over(
        Window.partitionBy("series_id").orderBy("observation_date")
    )
    rate_changes = (
        get_latest_vintages(observations.filter(col("series_id") == rate_series))
        .filter(isnotnull("value"))
        .select(
            col("observation_date").alias("trade_date"),
            (col("value") - previous_rate).alias("r"),
        )
        .filter(isnotnull("r"))
    )
    returns = materialize(returns.select(*BAR_KEY, col("simple_return").alias("y")))
    is_benchmark = col("symbol") == benchmark
    market_returns = returns.filter(is_benchmark).select(
        "trade_date", col("y").alias("m")
    )
    factors = market_returns.join(rate_changes, "trade_date")
    samples = join_by_day(returns.filter(~is_benchmark), factors, "trade_date")

    # y = symbol return, m = market return, r = rate change; two-letter names are covariances.
    covariance_pairs = ("mm", "rr", "yy", "mr", "my", "ry")
    moments = samples.groupBy("symbol").agg(
        count("*").alias("days"),
        *(avg(name).alias(name) for name in "ymr"),
        *(covar_pop(*pair).alias(pair) for pair in covariance_pairs),
    )
    y, m, r = map(col, "ymr")
    mm, rr, yy, mr, my, ry = map(col, covariance_pairs)
    determinant = mm * rr - mr * mr
    market_beta = (my * rr - ry * mr) / determinant
    rate_beta = (ry * mm - my * mr) / determinant
    return moments.filter(
        (col("days") >= min_days) & (determinant > _COLLINEARITY_TOLERANCE * mm * rr)
    ).select(
        "symbol",
        "days",
        (y - market_beta * m - rate_beta * r).alias("alpha"),
        market_beta.alias("market_beta"),
        rate_beta.alias("rate_beta"),
        try_divide(market_beta * my + rate_beta * ry, yy).alias("r_squared"),
    )
