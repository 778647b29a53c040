"""Returns, trends and summaries over the daily price history.

``history`` has one bar per symbol and day, so the date range bounds each window partition's size.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    desc,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    log,
    max_by,
    pmod,
    sqrt,
    stddev_samp,
    struct,
    trunc,
    unix_date,
    when,
)

from quotelake.functions.aggregates import ohlcv_aggregates, turnover
from quotelake.operators.price_history import BAR_KEY
from quotelake.operators.selection import UNKNOWN_SECTOR, get_symbol_sectors
from quotelake.scaling.keyed import top_per_key
from quotelake.schemas import BAR_VALUES, WINDOW_DAYS

TRADING_DAYS_PER_YEAR = 252

# Price columns used to compute returns.
RETURN_PRICE_COLUMNS = ("close", "adjusted_close")


def symbol_date_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by trade date."""
    return Window.partitionBy("symbol").orderBy("trade_date")


def with_returns(history: DataFrame) -> DataFrame:
    """Add each bar's return since the symbol's previous bar, or null for its first bar.

    Adjusted closes are used only if both bars have one, because adjusted and raw prices differ
    by all subsequent dividends and splits.
    """
    previous = col("_before")
    adjusted_ratio = col("adjusted_close") / previous["adjusted_close"]
    ratio = coalesce(adjusted_ratio, col("close") / previous["close"])
    metrics = {
        "previous_date": previous["trade_date"],
        "adjusted": adjusted_ratio.isNotNull(),
        "simple_return": ratio - 1,
        "log_return": log(ratio),
    }
    lagged_bar = lag(struct("trade_date", *RETURN_PRICE_COLUMNS)).over(
        symbol_date_window()
    )
    return (
        history.withColumn("_before", lagged_bar).withColumns(metrics).drop("_before")
    )


def daily_returns(history: DataFrame) -> DataFrame:
    """Add returns and drop each symbol's first bar, which has none."""
    return with_returns(history).where(isnotnull("previous_date"))


def rolling_price_stats(history: DataFrame, bars: int = 20) -> DataFrame:
    """Compute mean close and annualized volatility over ``bars``, and the trailing-year range."""
    rolling_window = symbol_date_window().rowsBetween(1 - bars, 0)
    row_number = F.row_number().over(symbol_date_window())
    volatility = stddev_samp("simple_return").over(rolling_window) * math.sqrt(
        TRADING_DAYS_PER_YEAR
    )
    metrics = {
        f"mean_close_{bars}": when(
            row_number >= bars, avg("close").over(rolling_window)
        ),
        f"volatility_{bars}": when(row_number > bars, volatility),
    }
    stats = _with_year_range(with_returns(history).withColumns(metrics))
    return stats.select(*BAR_KEY, *metrics, "year_high", "year_low")


def _with_year_range(history: DataFrame) -> DataFrame:
    """Add the highest high and lowest low over each bar's trailing window.

    A sliding frame would rescan a year of bars for every row. Instead, dates are bucketed into
    window-sized blocks, so a window is a prefix of its own block plus a suffix of the previous one.
    Each bar is replicated into the next block, and two running aggregates cover the two parts.
    """
    day = unix_date("trade_date")
    block_size = WINDOW_DAYS + 1
    is_replica = col("lent")
    bucketed = history.withColumn("lent", explode(lit([False, True]))).withColumns(
        {
            "block": floor(day / block_size) + is_replica.cast("int"),
            "place": pmod(day, lit(block_size)),
        }
    )
    block_window = Window.partitionBy("symbol", "block")
    prefix_window = block_window.orderBy("place")
    suffix_window = block_window.orderBy(desc("place")).rangeBetween(
        Window.unboundedPreceding, -1
    )

    def partial_aggs(
        agg_fn: Callable[[Column], Column], price_col: str
    ) -> tuple[Column, Column]:
        original = when(~is_replica, col(price_col))
        replica = when(is_replica, col(price_col))
        return agg_fn(original).over(prefix_window), agg_fn(replica).over(suffix_window)

    return bucketed.withColumns(
        {
            "year_high": greatest(*partial_aggs(F.max, "high")),
            "year_low": least(*partial_aggs(F.min, "low")),
        }
    ).where(~is_replica)


def resample_daily_bars(
    history: DataFrame, periods: Sequence[str] = ("week", "month")
) -> DataFrame:
    """Roll daily bars up to each of ``periods``: week (from Monday), month, quarter or year."""
    period_starts = (
        struct(
            lit(name).alias("period"), trunc("trade_date", name).alias("period_start")
        )
        for name in periods
    )
    group_keys = ("symbol", "period", "period_start")
    return (
        history.select("*", inline(array(*period_starts)))
        .groupBy(*group_keys)
        .agg(
            *ohlcv_aggregates("trade_date"),
            max_by("adjusted_close", "trade_date").alias("adjusted_close"),
        )
        .select(*group_keys, *BAR_VALUES, "bars")
    )


def sector_daily_summary(returns: DataFrame, scope: DataFrame) -> DataFrame:
    """Compute daily breadth, mean return and turnover per sector and for all configured symbols."""
    sector_returns = returns.join(get_symbol_sectors(scope), "symbol").fillna(
        {"sector": UNKNOWN_SECTOR}
    )
    simple_return = col("simple_return")
    metrics = {
        "symbols": count("*"),
        "advancers": count_if(simple_return > 0),
        "decliners": count_if(simple_return < 0),
        "mean_return": avg(simple_return),
        "turnover": turnover(),
    }
    return (
        sector_returns.groupingSets(
            [["trade_date", "sector"], ["trade_date"]], "trade_date", "sector"
        )
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select(
            "trade_date",
            when(isnull("sector"), "market").otherwise("sector").alias("level"),
            coalesce("sector", lit("All")).alias("sector"),
            *metrics,
        )
    )


def top_movers(returns: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each day's ``top_n`` gainers and losers."""
    simple_return = col("simple_return")
    side = when(simple_return > 0, "gainer").otherwise("loser").alias("side")
    movers = returns.where(simple_return != 0).select(
        "trade_date", side, "symbol", simple_return
    )
    order_by = [F.abs(simple_return).desc(), "symbol"]
    ranked = top_per_key(movers, ["trade_date", "side"], order_by, top_n, "position")
    return ranked.select("trade_date", "side", "position", "symbol", simple_return)


def max_drawdown(history: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown, with its peak, trough and recovery dates.

    Adjusted closes are used if the symbol has any, so a split is not mistaken for a drawdown.
    """
    symbol_window = Window.partitionBy("symbol")
    has_adjusted = count("adjusted_close").over(symbol_window) > 0
    price = when(has_adjusted, col("adjusted_close")).otherwise(col("close"))
    prices = history.select(*BAR_KEY, price.alias("price")).where(isnotnull("price"))

    tiebreaker = (-unix_date("trade_date")).alias("earliest")
    peak = F.max(struct("price", tiebreaker, "trade_date")).over(symbol_date_window())
    drawdown = (1 - col("price") / col("peak.price")).alias("fall")
    trough = F.max(struct(drawdown, tiebreaker, "trade_date", "peak")).over(
        symbol_window
    )
    has_recovered = (col("trade_date") > col("worst.trade_date")) & (
        col("price") >= col("worst.peak.price")
    )
    has_drawdown = col("worst.fall") > 0
    return (
        prices.withColumn("peak", peak)
        .withColumn("worst", trough)
        .groupBy("symbol", "worst")
        .agg(F.min(when(has_recovered, col("trade_date"))).alias("recovery"))
        .select(
            "symbol",
            col("worst.fall").alias("max_drawdown"),
            when(has_drawdown, col("worst.peak.trade_date")).alias("peak_date"),
            when(has_drawdown, col("worst.trade_date")).alias("trough_date"),
            when(has_drawdown, col("recovery")).alias("recovery_date"),
        )
    )


def exponential_averages(
    history: DataFrame, spans: Sequence[int] = (12, 26), variance_alpha: float = 0.06
) -> DataFrame:
    """Compute exponential moving averages of the close, and EWMA volatility from squared returns.

    The calculation is recursive, so no window function can express it. Sorted rows are streamed
    through pandas in batches, each seeded with the last row of the previous batch.
    """
    alphas = {f"ema_{span}": 2 / (span + 1) for span in spans} | {
        "variance": variance_alpha
    }

    def compute_emas(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last_row = None
        for batch in batches:
            pdf = pd.concat([last_row, batch], ignore_index=True)
            by_symbol = pdf.groupby("symbol", sort=False)
            for name, alpha in alphas.items():
                pdf[name] = (
                    by_symbol[name].ewm(alpha=alpha, adjust=False).mean().droplevel(0)
                )
            last_row = pdf.tail(1)
            yield pdf.tail(len(batch))

    ema_cols = [f"ema_{span}" for span in spans]
    inputs = with_returns(history).select(
        "symbol",
        unix_date("trade_date").alias("day"),
        *(col("close").alias(name) for name in ema_cols),
        (col("simple_return") * col("simple_return")).alias("variance"),
    )
    # The window in with_returns has already partitioned the rows by symbol.
    smoothed = inputs.sortWithinPartitions("symbol", "day").mapInPandas(
        compute_emas, inputs.schema
    )
    return smoothed.select(
        "symbol",
        date_from_unix_date("day").alias("trade_date"),
        *ema_cols,
        sqrt("variance").alias("volatility"),
    )
