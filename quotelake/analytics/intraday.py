"""Intraday metrics over the streamed bars, which are unique by event id.

The number of bars per symbol per day is unbounded, so no step here sorts a symbol or a session
of unknown size in a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lead,
    lit,
    log,
    max_by,
    row_number,
    sequence,
    struct,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
)

from quotelake.functions.aggregates import ohlcv_aggregates, total_volume, turnover
from quotelake.functions.text import is_finite, normalize_identifier
from quotelake.functions.times import (
    HOUR,
    MINUTE,
    exchange_seconds,
    floor_time,
    period_number,
    add_seconds,
)
from quotelake.operators.selection import UNKNOWN_SECTOR, get_symbol_sectors
from quotelake.scaling.keyed import join_lookup
from quotelake.scaling.medians import exact_medians
from quotelake.scaling.running import running_sum, with_running_aggregates
from quotelake.schemas import BAR_SECONDS
from quotelake.workspace import broadcast_if_small, materialize

# Trading session bounds, in seconds after midnight in the exchange's time zone.
SESSION_OPEN_SECONDS = 9 * HOUR + 30 * MINUTE
SESSION_CLOSE_SECONDS = 16 * HOUR
SESSION_SLOTS = (SESSION_CLOSE_SECONDS - SESSION_OPEN_SECONDS) // BAR_SECONDS

MAX_SESSION_BARS = 500_000


def fill_intraday_grid(bars: DataFrame) -> DataFrame:
    """Return one row for every five-minute slot of each session in which a symbol traded.

    Empty slots get zero bars and zero volume, and the close is forward-filled within the session.
    """
    since_open = col("since_open")
    session_keys = ["symbol", "opened"]
    traded_slots = (
        bars.withColumn(
            "since_open", exchange_seconds(col("event_time")) - SESSION_OPEN_SECONDS
        )
        .filter(since_open.between(0, SESSION_CLOSE_SECONDS - SESSION_OPEN_SECONDS - 1))
        .groupBy(
            "symbol",
            (unix_seconds("event_time") - since_open).alias("opened"),
            (since_open / BAR_SECONDS).cast("int").alias("slot"),
        )
        .agg(
            count("*").alias("bars"),
            total_volume(),
            max_by("close", struct("event_time", "event_id")).alias("close"),
        )
    )

    # Each traded slot fills the gap up to the next one. The first also fills the gap from the open.
    session_window = Window.partitionBy(*session_keys).orderBy("slot")
    slot, filled_slot = col("slot"), col("filled")
    fill_range = sequence(
        when(row_number().over(session_window) == 1, 0).otherwise(slot),
        lead(slot, default=SESSION_SLOTS).over(session_window) - 1,
    )
    return (
        traded_slots.withColumn("reach", fill_range)
        .withColumn("filled", explode("reach"))
        .select(
            "symbol",
            timestamp_seconds(col("opened") + filled_slot * BAR_SECONDS).alias(
                "slot_start"
            ),
            when(filled_slot == slot, col("bars")).otherwise(0).alias("bars"),
            when(filled_slot == slot, col("volume")).otherwise(0).alias("volume"),
            when(filled_slot >= slot, col("close")).alias("close"),
        )
    )


def session_vwap(
    bars: DataFrame, max_session_bars: int = MAX_SESSION_BARS
) -> DataFrame:
    """Compute each bar's running typical-price VWAP and cumulative volume, per symbol and day.

    Sessions with more than ``max_session_bars`` bars are too large for one window partition. They
    are pre-aggregated by timestamp and accumulated in one-minute buckets, with the same result.
    """
    session_keys = ["symbol", "event_date"]
    time_keys = ["symbol", "event_date", "event_time"]
    typical_price = (col("high") + col("low") + col("close")) / 3
    measures = {
        "shares": col("volume").cast("decimal(20, 0)"),
        "traded_value": typical_price * col("volume"),
    }
    bars = materialize(
        bars.withColumns(measures).select("event_id", *time_keys, *measures)
    )

    def accumulate_by_window(df: DataFrame) -> DataFrame:
        session_window = Window.partitionBy(*session_keys).orderBy("event_time")
        return df.withColumns(
            {name: F.sum(name).over(session_window) for name in measures}
        )

    def accumulate_by_minute(df: DataFrame) -> DataFrame:
        sums = df.groupBy(*time_keys).agg(
            *(F.sum(name).alias(name) for name in measures)
        )
        totals = {name: running_sum(col(name)) for name in measures}
        minute = period_number(col("event_time"), MINUTE)
        accumulated = with_running_aggregates(
            sums, session_keys, minute, ["event_time"], **totals
        )
        return join_lookup(df.drop(*measures), accumulated, time_keys)

    hot_keys = (
        bars.groupBy(*session_keys).count().filter(col("count") > max_session_bars)
    )
    if hot_keys.isEmpty():
        running_totals = accumulate_by_window(bars)
    else:
        hot_keys = broadcast_if_small(hot_keys)
        small, large = (
            join_lookup(bars, hot_keys, session_keys, how) for how in ("anti", "semi")
        )
        running_totals = accumulate_by_window(small).unionByName(
            accumulate_by_minute(large)
        )
    return running_totals.select(
        "event_id",
        "symbol",
        "event_time",
        col("shares").try_cast("bigint").alias("session_volume"),
        try_divide("traded_value", col("shares").cast("double")).alias("vwap"),
    )


def detect_price_spikes(
    bars: DataFrame, min_score: float = 10, min_bars: int = 20
) -> DataFrame:
    """Return the bars whose open-to-close log return is an outlier for their symbol.

    ``score`` is the distance from the median return in median absolute deviations (MAD), a
    measure that the spikes themselves cannot inflate.
    """
    log_return = log(col("close") / col("open")).alias("move")
    returns = materialize(
        bars.select("event_id", "symbol", "event_time", log_return).filter(
            is_finite(col("move"))
        )
    )
    medians = exact_medians(returns, "symbol", "move").filter(col("count") >= min_bars)
    deviations = materialize(
        join_lookup(returns, medians, ["symbol"]).select(
            *returns.columns, F.abs(col("move") - col("median")).alias("distance")
        )
    )
    median_deviations = exact_medians(deviations, "symbol", "distance")
    return (
        join_lookup(deviations, median_deviations, ["symbol"])
        .select(*returns.columns, try_divide("distance", "median").alias("score"))
        .filter(col("score") > min_score)
    )


def hourly_bars(bars: DataFrame) -> DataFrame:
    """Aggregate each symbol's bars by UTC hour."""
    hour = floor_time(col("event_time"), HOUR).alias("hour_start")
    return bars.groupBy("symbol", hour).agg(
        *ohlcv_aggregates(struct("event_time", "event_id"))
    )


def sector_turnover(
    bars: DataFrame, scope: DataFrame, seconds: int = 30 * MINUTE
) -> DataFrame:
    """Total bars, volume and turnover per sector and window. Unmapped symbols count as unknown."""
    normalized = bars.withColumn("symbol", normalize_identifier(col("symbol")))
    return (
        join_lookup(normalized, get_symbol_sectors(scope), ["symbol"], "left")
        .groupBy(
            coalesce("sector", lit(UNKNOWN_SECTOR)).alias("sector"),
            floor_time(col("event_time"), seconds).alias("window_start"),
        )
        .agg(count("*").alias("bars"), total_volume(), turnover())
    )


def price_jumps(bars: DataFrame, min_change: float = 0.02) -> DataFrame:
    """Find pairs of a symbol's bars, five minutes apart, whose close moves by over ``min_change``.

    Many event ids can share a symbol and timestamp. To limit join fan-out, timestamps are first
    compared by their min and max close, and only bars certain to be part of a jump are joined.
    """

    def relative_change(close: str, previous: str) -> Column:
        return col(close) / col(previous) - 1

    def has_jump(low: str, high: str, previous_low: str, previous_high: str) -> Column:
        has_upward_jump = relative_change(high, previous_low) > min_change
        return has_upward_jump | (relative_change(low, previous_high) < -min_change)

    def lag_one_bar(df: DataFrame, **aliases: str) -> DataFrame:
        time = add_seconds(col("event_time"), BAR_SECONDS).alias("event_time")
        return df.select(
            "symbol", time, *(col(old).alias(new) for new, old in aliases.items())
        )

    keys = ["symbol", "event_time"]
    ranges = bars.groupBy(*keys).agg(
        F.min("close").alias("least"), F.max("close").alias("most")
    )
    jump_ranges = ranges.join(
        lag_one_bar(ranges, was_least="least", was_most="most"), keys
    ).filter(has_jump("least", "most", "was_least", "was_most"))

    later = join_lookup(bars.select(*keys, "event_id", "close"), jump_ranges, keys)
    earlier = join_lookup(
        lag_one_bar(bars, previous_id="event_id", previous_close="close"),
        jump_ranges,
        keys,
    )
    return (
        later.filter(has_jump("close", "close", "was_least", "was_most"))
        .select(*keys, "event_id", "close")
        .join(
            earlier.filter(
                has_jump("least", "most", "previous_close", "previous_close")
            ),
            keys,
        )
        .select(
            "event_id",
            "previous_id",
            *keys,
            "previous_close",
            "close",
            relative_change("close", "previous_close").alias("price_change"),
        )
        .filter(F.abs("price_change") > min_change)
    )
