"""Build a single price history from overlapping daily responses and track changes between runs.

Responses are first deduplicated to one row per symbol and day. After that, a symbol has at most
one row per calendar day however often it was fetched, so window partitions by symbol stay small.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    isnotnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    try_divide,
    unix_date,
    when,
)

from quotelake.functions.identity import event_id
from quotelake.operators.selection import get_latest_responses
from quotelake.scaling.calendar import collect_distinct_periods, join_by_day
from quotelake.scaling.keyed import last_per_key
from quotelake.schemas import BAR_VALUES, DAILY, RESPONSE_ORDER
from quotelake.workspace import materialize, create_small_df

BAR_KEY = ("symbol", "trade_date")

# For each symbol and day, the row that sorts last by these columns is the current version.
VERSION_ORDER = ("as_of", *RESPONSE_ORDER)


def build_daily_history(records: DataFrame, *value_columns: str) -> DataFrame:
    """Return the latest bar per symbol and day, with ``value_columns`` (default: ``BAR_VALUES``)."""
    candidates = records.select(
        *BAR_KEY, *VERSION_ORDER, *(value_columns or BAR_VALUES)
    )
    return last_per_key(candidates, BAR_KEY, VERSION_ORDER).drop(*VERSION_ORDER)


def to_history_rows(records: DataFrame) -> DataFrame:
    """Project daily price records to the schema that :func:`merge_history` expects."""
    return records.select(
        *BAR_KEY,
        *VERSION_ORDER,
        "event_time",
        *BAR_VALUES,
        col("as_of").alias("first_as_of"),
    )


def merge_history(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming bars into the stored history by symbol and trade date.

    Each stored bar records which response it came from, so the merge is idempotent and
    order-independent.
    """
    combined = stored.select(*incoming.columns).unionByName(incoming)
    merged = last_per_key(
        combined, BAR_KEY, VERSION_ORDER, F.min("first_as_of").alias("earliest")
    )
    return merged.withColumns(
        {
            "first_as_of": col("earliest"),
            "event_id": event_id(col("symbol"), lit(DAILY), col("event_time")),
        }
    ).drop("earliest")


def build_daily_bar_versions(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each bar, with run dates as ``valid_from`` and ``valid_to``."""
    candidates = records.select(*BAR_KEY, *VERSION_ORDER, *BAR_VALUES)
    latest_per_run = last_per_key(candidates, [*BAR_KEY, "as_of"], RESPONSE_ORDER)

    bar_window = Window.partitionBy(*BAR_KEY).orderBy("as_of")
    values = struct(*BAR_VALUES)
    flagged = latest_per_run.withColumn(
        "repeats", values.eqNullSafe(lag(values).over(bar_window))
    )
    return flagged.filter(~col("repeats")).select(
        *BAR_KEY,
        row_number().over(bar_window).alias("version"),
        *BAR_VALUES,
        col("as_of").alias("valid_from"),
        lead("as_of").over(bar_window).alias("valid_to"),
    )


def diff_snapshots(records: DataFrame) -> DataFrame:
    """Count each symbol's added, removed, changed and unchanged bars between consecutive runs."""
    candidates = records.select("symbol", "event_time", *VERSION_ORDER, *BAR_VALUES)
    snapshots = get_latest_responses(
        last_per_key(candidates, ["symbol", "event_time", "as_of"], RESPONSE_ORDER)
    )

    # Aggregate the bars in one pass to a few counts per symbol and run; later steps use only those.
    bar_window = Window.partitionBy("symbol", "event_time").orderBy("as_of")
    values = struct(*BAR_VALUES)
    comparisons = snapshots.select(
        "symbol",
        "as_of",
        lag("as_of").over(bar_window).alias("last_seen"),
        values.eqNullSafe(lag(values).over(bar_window)).alias("same"),
    )
    counts = materialize(
        comparisons.groupBy(*comparisons.columns).agg(count("*").alias("bars"))
    )

    run_dates = collect_distinct_periods(counts, "as_of")
    run_pairs = create_small_df(
        records.sparkSession,
        [
            (day, newer, older)
            for older, newer in zip(run_dates, run_dates[1:])
            for day in (older, newer)
        ],
        {"as_of": "date", "newer": "date", "older": "date"},
    )

    def count_bars(condition: Column) -> Column:
        return F.sum(when(condition, col("bars")).otherwise(0))

    in_newer = col("as_of") == col("newer")
    in_both = in_newer & (col("last_seen") == col("older"))
    return (
        join_by_day(counts, run_pairs, "as_of")
        .groupBy("newer", "symbol", "older")
        .agg(
            (count_bars(in_newer) - count_bars(in_both)).alias("added"),
            (count_bars(~in_newer) - count_bars(in_both)).alias("removed"),
            count_bars(in_both & ~col("same")).alias("changed"),
            count_bars(in_both & col("same")).alias("unchanged"),
        )
        .withColumnsRenamed({"newer": "as_of", "older": "previous_as_of"})
    )


def find_missing_trading_days(bars: DataFrame) -> DataFrame:
    """Find gaps of consecutive missing trading days between each symbol's bars.

    A trading day is a day on which any symbol has a bar, so no holiday calendar is needed.
    """
    symbol_days = materialize(
        bars.select("symbol", unix_date("trade_date").alias("day")).distinct()
    )
    days = collect_distinct_periods(symbol_days, "day")
    calendar = create_small_df(
        bars.sparkSession,
        zip(days, range(len(days)), [None, *days], [*days[1:], None]),
        {"day": "int", "number": "bigint", "day_before": "int", "day_after": "int"},
    )
    symbol_window = Window.partitionBy("symbol").orderBy("day")
    return (
        join_by_day(symbol_days, calendar, "day")
        .select(
            "symbol",
            date_from_unix_date(lag("day_after").over(symbol_window)).alias(
                "first_missing"
            ),
            date_from_unix_date("day_before").alias("last_missing"),
            (col("number") - lag("number").over(symbol_window) - 1).alias(
                "missing_days"
            ),
        )
        .filter(col("missing_days") > 0)
    )


def detect_adjustment_events(
    records: DataFrame,
    min_change: float = 0.001,
    dividend_range: tuple[float, float] = (0.8, 1.2),
) -> DataFrame:
    """Detect dividends and splits from changes in the adjustment factor (adjusted / raw close).

    Only each symbol's latest response is used, since every response is adjusted as of its own
    date. A ratio of consecutive factors outside ``dividend_range`` is classified as a split.
    """
    candidates = records.select(
        *BAR_KEY,
        *RESPONSE_ORDER,
        (col("adjusted_close") / col("close")).alias("factor"),
    )
    symbol_window = Window.partitionBy("symbol")
    ordered_window = symbol_window.orderBy("trade_date")
    ratio = col("ratio")
    return (
        last_per_key(candidates, BAR_KEY, RESPONSE_ORDER)
        .withColumn("newest", F.max("fetch_id").over(symbol_window))
        .filter((col("fetch_id") == col("newest")) & isnotnull("factor"))
        .select(
            *BAR_KEY,
            lag("trade_date").over(ordered_window).alias("previous_date"),
            try_divide("factor", lag("factor").over(ordered_window)).alias("ratio"),
        )
        .filter(F.abs(ratio - 1) > min_change)
        .withColumn(
            "kind", when(ratio.between(*dividend_range), "DIVIDEND").otherwise("SPLIT")
        )
    )
