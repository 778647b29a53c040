"""Helpers for tables with one row per day.

The years 0001 to 9999 contain fewer than four million days, regardless of the number of symbols.
That bound makes these the only tables that are always safe to collect or broadcast.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    sequence,
    unix_date,
    when,
)

# Days are numbered from 0001-01-01; every day number fits in this many bits.
_DAY_BITS = 22


def collect_distinct_periods(df: DataFrame, column: str) -> list:
    """Collect a column's distinct dates, day numbers or hour numbers into a sorted list."""
    return sorted(period for (period,) in df.select(column).distinct().collect())


def join_by_day(
    df: DataFrame, daily_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Broadcast join a per-day lookup table to avoid shuffling ``df``."""
    return df.join(broadcast(daily_df), join_key, how)


def max_over_active_intervals(
    days_df: DataFrame,
    intervals_df: DataFrame,
    key: str,
    first: Column,
    last: Column,
    value: Column,
) -> DataFrame:
    """Return the maximum ``value`` per day and key over the intervals that contain the day.

    ``days_df`` has a single date column. Intervals run from ``first`` to ``last``, inclusive. The
    result has the day, the key and ``greatest``; days outside all of a key's intervals are omitted.

    A range join would match each day to every interval that contains it. Instead, each interval is
    split into aligned blocks of 1, 2, 4, ... days, at most two of each size. The maximum is
    pre-aggregated per block, and each day is joined to its one enclosing block of each size.
    """
    block_bits = explode(sequence(lit(0), lit(_DAY_BITS))).alias("bits")

    def get_block_index(day_number: Column) -> Column:
        return call_function("shiftright", day_number, col("bits"))

    # Find the blocks of each size that are fully inside the interval. Only an odd first block and
    # an even last block are kept; the rest merge pairwise into blocks of the next size.
    first_block = get_block_index(_day_number(first) - 1) + 1
    last_block = get_block_index(_day_number(last) + 1) - 1
    unpaired_blocks = array(
        when(first_block % 2 == 1, first_block), when(last_block % 2 == 0, last_block)
    )
    blocks_df = (
        intervals_df.select("*", block_bits)
        .filter(first_block <= last_block)
        .select(
            key,
            "bits",
            value.alias("greatest"),
            explode(unpaired_blocks).alias("block"),
        )
        .filter(col("block").isNotNull())
        .groupBy(key, "bits", "block")
        .agg(F.max("greatest").alias("greatest"))
    )

    (date_column,) = days_df.columns
    return (
        days_df.select(date_column, block_bits)
        .withColumn("block", get_block_index(_day_number(col(date_column))))
        .join(blocks_df, ["bits", "block"])
        .groupBy(date_column, key)
        .agg(F.max("greatest").alias("greatest"))
    )


def _day_number(day: Column) -> Column:
    return unix_date(day) + (date(1970, 1, 1) - date.min).days
