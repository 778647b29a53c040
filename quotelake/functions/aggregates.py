"""Aggregate expressions that roll bars up into longer intervals."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by, try_sum


def total_volume() -> Column:
    """Sum ``volume``. Returns null on 64-bit overflow, so extreme values don't fail the job."""
    return try_sum("volume").alias("volume")


def turnover() -> Column:
    """Sum the traded value, using each bar's close as its price."""
    return F.sum(col("close") * col("volume")).alias("turnover")


def ohlcv_aggregates(order_by: Column | str) -> list[Column]:
    """Return the open, high, low, close and volume aggregates, plus a ``bars`` count."""
    return [
        min_by("open", order_by).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", order_by).alias("close"),
        total_volume(),
        count("*").alias("bars"),
    ]
