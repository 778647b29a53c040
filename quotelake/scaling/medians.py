"""Exact medians for groups of any size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    median,
    when,
    width_bucket,
)

from quotelake.scaling.keyed import join_lookup
from quotelake.workspace import materialize

MAX_VALUES_PER_TASK = 100_000
HISTOGRAM_BINS = 4_096


def exact_medians(
    df: DataFrame, key: str, value_column: str, max_values: int = MAX_VALUES_PER_TASK
) -> DataFrame:
    """Compute the ``median`` and ``count`` of ``value_column`` per key.

    Values must be finite. Scans ``df`` several times.

    Spark's built-in median holds all distinct values of a group in one task. Clamping values to a
    range that contains the middle values does not change the median, so for large groups
    histograms first narrow that range to at most ``max_values`` rows.
    """
    values_df = df.select(key, col(value_column).alias("value"))
    groups_df = values_df.groupBy(key).agg(
        count("*").alias("total"), *_min_max_aggregates()
    )
    large_groups_df = groups_df.filter(col("total") > max_values)
    if not large_groups_df.isEmpty():
        ranges_df = _find_median_ranges(values_df, large_groups_df, key, max_values)
        clamped = least(greatest("value", "low"), "high").alias("value")
        values_df = join_lookup(values_df, ranges_df, [key], "left").select(
            key, clamped
        )
    return values_df.groupBy(key).agg(
        median("value").alias("median"), count("*").alias("count")
    )


def _min_max_aggregates() -> list[Column]:
    return [F.min("value").alias("low"), F.max("value").alias("high")]


def _find_median_ranges(
    values_df: DataFrame, groups_df: DataFrame, key: str, max_values: int
) -> DataFrame:
    """Find a ``low`` to ``high`` range around each group's median that fits in one task."""
    ranges_df = groups_df.withColumns(
        {"below": lit(0).cast("bigint"), "inside": col("total")}
    )
    needs_narrowing = (col("inside") > max_values) & (col("low") < col("high"))
    while True:
        narrowed_df = _narrow_ranges(values_df, ranges_df.filter(needs_narrowing), key)
        ranges_df = materialize(
            ranges_df.filter(~needs_narrowing).unionByName(narrowed_df)
        )
        if ranges_df.filter(needs_narrowing).isEmpty():
            return ranges_df


def _narrow_ranges(values_df: DataFrame, ranges_df: DataFrame, key: str) -> DataFrame:
    """Narrow each range to the histogram bin that contains its group's median."""
    bins_df = (
        join_lookup(values_df, ranges_df, [key])
        .filter(col("value").between(col("low"), col("high")))
        .groupBy(
            key,
            "total",
            "below",
            width_bucket("value", "low", "high", lit(HISTOGRAM_BINS)).alias("bin"),
        )
        .agg(count("*").alias("inside"), *_min_max_aggregates())
    )
    cumulative_count = col("below") + F.sum("inside").over(
        Window.partitionBy(key).orderBy("bin")
    )
    median_position = col("total") / 2
    median_bins_df = bins_df.withColumn(
        "below", cumulative_count - col("inside")
    ).filter(median_position.between(col("below"), col("below") + col("inside")))

    # Two bins remain when the middle values are the lower bin's max and the upper bin's min.
    spans_two_bins = count("*") == 2
    return median_bins_df.groupBy(key, "total").agg(
        when(spans_two_bins, F.min("high")).otherwise(F.min("low")).alias("low"),
        when(spans_two_bins, F.max("low")).otherwise(F.max("high")).alias("high"),
        F.min("below").alias("below"),
        when(spans_two_bins, 0).otherwise(F.sum("inside")).alias("inside"),
    )
