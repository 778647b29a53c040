"""Running aggregates over ordered groups that are too large for one window partition."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
)

from quotelake.workspace import materialize


@dataclass(frozen=True)
class RunningAggregate:
    """An associative aggregate of ``value``, with a function to combine two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    empty: int | None = None


def running_sum(value: Column) -> RunningAggregate:
    """Define a running sum of ``value``, which must not be null."""
    return RunningAggregate(value, F.sum, lambda acc, x: acc + x, empty=0)


def running_min(value: Column) -> RunningAggregate:
    """Define a running minimum that ignores nulls."""
    return RunningAggregate(value, F.min, least)


def running_max(value: Column) -> RunningAggregate:
    """Define a running maximum that ignores nulls."""
    return RunningAggregate(value, F.max, greatest)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    bucket_expr: Column,
    order_by: Sequence[Column | str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per key, ordered by ``bucket_expr`` and then ``order_by``.

    The window frame includes rows tied with the current row. ``bucket_expr`` splits each key into
    consecutive buckets, such as minutes. Each bucket is scanned independently and seeded with the
    aggregate of the preceding buckets, so the per-key window sees only one row per bucket.
    Keys must not be null.
    """
    bucket_keys = [*keys, "_stretch"]
    rows = rows.withColumn("_stretch", bucket_expr)

    key_window = Window.partitionBy(*keys).orderBy("_stretch")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    seed_columns = {name: f"_opening_{name}" for name in aggregates}
    seeds_df = rows.groupBy(*bucket_keys).agg(
        *(
            coalesce(
                spec.aggregate(spec.aggregate(spec.value)).over(preceding_window),
                lit(spec.empty),
            ).alias(seed_columns[name])
            for name, spec in aggregates.items()
        )
    )

    bucket_window = Window.partitionBy(*bucket_keys).orderBy(*order_by)
    running_columns = {
        name: spec.combine(
            col(seed_columns[name]), spec.aggregate(spec.value).over(bucket_window)
        )
        for name, spec in aggregates.items()
    }
    return (
        rows.join(seeds_df, bucket_keys)
        .withColumns(running_columns)
        .drop("_stretch", *seed_columns.values())
    )


def with_global_row_number(
    rows: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a 1-based global row number using a parallel sort. ``order_by`` must have no ties."""
    partitioned_df = rows.repartitionByRange(*order_by).withColumn(
        "_range", spark_partition_id()
    )
    # Range boundaries are sampled, so materialize to keep them stable across both reads.
    numbered_df = with_running_aggregates(
        materialize(partitioned_df),
        [],
        col("_range"),
        order_by,
        **{name: running_sum(lit(1))},
    )
    return numbered_df.drop("_range")
