"""A symbol's returns as one sparse vector over the calendar, for linear algebra inside tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    size,
    stddev_samp,
    struct,
    unix_date,
)

from quotelake.functions.text import is_finite

Vectors = pa.Table | pa.RecordBatch


def standardize_returns(returns: DataFrame, min_days: int) -> DataFrame:
    """Per symbol, its ``days`` since 1970 and its ``scores`` on them, with mean 0 and deviation 1.

    Symbols with too few returns, or with the same one throughout, are left out. The arrays are
    bounded by the calendar.
    """
    symbol = Window.partitionBy("symbol")
    change = col("simple_return")
    spread = col("spread")
    return (
        returns.withColumns(
            {
                "mean": avg(change).over(symbol),
                "spread": stddev_samp(change).over(symbol),
            }
        )
        .filter((spread > 0) & is_finite(spread))
        .groupBy("symbol")
        .agg(
            collect_list(
                struct(
                    unix_date("trade_date").alias("day"),
                    ((change - col("mean")) / spread).alias("score"),
                )
            ).alias("points")
        )
        .filter(size("points") >= min_days)
        .select(
            "symbol",
            col("points.day").alias("days"),
            col("points.score").alias("scores"),
        )
    )


def get_distinct_days(vectors: Vectors) -> np.ndarray:
    """The sorted days on which any of the vectors has a score."""
    return np.unique(pc.list_flatten(vectors["days"]).to_numpy())


def as_matrix(vectors: Vectors, calendar: np.ndarray, absent: float) -> np.ndarray:
    """A row per vector and a column per day of a sorted calendar that holds all their days."""
    lengths = pc.list_value_length(vectors["days"]).to_numpy()
    rows = np.repeat(np.arange(len(vectors)), lengths)
    columns = np.searchsorted(calendar, pc.list_flatten(vectors["days"]).to_numpy())
    matrix = np.full((len(vectors), len(calendar)), absent)
    matrix[rows, columns] = pc.list_flatten(vectors["scores"]).to_numpy()
    return matrix
