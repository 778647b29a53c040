"""Per-key row selection and joins that avoid sending a hot key to a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull, lit, pmod, struct, when, xxhash64

SALTS = 4_096


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the first row per key by ``order_by`` (nulls first), plus any extra ``aggregates``.

    Partial aggregation means each task emits one row per key, however many duplicates it reads.
    Ties are broken by the remaining columns, so the result is deterministic.
    """
    return _select_per_key(rows, keys, order_by, F.min, aggregates)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the last row per key by ``order_by``; otherwise like :func:`first_per_key`."""
    return _select_per_key(rows, keys, order_by, F.max, aggregates)


def _select_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
    aggregates: Sequence[Column],
) -> DataFrame:
    other_columns = [name for name in rows.columns if name not in (*keys, *order_by)]
    aggregated_df = rows.groupBy(*keys).agg(
        *aggregates, agg_func(struct(*order_by, *other_columns)).alias("_row")
    )
    row_exprs = [
        f"`{name}`" if name in keys else f"_row.`{name}`" for name in rows.columns
    ]
    return aggregated_df.selectExpr(*row_exprs, *aggregated_df.columns[len(keys) : -1])


def flag_first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Add a boolean column ``name`` that flags the first row per key by ``order_by``.

    Rows are ranked within salted partitions first, so only the first row of each partition is
    shuffled to a single task for the key's final ranking.
    """
    salted_window = Window.partitionBy(*keys, "_salt").orderBy(*order_by)
    is_first = F.row_number().over(salted_window) == 1
    return (
        rows.withColumn("_salt", pmod(xxhash64(*order_by), lit(SALTS)))
        .withColumn("_salt", when(~is_first, col("_salt")))
        .withColumn(name, isnull("_salt") & is_first)
        .drop("_salt")
    )


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order_by``, ranked from 1 in ``rank_column``.

    Spark limits each task to ``limit`` rows per key before the shuffle, as long as ``limit``
    does not exceed ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000).
    """
    if limit < 1:
        raise ValueError(f"cannot keep {limit} rows per key; the least is 1")
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_column, row_number).filter(col(rank_column) <= limit)


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], limit: int
) -> DataFrame:
    """Return the last ``limit`` rows per key by ``order_by``; ``recency`` is 1 for the latest."""
    return top_per_key(rows, keys, [desc(name) for name in order_by], limit, "recency")


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to a lookup table with about one row per join key.

    Spark broadcasts ``lookup_df`` only if it is small enough. Otherwise adaptive query execution
    splits skewed partitions, unless the join shares its shuffle with an upstream or downstream
    aggregate on the same keys. Null-safe equality prevents that by partitioning on derived values.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())
