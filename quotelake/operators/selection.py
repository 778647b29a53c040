"""Filter a run's input by configured scope, latest response and trailing one-year window."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    coalesce,
    col,
    collect_set,
    date_sub,
    explode,
    lit,
)

from quotelake.errors import RunRefused
from quotelake.functions.text import normalize_identifier
from quotelake.scaling.keyed import join_lookup
from quotelake.schemas import WINDOW_DAYS

UNKNOWN_SECTOR = "Unknown"


def union_sources(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def date_array(dates: Sequence[date]) -> Column:
    """Build an array literal of sorted, distinct dates."""
    return array(*(lit(day.isoformat()) for day in sorted(set(dates)))).cast(
        "array<date>"
    )


def in_trailing_window(
    date_col: Column, as_of: Column, days: int = WINDOW_DAYS
) -> Column:
    """Check whether ``date_col`` is between ``as_of - days`` and ``as_of``, inclusive."""
    return date_col.between(date_sub(as_of, days), as_of)


def get_scope_names(scope: DataFrame, key: str) -> DataFrame:
    """Return the distinct normalized identifiers in a manually maintained scope table."""
    return scope.select(normalize_identifier(col(key)).alias(key)).distinct()


def restrict_to_scope(df: DataFrame, scope: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` is in ``scope``, normalizing the join key on both sides."""
    keyed_df = df.withColumn("_name", normalize_identifier(col(key)))
    scope_names = get_scope_names(scope, key).toDF("_name")
    return join_lookup(keyed_df, scope_names, ["_name"], "left_semi").drop("_name")


def get_symbol_sectors(scope: DataFrame) -> DataFrame:
    """Return one sector per configured symbol: the first in sort order, or null if it has none."""
    symbol = normalize_identifier(col("symbol")).alias("symbol")
    return scope.groupBy(symbol).agg(F.min("sector").alias("sector"))


def get_latest_responses(
    responses: DataFrame, scope: DataFrame | None = None
) -> DataFrame:
    """Return the latest response per symbol and ``as_of``, optionally restricted to ``scope``."""
    symbol = normalize_identifier(col("symbol"))
    # Pre-aggregate by the raw symbol to reduce the number of rows joined against the scope.
    requests = responses.groupBy("as_of", "symbol").agg(
        F.max("fetch_id").alias("fetch_id")
    )
    if scope is not None:
        requests = restrict_to_scope(requests, scope, "symbol")
    latest = requests.groupBy("as_of", symbol.alias("_name")).agg(
        F.max("fetch_id").alias("fetch_id")
    )
    keyed_df = responses.withColumn("_name", symbol)
    return join_lookup(keyed_df, latest, latest.columns, "left_semi").drop("_name")


def require_all_symbols(responses: DataFrame, scope: DataFrame) -> None:
    """Raise ``RunRefused`` if any configured symbol has no rows."""
    received = get_scope_names(responses, "symbol")
    missing = get_scope_names(scope, "symbol").join(received, "symbol", "left_anti")
    count, example = missing.agg(F.count("*"), F.min("symbol")).first()
    if count:
        raise RunRefused(
            f"the provider sent nothing for {count} symbol(s), such as {example!r}"
        )


def find_missing_symbols(
    responses: DataFrame, scope: DataFrame, run_dates: Sequence[date]
) -> DataFrame:
    """Return configured symbols with no response per run date, with their ``last_seen`` date."""
    symbol = normalize_identifier(col("symbol")).alias("symbol")
    dates_by_symbol = (
        responses.select("symbol", "as_of")
        .distinct()
        .groupBy(symbol)
        .agg(collect_set("as_of").alias("answered"))
    )
    seen_dates = coalesce("answered", date_array([]))
    return (
        get_scope_names(scope, "symbol")
        .join(dates_by_symbol, "symbol", "left")
        .withColumn("as_of", explode(array_except(date_array(run_dates), seen_dates)))
        .select(
            "as_of",
            "symbol",
            array_max(F.filter(seen_dates, lambda day: day < col("as_of"))).alias(
                "last_seen"
            ),
        )
    )
