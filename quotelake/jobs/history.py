"""Persistent tables used by analyses: the price history and the revision history."""

from collections.abc import Iterator, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, quarter, struct, year

from quotelake.errors import RunRefused
from quotelake.operators.observations import OBSERVATION_KEY
from quotelake.operators.price_history import (
    BAR_KEY,
    VERSION_ORDER,
    to_history_rows,
    merge_history,
)
from quotelake.operators.revisions import (
    extract_observation_snapshots,
    merge_revision_history,
)
from quotelake.scaling.calendar import collect_distinct_periods
from quotelake.schemas import BAR_VALUES, PRICE_RECORD_SCHEMA, Schema
from quotelake.sinks.merged import MergedTable
from quotelake.workspace import new_temp_path

PRICE_HISTORY_SCHEMA: Schema = {
    "symbol": "string",
    "trade_date": "date",
    "event_id": "string",
    "event_time": "timestamp",
    **{name: PRICE_RECORD_SCHEMA[name] for name in BAR_VALUES},
    "first_as_of": "date",
    "as_of": "date",
    "fetch_id": "bigint",
    "row_no": "bigint",
    "quarter": "int",
}

SERIES_HISTORY_SCHEMA: Schema = {
    "series_id": "string",
    "observation_date": "date",
    "known_from": "date",
    "known_to": "date",
    "value": "double",
    "quarter": "int",
}


def price_history_table(spark: SparkSession, path: str) -> MergedTable:
    """Return the table holding the latest version of each daily bar and its source response."""
    return MergedTable(spark, path, PRICE_HISTORY_SCHEMA, "quarter")


def series_history_table(spark: SparkSession, path: str) -> MergedTable:
    """Return the table holding every version of each observation and its validity interval."""
    return MergedTable(spark, path, SERIES_HISTORY_SCHEMA, "quarter")


def load_daily_bars(table: MergedTable, records: DataFrame) -> None:
    """Upsert daily price records into the price history, with one commit per ``as_of``.

    Dates can be reloaded and can arrive in any order. Only changed quarters are rewritten. Files
    written for one date and superseded by a later date in the same call are cleaned up.
    """

    def version_key(alias: str) -> Column:
        return struct(*(f"{alias}.{name}" for name in VERSION_ORDER))

    is_superseded = (version_key("old") >= version_key("new")) & (
        col("old.first_as_of") <= col("new.as_of")
    )
    for as_of, batch, quarters in _iter_daily_loads(
        to_history_rows(records), "trade_date"
    ):
        # A date later than all loaded dates updates every bar it contains, so skip the comparison.
        if str(as_of) <= max(table.commit.labels, default=""):
            batch, quarters = _filter_changed_partitions(
                batch, table.read(quarters), BAR_KEY, is_superseded
            )
        table.merge(batch, quarters, merge_history, label=str(as_of))
    table.expire()


def load_series_documents(table: MergedTable, documents: DataFrame) -> None:
    """Merge dated documents into the revision history, with one commit per ``as_of``.

    Dates can be merged again. A new date must be later than all merged dates, because the history
    does not record which dates confirmed an unchanged value. Only quarters with a new version are
    rewritten. Files written and then superseded within this call are cleaned up.
    """

    def merge(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        return merge_revision_history(stored, incoming).select(
            "*", _quarter_partition("observation_date")
        )

    in_validity_interval = col("new.as_of").between(
        col("old.known_from"), col("old.known_to")
    )
    is_unchanged = in_validity_interval & col("new.value").eqNullSafe(col("old.value"))
    for as_of, batch, quarters in _iter_daily_loads(
        extract_observation_snapshots(documents), "observation_date"
    ):
        merged_dates = table.commit.labels
        if (
            merged_dates
            and str(as_of) < merged_dates[-1]
            and str(as_of) not in merged_dates
        ):
            raise RunRefused(
                f"cannot merge {as_of} into a history that has reached {merged_dates[-1]}"
            )
        batch, quarters = _filter_changed_partitions(
            batch, table.read(quarters), OBSERVATION_KEY, is_unchanged
        )
        table.merge(batch, quarters, merge, label=str(as_of))
    table.expire()


def _quarter_partition(date_column: str) -> Column:
    """Return the quarter partition value for a date, e.g. 20263 for Q3 2026."""
    return (year(date_column) * 10 + quarter(date_column)).alias("quarter")


def _filter_changed_partitions(
    incoming: DataFrame,
    stored: DataFrame,
    join_keys: Sequence[str],
    noop_condition: Column,
) -> tuple[DataFrame, list[int]]:
    """Return the incoming rows in quarters that have changes, and the list of those quarters.

    ``noop_condition`` compares the ``new`` and ``old`` aliases and is true when an incoming row
    would leave the stored row unchanged.
    """
    key_conditions = [col(f"new.{name}") == col(f"old.{name}") for name in join_keys]
    changes = incoming.alias("new").join(
        stored.alias("old"), [*key_conditions, noop_condition], "anti"
    )
    quarters = collect_distinct_periods(changes, "quarter")
    return incoming.filter(col("quarter").isin(quarters)), quarters


def _iter_daily_loads(
    df: DataFrame, date_column: str
) -> Iterator[tuple[date, DataFrame, list[int]]]:
    """Yield each ``as_of`` in order, with its rows and the quarter partitions they affect.

    The rows are computed once and staged partitioned by ``as_of``, so each load reads only its
    own partition.
    """
    spark = df.sparkSession
    df = df.select("*", _quarter_partition(date_column))
    staging_path = new_temp_path(spark, "loads")
    df.write.partitionBy("as_of").parquet(staging_path)
    staged = spark.read.schema(df.schema).parquet(staging_path)
    quarters_by_date = staged.groupBy("as_of").agg(collect_set("quarter"))
    for as_of, quarters in sorted(quarters_by_date.collect()):
        yield as_of, staged.filter(col("as_of") == as_of), quarters
