"""Incrementally maintained views that stay exact with late or out-of-order messages.

Each micro-batch writes only the rows it changes. Writes are idempotent, so a restart from the
checkpoint neither loses nor duplicates results.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, sequence, timestamp_seconds
from pyspark.sql.streaming import StreamingQuery

from quotelake.functions.times import DAY, HOUR, period_number
from quotelake.scaling.keyed import join_lookup
from quotelake.sinks.layered import LayeredTable
from quotelake.streaming.control import (
    DEFAULT_TRIGGER,
    DRAIN,
    start_foreach_batch_query,
    supervise_queries,
)
from quotelake.workspace import run_concurrently


@dataclass(frozen=True)
class TimePartitioning:
    """Partitions a view's tables by UTC period, numbered from the Unix epoch."""

    column: str
    seconds: int

    def of(self, timestamp: Column | str) -> Column:
        """Return the partition column for a timestamp."""
        timestamp = col(timestamp) if isinstance(timestamp, str) else timestamp
        return period_number(timestamp, self.seconds).cast("int").alias(self.column)


# Daily partitions mean fewer files, which suits drain runs. Hourly ones mean smaller live scans.
DAYS = TimePartitioning("day", DAY)
HOURS = TimePartitioning("hour", HOUR)


@dataclass(frozen=True)
class LiveView:
    """A stream of ``updates``, with callbacks to ``store`` a micro-batch and ``read`` the view."""

    root: str
    updates: DataFrame
    store: Callable[[DataFrame], object]
    read: Callable[[], DataFrame]

    def start(self, trigger: str = DEFAULT_TRIGGER) -> StreamingQuery:
        """Start a query named after the view's root, or resume it from the checkpoint there."""
        return start_foreach_batch_query(
            self.updates,
            lambda batch_df, _batch_id: self.store(batch_df),
            f"{self.root}/checkpoint",
            trigger,
            name=f"view at {self.root}",
            mode="update",
        )

    def run(self, trigger: str = DRAIN) -> DataFrame:
        """Run until the stream is drained or stopped, then return the view's current rows."""
        supervise_queries([self.start(trigger)], trigger)
        return self.read()


def get_state_table(
    rows: DataFrame, path: str, partition_column: str, key_columns: Sequence[str]
) -> LayeredTable:
    """Return the state table at ``path``, using the schema of ``rows``."""
    return LayeredTable(
        rows.sparkSession, path, dict(rows.dtypes), partition_column, key_columns
    )


def read_current_rows(table: LayeredTable) -> DataFrame:
    """Read the latest snapshot, whichever process wrote it, without the partition column."""
    return table.reopened().read().drop(table.layers.partition)


@dataclass(frozen=True)
class TimeSeriesKey:
    """The key columns and timestamp column of a dataset."""

    key: Sequence[str]
    time: str


@dataclass(frozen=True)
class Derivation:
    """Defines how results are computed from stored rows.

    Rows and results are bucketed by ``group`` and time slot, whose length must evenly divide an
    hour. A result depends on the rows in its own bucket, and optionally on those in the previous
    slot (``reach`` -1) or the next (``reach`` 1).
    """

    compute: Callable[[DataFrame], DataFrame]
    results: TimeSeriesKey
    group: Sequence[str]
    slot_seconds: int
    reach: int = 0


class DerivedTable:
    """Stores source rows and their results. An update recomputes only the affected buckets."""

    def __init__(
        self,
        template_df: DataFrame,
        rows: TimeSeriesKey,
        root: str,
        rule: Derivation,
        periods: TimePartitioning,
    ) -> None:
        self._time = rows.time
        self._rule = rule
        self._periods = periods
        self._rows = self._table(template_df, rows, f"{root}/rows")
        results = rule.compute(self._rows.layers.read([]).select(*template_df.columns))
        self._results = self._table(results, rule.results, f"{root}/results")

    def update(self, added: DataFrame, removed: DataFrame | None = None) -> None:
        """Apply changes to the stored rows and refresh results. Reads each input several times."""
        added = self._placed(added, self._time)
        removed = (
            added.limit(0) if removed is None else self._placed(removed, self._time)
        )
        changed_keys = added.select(*self._rows.key).union(
            removed.select(*self._rows.key)
        )

        stale_buckets = self._cells(changed_keys, -self._rule.reach)
        existing_rows = self._rows.matching(
            self._cells(stale_buckets, self._rule.reach)
        )
        rows = existing_rows.join(changed_keys, self._rows.key, "anti").unionByName(
            added
        )
        recomputed = self._placed(self._rule.compute(rows), self._rule.results.time)
        if self._rule.reach:
            recomputed = join_lookup(
                recomputed, stale_buckets.distinct(), stale_buckets.columns, "left_semi"
            )
        run_concurrently(
            added.sparkSession,
            lambda: self._rows.exchange(removed, added),
            lambda: self._results.exchange(
                self._results.matching(stale_buckets), recomputed
            ),
        )

    def read(self) -> DataFrame:
        """Read the current results."""
        return read_current_rows(self._results).drop("slot")

    def _table(
        self, template_df: DataFrame, row_key: TimeSeriesKey, path: str
    ) -> LayeredTable:
        key_columns = dict.fromkeys((*self._rule.group, "slot", *row_key.key))
        return get_state_table(
            self._placed(template_df, row_key.time),
            path,
            self._periods.column,
            list(key_columns),
        )

    def _placed(self, rows: DataFrame, time_column: str) -> DataFrame:
        slot = period_number(col(time_column), self._rule.slot_seconds).cast("bigint")
        return rows.withColumns(
            {"slot": slot, self._periods.column: self._periods.of(time_column)}
        )

    def _cells(self, rows: DataFrame, slot_offset: int) -> DataFrame:
        """Return the buckets from each row's slot through ``slot + slot_offset``."""
        slot = col("slot")
        group_columns = self._rule.group
        buckets = rows.select(
            *group_columns, explode(sequence(slot, slot + slot_offset)).alias("slot")
        )
        slot_start = timestamp_seconds(slot * self._rule.slot_seconds)
        return buckets.select("*", self._periods.of(slot_start))
