"""Merge-on-read keyed tables whose write cost is proportional to the number of changed rows.

Each write adds a layer to the affected partitions, and readers take the latest row for each key.
When a partition has eight layers at one level, they are compacted into one layer at the next
level, so a row is rewritten only a logarithmic number of times.
"""

from collections.abc import Iterable, Mapping, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, pmod, struct, xxhash64

from quotelake.scaling.calendar import collect_distinct_periods
from quotelake.scaling.keyed import join_lookup, last_per_key
from quotelake.schemas import Schema
from quotelake.sinks.merged import MergedTable
from quotelake.workspace import materialize

LAYERS_PER_FOLD = 8
READER_GRACE_SECONDS = 3_600

HASH_BUCKET = "hash_bucket"
_HASH_BUCKETS = 8

# Lookups of up to this many keys are also pushed down to the files, which are sorted by key.
_MAX_PUSHDOWN_KEYS = 256
_ROW_METADATA_SCHEMA = {"_version": "bigint", "_deleted": "boolean"}


def hash_bucket(*key: str) -> Column:
    """Return the hash partition column for a table whose key has no time component."""
    return pmod(xxhash64(*key), lit(_HASH_BUCKETS)).cast("int").alias(HASH_BUCKET)


class LayeredTable:
    """A table with one row per ``key``, which is non-null and determines the row's partition."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: Schema,
        partition: str,
        key: Sequence[str],
        at: int | None = None,
    ) -> None:
        self.layout = layout
        self.key = [partition, *key]
        self.layers = MergedTable(
            spark, path, layout | _ROW_METADATA_SCHEMA, partition, at
        )

    def reopened(self) -> "LayeredTable":
        """Return a new instance of this table that includes changes from other writers."""
        partition, *key = self.key
        return LayeredTable(
            self.layers.spark, self.layers.path, self.layout, partition, key
        )

    def is_new(self) -> bool:
        """Return True if no rows have ever been written."""
        return not self.layers.commit.loads

    def read(self) -> DataFrame:
        """Read the latest row for each key, excluding deleted rows."""
        return self._current(self.layers.read(), self.layers.commit.loads)

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows that match ``keys_df`` on its partition and key columns.

        ``keys_df`` may omit some key columns, and is evaluated more than once.
        """
        if self.is_new():
            return self.read()
        partition = self.layers.partition
        keys_df = keys_df.distinct()
        sample = keys_df.limit(_MAX_PUSHDOWN_KEYS + 1).collect()
        use_pushdown = len(sample) <= _MAX_PUSHDOWN_KEYS
        values = (
            {row[partition] for row in sample}
            if use_pushdown
            else collect_distinct_periods(keys_df, partition)
        )
        df = self.layers.read(values)
        for name in keys_df.columns if use_pushdown else ():
            df = df.filter(col(name).isin({row[name] for row in sample}))
        return self._current(
            join_lookup(df, keys_df, keys_df.columns, "left_semi"), values
        )

    def improvements(
        self, rows: DataFrame, rank: Column, greater: bool = False
    ) -> DataFrame:
        """Return the ``rows`` (one per key) that are new or outrank the stored row.

        The lower ``rank`` wins, or the higher if ``greater`` is set. The ``displaced`` column
        holds the stored row to be replaced, if any. The table is not modified.
        """
        rows = rows if self.is_new() else materialize(rows)
        stored_df = self.matching(rows.select(*self.key))
        ranked_df = stored_df.select(
            *self.key, struct("*").alias("displaced"), rank.alias("_rank")
        )
        outranks = rank > col("_rank") if greater else rank < col("_rank")
        updates_df = rows.join(ranked_df, self.key, "left").filter(
            isnull("displaced") | outranks
        )
        return materialize(updates_df.drop("_rank"))

    def upsert(self, rows: DataFrame, pins: Mapping[str, int] | None = None) -> None:
        """Insert or update ``rows``, which must contain at most one row per key."""
        self._add_layer(rows.withColumn("_deleted", lit(False)), pins)

    def exchange(self, old_df: DataFrame, new_df: DataFrame) -> None:
        """Replace the stored rows in ``old_df`` with ``new_df``, writing only the changes."""
        if self.is_new():
            return self.upsert(new_df)
        before, after = col("before"), col("after")
        old_df, new_df = (
            df.select(*self.key, struct(*self.layout).alias(name))
            for df, name in ((old_df, "before"), (new_df, "after"))
        )
        diff_df = old_df.join(new_df, self.key, "full").filter(
            ~before.eqNullSafe(after)
        )
        changes_df = diff_df.select(coalesce(after, before).alias("row"), "after")
        return self._add_layer(
            changes_df.select("row.*", after.isNull().alias("_deleted"))
        )

    def _current(self, rows: DataFrame, partitions: Iterable) -> DataFrame:
        loads = self.layers.commit.loads
        if any(len(loads.get(str(value), ())) > 1 for value in partitions):
            rows = last_per_key(rows, self.key, ["_version"])
        return rows.filter(~col("_deleted")).select(*self.layout)

    def _add_layer(
        self, rows: DataFrame, pins: Mapping[str, int] | None = None
    ) -> None:
        layers = self.layers
        new_loads = self._write(
            rows.withColumn("_version", lit(layers.commit.number + 1)), 0
        )
        loads = layers.commit.loads
        updated_loads = {
            value: [*loads.get(value, []), load] for value, load in new_loads.items()
        }
        layers.commit_loads(updated_loads, pins=pins)
        self._fold(updated_loads)
        layers.expire(READER_GRACE_SECONDS)

    def _fold(self, loads: dict[str, list[str]]) -> None:
        """Compact the full levels of these partitions. Each load ID is prefixed with its level."""
        layers = self.layers
        tail = slice(-LAYERS_PER_FOLD, None)
        for level in count():
            loads = {
                value: load_ids
                for value, load_ids in loads.items()
                if sum(load.startswith(f"{level}-") for load in load_ids[tail])
                == LAYERS_PER_FOLD
            }
            if not loads:
                return
            folders = [
                layers.folder(load, value)
                for value in loads
                for load in loads[value][tail]
            ]
            latest_df = last_per_key(
                layers.read_folders(folders), self.key, ["_version"]
            )
            compacted = self._write(latest_df, level + 1)
            loads = {
                value: [*loads[value][: tail.start], compacted[value]]
                for value in loads
            }
            layers.commit_loads(loads)

    def _write(self, rows: DataFrame, level: int) -> dict[str, str]:
        rows = rows.withColumn("_version", col("_version").cast("bigint"))
        sorted_df = rows.hint("rebalance", self.layers.partition).sortWithinPartitions(
            *self.key
        )
        return self.layers.write_load(sorted_df, f"{level}-")
