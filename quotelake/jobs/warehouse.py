"""Final step of the daily run: load the lake's complete snapshots into two warehouse tables.

A ledger tracks each snapshot's load status. Each ledger commit also pins the table commits that
readers see, so a load becomes visible in both tables atomically.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    lit,
    struct,
    when,
    xxhash64,
)

from quotelake.jobs.versions import VersionedLake
from quotelake.operators.file_versions import (
    RECORD_TABLES,
    SNAPSHOT_KEY,
    validate_snapshots,
    resolve_file_versions,
)
from quotelake.operators.fingerprints import compute_content_fingerprints
from quotelake.operators.manifests import ABSENT, COUNT_KEY_TO_DATASET, READY
from quotelake.operators.selection import union_sources
from quotelake.scaling.keyed import join_lookup, last_per_key
from quotelake.sinks.layered import HASH_BUCKET, LayeredTable, hash_bucket
from quotelake.sources.tables import TABLE_SCHEMAS
from quotelake.workspace import broadcast_if_small, materialize, run_concurrently

LOADED = "LOADED"
RECORD_ID_COLUMNS = {
    "market_prices": "event_id",
    "economic_observations": "observation_id",
}

_LINEAGE_SCHEMA = {
    "bucket_name": "string",
    "as_of": "date",
    "run_id": "string",
    "load_number": "int",
    HASH_BUCKET: "int",
}
_LEDGER_SCHEMA = {**_LINEAGE_SCHEMA, "status": "string", "signature": "bigint"}

# Deduplication keeps the record that sorts last by these columns for each bucket and record ID.
_PRECEDENCE_COLUMNS = ("as_of", "load_number", "version_id", "row_no")


class Warehouse:
    """The load ``ledger``, and the price and observation ``tables`` pinned by its latest commit."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.ledger = LayeredTable(
            spark, f"{root}/snapshots", _LEDGER_SCHEMA, HASH_BUCKET, SNAPSHOT_KEY
        )
        self.tables = {
            name: LayeredTable(
                spark,
                f"{root}/{name}",
                TABLE_SCHEMAS[RECORD_TABLES[COUNT_KEY_TO_DATASET[name]]]
                | _LINEAGE_SCHEMA,
                HASH_BUCKET,
                [id_column, "bucket_name"],
                at=self.ledger.layers.commit.pins.get(name, 0),
            )
            for name, id_column in RECORD_ID_COLUMNS.items()
        }


def load_warehouse(lake: VersionedLake, root: str) -> Warehouse:
    """Incrementally load new or changed snapshots that are ready and complete.

    A snapshot needs a ready manifest whose row counts match both datasets. The ledger's ``status``
    is ``LOADED``, ``MISCOUNTED``, or the manifest's validation failure. Records are upserted by
    bucket and ID, replacing those from earlier dates. Records with a null ID are dropped.
    """
    warehouse = Warehouse(lake.spark, root)
    pending_df, files_df = _find_pending_snapshots(lake, warehouse.ledger)
    if pending_df.isEmpty():
        return warehouse

    pending_df = pending_df.withColumn(
        "load_number", lit(warehouse.ledger.layers.commit.number + 1)
    )
    ready_df = pending_df.filter(col("verdict") == READY).select(
        *SNAPSHOT_KEY, "run_id", "load_number"
    )
    files_df = join_lookup(files_df, ready_df, SNAPSHOT_KEY)
    record_dfs = (
        _read_records(lake, files_df, name).select(
            *SNAPSHOT_KEY, lit(name).alias("name")
        )
        for name in COUNT_KEY_TO_DATASET
    )
    row_counts = array(
        *(count_if(col("name") == name) for name in COUNT_KEY_TO_DATASET)
    )
    row_counts_df = (
        union_sources(*record_dfs)
        .groupBy(*SNAPSHOT_KEY)
        .agg(row_counts.alias("counts"))
    )
    is_complete = coalesce("counts", lit([0, 0])) == array(*COUNT_KEY_TO_DATASET)
    status = when(col("verdict") != READY, col("verdict")).when(is_complete, LOADED)
    status_df = materialize(
        pending_df.join(row_counts_df, list(SNAPSHOT_KEY), "left").select(
            "*",
            status.otherwise("MISCOUNTED").alias("status"),
            hash_bucket(*SNAPSHOT_KEY),
        )
    )
    files_df = join_lookup(
        files_df,
        status_df.filter(col("status") == LOADED).select(*SNAPSHOT_KEY),
        SNAPSHOT_KEY,
    )

    def load_table(name: str) -> int:
        table = warehouse.tables[name]
        key_columns = [RECORD_ID_COLUMNS[name], "bucket_name"]
        latest_df = last_per_key(
            _read_records(lake, files_df, name).dropna(subset=key_columns),
            key_columns,
            _PRECEDENCE_COLUMNS,
        )
        latest_df = latest_df.select("*", hash_bucket(*key_columns))
        table.upsert(
            table.improvements(latest_df, struct(*_PRECEDENCE_COLUMNS), greater=True)
        )
        return table.layers.commit.number

    commit_numbers = run_concurrently(
        lake.spark, *(partial(load_table, name) for name in COUNT_KEY_TO_DATASET)
    )
    warehouse.ledger.upsert(
        status_df, pins=dict(zip(COUNT_KEY_TO_DATASET, commit_numbers))
    )
    return warehouse


def _find_pending_snapshots(
    lake: VersionedLake, ledger: LayeredTable
) -> tuple[DataFrame, DataFrame]:
    """Return snapshots whose manifest or files are new to the ledger, and all current file versions.

    Reads metadata only; the record tables are not scanned.
    """
    versions_df = lake.table("lake_files").filter(
        col("dataset").isin(*COUNT_KEY_TO_DATASET.values())
    )
    snapshots_df = materialize(
        validate_snapshots(lake.table("lake_manifests"))
        .join(versions_df.select(*SNAPSHOT_KEY).distinct(), list(SNAPSHOT_KEY), "full")
        .fillna({"verdict": ABSENT})
    )
    files_df = resolve_file_versions(versions_df, snapshots_df).withColumnRenamed(
        "stored", "version_id"
    )
    files_df = materialize(
        files_df.select(*SNAPSHOT_KEY, "dataset", "version_id").dropna()
    )
    signatures_df = snapshots_df.join(
        compute_content_fingerprints(files_df, SNAPSHOT_KEY, ["version_id"]),
        list(SNAPSHOT_KEY),
        "left",
    ).withColumn(
        "signature", xxhash64("fingerprint", "verdict", "run_id", *COUNT_KEY_TO_DATASET)
    )
    return (
        materialize(
            signatures_df.join(ledger.read(), [*SNAPSHOT_KEY, "signature"], "anti")
        ),
        files_df,
    )


def _read_records(
    lake: VersionedLake, files_df: DataFrame, table_name: str
) -> DataFrame:
    """Read one warehouse table's records from the given files, with their lineage columns."""
    table_files_df = broadcast_if_small(
        files_df.filter(col("dataset") == COUNT_KEY_TO_DATASET[table_name]).drop(
            "dataset"
        )
    )
    return join_lookup(
        lake.table(RECORD_TABLES[COUNT_KEY_TO_DATASET[table_name]]),
        table_files_df,
        ["version_id"],
    )
