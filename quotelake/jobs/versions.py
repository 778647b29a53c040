"""Audit a data lake of versioned buckets and roll back its corrupted snapshots."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    current_timestamp,
    explode,
    greatest,
    isnull,
    lit,
)

from quotelake import filesystem
from quotelake.errors import StorageError
from quotelake.functions.times import add_seconds
from quotelake.operators.file_versions import (
    DATASET_KEY,
    INTACT,
    RECORD_TABLES,
    SNAPSHOT_KEY,
    audit_snapshots,
    count_record_changes,
    get_sealed_snapshots,
    resolve_file_versions,
)
from quotelake.operators.selection import union_sources
from quotelake.scaling.keyed import join_lookup
from quotelake.scaling.running import with_global_row_number
from quotelake.sinks.appended import Appender
from quotelake.sources.tables import TABLE_SCHEMAS, read_table, table_path
from quotelake.workspace import broadcast_if_small, materialize


@dataclass(frozen=True)
class VersionedLake:
    """The ``lake_*`` tables in ``data_dir``, plus the restored versions written to ``repairs``."""

    spark: SparkSession
    data_dir: str
    repairs: str | None = None

    def table(self, name: str) -> DataFrame:
        """Read all versions from a manifest, file or record table."""
        df = read_table(self.spark, self.data_dir, name)
        if self.repairs and filesystem.exists(
            self.spark, table_path(self.repairs, name)
        ):
            return df.unionByName(read_table(self.spark, self.repairs, name))
        return df

    def records(self, files_df: DataFrame | None = None) -> dict[str, DataFrame]:
        """Read each record table, filtered to the sealed and stored versions in ``files_df`` if given."""
        tables = {
            name: self.table(name) for name in dict.fromkeys(RECORD_TABLES.values())
        }
        if files_df is None:
            return tables
        versions_df = files_df.select(
            explode(array("sealed", "stored")).alias("version_id")
        )
        lookup_df = broadcast_if_small(versions_df.dropna())
        return {
            name: df.join(lookup_df, "version_id", "semi")
            for name, df in tables.items()
        }


def audit_versions(lake: VersionedLake) -> DataFrame:
    """Recompute row counts and fingerprints for every sealed snapshot; see :func:`audit_snapshots`."""
    sealed_df = get_sealed_snapshots(lake.table("lake_manifests"))
    return audit_snapshots(
        sealed_df,
        resolve_file_versions(lake.table("lake_files"), sealed_df),
        lake.records(),
    )


def restore_snapshots(lake: VersionedLake) -> DataFrame:
    """Restore corrupted datasets to their sealed state and return a report row for each.

    Sealed files are rewritten as new versions and files added later are soft-deleted, so no data
    is erased. A snapshot that was already incomplete or miscounted when sealed is left unchanged,
    with the ``outcome`` ``NEEDS_BACKFILL``. The job is idempotent: a rerun completes an
    interrupted run or writes nothing.
    """
    if not lake.repairs:
        raise ValueError("a restore needs a folder for its new versions")
    appender = Appender(lake.spark, lake.repairs.rstrip("/"), "_restores")
    appender.finish()

    row_count_matches = coalesce(col("sealed_rows") == col("manifest_rows"), lit(True))
    was_complete = bool_and((col("sealed_files") > 0) & row_count_matches)
    corrupted_df = materialize(
        audit_versions(lake)
        .withColumn("restorable", was_complete.over(Window.partitionBy(*SNAPSHOT_KEY)))
        .filter(col("verdict") != INTACT)
    )
    restorable_df = corrupted_df.filter("restorable").select(*DATASET_KEY)
    sealed_df = get_sealed_snapshots(lake.table("lake_manifests")).join(
        restorable_df, list(SNAPSHOT_KEY), "semi"
    )
    sealed_df = materialize(sealed_df)

    def resolve_current_files() -> DataFrame:
        versions_df = join_lookup(lake.table("lake_files"), restorable_df, DATASET_KEY)
        return materialize(resolve_file_versions(versions_df, sealed_df))

    changed_df = resolve_current_files().filter(
        ~col("sealed").eqNullSafe(col("stored"))
    )
    record_tables = lake.records(changed_df)
    if not changed_df.isEmpty():
        _restore_files(lake, appender, changed_df, record_tables)

    files_df = resolve_current_files()
    restored_df = audit_snapshots(sealed_df, files_df, lake.records(files_df)).join(
        restorable_df, list(DATASET_KEY)
    )
    restored_df = materialize(
        restored_df.join(
            count_record_changes(changed_df, record_tables), list(DATASET_KEY), "left"
        )
    )
    if failed_count := restored_df.filter(col("verdict") != INTACT).count():
        raise StorageError(
            f"{failed_count} restored dataset(s) still differ from what was sealed"
        )

    report_df = union_sources(
        restored_df.withColumn("outcome", lit("RESTORED")),
        corrupted_df.filter("NOT restorable").withColumn(
            "outcome", lit("NEEDS_BACKFILL")
        ),
    ).fillna(0)
    return report_df.select(
        *DATASET_KEY, "outcome", "rows_gained", "rows_removed", "stored_rows"
    )


def _restore_files(
    lake: VersionedLake,
    appender: Appender,
    files_df: DataFrame,
    record_tables: dict[str, DataFrame],
) -> None:
    """Append a copy of each file's sealed version, writing the records before the file metadata."""
    version_id_dfs = (
        lake.table(name).select("version_id") for name in (*record_tables, "lake_files")
    )
    max_version_id = union_sources(*version_id_dfs).agg(F.max("version_id")).first()[0]
    new_versions_df = materialize(
        with_global_row_number(
            files_df, [*DATASET_KEY, "file_name"], "position"
        ).withColumns(
            {
                "version_id": col("position") + max_version_id,
                "written_at": greatest(
                    current_timestamp(), add_seconds(col("last_written_at"), 1)
                ),
                "deleted": isnull("sealed"),
            }
        )
    )
    restored_tables = {
        name: join_lookup(
            df.withColumnRenamed("version_id", "sealed"),
            new_versions_df.filter(col("table") == name).select("sealed", "version_id"),
            ["sealed"],
        )
        for name, df in record_tables.items()
    }
    writers = {
        f"{name}.parquet": df.select(*TABLE_SCHEMAS[name]).write.format("parquet")
        for name, df in (restored_tables | {"lake_files": new_versions_df}).items()
    }
    appender.append(appender.last_number() + 1, writers)
