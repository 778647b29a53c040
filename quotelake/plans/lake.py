"""Queries for data lake audits, snapshot restores, file imports and warehouse loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from quotelake.functions.json_text import canonical_json
from quotelake.jobs import imports, versions, warehouse
from quotelake.operators.selection import union_sources
from quotelake.plans import inputs
from quotelake.sources.tables import read_table
from quotelake.workspace import new_temp_path


def audit_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each dataset against its committed contents and list the files changed since."""
    findings = versions.audit_versions(versions.VersionedLake(spark, data_dir))
    return findings.drop("sealed_files", "stored_files")


def restore_snapshots(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Roll back corrupted datasets to their committed state and report those needing a backfill."""
    repairs_root = output_root or new_temp_path(spark, "repairs")
    return versions.restore_snapshots(
        versions.VersionedLake(spark, data_dir, repairs_root)
    )


def load_warehouse(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Load the ready, complete snapshots and return each bucket's current records."""
    root = output_root or new_temp_path(spark, "warehouse")
    result = warehouse.load_warehouse(versions.VersionedLake(spark, data_dir), root)
    records = inputs.union_curated_records(
        *(table.read() for table in result.tables.values())
    )
    return records.select(
        "bucket_name", "dataset", *inputs.LISTING_COLUMNS, "as_of", "run_id"
    )


def load_saved_files(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Import saved CSV and JSON files; return the stored records and any files not loaded."""
    store = imports.ImportStore(spark, output_root or new_temp_path(spark, "lake"))
    bar_files = read_table(spark, data_dir, "bar_files", spread_by="file_id")
    documents = inputs.read_series_documents(spark, data_dir)
    statuses = imports.load_saved_files(bar_files, documents, store.root)

    join_keys = ["source_id", "line_no"]
    raw_bars = store.read("raw_bars")
    extras = canonical_json(col("extras"), raw_bars.schema["extras"].dataType).alias(
        "extras"
    )
    prices = store.read("prices").join(raw_bars.select(*join_keys, extras), join_keys)
    kind = when(col("dataset") == "market_prices", imports.BARS).otherwise(
        imports.SERIES
    )
    records = inputs.union_curated_records(
        prices, store.read("observations")
    ).withColumns({"kind": kind, "status": lit(imports.LOADED)})
    listing = union_sources(records, statuses.filter(col("status") != imports.LOADED))
    return listing.select(*statuses.columns, *inputs.LISTING_COLUMNS, "extras")
