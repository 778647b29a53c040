"""Queries that run the daily batch and validate the manifests it writes."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.errors import RunRefused
from quotelake.jobs import raw
from quotelake.jobs.lake import Lake
from quotelake.jobs.snapshot import (
    SnapshotSources,
    build_outcome_report,
    run_backfill,
    run_snapshot,
)
from quotelake.operators import manifests
from quotelake.plans import inputs
from quotelake.schemas import BAR_VALUES, DAILY
from quotelake.sources.tables import read_responses, read_table
from quotelake.workspace import new_temp_path

log = logging.getLogger(__name__)


def daily_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    as_of: date = inputs.REPORT_DATE,
) -> DataFrame:
    """Write and commit one date's snapshot; return its curated records (empty if rejected)."""
    lake = Lake(spark, output_root or new_temp_path(spark, "lake"))
    try:
        run_snapshot(SnapshotSources.from_tables(spark, data_dir), lake.root, as_of)
    except RunRefused as exc:
        log.warning("%s", exc)
        return _read_curated_records(lake, [])
    return _read_curated_records(lake, [as_of])


def _read_curated_records(lake: Lake, dates: Sequence[date]) -> DataFrame:
    prices = lake.dataset("market_curated").read(dates)
    observations = lake.dataset("economic_curated").read(dates)
    return inputs.union_curated_records(prices, observations).select(
        "dataset", *inputs.LISTING_COLUMNS
    )


def backfill_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    first: date = date.min,
    last: date = date.max,
) -> DataFrame:
    """Backfill run dates from ``first`` through ``last``; report outcomes and rejection reasons."""
    dates = [
        day for day in inputs.read_run_dates(spark, data_dir) if first <= day <= last
    ]
    sources = SnapshotSources.from_tables(spark, data_dir)
    outcomes = run_backfill(sources, output_root or new_temp_path(spark, "lake"), dates)
    return build_outcome_report(spark, outcomes)


def rebuild_prices_from_raw(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Land raw prices for each valid run date, then rebuild curated prices from raw files only."""
    lake = Lake(spark, output_root or new_temp_path(spark, "lake"))
    landed_dates = raw.land_raw_prices(
        lake,
        read_responses(spark, data_dir, DAILY),
        read_table(spark, data_dir, "symbol_scope"),
        inputs.read_run_dates(spark, data_dir),
    )
    rebuilt_prices = lake.dataset("market_curated").read(
        raw.rebuild_prices(lake, list(landed_dates))
    )
    return rebuilt_prices.select(
        "as_of", "event_id", "symbol", "event_time", *BAR_VALUES
    )


def rebuild_observations_from_raw(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    as_of: date = inputs.REPORT_DATE,
) -> DataFrame:
    """Land a date's raw series and rebuild its curated observations (empty if any is invalid)."""
    lake = Lake(spark, output_root or new_temp_path(spark, "lake"))
    table_names = ("series_vintages", "series_scope", "series_catalog")
    raw.land_series_fragments(
        lake, *(read_table(spark, data_dir, name) for name in table_names), as_of
    )
    try:
        rebuilt_dates = raw.rebuild_observations(lake, [as_of])
    except RunRefused as exc:
        log.warning("%s", exc)
        rebuilt_dates = {}
    return lake.dataset("economic_curated").read(rebuilt_dates).drop("ingested_at")


def verify_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the latest manifest per bucket and date to check that its batch is ready to load."""
    versions = read_table(spark, data_dir, "audit_manifests")
    return manifests.validate_manifests(manifests.get_latest_manifests(versions))


def dates_to_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each bucket's weekdays with no ready batch, up to the latest date across all buckets."""
    last_date = (
        read_table(spark, data_dir, "audit_manifests").agg(F.max("as_of")).scalar()
    )
    return manifests.find_dates_to_backfill(
        verify_manifests(spark, data_dir), last_date
    )


def manifest_count_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sharp drops in record count between consecutive ready batches in each bucket."""
    return manifests.find_manifest_count_drops(verify_manifests(spark, data_dir))
