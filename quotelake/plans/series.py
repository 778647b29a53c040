"""Queries over the economic data provider's archive and saved documents."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotelake.analytics import economy
from quotelake.jobs import raw
from quotelake.jobs.history import load_series_documents, series_history_table
from quotelake.jobs.lake import Lake
from quotelake.operators import documents, observations, revisions
from quotelake.operators.selection import restrict_to_scope
from quotelake.plans import inputs
from quotelake.schemas import RAW_OBSERVATION_SCHEMA
from quotelake.sources.tables import read_table
from quotelake.workspace import new_temp_path

POINT_IN_TIME_DATES = (
    date(2026, 3, 31),
    date(2026, 6, 30),
    date(2026, 9, 22),
    inputs.REPORT_DATE,
)

_OBSERVATION_COLUMNS = (
    "series_id",
    "observation_date",
    "value",
    "realtime_start",
    "realtime_end",
)


def flatten_series_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten parseable documents to one row per observation, preserving raw string values."""
    flattened = documents.flatten_series(inputs.read_series_documents(spark, data_dir))
    return flattened.select(
        "document_id", "series_key", "position", "as_of", *RAW_OBSERVATION_SCHEMA
    )


def profile_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each series' title, frequency, units and missing values from its latest document."""
    return documents.profile_series(inputs.read_series_documents(spark, data_dir))


def validate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived observations that fail validation, with all their violations."""
    return observations.validate_observations(
        inputs.read_archived_vintages(spark, data_dir)
    )


def normalize_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid archived observations with typed columns and a stable ID per vintage."""
    return inputs.observations(spark, data_dir).select(
        *_OBSERVATION_COLUMNS, "source", "observation_id"
    )


def observations_as_of(
    spark: SparkSession, data_dir: str, dates: Sequence[date] = POINT_IN_TIME_DATES
) -> DataFrame:
    """Return a point-in-time view of the configured series' trailing year for each given date."""
    vintages = observations.select_vintages_as_of(
        inputs.read_archived_vintages(spark, data_dir), dates
    )
    in_scope = restrict_to_scope(
        vintages, read_table(spark, data_dir, "series_scope"), "series_id"
    )
    return observations.to_observation_records(in_scope).select(
        "as_of", *_OBSERVATION_COLUMNS, "observation_id"
    )


def latest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent observations per series, using the latest vintage of each."""
    latest = observations.get_latest_observations(inputs.observations(spark, data_dir))
    return latest.select(
        "series_id", "recency", "observation_date", "value", "realtime_start"
    )


def land_raw_series(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    as_of: date = inputs.REPORT_DATE,
) -> DataFrame:
    """Land each configured series in the raw layer; return its canonical JSON and digest."""
    return raw.land_raw_series(
        Lake(spark, output_root or new_temp_path(spark, "lake")),
        read_table(spark, data_dir, "series_vintages"),
        read_table(spark, data_dir, "series_scope"),
        read_table(spark, data_dir, "series_catalog"),
        as_of,
    )


def merge_series_history(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Merge the dated documents into the revision history table and return all versions."""
    table = series_history_table(
        spark, output_root or new_temp_path(spark, "series-history")
    )
    load_series_documents(table, inputs.read_series_documents(spark, data_dir))
    return table.read().drop(table.partition)


def vintage_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlaps and gaps between vintages that leave a date with multiple values or none."""
    return revisions.find_vintage_conflicts(inputs.observations(spark, data_dir))


def observation_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each observation's release lag and net revision since its first release."""
    return revisions.compute_observation_revisions(inputs.observations(spark, data_dir))


def series_freshness(
    spark: SparkSession, data_dir: str, as_of: date = inputs.REPORT_DATE
) -> DataFrame:
    """Report which configured series are current, are overdue or have no data."""
    scope = read_table(spark, data_dir, "series_scope")
    return revisions.check_series_freshness(
        inputs.observations(spark, data_dir), scope, as_of
    )


def series_monthly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to monthly frequency and compute its year-over-year change."""
    return economy.series_monthly_change(inputs.observations(spark, data_dir))
