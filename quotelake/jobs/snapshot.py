"""Daily batch job: validate, write and commit a date's prices and observations.

A backfill processes all its dates in the same few Spark jobs as a single-date run.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quotelake.errors import RunRefused
from quotelake.jobs.intake import (
    ValidationCounts,
    curate_observations,
    curate_prices,
    extract_observations,
    extract_prices,
)
from quotelake.jobs.lake import AUDIT, Lake, run_id
from quotelake.operators.documents import (
    series_catalog,
    parse_series_entries,
    unnest_observations,
)
from quotelake.operators.manifests import COUNT_KEY_TO_DATASET
from quotelake.operators.raw_layer import (
    to_raw_price_lines,
    to_raw_series_lines,
    build_series_fragments,
    join_series_metadata,
)
from quotelake.schemas import DAILY, RAW_OBSERVATION_SCHEMA, WINDOW_DAYS
from quotelake.sinks.dated import WriteResult
from quotelake.sources.tables import read_responses, read_table
from quotelake.workspace import run_concurrently, create_small_df


@dataclass(frozen=True)
class SnapshotSources:
    """Source tables for snapshots; see :mod:`quotelake.sources.tables`."""

    daily_bars: DataFrame
    symbol_scope: DataFrame
    series_vintages: DataFrame
    series_scope: DataFrame
    series_catalog: DataFrame

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> "SnapshotSources":
        """Read the sources from a directory of input tables."""
        tables = {
            name: read_table(spark, data_dir, name) for name in cls.__annotations__
        }
        return cls(**tables | {"daily_bars": read_responses(spark, data_dir, DAILY)})

    @classmethod
    def from_fetched(
        cls,
        responses: DataFrame,
        symbol_scope: DataFrame,
        documents: DataFrame,
        series_scope: DataFrame,
    ) -> "SnapshotSources":
        """Build the sources for one date from the output of ``fetch_bars`` and ``fetch_series``."""
        entries = parse_series_entries(documents)
        observations = unnest_observations(entries).withColumnRenamed(
            "series_key", "series_id"
        )
        vintages = observations.select("series_id", *RAW_OBSERVATION_SCHEMA)
        return cls(
            responses, symbol_scope, vintages, series_scope, series_catalog(entries)
        )


@dataclass(frozen=True)
class SnapshotOutcome:
    """The snapshot result for one date. ``writes`` is empty if the date was rejected."""

    as_of: date
    prices: ValidationCounts
    observations: ValidationCounts
    writes: dict[str, WriteResult] = field(default_factory=dict)

    def stored_rows(self, dataset: str) -> int | None:
        """Return the dataset's stored row count, or None if the date was rejected."""
        return self.writes[dataset].row_count if self.writes else None

    @property
    def objections(self) -> list[str]:
        """All rejection reasons for the date; empty if it passed validation."""
        checks = {
            f"{self.prices.missing} symbol(s) without a reply": self.prices.missing,
            f"{self.prices.bad} bad bar(s)": self.prices.bad,
            f"{self.observations.bad} bad observation(s)": self.observations.bad,
            "no prices": not self.prices.records,
            "no observations": not self.observations.records,
        }
        return [reason for reason, failed in checks.items() if failed]


def run_snapshot(
    sources: SnapshotSources,
    output_root: str,
    as_of: date | None = None,
    ingested_at: datetime | None = None,
    window_days: int = WINDOW_DAYS,
) -> SnapshotOutcome:
    """Write the snapshot for one date, defaulting to today in UTC.

    Raises ``RunRefused`` without writing anything if validation fails.
    """
    as_of = as_of or datetime.now(UTC).date()
    (outcome,) = run_backfill(sources, output_root, [as_of], ingested_at, window_days)
    if outcome.objections:
        raise RunRefused(f"{as_of} was refused: {', '.join(outcome.objections)}")
    return outcome


def run_backfill(
    sources: SnapshotSources,
    output_root: str,
    dates: Sequence[date],
    ingested_at: datetime | None = None,
    window_days: int = WINDOW_DAYS,
) -> list[SnapshotOutcome]:
    """Write a snapshot for each valid date. Rejected dates write no files and don't block others.

    Only missing or changed datasets are written, so this can also retry a run, resume one after
    an interruption, or pick up provider corrections.
    """
    spark = sources.daily_bars.sparkSession
    dates = sorted(set(dates))
    ingested_at = ingested_at or datetime.now(UTC)

    prices, observations = run_concurrently(
        spark,
        lambda: extract_prices(
            sources.daily_bars, sources.symbol_scope, dates, window_days
        ),
        lambda: extract_observations(
            sources.series_vintages, sources.series_scope, dates, window_days
        ),
    )
    outcomes = [
        SnapshotOutcome(day, prices.tallies[day], observations.tallies[day])
        for day in dates
    ]
    valid_dates = [outcome.as_of for outcome in outcomes if not outcome.objections]
    if not valid_dates:
        return outcomes

    valid_bars = prices.on(valid_dates)
    valid_observations = observations.on(valid_dates)
    metadata = join_series_metadata(sources.series_scope, sources.series_catalog)
    datasets = {
        "market_raw": to_raw_price_lines(valid_bars, window_days),
        "fred_raw": to_raw_series_lines(
            build_series_fragments(valid_observations, metadata, valid_dates),
            window_days,
        ),
        "market_curated": curate_prices(valid_bars, ingested_at, window_days),
        "economic_curated": curate_observations(valid_observations, ingested_at),
    }
    writes = _write_and_commit(Lake(spark, output_root), datasets, valid_dates)
    return [
        replace(outcome, writes=writes.get(outcome.as_of, {})) for outcome in outcomes
    ]


def _write_and_commit(
    lake: Lake, datasets: dict[str, DataFrame], dates: Sequence[date]
) -> dict[date, dict[str, WriteResult]]:
    """Write all datasets first, then write each date's manifest and read it back to verify it."""
    dataset_results = run_concurrently(
        lake.spark,
        *(
            partial(lake.dataset(name).write_if_changed, df)
            for name, df in datasets.items()
        ),
    )
    writes = {}
    for day in dates:
        day_writes = {
            name: results_by_date[day]
            for name, results_by_date in zip(datasets, dataset_results)
        }
        writes[day] = {**day_writes, AUDIT: lake.write_manifest(day, day_writes)}
    lake.verify(dates)
    return writes


def build_outcome_report(
    spark: SparkSession, outcomes: Sequence[SnapshotOutcome]
) -> DataFrame:
    """Return one row per date with its status, validation error counts and manifest counts."""
    error_columns = ("missing_symbols", "bad_bars", "bad_observations")
    schema = {
        "as_of": "date",
        "run_id": "string",
        "status": "string",
        **dict.fromkeys((*error_columns, *COUNT_KEY_TO_DATASET), "bigint"),
    }
    rows = (
        (
            outcome.as_of,
            run_id(outcome.as_of),
            "complete" if outcome.writes else "refused",
            outcome.prices.missing,
            outcome.prices.bad,
            outcome.observations.bad,
            *map(outcome.stored_rows, COUNT_KEY_TO_DATASET.values()),
        )
        for outcome in outcomes
    )
    return create_small_df(spark, rows, schema)


def build_write_report(
    spark: SparkSession, outcomes: Sequence[SnapshotOutcome]
) -> DataFrame:
    """Return one row per committed date and dataset, with its write status and row count."""
    rows = (
        (outcome.as_of, dataset, result.status, result.row_count)
        for outcome in outcomes
        for dataset, result in outcome.writes.items()
    )
    schema = {
        "as_of": "date",
        "dataset": "string",
        "status": "string",
        "row_count": "bigint",
    }
    return create_small_df(spark, rows, schema)
