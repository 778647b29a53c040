"""Extract a snapshot's rows from the provider tables and validate them per date.

The extracted rows are materialized once in the workspace, so validation, fingerprinting
and writes all see the same rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_distinct, count_if, lit

from quotelake.functions.times import exchange_date, timestamp_literal
from quotelake.operators.bars import check_bars, to_price_records, standardize_bars
from quotelake.operators.observations import (
    to_observation_records,
    select_vintages_as_of,
)
from quotelake.operators.selection import (
    get_latest_responses,
    restrict_to_scope,
    get_scope_names,
    in_trailing_window,
)
from quotelake.schemas import (
    DAILY,
    OBSERVATION_RECORD_SCHEMA,
    PRICE_RECORD_SCHEMA,
    RESPONSE_ORDER,
    WINDOW_DAYS,
)
from quotelake.workspace import materialize

# A task writes one file per date. Spark targets 64 MB per task and estimates the cost of
# opening a file at 4 MB, so more dates per task than this would produce undersized files.
MAX_DATES_PER_TASK = 16


@dataclass(frozen=True)
class ValidationCounts:
    """Per-date counts of configured identifiers with no rows, invalid rows and usable records."""

    missing: int = 0
    bad: int = 0
    records: int = 0

    @property
    def faultless(self) -> bool:
        """True if nothing is missing or invalid, even when there are no records."""
        return not (self.missing or self.bad)


@dataclass(frozen=True)
class IntakeResult:
    """Extracted rows with their validation results, and validation counts per date."""

    rows: DataFrame
    tallies: dict[date, ValidationCounts]

    def on(self, dates: Sequence[date]) -> DataFrame:
        """Return the rows for the given dates."""
        return self.rows.filter(col("as_of").isin(list(dates)))


def extract_prices(
    responses: DataFrame,
    scope: DataFrame,
    dates: Sequence[date],
    window_days: int = WINDOW_DAYS,
) -> IntakeResult:
    """Extract and validate the latest daily response for each configured symbol and date.

    The join that selects the responses already distributes them evenly, so the bars are
    repartitioned only if there are too many dates for one task to write.
    """
    latest_responses = get_latest_responses(
        responses.filter(col("as_of").isin(list(dates))), scope
    )
    bars = _repartition_by_date(
        latest_responses.drop(*RESPONSE_ORDER), dates, MAX_DATES_PER_TASK
    )
    checked = materialize(check_bars(standardize_bars(bars, DAILY)))

    expected_symbol_count = get_scope_names(scope, "symbol").count()
    counts = checked.groupBy("as_of").agg(
        expected_symbol_count - count_distinct("normal_symbol"),
        count_if(~_is_valid()),
        count_if(_is_valid() & _traded_in_window(window_days)),
    )
    # Writes sort by date. Sort now, as bars use less memory than the derived lines and records.
    sorted_bars = checked.sortWithinPartitions("as_of")
    return IntakeResult(
        sorted_bars,
        _collect_validation_counts(
            counts, dates, ValidationCounts(missing=expected_symbol_count)
        ),
    )


def extract_observations(
    vintages: DataFrame,
    scope: DataFrame,
    dates: Sequence[date],
    window_days: int = WINDOW_DAYS,
) -> IntakeResult:
    """Extract and validate the configured series as of each date. A series may have no rows."""
    selected = restrict_to_scope(
        select_vintages_as_of(vintages, dates, window_days), scope, "series_id"
    )
    checked = materialize(_repartition_by_date(selected, dates))
    counts = checked.groupBy("as_of").agg(
        lit(0), count_if(~_is_valid()), count_if(_is_valid())
    )
    return IntakeResult(
        checked, _collect_validation_counts(counts, dates, ValidationCounts())
    )


def curate_prices(
    checked: DataFrame, ingested_at: datetime, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Build the price records for each date's trailing window.

    The window filter is needed because a response may start earlier than requested.
    """
    records = to_price_records(checked).filter(_traded_in_window(window_days))
    return records.withColumn("ingested_at", timestamp_literal(ingested_at)).select(
        *PRICE_RECORD_SCHEMA, "as_of"
    )


def curate_observations(checked: DataFrame, ingested_at: datetime) -> DataFrame:
    """Build the observation records for each date."""
    records = to_observation_records(checked).withColumn(
        "ingested_at", timestamp_literal(ingested_at)
    )
    return records.select(*OBSERVATION_RECORD_SCHEMA, "as_of")


def _is_valid() -> Column:
    return col("violations") == ""


def _traded_in_window(window_days: int) -> Column:
    return in_trailing_window(
        exchange_date(col("event_time")), col("as_of"), window_days
    )


def _repartition_by_date(
    rows: DataFrame, dates: Sequence[date], dates_per_task: int = 1
) -> DataFrame:
    """Rebalance by date if needed to limit output files per task. Spark splits skewed dates."""
    return rows.hint("rebalance", "as_of") if len(dates) > dates_per_task else rows


def _collect_validation_counts(
    counts: DataFrame, dates: Sequence[date], default: ValidationCounts
) -> dict[date, ValidationCounts]:
    counts_by_date = {
        as_of: ValidationCounts(*values) for as_of, *values in counts.collect()
    }
    return {day: counts_by_date.get(day, default) for day in dates}
