"""Land the raw layer on its own, and rebuild curated data from it without the providers."""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quotelake.errors import RunRefused
from quotelake.jobs.intake import curate_observations, curate_prices, extract_prices
from quotelake.jobs.lake import Lake
from quotelake.operators.bars import check_bars
from quotelake.operators.observations import check_observations, select_vintages_as_of
from quotelake.operators.raw_layer import (
    parse_raw_bars,
    parse_raw_observations,
    to_raw_price_lines,
    to_raw_series_lines,
    compute_series_digests,
    build_series_fragments,
    join_series_metadata,
    build_complete_series,
)
from quotelake.operators.selection import restrict_to_scope
from quotelake.schemas import WINDOW_DAYS
from quotelake.sinks.dated import WriteResult
from quotelake.workspace import materialize


def land_raw_prices(
    lake: Lake, responses: DataFrame, scope: DataFrame, dates: Sequence[date]
) -> dict[date, WriteResult]:
    """Write raw prices for the dates on which every symbol has a valid response."""
    prices = extract_prices(responses, scope, dates)
    valid_dates = [day for day, counts in prices.tallies.items() if counts.faultless]
    return lake.dataset("market_raw").write_if_changed(
        to_raw_price_lines(prices.on(valid_dates))
    )


def land_raw_series(
    lake: Lake, vintages: DataFrame, scope: DataFrame, catalog: DataFrame, as_of: date
) -> DataFrame:
    """Write each configured series as known on ``as_of``, valid or not, and return its digest.

    Each series is written as one line but fingerprinted by its fragments, as in the snapshot job,
    so neither job rewrites the other's output unless the data has changed.
    """
    selected = select_vintages_as_of(vintages, [as_of])
    metadata = join_series_metadata(scope, catalog)
    selected = materialize(restrict_to_scope(selected, scope, "series_id"))
    entries = materialize(build_complete_series(selected, metadata, as_of))
    fragments = to_raw_series_lines(build_series_fragments(selected, metadata, [as_of]))
    lake.dataset("fred_raw").write_if_changed(
        to_raw_series_lines(entries), content=fragments
    )
    return compute_series_digests(entries)


def land_series_fragments(
    lake: Lake, vintages: DataFrame, scope: DataFrame, catalog: DataFrame, as_of: date
) -> dict[date, WriteResult]:
    """Write the configured series with one line per observation.

    Unlike :func:`land_raw_series`, this avoids aggregating a whole series into one row.
    """
    selected = materialize(
        restrict_to_scope(select_vintages_as_of(vintages, [as_of]), scope, "series_id")
    )
    fragments = build_series_fragments(
        selected, join_series_metadata(scope, catalog), [as_of]
    )
    return lake.dataset("fred_raw").write_if_changed(to_raw_series_lines(fragments))


def rebuild_prices(
    lake: Lake,
    dates: Sequence[date],
    ingested_at: datetime | None = None,
    window_days: int = WINDOW_DAYS,
) -> dict[date, WriteResult]:
    """Revalidate the raw files for ``dates`` and rebuild the curated prices from them."""
    checked = _require_all_valid(
        check_bars(parse_raw_bars(_read_complete_dataset(lake, "market_raw", dates)))
    )
    records = curate_prices(checked, ingested_at or datetime.now(UTC), window_days)
    return lake.dataset("market_curated").write_if_changed(records)


def rebuild_observations(
    lake: Lake, dates: Sequence[date], ingested_at: datetime | None = None
) -> dict[date, WriteResult]:
    """Revalidate the raw files for ``dates`` and rebuild the curated observations from them."""
    raw_observations = parse_raw_observations(
        _read_complete_dataset(lake, "fred_raw", dates)
    )
    records = curate_observations(
        _require_all_valid(check_observations(raw_observations)),
        ingested_at or datetime.now(UTC),
    )
    return lake.dataset("economic_curated").write_if_changed(records)


def _read_complete_dataset(lake: Lake, name: str, dates: Sequence[date]) -> DataFrame:
    dataset = lake.dataset(name)
    for day in dates:
        if dataset.fingerprint(day) is None:
            raise RunRefused(
                f"{dataset.folder(day)} lacks files or was not written to the end"
            )
    return dataset.read(dates)


def _require_all_valid(checked: DataFrame) -> DataFrame:
    checked = materialize(checked)
    invalid_count = checked.filter(col("violations") != "").count()
    if invalid_count:
        raise RunRefused(f"the raw files hold {invalid_count} bad row(s)")
    return checked
