"""Parse the economic provider's raw rows into typed observations and build point-in-time views.

Observations are bitemporal: each has the period it measures and a vintage, the date range during
which the provider reported that value as current.
"""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, isnull, lit

from quotelake.functions.identity import observation_id
from quotelake.functions.rules import Rules, all_violations
from quotelake.functions.text import (
    is_invalid_identifier,
    normalize_identifier,
    parse_number,
)
from quotelake.functions.times import parse_day
from quotelake.operators.selection import date_array, in_trailing_window
from quotelake.scaling.keyed import last_per_key, latest_per_key
from quotelake.scaling.projection import evaluate_once
from quotelake.schemas import (
    MAX_SERIES_ID_LENGTH,
    MISSING_MARKER,
    SERIES_SOURCE,
    WINDOW_DAYS,
)

OBSERVATION_KEY = ("series_id", "observation_date")
VINTAGE_ORDER = ("realtime_start", "realtime_end", "value")


def observation_rules() -> Rules:
    """Return the row-level validation rules, in the order in which violations are reported."""
    raw_id = col("series_id")
    normalized_id = col("normal_id")
    return {
        "BAD_SERIES_ID": is_invalid_identifier(
            raw_id, normalized_id, MAX_SERIES_ID_LENGTH
        ),
        "BAD_DATE": isnull("observation_date"),
        "BAD_VALUE": isnull("number") & ~col("value").eqNullSafe(MISSING_MARKER),
        "BAD_VINTAGE_DATE": isnull("first_day") | isnull("last_day"),
        "REVERSED_VINTAGE": col("last_day") < col("first_day"),
    }


def check_observations(raw_observations: DataFrame) -> DataFrame:
    """Add the parsed columns and ``violations``, which is empty for a valid row."""
    parsed_fields, violations = _validation_steps()
    return raw_observations.select("*", parsed_fields).select("*", violations)


@cache
def _validation_steps() -> tuple[Column, Column]:
    parsed_fields = evaluate_once(
        normal_id=normalize_identifier(col("series_id")),
        observation_date=parse_day(col("date")),
        number=parse_number(col("value")),
        first_day=parse_day(col("realtime_start")),
        last_day=parse_day(col("realtime_end")),
    )
    return parsed_fields, all_violations(observation_rules()).alias("violations")


def validate_observations(raw_observations: DataFrame) -> DataFrame:
    """Return the invalid rows unmodified, each with all of its ``violations``."""
    invalid = check_observations(raw_observations).filter(col("violations") != "")
    return invalid.select(*raw_observations.columns, "violations")


def to_observation_records(checked: DataFrame) -> DataFrame:
    """Convert the rows that passed validation to observation records. Duplicates are kept."""
    records = checked.filter(col("violations") == "").withColumns(_record_columns())
    return records.drop(
        "normal_id", "date", "number", "first_day", "last_day", "violations"
    )


@cache
def _record_columns() -> dict[str, Column]:
    series_id = col("normal_id")
    vintage_start = col("first_day")
    vintage_end = col("last_day")
    return {
        "series_id": series_id,
        "value": col("number"),
        "realtime_start": vintage_start,
        "realtime_end": vintage_end,
        "source": lit(SERIES_SOURCE),
        "observation_id": observation_id(
            series_id, col("observation_date"), vintage_start, vintage_end
        ),
    }


def normalize_observations(raw_observations: DataFrame) -> DataFrame:
    """Return the valid rows, typed and with an id per vintage. Missing values are null, not zero."""
    return to_observation_records(check_observations(raw_observations))


def select_vintages_as_of(
    raw_observations: DataFrame, dates: Sequence[date], window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Select each date's point-in-time trailing window, returning checked rows once per ``as_of``.

    Only the observation date and the two vintage dates are filtered on, so a row with an invalid
    value is still returned with its violation.
    """
    if dates:
        # Well-formed dates sort lexicographically, so these predicates can be pushed down to the scan.
        min_date, max_date = min(dates), max(dates)
        raw_observations = raw_observations.filter(
            col("date").between(str(min_date - timedelta(window_days)), str(max_date))
            & (col("realtime_start") <= str(max_date))
            & (col("realtime_end") >= str(min_date))
        )
    as_of = col("as_of")
    return (
        check_observations(raw_observations)
        .withColumn("as_of", explode(date_array(dates)))
        .filter(as_of.between(col("first_day"), col("last_day")))
        .filter(in_trailing_window(col("observation_date"), as_of, window_days))
    )


def get_latest_vintages(observations: DataFrame) -> DataFrame:
    """Return the latest vintage for each series and observation date."""
    vintages = observations.select(*OBSERVATION_KEY, *VINTAGE_ORDER)
    return last_per_key(vintages, OBSERVATION_KEY, VINTAGE_ORDER)


def get_latest_observations(observations: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest vintage of each series' last ``limit`` periods; ``recency`` 1 is newest."""
    return latest_per_key(
        get_latest_vintages(observations), ["series_id"], ["observation_date"], limit
    )
