"""Track revisions to economic observations and check their vintages for consistency."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    nullifzero,
    row_number,
    struct,
    when,
)

from quotelake.operators.documents import flatten_series
from quotelake.operators.observations import (
    OBSERVATION_KEY,
    VINTAGE_ORDER,
    normalize_observations,
)
from quotelake.operators.selection import get_scope_names
from quotelake.scaling.keyed import last_per_key

# The provider's sentinel end date for a value that is still current.
OPEN_ENDED = date.max


def find_vintage_conflicts(observations: DataFrame) -> DataFrame:
    """Find vintages that overlap, or leave a gap after, earlier vintages of the same observation."""
    vintage_window = Window.partitionBy(*OBSERVATION_KEY).orderBy(*VINTAGE_ORDER)
    preceding_window = vintage_window.rowsBetween(Window.unboundedPreceding, -1)
    days_since_covered = datediff("realtime_start", "covered_to")
    return (
        observations.select(*OBSERVATION_KEY, *VINTAGE_ORDER)
        .distinct()
        .withColumns(
            {
                "position": row_number().over(vintage_window),
                "covered_to": F.max("realtime_end").over(preceding_window),
            }
        )
        .filter(days_since_covered != 1)
        .select(
            *OBSERVATION_KEY,
            "position",
            when(days_since_covered > 1, "GAP").otherwise("OVERLAP").alias("kind"),
            "realtime_start",
            "realtime_end",
            "covered_to",
        )
    )


def compute_observation_revisions(observations: DataFrame) -> DataFrame:
    """Compute each observation's first and latest value, net revision and release lag."""
    vintage = struct(*VINTAGE_ORDER)
    return (
        observations.filter(isnotnull("value"))
        .select(*OBSERVATION_KEY, *VINTAGE_ORDER)
        .distinct()
        .groupBy(*OBSERVATION_KEY)
        .agg(
            count("*").alias("vintages"),
            F.min(vintage).alias("first"),
            F.max(vintage).alias("latest"),
        )
        .select(
            *OBSERVATION_KEY,
            "vintages",
            col("first.realtime_start").alias("first_known"),
            col("first.value").alias("first_value"),
            col("latest.realtime_start").alias("latest_known"),
            col("latest.value").alias("latest_value"),
            (col("latest.value") - col("first.value")).alias("revision"),
            datediff("first.realtime_start", "observation_date").alias(
                "release_lag_days"
            ),
        )
    )


def check_series_freshness(
    observations: DataFrame, scope: DataFrame, as_of: date, overdue_factor: float = 2
) -> DataFrame:
    """Check each configured series' freshness against its own historical release cadence.

    A series is ``OVERDUE`` when no new period has been released for more than ``overdue_factor``
    times its longest previous release interval. If all periods were released at once, the longest
    interval between observation dates is used instead, and a series with a single period is
    ``UNKNOWN_RHYTHM``. Snapshots accept empty or discontinued series, so no other check reports them.
    """
    published = observations.filter(
        isnotnull("value") & (col("realtime_start") <= as_of)
    )
    first_releases = published.groupBy(*OBSERVATION_KEY).agg(
        F.min("realtime_start").alias("released")
    )

    def gap_days(column_name: str) -> Column:
        return datediff(
            column_name,
            lag(column_name).over(Window.partitionBy("series_id").orderBy(column_name)),
        )

    cadences = (
        first_releases.withColumns(
            {"wait": gap_days("released"), "spacing": gap_days("observation_date")}
        )
        .groupBy("series_id")
        .agg(
            F.max("observation_date").alias("last_period"),
            F.max("released").alias("last_release"),
            coalesce(nullifzero(F.max("wait")), F.max("spacing")).alias(
                "longest_wait_days"
            ),
        )
    )
    days_since_release = datediff(lit(as_of), "last_release")
    status = (
        when(isnull("last_release"), "NO_DATA")
        .when(isnull("longest_wait_days"), "UNKNOWN_RHYTHM")
        .when(days_since_release > overdue_factor * col("longest_wait_days"), "OVERDUE")
        .otherwise("CURRENT")
    )
    configured_series = get_scope_names(scope, "series_id")
    return configured_series.join(cadences, "series_id", "left").withColumn(
        "status", status
    )


def extract_observation_snapshots(documents: DataFrame) -> DataFrame:
    """Extract one value per observation and ``as_of`` from the documents, keeping the latest."""
    raw_observations = flatten_series(documents).withColumn(
        "series_id", col("series_key")
    )
    precedence = ("document_id", "position", "series_key")
    valid = normalize_observations(raw_observations).select(
        *OBSERVATION_KEY, "as_of", *precedence, "value"
    )
    return last_per_key(valid, [*OBSERVATION_KEY, "as_of"], precedence).drop(
        *precedence
    )


def merge_revision_history(history: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Merge observation snapshots into an SCD Type 2 history, closing superseded versions.

    A version is valid from ``known_from`` through ``known_to``, inclusive. An observation that is
    unchanged or absent in a snapshot leaves its history as it is.
    """
    stored = history.select(
        *OBSERVATION_KEY, "known_from", "value", lit(False).alias("is_new")
    )
    incoming = snapshots.select(
        *OBSERVATION_KEY,
        col("as_of").alias("known_from"),
        "value",
        lit(True).alias("is_new"),
    )
    version_window = Window.partitionBy(*OBSERVATION_KEY).orderBy(
        "known_from", "is_new"
    )
    next_start = lead("known_from").over(version_window)
    value = struct("value")
    return (
        stored.unionByName(incoming)
        .withColumn("superseded", next_start.eqNullSafe(col("known_from")))
        .filter(~col("superseded"))
        .withColumn("repeats", value.eqNullSafe(lag(value).over(version_window)))
        .filter(~col("repeats"))
        .select(
            *OBSERVATION_KEY,
            "known_from",
            coalesce(date_sub(next_start, 1), lit(OPEN_ENDED)).alias("known_to"),
            "value",
        )
    )
