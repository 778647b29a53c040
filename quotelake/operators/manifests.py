"""Validate audit manifests, which mark a daily batch as complete."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    date_sub,
    explode,
    from_json,
    isnull,
    lag,
    lead,
    least,
    lit,
    map_keys,
    sequence,
    size,
    weekday,
    when,
)

from quotelake.functions.json_text import parse_json_strict
from quotelake.functions.rules import first_violation
from quotelake.scaling.keyed import last_per_key
from quotelake.scaling.projection import evaluate_once

READY = "READY"
ABSENT = "ABSENT"

# Required manifest counts mapped to their datasets, and all the datasets a manifest must list.
COUNT_KEY_TO_DATASET = {
    "market_prices": "market_curated",
    "economic_observations": "economic_curated",
}
REQUIRED_OBJECTS = ("market_raw", "fred_raw", "market_curated", "economic_curated")

# Runs are scheduled on the weekdays before this one (Monday is 0).
SATURDAY = 5


def get_latest_manifests(versions: DataFrame) -> DataFrame:
    """Return the latest manifest version for each bucket and date."""
    return last_per_key(
        versions, ["bucket_name", "as_of"], ["written_at", "version_id"]
    )


def validate_manifests(manifests: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Validate each manifest ``body``, setting ``verdict`` to its first violation or ``READY``.

    The run id and counts are populated for ``READY`` manifests, and the missing datasets are
    listed for ``MISSING_OBJECTS`` ones. ``passthrough_columns`` are kept in the output.
    """
    body = col("body")

    # Parse each field separately so that a type mismatch in one cannot null out the others.
    def parse_count(name: str) -> Column:
        return from_json(body, f"counts struct<{name}: bigint>")["counts"][name]

    listed_objects = map_keys(from_json(body, "objects map<string, string>")["objects"])
    parsed_fields = evaluate_once(
        header=parse_json_strict(body, "struct<as_of: string, run_id: string>"),
        lacking=array_except(
            lit(sorted(REQUIRED_OBJECTS)), coalesce(listed_objects, array())
        ),
        **{name: parse_count(name) for name in COUNT_KEY_TO_DATASET},
    )
    violation = first_violation(
        {
            "UNREADABLE": isnull("header"),
            "AS_OF_MISMATCH": ~col("header.as_of").eqNullSafe(
                col("as_of").cast("string")
            ),
            "NO_PRICE_COUNT": isnull("market_prices"),
            "NO_OBSERVATION_COUNT": isnull("economic_observations"),
            "MISSING_OBJECTS": size("lacking") > 0,
        }
    )
    verdict = col("verdict")
    validated = manifests.select("*", parsed_fields).withColumn(
        "verdict", coalesce(violation, lit(READY))
    )
    return validated.select(
        "bucket_name",
        "as_of",
        "verdict",
        when(verdict == "MISSING_OBJECTS", array_join("lacking", ",")).alias(
            "missing_objects"
        ),
        when(verdict == READY, col("header.run_id")).alias("run_id"),
        *(
            when(verdict == READY, col(name)).alias(name)
            for name in COUNT_KEY_TO_DATASET
        ),
        *passthrough_columns,
    )


def find_dates_to_backfill(verdicts: DataFrame, end_date: Column) -> DataFrame:
    """Find weekdays with no ready manifest, from each bucket's first date through ``end_date``.

    ``reason`` is the date's verdict, or ``ABSENT`` if it has no manifest; ``last_ready`` is the
    bucket's previous ready date. Each verdict row is exploded into its own date and the missing
    dates before the next manifest.
    """
    bucket_window = Window.partitionBy("bucket_name").orderBy("as_of")
    date_ranges = verdicts.withColumn("through", end_date).select(
        "bucket_name",
        "verdict",
        col("as_of").alias("judged"),
        least(date_sub(lead("as_of").over(bucket_window), 1), "through").alias("until"),
        F.max(when(col("verdict") == READY, col("as_of")))
        .over(bucket_window)
        .alias("last_ready"),
    )
    reason = when(col("as_of") == col("judged"), col("verdict")).otherwise(ABSENT)
    return (
        date_ranges.filter(col("judged") <= col("until"))
        .withColumn("as_of", explode(sequence("judged", "until")))
        .select("bucket_name", "as_of", reason.alias("reason"), "last_ready")
        .filter((weekday("as_of") < SATURDAY) & (col("reason") != READY))
    )


def find_manifest_count_drops(
    verdicts: DataFrame, max_drop_ratio: float = 0.1
) -> DataFrame:
    """Find record counts that fell by more than ``max_drop_ratio`` between consecutive ready batches.

    Consecutive snapshots overlap almost entirely, so a large drop suggests a partial load, which
    cannot be detected from a single manifest.
    """
    dataset_window = Window.partitionBy("bucket_name", "dataset").orderBy("as_of")
    current_count = col("records")
    previous_count = col("previous_records")
    return (
        verdicts.filter(col("verdict") == READY)
        .unpivot(
            ["bucket_name", "as_of"], list(COUNT_KEY_TO_DATASET), "dataset", "records"
        )
        .withColumns(
            {
                "previous_as_of": lag("as_of").over(dataset_window),
                "previous_records": lag("records").over(dataset_window),
            }
        )
        .filter(
            (previous_count > 0)
            & (current_count < previous_count * (1 - max_drop_ratio))
        )
    )
