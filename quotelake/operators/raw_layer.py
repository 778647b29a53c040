"""The raw layer: provider responses and their request parameters, stored as JSON Lines.

A price line holds one bar. A series line holds a series' metadata, some of its observations, or
both, and the complete series is the union of its lines.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    date_sub,
    explode,
    flatten,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from quotelake.functions.json_text import canonical_json
from quotelake.functions.times import iso_utc
from quotelake.operators.documents import unnest_observations
from quotelake.operators.selection import union_sources, date_array, get_scope_names
from quotelake.schemas import (
    RAW_OBSERVATION_SCHEMA,
    PRICE_SOURCE,
    PROVIDER_VALUES_SCHEMA,
    RESPONSE_ORDER,
    SERIES_ENTRY_SCHEMA,
    SERIES_SOURCE,
    WINDOW_DAYS,
    Schema,
)

# The raw line fields needed to rebuild curated records.
RAW_PRICE: Schema = {
    "symbol": "string",
    "interval": "string",
    "event_time": "string",
    **PROVIDER_VALUES_SCHEMA,
}
RAW_SERIES: Schema = {"series_id": "string", **SERIES_ENTRY_SCHEMA}

_OBSERVATION_FIELDS = sorted(RAW_OBSERVATION_SCHEMA)


def to_raw_price_lines(
    checked_bars: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Convert checked bars to raw lines, preserving the provider's values and any unused columns."""
    as_of = col("as_of")
    return checked_bars.withColumns(
        {
            "provider": lit(PRICE_SOURCE),
            "window": struct(
                date_sub(as_of, window_days).alias("start"), as_of.alias("end")
            ),
            "symbol": col("normal_symbol"),
            "event_time": iso_utc(col("event_time")),
        }
    ).drop(*RESPONSE_ORDER, "normal_symbol", "time_text", "violations")


def parse_raw_bars(lines: DataFrame) -> DataFrame:
    """Convert raw price lines to standardized bars for revalidation."""
    return lines.withColumnRenamed("event_time", "time_text")


def to_raw_series_lines(
    entries: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Convert complete or partial series entries to raw lines."""
    as_of = col("as_of")
    request_window = struct(
        date_sub(as_of, window_days).alias("observation_start"),
        as_of.alias("observation_end"),
        as_of.alias("realtime_date"),
    )
    return entries.select(
        "as_of",
        lit(SERIES_SOURCE).alias("provider"),
        request_window.alias("window"),
        *RAW_SERIES
    )


def parse_raw_observations(lines: DataFrame) -> DataFrame:
    """Flatten raw series lines into the provider's string-typed rows for revalidation."""
    return unnest_observations(lines).drop("position")


def join_series_metadata(scope: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left join each configured series to its catalog row as ``metadata`` (null if unmatched)."""
    metadata = catalog.select(
        col("id").alias("series_id"), struct("*").alias("metadata")
    )
    return get_scope_names(scope, "series_id").join(metadata, "series_id", "left")


def build_series_fragments(
    vintages: DataFrame, metadata: DataFrame, dates: list[date]
) -> DataFrame:
    """Build one entry for each series' metadata and one per observation, avoiding an aggregation."""
    observations = vintages.select(
        "as_of",
        col("normal_id").alias("series_id"),
        array(struct(*_OBSERVATION_FIELDS)).alias("observations"),
    )
    return union_sources(
        metadata.withColumn("as_of", explode(date_array(dates))), observations
    )


def build_complete_series(
    vintages: DataFrame, metadata: DataFrame, as_of: date
) -> DataFrame:
    """Build one entry per series, with the observations selected for one date in sorted order.

    Each entry covers one trailing window. Duplicate rows are reduced to a count before the shuffle.
    """
    counts = vintages.groupBy(
        col("normal_id").alias("series_id"), *_OBSERVATION_FIELDS
    ).agg(count("*").cast("int").alias("copies"))
    run = struct(struct(*_OBSERVATION_FIELDS).alias("observation"), "copies")
    run_length_encoded = counts.groupBy("series_id").agg(
        sort_array(collect_list(run)).alias("runs")
    )
    decoded_runs = transform(
        "runs", lambda x: array_repeat(x["observation"], x["copies"])
    )
    return metadata.join(run_length_encoded, "series_id", "left").select(
        lit(as_of).alias("as_of"),
        "series_id",
        "metadata",
        coalesce(flatten(decoded_runs), array()).alias("observations"),
    )


def compute_series_digests(entries: DataFrame) -> DataFrame:
    """Serialize each complete entry to a canonical JSON ``document`` with its SHA-256 ``digest``."""
    content_columns = ("metadata", "observations")
    document = canonical_json(
        struct(*content_columns), entries.select(*content_columns).schema
    )
    return entries.withColumn("document", document).select(
        "series_id",
        "document",
        size("observations").cast("bigint").alias("observation_count"),
        sha2("document", 256).alias("digest"),
    )
