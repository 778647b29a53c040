"""Parsing of provider documents: JSON objects mapping series id to ``{metadata, observations}``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    forall,
    from_json,
    inline,
    isnotnull,
    map_entries,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
)

from quotelake.functions.json_text import (
    deduplicate_keys,
    member_types,
    parse_json_strict,
)
from quotelake.functions.text import normalize_identifier
from quotelake.scaling.keyed import last_per_key
from quotelake.schemas import (
    MISSING_MARKER,
    RAW_OBSERVATION_SCHEMA,
    SERIES_ENTRY_SCHEMA,
    to_ddl,
    to_struct_ddl,
)

# Sort key for a series' entries; the latest entry sorts last.
ENTRY_ORDER = ("as_of", "document_id", "series_key")


def parse_series_entries(documents: DataFrame) -> DataFrame:
    """Parse each ``body`` into one row per series: ``series_key``, metadata and observations.

    Truncated bodies and error responses produce no rows, even if they start with valid entries.
    """
    passthrough_cols = [name for name in documents.columns if name != "body"]
    body = col("body")
    strict_entries = map_entries(
        parse_json_strict(body, f"map<string, {to_struct_ddl(SERIES_ENTRY_SCHEMA)}>")
    )
    entries = deduplicate_keys(coalesce(strict_entries, _parse_mistyped_entries(body)))
    return (
        documents.select(
            *passthrough_cols, inline(entries).alias("series_key", "entry")
        )
        .filter(isnotnull("entry"))
        .select(*passthrough_cols, "series_key", "entry.*")
    )


def _parse_mistyped_entries(body: Column) -> Column:
    """Parse each field separately, as a slower fallback that isolates type mismatches."""

    def parse_entry(member: Column) -> Column:
        text = member["value"]
        metadata = from_json(text, f"metadata {SERIES_ENTRY_SCHEMA['metadata']}")[
            "metadata"
        ]
        elements = from_json(text, "observations array<string>")["observations"]
        observations = transform(
            elements, lambda x: from_json(x, to_ddl(RAW_OBSERVATION_SCHEMA))
        )
        entry = struct(metadata.alias("metadata"), observations.alias("observations"))
        return struct(
            member["key"].alias("key"), when(text.isNotNull(), entry).alias("value")
        )

    members = deduplicate_keys(member_types(body))
    is_parseable = forall(
        members, lambda member: member["value"].isin("object", "null")
    )
    raw_entries = map_entries(from_json(body, "map<string, string>"))
    return when(is_parseable, transform(raw_entries, parse_entry))


def unnest_observations(entries: DataFrame) -> DataFrame:
    """Explode ``observations`` into rows with their raw fields and a 1-based ``position``."""
    passthrough_cols = [
        name for name in entries.columns if name not in ("metadata", "observations")
    ]
    exploded = entries.select(
        *passthrough_cols, posexplode_outer("observations").alias("index", "element")
    )
    # With plain posexplode, Catalyst infers a non-empty filter that parses each array again.
    return exploded.filter(col("index").isNotNull()).select(
        *passthrough_cols, (col("index") + 1).alias("position"), "element.*"
    )


def flatten_series(documents: DataFrame) -> DataFrame:
    """Flatten parseable documents into one row per raw, unvalidated observation."""
    return unnest_observations(parse_series_entries(documents))


def series_catalog(entries: DataFrame) -> DataFrame:
    """Return the latest metadata for each series, with the normalized series key as ``id``."""
    normalized = entries.filter(isnotnull("metadata")).select(
        normalize_identifier(col("series_key")).alias("name"), *ENTRY_ORDER, "metadata"
    )
    latest = last_per_key(normalized, ["name"], ENTRY_ORDER).select(
        "name", "metadata.*"
    )
    return latest.withColumn("id", col("name")).drop("name")


def profile_series(documents: DataFrame) -> DataFrame:
    """Profile each series from its latest entry and count the documents that contain it."""
    metadata_fields = ("title", "frequency", "units")
    values = col("values")
    entries = (
        parse_series_entries(documents)
        .withColumn("values", coalesce(col("observations.value"), array()))
        .select(
            normalize_identifier(col("series_key")).alias("series_id"),
            *ENTRY_ORDER,
            *(col("metadata")[name].alias(name) for name in metadata_fields),
            size(values).cast("bigint").alias("observations"),
            size(F.filter(values, lambda value: value == MISSING_MARKER))
            .cast("bigint")
            .alias("missing_markers"),
        )
    )
    per_document = last_per_key(entries, ["series_id", "document_id"], ["series_key"])
    latest = last_per_key(
        per_document, ["series_id"], ENTRY_ORDER, count("*").alias("documents")
    )
    return latest.select(
        "series_id", *metadata_fields, "documents", "observations", "missing_markers"
    )
