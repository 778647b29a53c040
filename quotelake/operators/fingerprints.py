"""Content fingerprints for checking whether two sets of rows are equal."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, sha2, to_json, xxhash64
from pyspark.sql.types import AtomicType, StructField

from quotelake.functions.json_text import LOSSLESS_WRITE_OPTIONS
from quotelake.scaling.keyed import join_lookup
from quotelake.schemas import BAR_VALUES
from quotelake.workspace import materialize

# Number of independently seeded 64-bit hashes per row. Changing it invalidates stored fingerprints.
_HASHES_PER_ROW = 2


def fingerprint_agg(df: DataFrame, content_columns: Sequence[str]) -> Column:
    """Build an aggregate expression that hashes a group's ``content_columns`` to 64 hex digits.

    Row hashes are summed, which allows partial aggregation and makes the result independent of
    row order and partitioning, but sensitive to duplicate rows. This detects accidental changes;
    it does not protect against deliberate tampering.
    """
    hash_sums = [
        F.sum(row_hash).cast("string") for row_hash in row_hashes(df, content_columns)
    ]
    summary = concat_ws(
        "|", lit(",".join(content_columns)), count("*").cast("string"), *hash_sums
    )
    return sha2(summary, 256)


def row_hashes(df: DataFrame, content_columns: Sequence[str]) -> list[Column]:
    """Return independent row hashes of ``content_columns``, as decimals so sums cannot overflow."""
    inputs = [
        column for name in content_columns for column in _hash_inputs(df.schema[name])
    ]
    seeds = map(lit, range(_HASHES_PER_ROW))
    return [xxhash64(seed, *inputs).cast("decimal(28, 0)") for seed in seeds]


def compute_content_fingerprints(
    df: DataFrame, keys: Sequence[str], content_columns: Sequence[str]
) -> DataFrame:
    """Compute the ``row_count`` and the ``fingerprint`` of ``content_columns`` for each key."""
    return df.groupBy(*keys).agg(
        count("*").alias("row_count"),
        fingerprint_agg(df, content_columns).alias("fingerprint"),
    )


def _hash_inputs(field: StructField) -> list[Column]:
    """Return a column's hash inputs, including a null flag because ``xxhash64`` skips nulls."""
    value = col(f"`{field.name}`")
    atomic_value = (
        value
        if isinstance(field.dataType, AtomicType)
        else to_json(value, LOSSLESS_WRITE_OPTIONS)
    )
    return [value.isNull(), atomic_value]


def fingerprint_responses(records: DataFrame) -> DataFrame:
    """Fingerprint each response; ``same_as`` is the first ``fetch_id`` with identical content."""
    responses = materialize(
        compute_content_fingerprints(
            records, ["fetch_id"], ["symbol", "event_time", *BAR_VALUES]
        )
    )
    first_fetches = responses.groupBy("fingerprint").agg(
        F.min("fetch_id").alias("same_as")
    )
    return join_lookup(responses, first_fetches, ["fingerprint"])
