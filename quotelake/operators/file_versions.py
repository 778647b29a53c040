"""Audit snapshots in versioned buckets by comparing file versions at seal time with current ones.

Records are aggregated map-side to a row count and two hash sums per file version. All later steps
operate on file-level rows.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    create_map,
    explode,
    greatest,
    inline,
    isnotnull,
    lit,
    sha2,
    sort_array,
    struct,
    when,
)

from quotelake.functions.rules import first_violation
from quotelake.operators.fingerprints import row_hashes
from quotelake.operators.manifests import (
    COUNT_KEY_TO_DATASET,
    READY,
    get_latest_manifests,
    validate_manifests,
)
from quotelake.operators.selection import union_sources
from quotelake.scaling.keyed import join_lookup

SNAPSHOT_KEY = ("bucket_name", "as_of")
DATASET_KEY = (*SNAPSHOT_KEY, "dataset")
INTACT = "INTACT"

# Maps each dataset to the table that stores its files' records.
RECORD_TABLES = {
    "market_raw": "lake_raw_lines",
    "fred_raw": "lake_raw_lines",
    "market_curated": "lake_prices",
    "economic_curated": "lake_observations",
}

_METADATA_COLUMNS = ("version_id", "row_no", "ingested_at")
_SIDES = ("sealed", "stored")
_HASH_COLUMNS = ("first_hash", "second_hash")


def validate_snapshots(manifests: DataFrame) -> DataFrame:
    """Validate each snapshot's latest manifest and return its write time as ``sealed_at``."""
    validated = validate_manifests(get_latest_manifests(manifests), "written_at")
    return validated.withColumnRenamed("written_at", "sealed_at")


def get_sealed_snapshots(manifests: DataFrame) -> DataFrame:
    """Return the snapshots whose latest manifest is ``READY``."""
    return validate_snapshots(manifests).filter(col("verdict") == READY).drop("verdict")


def resolve_file_versions(files: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Resolve each snapshot file's seal-time (``sealed``) and current (``stored``) version.

    Either is null if the file did not exist yet or had been deleted at that time.
    """
    version = struct("written_at", "version_id", "deleted")

    def active_version_id(latest: Column) -> Column:
        return when(~latest["deleted"], latest["version_id"])

    dataset_to_table = create_map(
        *(lit(name) for pair in RECORD_TABLES.items() for name in pair)
    )
    tracked_files = files.filter(col("dataset").isin(*RECORD_TABLES))
    written_by_seal_time = col("written_at") <= col("sealed_at")
    return (
        join_lookup(
            tracked_files, snapshots.select(*SNAPSHOT_KEY, "sealed_at"), SNAPSHOT_KEY
        )
        .groupBy(*DATASET_KEY, "file_name")
        .agg(
            active_version_id(F.max(when(written_by_seal_time, version))).alias(
                "sealed"
            ),
            active_version_id(F.max(version)).alias("stored"),
            F.max("written_at").alias("last_written_at"),
        )
        .withColumn("table", dataset_to_table[col("dataset")])
    )


def audit_snapshots(
    sealed_snapshots: DataFrame,
    files: DataFrame,
    records_by_table: Mapping[str, DataFrame],
) -> DataFrame:
    """Compare each sealed snapshot's datasets at seal time with their current contents.

    ``files`` is the output of :func:`resolve_file_versions`, and ``records_by_table`` holds the
    ``RECORD_TABLES``. The ``verdict`` is ``MISSING`` if no file currently exists, ``CHANGED`` if
    the records differ, ``MISCOUNTED`` if the row count does not match the manifest, and ``INTACT``
    otherwise. It ignores record order, how records are split across files, and ``ingested_at``.
    Lost, added and edited files are also listed.
    """
    totals = struct(
        count("*").alias("rows"), *(F.sum(name).alias(name) for name in _HASH_COLUMNS)
    )
    version_totals = (
        _hash_records(records_by_table).groupBy("table", "version_id").agg(totals)
    )
    for side in _SIDES:
        side_totals = version_totals.toDF("table", side, f"{side}_content")
        files = join_lookup(files, side_totals, ["table", side], "left")

    def collect_file_names(condition: Column) -> Column:
        names = collect_list(when(condition, col("file_name")))
        return array_join(sort_array(names), ",")

    def sum_field(side: str, field: str) -> Column:
        return coalesce(F.sum(f"{side}_content.{field}"), lit(0))

    def fingerprint(side: str) -> Column:
        return sha2(
            concat_ws(
                "|", *(sum_field(side, field) for field in ("rows", *_HASH_COLUMNS))
            ),
            256,
        )

    manifest_counts = (
        when(col("dataset") == name, col(key))
        for key, name in COUNT_KEY_TO_DATASET.items()
    )
    datasets = sealed_snapshots.withColumn(
        "dataset", explode(lit(list(RECORD_TABLES)))
    ).select(*DATASET_KEY, coalesce(*manifest_counts).alias("manifest_rows"))
    existed_at_seal, exists_now = map(isnotnull, _SIDES)
    content_changed = ~col("sealed_content").eqNullSafe(col("stored_content"))
    summary = (
        union_sources(datasets, files)
        .groupBy(*DATASET_KEY)
        .agg(
            F.max("manifest_rows").alias("manifest_rows"),
            *(sum_field(side, "rows").alias(f"{side}_rows") for side in _SIDES),
            collect_file_names(existed_at_seal & ~exists_now).alias("lost_files"),
            collect_file_names(exists_now & ~existed_at_seal).alias("added_files"),
            collect_file_names(existed_at_seal & exists_now & content_changed).alias(
                "edited_files"
            ),
            *(fingerprint(side).alias(f"{side}_fingerprint") for side in _SIDES),
            *(count(side).alias(f"{side}_files") for side in _SIDES),
        )
    )
    violation = first_violation(
        {
            "MISSING": col("stored_files") == 0,
            "CHANGED": col("sealed_fingerprint") != col("stored_fingerprint"),
            "MISCOUNTED": col("stored_rows") != col("manifest_rows"),
        }
    )
    verdict = coalesce(violation, lit(INTACT)).alias("verdict")
    return summary.select(*DATASET_KEY, verdict, *summary.columns[len(DATASET_KEY) :])


def count_record_changes(
    files: DataFrame, records_by_table: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the records each dataset would gain and lose by rolling ``files`` back to ``sealed``."""
    signed_versions = (
        struct(col(side).alias("version_id"), lit(sign).alias("sign"))
        for side, sign in zip(_SIDES, (1, -1))
    )
    versions = files.select(
        *DATASET_KEY, "table", inline(array(*signed_versions))
    ).dropna()
    count_delta = col("copies")
    return (
        join_lookup(_hash_records(records_by_table), versions, ["table", "version_id"])
        .groupBy(*DATASET_KEY, *_HASH_COLUMNS)
        .agg(F.sum("sign").alias("copies"))
        .groupBy(*DATASET_KEY)
        .agg(
            F.sum(greatest(count_delta, lit(0))).alias("rows_gained"),
            F.sum(greatest(-count_delta, lit(0))).alias("rows_removed"),
        )
    )


def _hash_records(records_by_table: Mapping[str, DataFrame]) -> DataFrame:
    def hash_rows(table: str, df: DataFrame) -> DataFrame:
        content_columns = [name for name in df.columns if name not in _METADATA_COLUMNS]
        hashed = df.select(lit(table), "version_id", *row_hashes(df, content_columns))
        return hashed.toDF("table", "version_id", *_HASH_COLUMNS)

    return union_sources(
        *(hash_rows(table, df) for table, df in records_by_table.items())
    )
