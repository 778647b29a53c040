"""Directory layout and manifests for the snapshots under an output root."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit

from quotelake import filesystem
from quotelake.errors import ManifestNotReadyError
from quotelake.operators.manifests import (
    ABSENT,
    COUNT_KEY_TO_DATASET,
    READY,
    validate_manifests,
)
from quotelake.operators.raw_layer import RAW_PRICE, RAW_SERIES
from quotelake.schemas import OBSERVATION_RECORD_SCHEMA, PRICE_RECORD_SCHEMA, to_ddl
from quotelake.sinks.dated import (
    UNCHANGED,
    WRITTEN,
    DatePartitionedDataset,
    WriteResult,
)
from quotelake.workspace import create_small_df

# Directory, format and schema of each snapshot dataset, keyed by its name in the manifest.
DATASETS = {
    "market_raw": ("raw/yfinance", "json", RAW_PRICE),
    "fred_raw": ("raw/fred", "json", RAW_SERIES),
    "market_curated": ("curated/market_prices", "parquet", PRICE_RECORD_SCHEMA),
    "economic_curated": (
        "curated/economic_observations",
        "parquet",
        OBSERVATION_RECORD_SCHEMA,
    ),
}

AUDIT = "audit"

# strftime format for deriving a run ID from its date.
RUN_ID_FORMAT = "batch-%Y%m%d"


def run_id(as_of: date) -> str:
    """Return the run ID for a date, which is stable across retries."""
    return as_of.strftime(RUN_ID_FORMAT)


@dataclass(frozen=True)
class Lake:
    """The snapshots stored under one root path, such as a bucket."""

    spark: SparkSession
    root: str

    def dataset(self, name: str) -> DatePartitionedDataset:
        """Return the named dataset from ``DATASETS``."""
        directory, file_format, schema = DATASETS[name]
        return DatePartitionedDataset(
            self.spark, self._path(directory), file_format, schema
        )

    def manifest_file(self, as_of: date) -> str:
        """Return the manifest path for a date."""
        return self._path(f"{AUDIT}/as_of={as_of}/summary.json")

    def write_manifest(
        self, as_of: date, writes: Mapping[str, WriteResult]
    ) -> WriteResult:
        """Commit a date by writing its manifest, once all of its datasets are stored.

        Changes are detected by comparing the manifest text, so no separate fingerprint is needed.
        """
        manifest = {
            "run_id": run_id(as_of),
            "as_of": str(as_of),
            "counts": {
                count_key: writes[name].row_count
                for count_key, name in COUNT_KEY_TO_DATASET.items()
            },
            "objects": {
                name: f"{directory}/as_of={as_of}"
                for name, (directory, *_) in DATASETS.items()
            },
        }
        text = json.dumps(manifest, sort_keys=True, separators=(",", ":"))
        if filesystem.read_text(self.spark, self.manifest_file(as_of)) == text:
            return WriteResult(UNCHANGED, 1)
        filesystem.write_text(self.spark, self.manifest_file(as_of), text)
        return WriteResult(WRITTEN, 1)

    def read_manifests(self, dates: Sequence[date] | None = None) -> DataFrame:
        """Read the manifests for ``dates`` (default: all), with the root as ``bucket_name``."""
        schema = {"value": "string", "as_of": "date"}
        if dates is None:
            files = self.spark.read.schema(to_ddl(schema)).text(
                self._path(AUDIT), wholetext=True
            )
        else:
            texts = (
                filesystem.read_text(self.spark, self.manifest_file(day))
                for day in dates
            )
            files = create_small_df(self.spark, zip(texts, dates), schema).dropna()
        bucket = lit(self.root).alias("bucket_name")
        return files.select(bucket, "as_of", col("value").alias("body"))

    def verify(self, dates: Sequence[date]) -> list[Row]:
        """Return the manifest validation results for ``dates``, raising if any is not ready."""
        return require_ready(self.read_manifests(dates), self.root, dates)

    def _path(self, relative_path: str) -> str:
        return f"{self.root.rstrip('/')}/{relative_path}"


def require_ready(
    manifests: DataFrame, bucket: str, dates: Sequence[date]
) -> list[Row]:
    """Validate a bucket's current manifests for the given dates and return the results.

    Raises ``ManifestNotReadyError`` listing every date that is not ready.
    """
    requested = manifests.filter(
        (col("bucket_name") == bucket) & col("as_of").isin(list(dates))
    )
    results = {row.as_of: row for row in validate_manifests(requested).collect()}
    statuses = {
        day: results[day].verdict if day in results else ABSENT for day in dates
    }
    failures = [
        f"{day} {status}" for day, status in statuses.items() if status != READY
    ]
    if failures:
        raise ManifestNotReadyError(f"{bucket} is not ready: {', '.join(failures)}")
    return [results[day] for day in dates]
