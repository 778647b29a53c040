"""Audit committed snapshots against the files currently in storage.

A manifest only records what was written. Files can be lost, duplicated or modified afterwards.
"""

from collections.abc import Iterator, Sequence
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from quotelake import filesystem
from quotelake.jobs.lake import Lake
from quotelake.operators.manifests import (
    COUNT_KEY_TO_DATASET,
    READY,
    validate_manifests,
)
from quotelake.workspace import create_small_df

_FINDING_SCHEMA = {
    "as_of": "date",
    "dataset": "string",
    "sealed_rows": "bigint",
    "stored_rows": "bigint",
    "finding": "string",
}


def audit_lake(lake: Lake, dates: Sequence[date] | None = None) -> DataFrame:
    """Recompute and check curated row counts and fingerprints for these ready dates, or for all.

    ``finding`` is ``INTACT``, ``COUNT_DIFFERS`` or ``CONTENT_DIFFERS``.
    """
    validated = validate_manifests(lake.read_manifests(dates))
    ready_manifests = validated.filter(col("verdict") == READY).collect()
    findings = [
        finding
        for key in COUNT_KEY_TO_DATASET
        for finding in _audit_dataset(lake, key, ready_manifests)
    ]
    return create_small_df(lake.spark, findings, _FINDING_SCHEMA)


def _audit_dataset(
    lake: Lake, count_key: str, manifests: Sequence[Row]
) -> Iterator[tuple]:
    dataset = lake.dataset(COUNT_KEY_TO_DATASET[count_key])
    expected = {manifest.as_of: manifest[count_key] for manifest in manifests}
    stored_dates = [
        day for day in expected if filesystem.exists(lake.spark, dataset.folder(day))
    ]
    actual = {
        day: summary
        for day, *summary in dataset.summarize(dataset.read(stored_dates)).collect()
    }

    for day, expected_count in expected.items():
        actual_count, fingerprint = actual.get(day, (0, None))
        if actual_count != expected_count:
            finding = "COUNT_DIFFERS"
        elif fingerprint != dataset.fingerprint(day):
            finding = "CONTENT_DIFFERS"
        else:
            finding = "INTACT"
        yield day, count_key, expected_count, actual_count, finding
