"""Tests for auditing, restoring and loading from versioned buckets."""

import math
from datetime import date, timedelta
from itertools import count

import pytest

from quotelake import filesystem
from quotelake.jobs.versions import VersionedLake, audit_versions, restore_snapshots
from quotelake.jobs.warehouse import Warehouse, load_warehouse
from quotelake.operators.file_versions import RECORD_TABLES
from quotelake.plans import lake as queries
from quotelake.plans.lake_sql import LAKE_FINDINGS_SQL
from tests.builders import AS_OF, NOON, make_manifest, minutes, write_tables
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    collect_rows,
    inject_crash,
    get_file_mtimes,
    to_naive_utc,
)

DAY_BEFORE = date(2026, 9, 24)
FAR_FUTURE = NOON + timedelta(days=36_500)


def make_price(event_id, close=10.0, **overrides):
    return {"event_id": event_id, "close": close, "ingested_at": NOON} | overrides


class LakeBuilder:
    """Build the tables of a synthetic lake whose snapshots are sealed at noon."""

    def __init__(self):
        table_names = ("lake_manifests", "lake_files", *RECORD_TABLES.values())
        self.tables = {name: [] for name in table_names}
        self.ids = count(1)

    def version(self, bucket, as_of=AS_OF, written_at=NOON):
        metadata = {"bucket_name": bucket, "as_of": as_of, "written_at": written_at}
        return {"version_id": next(self.ids), **metadata}

    def put(self, bucket, dataset, file_name, records, **version_kwargs):
        """Add a file version, or a delete marker if `records` is None."""
        version = self.version(bucket, **version_kwargs)
        file_metadata = {
            "dataset": dataset,
            "file_name": file_name,
            "deleted": records is None,
        }
        self.tables["lake_files"].append(version | file_metadata)
        for row_no, record in enumerate(records or [], 1):
            self.tables[RECORD_TABLES[dataset]].append(
                version | {"row_no": row_no} | record
            )

    def snapshot(self, bucket, prices, as_of=AS_OF, miscount=0, sealed=True):
        self.put(bucket, "market_curated", "a", prices, as_of=as_of)
        self.put(
            bucket,
            "economic_curated",
            "a",
            [{"observation_id": str(as_of)}],
            as_of=as_of,
        )
        for dataset in ("market_raw", "fred_raw"):
            self.put(bucket, dataset, "a", [{"line": "{}"}], as_of=as_of)
        counts = {"market_prices": len(prices) + miscount, "economic_observations": 1}
        if sealed:
            body = make_manifest(as_of, counts=counts)
            self.tables["lake_manifests"].append(
                self.version(bucket, as_of) | {"body": body}
            )


@pytest.fixture(scope="module")
def damaged_dir(tmp_path_factory):
    builder = LakeBuilder()
    prices = [
        make_price("x"),
        make_price("x"),
        make_price("y", math.nan),
        make_price(None, None),
    ]
    for bucket in ("regrouped", "edited"):
        builder.snapshot(bucket, prices)
    builder.snapshot("miscounted", prices, miscount=1)
    builder.snapshot("unsealed", prices, sealed=False)
    for bucket, dataset, file_name, records in [
        ("regrouped", "market_curated", "a", prices[:1:-1]),
        (
            "regrouped",
            "market_curated",
            "b",
            [make_price("x", ingested_at=FAR_FUTURE)] * 2,
        ),
        ("edited", "market_curated", "a", [make_price("x", 10.000001), *prices[1:]]),
        ("edited", "market_curated", "copy", prices[2:3]),
        ("edited", "fred_raw", "a", None),
        ("miscounted", "market_raw", "a", []),
    ]:
        builder.put(bucket, dataset, file_name, records, written_at=FAR_FUTURE)
    return write_tables(tmp_path_factory.mktemp("lake"), **builder.tables)


@pytest.mark.parametrize("tables", ["sample_dir", "empty_dir"])
def test_audit_matches_record_level_comparison(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    findings_df = queries.audit_lake(spark, data_dir).drop(
        "sealed_fingerprint", "stored_fingerprint"
    )
    assert_matches_sql(findings_df, LAKE_FINDINGS_SQL, data_dir)


def test_audit_distinguishes_corruption_from_file_layout_changes(spark, damaged_dir):
    findings_df = queries.audit_lake(spark, damaged_dir)
    columns = (
        "bucket_name",
        "dataset",
        "verdict",
        "lost_files",
        "added_files",
        "edited_files",
    )
    rows = collect_rows(
        findings_df,
        *columns,
        findings_df.sealed_fingerprint == findings_df.stored_fingerprint,
    )
    assert len(rows) == 3 * 4
    assert [row for row in rows if row[2:] != ("INTACT", "", "", "", True)] == [
        ("edited", "fred_raw", "MISSING", "a", "", "", False),
        ("edited", "market_curated", "CHANGED", "", "copy", "a", False),
        ("miscounted", "market_curated", "MISCOUNTED", "", "", "", True),
        ("miscounted", "market_raw", "CHANGED", "", "", "a", False),
        ("regrouped", "market_curated", "INTACT", "", "b", "a", True),
    ]


def test_restore_writes_sealed_records_as_new_versions(spark, damaged_dir, root):
    lake = VersionedLake(spark, damaged_dir, root)
    assert collect_rows(restore_snapshots(lake).drop("as_of")) == [
        ("edited", "fred_raw", "RESTORED", 1, 0, 1),
        ("edited", "market_curated", "RESTORED", 1, 2, 4),
        ("miscounted", "market_curated", "NEEDS_BACKFILL", 0, 0, 4),
        ("miscounted", "market_raw", "NEEDS_BACKFILL", 0, 0, 0),
    ]
    restore_output = VersionedLake(spark, root)
    file_versions = collect_rows(
        restore_output.table("lake_files"), "file_name", "deleted"
    )
    assert file_versions == [("a", False), ("a", False), ("copy", True)]
    assert (
        collect_rows(restore_output.table("lake_prices"), "ingested_at")
        == [(to_naive_utc(NOON),)] * 4
    )


def test_interrupted_restore_resumes_without_rewriting_files(
    spark, damaged_dir, root, monkeypatch
):
    def list_data_files():
        return sorted(
            path.split("/")[-1] for path in get_file_mtimes(root) if "part-" in path
        )

    lake = VersionedLake(spark, damaged_dir, root)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash(
            patch,
            filesystem,
            "publish_file",
            lambda _, staged_path, path: "lake_files" in path,
        )
        restore_snapshots(lake)
    files_after_crash = list_data_files()

    assert set(collect_rows(restore_snapshots(lake), "outcome")) == {
        ("NEEDS_BACKFILL",)
    }
    assert list_data_files() == files_after_crash
    assert (
        audit_versions(lake)
        .filter("bucket_name = 'edited' AND verdict <> 'INTACT'")
        .isEmpty()
    )


def test_complete_snapshots_load_idempotently_in_any_order(
    spark, tmp_path, root, monkeypatch
):
    builder = LakeBuilder()

    def load():
        load_warehouse(
            VersionedLake(spark, write_tables(tmp_path, **builder.tables)), root
        )

    def read_warehouse_state():
        prices_df, observations_df = (
            table.read() for table in Warehouse(spark, root).tables.values()
        )
        return collect_rows(prices_df, "event_id", "close"), observations_df.count()

    builder.snapshot("main", [make_price("x", None), make_price(None)])
    builder.snapshot("miscounted", [make_price("x")], miscount=1)
    builder.snapshot("unsealed", [make_price("x")], sealed=False)
    load()
    assert collect_rows(
        Warehouse(spark, root).ledger.read(), "bucket_name", "status"
    ) == [
        ("main", "LOADED"),
        ("miscounted", "MISCOUNTED"),
        ("unsealed", "ABSENT"),
    ]
    mtimes_before = get_file_mtimes(root)
    load()
    assert get_file_mtimes(root) == mtimes_before

    builder.snapshot("main", [make_price("x", 1.0), make_price("old", 2.0)], DAY_BEFORE)
    corrected_prices = [make_price("x", None), make_price("new", 3.0)]
    builder.put(
        "main", "market_curated", "a", corrected_prices, written_at=NOON + minutes(1)
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash(
            patch,
            filesystem,
            "publish_file",
            lambda _, staged_path, path: "/economic_" in path,
        )
        load()
    assert read_warehouse_state() == ([("x", None)], 1)
    load()
    assert read_warehouse_state() == ([("new", 3.0), ("old", 2.0), ("x", None)], 2)
