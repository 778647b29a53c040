"""Maintenance jobs for the consumer's tables: quarantine replay and small-file compaction."""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    input_file_name,
    lit,
    pmod,
    size,
    when,
)

from quotelake import filesystem
from quotelake.errors import StorageError
from quotelake.functions.aggregates import total_volume
from quotelake.operators.messages import (
    NORMALIZABLE_REASONS,
    accepted_bars,
    check_messages,
    parse_messages,
    normalize_messages,
)
from quotelake.scaling.calendar import join_by_day
from quotelake.scaling.keyed import join_lookup, flag_first_per_key
from quotelake.schemas import ACCEPTED_BAR_SCHEMA, ARRIVAL_ORDER, KAFKA_COORDINATES
from quotelake.streaming.outputs import (
    ACCEPTED,
    SOURCES_FILE,
    StreamOutputs,
    dated_name,
)
from quotelake.workspace import materialize, create_small_df

TARGET_FILE_BYTES = 256 * 2**20

_MAX_FILE_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def replay_quarantine(outputs: StreamOutputs) -> DataFrame:
    """Normalize messages quarantined for formatting errors and insert the recovered bars.

    Returns each replayed message's ``outcome``: its new rejection reason, ``ALREADY_ACCEPTED``,
    ``RECOVERED``, or ``DUPLICATE`` of an earlier recovered message. Existing bars are never
    updated and only new IDs are inserted, so the replay is idempotent.

    Afterwards, the consumer rejects redeliveries of the recovered bars. It cannot see them while
    the replay is running, so pause it for the duration. If concurrently written bars are
    detected, ``StorageError`` is raised and nothing is inserted.
    """
    outputs.appender(ACCEPTED).finish()
    initial_files = set(outputs.small_files(compacted=False))
    replayable = (
        outputs.quarantine()
        .filter(col("rejection_reason").isin(*NORMALIZABLE_REASONS))
        .withColumnRenamed("rejection_reason", "old_reason")
    )
    parsed = materialize(parse_messages(replayable).drop("raw_value"))
    checked = check_messages(normalize_messages(parsed))

    # The accepted table is by far the larger side, so filter it to the replayed IDs first.
    existing_ids = (
        outputs.accepted()
        .join(checked.select("event_id").distinct(), "event_id", "left_semi")
        .select("event_id", lit(True).alias("is_stored"))
        .distinct()
    )
    flagged = flag_first_per_key(
        checked, ["event_id", "rejection_reason"], ARRIVAL_ORDER, "is_first"
    )
    outcome_if_valid = (
        when(col("is_stored"), "ALREADY_ACCEPTED")
        .when(col("is_first"), "RECOVERED")
        .otherwise("DUPLICATE")
    )
    # The outcomes depend on the table's state before the insert, so materialize them first.
    outcomes = materialize(
        join_lookup(flagged, existing_ids, ["event_id"], "left").withColumn(
            "outcome", coalesce("rejection_reason", outcome_if_valid)
        )
    )
    recovered = accepted_bars(outcomes.filter(col("outcome") == "RECOVERED"))
    if not recovered.isEmpty():
        if not initial_files.issuperset(outputs.small_files(compacted=False)):
            raise StorageError(
                "bars were stored during the replay; pause the consumer and retry"
            )
        outputs.insert(recovered)
    return outcomes.select(*KAFKA_COORDINATES, "event_id", "old_reason", "outcome")


@dataclass(frozen=True)
class CompactionResult:
    """Active file counts per date before compaction, and the dates that were rewritten."""

    files_before: dict[str, int]
    rewritten: list[str]


def compact_accepted(
    outputs: StreamOutputs,
    target_file_bytes: int = TARGET_FILE_BYTES,
    dates: Sequence[date] | None = None,
) -> CompactionResult:
    """Compact the accepted table, or only the given ``dates``, into fewer, larger files.

    Readers switch to the compacted files atomically, so an interruption loses no rows and the
    consumer can keep appending. Dates without new small files are skipped. Nothing is deleted:
    ``outputs.small_files(compacted=True)`` lists the files that are no longer read.
    """
    spark, table = outputs.spark, outputs.compacted()
    small_files = _group_files_by_date(outputs.small_files(compacted=False), dates)
    compacted_files = _group_files_by_date(table.read().inputFiles(), dates)
    files_before = {
        day: len(small_files.get(day, [])) + len(compacted_files.get(day, []))
        for day in {*small_files, *compacted_files}
    }
    if not small_files:
        return CompactionResult(files_before, [])

    def get_target_file_count(day: str) -> int:
        total_bytes = sum(
            filesystem.get_size_bytes(spark, path)
            for path in (*small_files[day], *table.folders([day]))
        )
        return min(files_before[day], math.ceil(total_bytes / target_file_bytes))

    appended = outputs.read_bars(
        [path for paths in small_files.values() for path in paths]
    )
    bars = table.read(small_files).unionByName(appended)
    with _unsorted_writes(spark):
        loads = table.write_load(
            _repartition_by_file_count(
                bars, {day: get_target_file_count(day) for day in small_files}
            )
        )
    for day, load in loads.items():
        source_files = [
            *outputs.compacted_sources(table.folders([day])),
            *map(dated_name, small_files[day]),
        ]
        filesystem.write_text(
            spark, f"{table.folder(load, day)}/{SOURCES_FILE}", "\n".join(source_files)
        )
    table.commit_loads({day: [load] for day, load in loads.items()})
    return CompactionResult(files_before, sorted(loads))


def _group_files_by_date(
    files: Iterable[str], dates: Sequence[date] | None
) -> dict[str, list[str]]:
    files_by_date = defaultdict(list)
    for path in files:
        files_by_date[path.split("/")[-2].removeprefix("event_date=")].append(path)
    selected_dates = files_by_date if dates is None else set(map(str, dates))
    return {day: paths for day, paths in files_by_date.items() if day in selected_dates}


def _repartition_by_file_count(
    bars: DataFrame, file_counts: dict[str, int]
) -> DataFrame:
    """Hash-partition each date's bars evenly into one partition per target file."""
    partition_plan = create_small_df(
        bars.sparkSession,
        zip(
            file_counts,
            file_counts.values(),
            accumulate(file_counts.values(), initial=0),
        ),
        {"event_date": "string", "tasks": "int", "first_task": "int"},
    ).withColumn("event_date", col("event_date").cast("date"))
    partition_id = col("first_task") + pmod(
        F.hash(*KAFKA_COORDINATES, "event_id"), col("tasks")
    )
    repartitioned = join_by_day(bars, partition_plan, "event_date").repartitionById(
        sum(file_counts.values()), partition_id
    )
    return repartitioned.select(*ACCEPTED_BAR_SCHEMA)


@contextmanager
def _unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent file writers so single-date tasks write without sorting.

    By default, Spark first sorts by date, which buffers the whole file's rows. With this setting
    it sorts only once a task opens a second file.
    """
    previous_value = spark.conf.get(_MAX_FILE_WRITERS_SETTING)
    spark.conf.set(_MAX_FILE_WRITERS_SETTING, max(2, int(previous_value)))
    try:
        yield
    finally:
        spark.conf.set(_MAX_FILE_WRITERS_SETTING, previous_value)


def build_compaction_report(
    outputs: StreamOutputs, compaction: CompactionResult
) -> DataFrame:
    """Return summary statistics and before/after file counts for each compacted date."""
    files_before = create_small_df(
        outputs.spark,
        compaction.files_before.items(),
        {"day": "string", "files_before": "bigint"},
    ).select(col("day").cast("date").alias("event_date"), "files_before")
    bars = outputs.compacted().read(compaction.files_before)

    # Combining a distinct count with string min/max would make Spark expand and sort every row.
    # Instead, count symbols separately and use collect_set for each date's few file names.
    symbol_counts = bars.groupBy("event_date").agg(
        count_distinct("symbol").alias("symbols")
    )
    daily_stats = (
        bars.withColumn("file", input_file_name())
        .groupBy("event_date")
        .agg(
            count("*").alias("bars"),
            total_volume(),
            F.min("event_id").alias("least_id"),
            F.max("event_id").alias("greatest_id"),
            size(collect_set("file")).cast("bigint").alias("files_after"),
        )
    )
    metric_columns = ("bars", "symbols", "volume", "least_id", "greatest_id")
    return join_by_day(
        join_by_day(daily_stats, symbol_counts, "event_date"),
        files_before,
        "event_date",
    ).select("event_date", *metric_columns, "files_before", "files_after")
