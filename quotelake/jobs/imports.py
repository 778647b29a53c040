"""Import saved provider files into the raw and curated layers, all-or-nothing per file."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_and,
    col,
    concat,
    isnull,
    lit,
    rtrim,
    struct,
    translate,
    when,
)

from quotelake import filesystem
from quotelake.functions.json_text import canonical_json
from quotelake.functions.times import timestamp_literal, iso_utc
from quotelake.operators.bar_files import check_bar_lines
from quotelake.operators.bars import to_price_records
from quotelake.operators.documents import flatten_series
from quotelake.operators.observations import check_observations, to_observation_records
from quotelake.operators.raw_layer import RAW_PRICE
from quotelake.scaling.keyed import join_lookup
from quotelake.schemas import (
    OBSERVATION_RECORD_SCHEMA,
    PRICE_RECORD_SCHEMA,
    PRICE_SOURCE,
    SERIES_SOURCE,
    Schema,
    to_ddl,
)
from quotelake.sinks.appended import Appender
from quotelake.workspace import (
    broadcast_if_small,
    materialize,
    run_concurrently,
    create_small_df,
)

BARS, SERIES = "bars", "series"
LOADED = "LOADED"

_FILE_KEYS = ["kind", "source_id"]
_LINE_SCHEMA: Schema = {"source_id": "bigint", "line_no": "bigint"}
_DOCUMENT_SCHEMA: Schema = {"source_id": "bigint", "as_of": "date"}
_RAW_BAR_SCHEMA = {
    "provider": "string",
    **_LINE_SCHEMA,
    **RAW_PRICE,
    "extras": "map<string, string>",
}

# Directory, format and schema of each dataset. The list of loaded files is appended to last.
_DATASETS = {
    "raw_bars": (f"raw/{PRICE_SOURCE}_files", "json", _RAW_BAR_SCHEMA),
    "raw_series": (
        f"raw/{SERIES_SOURCE}_files",
        "json",
        {**_DOCUMENT_SCHEMA, "series": "string"},
    ),
    "prices": (
        "curated/imported_prices",
        "parquet",
        PRICE_RECORD_SCHEMA | _LINE_SCHEMA,
    ),
    "observations": (
        "curated/imported_observations",
        "parquet",
        OBSERVATION_RECORD_SCHEMA | _DOCUMENT_SCHEMA,
    ),
    "files": ("imports/files", "parquet", {"kind": "string", "source_id": "bigint"}),
}


@dataclass(frozen=True)
class ImportStore:
    """Read access to the imported datasets under an output root."""

    spark: SparkSession
    root: str

    def read(self, name: str) -> DataFrame:
        """Read ``raw_bars``, ``raw_series``, ``prices``, ``observations`` or loaded ``files``."""
        directory, file_format, schema = _DATASETS[name]
        if not filesystem.exists(self.spark, f"{self.root}/{directory}"):
            return create_small_df(self.spark, [], schema)
        return self.spark.read.load(
            f"{self.root}/{directory}", file_format, to_ddl(schema)
        )


def load_saved_files(
    bar_files: DataFrame,
    documents: DataFrame,
    output_root: str,
    ingested_at: datetime | None = None,
) -> DataFrame:
    """Import the files whose rows are all valid, and return each file's ``kind`` and ``status``.

    The inputs match the ``bar_files`` and ``series_documents`` tables, which
    :mod:`quotelake.sources.files` builds from paths. The status is ``LOADED``, ``REFUSED`` if any
    row is invalid, or ``EMPTY``. The raw layer retains what the curated layer drops: extra CSV
    columns, and a document's metadata and unknown fields. Previously loaded IDs are skipped.
    """
    spark = bar_files.sparkSession
    appender = Appender(spark, output_root.rstrip("/"), "imports/receipts")
    appender.finish()

    bar_files = bar_files.withColumnRenamed("file_id", "source_id")
    documents = documents.withColumnRenamed("document_id", "source_id")
    raw_observations = flatten_series(documents).withColumnRenamed(
        "series_key", "series_id"
    )
    checked = check_observations(raw_observations).withColumn(
        "valid", col("violations") == ""
    )
    lines, observations = run_concurrently(
        spark,
        lambda: materialize(check_bar_lines(bar_files)),
        lambda: materialize(checked),
    )
    statuses = materialize(
        _get_file_statuses(BARS, bar_files, lines).union(
            _get_file_statuses(SERIES, documents, observations)
        )
    )
    loaded_files = ImportStore(spark, appender.root).read("files")
    new_files = broadcast_if_small(
        statuses.filter(col("status") == LOADED).join(loaded_files, _FILE_KEYS, "anti")
    )
    if new_files.isEmpty():
        return statuses

    ingested_at_col = timestamp_literal(ingested_at or datetime.now(UTC))

    def filter_to_new_files(kind: str, df: DataFrame) -> DataFrame:
        df = df.withColumns({"kind": lit(kind), "ingested_at": ingested_at_col})
        return join_lookup(df, new_files, _FILE_KEYS, "left_semi")

    lines = filter_to_new_files(BARS, lines)
    observations = filter_to_new_files(SERIES, observations)
    datasets = {
        "raw_bars": _serialize_raw_bars(lines),
        "raw_series": _serialize_raw_documents(filter_to_new_files(SERIES, documents)),
        "prices": to_price_records(lines),
        "observations": to_observation_records(observations),
        "files": new_files,
    }
    writers = {
        directory: (
            datasets[name].write.format("text")
            if file_format == "json"
            else datasets[name].select(*schema).write.format(file_format)
        )
        for name, (directory, file_format, schema) in _DATASETS.items()
    }
    appender.append(appender.last_number() + 1, writers)
    return statuses


def _get_file_statuses(kind: str, files: DataFrame, checked: DataFrame) -> DataFrame:
    file_validity = checked.groupBy("source_id").agg(bool_and("valid").alias("sound"))
    status = (
        when(isnull("sound"), "EMPTY").when(col("sound"), LOADED).otherwise("REFUSED")
    )
    files_with_validity = files.select("source_id").join(
        file_validity, "source_id", "left"
    )
    return files_with_validity.select(
        lit(kind).alias("kind"), "source_id", status.alias("status")
    )


def _to_json_line(df: DataFrame, *columns: str) -> Column:
    return canonical_json(struct(*columns), df.select(*columns).schema)


def _serialize_raw_bars(lines: DataFrame) -> DataFrame:
    lines = lines.withColumns(
        {
            "provider": lit(PRICE_SOURCE),
            "symbol": col("normal_symbol"),
            "event_time": iso_utc(col("event_time")),
        }
    )
    return lines.select(_to_json_line(lines, *_RAW_BAR_SCHEMA).alias("line"))


def _serialize_raw_documents(documents: DataFrame) -> DataFrame:
    """Wrap each original document in a single-line JSON envelope with its source metadata."""
    documents = documents.withColumn("provider", lit(SERIES_SOURCE))
    envelope_prefix = rtrim(
        _to_json_line(documents, "provider", *_DOCUMENT_SCHEMA), lit("}")
    )
    series = translate("body", "\r\n", "  ")
    return documents.select(
        concat(envelope_prefix, lit(',"series":'), series, lit("}")).alias("line")
    )
