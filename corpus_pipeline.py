"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the directory of the input tables.
All stages but the last preserve the input columns. Every stage accepts an empty table; see the
operators' docstrings for how nulls, ties and duplicate rows are handled.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from quotelake.llm.decontamination import drop_contaminated
from quotelake.llm.language_id import filter_by_language_score, train_language_model
from quotelake.llm.line_dedup import drop_repeated_lines
from quotelake.llm.packing import PackingConfig, pack_pieces
from quotelake.llm.simhash import drop_near_duplicates
from quotelake.llm.tables import read_corpus_table
from quotelake.session import LONG_TEXT_DEFAULTS, set_defaults
from quotelake.workspace import new_temp_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_small_batches(stage: Stage) -> Stage:
    """Set session batch sizes for long texts. They are not restored, as the result is lazy."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        set_defaults(spark, LONG_TEXT_DEFAULTS)
        return stage(spark, docs, sf_dir)

    return wrapper


@_with_small_batches
def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the language labels; drop null, letterless or mostly unknown-language texts."""
    return filter_by_language_score(docs, train_language_model(docs))


@_with_small_batches
def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines and passages (keep first), drop emptied rows, and update ``n_chars``."""
    return drop_repeated_lines(docs).withColumn("n_chars", length("text").cast("long"))


@_with_small_batches
def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


@_with_small_batches
def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an entire benchmark item or any of its word 10-grams."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


@_with_small_batches
def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row's token ids into 1,024-token sequences, returning one row per piece."""
    pieces = pack_pieces(docs, PackingConfig())
    return pieces.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    output_dir = new_temp_path(spark, "corpus")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs
