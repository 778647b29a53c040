"""Predefined corpus queries. Each takes a SparkSession and the directory of the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, lit, sha2, size

from quotelake.llm import quality, sharding
from quotelake.llm.decontamination import find_contamination
from quotelake.llm.language_id import identify_language, train_language_model
from quotelake.llm.line_dedup import deduplicate_lines
from quotelake.llm.packing import PackingConfig, pack_pieces
from quotelake.llm.pii import replace_personal_data
from quotelake.llm.simhash import find_near_duplicate_groups
from quotelake.llm.tables import read_corpus_table
from quotelake.workspace import materialize

NUM_SHARDS = 40
SURROGATE_KEY_SETTING = "spark.quotelake.surrogates.secret"
# For demos only: this key is public, so anyone can test guesses against its surrogates.
DEMO_SURROGATE_KEY = "quotelake trial key"


def detect_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, excluding the 25% ``held_out`` split from training."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 4
    docs = read_corpus_table(spark, data_dir, "documents")
    docs = docs.withColumn("held_out", fold.eqNullSafe(2))
    model = train_language_model(docs.filter(~col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def pack_document_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and checksum."""
    chunks = pack_pieces(
        read_corpus_table(spark, data_dir, "documents"), PackingConfig()
    )
    return chunks.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def pseudonymize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in every text with surrogates, using the key in ``SURROGATE_KEY_SETTING``."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, DEMO_SURROGATE_KEY).encode()
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, key).withColumn(
        "n_entities", size("entity_types")
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards balanced by byte size, co-locating exact duplicates."""
    sizes = materialize(
        sharding.compute_document_sizes(read_corpus_table(spark, data_dir, "documents"))
    )
    return sharding.assign_shards(
        sizes, sharding.link_exact_duplicates(sizes), NUM_SHARDS
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def measure_benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarize the matching items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def deduplicate_corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines and passages that already appear earlier in the corpus."""
    docs = deduplicate_lines(read_corpus_table(spark, data_dir, "documents"))
    return docs.select("doc_id", "text", size("removed_lines").alias("n_removed_lines"))


def classify_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the documents to keep, using the base checks and rules learned from the labels."""
    text_counts = quality.with_text_counts(
        read_corpus_table(spark, data_dir, "documents")
    )
    text_counts = materialize(text_counts.select("doc_id", *quality.COUNT_COLUMNS))
    rules = quality.learn_quality_rules(
        text_counts, read_corpus_table(spark, data_dir, "labels")
    )
    return quality.apply_quality_rules(text_counts, rules).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rule",
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
