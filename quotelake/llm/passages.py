"""Find duplicate passages across a corpus, regardless of line boundaries.

See :mod:`quotelake.llm.word_windows` for definitions of windows, fingerprints and segments.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, inline, posexplode, struct

from quotelake import filesystem
from quotelake.llm.rows import document_key, map_text_slices
from quotelake.llm.word_windows import winnow_words
from quotelake.scaling.keyed import join_lookup
from quotelake.workspace import broadcast_if_small, materialize, new_temp_path

_SEGMENTS_SCHEMA = (
    "array<struct<fingerprint: long, content: long, begin: int, end: int>>"
)
_WINDOWS_SCHEMA = "array<struct<fingerprint: long, crowded: boolean, begin: int, hashes: array<long>>>"

# A fingerprint with more distinct segments than this is a hot key, and its windows are
# distributed across all tasks to avoid skew.
_HOT_KEY_THRESHOLD = 32


def find_duplicate_passages(docs: DataFrame, min_words: int) -> DataFrame:
    """Return word ``spans`` per ``document`` covering exactly the windows that occurred earlier.

    A segment identical to an earlier one is a duplicate in full. When different segments share a
    fingerprint, the match ends inside them, so their individual windows are compared to find the
    exact word boundaries on both sides. A window's first occurrence is always in the first
    occurrence of its segment, so only those segments are re-read. Spans are zero-based word
    offsets with an exclusive ``end``, and may overlap.
    """
    spark = docs.sparkSession
    doc_key = document_key().alias("document")
    temp_dir = new_temp_path(spark, "passages")

    def checkpoint_to_parquet(df: DataFrame, name: str) -> DataFrame:
        # Hashes rarely repeat, so dictionary encoding would only add overhead.
        df.write.option("parquet.enable.dictionary", "false").parquet(
            f"{temp_dir}/{name}"
        )
        return spark.read.schema(df.schema).parquet(f"{temp_dir}/{name}")

    segments_col = map_text_slices(
        partial(_fingerprint_segments, min_words=min_words), _SEGMENTS_SCHEMA
    )
    segments = (
        checkpoint_to_parquet(
            docs.select(doc_key, segments_col.alias("stretches")), "stretches"
        )
        .select("document", explode("stretches").alias("stretch"))
        .select("document", "stretch.*")
    )
    matches = checkpoint_to_parquet(
        _filter_shared_keys(segments, "fingerprint").drop("crowded"), "matches"
    )
    first_occurrences = checkpoint_to_parquet(
        _find_first_occurrences(matches, "fingerprint", "content"), "originals"
    )

    partial_matches = _filter_shared_keys(first_occurrences, "fingerprint").select(
        "earliest.*", "crowded"
    )
    partial_matches = broadcast_if_small(
        _group_spans_by_document(partial_matches), "shuffle_hash"
    )
    texts = join_lookup(docs.select(doc_key, "text"), partial_matches, ["document"])
    windows_col = map_text_slices(
        partial(_hash_segment_windows, min_words=min_words),
        _WINDOWS_SCHEMA,
        col("spans"),
    )
    windows = checkpoint_to_parquet(
        texts.select("document", inline(windows_col)), "windows"
    )

    duplicates = _filter_later_occurrences(matches, first_occurrences).union(
        _find_duplicate_windows(windows, min_words)
    )
    spans = materialize(_group_spans_by_document(duplicates))
    filesystem.remove_temp_folder(spark, temp_dir)
    return spans


def _fingerprint_segments(texts: pa.BinaryArray, min_words: int) -> pa.ListArray:
    """Return each text's segments with their fingerprints and content hashes."""
    segments = winnow_words(texts.to_pylist(), min_words)
    return _build_list_array(
        segments.owner.searchsorted(np.arange(len(texts) + 1)),
        fingerprint=segments.fingerprint.view(np.int64),
        content=segments.content().view(np.int64),
        begin=segments.begin,
        end=segments.begin + segments.size + min_words - 1,
    )


def _hash_segment_windows(
    texts: pa.BinaryArray, spans: pa.ListArray, min_words: int
) -> pa.ListArray:
    """Return the segments of each text selected by ``spans``, with a hash for every window."""
    segments = winnow_words(texts.to_pylist(), min_words)
    flat_spans = spans.flatten()
    doc_indices = spans.value_parent_indices().to_numpy()
    begins = flat_spans.field("begin").to_numpy()
    segment_indices = (segments.owner << 32 | segments.begin).searchsorted(
        doc_indices << 32 | begins
    )
    window_counts = segments.size[segment_indices]
    offsets = np.append(0, window_counts.cumsum())
    window_indices = np.arange(offsets[-1]) + (
        segments.first[segment_indices] - offsets[:-1]
    ).repeat(window_counts)
    return _build_list_array(
        doc_indices.searchsorted(np.arange(len(texts) + 1)),
        fingerprint=segments.fingerprint[segment_indices].view(np.int64),
        crowded=flat_spans.field("crowded"),
        begin=begins,
        hashes=pa.ListArray.from_arrays(
            offsets, segments.windows[window_indices].view(np.int64)
        ),
    )


def _build_list_array(
    offsets: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets, pa.record_batch(fields).to_struct_array())


def _find_duplicate_windows(segments: DataFrame, min_words: int) -> DataFrame:
    """Find windows that duplicate an earlier window. Duplicates always share a fingerprint."""
    # Segments are much smaller than their exploded windows, so only hot keys are exploded.
    # The rest are shuffled and compared as whole segments.
    sort_keys = ["fingerprint", "document", "begin"]
    regular_segments = (
        segments.filter(~col("crowded")).drop("crowded").repartition("fingerprint")
    )
    regular_segments = regular_segments.dropDuplicates(sort_keys).sortWithinPartitions(
        *sort_keys
    )
    span_schema = segments.select("document", "begin", col("begin").alias("end")).schema
    duplicates = regular_segments.mapInArrow(
        lambda batches: _iter_duplicate_spans(batches, min_words), span_schema
    )

    begin = col("begin") + col("at")
    exploded_hashes = posexplode("hashes").alias("at", "content")
    hot_windows = segments.filter("crowded").select(
        "document", "begin", exploded_hashes
    )
    hot_windows = _filter_shared_keys(
        hot_windows.withColumns({"begin": begin, "end": begin + min_words}), "content"
    )
    return duplicates.union(
        _filter_later_occurrences(
            hot_windows, _find_first_occurrences(hot_windows, "content")
        )
    )


def _iter_duplicate_spans(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield a span for each run of consecutive duplicate windows.

    Input segments must be sorted by fingerprint and position.
    """
    seen_hashes = np.empty(0, np.int64)
    for batch in batches:
        # A fingerprint can span batches, so carry over the maximum number of windows it can have.
        previous_hashes = seen_hashes[-_HOT_KEY_THRESHOLD * min_words :]
        seen_hashes = np.append(previous_hashes, batch["hashes"].flatten().to_numpy())
        is_duplicate = np.ones(len(seen_hashes), bool)
        is_duplicate[np.unique(seen_hashes, return_index=True)[1]] = False
        dup_indices = np.flatnonzero(is_duplicate[len(previous_hashes) :])

        parent_rows = batch["hashes"].value_parent_indices().to_numpy()
        dup_rows = parent_rows[dup_indices]
        begins = (
            batch["begin"].to_numpy()[dup_rows]
            + dup_indices
            - parent_rows.searchsorted(dup_rows)
        ).astype(np.int32)
        is_span_start = (np.diff(dup_rows, prepend=-1) != 0) | (
            np.diff(dup_indices, prepend=-1) != 1
        )
        yield pa.record_batch(
            {
                "document": batch["document"].take(dup_rows[is_span_start]),
                "begin": begins[is_span_start],
                "end": begins[np.roll(is_span_start, -1)] + min_words,
            }
        )


def _filter_shared_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` occurs more than once, flagging hot keys in ``crowded``."""
    shared_keys = df.groupBy(key).count().filter(col("count") > 1)
    shared_keys = shared_keys.select(
        key, (col("count") > _HOT_KEY_THRESHOLD).alias("crowded")
    )
    return join_lookup(df, broadcast_if_small(shared_keys, "shuffle_hash"), [key])


def _find_first_occurrences(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.min(struct("document", "begin", "end")).alias("earliest")
    )


def _filter_later_occurrences(df: DataFrame, first_occurrences: DataFrame) -> DataFrame:
    position_cols = ["document", "begin", "end"]
    joined = join_lookup(
        df, first_occurrences, first_occurrences.drop("earliest").columns
    )
    return joined.filter(struct(*position_cols) > col("earliest")).select(
        *position_cols
    )


def _group_spans_by_document(df: DataFrame) -> DataFrame:
    span = struct(*df.drop("document").columns)
    return df.groupBy("document").agg(collect_set(span).alias("spans"))
