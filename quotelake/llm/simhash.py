"""Near-duplicate detection based on the Hamming distance between SimHash fingerprints."""

from functools import partial
from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lower, lpad

from quotelake.llm.hamming import BITS, find_hamming_edges
from quotelake.llm.rows import document_key, map_texts, unwrap_rows, wrap_rows
from quotelake.scaling.components import connected_components
from quotelake.scaling.keyed import join_lookup
from quotelake.workspace import broadcast_if_small, materialize

SEED = 42

_SHINGLES_PER_STEP = 2**15


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute a signed 64-bit SimHash from the bits set in over half of the XXH64 shingle hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shifted = [words[n:] for n in range(min(shingle_words, len(words)))]
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, hex ``fingerprint``, ``component_id`` and ``component_size``.

    All fingerprint pairs within ``max_distance`` bits are linked, with no false negatives, and
    grouped into connected components. A component's id is its smallest ``doc_id`` (null if all ids
    are null), and its size is its row count. Null, empty and blank texts share fingerprint zero.
    """
    members, groups = _compute_components(docs, shingle_words, max_distance)
    return join_lookup(members, groups, ["component"]).select(
        "document.doc_id",
        lpad(lower(F.hex("value")), BITS // 4, "0").alias("fingerprint"),
        col("first.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep only the row with the smallest id in each :func:`find_near_duplicate_groups` group.

    Null ids sort last, and ties are broken by text hash. Among rows with the same id and text, an
    arbitrary one is kept. Only those rows' texts are sorted; the rest are shuffled only if the keys
    to drop are too many to broadcast.
    """
    members, groups = _compute_components(docs, shingle_words, max_distance)
    duplicate_keys = (
        join_lookup(members, groups.filter(col("component_size") > 1), ["component"])
        .groupBy("document", (col("document") == col("first")).alias("is_first"))
        .count()
        .filter(~col("is_first") | (col("count") > 1))
    )
    duplicate_keys = broadcast_if_small(
        duplicate_keys.drop("count"), otherwise="shuffle_hash"
    )

    rows = wrap_rows(docs, document=document_key())
    deduplicated = join_lookup(rows, duplicate_keys, ["document"], "left_anti")
    tied_keys = duplicate_keys.filter("is_first")
    if not tied_keys.isEmpty():
        tied_rows = join_lookup(
            rows, broadcast_if_small(tied_keys), ["document"], "left_semi"
        )
        deduplicated = deduplicated.union(tied_rows.dropDuplicates(["document"]))
    return unwrap_rows(deduplicated)


def _compute_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``component``, and each component's ``first`` document and size."""
    if shingle_words < 1:
        raise ValueError(f"a shingle has at least one word, not {shingle_words}")
    simhash = map_texts(partial(fingerprint, shingle_words=shingle_words), "long")
    rows = materialize(
        docs.select(document_key().alias("document"), simhash.alias("value"))
    )

    # Exact duplicates share a fingerprint, so only distinct values need to be searched.
    edges = find_hamming_edges(
        broadcast_if_small(rows.select("value").distinct()), max_distance
    )
    components = connected_components(edges, "one", "other").withColumnRenamed(
        "node", "value"
    )
    members = join_lookup(
        rows, broadcast_if_small(components), ["value"], "left"
    ).withColumn("component", coalesce("component", "value"))
    groups = members.groupBy("component").agg(
        F.min("document").alias("first"), count("*").alias("component_size")
    )
    return members, groups
