"""Pack documents into training sequences using first-fit decreasing within random groups."""

import ctypes
import os
import sys
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    spark_partition_id,
    xxhash64,
)

from quotelake import filesystem
from quotelake.errors import StorageError
from quotelake.llm.rows import to_utf8_bytes
from quotelake.llm.tokens import TextEncoder, split_bytes, flatten_bytes

_TEXT_BYTES_PER_SLICE = 24 * 2**20


def default_tokenizer() -> str:
    """Return the URI of the byte-level BPE tokenizer in the local ``TOKENIZER_DIR`` folder."""
    return f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}/byte_bpe_50k.json"


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings. A task packs one group, about ``group_bytes`` of text, at a time."""

    tokenizer_path: str = field(default_factory=default_tokenizer)
    sequence_tokens: int = 1024
    end_id: int = 0
    group_bytes: int = 8 * 2**20
    seed: int = 0


def pack_pieces(docs: DataFrame, config: PackingConfig) -> DataFrame:
    """Return one row per document piece, with its position in a packed sequence.

    Each document is tokenized and terminated with ``end_id``; null or empty text yields only that
    token. Documents are split only if they exceed the sequence length. Every row is packed,
    including duplicates and rows with a null id. Ties in length are broken by a seeded hash.

    The output columns are ``doc_id``, ``start`` (token offset within the document), ``length``,
    ``ids`` (little-endian 32-bit integers), ``doc_tokens``, ``sequence_id`` (unique but not
    consecutive) and ``offset``.
    """
    groups, num_groups = _group_pieces_randomly(docs, config)

    def pack(pieces: pa.Table) -> pa.Table:
        pieces, token_ids = _pack_group(pieces, config.sequence_tokens, num_groups)
        token_offsets = np.append(0, pieces["length"].to_numpy().cumsum())
        columns = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"]
        return pieces.select(columns).add_column(
            3, "ids", split_bytes(token_ids, token_offsets)
        )

    return groups.applyInArrow(
        pack,
        f"doc_id {_get_doc_id_type(docs)}, start long, length long, ids binary, doc_tokens long, "
        "sequence_id long, offset long",
    )


def pack_sequences(
    docs: DataFrame, config: PackingConfig, pad_id: int = 0
) -> DataFrame:
    """Pack documents as in :func:`pack_pieces`, but return one row per training sequence.

    Each row has a ``sequence_id``, padded ``input_ids``, and its pieces' ``doc_ids`` and ``lengths``.
    """
    groups, num_groups = _group_pieces_randomly(docs, config)
    seq_len = config.sequence_tokens

    def pack(pieces: pa.Table) -> pa.Table:
        pieces, token_ids = _pack_group(pieces, seq_len, num_groups)
        seq_starts = np.flatnonzero(pieces["offset"].to_numpy() == 0)
        token_counts = np.add.reduceat(pieces["length"].to_numpy(), seq_starts)
        padded_ids = np.full((len(seq_starts), seq_len), pad_id, np.int32)
        padded_ids[np.arange(seq_len) < token_counts[:, None]] = token_ids
        piece_offsets = np.append(seq_starts, len(pieces))
        token_offsets = np.arange(len(seq_starts) + 1) * seq_len
        return pa.table(
            {
                "sequence_id": pieces["sequence_id"].take(seq_starts),
                "input_ids": pa.ListArray.from_arrays(
                    token_offsets, padded_ids.ravel()
                ),
                "doc_ids": pa.ListArray.from_arrays(
                    piece_offsets, pieces["doc_id"].combine_chunks()
                ),
                "lengths": pa.ListArray.from_arrays(
                    piece_offsets, pieces["length"].combine_chunks()
                ),
            }
        )

    return groups.applyInArrow(
        pack,
        f"sequence_id long, input_ids array<int>, doc_ids array<{_get_doc_id_type(docs)}>, "
        "lengths array<long>",
    )


def first_fit(lengths: Sequence[int], capacity: int) -> list[tuple[int, int]]:
    """Return each item's bin and offset using first-fit bin packing, in input order.

    The leaves of a tournament tree store each bin's free space. Each internal node stores the
    maximum of its children, so one root-to-leaf traversal finds the first bin that fits.
    """
    num_leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    free_space = [capacity] * (2 * num_leaves)
    assignments = []
    for length in lengths:
        node = 1
        while node < num_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        assignments.append((node - num_leaves, capacity - free_space[node]))
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return assignments


def _get_doc_id_type(docs: DataFrame) -> str:
    return docs.select("doc_id").dtypes[0][1]


def _group_pieces_randomly(
    docs: DataFrame, config: PackingConfig
) -> tuple[GroupedData, int]:
    """Return document pieces grouped by ``group``, and the number of groups.

    Documents are tokenized first, so token ids are shuffled rather than raw text.
    """
    if config.sequence_tokens < 1:
        raise ValueError(
            f"a sequence has at least one token, not {config.sequence_tokens}"
        )
    spark = docs.sparkSession
    tokenizer_json = filesystem.read_text(spark, config.tokenizer_path)
    if tokenizer_json is None:
        raise StorageError(f"there is no tokenizer at {config.tokenizer_path}")
    tokenizer_broadcast = spark.sparkContext.broadcast(tokenizer_json)
    total_bytes = (
        docs.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 64)).first()[0] or 1
    )
    num_groups = -(-total_bytes // config.group_bytes)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder, hash_counts = None, Counter()
        for batch in _slice_batches(batches):
            encoder = encoder or TextEncoder(tokenizer_broadcast.value)
            group_ids = []
            # Duplicate rows share a hash, so distribute them across groups round-robin.
            for row_hash, salt in zip(
                batch["draw"].to_pylist(), batch["task"].to_pylist()
            ):
                group_ids.append(
                    (
                        row_hash
                        + hash_counts[row_hash]
                        + (salt if hash_counts[row_hash] else 0)
                    )
                    % num_groups
                )
                hash_counts[row_hash] += 1
            yield _split_into_pieces(
                batch.append_column("group", pa.array(group_ids)), encoder, config
            )
        del encoder
        _release_freed_memory()

    rows = docs.select(
        col("doc_id").alias("doc_id"),
        to_utf8_bytes(make_valid_utf8("text")).alias("text"),
        xxhash64(lit(config.seed), "doc_id", "text").alias("draw"),
        xxhash64(spark_partition_id()).alias("task"),
    )
    pieces = rows.mapInArrow(
        tokenize_and_split,
        f"doc_id {_get_doc_id_type(docs)}, draw long, group long, start long, length long, "
        "doc_tokens long, ids binary",
    )
    return pieces.groupBy("group"), num_groups


def _release_freed_memory() -> None:
    """Release freed memory to the OS, since Spark reuses this Python worker for later jobs."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of roughly equal text size to bound the encoder's memory usage."""
    for batch in batches:
        end_offsets = flatten_bytes(batch["text"])[1][1:]
        num_slices = 1 + int(end_offsets[-1]) // _TEXT_BYTES_PER_SLICE
        split_indices = end_offsets.searchsorted(
            np.linspace(0, end_offsets[-1], num_slices + 1)[1:-1]
        )
        bounds = np.unique([0, *split_indices, len(batch)])
        yield from (
            batch.slice(begin, end - begin) for begin, end in zip(bounds, bounds[1:])
        )


def _split_into_pieces(
    batch: pa.RecordBatch, encoder: TextEncoder, config: PackingConfig
) -> pa.RecordBatch:
    """Tokenize each document and split it into sequence-length pieces plus any remainder."""
    token_ids, offsets = encoder.encode(batch["text"])
    token_ids = np.insert(token_ids, offsets[1:], config.end_id)
    token_counts = np.diff(offsets).astype(np.int64) + 1
    piece_counts = -(-token_counts // config.sequence_tokens)
    doc_indices = np.arange(len(batch)).repeat(piece_counts)
    starts = (
        np.arange(len(doc_indices))
        - (piece_counts.cumsum() - piece_counts)[doc_indices]
    ) * config.sequence_tokens
    lengths = np.minimum(token_counts[doc_indices] - starts, config.sequence_tokens)
    return pa.record_batch(
        {
            **{
                name: batch[name].take(doc_indices)
                for name in ("doc_id", "draw", "group")
            },
            "start": starts,
            "length": lengths,
            "doc_tokens": token_counts[doc_indices],
            "ids": split_bytes(token_ids, np.append(0, lengths.cumsum())),
        }
    )


def _pack_group(
    pieces: pa.Table, capacity: int, num_groups: int
) -> tuple[pa.Table, np.ndarray]:
    """Pack a group and return its pieces and token ids, sorted by ``sequence_id`` and ``offset``."""
    tiebreakers = [pieces[name].to_numpy() for name in ("start", "draw")]
    lengths = pieces["length"].to_numpy()
    longest_first = np.lexsort([*tiebreakers, -lengths])
    bins, offsets = np.array(first_fit(lengths[longest_first].tolist(), capacity)).T

    order = np.lexsort([offsets, bins])
    pieces = pieces.take(longest_first[order])
    sequence_ids = bins[order] * num_groups + pieces["group"][0].as_py()
    pieces = pieces.append_column("sequence_id", pa.array(sequence_ids))
    token_bytes, _ = flatten_bytes(pieces["ids"].combine_chunks())
    # Token ids are shuffled using the smallest integer type that fits the vocabulary.
    token_ids = token_bytes.view(f"<u{len(token_bytes) // lengths.sum()}").astype("<u4")
    return pieces.append_column("offset", pa.array(offsets[order])), token_ids
