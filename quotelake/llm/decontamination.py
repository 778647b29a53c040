"""Detect and remove benchmark contamination in training documents."""

import re
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, octet_length, pmod, size, xxhash64

from quotelake.llm.rows import map_texts, unwrap_rows, wrap_rows
from quotelake.workspace import materialize

# Bytes of benchmark text indexed per broadcast. The index is about five times as large.
BLOCK_BYTES = 32 * 2**20

# Words consist of ASCII letters, ASCII digits and any non-ASCII characters.
_WORD_PATTERN = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_NORMALIZATION_TABLE = bytes(
    b if _WORD_PATTERN.match(bytes([b])) else ord(" ") for b in range(256)
).lower()
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_SCAN_RESULT_SCHEMA = """struct<
    n_words: long, hit_words: array<int>, item_ids: array<string>,
    spans: array<struct<begin: int, end: int>>, remainder: binary
>"""


class WindowIndex(NamedTuple):
    """An index of benchmark n-grams: sorted hashes and their offsets in the normalised texts."""

    lengths: frozenset[int]
    hashes: np.ndarray
    places: np.ndarray
    texts: bytes
    item_ids: Sequence[str | None]

    @classmethod
    def of(
        cls, items: Iterable[tuple[str | None, bytes]], window_words: int
    ) -> "WindowIndex":
        """Build an index from ``(item_id, text)`` pairs."""
        lengths, texts, item_ids = set(), bytearray(), []
        hashes = [np.empty(0, np.uint64)]
        locations = [np.empty((0, 3), np.uint32)]
        for item_id, text in items:
            if words := tokenize_words(text):
                length = min(window_words, len(words))
                offsets = np.cumsum([len(texts), *(len(word) + 1 for word in words)])
                item_idx = np.full(len(words) - length + 1, len(item_ids))
                locations.append(
                    np.uint32([offsets[:-length], offsets[length:] - 1, item_idx]).T
                )
                hashes.extend(
                    item_hashes for _, item_hashes in _window_hashes(words, {length})
                )
                lengths.add(length)
                item_ids.append(item_id)
                texts += b" ".join(words) + b" "
        hashes = np.concatenate(hashes)
        locations = np.concatenate(locations)
        order = hashes.argsort()
        return cls(
            frozenset(lengths), hashes[order], locations[order], bytes(texts), item_ids
        )

    def search(self, words: list[bytes]) -> tuple[set[int], set[str]]:
        """Return matched word positions and item IDs, comparing text to rule out hash collisions."""
        hit_positions, ids_by_ngram = set(), {}
        for length, hashes in _window_hashes(words, self.lengths):
            lower_bounds = self.hashes.searchsorted(hashes)
            for pos in np.flatnonzero(
                self.hashes.take(lower_bounds, mode="clip") == hashes
            ).tolist():
                ngram = b" ".join(words[pos : pos + length])
                if ngram not in ids_by_ngram:
                    locations = self.places[
                        lower_bounds[pos] : self.hashes.searchsorted(
                            hashes[pos], "right"
                        )
                    ]
                    ids_by_ngram[ngram] = {
                        self.item_ids[item_idx]
                        for begin, end, item_idx in locations.tolist()
                        if self.texts[begin:end] == ngram
                    }
                if ids_by_ngram[ngram]:
                    hit_positions.update(range(pos, pos + length))
        return hit_positions, set().union(*ids_by_ngram.values()) - {None}


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, the matched ``item_ids`` (sorted as strings) and their ``spans``.

    ``benchmark_df`` has ``item_id`` and ``text`` columns. Matching uses n-grams of ``window_words``
    words, or the whole item if it is shorter, and ignores ASCII case and punctuation. Every word
    in a matched n-gram counts as a hit. Spans are zero-based, end-exclusive code point offsets.
    Null texts have no words, item IDs are deduplicated, and items with a null ID match but are
    not listed.

    The documents are never shuffled. A benchmark larger than ``block_bytes`` is split into
    blocks of about that size, and the documents are scanned once per block.
    """
    scan_result = col("found")
    return unwrap_rows(
        _scan_documents(docs_df, benchmark_df, window_words, block_bytes),
        n_words=scan_result.n_words,
        n_hit=size(scan_result.hit_words).cast("long"),
        item_ids=scan_result.item_ids,
        spans=scan_result.spans,
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows in which :func:`find_contamination` finds no match."""
    scanned_df = _scan_documents(docs_df, benchmark_df, window_words, block_bytes)
    return unwrap_rows(scanned_df.filter(size("found.hit_words") == 0))


def remove_contaminated_spans(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove the spans found by :func:`find_contamination` from ``text``, leaving the rest unchanged."""
    scanned_df = _scan_documents(docs_df, benchmark_df, window_words, block_bytes)
    return unwrap_rows(
        scanned_df, text=coalesce(col("found.remainder").cast("string"), "row.text")
    )


def tokenize_words(text: bytes) -> list[bytes]:
    """Split text into words, lowercasing ASCII letters only."""
    return text.translate(_NORMALIZATION_TABLE).split()


def _scan_documents(
    docs_df: DataFrame, benchmark_df: DataFrame, window_words: int, block_bytes: int
) -> DataFrame:
    if window_words < 1:
        raise ValueError(f"a window has at least one word, not {window_words}")
    items_df = benchmark_df.select(
        col("item_id").cast("string"), col("text").cast("binary")
    )
    items_df = materialize(items_df.dropna(subset="text").distinct())
    total_bytes = items_df.agg(F.sum(octet_length("text"))).first()[0] or 1
    num_blocks = -(-total_bytes // block_bytes)
    block_id = pmod(xxhash64("item_id", "text"), num_blocks)
    first_block_df, *remaining_block_dfs = (
        items_df.filter(block_id == i) for i in range(num_blocks)
    )

    scanned_df = wrap_rows(
        docs_df, found=_scan_text_column(first_block_df, window_words, "text")
    )
    for block_df in remaining_block_dfs:
        # Materialize between blocks so that a task never holds two indexes in memory.
        scan_result = _scan_text_column(
            block_df, window_words, "row.text", "found.hit_words", "found.item_ids"
        )
        scanned_df = materialize(scanned_df).withColumn("found", scan_result)
    return scanned_df


def _scan_text_column(
    items_df: DataFrame, window_words: int, text_column: str, *prior_columns: str
) -> Column:
    """Match a text column against benchmark items, merging in any results from prior blocks."""
    index = WindowIndex.of(items_df.collect(), window_words)
    broadcast_index = items_df.sparkSession.sparkContext.broadcast(tuple(index))

    def scan(
        data: bytes, prior_positions: Iterable = (), prior_item_ids: Iterable = ()
    ) -> tuple:
        words = tokenize_words(data)
        hit_positions, item_ids = WindowIndex(*broadcast_index.value).search(words)
        hit_positions.update(prior_positions)
        item_ids.update(prior_item_ids)
        spans, cleaned_text = (
            _remove_hit_spans(data, hit_positions) if hit_positions else ([], None)
        )
        return len(words), sorted(hit_positions), sorted(item_ids), spans, cleaned_text

    return map_texts(
        scan, _SCAN_RESULT_SCHEMA, *map(col, prior_columns), text=text_column
    )


def _window_hashes(
    words: list[bytes], lengths: set[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """For each of ``lengths``, yield the polynomial hashes of the n-grams starting at each word."""
    hashes = word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    for length in range(1, min(max(lengths, default=0), len(words)) + 1):
        if length in lengths:
            yield length, hashes
        hashes = hashes[:-1] * _HASH_MULTIPLIER + word_hashes[length:]


def _remove_hit_spans(
    text: bytes, hit_positions: set[int]
) -> tuple[list[tuple[int, int]], bytes]:
    """Return the spans of consecutive matched words, and the text with those spans removed."""
    boundaries = [0]
    for pos, word_match in enumerate(_WORD_PATTERN.finditer(text)):
        if pos in hit_positions and pos - 1 in hit_positions:
            boundaries[-1] = word_match.end()
        elif pos in hit_positions:
            boundaries.extend(word_match.span())
    segments = [
        text[begin:end] for begin, end in zip(boundaries, [*boundaries[1:], len(text)])
    ]
    end_offsets = np.cumsum(
        [len(segment.decode(errors="replace")) for segment in segments]
    ).tolist()
    return list(zip(end_offsets[::2], end_offsets[1::2])), b"".join(segments[::2])
