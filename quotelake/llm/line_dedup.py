"""Deduplicate runs of lines and passages across a corpus using winnowing.

A window is a sequence of lines just long enough to qualify as a run. Its fingerprint is its
minimum line hash. Identical windows select the same fingerprint, so duplicate runs always share one
(Schleimer et al., "Winnowing: Local Algorithms for Document Fingerprinting", 2003).
"""

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from functools import partial

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    isnotnull,
    isnull,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from quotelake.llm.passages import find_duplicate_passages
from quotelake.llm.rows import document_key, map_texts, unwrap_rows, wrap_rows
from quotelake.scaling.keyed import join_lookup
from quotelake.scaling.projection import evaluate_once
from quotelake.workspace import materialize

# Each entry holds a selected line's hash, the hashes of its neighbouring lines (nearest first),
# and how far a match must extend in each direction to qualify as a run.
_POSITIONS_SCHEMA = """array<struct<
    fingerprint: long, before: array<long>, after: array<long>,
    extents: array<struct<back: int, forward: int, first_line: int, last_line: int>>
>>"""
_DEDUPLICATED_TEXT_SCHEMA = "struct<text: binary, removed: array<int>>"
_WORD_WITH_SPACE_PATTERN = re.compile(rb"\S+\s*")


def deduplicate_lines(
    docs: DataFrame, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Remove duplicate runs and passages from ``text`` and add zero-based ``removed_lines``.

    A run is a sequence of consecutive lines with at least ``min_lines`` lines or ``min_words``
    words, so a single long line qualifies but a short common phrase does not. Lines are split on
    line feeds and compared by a 63-bit hash of their words. Blank lines are not counted, and are
    removed with the preceding line unless they are at the end of the text.

    The first occurrence is kept, ordered by ``doc_id`` (nulls last) and then line number, so
    duplicates within a document are removed too. Ties on ``doc_id`` are broken by text hash, and
    rows equal in both are treated as one document. Null text stays null, and a fully duplicated
    text becomes blank.

    A passage is ``min_words`` or more consecutive words, regardless of line boundaries. Its words
    are removed from their lines, and a line with no words left is dropped. Both runs and passages
    are detected in the original input text.
    """
    rows = _remove_duplicates(docs, min_lines, min_words)
    removed_lines = coalesce("removed", array().cast("array<int>"))
    return unwrap_rows(rows, text=col("text"), removed_lines=removed_lines)


def drop_repeated_lines(
    docs: DataFrame, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Like :func:`deduplicate_lines`, but add no column and drop rows that become blank."""
    rows = _remove_duplicates(docs, min_lines, min_words)
    return unwrap_rows(
        rows.filter(isnull("removed") | col("text").rlike(r"\S")), text=col("text")
    )


def winnow(text: bytes, min_lines: int, min_words: int) -> list[tuple]:
    """Return the fingerprint positions for a text's windows, choosing the last line on ties."""
    line_numbers, hashes, word_offsets = [], [], [0]
    for line_number, line in enumerate(text.split(b"\n")):
        if words := line.split():
            line_numbers.append(line_number)
            hashes.append(xxhash.xxh3_64_intdigest(b" ".join(words)) >> 1)
            word_offsets.append(word_offsets[-1] + len(words))

    # Together, the shortest runs starting or ending at each line cover every longer run.
    windows = set()
    for boundary, words in enumerate(word_offsets):
        begin = max(
            boundary - min_lines, bisect_right(word_offsets, words - min_words) - 1
        )
        end = min(boundary + min_lines, bisect_left(word_offsets, words + min_words))
        windows.update([(begin, boundary), (boundary, end)])

    extents_by_index = defaultdict(list)
    for begin, end in sorted(windows):
        if begin >= 0 and end <= len(hashes):
            idx = min(reversed(range(begin, end)), key=hashes.__getitem__)
            last_line = (
                line_numbers[end] - 1 if end < len(line_numbers) else line_numbers[-1]
            )
            extents_by_index[idx].append(
                (idx - begin, end - 1 - idx, line_numbers[begin], last_line)
            )

    positions = []
    for idx, extents in extents_by_index.items():
        max_back, max_forward, *_ = map(max, zip(*extents))
        before = hashes[idx - max_back : idx][::-1]
        after = hashes[idx + 1 : idx + 1 + max_forward]
        positions.append((hashes[idx], before, after, extents))
    return positions


def _remove_duplicates(docs: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Return each ``row`` with its deduplicated ``text`` and any ``removed`` line numbers."""
    if min_lines < 1 or min_words < 1:
        raise ValueError("a run has at least one line and one word")
    positions_col = map_texts(
        partial(winnow, min_lines=min_lines, min_words=min_words), _POSITIONS_SCHEMA
    )
    positions = materialize(
        docs.select(document_key().alias("document"), inline(positions_col))
    )
    duplicates = _find_duplicate_lines(positions).join(
        find_duplicate_passages(docs, min_words), "document", "full"
    )

    # Use a shuffle hash join to avoid sorting the document texts.
    rows = wrap_rows(docs, document=document_key())
    rows = join_lookup(rows, duplicates.hint("shuffle_hash"), ["document"], "left")

    has_duplicates = isnotnull("removed") | isnotnull("spans")
    rows = rows.withColumn("text", when(has_duplicates, col("row.text")))
    removal_cols = map(col, ("removed", "spans.begin", "spans.end"))
    rows = rows.withColumn(
        "new",
        map_texts(_remove_lines_and_spans, _DEDUPLICATED_TEXT_SCHEMA, *removal_cols),
    )
    text = when(has_duplicates, col("new.text").cast("string")).otherwise(
        col("row.text")
    )
    return rows.select(
        "row",
        evaluate_once(removed=when(has_duplicates, col("new.removed")), text=text),
    )


def _remove_lines_and_spans(
    text: bytes,
    run_lines: list[int] | None,
    begins: list[int] | None,
    ends: list[int] | None,
) -> tuple:
    """Remove the given lines and word spans, returning the new text and removed line numbers."""
    duplicate_lines = set(run_lines or ())
    duplicate_mask = bytearray(len(text.split()))
    for begin, end in zip(begins or (), ends or ()):
        duplicate_mask[begin:end] = b"\1" * (end - begin)

    output_lines = []
    removed_lines = []
    offset = 0
    drop_line = False
    for line_number, line in enumerate(text.split(b"\n")):
        mask = duplicate_mask[offset : offset + len(line.split())]
        offset += len(mask)
        drop_line = (
            (line_number in duplicate_lines or all(mask))
            if mask
            else (drop_line and offset < len(duplicate_mask))
        )
        if drop_line:
            removed_lines.append(line_number)
        elif any(mask):
            words = (
                word
                for word, is_duplicate in zip(
                    _WORD_WITH_SPACE_PATTERN.findall(line), mask
                )
                if not is_duplicate
            )
            indent = line[: -len(line.lstrip())]
            trailing_space = line[len(line.rstrip()) :]
            output_lines.append(indent + b"".join(words).rstrip() + trailing_space)
        else:
            output_lines.append(line)
    return b"\n".join(output_lines), removed_lines


def _find_duplicate_lines(positions: DataFrame) -> DataFrame:
    """Return the duplicate line numbers for each ``document`` in a ``removed`` column.

    Instead of comparing positions that share a fingerprint pairwise, extend them all in both
    directions, group them by content hash, and compare each with only the first occurrence in its
    group. Overlapping or adjacent extents together cover the full duplicate run.
    """
    shared_fingerprints = (
        positions.groupBy("fingerprint").count().filter(col("count") > 1).drop("count")
    )
    context_hash = xxhash64(
        "back", F.slice("before", 1, col("back")), F.slice("after", 1, col("forward"))
    )
    matches = materialize(
        join_lookup(positions, shared_fingerprints, ["fingerprint"])
        .select("document", "fingerprint", "before", "after", inline("extents"))
        .select(
            "document",
            "fingerprint",
            context_hash.alias("covered"),
            "first_line",
            "last_line",
        )
    )

    run_keys = ["fingerprint", "covered"]
    position = struct("document", "first_line")
    first_occurrences = matches.groupBy(*run_keys).agg(
        F.min(position).alias("earliest")
    )
    return (
        join_lookup(matches, first_occurrences, run_keys)
        .filter(position > col("earliest"))
        .select("document", explode(sequence("first_line", "last_line")).alias("line"))
        .groupBy("document")
        .agg(sort_array(collect_set("line")).alias("removed"))
    )
