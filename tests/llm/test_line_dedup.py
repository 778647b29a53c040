import random
import re

import pytest

from quotelake.llm import queries
from quotelake.llm.line_dedup import deduplicate_lines, drop_repeated_lines, winnow
from quotelake.llm.passages import find_duplicate_passages
from quotelake.llm.tables import read_corpus_table
from quotelake.llm.word_windows import winnow_words
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import sort_rows, collect_rows, settings


def remove_seen_passages(lines, seen_windows, min_words):
    """Return the lines without words from previously seen windows, updating ``seen_windows``."""
    matches = [
        (n, match)
        for n, line in enumerate(lines)
        for match in re.finditer(rb"\S+", line)
    ]
    words, duplicate_positions, lines = (
        [match[0] for _, match in matches],
        set(),
        list(lines),
    )
    for i in range(len(matches) - min_words + 1):
        window = b" ".join(words[i : i + min_words])
        if window in seen_windows:
            duplicate_positions.update(range(i, i + min_words))
        seen_windows.add(window)
    for n, match in (matches[i] for i in sorted(duplicate_positions, reverse=True)):
        before = lines[n][: match.start()]
        after = lines[n][match.end() :]
        lines[n] = before + after.lstrip() if after.strip() else before.rstrip() + after
    return lines


def brute_force_deduplicate(rows, min_lines, min_words):
    """Remove previously seen line runs and passages by brute force, as a reference for the tests."""
    seen_runs, seen_windows = set(), set()
    for doc_id, text in sorted(rows):
        lines, removed = text.encode().split(b"\n"), set()
        non_blank = [
            (n, tuple(line.split())) for n, line in enumerate(lines) if line.split()
        ]
        for start in range(len(non_blank)):
            for end in range(start + 1, len(non_blank) + 1):
                line_nums, run = zip(*non_blank[start:end])
                if len(run) >= min_lines or sum(map(len, run)) >= min_words:
                    if run in seen_runs:
                        next_line_num = (
                            non_blank[end][0]
                            if end < len(non_blank)
                            else line_nums[-1] + 1
                        )
                        removed.update(range(line_nums[0], next_line_num))
                    seen_runs.add(run)
        lines = remove_seen_passages(lines, seen_windows, min_words)
        for i, (line_num, _) in enumerate(non_blank, 1):
            if not lines[line_num].strip():
                removed.update(
                    range(
                        line_num,
                        non_blank[i][0] if i < len(non_blank) else line_num + 1,
                    )
                )
        deduped_text = b"\n".join(
            line for line_num, line in enumerate(lines) if line_num not in removed
        )
        yield doc_id, deduped_text.decode(), sorted(removed)


@pytest.mark.parametrize("min_lines, min_words", [(3, 50), (6, 20), (1, 50), (5, 1000)])
def test_frequently_repeated_lines_match_brute_force(spark, min_lines, min_words):
    rng = random.Random(min_lines)
    line_pool = [
        "",
        *(
            generate_text(n, num_words)
            for n, num_words in enumerate([1, 1, 2, 3, 5, 9, 18, 30, 60])
        ),
    ]
    rows = [
        (n, "\n".join(rng.choices(line_pool, k=rng.randint(1, 14)))) for n in range(150)
    ]
    deduped_df = deduplicate_lines(make_documents_df(spark, rows), min_lines, min_words)
    assert collect_rows(deduped_df) == list(
        brute_force_deduplicate(rows, min_lines, min_words)
    )


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    rows = collect_rows(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, text, len(removed))
        for doc_id, text, removed in brute_force_deduplicate(rows, 3, 50)
    ]
    assert collect_rows(queries.deduplicate_corpus_lines(spark, sample_dir)) == expected


@pytest.mark.parametrize("words", [49, 50, 51, 400])
def test_removes_inline_duplicate_passage_at_word_boundaries(spark, words):
    passage = generate_text(-1, words)
    rows = [(n, f"own{n}\n  été{n} {passage} end{n}\r\n") for n in range(3)]
    rows.append((3, "left " + passage.replace(" ", "\n", 2) + " right"))
    deduped = [(n, f"own{n}\n  été{n} end{n}\r\n", []) for n in (1, 2)] + [
        (3, "left\nright", [1])
    ]
    unchanged = [(*row, []) for row in rows]
    expected = unchanged if words < 50 else unchanged[:1] + deduped
    assert collect_rows(deduplicate_lines(make_documents_df(spark, rows))) == expected


@pytest.mark.parametrize("min_words", [1, 7, 12])
def test_overlapping_and_periodic_passages_match_brute_force(spark, min_words):
    rng = random.Random(min_words)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randint(0, 90)))) for n in range(60)]
    deduped_df = deduplicate_lines(make_documents_df(spark, rows), min_words=min_words)
    assert collect_rows(deduped_df) == list(brute_force_deduplicate(rows, 3, min_words))


def test_merges_adjacent_duplicate_windows_into_spans(spark):
    rows = [
        (
            n,
            f"{generate_text(n, 80)} in{n} {generate_text(-100 - n // 2, 60)} out{n} {generate_text(500 + n, 80)}",
        )
        for n in range(40)
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        actual = find_duplicate_passages(
            make_documents_df(spark, rows * 2), 50
        ).collect()
    duplicate_positions = {
        row.document.doc_id: {i for span in row.spans for i in range(*span)}
        for row in actual
    }
    assert duplicate_positions == dict.fromkeys(range(1, 40, 2), set(range(81, 141)))
    assert sum(len(row.spans) for row in actual) <= 3 * len(actual)


def test_word_hashes_match_only_for_identical_bytes():
    # Synthetic words that differ in a single byte, across a range of positions and lengths.
    words = [
        b"x" * i + byte + b"x" * n
        for i in range(40)
        for n in range(9)
        for byte in (b"\0", b"y")
    ]
    windows = winnow_words([b" ".join(words), b"", b"\t\n\v\f\r".join(words)], 1)
    first_hashes, last_hashes = (
        windows.content()[windows.owner == doc_idx].tolist() for doc_idx in (0, 2)
    )
    assert first_hashes == last_hashes and len(set(first_hashes)) == len(words)


def test_winnowing_selects_expected_fraction_of_lines():
    text = "\n".join(f"line {n}" for n in range(2000)).encode()
    assert len(winnow(text, min_lines=9, min_words=1000)) == pytest.approx(
        2000 * 2 / 10, rel=0.1
    )


def test_keeps_only_first_occurrence_of_frequent_passage(spark):
    passage = f"{generate_text(-1, 30)}\n\n{generate_text(-2, 30)}"
    rows = [(n, f"start {n}\n{passage * (n % 3 == 1)}\nend {n}") for n in range(3000)]
    actual = collect_rows(
        deduplicate_lines(make_documents_df(spark, [*rows, (None, passage)])),
        "doc_id",
        "text",
    )
    assert [doc_id for doc_id, text in actual if passage in text] == [1]
    # The word "end" follows every copy, so it is part of the duplicate passage.
    assert dict(actual)[4] == "start 4\n4" and dict(actual)[None] == ""


def test_edge_case_rows_are_unchanged(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_documents()), "removed_lines"
    )
    actual = deduplicate_lines(docs_df, min_words=10).collect()
    assert_conflicting_columns_preserved(actual)
    assert sort_rows((row.doc_id, row.text) for row in actual) == sort_rows(
        make_edge_case_documents()
    )
    assert all(row.removed_lines == [] for row in actual)


def test_drops_only_documents_emptied_by_deduplication(spark):
    passage = generate_text(1, 60)
    rows = [
        (1, passage),
        (2, f" {passage}\r\n"),
        (3, None),
        (4, ""),
        (5, "again\n" * 30_000),
    ]
    deduped_df = drop_repeated_lines(make_documents_df(spark, rows))
    assert collect_rows(deduped_df) == [
        (1, passage),
        (3, None),
        (4, ""),
        (5, "again\n"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(make_documents_df(spark, [])).collect() == []
