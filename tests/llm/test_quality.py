import re

import numpy as np

from quotelake.llm import queries
from quotelake.llm.decision_list import Condition, Rule, learn_decision_list
from quotelake.llm.quality import (
    apply_quality_rules,
    learn_quality_rules,
    with_text_counts,
)
from quotelake.llm.tables import read_corpus_table
from quotelake.workspace import create_small_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import sort_rows, collect_rows

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text):
    text, word_pattern = text or "", r"[^\x20\x09-\x0d]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    ngram_starts = {}
    for i in range(len(words) - 7):
        ngram_starts.setdefault(" ".join(words[i : i + 8]), []).append(i)
    repeated_positions = {
        i + n
        for starts in ngram_starts.values()
        if len(starts) > 1
        for i in starts
        for n in range(8)
    }
    return (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        sum(line in lines[:line_num] for line_num, line in enumerate(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def labels(spark, rows):
    return create_small_df(spark, rows, {"doc_id": "bigint", "quality": "int"})


def test_sample_counts_match_reference_and_base_failures_are_rejected(
    spark, sample_dir
):
    rows = collect_rows(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    classified_df = queries.classify_document_quality(spark, sample_dir)
    assert collect_rows(classified_df, "doc_id", *BASE_METRIC_COLUMNS) == [
        (n, *reference_counts(text)) for n, text in rows
    ]
    assert classified_df.filter("base_failed AND kept").isEmpty()


def test_rules_generalize_to_held_out_documents(spark, sample_dir):
    counts_df = with_text_counts(read_corpus_table(spark, sample_dir, "documents"))
    labels_df = read_corpus_table(spark, sample_dir, "labels")
    rules = learn_quality_rules(counts_df, labels_df.filter("doc_id % 2 = 0"))
    classified_df = apply_quality_rules(counts_df, rules).join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    pairs = np.array(
        collect_rows(classified_df.filter("NOT base_failed"), "quality", "kept")
    )
    assert (
        pairs[pairs[:, 0] == 1, 1].mean() > 0.98
        and pairs[pairs[:, 0] == 0, 1].mean() < 0.15
    )


def test_decision_list_recovers_conjunctions_and_prunes_noise():
    rng = np.random.default_rng(0)
    features = np.rec.fromarrays(rng.random((4, 6000)), names="a,b,c,noise")
    true_labels = (features.a > 0.8) | ((features.b > 0.6) & (features.c <= 0.3))
    noisy_labels = true_labels ^ (rng.random(6000) < 0.04)
    rules = learn_decision_list(features[:3000], noisy_labels[:3000], min_support=10)
    predictions = np.any([rule.holds(features[3000:]) for rule in rules], axis=0)
    assert (predictions == true_labels[3000:]).mean() > 0.98 and len(rules) <= 10


def test_reports_first_matching_rule(spark):
    uppercase_rule = Rule(
        (Condition("capital_share", True, 0.5), Condition("digit_share", False, 0.0))
    )
    symbol_rule = Rule((Condition("symbol_share", True, 0.1),))
    clean_text = generate_text(1, 40)
    texts = [
        clean_text,
        clean_text.upper().replace(" ", "# "),
        clean_text.upper().replace(" ", "#1 "),
        "SHORT",
    ]
    counts_df = with_text_counts(make_documents_df(spark, enumerate(texts)))
    classified_df = apply_quality_rules(counts_df, [uppercase_rule, symbol_rule])
    assert collect_rows(classified_df, "doc_id", "kept", "rule") == [
        (0, True, None),
        (1, False, "capital_share > 0.5 AND digit_share <= 0.0"),
        (2, False, "symbol_share > 0.1"),
        (3, False, None),
    ]


def test_edge_case_counts_match_reference(spark):
    rows = [
        *make_edge_case_documents(),
        (9, "a b\n\n \na b\n a b\na b\r\n \n" * 3),
        (10, "la " * 9 + "x <|>"),
    ]
    counts_df = with_text_counts(
        with_conflicting_columns(
            make_documents_df(spark, rows), "n_words", "kept", "rule"
        )
    )
    actual = apply_quality_rules(counts_df, []).collect()
    assert_conflicting_columns_preserved(actual)
    expected = sort_rows((doc_id, *reference_counts(text)) for doc_id, text in rows)
    assert (
        sort_rows(
            [row[name] for name in ("doc_id", *BASE_METRIC_COLUMNS)] for row in actual
        )
        == expected
    )
    assert all(row.kept != row.base_failed for row in actual)


def test_handles_invalid_conflicting_and_single_class_labels(spark):
    rows = [
        (n, generate_text(n, 40).replace(" ", "$$ " if n % 2 else " "))
        for n in range(60)
    ]
    counts_df = with_text_counts(
        make_documents_df(spark, rows + make_edge_case_documents()[:2])
    )
    label_rows = [(n, 1 - n % 2) for n in range(60)] * 2
    label_rows += [(0, 0), (1, 1), (2, None), (None, 0), (99, 0)]
    rules = learn_quality_rules(counts_df, labels(spark, label_rows))
    filtered_df = apply_quality_rules(counts_df, rules).filter("kept")
    assert collect_rows(filtered_df, "doc_id") == [(n,) for n in range(0, 60, 2)]
    for degenerate_labels in (
        [],
        [(n, 1) for n in range(60)],
        [(n, 0) for n in range(60)],
    ):
        assert learn_quality_rules(counts_df, labels(spark, degenerate_labels)) == []


def test_empty_input_returns_no_rows(spark):
    counts_df = with_text_counts(make_documents_df(spark, []))
    rules = learn_quality_rules(counts_df, labels(spark, [(1, 0)]))
    assert apply_quality_rules(counts_df, rules).collect() == []
