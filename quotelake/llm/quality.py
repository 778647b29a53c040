"""Quality filtering with interpretable rules learned from labelled documents."""

import string
from collections import Counter
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, greatest, lit, struct, when, xxhash64

from quotelake.llm.decision_list import Rule, first_matching_rule, learn_decision_list
from quotelake.llm.rows import map_texts, unwrap_rows, wrap_rows
from quotelake.scaling.keyed import join_lookup

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_letter_words",
    "n_capitals",
    "n_digits",
    "n_marks",
)

# Features available to the rules, as (numerator, denominator) count columns.
RATIOS = {
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "marks_per_word": ("n_marks", "n_words"),
    "mean_word_length": ("word_chars", "n_words"),
    "letter_word_share": ("n_letter_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}

_WHITESPACE_BYTES = string.whitespace.encode()
_NON_LETTER_BYTES = bytes(
    b for b in range(128) if not chr(b).isalpha() and b not in _WHITESPACE_BYTES
)
# Byte masks for: start of a non-whitespace character, symbols, capitals, digits and punctuation.
_BYTE_CLASSES = np.array(
    [
        [b not in _WHITESPACE_BYTES and not 0x80 <= b < 0xC0 for b in range(256)],
        *(
            [chr(b) in chars for b in range(256)]
            for chars in ("#*$%&|<>", string.ascii_uppercase, string.digits, ".,;:!?")
        ),
    ],
    np.int64,
)


def with_text_counts(docs: DataFrame) -> DataFrame:
    """Add ``COUNT_COLUMNS``, computed over each full text. Null or empty texts get all zeros.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. Lines are
    split on line feeds, ignoring blank ones; ``n_dup_lines`` counts duplicates of an earlier line.
    ``n_repeat_words`` counts words covered by an 8-gram that occurs more than once in the text.
    """
    fields = ", ".join(f"{name}: long" for name in COUNT_COLUMNS)
    rows = wrap_rows(docs, counts=map_texts(_compute_text_counts, f"struct<{fields}>"))
    return unwrap_rows(rows, **{name: col("counts")[name] for name in COUNT_COLUMNS})


def learn_quality_rules(
    text_counts: DataFrame, labels: DataFrame, max_examples: int = 20_000, seed: int = 0
) -> list[Rule]:
    """Learn rejection rules from the output of :func:`with_text_counts` and ``labels``.

    ``labels`` has ``doc_id`` and ``quality`` columns, where quality 0 means bad. Null labels and
    ids are ignored, and a document with several labels is bad if the majority are bad.

    Training uses a hash-based sample of at most ``max_examples`` labelled documents that pass the
    base checks. No rules are returned unless it contains both good and bad examples.
    """
    majority_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg((avg(col("quality").cast("double")) < 0.5).alias("bad"))
    )
    examples = (
        join_lookup(
            text_counts.select("doc_id", *COUNT_COLUMNS).filter(~_fails_base_checks()),
            majority_labels,
            ["doc_id"],
        )
        .select(
            xxhash64(lit(seed), "doc_id", *COUNT_COLUMNS).alias("draw"),
            "bad",
            *_ratio_columns(),
        )
        .distinct()
        .orderBy("draw")
        .limit(max_examples)
        .toArrow()
    )
    features = np.rec.fromarrays(
        [examples[name].to_numpy() for name in RATIOS], names=[*RATIOS]
    )
    return learn_decision_list(features, examples["bad"].to_numpy(), seed=seed)


def apply_quality_rules(text_counts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``base_failed``, ``kept`` and the first learned ``rule`` that rejects the row, if any.

    A text fails the base checks if it has fewer than 20 words (including null texts) or more than
    30% repeated words. Learned rules apply only to texts that pass.
    """
    rule = when(
        ~_fails_base_checks(), first_matching_rule(rules, struct(*_ratio_columns()))
    )
    return text_counts.withColumns(
        {
            "base_failed": _fails_base_checks(),
            "kept": ~_fails_base_checks() & rule.isNull(),
            "rule": rule,
        }
    )


def _fails_base_checks() -> Column:
    n_words = col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )


def _ratio_columns() -> list[Column]:
    return [
        (col(numerator) / greatest(denominator, lit(1))).alias(name)
        for name, (numerator, denominator) in RATIOS.items()
    ]


def _compute_text_counts(text: bytes) -> dict[str, int]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    histogram = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    characters, symbols, capitals, digits, punctuation = (
        _BYTE_CLASSES @ histogram
    ).tolist()
    return {
        "n_words": len(words),
        "word_chars": characters,
        "n_symbols": symbols,
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": len(lines),
        "n_distinct_words": len(set(words)),
        "n_letter_words": len(text.translate(None, _NON_LETTER_BYTES).split()),
        "n_capitals": capitals,
        "n_digits": digits,
        "n_marks": punctuation,
    }


def _count_repeated_words(words: list[bytes]) -> int:
    shifted = [words[n:] for n in range(REPEAT_WINDOW)]
    # Only n-grams with duplicate hashes are kept in memory and compared in full.
    hashes = np.fromiter(map(hash, zip(*shifted)), np.int64)
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicate_hashes):
        return 0
    starts = np.flatnonzero(np.isin(hashes, duplicate_hashes)).tolist()
    counts = Counter(tuple(words[i : i + REPEAT_WINDOW]) for i in starts)
    repeat_starts = [
        i for i in starts if counts[tuple(words[i : i + REPEAT_WINDOW])] > 1
    ]
    return int(
        np.minimum(np.diff(repeat_starts, append=len(words)), REPEAT_WINDOW).sum()
    )
