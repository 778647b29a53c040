"""Small test corpora. All words, names and numbers in them are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quotelake.workspace import create_small_df

SYLLABLES = {
    "aa": "ka lo mi ne su ta ri pa ho ve".split(),
    "bb": "sch ung ei ber tz ö keit pf au ge".split(),
    "cc": "да ни ко ст ра ый же ло пу ми".split(),
}

# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMNS = (
    "row found document value component node draw serial count rank lines removed passages notices "
    "folder terms segments pages labelled mentions gaps kind new counts group task end a.b a`b"
).split()


def generate_text(seed: int, num_words: int, language: str = "aa") -> str:
    """Generate seeded random text in a synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return (id, text) rows with null, empty, blank, very long, duplicate and non-ASCII values."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, generate_text(4, 70_000)),
        (5, generate_text(5, 40)),
        (5, generate_text(5, 40)),
        (5, generate_text(6, 40)),
        (None, generate_text(7, 40)),
        (None, None),
        (6, "ÉTÉ İstanbul ß\u00a0x\u2003y\x1cz\x85 \0 😀 日本語"),
        (7, "x" * 20_000),
        (-8, "Two words"),
        (2**63 - 1, "123 !!! 456"),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], **extra_columns: str
) -> DataFrame:
    """Create a multi-partition DataFrame with ``doc_id``, ``text`` and any extra columns."""
    schema = {"doc_id": "bigint", "text": "string", **extra_columns}
    return create_small_df(spark, rows, schema).repartition(3)


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns that collide with internal and output column names, each set to its own name."""
    return df.select(
        "*",
        *(lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *output_columns)),
    )


def assert_conflicting_columns_preserved(rows: Sequence) -> None:
    """Assert that ``CONFLICTING_COLUMNS`` keep their values and all column names are unique."""
    assert rows
    for row in rows:
        assert len(row.asDict()) == len(row)
        assert [row[name] for name in CONFLICTING_COLUMNS] == CONFLICTING_COLUMNS
