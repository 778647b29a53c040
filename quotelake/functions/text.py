"""Column expressions for normalizing identifiers and parsing numeric strings."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import length, regexp_replace, substring, upper, when

# Unicode whitespace, plus the four separator control characters that Python's str.strip removes.
_WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"
_PADDING_PATTERN = (
    rf"\A{_WHITESPACE_PATTERN}++|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z"
)

_NUMBER_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"


def strip_space(text: Column) -> Column:
    """Strip all leading and trailing whitespace; ``trim`` removes only plain spaces."""
    first_char = substring(text, 1, 1)
    last_char = substring(text, -1, 1)
    is_trimmed = first_char.between("!", "~") & last_char.between("!", "~")
    return when(is_trimmed, text).otherwise(regexp_replace(text, _PADDING_PATTERN, ""))


def normalize_identifier(name: Column) -> Column:
    """Strip and uppercase a symbol or series id for comparison."""
    return upper(strip_space(name))


def is_invalid_identifier(raw: Column, normalized: Column, max_length: int) -> Column:
    """Check whether an identifier is null, too long in ``raw`` form, or empty once normalized."""
    return raw.isNull() | (length(raw) > max_length) | (normalized == "")


def is_finite(number: Column) -> Column:
    """Check whether a number is neither infinite nor NaN. Spark sorts NaN above infinity."""
    return F.abs(number) < math.inf


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number, or return null.

    A cast alone is too lenient: it also accepts ``1.5d``, ``NaN`` and ``inf``.
    """
    number = text.try_cast("double")
    return when(text.rlike(_NUMBER_PATTERN) & is_finite(number), number)
