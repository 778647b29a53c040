"""Carrying a caller's rows through an operator, whatever their columns are called."""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    isnull,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from quotelake.scaling.projection import evaluate_once

# Few enough that arrays with an item per word stay in the processor's cache.
_TEXT_BYTES_PER_SLICE = 2**17


def wrap_rows(rows: DataFrame, **working: Column) -> DataFrame:
    """All columns as one struct ``row``, beside ``working`` columns that are computed once."""
    return rows.select(struct("*").alias("row"), evaluate_once(**working))


def unwrap_rows(wrapped: DataFrame, **results: Column) -> DataFrame:
    """The columns of ``row`` and the ``results``, each in the place of any column of its name."""
    columns = {
        name.lower(): col("row").getField(name).alias(name)
        for name in wrapped.schema["row"].dataType.names
    }
    columns |= {name: value.alias(name) for name, value in results.items()}
    return wrapped.select(*columns.values())


def to_utf8_bytes(text: Column | str) -> Column:
    """A text's bytes. Null has none."""
    return coalesce(text, lit("")).cast("binary")


def map_texts(
    function: Callable, result_type: str, *more: Column, text: str = "text"
) -> Column:
    """Call ``function`` on each text's bytes and any ``more`` values, an Arrow batch at a time."""
    result = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(result)

    def apply(*columns: pa.Array) -> pa.Array:
        results = [function(*(value.as_py() for value in row)) for row in zip(*columns)]
        return pa.array(results, arrow_type)

    return arrow_udf(apply, result)(to_utf8_bytes(text), *more)


def map_text_slices(function: Callable, result_type: str, *more: Column) -> Column:
    """Like :func:`per_text`, but ``function`` takes and returns arrays, for a few whole texts."""
    result = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(result)

    def apply(*columns: pa.Array) -> pa.Array:
        slices = (
            pc.binary_length(columns[0]).to_numpy().cumsum() // _TEXT_BYTES_PER_SLICE
        )
        edges = [0, *(np.flatnonzero(np.diff(slices)) + 1), len(slices)]
        parts = [
            function(*(own[begin:end] for own in columns))
            for begin, end in pairwise(edges)
        ]
        return pa.concat_arrays(parts).cast(arrow_type)

    return arrow_udf(apply, result)(to_utf8_bytes("text"), *more)


def document_key() -> Column:
    """What identifies and orders documents: the id, null being last, then a hash of the text.

    Rows that are equal in both id and text are one document.
    """
    return struct(
        isnull("doc_id").alias("unnamed"),
        col("doc_id"),
        xxhash64("text").alias("digest"),
    )
