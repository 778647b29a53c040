"""Import of CSV exports whose column layouts vary between files.

Spark's CSV reader applies one header to every file. This module instead resolves each file's
header to column indices once and attaches those indices to the file's lines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    get,
    lit,
    lower,
    ltrim,
    map_from_arrays,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    split,
    transform,
    when,
)

from quotelake.functions.text import parse_number
from quotelake.operators.bars import check_bars, price_record_columns
from quotelake.schemas import BAR_VALUES, PROVIDER_VALUES_SCHEMA

# Only a properly quoted cell may contain commas and newlines. An unmatched quote is treated as a
# literal, so it corrupts only its own line rather than the rest of the file.
_CELL_PATTERN = r'(?>"[^"]*+(?:""[^"]*+)*+"(?![^,\n])|[^,\n]*+)'
_LINE_PATTERN = rf"(?=[^\n]){_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"

_BYTE_ORDER_MARK = "\ufeff"
_RECORD_COLUMNS = ("symbol", "interval", "event_time", *BAR_VALUES, "event_id")


def import_bar_files(files: DataFrame) -> DataFrame:
    """Parse each file's ``content`` into one row per data line, numbered by ``line_no``.

    Price record columns are populated for ``valid`` lines and null otherwise, so invalid lines can
    be traced without failing the import. Symbol and interval come from the ``symbol`` and
    ``bar_interval`` columns, because a file's own symbol column may be stale. Other columns,
    such as a file id, pass through.
    """
    return (
        check_bar_lines(files)
        .withColumns(price_record_columns())
        .select(
            *_passthrough_columns(files),
            "line_no",
            "valid",
            *(when(col("valid"), col(name)).alias(name) for name in _RECORD_COLUMNS),
        )
    )


def check_bar_lines(files: DataFrame) -> DataFrame:
    """Parse and validate each data line as a bar. ``extras`` maps other headers to their values."""
    lines = _extract_data_lines(files.withColumnRenamed("bar_interval", "interval"))
    standardized = (
        lines.withColumn("cells", _cells(col("line")))
        .withColumns(
            {
                "time_text": _get_cell(col("time_at")),
                "texts": transform("values_at", _get_cell),
            }
        )
        .withColumn("numbers", transform("texts", parse_number))
        .withColumns(
            {name: col("numbers")[i] for i, name in enumerate(PROVIDER_VALUES_SCHEMA)}
        )
    )
    all_values_parsed = size(array_compact("numbers")) == size(array_compact("texts"))
    checked_bars = check_bars(standardized.withColumn("no_junk", all_values_parsed))
    lines = checked_bars.withColumn("valid", col("no_junk") & (col("violations") == ""))
    extras = map_from_arrays("extra_headers", transform("extras_at", _get_cell))
    bar_cols = (
        "symbol",
        "interval",
        *PROVIDER_VALUES_SCHEMA,
        "normal_symbol",
        "event_time",
        "violations",
    )
    return lines.select(
        *_passthrough_columns(files),
        "line_no",
        "valid",
        *bar_cols,
        extras.alias("extras"),
    )


def _passthrough_columns(files: DataFrame) -> list[str]:
    return [
        name
        for name in files.columns
        if name not in ("symbol", "bar_interval", "content")
    ]


def _extract_data_lines(files: DataFrame) -> DataFrame:
    """Explode files into one row per data ``line``, with time, value and extra column indices."""
    text = ltrim(col("content"), lit(_BYTE_ORDER_MARK))
    headers = transform(
        _cells(get("lines", 0)),
        lambda cell: replace(lower(_unquote(cell)), lit(" "), lit("_")),
    )
    time_header = when(array_contains("headers", "datetime"), "datetime").otherwise(
        "date"
    )
    known_headers = array(time_header, *map(lit, ("symbol", *PROVIDER_VALUES_SCHEMA)))
    positions = {
        "time_at": coalesce(_header_index("datetime"), _header_index("date")),
        "values_at": array(*map(_header_index, PROVIDER_VALUES_SCHEMA)),
        "extras_at": transform("extra_headers", _header_index),
    }
    return (
        files.withColumn("content", replace(text, lit("\r\n"), lit("\n")))
        .withColumn("lines", _split_lines(col("content")))
        .withColumn("headers", headers)
        .withColumn("extra_headers", array_except("headers", known_headers))
        .withColumns(positions)
        .select("*", posexplode_outer("lines").alias("line_no", "line"))
        .filter(col("line_no") > 0)
        .withColumn("line_no", col("line_no").cast("bigint"))
    )


def _split_lines(text: Column) -> Column:
    regex_lines = regexp_extract_all(text, lit(_LINE_PATTERN), 0)
    return when(text.contains('"'), regex_lines).otherwise(
        array_remove(split(text, "\n"), "")
    )


def _cells(line: Column) -> Column:
    regex_cells = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_CELL_PATTERN}),"), 1
    )
    return when(line.contains('"'), regex_cells).otherwise(split(line, ","))


def _header_index(header: Column | str) -> Column:
    """Return the index of the last column with this header, or null if there is none."""
    reverse_position = array_position(reverse("headers"), header)
    return when(reverse_position > 0, size("headers") - reverse_position).cast("int")


def _unquote(cell: Column) -> Column:
    unquoted = replace(
        regexp_replace(cell, r'(?s)\A"(.*)"\z', "$1"), lit('""'), lit('"')
    )
    return when(cell.startswith('"'), unquoted).otherwise(cell)


def _get_cell(position: Column) -> Column:
    """Return the unquoted cell at ``position``, or null if it is missing, empty or ``NaN``."""
    cell = get("cells", position)
    return when(~cell.isin("", "NaN", '""', '"NaN"'), _unquote(cell))
