"""Strict JSON parsing and deterministic JSON serialization."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_sort,
    arrays_zip,
    concat,
    from_json,
    json_object_keys,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    regexp_replace,
    replace,
    size,
    struct,
    substr,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from quotelake.scaling.projection import bind_once

# By default, Spark's reader accepts single quotes and NaN.
STRICT_READ_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}

# By default, Spark's writer drops nulls and truncates timestamps to milliseconds.
LOSSLESS_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def parse_json_strict(text: Column, data_type: str) -> Column:
    """Parse text as exactly one JSON value of ``data_type``, or return null.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is parsed
    inside a wrapper object, where a sentinel key (the text's hash) must directly follow the value.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(
        lit('{"slots":{"value":'), text, lit(',"'), sentinel, lit('":null}}')
    )

    def unwrap(wrapper: Column) -> Column:
        has_expected_keys = map_keys(wrapper["slots"]) == array(lit("value"), sentinel)
        return when(
            wrapper["unparsed"].isNull() & has_expected_keys, wrapper["slots"]["value"]
        )

    schema = f"slots map<string, {data_type}>, unparsed string"
    return bind_once(from_json(wrapped, schema, STRICT_READ_OPTIONS), unwrap)


def deduplicate_keys(entries: Column) -> Column:
    """Deduplicate an array of ``(key, value)`` structs, keeping the last entry for each key."""

    def deduplicate(pairs: Column) -> Column:
        keys = pairs["key"]

        def is_last(pair: Column, index: Column) -> Column:
            return ~array_contains(F.slice(keys, index + 2, size(pairs)), pair["key"])

        all_distinct = size(array_distinct(keys)) == size(pairs)
        return when(all_distinct, pairs).otherwise(F.filter(pairs, is_last))

    return bind_once(entries, deduplicate)


def member_types(text: Column) -> Column:
    """Return each top-level member's ``key`` and JSON type (``value``); null for a non-object.

    Parsed as strings, ``5`` and ``"5"`` are indistinguishable. Inserting a space after every quote
    doesn't affect JSON validity, and makes strings the only values that begin with a space.
    """

    def infer_type(value: Column) -> Column:
        return (
            when(value.isNull(), "null")
            .when(value.startswith(" "), "string")
            .when(value.startswith("{"), "object")
            .when(value.startswith("["), "array")
            .when(value.isin("true", "false"), "boolean")
            .otherwise("number")
        )

    def get_key_types(members: Column) -> Column:
        # Unless a key contains an escaped quote, its only inserted space is the leading one.
        unmarked_keys = transform(map_keys(members), lambda key: substr(key, lit(2)))
        keys = when(text.contains('\\"'), json_object_keys(text)).otherwise(
            unmarked_keys
        )
        types = transform(map_values(members), infer_type)
        return arrays_zip(keys, types).cast("array<struct<key: string, value: string>>")

    marked_text = replace(text, lit('"'), lit('" '))
    return bind_once(
        parse_json_strict(marked_text, "map<string, string>"), get_key_types
    )


def canonical_json(value: Column, data_type: DataType) -> Column:
    """Serialize a value to canonical JSON, so that equal values produce identical text.

    Keys are sorted at every level, nulls are kept, there is no whitespace between tokens, and only
    quotes, backslashes and control characters are escaped.
    """
    return bind_once(
        to_json(_sort_keys(value, data_type), LOSSLESS_WRITE_OPTIONS),
        _lower_hex_escapes,
    )


def _sort_keys(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        fields = sorted(data_type.fields, key=lambda field: field.name)
        members = [_sort_keys(value[f.name], f.dataType).alias(f.name) for f in fields]
        return when(value.isNotNull(), struct(*members))
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda element: _sort_keys(element, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        keys = array_sort(map_keys(value))
        values = transform(
            keys, lambda key: _sort_keys(value[key], data_type.valueType)
        )
        return map_from_arrays(keys, values)
    return value


def _lower_hex_escapes(text: Column) -> Column:
    """Lowercase hex escapes (``\\u001F`` to ``\\u001f``) unless the backslash is itself escaped."""
    lowered = text
    for digit in "ABCDEF":
        pattern = rf"(?<!\\)((?:\\\\)*+\\u00[01]){digit}"
        lowered = regexp_replace(lowered, pattern, f"$1{digit.lower()}")
    return when(text.contains("\\u00"), lowered).otherwise(text)
