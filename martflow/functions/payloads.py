"""Parse JSON payloads strictly, and only once per row.

A field is a top-level member of a JSON object, read as a string. Input that is not exactly one
complete JSON object has no fields. Two behaviors of Spark's parser need workarounds:

- It stops after the first value and would accept ``{"a": 1} junk``. Each input is therefore wrapped
  in an array and followed by a sentinel, which comes second only if exactly one value precedes it.
- It converts numbers to doubles, which reformats ``1.50`` and loses precision on long numbers.
  Numbers are therefore quoted as tagged strings before parsing and unquoted afterwards.

The wrapper and tags use a random token so that they cannot collide with payload content.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

_RECORD = "_record"
_SENTINEL = f"t{secrets.token_hex(16)}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_STRING_OPENING_WITH_BRACE = r'"(?:\{|\\u007[bB])'

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_SAFE_INTEGER = r"(?:0|-?[1-9]\d{0,17}+)(?![\d.eE])"
_NUMBER_LITERAL = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
# Match everything the parser preserves verbatim, then the next number literal in a value position.
_UP_TO_NUMBER_LITERAL = (
    rf'\G((?:{_STRING}|[^"\d-]++|{_SAFE_INTEGER})*+)({_NUMBER_LITERAL})(?=\s*+[,}}\]])'
)


def with_json_fields(
    df: DataFrame, column: str, field_names: Iterable[str], *, prunable: bool = False
) -> DataFrame:
    """Parse the JSON in ``column`` so that ``field`` and ``is_json_object`` work on the result.

    Predicate pushdown inlines an expression into every filter that uses it, which would parse each
    payload repeatedly. The parse is therefore wrapped in a generator, which blocks that pushdown.
    With ``prunable`` it is a plain projection instead, so column pruning can skip the payload in
    queries that use none of its fields.
    """
    field_names = list(dict.fromkeys(field_names))
    aliases = list(map(_case_safe_field_name, field_names))
    wrapper = _parse_wrapped(
        _quote_object_numbers(column), _string_struct_schema([*field_names, _SENTINEL])
    )
    record = _unwrap_single_value(
        wrapper.cast(_wrapper_schema(_string_struct_schema([*aliases, _SENTINEL]))),
        _SENTINEL,
        lambda value: F.struct(
            *[_unquote_numbers(value[alias]).alias(alias) for alias in aliases]
        ),
    )
    return df.withColumn(_RECORD, record if prunable else _evaluate_once(record))


def has_parsed_fields(df: DataFrame, field_names: Iterable[str]) -> bool:
    """Return whether ``with_json_fields`` has already parsed all the given fields."""
    return _RECORD in df.columns and {*map(_case_safe_field_name, field_names)} <= {
        *df.schema[_RECORD].dataType.names
    }


def field(name: str) -> Column:
    """Return a field parsed by ``with_json_fields``, or null if it is missing or JSON null."""
    return F.col(_RECORD)[_case_safe_field_name(name)]


def first_non_empty_field(preferred: str, fallback: str) -> Column:
    """Return the ``preferred`` field, or the ``fallback`` field if it is null or empty."""
    if preferred == fallback:
        return field(preferred)
    return F.when(field(preferred) != "", field(preferred)).otherwise(field(fallback))


def is_json_object() -> Column:
    """Return whether the input to ``with_json_fields`` was exactly one complete JSON object."""
    return F.col(_RECORD).isNotNull()


def with_json_entries(df: DataFrame, column: str, output_column: str) -> DataFrame:
    """Add the top-level members as an array of ``key``/``value`` structs; null if not an object.

    Duplicate keys keep their last value, consistent with ``field``.
    """

    def extract_entries(value: Column) -> Column:
        entries = F.map_entries(value)
        keys = F.map_keys(value)
        last_per_key = F.filter(
            entries,
            lambda entry, i: ~F.array_contains(
                F.slice(keys, i + 2, F.size(keys)), entry.key
            ),
        )
        has_duplicates = F.size(F.array_distinct(keys)) < F.size(keys)
        deduplicated = F.when(has_duplicates, last_per_key).otherwise(entries)
        return F.transform(
            deduplicated,
            lambda entry: entry.withField("value", _unquote_numbers(entry.value)),
        )

    wrapper = _parse_wrapped(
        _quote_object_numbers(column), MapType(StringType(), StringType())
    )
    return df.withColumn(
        output_column,
        _evaluate_once(_unwrap_single_value(wrapper, _SENTINEL, extract_entries)),
    )


def with_json_array_length(df: DataFrame, column: str, output_column: str) -> DataFrame:
    """Add the length of the JSON array in ``column``; null unless it is one complete array."""
    wrapper = _parse_wrapped(F.col(column), ArrayType(StringType()))
    return df.withColumn(
        output_column, _evaluate_once(_unwrap_single_value(wrapper, 0, F.array_size))
    )


def with_json_array_elements(
    df: DataFrame, column: str, output_column: str
) -> DataFrame:
    """Add the elements of a JSON array as JSON strings; null unless it is one complete array."""
    wrapper = _parse_wrapped(_quote_numbers(column), ArrayType(StringType()))
    parsed = _evaluate_once(
        _unwrap_single_value(
            wrapper, 0, lambda value: F.transform(value, _unquote_numbers)
        )
    )

    elements = F.col(output_column)
    # The parser strips the quotes from string elements. Identifying them requires a second
    # parse, which is skipped for arrays that contain only objects.
    may_contain_strings = F.exists(
        elements, lambda text: ~text.startswith("{")
    ) | F.col(column).rlike(_STRING_OPENING_WITH_BRACE)
    requoted = F.zip_with(
        elements,
        F.try_parse_json(column).try_cast("array<variant>"),
        lambda text, value: F.when(
            F.schema_of_variant(value) == "STRING", F.to_json(value)
        ).otherwise(text),
    )
    json_strings = F.coalesce(F.when(may_contain_strings, requoted), elements)
    with_null_literals = F.transform(
        json_strings, lambda text: F.coalesce(text, F.lit("null"))
    )
    return df.withColumn(output_column, parsed).withColumn(
        output_column, with_null_literals
    )


def _quote_numbers(column: str) -> Column:
    return F.regexp_replace(column, _UP_TO_NUMBER_LITERAL, f'$1"<{_SENTINEL}$2>"')


def _quote_object_numbers(column: str) -> Column:
    """Quote numbers only in objects that may contain non-string values.

    Quoting costs more than parsing, and most payloads contain only strings. With a non-string
    value, the key's closing quote is followed by whitespace, or by a colon and no opening quote.
    """
    stripped = F.replace(column, F.lit('":"'), F.lit('"'))
    may_contain_non_strings = F.greatest(
        *[stripped.contains(f'"{char}') for char in ": \t\n\r"]
    )
    return F.when(may_contain_non_strings, _quote_numbers(column)).otherwise(
        F.col(column)
    )


def _unquote_numbers(text: Column) -> Column:
    unquoted = F.regexp_replace(text, f'"?<{_SENTINEL}([^>]+)>"?', "$1")
    return F.when(text.contains(f"<{_SENTINEL}"), unquoted).otherwise(text)


def _parse_wrapped(text: Column, value_type: DataType) -> Column:
    is_array = isinstance(value_type, ArrayType)
    sentinel = f'["{_SENTINEL}"]' if is_array else f'{{"{_SENTINEL}":"{_SENTINEL}"}}'
    wrapped_json = F.concat(F.lit(f'{{"{_SENTINEL}":['), text, F.lit(f",{sentinel}]}}"))
    return F.from_json(wrapped_json, _wrapper_schema(value_type), _STRICT_JSON_OPTIONS)


def _unwrap_single_value(
    wrapper: Column, sentinel_key: str | int, extract: Callable[[Column], Column]
) -> Column:
    """Apply ``extract`` to the wrapped value, or return null unless there is exactly one.

    The wrapper is parsed only once.
    """

    def validate_and_extract(parsed: Column) -> Column:
        items = parsed[_SENTINEL]
        last = F.get(items, 1)
        sentinel = (
            F.get(last, sentinel_key)
            if isinstance(sentinel_key, int)
            else last[sentinel_key]
        )
        is_single_value = (
            parsed["corrupt"].isNull() & (F.size(items) == 2) & (sentinel == _SENTINEL)
        )
        return F.when(
            is_single_value & F.get(items, 0).isNotNull(), extract(F.get(items, 0))
        )

    return F.transform(F.array(wrapper), validate_and_extract)[0]


def _evaluate_once(value: Column) -> Column:
    return F.explode_outer(F.array(value))


def _wrapper_schema(value_type: DataType) -> StructType:
    return (
        StructType().add(_SENTINEL, ArrayType(value_type)).add("corrupt", StringType())
    )


def _string_struct_schema(field_names: Iterable[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in field_names])


def _case_safe_field_name(name: str) -> str:
    """Add a unique suffix to non-lowercase names, as JSON is case-sensitive and Spark is not."""
    return name if name == name.lower() else f"{name}_{name.encode().hex()}"
