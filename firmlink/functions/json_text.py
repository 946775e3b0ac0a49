"""Strict, lossless JSON parsing with Spark's built-in parser.

`from_json` is lenient in ways that would let bad input into the graph. It ignores trailing content
after the first value. It unquotes strings, so the string "{}" looks like an object. It converts
decimals through a double, even when returning them as strings. For duplicate keys, it keeps the
last value that matches the type. The expressions here work around these issues without leaving
the JVM.
"""

import secrets
from collections.abc import Callable, Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_STRICT_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_ENCODING_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Randomized so that producers cannot predict it and send input that collides with it.
_SENTINEL = secrets.randbits(63)

# Skips punctuation, strings and integers, then captures a number with a fraction or exponent, or -0.
_NEXT_DECIMAL_PATTERN = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|(?!-0)-?[0-9]++(?![.eE]))*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)"
)


def decode_utf8(payload_col: str) -> Column:
    """Decode a binary column as UTF-8, returning null for invalid byte sequences."""
    return F.try_validate_utf8(F.col(payload_col).cast("string"))


def is_json(text: Column, strict: bool) -> Column:
    """Return whether `text` is exactly one JSON value. `strict` rejects raw control characters."""
    return _parse_single_value(text, "string", strict).isNotNull()


def parse_array_elements(text: Column, strict: bool) -> Column:
    """Parse a JSON array into strings, returning null unless `text` is exactly one array.

    An element starts with a brace if and only if it is an object. In the rare case that a string
    value starts with a brace, a second parse identifies it so that it keeps its quotes.
    """
    elements = F.transform(
        _parse_single_value(_escape_numbers(text), "array<string>", strict)[0],
        _unescape_numbers,
    )
    marked_elements = _parse_single_value(_mark_strings(text), "array<string>", strict)[
        0
    ]

    def quote_if_string(element: Column, marked: Column) -> Column:
        quoted = F.concat(F.lit('"'), element, F.lit('"'))
        return F.when(marked.startswith(" {"), quoted).otherwise(element)

    is_ambiguous = text.contains('"{') | text.contains('"\\u007')
    return F.when(
        is_ambiguous, F.zip_with(elements, marked_elements, quote_if_string)
    ).otherwise(elements)


def is_object(element: Column) -> Column:
    """Return whether an element from `parse_array_elements` is a JSON object."""
    return F.coalesce(element.startswith("{"), F.lit(False))


def parse_array_records(text: Column, schema: StructType, strict: bool) -> Column:
    """Parse a JSON array into structs, returning null unless `text` is exactly one array.

    Non-object elements and missing or mistyped fields become null. Unknown fields are dropped, and
    an internal `_seal` field is added that callers should ignore. The fast path parses well-typed
    input in a single pass. Other input is split into elements first, so that a malformed element
    cannot affect the rest, and that element is parsed field by field.
    """
    record_schema = StructType([*schema, StructField("_seal", LongType())])

    def parse_element(element: Column) -> Column:
        record = F.get(
            _parse_well_typed_records(_wrap_in_array(element), record_schema, strict), 0
        )
        return F.when(
            is_object(element),
            F.coalesce(record, _parse_struct_by_field(element, record_schema)),
        )

    fallback = F.transform(parse_array_elements(text, strict), parse_element)
    return F.coalesce(_parse_well_typed_records(text, record_schema, strict), fallback)


def encode(value: Column | str) -> Column:
    """Serialize a struct or array to JSON, with explicit nulls and UTC timestamps."""
    return F.to_json(value, _ENCODING_OPTIONS)


def parse_object_fields(element: Column) -> Column:
    """Parse an object's top-level fields into an array of (name, value, json_type).

    String values are unquoted and other values stay as JSON. Duplicate keys keep the last value.
    """

    def parse_entries(text: Column) -> Column:
        return F.map_entries(F.from_json(text, "map<string,string>", _STRICT_OPTIONS))

    def build_field(entry: Column, marked: Column) -> Column:
        return F.struct(
            entry["key"].alias("name"),
            _unescape_numbers(entry["value"]).alias("value"),
            _infer_json_type(marked["value"]).alias("json_type"),
        )

    fields = F.zip_with(
        parse_entries(_escape_numbers(element)),
        parse_entries(_mark_strings(element)),
        build_field,
    )
    return _let(F.array_sort(fields, _compare_by_name), _deduplicate_fields)


def _compare_by_name(left: Column, right: Column) -> Column:
    a, b = left["name"], right["name"]
    return F.when(a < b, -1).when(a > b, 1).otherwise(0)


def _deduplicate_fields(fields: Column) -> Column:
    """Keep the last occurrence of each field name. `fields` must be stably sorted by name."""
    return F.filter(
        fields, lambda f, i: ~f["name"].eqNullSafe(F.get(fields, i + 1)["name"])
    )


def _parse_well_typed_records(
    text: Column, record_schema: StructType, strict: bool
) -> Column:
    """Parse a JSON array of records, returning null unless every field has its declared type."""
    wrapper_schema = (
        StructType()
        .add("values", ArrayType(ArrayType(record_schema)))
        .add("flawed", StringType())
    )
    sentinel_json = f'[{{"_seal":{_SENTINEL}}}]'
    wrapped = F.concat(
        F.lit(f'{{"values":[{sentinel_json},'), text, F.lit(f",{sentinel_json}]}}")
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        first, records, last = (F.get(parsed["values"], i) for i in range(3))
        sentinel_checks = [
            F.get(boundary, 0)["_seal"] == _SENTINEL for boundary in (first, last)
        ]
        return F.when(
            parsed["flawed"].isNull() & sentinel_checks[0] & sentinel_checks[1], records
        )

    # Detect a number, array or object whose key is a string field or contains an escape sequence.
    key_patterns = [rf'"\Q{name}\E"' for name in _iter_string_fields(record_schema)]
    escaped_key_pattern = rf'\\[^"]{{1,{max(map(len, key_patterns), default=1)}}}"'
    non_string_pattern = rf'"(?=\s*+:\s*+[-0-9\[{{])(?<={"|".join([*key_patterns, escaped_key_pattern])})'
    options = _get_parser_options(strict) | {"columnNameOfCorruptRecord": "flawed"}
    return F.when(
        ~text.rlike(non_string_pattern),
        _let(F.from_json(wrapped, wrapper_schema, options), unwrap_if_valid),
    )


def _iter_string_fields(schema: StructType) -> Iterator[str]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _iter_string_fields(field.dataType)
        elif isinstance(field.dataType, StringType):
            yield field.name


def _parse_struct_by_field(element: Column, schema: StructType) -> Column:
    """Parse an object into a struct, converting each field's last value from text separately."""

    def parse_as_strings(source: Column, prefix: str) -> Column:
        string_schema = StructType(
            [StructField(prefix + name, StringType()) for name in schema.names]
        )
        return F.from_json(source, string_schema, _STRICT_OPTIONS)

    def convert_fields(parsed: Column) -> Column:
        values = parsed["values"]
        marked = parsed["marked"]
        typed_values = (
            _parse_as_type(values[f.name], marked[" " + f.name], f.dataType)
            for f in schema
        )
        return F.struct(
            *(value.alias(name) for name, value in zip(schema.names, typed_values))
        )

    values = parse_as_strings(_escape_numbers(element), "")
    marked = parse_as_strings(_mark_strings(element), " ")
    return _let(
        F.struct(values.alias("values"), marked.alias("marked")), convert_fields
    )


def _parse_as_type(escaped: Column, marked: Column, data_type: DataType) -> Column:
    value = _unescape_numbers(escaped)
    if isinstance(data_type, StringType):
        return value
    if isinstance(data_type, StructType):
        return F.when(is_object(marked), _parse_struct_by_field(value, data_type))
    array_json = F.when(marked.startswith(" "), F.to_json(F.array(value))).otherwise(
        _wrap_in_array(value)
    )
    return F.get(F.from_json(array_json, ArrayType(data_type), _STRICT_OPTIONS), 0)


def _parse_single_value(text: Column, value_type: str, strict: bool) -> Column:
    """Return an array starting with the parsed value, or null unless `text` is exactly one value.

    To detect trailing content, the text is wrapped in an array that ends with a sentinel. The
    sentinel is parsed as the second element only if nothing follows the value.
    """
    wrapped = F.concat(F.lit("["), text, F.lit(f",[{_SENTINEL}]]"))
    return _let(
        F.from_json(wrapped, f"array<{value_type}>", _get_parser_options(strict)),
        lambda values: F.when(
            F.get(values, 1).cast("string") == f"[{_SENTINEL}]", values
        ),
    )


def _escape_numbers(text: Column) -> Column:
    """Wrap each number that the parser would reformat in an object that holds it as a string."""
    return F.regexp_replace(text, _NEXT_DECIMAL_PATTERN, f'$1{{"{_SENTINEL}":"$2"}}')


def _unescape_numbers(text: Column) -> Column:
    return F.regexp_replace(text, rf'\{{"{_SENTINEL}":"([^"]*)"\}}', "$1")


def _wrap_in_array(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit("]"))


def _get_parser_options(strict: bool) -> dict[str, str]:
    return (
        _STRICT_OPTIONS
        if strict
        else _STRICT_OPTIONS | {"allowUnquotedControlChars": "true"}
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often `func` references it."""
    return F.transform(F.array(value), func)[0]


def _mark_strings(text: Column) -> Column:
    """Prefix every JSON string with a space. The space added after a closing quote is harmless."""
    return F.replace(text, F.lit('"'), F.lit('" '))


def _infer_json_type(marked_value: Column) -> Column:
    first_char = marked_value.substr(1, 1)
    return (
        F.when(first_char.isNull(), "null")
        .when(first_char == " ", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
