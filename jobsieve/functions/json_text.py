"""Strict parsing of untrusted JSON text with Spark's built-in parser.

By default, ``from_json`` accepts single quotes and NaN, ignores content after the first value and returns
partial results for malformed documents. A truncated file or a model reply with trailing text would pass as valid.
"""

import re
import uuid
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobsieve.functions.sharing import bind_once
from jobsieve.schemas import Schema, ddl

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NEXT_NUMBER = rf'\G((?:"{_STRING_BODY}"|[^"\d-]++)*+)(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,\]}}])'
# Marks a number that passes through the parser as a string. It is random so that input data cannot spoof it.
_NUMBER_MARKER = uuid.uuid4().hex[:16]


def parse_document(text: Column, data_type: str) -> Column:
    """Parse the text as ``data_type``. Return null unless it is exactly one strict JSON value of that type."""
    # Trailing content must begin with "]" to parse inside brackets and with "," or "}" to parse
    # inside braces, so only a single value passes both checks.
    is_single_value = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    wrapped = F.from_json(
        F.concat(F.lit('{"value":'), text, F.lit("}")),
        f"value {data_type}, error string",
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "error"},
    )
    return F.when(
        is_single_value,
        bind_once(
            wrapped, lambda parsed: F.when(parsed["error"].isNull(), parsed["value"])
        ),
    )


def is_object(text: Column) -> Column:
    """Return whether the text is exactly one strict JSON object. The result is never null."""
    return parse_document(text, "struct<unused:string>").isNotNull()


def read_string(text: Column, field: str) -> Column:
    """Return a top-level field of a strict JSON object if its value is a string, otherwise null."""
    value = parse_document(text, f"struct<{field}:variant>")[field]
    return bind_once(
        value,
        lambda variant: F.when(
            F.schema_of_variant(variant) == "STRING", variant.cast("string")
        ),
    )


def read_fields(record: Column, schema: Schema) -> Column:
    """Parse the fields in ``schema`` from a valid JSON object into a struct.

    A string field accepts any value, with non-strings serialized as compact JSON. Any other field is null
    on a type mismatch, including a quoted number, without affecting the remaining fields.
    """
    return F.from_json(record, ddl(schema), _STRICT_JSON_OPTIONS)


def objects_in_array(text: Column, field: str | None = None) -> Column:
    """Return the elements of a JSON array, with objects as JSON text and all other elements as null.

    The array is either the whole document or ``field`` of an object. A missing or null field is treated as empty.
    The result is null if the text is not strict JSON with that structure.
    """

    def parse_elements(document: Column) -> Column:
        if field is None:
            return parse_document(document, "array<string>")
        wrapper = parse_document(document, f"struct<{field}:array<string>>")
        return bind_once(
            wrapper,
            lambda parsed: F.when(
                parsed.isNotNull(), F.coalesce(parsed[field], F.array())
            ),
        )

    def nullify_non_objects(values: Column) -> Column:
        # Once parsed, a string starting with a brace looks like an object. Blanking string values disambiguates them.
        is_ambiguous = values.isNotNull() & text.rlike(r'"(\{|\\u007[bB])')
        shapes = F.when(
            is_ambiguous, parse_elements(_blank_string_values(text))
        ).otherwise(values)
        return F.zip_with(
            values, shapes, lambda value, shape: F.when(shape.startswith("{"), value)
        )

    return bind_once(parse_elements(text), nullify_non_objects)


def exact_objects_in_array(text: Column, field: str | None = None) -> Column:
    """Like ``objects_in_array``, but preserve numeric precision. The parser otherwise rounds numbers to doubles."""
    return F.transform(
        bind_once(_quote_numbers(text), lambda quoted: objects_in_array(quoted, field)),
        _unquote_numbers,
    )


def field_types(record: Column) -> Column:
    """Return ``(field, json_type)`` for each top-level field of a valid JSON object, deduplicated by name."""

    def infer_field_type(entry: Column) -> Column:
        shape = entry["value"]
        json_type = (
            F.when(shape.isNull(), "null")
            .when(shape == "", "string")
            .when(shape.startswith("{"), "object")
            .when(shape.startswith("["), "array")
            .when(shape.isin("true", "false"), "boolean")
            .otherwise("number")
        )
        return F.struct(entry["key"].alias("field"), json_type.alias("json_type"))

    shapes = F.from_json(
        _blank_string_values(record), "map<string,string>", _STRICT_JSON_OPTIONS
    )
    return F.transform(
        bind_once(F.map_entries(shapes), _deduplicate_keys), infer_field_type
    )


def extract_extra_fields(
    record: Column, known: Collection[str] = (), reserved: Collection[str] = ()
) -> Column:
    """Return the record's fields that are not in ``known`` as a JSON object, preserving types and numeric precision.

    A field with a ``reserved`` name is prefixed with ``_raw_``, as are any already prefixed forms, to avoid collisions.
    Text that cannot be parsed is stored in full under ``_unparsed``, so no data is lost.
    """
    parsed = bind_once(
        _quote_numbers(record),
        lambda quoted: parse_document(quoted, "map<string,variant>"),
    )
    fields = F.map_filter(parsed, lambda name, _: ~name.isin(list(known)))
    if reserved:
        reserved_pattern = rf"\A(?:_raw_)*(?:{'|'.join(map(re.escape, reserved))})\z"

        def prefix_reserved_keys(field_map: Column) -> Column:
            has_collision = F.exists(
                F.map_keys(field_map), lambda name: name.isin(list(reserved))
            )
            deduped = F.map_from_entries(_deduplicate_keys(F.map_entries(field_map)))
            prefixed = F.transform_keys(
                deduped,
                lambda name, _: F.regexp_replace(name, reserved_pattern, "_raw_$0"),
            )
            return F.when(has_collision, prefixed).otherwise(field_map)

        fields = bind_once(fields, prefix_reserved_keys)
    extra_json = _unquote_numbers(F.to_json(fields))
    return F.when(
        record.isNotNull(),
        F.coalesce(extra_json, F.to_json(F.struct(record.alias("_unparsed")))),
    )


def merge_json_objects(extra_json: Column, base_json: Column) -> Column:
    """Merge two compact JSON objects with disjoint keys. ``extra_json`` may be null or empty."""

    def build_prefix(text: Column) -> Column:
        return F.when(
            text != "{}", F.concat(F.left(text, F.length(text) - 1), F.lit(","))
        ).otherwise("{")

    return F.concat(bind_once(extra_json, build_prefix), F.ltrim(base_json, F.lit("{")))


def _quote_numbers(text: Column) -> Column:
    return F.regexp_replace(text, _NEXT_NUMBER, f'$1"{_NUMBER_MARKER}$2"')


def _unquote_numbers(text: Column) -> Column:
    return F.regexp_replace(text, f'"{_NUMBER_MARKER}([^"]*+)"', "$1")


def _blank_string_values(text: Column) -> Column:
    """Empty every string value in valid JSON, so that a value's first character identifies its type."""
    return F.regexp_replace(
        text, rf'("{_STRING_BODY}"\s*+:)|("){_STRING_BODY}(")', "$1$2$3"
    )


def _deduplicate_keys(entries: Column) -> Column:
    keys = entries["key"]
    last_per_key = F.filter(
        entries,
        lambda entry, index: F.array_position(F.reverse(keys), entry["key"])
        == F.size(keys) - index,
    )
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), entries).otherwise(
        last_per_key
    )
