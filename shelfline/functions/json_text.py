"""Strict JSON parsing.

``from_json`` stops after the first value, so it accepts ``{...} garbage`` or two concatenated
records as one valid record. This module parses the text as the first element of an array whose
second element is a sentinel. The sentinel is only in that position if the text is exactly one value.
"""

import json
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_size,
    btrim,
    coalesce,
    concat,
    concat_ws,
    from_json,
    get,
    lit,
    map_entries,
    regexp_replace,
    size,
    struct,
    substr,
    substring_index,
    to_json,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from shelfline.schemas import TEXT, struct_of

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}
_SENTINEL_KEY = "__end_of_json_text__"
_SENTINEL_JSON = f'{{"{_SENTINEL_KEY}":"."}}'

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_STRING = f'"{_STRING_BODY}"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
# Group 1 consumes keys and non-string content up to the next string value.
_UP_TO_STRING_VALUE = rf'\G((?:[^"]++|{_STRING}\s*+:)*+)'
_NEXT_STRING_VALUE = _UP_TO_STRING_VALUE + _STRING
# Group 1 consumes punctuation and whole strings; group 2 captures the next unquoted number.
_NEXT_BARE_NUMBER = rf'\G((?:[^"0-9-]++|{_STRING})*+)({_NUMBER})(?=\s*+[,\]}}])'
# Group 1 consumes punctuation and keys, followed by a number (group 2) or a string body (group 3).
_NEXT_SCALAR = rf'\G((?:[^"0-9-]++|{_STRING}\s*+:)*+)(?:({_NUMBER})|"({_STRING_BODY})")'
# Groups 2 and 3 capture a tagged string's opening quote and remainder; group 4 is a tagged number.
_NEXT_TAGGED = rf'{_UP_TO_STRING_VALUE}(?:("):({_STRING_BODY}")|"({_NUMBER}):")'


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), func)[0]


def _parse_with_sentinel(text: Column, element_type: DataType) -> Column:
    wrapped = concat(lit('{"pair":['), text, lit(f",{_SENTINEL_JSON}]}}"))
    return from_json(
        wrapped,
        struct_of(pair=ArrayType(element_type), flawed=TEXT),
        _STRICT_JSON_OPTIONS,
    )


def _is_valid_pair(parsed: Column) -> Column:
    return parsed["flawed"].isNull() & array_size(parsed["pair"]).eqNullSafe(2)


def _is_valid_object(parsed: Column) -> Column:
    value = get(parsed["pair"], 0)
    sentinel = get(parsed["pair"], 1)
    return (
        _is_valid_pair(parsed) & value.isNotNull() & sentinel[_SENTINEL_KEY].isNotNull()
    )


def is_json(text: Column) -> Column:
    """Return whether ``text`` is exactly one valid JSON value of any type; false for null."""
    return _evaluate_once(
        _parse_with_sentinel(text, TEXT),
        lambda parsed: _is_valid_pair(parsed)
        & get(parsed["pair"], 1).eqNullSafe(_SENTINEL_JSON),
    )


def is_json_object(text: Column) -> Column:
    """Whether ``text`` is exactly one valid JSON object; false for null."""
    return _evaluate_once(
        _parse_with_sentinel(text, struct_of(**{_SENTINEL_KEY: TEXT})), _is_valid_object
    )


def quote_numbers(text: Column) -> Column:
    """Quote every numeric literal so that parsing preserves its format (``1.50``, ``1e2``).

    Valid JSON stays valid and invalid JSON stays invalid.
    """
    return regexp_replace(text, _NEXT_BARE_NUMBER, '$1"$2"')


def blank_string_values(text: Column) -> Column:
    """Empty every string value in valid JSON so that none can be mistaken for another type."""
    return regexp_replace(text, _NEXT_STRING_VALUE, '$1""')


def tag_scalars(text: Column) -> Column:
    """Tag the scalars in valid JSON so that parsing them as strings preserves type and format.

    The number ``1.50`` becomes ``"1.50:"`` and the string ``"1.50"`` becomes ``":1.50"``, so the
    first character of a parsed value identifies its type. Keys are unchanged.
    """
    return regexp_replace(text, _NEXT_SCALAR, '$1"$2:$3"')


def get_tagged_type(value: Column) -> Column:
    """Return the JSON type of a value parsed from the output of :func:`tag_scalars`."""
    return (
        when(value.isNull(), "null")
        .when(value.startswith(":"), "string")
        .when(value.endswith(":"), "number")
        .when(value.startswith("["), "array")
        .when(value.startswith("{"), "object")
        .otherwise("boolean")
    )


def tagged_text(value: Column) -> Column:
    """Return a tagged string's content, or the JSON of any other tagged value; null for null."""
    return (
        when(value.startswith(":"), substr(value, lit(2)))
        .when(value.endswith(":"), substring_index(value, ":", 1))
        .otherwise(regexp_replace(value, _NEXT_TAGGED, "$1$2$3$4"))
    )


def json_string(text: Column) -> Column:
    """Serialize ``text`` as a quoted, escaped JSON string, or ``null``."""
    array_json = to_json(array(text))
    return btrim(array_json, lit("[]"))


def tagged_json(value: Column) -> Column:
    """Convert a tagged value back to its original JSON, without whitespace between tokens."""
    text = tagged_text(value)
    return coalesce(when(value.startswith(":"), json_string(text)), text, lit("null"))


def build_json_object(values: Mapping[str, Column]) -> Column:
    """Build a JSON object from JSON-encoded values, omitting keys whose column is null."""
    entries = (
        concat(lit(f"{json.dumps(key, ensure_ascii=False)}:"), value)
        for key, value in values.items()
    )
    return concat(lit("{"), concat_ws(",", *entries), lit("}"))


def has_overflowed(value: Column) -> Column:
    """Return whether a parsed string looks like Spark's output for a double overflow."""
    return value.endswith('Infinity"')


def may_be_respelled(value: Column) -> Column:
    """Return whether a parsed string looks like an unquoted float that Spark has reformatted."""
    return (value.contains(".") & value.rlike(r"\A-?[0-9]+\.")) | has_overflowed(value)


def _parse_by_level(text: Column, blanked: Column, dtype: DataType) -> Column:
    """Parse valid JSON level by level so that a type mismatch only nulls the affected value.

    Each level returns its children as text, where a string value can look like an object.
    ``blanked``, the output of :func:`blank_string_values`, is parsed alongside to distinguish them.
    """
    if isinstance(dtype, ArrayType):
        items, blanked_items = (
            from_json(col, ArrayType(TEXT)) for col in (text, blanked)
        )
        if dtype.elementType != TEXT:
            items = zip_with(
                items,
                blanked_items,
                lambda a, b: _parse_by_level(a, b, dtype.elementType),
            )
        return when(blanked.startswith("["), items)
    if not isinstance(dtype, StructType):
        return text.try_cast(dtype)

    string_schema = struct_of(**dict.fromkeys(dtype.names, TEXT))
    typed_fields = [field for field in dtype if field.dataType != TEXT]

    def parse_typed_fields(pair: Column) -> Column:
        fields = pair[0]
        for field in typed_fields:
            child = _parse_by_level(
                pair[0][field.name], pair[1][field.name], field.dataType
            )
            fields = fields.withField(f"`{field.name}`", child)
        return fields

    fields = from_json(text, string_schema)
    if typed_fields:
        fields = _evaluate_once(
            array(fields, from_json(blanked, string_schema)), parse_typed_fields
        )
    return when(blanked.startswith("{"), fields)


def parse_object(
    text: Column,
    schema: StructType,
    needs_reparse: Callable[[Column], Column] | None = None,
) -> Column:
    """The fields of ``schema`` as a struct, or null unless ``text`` is one valid JSON object.

    An absent field, or a field or element of the wrong shape, is null and leaves its neighbours
    alone. Of two equal keys the last counts. Bare floating-point numbers keep their value but not
    their spelling; ``respelled`` tells from a parsed object whether that matters. Only such
    objects, and those with a misshapen part, are read a second time.
    """

    def unwrap_or_reparse(parsed: Column) -> Column:
        value = get(parsed["pair"], 0).dropFields(_SENTINEL_KEY)
        is_final = _is_valid_object(parsed)
        if needs_reparse is not None:
            is_final &= ~needs_reparse(value).eqNullSafe(True)
        blanked = regexp_replace(blank_string_values(text), r"\A\s+", "")
        reparsed = _parse_by_level(quote_numbers(text), blanked, schema)
        return when(is_final, value).when(is_json_object(text), reparsed)

    return _evaluate_once(
        _parse_with_sentinel(text, struct_of(*schema, **{_SENTINEL_KEY: TEXT})),
        unwrap_or_reparse,
    )


def get_object_entries(text: Column) -> Column:
    """Return each distinct ``key`` of a valid JSON object with its last ``value`` as a string."""

    def deduplicate_keys(entries: Column) -> Column:
        def is_last_occurrence(entry: Column, index: Column) -> Column:
            return ~array_contains(F.slice(keys, index + 2, size(keys)), entry["key"])

        keys = entries["key"]
        has_duplicates = size(array_distinct(keys)) < size(entries)
        return when(has_duplicates, F.filter(entries, is_last_occurrence)).otherwise(
            entries
        )

    return _evaluate_once(
        map_entries(from_json(text, MapType(TEXT, TEXT))), deduplicate_keys
    )


def get_member_types(blanked: Column) -> Column:
    """Return each distinct ``key`` of an object with the type of its last value as ``kind``.

    ``blanked`` is the output of :func:`blank_string_values`. The types are null, boolean, string,
    array, object, integer and number. An integer has no fraction or exponent and fits in 64 bits.
    """

    def to_type_entry(member: Column) -> Column:
        value = member["value"]
        json_type = (
            when(value.isNull(), "null")
            .when(value == "", "string")
            .when(value.isin("true", "false"), "boolean")
            .when(value.startswith("["), "array")
            .when(value.startswith("{"), "object")
            .when(value.contains(".") | value.try_cast("bigint").isNull(), "number")
            .otherwise("integer")
        )
        return struct(member["key"].alias("key"), json_type.alias("kind"))

    return transform(get_object_entries(blanked), to_type_entry)
