"""Canonical JSON serialization and strict JSON parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    concat,
    get,
    lit,
    replace,
    schema_of_variant,
    to_json,
    to_variant_object,
    transform_values,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from fitsync.functions import ColumnOrName
from fitsync.functions.dates import ISO_FORMATS

JSON_OPTIONS = {"ignoreNullFields": "false", **ISO_FORMATS}

# Control characters that have no short escape and whose hex code contains a letter.
_HEX_LETTER_CONTROL_CODES = (0x0B, 0x0E, 0x0F, *range(0x1A, 0x20))


def to_canonical_json(value: Column) -> Column:
    """Serialize to the compact JSON used for hashing: nulls kept, ISO dates, lowercase escapes."""
    text = to_json(value, JSON_OPTIONS)
    return when(text.contains("\\u00"), _lowercase_unicode_escapes(text)).otherwise(
        text
    )


def parse_strict_json(text: ColumnOrName) -> Column:
    """Parse the text for ``get_json_array``; return null unless it is exactly one valid JSON value.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is
    wrapped in a two-element array with its own hash as a sentinel, which the parser reaches only if
    nothing follows the value.
    """
    sentinel = xxhash64(text).cast("string")
    parsed = try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]")))
    # Filtering a single-element array parses once; a condition on the value would parse twice.
    validated = F.filter(
        array(parsed), lambda p: try_variant_get(p, "$[1]", "string") == sentinel
    )
    return get(validated, 0)


def get_json_array(parsed: ColumnOrName, key: str, element_type: str) -> Column:
    """Return the array at ``key`` in a ``parse_strict_json`` object, or null if there is none.

    An element or field that does not match ``element_type`` becomes null without affecting others.
    """
    return try_variant_get(parsed, f"$[0].{key}", f"array<{element_type}>")


def get_json_string(variant: Column, key: str) -> Column:
    """Return the string at ``key`` in a variant; null for non-objects and non-string values."""
    value = try_variant_get(variant, f"$.{key}", "variant")
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def remove_json_entries(parsed: Column, key: str, indices: Column) -> Column:
    """Serialize a ``parse_strict_json`` object, dropping ``indices`` from the array at ``key``.

    Indices are zero-based. All other values and array order are preserved; object keys are sorted.
    """

    def filter_member(name: Column, value: Column) -> Column:
        entries = value.try_cast("array<variant>")
        remaining_entries = F.filter(
            entries, lambda _, index: ~array_contains(indices, index)
        )
        return when(name == key, to_variant_object(remaining_entries)).otherwise(value)

    members = try_variant_get(parsed, "$[0]", "map<string,variant>")
    return to_json(transform_values(members, filter_member))


def _lowercase_unicode_escapes(text: Column) -> Column:
    # First mask escaped backslashes with a placeholder that never appears unescaped in JSON.
    escaped_backslash = lit("\\\\")
    placeholder = lit("\x01")
    text = replace(text, escaped_backslash, placeholder)
    for code in _HEX_LETTER_CONTROL_CODES:
        text = replace(text, lit(f"\\u{code:04X}"), lit(f"\\u{code:04x}"))
    return replace(text, placeholder, escaped_backslash)
