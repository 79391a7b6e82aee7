"""Normalization and deduplication of inconsistently spelled names and labels."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    arrow_udf,
    collate,
    lit,
    lower,
    rtrim,
    sort_array,
    struct,
    transform,
    translate,
    trim,
    try_element_at,
    when,
)

from fitsync.functions import ColumnOrName, column

LABEL_SEPARATOR = ", "

_BLANK_PATTERN = r"\A[\s\p{Z}\x{FEFF}]*+\z"


def with_db_collation(text: ColumnOrName) -> Column:
    """Apply the database's collation, which ignores case, accents and trailing spaces."""
    return collate(rtrim(text), "UNICODE_CI_AI")


def is_non_empty(text: ColumnOrName) -> Column:
    """Check that the text is not null or empty. Spaces count as content. Never returns null."""
    text = column(text)
    return text.isNotNull() & (text != "")


def default_if_blank(text: ColumnOrName, default: str) -> Column:
    """Replace null or blank text with ``default``. Other values are returned untrimmed."""
    text = column(text)
    return when(~text.rlike(_BLANK_PATTERN), text).otherwise(default)


def deduplicate_labels(labels: ColumnOrName) -> Column:
    """Sort and deduplicate labels by collation, keeping the lowest spelling in code point order."""
    keyed_labels = transform(
        labels, lambda s: struct(with_db_collation(s).alias("key"), s.alias("text"))
    )

    def append_if_new(acc: Column, label: Column) -> Column:
        is_duplicate = with_db_collation(try_element_at(acc, lit(-1))) == label["key"]
        return when(is_duplicate, acc).otherwise(array_append(acc, label["text"]))

    return aggregate(
        sort_array(keyed_labels), array().cast("array<string>"), append_if_new
    )


def join_labels(labels: ColumnOrName) -> Column:
    """Concatenate an array's distinct labels into one string. Returns null for a null array."""
    return array_join(deduplicate_labels(labels), LABEL_SEPARATOR)


def ascii_upper(text: ColumnOrName) -> Column:
    """Uppercase ASCII letters only, so distinct non-ASCII characters never collide."""
    return translate(text, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase the text, strip accents and trim leading and trailing spaces."""
    return trim(arrow_udf(_strip_accents, "string")(lower(text)))


def _strip_accents(texts: pa.Array) -> pa.Array:
    """Strip accents from a batch using Arrow, since Spark has no Unicode decomposition."""
    return pc.replace_substring_regex(pc.utf8_normalize(texts, "NFD"), r"\p{M}", "")
