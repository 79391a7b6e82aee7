"""Hashing, ordering and comparison of fitness records."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, sha1, sha2, struct, to_json, unhex

from fitsync.functions.json_text import to_canonical_json
from fitsync.functions.text import with_db_collation
from fitsync.sources.schemas import RECORD_FIELDS


def record_struct() -> Column:
    """Pack the 20 record fields into a struct."""
    return struct(*RECORD_FIELDS)


def fingerprint() -> Column:
    """Return the SHA-1 of the record's canonical JSON, as stored in snapshots."""
    return sha1(to_canonical_json(record_struct()))


def content_digest() -> Column:
    """Return a compact hash to shuffle in place of the full record.

    Unlike ``fingerprint``, it preserves microsecond precision.
    """
    record_json = to_json(
        record_struct(), {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    )
    return unhex(sha2(record_json, 256))


def surname_sort_keys(tiebreaker_col: str = "row_id") -> list[Column]:
    """Return the sort keys for exporting and sending records. Null surnames sort first."""
    return [with_db_collation("last_name"), col(tiebreaker_col)]


def differing_fields(
    left: str, right: str, fields: Sequence[str] = RECORD_FIELDS
) -> Column:
    """Return the names of fields that differ between two structs, using null-safe equality."""
    diff_exprs = [
        f"IF({left}.{name} <=> {right}.{name}, NULL, '{name}')" for name in fields
    ]
    return expr(f"array_compact(array({', '.join(diff_exprs)}))")
