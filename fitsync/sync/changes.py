"""Change detection: find rows missing from a snapshot, prioritize them, and merge accepted ones.

Input rows have a ``company_id``, a ``row_id`` that is unique within the company, the record fields
and, once hashed, a ``_hash``. A snapshot argument contains one snapshot per company.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from fitsync.functions.records import fingerprint, surname_sort_keys
from fitsync.functions.text import is_non_empty
from fitsync.operators.joins import flag_matches, flag_possible_matches
from fitsync.operators.latest import earliest_per_key, latest_per_key
from fitsync.operators.ordered import top_n_per_key
from fitsync.operators.sizes import can_broadcast, is_tiny, avoid_broadcast

ROW_VERSION_KEY = ["company_id", "_hash"]
TAX_CODE_KEY = ["company_id", "fiscal_code"]

_ROW_ID_KEY = ["company_id", "row_id"]
_ROW_KEY = [*_ROW_ID_KEY, "_hash"]


def with_row_hash(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_hash", fingerprint())


def hashed_rows(snapshot: DataFrame) -> DataFrame:
    """Return the snapshot rows that have a hash. Imported rows may lack one and can never match."""
    return snapshot.filter(is_non_empty("_hash"))


def flag_in_snapshot(
    rows: DataFrame, snapshot: DataFrame, flag_col: str = "known"
) -> DataFrame:
    """Flag each row that matches any previously accepted row version in its company's snapshot."""
    return flag_matches(rows, hashed_rows(snapshot), ROW_VERSION_KEY, flag_col)


def get_pending_rows(rows: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return the rows missing from the snapshot. Duplicates are kept; deletions are not reported.

    If the snapshot is too large to broadcast, only company IDs, row IDs and hashes are shuffled for
    the join. Full records are fetched afterwards, using an approximate prefilter that drops nearly
    all unchanged rows at the scan.
    """
    if can_broadcast(snapshot):
        return _exclude_snapshot_rows(rows, snapshot)
    keys = _exclude_snapshot_rows(rows.select(_ROW_KEY), avoid_broadcast(snapshot))
    # The join below implies this filter. Making it explicit lets both uses of keys share a shuffle.
    keys = keys.filter("company_id IS NOT NULL AND row_id IS NOT NULL")
    candidates = flag_possible_matches(
        rows.drop("_hash"), keys, _ROW_ID_KEY, "likely"
    ).filter("likely")
    return candidates.join(keys, _ROW_ID_KEY).select(rows.columns)


def get_pending_keys(rows: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Like ``get_pending_rows``, but with only the columns needed to count, sort and fetch rows."""
    return _exclude_snapshot_rows(
        rows.select(*_ROW_KEY, "last_name"), avoid_broadcast(snapshot)
    )


def build_changeset(pending: DataFrame, cap: int | None) -> DataFrame:
    """Select each company's first ``cap`` rows by surname to send, adding ``row_position``."""
    return top_n_per_key(
        pending, ["company_id"], surname_sort_keys(), cap, "row_position"
    )


def fetch_changeset(rows: DataFrame, keys: DataFrame, cap: int | None) -> DataFrame:
    """Build the changeset from the rows matching ``keys``, the result of ``get_pending_keys``.

    Only records within the cap are fetched, which avoids shuffling the rest of a large backlog.
    """
    if not is_tiny(rows):
        keys = keys if cap is None else build_changeset(keys, cap)
        rows = (
            flag_possible_matches(rows, keys, _ROW_KEY, "likely")
            .filter("likely")
            .drop("likely")
        )
    join_keys = keys.select(*[col(name).alias(f"wanted_{name}") for name in _ROW_KEY])
    join_condition = [col(name).eqNullSafe(col(f"wanted_{name}")) for name in _ROW_KEY]
    return build_changeset(
        avoid_broadcast(rows).join(join_keys, join_condition, "left_semi"), cap
    )


def deduplicate_row_versions(accepted: DataFrame) -> DataFrame:
    """Deduplicate by company and hash, keeping the row with the lowest ``row_id``."""
    return earliest_per_key(accepted, ROW_VERSION_KEY, ["row_id"])


def merge_snapshot(snapshot: DataFrame, accepted: DataFrame) -> DataFrame:
    """Union the snapshot's hashed rows with newly accepted rows, tagging each with ``origin``."""
    new_rows = deduplicate_row_versions(get_pending_rows(accepted, snapshot))
    existing_rows = hashed_rows(snapshot).withColumn("origin", lit("kept"))
    return existing_rows.unionByName(new_rows.withColumn("origin", lit("accepted")))


def get_last_accepted_rows(snapshot: DataFrame, *acceptance_order: str) -> DataFrame:
    """Return the last accepted row per tax code, which is the receiver's current version.

    ``superseded_rows`` counts the code's other rows. Rows without a tax code are excluded.
    """
    rows_with_code = snapshot.filter(is_non_empty("fiscal_code"))
    order_by = [*acceptance_order, "row_id"]
    return latest_per_key(
        rows_with_code, TAX_CODE_KEY, order_by, superseded_rows=count("*") - 1
    )


def _exclude_snapshot_rows(rows: DataFrame, snapshot: DataFrame) -> DataFrame:
    return flag_in_snapshot(rows, snapshot).filter("NOT known").select(rows.columns)
