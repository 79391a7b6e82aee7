"""Parsing of receiver responses and reconciliation against the records sent.

Each row holds a request and its response, so these are all array operations and need no shuffle.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    struct,
    transform,
    try_variant_get,
    when,
)

from fitsync.functions import ColumnOrName, column
from fitsync.functions.json_text import get_json_array, get_json_string

ACCEPTED = "accepted"
REJECTED = "rejected"
UNANSWERED = "unanswered"

NO_CHANGES = "no_changes"
DRY_RUN = "dry_run"
FAILED = "failed"
PARTIAL_FAILURE = "partial_failure"
SUCCESS = "success"


def failure_reason(status_code: ColumnOrName, response: ColumnOrName) -> Column:
    """Return why a response parsed by ``parse_strict_json`` is unusable, or null if it is valid."""
    status_code = column(status_code)
    return (
        when(status_code.isNull(), "no_response")
        .when(~status_code.between(200, 299), "bad_status")
        .when(column(response).isNull(), "invalid_json")
        .when(_get_save_results(response).isNull(), "no_list")
    )


def acknowledgements(response: ColumnOrName) -> Column:
    """Return an array of ``(entry_no, tax_code, success)``, or null if there is no result list.

    Entries whose tax code is not a non-empty string are skipped. Only ``true`` and ``"true"`` count
    as success.
    """

    def parse_entry(entry: Column, index: Column) -> Column:
        return struct(
            (index + 1).alias("entry_no"),
            get_json_string(entry, "taxIdCode").alias("tax_code"),
            try_variant_get(entry, "$.success", "string")
            .eqNullSafe("true")
            .alias("success"),
        )

    return F.filter(
        transform(_get_save_results(response), parse_entry),
        lambda ack: ack["tax_code"] != "",
    )


def outcome(tax_code: ColumnOrName) -> Column:
    """Classify a sent tax code using the row's ``accepted_codes`` and ``rejected_codes``.

    Acceptance takes precedence if the code appears in both.
    """
    tax_code = column(tax_code)
    return (
        when(array_contains("accepted_codes", tax_code), ACCEPTED)
        .when(array_contains("rejected_codes", tax_code), REJECTED)
        .otherwise(UNANSWERED)
    )


def run_status(
    nothing_pending: Column, dry_run: Column, answered: Column, any_failure: Column
) -> Column:
    """Return the first matching run status. ``NO_CHANGES`` takes precedence over ``DRY_RUN``."""
    return (
        when(nothing_pending, NO_CHANGES)
        .when(dry_run, DRY_RUN)
        .when(~answered, FAILED)
        .when(any_failure, PARTIAL_FAILURE)
        .otherwise(SUCCESS)
    )


def _get_save_results(response: ColumnOrName) -> Column:
    return get_json_array(response, "saveResultList", "variant")
