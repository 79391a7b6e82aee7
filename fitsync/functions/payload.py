"""The 18-field employee payload and the request body sent to the receiver."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    convert_timezone,
    lit,
    make_dt_interval,
    raise_error,
    struct,
    when,
)

from fitsync.functions import ColumnOrName, column
from fitsync.functions.dates import LOCAL_ZONE, format_iso_timestamp, parse_utc_date
from fitsync.functions.json_text import to_canonical_json
from fitsync.functions.text import default_if_blank, is_non_empty

# Maps each payload field to its source record field, in the order the receiver expects.
PAYLOAD_FIELDS = {
    "firstName": "first_name",
    "lastName": "last_name",
    "taxIdCode": "fiscal_code",
    "jobTitle": "mansione",
    "type": "tipologia",
    "visitFrequency": "base_periodicity",
    "riskFactorsEvaluated": "risk_factors",
    "additionalExaminations": "integrative_tests",
    "fitnessJudgement": "result",
    "prescriptionsLimitations": "prescriptions",
    "lastVisitDateTime": "last_visit_date",
    "fitnessExpirationDate": "expiration_date",
    "immunologicalCoverageStatus": "immuno_judgement",
    "immunologicalCoverageExpiration": "immuno_expiration",
    "competentDoctor": "medico_competente",
    "sentToWorkerDate": "transmission_to_worker",
    "sentToEmployerDate": "transmission_to_employer",
    "judgementDate": "judgement_date",
}

NO_PRESCRIPTIONS = "-"

# The receiver gets local time minus this fixed offset all year, which equals UTC only during DST.
CLOCK_SHIFT_HOURS = 2


def to_payload_time(
    local_time: ColumnOrName, shift_hours: int | None = CLOCK_SHIFT_HOURS
) -> Column:
    """Subtract ``shift_hours`` from a local timestamp, or convert to UTC if it is ``None``."""
    if shift_hours is None:
        return convert_timezone(lit(LOCAL_ZONE), lit("UTC"), local_time)
    return column(local_time) - make_dt_interval(hours=lit(shift_hours))


def is_unparseable_date(text: ColumnOrName) -> Column:
    """Check whether a non-empty date string fails to parse and would be sent as null."""
    return is_non_empty(text) & parse_utc_date(text).isNull()


def to_payload_date(text: ColumnOrName, strict: bool = False) -> Column:
    """Format a free-text date as ``yyyy-MM-dd``. If unparseable, return null or raise if strict."""
    formatted_date = parse_utc_date(text).cast("string")
    if not strict:
        return formatted_date
    error = raise_error(concat(lit("Unreadable date: "), text))
    return when(is_unparseable_date(text), error).otherwise(formatted_date)


def payload(
    strict_dates: bool = False, shift_hours: int | None = CLOCK_SHIFT_HOURS
) -> Column:
    """Build the receiver's payload struct from a row's record fields."""
    formatted = {
        "prescriptions": default_if_blank("prescriptions", NO_PRESCRIPTIONS),
        "last_visit_date": format_iso_timestamp(
            to_payload_time("last_visit_date", shift_hours)
        ),
        "judgement_date": to_payload_date("judgement_date", strict_dates),
    }
    for name in (
        "expiration_date",
        "transmission_to_worker",
        "transmission_to_employer",
    ):
        formatted[name] = col(name).cast("string")
    return struct(
        *[
            column(formatted.get(field, field)).alias(name)
            for name, field in PAYLOAD_FIELDS.items()
        ]
    )


def request_body(execution_id: Column, payloads: Column) -> Column:
    """Serialize an array of payloads into a JSON request body."""
    return to_canonical_json(
        struct(execution_id.alias("executionId"), payloads.alias("employeeDataList"))
    )
