"""Declared schemas of all input tables. Timestamps are timezone-naive and hold UTC values."""

from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
COUNT = LongType()
INT = IntegerType()
TEXT = StringType()
FLAG = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()


def schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# One employee's fitness record. Field order determines the fingerprint and the CSV header.
RECORD_TYPES = {
    "last_name": TEXT,
    "first_name": TEXT,
    "fiscal_code": TEXT,
    "mansione": TEXT,
    "tipologia": TEXT,
    "base_periodicity": INT,
    "risk_factors": TEXT,
    "integrative_tests": TEXT,
    "result": TEXT,
    "prescriptions": TEXT,
    "last_visit_date": TIME,
    "expiration_date": DATE,
    "immuno_judgement": TEXT,
    "immuno_expiration": TEXT,
    "medico_competente": TEXT,
    "transmission_to_worker": DATE,
    "transmission_to_employer": DATE,
    "judgement_date": TEXT,
    "company_name": TEXT,
    "office_location": TEXT,
}
RECORD_FIELDS = tuple(RECORD_TYPES)

# The occupational-health database. Visit dates are read as strings because they may be zero dates.
DATABASE_TABLES = {
    "patients": schema(
        id=ID,
        name=TEXT,
        surname=TEXT,
        fiscal_code=TEXT,
        email=TEXT,
        birthdate=DATE,
        company_id=ID,
        deleted_at=TIME,
    ),
    "assumptions": schema(
        id=ID,
        office_id=ID,
        patient_id=ID,
        duty_id=ID,
        duty_alias=TEXT,
        start_date=DATE,
        end_date=DATE,
        deleted_at=TIME,
    ),
    "examinations": schema(
        id=ID,
        assumption_id=ID,
        user_id=ID,
        description=TEXT,
        no_show=ByteType(),
        start_date=TIME,
        end_date=TIME,
        result=TEXT,
        result_file_date=TEXT,
        release_date=TEXT,
        expiration_date=TEXT,
        transmission_date=TEXT,
        prescription_to_company=TEXT,
        prescription_to_employee=TEXT,
        created_at=TIME,
        updated_at=TIME,
        deleted_at=TIME,
    ),
    "examination_details": schema(
        id=ID,
        examination_id=ID,
        test_id=ID,
        json=TEXT,
        created_at=TIME,
        deleted_at=TIME,
    ),
    "offices": schema(
        id=ID, company_id=ID, name=TEXT, business_name=TEXT, deleted_at=TIME
    ),
    "duties": schema(
        id=ID, office_id=ID, description=TEXT, base_periodicity=INT, deleted_at=TIME
    ),
    "duty_has_risk": schema(id=ID, duty_id=ID, risk_id=ID),
    "risks": schema(id=ID, description=TEXT, deleted_at=TIME),
    "tests": schema(id=ID, description=TEXT, periodicity=INT, deleted_at=TIME),
    "users": schema(id=ID, name=TEXT, surname=TEXT, deleted_at=TIME),
}

# Historical data from an existing sync: its archive of exports and snapshots, and its run log.
HISTORY_TABLES = {
    "stored_rows": schema(
        row_id=ID, company_id=ID, kind=TEXT, version=TEXT, **RECORD_TYPES, _hash=TEXT
    ),
    "sync_runs": schema(
        run_id=ID,
        company_id=ID,
        execution_id=TEXT,
        run_at=TIME,
        logged_at=TIME,
        dry_run=FLAG,
        compare_version=TEXT,
        written_version=TEXT,
        request_body=TEXT,
        status_code=INT,
        response_body=TEXT,
    ),
}

TABLES = DATABASE_TABLES | HISTORY_TABLES

# Metadata sent by an export's producer, so the consumer can tell when the export is complete.
MANIFEST_SCHEMA = schema(company_id=ID, version=TEXT, row_count=COUNT)
