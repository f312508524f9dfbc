"""Explicit schemas for the raw and derived tables. Readers never use schema inference."""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()

# Ingestion metadata: a row's arrival time and source position. Plain exports lack these columns.
ARRIVAL_TIME_COLUMNS = ("received_at", "posted_at")
METADATA_COLUMNS = ("row_seq", *ARRIVAL_TIME_COLUMNS)
STRING_DATE_COLUMNS = ("registration_date", "admission_date", "discharge_date")


def schema(*base_schemas: Iterable[StructField], **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by nullable ``columns``."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def require_columns(
    required: Iterable[str], available: Collection[str], source: str
) -> None:
    missing = [name for name in required if name not in available]
    if missing:
        raise ValueError(f"{source} lacks the columns {', '.join(missing)}")


def drop_missing_arrival_fields(
    declared: StructType, available: Collection[str]
) -> StructType:
    """Drop absent arrival time fields; reading them as null would mean "never arrived"."""
    return StructType(
        [
            f
            for f in declared
            if f.name in available or f.name not in ARRIVAL_TIME_COLUMNS
        ]
    )


ROW_ORDER = schema(row_seq=BIGINT)

PATIENTS = schema(
    ROW_ORDER,
    patient_id=TEXT,
    mrn=TEXT,
    name=TEXT,
    age=INT,
    gender=TEXT,
    state=TEXT,
    insurance_type=TEXT,
    bmi=DOUBLE,
    has_diabetes=INT,
    has_hypertension=INT,
    is_smoker=INT,
    registration_date=TEXT,
)

CLAIM_FIELDS = schema(
    claim_id=TEXT,
    patient_id=TEXT,
    department=TEXT,
    icd10_primary=TEXT,
    cpt_code=TEXT,
    admission_date=TEXT,
    discharge_date=TEXT,
    length_of_stay=DOUBLE,
    payer_type=TEXT,
    charge_amount=DOUBLE,
    reimbursed_amt=DOUBLE,
    claim_denied=INT,
    readmit_30day=INT,
    attending_dept=TEXT,
)
CLAIMS = schema(ROW_ORDER, CLAIM_FIELDS, received_at=TIMESTAMP)

BILLING_FIELDS = schema(
    billing_status=TEXT, payment_delay_days=DOUBLE, write_off_amount=DOUBLE
)
BILLING = schema(schema(claim_id=TEXT), BILLING_FIELDS, posted_at=TIMESTAMP)

SCREENINGS = schema(screening_id=BIGINT, claim_id=TEXT, tool=TEXT, risk=DOUBLE)
CLAIM_FEED = schema(line_id=BIGINT, file_name=TEXT, line_no=INT, line_text=TEXT)
PROCEDURE_FEES = schema(cpt_code=TEXT, fee=DOUBLE)
PAYER_RATES = schema(payer_type=TEXT, rate=DOUBLE)

RAW_TABLES = {
    "patients": PATIENTS,
    "claims": CLAIMS,
    "billing": BILLING,
    "screenings": SCREENINGS,
    "claim_feed": CLAIM_FEED,
    "procedure_fees": PROCEDURE_FEES,
    "payer_rates": PAYER_RATES,
}

CLEAN_CLAIM_FIELDS = schema(
    claim_id=TEXT,
    patient_id=TEXT,
    department=TEXT,
    icd10_primary=TEXT,
    cpt_code=TEXT,
    admission_date=DATE,
    discharge_date=DATE,
    length_of_stay=INT,
    payer_type=TEXT,
    charge_amount=DOUBLE,
    reimbursed_amt=DOUBLE,
    claim_denied=INT,
    readmit_30day=INT,
    attending_dept=TEXT,
    revenue_gap=DOUBLE,
    collection_rate=DOUBLE,
    admission_year=INT,
    admission_month=INT,
    admission_quarter=TEXT,
)

PATIENT_ATTRIBUTES = schema(
    age=INT,
    gender=TEXT,
    state=TEXT,
    insurance_type=TEXT,
    bmi=DOUBLE,
    has_diabetes=INT,
    has_hypertension=INT,
    is_smoker=INT,
    is_high_risk=INT,
    bmi_category=TEXT,
    age_group=TEXT,
)

MASTER = schema(CLEAN_CLAIM_FIELDS, PATIENT_ATTRIBUTES, BILLING_FIELDS)
