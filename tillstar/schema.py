"""Warehouse table definitions: columns, constraints and physical layout.

Parquet does not enforce keys, lengths or NOT NULL, so the constraints declared here are validated
during landing and checked by the audits.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

AMOUNT_TYPE = "decimal(10,2)"
TOTAL_TYPE = "decimal(20,2)"

# Status and sentinel values used in the stored tables.
APPROVED = "Approved"
REJECTED = "Rejected"
UNKNOWN = "unknown"
UNRESOLVED_KEY = -1


@dataclass(frozen=True)
class Field:
    """A column definition. Rows with a null ``required`` column are excluded from the star schema.

    A ``stamped`` column omitted from an insert defaults to the run's timestamp or date.
    """

    name: str
    data_type: str
    required: bool = True
    max_length: int | None = None
    stamped: bool = False


@dataclass(frozen=True)
class Namespace:
    """A group of tables. If ``strict``, writing null to a required column is an error."""

    name: str
    comment: str
    strict: bool = False


@dataclass(frozen=True)
class Table:
    """A table definition. ``unique`` lists single-column unique keys, primary key first.

    ``day_column`` partitions the table by date, so each day can be read or overwritten on its own.
    ``distribute_by`` clusters nearby values in the same file, and ``sort_by`` sorts within files.
    """

    name: str
    namespace: Namespace
    fields: tuple[Field, ...]
    unique: tuple[str, ...] = ()
    day_column: str | None = None
    distribute_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.data_type}" for field in self.fields)

    def forbids_null(self, field: Field) -> bool:
        return self.namespace.strict and field.required


@dataclass(frozen=True)
class LookupDimension:
    """An insert-only dimension that maps the payment column ``source`` to a surrogate key."""

    table: Table
    source: str
    key: str
    label: str
    foreign_key: str


@dataclass(frozen=True)
class Scd2Dimension:
    """An SCD Type 2 dimension: one row per ``key`` and validity period of its ``attributes``.

    The period is stored as ``from_date`` and ``to_date``, both inclusive.
    """

    key: str
    surrogate: str
    attributes: tuple[str, ...]


MIRROR = Namespace(
    "mrr_merchants", "Typed copies of the delivered files, and load progress"
)
STAR = Namespace("merchants", "Star schema of the merchants' payments", strict=True)
QUARANTINE = Namespace("quarantine", "Rows that were set aside, each with its reason")
DERIVED = Namespace(
    "derived", "Summaries and side tables kept by maintenance and streaming jobs"
)

MERCHANT_ID = Field("merchant_id", "string", max_length=100)
MERCHANT_DETAILS = (
    Field("merchant_name", "string", required=False, max_length=50),
    Field("address", "string", required=False, max_length=100),
    Field("phone_number", "string", required=False, max_length=30),
    Field("email", "string", required=False, max_length=200),
)
LOADED_AT = Field("sys_loading_date", "timestamp_ntz", stamped=True)
VALIDITY_FIELDS = (Field("from_date", "date"), Field("to_date", "date"))
KPI_FIELDS = (
    Field("payments_count", "bigint"),
    Field("payments_amount", TOTAL_TYPE),
    Field("rejected_payments_count", "bigint"),
    Field("rejected_payments_amount", TOTAL_TYPE),
)

MERCHANTS = Table(
    "merchants",
    MIRROR,
    (MERCHANT_ID, *MERCHANT_DETAILS, Field("ingestion_date", "date")),
    sort_by=("merchant_id",),
)

PAYMENTS = Table(
    "payments",
    MIRROR,
    (
        Field("payment_id", "bigint"),
        MERCHANT_ID,
        Field("payment_amount", AMOUNT_TYPE),
        Field("payment_method", "string", max_length=20),
        Field("status", "string", max_length=20),
        Field("payment_date", "date"),
        Field("customer_id", "string", required=False, max_length=100),
        Field("ingestion_date", "date", required=False),
    ),
    unique=("payment_id",),
    sort_by=("payment_date",),
)

# Partial deliveries contain only some rows for their dates and land separately from the mirror.
# Amendments overlay the mirror with each payment's latest partial record since it was last landed.
PARTIAL_PAYMENTS = replace(PAYMENTS, name="partial_payments")
AMENDMENTS = replace(PAYMENTS, name="amendments")

MANAGE_SOURCES = Table(
    "manage_sources",
    MIRROR,
    (
        Field("table_id", "bigint"),
        Field("table_name", "string", max_length=200),
        Field("from_ts", "timestamp_ntz"),
        Field("to_ts", "timestamp_ntz"),
        LOADED_AT,
    ),
    unique=("table_id",),
)

DIM_PAYMENT_METHOD = Table(
    "dim_payment_method",
    STAR,
    (
        Field("payment_method_pk", "bigint"),
        Field("payment_method_name", "string", max_length=25),
        LOADED_AT,
    ),
    unique=("payment_method_pk", "payment_method_name"),
)

DIM_PAYMENT_STATUS = Table(
    "dim_payment_status",
    STAR,
    (
        Field("payment_status_pk", "bigint"),
        Field("payment_status_name", "string", max_length=25),
        LOADED_AT,
    ),
    unique=("payment_status_pk", "payment_status_name"),
)

DIM_MERCHANT = Table(
    "dim_merchant",
    STAR,
    (
        Field("merchant_pk", "bigint"),
        MERCHANT_ID,
        *MERCHANT_DETAILS,
        *VALIDITY_FIELDS,
        Field("date_created", "timestamp_ntz", stamped=True),
        Field("data_modified", "timestamp_ntz", stamped=True),
    ),
    unique=("merchant_pk",),
    sort_by=("merchant_id",),
)

FACT_PAYMENTS = Table(
    "fact_payments",
    STAR,
    (
        Field("payment_id", "bigint"),
        Field("merchant_fk", "bigint"),
        Field("payment_method_fk", "bigint"),
        Field("payment_status_fk", "bigint"),
        Field("payment_date", "date"),
        Field("payment_amount", AMOUNT_TYPE),
        Field("ingestion_date", "date", stamped=True),
        LOADED_AT,
    ),
    unique=("payment_id",),
    day_column="payment_date",
    distribute_by=("merchant_fk",),
    sort_by=("payment_method_fk", "payment_status_fk"),
)

KPI_REQUESTS = Table(
    "kpi_requests",
    MIRROR,
    (
        Field("request_id", "bigint"),
        Field("endpoint", "string", required=False),
        Field("merchant_id", "string", required=False),
        Field("requested_at", "timestamp_ntz"),
    ),
)

# Schema of an archived delivery: one row per physical line of its files.
ARCHIVED_LINE_FIELDS = (
    Field("file_name", "string"),
    Field("line_no", "bigint"),
    Field("raw_line", "string"),
)
PAYMENTS_CSV = Table("payments_csv", MIRROR, ARCHIVED_LINE_FIELDS)
MERCHANTS_CSV = Table("merchants_csv", MIRROR, ARCHIVED_LINE_FIELDS)

MIRROR_TABLES = (MERCHANTS, PAYMENTS, MANAGE_SOURCES)
DIMENSIONS = (DIM_MERCHANT, DIM_PAYMENT_METHOD, DIM_PAYMENT_STATUS)
STAR_TABLES = (*DIMENSIONS, FACT_PAYMENTS)
CORE_TABLES = MIRROR_TABLES + STAR_TABLES

MERCHANT_DAY_KEY = ("merchant_id", "payment_date")
MERCHANT_SCD2 = Scd2Dimension(
    "merchant_id", "merchant_pk", tuple(field.name for field in MERCHANT_DETAILS)
)
METHOD_LOOKUP = LookupDimension(
    DIM_PAYMENT_METHOD,
    source="payment_method",
    key="payment_method_pk",
    label="payment_method_name",
    foreign_key="payment_method_fk",
)
STATUS_LOOKUP = LookupDimension(
    DIM_PAYMENT_STATUS,
    source="status",
    key="payment_status_pk",
    label="payment_status_name",
    foreign_key="payment_status_fk",
)
LOOKUPS = (METHOD_LOOKUP, STATUS_LOOKUP)

# Maps each foreign key of the fact table to the dimension it references.
FOREIGN_KEYS = {
    "merchant_fk": DIM_MERCHANT,
    **{lookup.foreign_key: lookup.table for lookup in LOOKUPS},
}
