"""Central definitions of all the postal service's input tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from waybill.functions import codes
from waybill.functions.money import AMOUNT, PERCENT
from waybill.sources.spec import CheckConstraint, Field, OnDelete, TableSpec

ID = LongType()
INT = IntegerType()
TEXT = StringType()
TIME = TimestampNTZType()
DATE_RANGE = StructType([StructField("lo", DateType()), StructField("hi", DateType())])

_PERSON_NAME_FIELDS = (
    Field("last_name", TEXT, max_length=100),
    Field("first_name", TEXT, max_length=100),
    Field("middle_name", TEXT, max_length=100, nullable=True),
)
_ROUTE_FIELDS = (
    Field("departure_department_id", ID, parent="departments"),
    Field("arrival_department_id", ID, parent="departments"),
)

# Foreign keys to the departments of a parcel or route segment, and to the clients of a parcel.
ROUTE_COLUMNS = ["departure_department_id", "arrival_department_id"]
PARTY_COLUMNS = ["sender_client_id", "recipient_client_id"]

DEPARTMENTS = TableSpec(
    "departments",
    (
        Field("id", ID),
        Field("department_type_id", INT, codes=len(codes.DEPARTMENT_TYPES)),
        Field("zip_code", TEXT, max_length=10),
        Field("city", TEXT, max_length=200),
        Field("address", TEXT),
    ),
    unique=(("zip_code", "address"),),
)

TENANTS = TableSpec(
    "tenants",
    (
        Field("id", ID),
        Field("segment_name", TEXT, max_length=255),
        Field(
            "department_id",
            ID,
            nullable=True,
            parent="departments",
            on_delete=OnDelete.SET_NULL,
        ),
    ),
    unique=(("segment_name",), ("department_id",)),
)

ROUTE_SEGMENTS = TableSpec(
    "route_segments",
    (
        Field("id", ID),
        *_ROUTE_FIELDS,
        Field("expected_minutes", INT, nullable=True),
        Field("discount_rate", PERCENT, nullable=True, default="0"),
    ),
    checks=(
        CheckConstraint(
            "self_loop", "departure_department_id <> arrival_department_id"
        ),
    ),
)

EMPLOYEES = TableSpec(
    "employees",
    (
        Field("id", ID),
        *_PERSON_NAME_FIELDS,
        Field("department_id", ID, parent="departments"),
        Field("segment_id", ID, parent="tenants"),
        Field("position_id", INT, codes=codes.POSITION_COUNT),
        Field("status_id", INT, codes=codes.EMPLOYEE_STATUS_COUNT),
        Field("login", TEXT, max_length=50),
        Field("password_hash", TEXT, max_length=100),
        Field("db_roles", ArrayType(TEXT), nullable=True),
    ),
    unique=(("login",),),
    secret=("password_hash",),
)

CLIENTS = TableSpec(
    "postal_clients",
    (
        Field("id", ID),
        *_PERSON_NAME_FIELDS,
        Field("phone", TEXT, max_length=20),
        Field("address", TEXT),
        Field("personal_discount", PERCENT, nullable=True, default="0"),
    ),
    late_fields=(
        Field("reactivation_bonus_rub", DecimalType(10, 2), nullable=True, default="0"),
    ),
    masked=("phone", "address"),
    secret=("phone_encrypted", "address_encrypted"),
)

PARCELS = TableSpec(
    "parcels",
    (
        Field("id", ID),
        Field("tracking_number", TEXT, max_length=20),
        Field("sender_client_id", ID, parent="postal_clients"),
        Field("recipient_client_id", ID, parent="postal_clients"),
        *_ROUTE_FIELDS,
        Field("weight_kg", DecimalType(10, 3)),
        Field("declared_value", AMOUNT, default="0"),
        Field("created_at", TIME, default_now=True),
        Field("expected_delivery_period", DATE_RANGE, nullable=True),
        Field("tags", ArrayType(TEXT), nullable=True),
    ),
    unique=(("tracking_number",),),
    checks=(CheckConstraint("bad_amount", "weight_kg > 0 AND declared_value >= 0"),),
    searched=("tracking_number", "sender_client_id"),
)

# Parcel columns excluding the delivery period and tags.
PARCEL_CORE_COLUMNS = [
    field.name for field in PARCELS.fields_except("expected_delivery_period", "tags")
]

MOVEMENTS = TableSpec(
    "parcel_movements",
    (
        Field("id", ID),
        Field("parcel_id", ID, parent="parcels", on_delete=OnDelete.CASCADE),
        Field("segment_id", ID, parent="route_segments"),
        Field("employee_id", ID, parent="employees"),
        Field("rls_segment_id", ID, parent="tenants"),
        Field("status_id", INT, codes=len(codes.PARCEL_STATUSES)),
        Field("event_timestamp", TIME, default_now=True),
    ),
    searched=("parcel_id",),
)


def _build_nullable_fields(**column_types: DataType) -> tuple[Field, ...]:
    return tuple(
        Field(name, data_type, nullable=True)
        for name, data_type in column_types.items()
    )


def _build_row_image_schema(spec: TableSpec, *excluded_columns: str) -> StructType:
    return StructType(
        [column for column in spec.schema if column.name not in excluded_columns]
    )


_REQUEST_HEADER_FIELDS = (
    Field("request_id", ID),
    Field("request_time", TIME),
    Field("user_name", TEXT),
)

REGISTRATION_REQUESTS = TableSpec(
    "registration_requests",
    _REQUEST_HEADER_FIELDS
    + _build_nullable_fields(
        employee_login=TEXT,
        sender_last_name=TEXT,
        sender_first_name=TEXT,
        sender_phone=TEXT,
        sender_address=TEXT,
        recipient_last_name=TEXT,
        recipient_first_name=TEXT,
        recipient_phone=TEXT,
        recipient_address=TEXT,
        departure_department_id=ID,
        arrival_department_id=ID,
        weight_kg=DecimalType(14, 4),
        declared_value=DecimalType(16, 3),
        segment_id=ID,
    ),
    masked=("sender_phone", "sender_address", "recipient_phone", "recipient_address"),
)

STATUS_REQUESTS = TableSpec(
    "status_requests",
    _REQUEST_HEADER_FIELDS
    + _build_nullable_fields(
        tracking_number=TEXT, new_status_name=TEXT, employee_login=TEXT, segment_id=ID
    ),
)

SESSION_EVENTS = TableSpec(
    "session_events",
    (
        Field("event_id", ID),
        Field("event_time", TIME),
        Field("session_id", ID),
        Field("user_name", TEXT),
        Field("event_type", TEXT),
        *_build_nullable_fields(
            current_user_name=TEXT,
            client_ip=TEXT,
            actor_id=ID,
            segment_id=ID,
            operation=TEXT,
            duration_min=INT,
            parcel_id=ID,
            statement_id=ID,
        ),
    ),
)

ROW_CHANGES = TableSpec(
    "row_changes",
    (
        Field("change_id", ID),
        Field("change_time", TIME),
        Field("user_name", TEXT),
        *_build_nullable_fields(tenant_setting=TEXT, allow_password_change=TEXT),
        Field("table_name", TEXT),
        Field("operation", TEXT),
        *_build_nullable_fields(
            old_parcel=_build_row_image_schema(PARCELS),
            new_parcel=_build_row_image_schema(PARCELS),
            old_client=_build_row_image_schema(CLIENTS),
            new_client=_build_row_image_schema(CLIENTS),
            old_employee=_build_row_image_schema(EMPLOYEES, "db_roles"),
            new_employee=_build_row_image_schema(EMPLOYEES, "db_roles"),
            old_movement=_build_row_image_schema(MOVEMENTS),
            new_movement=_build_row_image_schema(MOVEMENTS),
        ),
    ),
)

# The ``row_changes`` columns that hold each table's before and after row images.
IMAGE_COLUMNS = {
    PARCELS.name: ("old_parcel", "new_parcel"),
    CLIENTS.name: ("old_client", "new_client"),
    EMPLOYEES.name: ("old_employee", "new_employee"),
    MOVEMENTS.name: ("old_movement", "new_movement"),
}

STAGED_ROWS = TableSpec(
    "staged_rows",
    (
        Field("line_id", ID),
        Field("staged_at", TIME),
        Field("target_table", TEXT),
        Field("payload", TEXT, nullable=True),
    ),
)

# In dependency order: parent tables come before the tables that reference them.
STORED_TABLES = {
    spec.name: spec
    for spec in (
        DEPARTMENTS,
        TENANTS,
        ROUTE_SEGMENTS,
        EMPLOYEES,
        CLIENTS,
        PARCELS,
        MOVEMENTS,
    )
}

# Raw input feeds. The first column is the row id; rows with the same id are exact duplicates.
FEEDS = {
    spec.name: spec
    for spec in (
        REGISTRATION_REQUESTS,
        STATUS_REQUESTS,
        SESSION_EVENTS,
        ROW_CHANGES,
        STAGED_ROWS,
    )
}

# Columns missing from the legacy dump, which was written without enforcing constraints.
_NEWER_COLUMNS = (
    "discount_rate db_roles personal_discount expected_delivery_period tags".split()
)


def _build_dump_spec(name: str, *specs: TableSpec) -> TableSpec:
    column_types = {
        f.name: f.type for spec in specs for f in spec.fields_except(*_NEWER_COLUMNS)
    }
    discriminator = {"table_name": TEXT} if len(specs) > 1 else {}
    return TableSpec(
        f"dump_{name}",
        (Field("row_no", ID), *_build_nullable_fields(**discriminator, **column_types)),
    )


_NETWORK_TABLES = (DEPARTMENTS, TENANTS, ROUTE_SEGMENTS, EMPLOYEES)

# Maps each stored table to its dump. The four small tables share a single dump.
DUMP_SPEC_BY_TABLE = {
    name: (
        _build_dump_spec("network", *_NETWORK_TABLES)
        if spec in _NETWORK_TABLES
        else _build_dump_spec(name, spec)
    )
    for name, spec in STORED_TABLES.items()
}

INPUT_TABLES = (
    STORED_TABLES | FEEDS | {dump.name: dump for dump in DUMP_SPEC_BY_TABLE.values()}
)
