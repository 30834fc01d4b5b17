"""Portfolio table definitions, column constraints and change feed schemas.

    customer 1-N requirement 1-N project 1-N task N-1 employee N-1 department N-1 company

These definitions are the single source of truth for readers, validation checks and loads.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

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

TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()
LONG = LongType()
MONEY = DecimalType(19, 2)
MONEY_TOTAL = DecimalType(38, 2)
PERCENT = DecimalType(5, 2)

KEY_LENGTH = 10

EXPORT_DATE = date(2025, 2, 28)
"""Export date of the stored tables, used as the as-of date for the predefined queries."""


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    ``parent`` names the table that a foreign key references. ``earliest`` and ``default`` are
    written as literals. A ``derived`` column is computed on load and absent from exports.
    """

    name: str
    type: DataType = TEXT
    max_length: int | None = None
    required: bool = True
    unique: bool = False
    parent: str | None = None
    allowed: tuple[str, ...] | None = None
    earliest: str | None = None
    default: str | None = None
    derived: bool = False


@dataclass(frozen=True)
class Table:
    """A table definition. The first field is the primary key."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def references(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def writable(self) -> list[Field]:
        """The fields an insert can set, which excludes derived fields without a default."""
        return [
            field
            for field in self.fields
            if not field.derived or field.default is not None
        ]

    @property
    def export_schema(self) -> StructType:
        return _build_schema(
            **{field.name: field.type for field in self.fields if not field.derived}
        )


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def _text_field(name: str, max_length: int = 50, **constraints) -> Field:
    return Field(name, TEXT, max_length, **constraints)


def _primary_key_field(name: str) -> Field:
    return _text_field(name, KEY_LENGTH, unique=True)


def _foreign_key_field(name: str, parent: str, **constraints) -> Field:
    return _text_field(name, KEY_LENGTH, parent=parent, **constraints)


# Column definitions with their maximum lengths, allowed values, bounds and defaults.
_PERSON_FIELDS = (
    _text_field("first_name"),
    _text_field("last_name"),
    _text_field("nationality"),
    _text_field("gender", allowed=("Male", "Female", "Trans")),
    Field("birthday", DATE, earliest="0001-01-01"),
    Field("age", IntegerType(), derived=True),
    _text_field("job"),
)
_CONTACT_FIELDS = (
    _text_field("phone", 10, unique=True),
    _text_field("email", unique=True),
)

CUSTOMERS = Table(
    "customers", (_primary_key_field("customer_id"), *_PERSON_FIELDS, *_CONTACT_FIELDS)
)
COMPANIES = Table(
    "companies",
    (
        _primary_key_field("company_id"),
        _text_field("company_name"),
        _text_field("country"),
        _text_field("city"),
        _text_field("address", 20),
        _text_field("company_type", 30),
    ),
)
REQUIREMENTS = Table(
    "requirements",
    (
        _primary_key_field("requirement_id"),
        Field("requirement"),
        Field("fund", MONEY),
        _foreign_key_field("customer_id", "customers"),
    ),
)
DEPARTMENTS = Table(
    "departments",
    (
        _primary_key_field("department_id"),
        _text_field("department_name"),
        _foreign_key_field("company_id", "companies"),
    ),
)
PROJECTS = Table(
    "projects",
    (
        _primary_key_field("project_id"),
        _text_field("project_name"),
        Field("cost", MONEY),
        _foreign_key_field("requirement_id", "requirements"),
        Field("start_date", TIME),
        Field("end_date", TIME),
        Field("progress", PERCENT, default="0.00", derived=True),
    ),
)
EMPLOYEES = Table(
    "employees",
    (
        _primary_key_field("employee_id"),
        *_PERSON_FIELDS,
        Field("salary", MONEY),
        _foreign_key_field("manager_id", "employees", required=False),
        *_CONTACT_FIELDS,
        _foreign_key_field("department_id", "departments"),
    ),
)
TASKS = Table(
    "tasks",
    (
        _primary_key_field("task_id"),
        _text_field("task_name"),
        Field("accept_time", TIME),
        Field("finish_time", TIME, required=False),
        _text_field("status", 20),
        _foreign_key_field("project_id", "projects"),
        _foreign_key_field("employee_id", "employees"),
    ),
)

LOAD_ORDER = (
    (CUSTOMERS, COMPANIES),
    (REQUIREMENTS, DEPARTMENTS),
    (PROJECTS, EMPLOYEES),
    (TASKS,),
)
"""Tables grouped into dependency tiers. A table references only itself or earlier tiers."""

TABLES = {table.name: table for tier in LOAD_ORDER for table in tier}
PERSON_TABLES = (CUSTOMERS, EMPLOYEES)

FEED_SCHEMAS = {
    "task_changes": _build_schema(
        seq=LONG,
        op=TEXT,
        **{field.name: field.type for field in TASKS.fields},
        changed_at=TIME,
        received_at=TIME,
    ),
    "person_changes": _build_schema(
        seq=LONG,
        table_name=TEXT,
        person_id=TEXT,
        birthday=DATE,
        job=TEXT,
        changed_at=TIME,
        received_at=TIME,
    ),
    "key_removals": _build_schema(
        request_id=LONG, table_name=TEXT, row_key=TEXT, new_key=TEXT, requested_at=TIME
    ),
    "insert_rows": _build_schema(
        row_id=LONG,
        batch_id=LONG,
        table_name=TEXT,
        column_names=ArrayType(TEXT),
        literals=ArrayType(TEXT),
        sent_at=TIME,
    ),
    "report_calls": _build_schema(
        call_id=LONG, report=TEXT, search_by=TEXT, argument=TEXT
    ),
}
"""Schemas of the change logs and request feeds delivered alongside the tables."""
