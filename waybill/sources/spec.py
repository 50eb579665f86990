"""Types for declaring table schemas and constraints."""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column
from pyspark.sql.functions import lit
from pyspark.sql.types import DataType, StructField, StructType


class OnDelete(Enum):
    """The referential action applied to a child row when its parent is deleted."""

    RESTRICT = "restrict"
    CASCADE = "cascade"
    SET_NULL = "set_null"


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    ``default`` is the value, as a string, used when the column is omitted; ``default_now`` uses the
    write timestamp instead. ``parent`` makes the column a foreign key to that table's ``id``.
    ``codes`` restricts the column to the ids of a fixed code list, from 1 to ``codes``.
    """

    name: str
    type: DataType
    nullable: bool = False
    max_length: int | None = None
    default: str | None = None
    default_now: bool = False
    parent: str | None = None
    on_delete: OnDelete = OnDelete.RESTRICT
    codes: int | None = None

    def default_value(self) -> Column:
        """Return the constant default, or a typed null if there is none."""
        return lit(self.default).cast(self.type)


@dataclass(frozen=True)
class CheckConstraint:
    """A SQL predicate, and the rejection reason for rows where it evaluates to false."""

    reason: str
    predicate: str


@dataclass(frozen=True)
class TableSpec:
    """A table's columns, constraints and privacy policy.

    ``late_fields`` are columns that are absent from the input files but may be added by jobs.
    ``masked`` columns are redacted and ``secret`` columns are dropped whenever rows are logged or
    exported for analysts. ``searched`` columns get a Bloom filter to speed up point lookups.
    """

    name: str
    fields: tuple[Field, ...]
    unique: tuple[tuple[str, ...], ...] = ()
    checks: tuple[CheckConstraint, ...] = ()
    late_fields: tuple[Field, ...] = ()
    masked: tuple[str, ...] = ()
    secret: tuple[str, ...] = ()
    searched: tuple[str, ...] = ()

    def __getitem__(self, name: str) -> Field:
        return {field.name: field for field in self.fields + self.late_fields}[name]

    @property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        """The read schema. All fields are nullable so that violations can be read and reported."""
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    @property
    def defaults(self) -> dict[str, str]:
        """The constant defaults, keyed by column name."""
        fields = self.fields + self.late_fields
        return {
            field.name: field.default for field in fields if field.default is not None
        }

    @property
    def parents(self) -> set[str]:
        """The names of the tables referenced by this table's foreign keys."""
        return {field.parent for field in self.fields if field.parent}

    def links_to(self, parent: str) -> list[Field]:
        """Return the foreign key fields that reference ``parent``."""
        return [field for field in self.fields if field.parent == parent]

    def fields_except(self, *names: str) -> list[Field]:
        """Return all fields except those in ``names``."""
        return [field for field in self.fields if field.name not in names]
