"""Static reference codes for the postal service."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_position, lit, try_element_at, when

# Names are ordered by id, starting at 1.
PARCEL_STATUSES = (
    "registered",
    "accepted",
    "in_transit",
    "sorted",
    "arrived",
    "with_courier",
    "awaiting_pickup",
    "delivered",
    "returned",
    "lost",
)
DEPARTMENT_TYPES = ("post_office", "sorting_centre", "pickup_point", "warehouse")
POSITION_COUNT = 6
EMPLOYEE_STATUS_COUNT = 4

REGISTERED = 1
DELIVERED = 8
RETURNED = 9
LOST = 10


def lookup_code_id(names: Sequence[str], name: Column) -> Column:
    """Return the id of ``name`` in a code list, or null if it is not listed."""
    position = array_position(lit(list(names)), name).cast("int")
    return when(position > 0, position)


def lookup_code_name(names: Sequence[str], code_id: Column) -> Column:
    """Return the name for ``code_id`` in a code list, or null if it is out of range."""
    return when(code_id > 0, try_element_at(lit(list(names)), code_id))


def is_terminal(status_id: Column) -> Column:
    """Return whether a parcel status is terminal: delivered, returned or lost."""
    return status_id.isin(DELIVERED, RETURNED, LOST)
