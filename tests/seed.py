"""Postal service seed data, small enough to verify results by hand. Tenant n owns department n."""

from __future__ import annotations

from datetime import datetime

from tests.rows import client, department, employee, leg, movement, parcel, tenant
from waybill.functions.periods import Period

SUMMER = Period(datetime(2025, 7, 1), datetime(2025, 10, 1))

_EMPLOYEE_DEPARTMENTS = (1, 1, 2, 5, 5, 3, 4, 6, 9, 10)

# Fields: departure department, arrival department, expected hours.
_LEGS = (
    (1, 5, 8),
    (5, 2, 24),
    (2, 5, 24),
    (5, 6, 72),
    (6, 4, 6),
    (4, 6, 6),
    (5, 3, 48),
    (3, 5, 48),
    (5, 10, 18),
    (10, 9, 4),
)

# Fields: sender, recipient, departure department, arrival department, weight (kg), declared value.
# Parcel n was created in month n of 2025.
_PARCELS = (
    (1, 3, 1, 2, "1.5", "1000"),
    (4, 1, 2, 1, "0.8", "500"),
    (2, 7, 1, 4, "5.2", "15000"),
    (8, 5, 4, 3, "2.1", "2500"),
    (6, 9, 3, 9, "0.5", "300"),
    (10, 1, 9, 1, "10", "50000"),
    (1, 8, 1, 4, "3", "7000"),
    (3, 6, 2, 3, "1.2", "1200"),
    (5, 2, 3, 1, "0.9", "900"),
    (7, 10, 4, 9, "4.5", "4500"),
)

# Fields: parcel, route segment, employee, tenant, status, hours ago.
_MOVEMENTS = (
    (1, 1, 1, 1, 1, 72),
    (1, 1, 1, 1, 2, 60),
    (1, 2, 4, 5, 3, 48),
    (1, 2, 5, 5, 5, 24),
    (3, 1, 2, 1, 1, 120),
    (3, 1, 1, 1, 2, 120),
    (3, 4, 4, 5, 3, 96),
    (3, 4, 8, 6, 4, 48),
    (3, 5, 8, 6, 5, 24),
    (5, 8, 6, 3, 1, 96),
    (5, 8, 6, 3, 2, 96),
    (5, 9, 5, 5, 3, 48),
    (5, 10, 10, 10, 5, 24),
)

TABLES = {
    "departments": [department(n) for n in range(1, 11)],
    "tenants": [tenant(n, n) for n in range(1, 11)],
    "route_segments": [
        leg(n, src, dst, hours * 60) for n, (src, dst, hours) in enumerate(_LEGS, 1)
    ],
    "employees": [
        employee(n, dept_id) for n, dept_id in enumerate(_EMPLOYEE_DEPARTMENTS, 1)
    ],
    "postal_clients": [client(n) for n in range(1, 12)],
    "parcels": [
        parcel(n, *row, created_at=datetime(2025, n, 15))
        for n, row in enumerate(_PARCELS, 1)
    ],
    "parcel_movements": [movement(n, *row) for n, row in enumerate(_MOVEMENTS, 1)],
}


def stored(table_name, row_id, /, **overrides):
    """Return a copy of a seed row with the given column overrides."""
    return TABLES[table_name][row_id - 1] | overrides
