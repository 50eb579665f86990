"""Generate small random tables with as many edge cases as their constraints allow.

Keys are skewed: one client, parcel, user and session each account for about a third of their rows.
IDs exceed 32 bits, timestamps tie and fall into a daylight-saving gap, optional values are often
null, and feeds contain duplicates. All people, hashes and corrupted payloads are synthetic.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests import rows
from waybill.functions.codes import DEPARTMENT_TYPES, PARCEL_STATUSES

_LARGE_ID = 10**11
_DEPARTMENT_IDS = [5, 1, 2, 3, 4, 6, 7, _LARGE_ID]
_UNUSED_DEPARTMENT_IDS = [20, 21, 22, 23, 24]
_TENANT_DEPARTMENTS = {1: 5, 2: 1, 3: None, 4: 2, 9: 20, _LARGE_ID: _LARGE_ID}
_LEG_IDS = list(range(1, 21))
_EMPLOYEE_IDS = [17, *range(1, 12), _LARGE_ID]
_CLIENT_IDS = [500, *range(1, 70), _LARGE_ID]
_PARCEL_IDS = [7, *range(8, 160), _LARGE_ID]

# Clocks in New York skipped from 02:00 to 03:00 on this morning.
_FEED_START_SECONDS = (datetime(2026, 3, 8, 1, 57) - rows.NOW).total_seconds()


def generate_edge_case_tables(seed):
    """Generate rows for all twelve tables, keyed by table name."""
    return _RowGenerator(seed).tables()


class _RowGenerator(random.Random):
    def one(self, *options):
        return self.choice(options)

    def hot(self, options):
        """Return the first option (the hot key) a third of the time, otherwise a random option."""
        return options[0] if self.random() < 1 / 3 else self.choice(options)

    def mostly(self, default, *edge_cases):
        return default if self.random() < 0.95 else self.one(None, *edge_cases)

    def spoiled(self, row):
        """Copy the row, replacing some values with null, unknown, negative or oversized ones."""
        invalid = {
            int: (-1, 999),
            str: ("", "я" * 101),
            Decimal: (Decimal(0), Decimal(-1)),
        }
        return {
            name: self.mostly(value, *invalid.get(type(value), ()))
            for name, value in row.items()
        }

    def second(self):
        return (
            _FEED_START_SECONDS
            + self.randrange(0, 400, 4)
            + self.one(0, 0, 0, 1e-6, 3600)
        )

    def user(self):
        return self.hot(
            ["clerk17", "clerk1", "clerk2", "Clerk1", "auditor", "app_owner", "admin"]
        )

    def feed(self, count, make_row):
        records = [make_row(i * 3 + self.one(0, _LARGE_ID)) for i in range(count)]
        records += [self.hot(records) for _ in range(count // 4)]
        self.shuffle(records)
        return records

    def tables(self):
        return {
            "departments": [
                self.department(id) for id in _DEPARTMENT_IDS + _UNUSED_DEPARTMENT_IDS
            ],
            "tenants": [
                rows.tenant(*id_pair) for id_pair in _TENANT_DEPARTMENTS.items()
            ],
            "route_segments": [self.leg(id) for id in _LEG_IDS],
            "employees": [self.employee(id) for id in _EMPLOYEE_IDS + [50, 51]],
            "postal_clients": [
                self.client(id) for id in _CLIENT_IDS + list(range(80, 100))
            ],
            "parcels": [self.parcel(id) for id in _PARCEL_IDS],
            "parcel_movements": [
                self.movement(id) for id in self.sample(range(1, 999), 450)
            ],
            "registration_requests": self.feed(250, self.registration),
            "status_requests": self.feed(450, self.status_request),
            "session_events": self.feed(700, self.event),
            "row_changes": self.feed(900, self.change),
            "staged_rows": self.feed(600, self.line),
        }

    def department(self, id):
        if id in (1, 2, 21, 22):
            return rows.department(id, city="Двойной", address="общий")
        if id == 23:
            return rows.department(id, address="д" * 300)
        return rows.department(
            id, zip_code="100003" if id == 4 else str(100000 + id % 97)
        )

    def leg(self, id):
        row = rows.leg(
            id, *self.sample(_DEPARTMENT_IDS, 2), self.one(None, -5, 0, 10, 10, 20, 30)
        )
        return row | {"discount_rate": self.one(None, Decimal(3))}

    def employee(self, id):
        writer_roles = [None, "app_writer"]
        roles = (
            writer_roles if id in (17, 1) else self.one(None, [], writer_roles, [None])
        )
        department_id = self.hot(_DEPARTMENT_IDS)
        tenant_id = self.hot(list(_TENANT_DEPARTMENTS))
        return rows.employee(id, department_id, segment_id=tenant_id, db_roles=roles)

    def client(self, id):
        discount = self.one("0", "1.5", "20", "33.33", "-7", "100.01", "-999.99", "150")
        return rows.client(
            id,
            last_name=self.hot(["Ёлкин", "Ёлкин", "ёлкин", "Ёлкин ", "😀" * 100]),
            middle_name=self.one(None, "", 'О"Нил\n'),
            phone=self.one(
                "", " 8916", f"8916{self.randrange(12)}", f"8000{self.randrange(12)}"
            ),
            address=self.one(
                "", f"дом {self.randrange(25)}", f"дом {self.randrange(25)}"
            ),
            personal_discount=self.mostly(Decimal(discount)),
        )

    def parcel(self, id):
        month = self.one(
            (2024, 12), (2025, 1), (2025, 6), (2026, 1), (2026, 2), (2026, 3)
        )
        created_at = datetime(*month, 1) + timedelta(
            self.one(0, 0, 4, 9), 0, self.one(-1, 0, 1)
        )
        lo = self.one(date(2025, 6, 1), date(2026, 3, 1)) + timedelta(
            self.randrange(-3, 3)
        )
        period = {
            "lo": self.mostly(lo),
            "hi": self.mostly(lo + timedelta(self.one(-1, 0, 2, 40))),
        }
        return rows.parcel(
            id,
            self.hot(_CLIENT_IDS),
            self.hot(_CLIENT_IDS),
            self.hot(_DEPARTMENT_IDS),
            self.hot(_DEPARTMENT_IDS),
            kg=self.one("0.001", "10", "10.001", "9999999.999"),
            value=self.one("0", "0.01", "100.05", "100.05", "777.77", "9999999999.99"),
            created_at=created_at,
            expected_delivery_period=self.mostly(period),
            tags=self.one(
                None, [], [None], ["Fragile"], [None, "fragile", "fragile"], ["urgent"]
            ),
        )

    def movement(self, id):
        parcel_id = self.hot(_PARCEL_IDS)
        status = (
            self.randint(1, 7) if parcel_id == _PARCEL_IDS[0] else self.randint(0, 11)
        )
        foreign_keys = (
            self.choice(_LEG_IDS),
            self.hot(_EMPLOYEE_IDS),
            self.hot(list(_TENANT_DEPARTMENTS)),
        )
        return rows.movement(
            id, parcel_id, *foreign_keys, status, self.one(1, 1, 30, 70, 2000, 12000)
        )

    def registration(self, id):
        row = rows.registration(
            id,
            self.spoiled(self.client(0)),
            self.spoiled(self.client(0)),
            self.second(),
            user_name=self.user(),
            employee_login=self.mostly("clerk17", "CLERK17"),
            departure_department_id=self.mostly(self.hot(_DEPARTMENT_IDS), 20, 999),
            arrival_department_id=self.mostly(self.hot(_DEPARTMENT_IDS), 999),
            segment_id=self.one(None, None, self.mostly(self.choice(_LEG_IDS), 999)),
        )
        weight = self.mostly(
            self.one("0.0005", "2.4995"), "0", "0.0004", "9999999.9995"
        )
        value = self.mostly(self.one("0", "10.005"), "-0.001", "9999999999.995")
        amounts = {"weight_kg": weight, "declared_value": value}
        return row | {name: text and Decimal(text) for name, text in amounts.items()}

    def status_request(self, id):
        second = self.second()
        is_near_end = second > _FEED_START_SECONDS + 300
        status = self.choice(PARCEL_STATUSES if is_near_end else PARCEL_STATUSES[:3])
        row = rows.status_request(
            id, self.hot(_PARCEL_IDS), status, self.mostly(second) or -3601
        )
        nullable_columns = [
            "tracking_number",
            "new_status_name",
            "employee_login",
            "segment_id",
        ]
        return row | self.spoiled({name: row[name] for name in nullable_columns})

    def event(self, id):
        event_types = ["delete_parcel"] * 5 + ["request_privilege"] * 2
        event_types += ["login", "set_context", "LOGIN"]
        details = {
            "current_user_name": "app_reader",
            "client_ip": f"192.0.2.{self.randrange(3)}",
            "actor_id": self.hot(_EMPLOYEE_IDS),
            "segment_id": self.one(1, self.choice(list(_TENANT_DEPARTMENTS))),
            "operation": "DELETE_PARCEL",
            "duration_min": self.one(-5, 0, 1, 1, 60, 2**31 - 1),
            "parcel_id": self.hot(_PARCEL_IDS),
            "statement_id": self.one(None, 3, 3, 6),
        }
        session = {
            "session_id": self.hot([1, 2, 3, 4, _LARGE_ID]),
            "user_name": self.user(),
        }
        second = self.one(_FEED_START_SECONDS + 200, *(self.second() for _ in range(9)))
        return rows.event(
            id, second, self.choice(event_types), **session, **self.spoiled(details)
        )

    def image(self, table_name):
        if table_name == "parcels":
            return self.parcel(self.hot(_PARCEL_IDS + [900, 901]))
        if table_name == "postal_clients":
            return self.client(self.hot(_CLIENT_IDS + list(range(80, 110))))
        if table_name == "employees":
            row = self.employee(self.hot(_EMPLOYEE_IDS + [50, 51, 52]))
            return row | {"password_hash": self.one("made-up-hash-a", "made-up-hash-b")}
        return self.movement(self.hot(range(1, 60)))

    def change(self, id):
        table_name = self.one(
            *["parcels", "postal_clients"] * 2, "employees", "parcel_movements"
        )
        old_row, new_row = (
            self.mostly(self.spoiled(self.image(table_name))) for _ in range(2)
        )
        setting = self.one(
            "1", "1", " 2 ", "3", "01", "", "1.0", "+1", "1\n", "١", "9" * 19, None
        )
        return rows.change(id, table_name, old_row, new_row, self.second()) | {
            "user_name": self.user(),
            "tenant_setting": setting,
            "allow_password_change": self.one(None, "true", "TRUE", "on"),
            "table_name": self.mostly(table_name) or "Parcels",
            "operation": self.one(
                *["UPDATE"] * 9, "INSERT", "INSERT", "DELETE", "update"
            ),
        }

    def line(self, id):
        zips = ["100001", "100002", "100003", "100005", "100005 "]
        target_table, values = self.one(
            ("departments", self.department(self.hot([30, 31, 32, 1]))),
            (
                "route_segments",
                {"departure_zip": self.hot(zips), "arrival_zip": self.choice(zips)},
            ),
            ("employees", self.employee(self.hot(range(49, 70)))),
            ("postal_clients", self.client(0)),
            ("parcels", self.parcel(self.hot(range(200, 150, -1)))),
            ("parcel_movements", self.movement(0)),
        )
        values |= {
            "type_name": self.choice(DEPARTMENT_TYPES),
            "expected_minutes": self.mostly(self.one(5, "7"), "soon", 2**31),
            "weight_kg": self.mostly(self.one(1.0005, "2", 0.0004), "1,5", 10**7),
        }
        payload = {
            name: value for name, value in values.items() if self.random() < 0.97
        }
        text = json.dumps(
            self.spoiled(payload), default=str, ensure_ascii=self.one(True, False)
        )
        corrupted = (
            "",
            "null",
            text[:-9],
            f"[{text}]",
            f"{text} x",
            text * 2,
            "{'a': 1}",
        )
        return rows.line(id, target_table, self.mostly(text, *corrupted), self.second())
