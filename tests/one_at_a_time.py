"""In-memory reference model that applies random events to the stored tables sequentially."""

from __future__ import annotations

import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from tests import rows, seed
from waybill.functions.codes import PARCEL_STATUSES
from waybill.sources.catalog import PARTY_COLUMNS, ROUTE_COLUMNS, STORED_TABLES

_TERMINAL_STATUSES = {8, 9, 10}
_CLIENTS = "postal_clients"
_STAFF = "employees"
_PARCELS = "parcels"
_SCANS = "parcel_movements"
_UNIQUE_KEYS = {_STAFF: "login", _PARCELS: "tracking_number"}
_FOREIGN_KEYS = {
    _PARCELS: dict.fromkeys(PARTY_COLUMNS, _CLIENTS),
    _SCANS: {"employee_id": _STAFF},
}


class ReferenceModel:
    """Generate random events and track the expected table state and rejection reasons.

    Each action creates one event, appends it to its feed, applies it and returns the rejection
    reason, or None if the event is accepted.

    Event n occurs at second 2n. Events may reference rows that do not exist yet or were deleted,
    and may update routes, tracking numbers, phones, logins and tenants. Tenant n owns department n.
    """

    def __init__(self, num_events, random_seed):
        self.feeds, self.verdicts = defaultdict(list), {}
        self.tables = defaultdict(dict)
        self._last_ids = defaultdict(int)
        for table, seed_rows in seed.TABLES.items():
            for row in seed_rows:
                self._store(table, row)
        self._draw = random.Random(random_seed)
        self._expiry = None
        self._delete_times = []

        actions = (
            [self._register] * 7
            + [self._change_status] * 12
            + [self._guarded_delete] * 6
        )
        actions += [
            self._load_scan,
            self._write_scan,
            self._write_client,
            self._write_parcel,
        ] * 2
        actions += [
            self._grant,
            self._write_parcel,
            self._write_employee,
            self._load_parcel,
        ]
        for event_id in range(1, num_events + 1):
            self._id, self._second = event_id, 2 * event_id
            self.verdicts[event_id] = self._draw.choice(actions)()

    def _store(self, table, row):
        columns = STORED_TABLES[table].columns
        self.tables[table][row["id"]] = {column: row.get(column) for column in columns}
        self._last_ids[table] = max(self._last_ids[table], row["id"])

    def _next_id(self, table):
        self._last_ids[table] += 1
        return self._last_ids[table]

    def _find(self, table, **filters):
        sorted_rows = (row for _, row in sorted(self.tables[table].items()))
        return [row for row in sorted_rows if filters.items() <= row.items()]

    def _pick(self, table):
        if self.tables[table] and self._draw.random() < 0.85:
            return self._draw.choice(list(self.tables[table]))
        return self._draw.randint(-3, self._last_ids[table] + 3)

    def _pick_login(self):
        return self.tables[_STAFF].get(self._pick(_STAFF), {}).get("login", "clerk9")

    def _register(self):
        rng = self._draw
        parties = [
            rows.client(rng.choice([1, 2, rng.randint(9, 16)])) for _ in PARTY_COLUMNS
        ]
        parties = [
            row | {"address": None} if rng.random() < 0.2 else row for row in parties
        ]
        login = self._pick_login()
        departure = self._draw.choice([1, 1, 3])
        overrides = {"employee_login": login, "departure_department_id": departure}
        request = rows.registration(self._id, *parties, self._second, **overrides)
        self.feeds["registration_requests"].append(request)

        def find_clients(party):
            return self._find(
                _CLIENTS, last_name=party["last_name"], phone=party["phone"]
            )

        if not (employees := self._find(_STAFF, login=login)):
            return "unknown_employee"
        distinct_parties = (
            parties[:1] if parties[0]["id"] == parties[1]["id"] else parties
        )
        if any(
            party["address"] is None and not find_clients(party)
            for party in distinct_parties
        ):
            return "constraint"
        parcel_id = self._next_id(_PARCELS)
        if self._find(_PARCELS, tracking_number=rows.tracking(parcel_id)):
            return "duplicate_key"
        for party in parties:
            if not find_clients(party):
                self._store(_CLIENTS, party | {"id": self._next_id(_CLIENTS)})
        parcel = rows.parcel(
            parcel_id, *(find_clients(party)[0]["id"] for party in parties), departure
        )
        self._store(_PARCELS, parcel | {"created_at": request["request_time"]})
        self._scan_now(parcel_id, {1: 1, 3: 8}[departure], employees[0], status=1)

    def _scan_now(self, parcel_id, segment_id, employee, status):
        foreign_keys = (
            parcel_id,
            segment_id,
            employee["id"],
            employee["segment_id"],
            status,
        )
        scan = rows.movement(self._next_id(_SCANS), *foreign_keys)
        self._store(_SCANS, scan | {"event_timestamp": rows.at(self._second)})

    def _change_status(self):
        parcel_id = self._pick(_PARCELS)
        login = self._pick_login()
        tracking_number = self.tables[_PARCELS].get(parcel_id, rows.parcel(parcel_id))[
            "tracking_number"
        ]
        tracking_number = self._draw.choice(
            [tracking_number] * 5 + [rows.tracking(parcel_id)]
        )
        status = self._draw.choice([2, 2, 2, 3, 3, 3, 8])
        request = rows.status_request(
            self._id, parcel_id, PARCEL_STATUSES[status - 1], self._second
        )
        request |= {"tracking_number": tracking_number, "employee_login": login}
        self.feeds["status_requests"].append(request)
        if not (parcels := self._find(_PARCELS, tracking_number=tracking_number)):
            return "unknown_parcel"
        if not (employees := self._find(_STAFF, login=login)):
            return "unknown_employee"
        if scans := self._find(_SCANS, parcel_id=parcels[0]["id"]):
            latest_scan = max(
                scans, key=lambda scan: (scan["event_timestamp"], scan["id"])
            )
            if latest_scan["event_timestamp"] > rows.at(self._second):
                return "late"
            if latest_scan["status_id"] in _TERMINAL_STATUSES:
                return "terminal"
            if latest_scan["status_id"] == status:
                return "same_status"
        self._scan_now(parcels[0]["id"], 1, employees[0], status)

    def _grant(self):
        minutes = self._draw.choice([0, 1, 5, 5])
        login = self._pick_login()
        request = rows.grant_request(self._id, self._second, minutes, user_name=login)
        self.feeds["session_events"].append(request)
        if not self._find(_STAFF, login=login, db_roles=["app_writer"]):
            return "not_writer"
        self._expiry = self._second + 60 * minutes

    def _guarded_delete(self):
        parcel_id = self._pick(_PARCELS)
        self.feeds["session_events"].append(
            rows.delete_attempt(self._id, self._second, parcel_id)
        )
        if 1 not in map(self.tables[_PARCELS].get(parcel_id, {}).get, ROUTE_COLUMNS):
            return "not_visible"
        if self._expiry is None:
            return "no_grant"
        if self._expiry < self._second:
            return "expired"
        if (
            sum(deleted_at > self._second - 60 for deleted_at in self._delete_times)
            >= 5
        ):
            return "rate_limit"
        self._delete_times.append(self._second)
        self._remove(_PARCELS, parcel_id)

    def _remove(self, table, row_id):
        del self.tables[table][row_id]
        for scan in self._find(_SCANS, parcel_id=row_id) if table == _PARCELS else ():
            del self.tables[_SCANS][scan["id"]]

    def _breach(self, table, row):
        foreign_keys = _FOREIGN_KEYS.get(table, {}) | (
            {"parcel_id": _PARCELS} if table == _SCANS else {}
        )
        if any(
            row[column] not in self.tables[parent]
            for column, parent in foreign_keys.items()
        ):
            return "unknown_reference"
        key = _UNIQUE_KEYS.get(table, "id")
        if any(
            other["id"] != row["id"] for other in self._find(table, **{key: row[key]})
        ):
            return "duplicate_key"

    def _load(self, table, row):
        self.feeds["staged_rows"].append(rows.line(self._id, table, row, self._second))
        if reason := self._breach(table, row | {"id": None}):
            return reason
        if table == _SCANS:
            row["rls_segment_id"] = self.tables[_STAFF][row["employee_id"]][
                "segment_id"
            ]
        self._store(table, row | {"id": self._next_id(table)})

    def _write(self, table, make_row, by_tenant=False):
        """Apply a random direct write. Its before image is synthetic and must not be trusted."""
        operation = self._draw.choice(
            ["INSERT", "UPDATE", "UPDATE", "UPDATE", "DELETE"]
        )
        last_id = self._last_ids[table]
        insert_id = self._draw.choice([self._draw.randint(-3, last_id), last_id + 2])
        row_id = insert_id if operation == "INSERT" else self._pick(table)
        new = make_row(row_id)
        old = self.tables[table].get(row_id)
        session = {"user_name": "clerk1", "tenant_setting": "1"} if by_tenant else {}
        change = rows.change(
            self._id, table, make_row(row_id), new, self._second, operation=operation
        )
        self.feeds["row_changes"].append(change | session)

        if by_tenant and operation != "DELETE" and new[ROUTE_COLUMNS[0]] != 1:
            return "check_failed"
        if operation != "INSERT" and not old:
            return "not_found"
        if by_tenant and operation != "INSERT" and 1 not in map(old.get, ROUTE_COLUMNS):
            return "not_visible"
        if operation == "DELETE":
            references = (
                (t, c)
                for t, fks in _FOREIGN_KEYS.items()
                for c in fks
                if fks[c] == table
            )
            if any(
                self._find(child, **{column: row_id}) for child, column in references
            ):
                return "referenced"
            return self._remove(table, row_id)
        if reason := self._breach(table, new) or (
            operation == "INSERT" and old and "duplicate_key"
        ):
            return reason
        self._store(table, new | {"db_roles": old and old.get("db_roles")})
        if (
            table == _CLIENTS
            and old
            and old["personal_discount"] != new["personal_discount"]
        ):
            self._reprice(row_id, new["personal_discount"])

    def _reprice(self, sender_id, discount_percent):
        for parcel in self._find(_PARCELS, sender_client_id=sender_id):
            scans = self._find(_SCANS, parcel_id=parcel["id"])
            if _TERMINAL_STATUSES.isdisjoint(scan["status_id"] for scan in scans):
                discounted_value = parcel["declared_value"] * (
                    1 - discount_percent / 100
                )
                parcel["declared_value"] = discounted_value.quantize(
                    Decimal("0.01"), ROUND_HALF_UP
                )

    def _some_parcel(self, row_id):
        future_number = rows.tracking(self._last_ids[_PARCELS] + 3)
        tracking_number = self._draw.choice(
            [rows.tracking(row_id), future_number, f"NEW{self._draw.randrange(9)}"]
        )
        party_ids = (self._pick(_CLIENTS), 4)
        departure = self._draw.choice([1, 1, 3])
        return rows.parcel(
            row_id,
            *party_ids,
            departure,
            value=self._id,
            tracking_number=tracking_number,
        )

    def _some_scan(self, row_id):
        status = self._draw.choice([2, 3, 9])
        offset_seconds = self._draw.choice([0, 0, -90, 40])
        scan = rows.movement(
            row_id, self._pick(_PARCELS), 1, self._pick(_STAFF), status=status
        )
        return scan | {"event_timestamp": rows.at(self._second + offset_seconds)}

    def _some_client(self, row_id):
        template_id = self._draw.choice([row_id, row_id, self._draw.randint(9, 16)])
        return rows.client(
            template_id, personal_discount=Decimal(self._draw.randrange(4))
        ) | {"id": row_id}

    def _some_employee(self, row_id):
        login = f"clerk{self._draw.choice([row_id, self._draw.randint(1, 16)])}"
        return rows.employee(row_id, self._draw.randint(1, 3), login=login)

    def _load_parcel(self):
        return self._load(_PARCELS, self._some_parcel(9_000 + self._id))

    def _load_scan(self):
        return self._load(_SCANS, self._some_scan(0))

    def _write_parcel(self):
        return self._write(
            _PARCELS, self._some_parcel, by_tenant=self._draw.random() < 0.3
        )

    def _write_scan(self):
        return self._write(_SCANS, self._some_scan)

    def _write_client(self):
        return self._write(_CLIENTS, self._some_client)

    def _write_employee(self):
        return self._write(_STAFF, self._some_employee)
