"""Input row factories and result helpers. All names, phones, hashes and keys are synthetic."""

from __future__ import annotations

import json
import os
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from waybill.sources.catalog import IMAGE_COLUMNS, INPUT_TABLES

# Dummy encryption key for tests only.
KEY = b"made-up-test-key"

NOW = datetime(2026, 3, 4)


def at(seconds):
    return NOW + timedelta(seconds=seconds)


def tracking(parcel_id):
    return f"RR{parcel_id:010d}RU"


def department(id, **values):
    location = {
        "zip_code": f"{100000 + id}",
        "city": f"Город {id}",
        "address": f"ул. Тихая, {id}",
    }
    return {"id": id, "department_type_id": 1, **location, **values}


def tenant(id, department_id):
    return {"id": id, "segment_name": f"tenant {id}", "department_id": department_id}


def leg(id, departure, arrival, minutes=60):
    route = {"departure_department_id": departure, "arrival_department_id": arrival}
    return {"id": id, **route, "expected_minutes": minutes, "discount_rate": Decimal(0)}


def employee(id, home_department_id=1, **values):
    return {
        "id": id,
        "last_name": f"Почтов-{id}",
        "first_name": "Ия",
        "department_id": home_department_id,
        "segment_id": home_department_id,
        "position_id": 1,
        "status_id": 1,
        "login": f"clerk{id}",
        "password_hash": f"made-up-hash-{id}",
        "db_roles": ["app_writer"],
        **values,
    }


def client(id, **values):
    return {
        "id": id,
        "last_name": f"Марков-{id}",
        "first_name": "Ян",
        "middle_name": None,
        "phone": f"8000{id:07d}",
        "address": f"пер. Скрытый, {id}",
        "personal_discount": Decimal(0),
        **values,
    }


def parcel(
    id, sender=1, recipient=2, departure=1, arrival=2, kg="1", value="100", **values
):
    return {
        "id": id,
        "tracking_number": tracking(id),
        "sender_client_id": sender,
        "recipient_client_id": recipient,
        "departure_department_id": departure,
        "arrival_department_id": arrival,
        "weight_kg": Decimal(kg),
        "declared_value": Decimal(value),
        "created_at": datetime(2025, 1, 1),
        **values,
    }


def movement(
    id, parcel_id=1, segment_id=1, employee=1, tenant=1, status=1, hours_ago=1
):
    return {
        "id": id,
        "parcel_id": parcel_id,
        "segment_id": segment_id,
        "employee_id": employee,
        "rls_segment_id": tenant,
        "status_id": status,
        "event_timestamp": NOW - timedelta(hours=hours_ago),
    }


def registration(id, sender, recipient, second=None, **values):
    party_fields = {
        f"{role}_{field}": party[field]
        for role, party in (("sender", sender), ("recipient", recipient))
        for field in ("last_name", "first_name", "phone", "address")
    }
    return {
        "request_id": id,
        "request_time": at(id if second is None else second),
        "user_name": "clerk1",
        "employee_login": "clerk1",
        **party_fields,
        "departure_department_id": 1,
        "arrival_department_id": 2,
        "weight_kg": Decimal(1),
        "declared_value": Decimal(100),
        **values,
    }


def status_request(id, parcel_id, status, second=None, **values):
    return {
        "request_id": id,
        "request_time": at(id if second is None else second),
        "user_name": "clerk1",
        "tracking_number": tracking(parcel_id),
        "new_status_name": status,
        "employee_login": "clerk1",
        "segment_id": 1,
        **values,
    }


def event(id, second, event_type, **values):
    header = {
        "event_id": id,
        "event_time": at(second),
        "session_id": 1,
        "user_name": "clerk1",
    }
    return {**header, "event_type": event_type, **values}


def grant_request(id, second, minutes, **values):
    defaults = {"operation": "DELETE_PARCEL", "duration_min": minutes}
    return event(id, second, "request_privilege", **(defaults | values))


def delete_attempt(id, second, parcel_id=1, **values):
    defaults = {"parcel_id": parcel_id, "segment_id": 1}
    return event(id, second, "delete_parcel", **(defaults | values))


def change(id, table_name, old=None, new=None, second=None, **values):
    return {
        "change_id": id,
        "change_time": at(id if second is None else second),
        "user_name": "app_owner",
        "table_name": table_name,
        "operation": "UPDATE" if old and new else "INSERT" if new else "DELETE",
        **dict(zip(IMAGE_COLUMNS[table_name], (old, new))),
        **values,
    }


def line(id, target_table, payload, second=None):
    """Build a staging row. Dict payloads are serialized to JSON; others are used as is."""
    text = json.dumps(payload, default=str) if isinstance(payload, dict) else payload
    staged_at = at(id if second is None else second)
    return {
        "line_id": id,
        "staged_at": staged_at,
        "target_table": target_table,
        "payload": text,
    }


def _to_arrow(table_name, rows):
    return pa.Table.from_pylist(rows, to_arrow_schema(INPUT_TABLES[table_name].schema))


def create_df(spark, table_name, rows):
    return spark.createDataFrame(
        _to_arrow(table_name, rows), INPUT_TABLES[table_name].schema
    )


def add_file(source_dir, table_name, rows):
    """Append a Parquet file to a source table, giving it the latest modification time."""
    table_dir = Path(source_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    path = table_dir / f"part-{part_number}.parquet"
    pq.write_table(_to_arrow(table_name, rows), path)
    mtime = at(part_number).timestamp()
    os.utime(path, (mtime, mtime))
    return path


def write_source(source_dir, tables):
    for table_name in INPUT_TABLES:
        add_file(source_dir, table_name, tables.get(table_name, []))
    return str(source_dir)


def values(df, column):
    """Return the sorted values of a column."""
    return sorted(row[0] for row in df.select(column).collect())


def to_tuples(df, *columns):
    """Collect the given columns (all by default) as tuples, preserving row order."""
    return [tuple(row) for row in df.select(*(columns or "*")).collect()]


def index_by_key(df, key, *columns):
    """Map each key to its column value, or a tuple for multiple columns. Fail on duplicate keys."""
    rows = to_tuples(df, key, *columns)
    values_by_key = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
    assert len(values_by_key) == len(rows)
    return values_by_key


def to_multiset(table):
    """Return an Arrow table's rows as a multiset for order-independent comparison."""
    return Counter(repr(list(row.values())) for row in table.to_pylist())


def snapshot_warehouse(warehouse):
    """Return the rows of every published table.

    Ciphertext is nondeterministic, so binary values are replaced with their length.
    """

    def normalize(value):
        if isinstance(value, dict):
            return list(map(normalize, value.values()))
        return len(value) if isinstance(value, bytes) else value

    def read_rows(table_name):
        for path in warehouse.locations(table_name):
            yield from (repr(normalize(row)) for row in pq.read_table(path).to_pylist())

    return {
        table_name: Counter(read_rows(table_name))
        for table_name in warehouse.published()
    }


def read_all_text(root_dir):
    """Return the contents of all Parquet files under a directory as a single string."""
    files = [path for path in Path(root_dir).rglob("*.parquet") if path.is_file()]
    assert files
    return "".join(str(pq.read_table(path).to_pylist()) for path in files)
