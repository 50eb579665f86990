"""Tests for parsing change log JSON row images, using synthetic valid and malformed entries."""

from __future__ import annotations

from tests.rows import at, parcel, to_tuples, values
from waybill.operators.field_changes import field_changes
from waybill.plans.trail import AUDIT_SCHEMAS, CHANGE_LOG

LONG_NUMBER = "1" * 45


def create_log_df(spark, entries, first_id=0):
    """Build a client change log from (old image, new image[, operation[, record ID]]) tuples."""

    def build_row(id, old, new, operation="UPDATE", record_id="1"):
        header = (
            id,
            None,
            "app",
            "postal_clients",
            record_id,
            operation,
            "clerk1",
            at(id),
        )
        return (*header, old, new, "another system")

    rows = [build_row(id, *entry) for id, entry in enumerate(entries, first_id)]
    return spark.createDataFrame(rows, AUDIT_SCHEMAS[CHANGE_LOG]).coalesce(1)


def test_fields_are_compared_by_value_ignoring_json_formatting(spark):
    unchanged = [("", "no_visible_change", None, None)]
    unreadable = [("", "unreadable", None, None)]
    cases = {
        (
            '{"a":10,"b":0.5,"c":0,"d":1e60}',
            '{"d":10e59,"c":-0.0,"b":5E-1,"a":10.00}',
        ): unchanged,
        (r'{"a":"A\/","b":null}', ' {"a" : "A/"}\n'): unchanged,
        (
            '{"a":{"x":[1.0,{"p":1,"q":2}],"y":2}}',
            '{"a":{"y":2,"x":[1,{"q":2,"p":1}]}}',
        ): unchanged,
        ("{}", "{}"): unchanged,
        ('{"a":[1,2.50]}', '{"a":[2.5,1]}'): [("a", "changed", "[1,2.5]", "[2.5,1]")],
        ('{"a":1}', '{"a":"1"}'): [("a", "changed", "1", '"1"')],
        ('{"a":1}', '{"a":"n1"}'): [("a", "changed", "1", '"n1"')],
        ('{"a":null}', '{"a":"null"}'): [("a", "changed", None, '"null"')],
        ('{"a":-0.0010}', '{"a":12e2}'): [("a", "changed", "-0.001", "1200")],
        (f'{{"a":0.{LONG_NUMBER}}}', f'{{"a":0.{LONG_NUMBER}2}}'): [
            ("a", "changed", f"0.{LONG_NUMBER}", f"0.{LONG_NUMBER}2")
        ],
        (r'{"a.\"b":true}', r'{"c":{"s":"\"n2\""}}'): [
            ('a."b', "changed", "true", None),
            ("c", "changed", None, r'{"s":"\"n2\""}'),
        ],
        ('{"a":"x","b":null}', '{"a":1}', "DELETE"): [
            ("a", "deleted", '"x"', None),
            ("b", "deleted", None, None),
        ],
        ("{}", None, "DELETE"): [],
        (None, None, "DELETE"): unreadable,
        **{
            ("{}", new): unreadable
            for new in (None, "", "[1]", '{"a":1', '{"a":1} x', "{1:2}")
        },
    }
    result = field_changes(create_log_df(spark, cases))
    assert sorted(
        to_tuples(result, "log_id", "field", "finding", "old_value", "new_value")
    ) == [(id, *row) for id, expected in enumerate(cases.values()) for row in expected]
