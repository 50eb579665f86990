"""Tests for revenue, route and search reports on seed data, with hand-computed expected values."""

from __future__ import annotations

import logging
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest

from tests.rows import NOW, index_by_key, create_df, movement, parcel, to_tuples, values
from tests.seed import SUMMER
from waybill.functions.periods import REPORTING_MONTH, Period
from waybill.operators import leg_times, revenue, routes, search, tracking
from waybill.plans import search as searches


def test_client_ltv_is_sorted_descending(tables):
    report = revenue.client_ltv(tables["parcels"], tables["postal_clients"])
    assert to_tuples(report, "id", "ltv")[:4] == [
        (10, 50000),
        (2, 15000),
        (1, 8000),
        (7, 4500),
    ]
    assert index_by_key(report, "id", "client_name", "first_order", "last_order")[
        1
    ] == (
        "Ян Марков-1",
        datetime(2025, 1, 15),
        datetime(2025, 7, 15),
    )


def test_top_clients_by_average_order_value(tables):
    top_clients = revenue.top_clients_by_aov(
        tables["parcels"], tables["postal_clients"], 5
    )
    expected = [(10, 50000), (2, 15000), (7, 4500), (1, 4000), (8, 2500)]
    assert to_tuples(top_clients, "id", "average_order_value") == expected


def test_averages_round_half_up_before_ranking(spark, tables):
    rows = [
        parcel(1, 2, value="0.03"),
        parcel(2, 1, value="0.02"),
        parcel(3, 1, value="0.03"),
    ]
    top_clients = revenue.top_clients_by_aov(
        create_df(spark, "parcels", rows), tables["postal_clients"], 5
    )
    assert to_tuples(top_clients, "id", "average_order_value") == [
        (1, Decimal("0.03")),
        (2, Decimal("0.03")),
    ]


def test_arpu_counts_all_senders_and_arppu_only_paying_senders(tables):
    assert to_tuples(revenue.arpu(tables["parcels"], SUMMER)) == [
        (9100, 9, Decimal("1011.11"))
    ]
    assert to_tuples(revenue.arppu(tables["parcels"], SUMMER)) == [
        (9100, 3, Decimal("3033.33"))
    ]


def test_arpu_and_arppu_are_null_for_period_without_parcels(tables):
    assert to_tuples(revenue.arpu(tables["parcels"], REPORTING_MONTH)) == [
        (None, 9, None)
    ]
    assert to_tuples(revenue.arppu(tables["parcels"], REPORTING_MONTH)) == [
        (None, 0, None)
    ]


def test_churned_clients_were_active_before_but_not_during_period(tables):
    parcels = tables["parcels"]
    assert values(revenue.active_senders(parcels, None, SUMMER.start), "id") == [
        1,
        2,
        4,
        6,
        8,
        10,
    ]
    assert values(revenue.active_senders(parcels, SUMMER.start, SUMMER.end), "id") == [
        1,
        3,
        5,
    ]
    assert values(revenue.churned_clients(parcels, SUMMER), "id") == [2, 4, 6, 8, 10]


def test_financials_exclude_departments_without_outbound_parcels(tables):
    report = revenue.department_financials(tables["parcels"], tables["departments"])
    totals = {1: (3, 23000), 2: (2, 1700), 3: (2, 1200), 4: (2, 7000), 9: (1, 50000)}
    assert index_by_key(
        report, "department_name", "parcels_count", "total_declared_value"
    ) == {f"Город {id}, ул. Тихая, {id}": total for id, total in totals.items()}


def test_least_used_routes_and_legs_break_ties_by_id(tables):
    routes_df = routes.least_used_routes(
        tables["parcels"], tables["departments"], SUMMER, 3
    )
    assert [row[:2] for row in to_tuples(routes_df)] == [(1, 4), (2, 3), (3, 1)]
    assert (
        routes_df.first().service_route
        == "Город 1 (ул. Тихая, 1) -> Город 4 (ул. Тихая, 4)"
    )
    legs_df = routes.least_used_legs(
        tables["route_segments"], tables["parcels"], SUMMER, 3
    )
    assert to_tuples(legs_df, "id", "orders_count") == [(1, 0), (2, 0), (3, 0)]


def test_lightweight_view_has_inclusive_limit_and_omits_client_columns(tables):
    view = search.lightweight_parcels(tables["parcels"])
    assert view.count() == 10
    assert not {"sender_client_id", "recipient_client_id", "declared_value"} & set(
        view.columns
    )
    assert 6 not in values(
        search.lightweight_parcels(tables["parcels"], Decimal("9.999")), "id"
    )


def test_delivery_overlap_bounds_are_inclusive(spark):
    day_ranges = [(8, 10), (11, 20), (1, 9), (11, 10), (None, 20)]
    bounds = [[day and date(2025, 6, day) for day in pair] for pair in day_ranges]
    periods = [*({"lo": lo, "hi": hi} for lo, hi in bounds), None]
    rows = [
        parcel(id, expected_delivery_period=period) for id, period in enumerate(periods)
    ]
    parcels = create_df(spark, "parcels", rows)
    start, end = date(2025, 6, 10), date(2025, 6, 11)
    assert values(search.delivery_overlap(parcels, start, end), "id") == [0, 1]
    with pytest.raises(ValueError, match="empty"):
        search.delivery_overlap(parcels, end, start)


@pytest.mark.parametrize(
    ("wanted", "expected"),
    [([], [1, 2, 3, 4]), (["a"], [2, 3]), (["b", "a", "a"], [3])],
)
def test_tag_search_requires_all_requested_tags(spark, wanted, expected):
    tag_lists = [None, [], ["a"], [None, "b", "a"], ["A", "ab"]]
    parcels = create_df(
        spark, "parcels", [parcel(id, tags=tags) for id, tags in enumerate(tag_lists)]
    )
    assert values(search.parcels_with_tags(parcels, wanted), "id") == expected


def test_range_bounds_convert_dates_to_midnight_and_aware_datetimes_to_utc(tables):
    start = datetime(2025, 2, 15, 3, tzinfo=timezone(timedelta(hours=3)))
    result = search.parcels_created_between(tables["parcels"], start, date(2025, 4, 15))
    assert values(result, "id") == [2, 3, 4]


def test_latest_status_orders_by_timestamp_then_id_even_after_terminal_status(
    spark, tables
):
    history = [
        movement(1, status=3),
        movement(2, status=4),
        movement(3, status=8, hours_ago=2),
        movement(4, parcel_id=2, status=0),
    ]
    movements = create_df(spark, "parcel_movements", history)
    latest_df = tracking.latest_status(movements)
    assert index_by_key(latest_df, "parcel_id", "status_name") == {1: "sorted", 2: None}
    assert values(tracking.open_parcels(tables["parcels"], movements), "id") == list(
        range(2, 11)
    )


def test_parses_period_from_string():
    assert Period.parse("2025-12") == Period(
        datetime(2025, 12, 1), datetime(2026, 1, 1)
    )
    assert Period.parse(str(SUMMER)) == SUMMER
    with pytest.raises(ValueError, match="end after"):
        Period.parse("2025-02-01/2025-01-01")


def test_tracking_history_orders_by_timestamp_then_id_and_keeps_duplicates(spark):
    scans = [
        movement(4, status=8, employee=2, hours_ago=2),
        movement(3, status=3, hours_ago=2),
        movement(9, status=3, hours_ago=5),
        movement(1, status=4, hours_ago=1),
        movement(5, parcel_id=2, status=1, hours_ago=0),
    ]
    parcels = create_df(spark, "parcels", [parcel(id) for id in (1, 2, 3)])
    history = tracking.parcel_tracking_history(
        parcels, create_df(spark, "parcel_movements", scans)
    )
    hour = timedelta(hours=1)
    assert sorted(to_tuples(history)) == [
        (1, "RR0000000001RU", [3, 3, 8, 4], NOW - 5 * hour, NOW - hour, 2, False),
        (2, "RR0000000002RU", [1], NOW, NOW, 1, True),
        (3, "RR0000000003RU", [], None, None, 0, True),
    ]


def test_leg_transit_time_ends_at_first_scan_on_next_leg(spark, tables):
    # (leg, status, hours ago). The parcel returns to leg 1 and is scanned again after delivery.
    path = [
        (1, 1, 40),
        (1, 2, 35),
        (2, 3, 31),
        (1, 3, 31),
        (3, 8, 23),
        (4, 3, 9),
        (5, 3, 1),
    ]
    scans = [movement(id, 1, leg, 1, 1, *rest) for id, (leg, *rest) in enumerate(path)]
    movements = create_df(spark, "parcel_movements", scans)
    report = leg_times.leg_transit_times(
        movements, tables["route_segments"].filter("id <= 4")
    )
    assert sorted(to_tuples(report)) == [
        (1, 480, 2, 1, 510, 540),
        (2, 1440, 1, 0, 0, 0),
        (3, 1440, 0, 0, None, None),
        (4, 4320, 0, 0, None, None),
    ]


@pytest.mark.parametrize("level", [logging.INFO, logging.WARNING, logging.CRITICAL])
def test_searches_report_match_count_at_any_log_level(spark, folders, caplog, level):
    overrides = {
        "expected_delivery_period": {"lo": date(2025, 6, 2), "hi": date(2025, 6, 9)}
    }
    dirs = folders(
        parcels=[
            parcel(1, **overrides),
            parcel(2, tags=["fragile"], **overrides),
            parcel(3),
        ]
    )
    with caplog.at_level(level):
        results = searches.delivery_overlap(spark, *dirs), searches.parcels_with_tags(
            spark, *dirs
        )
    assert (
        list(map(searches.match_count, results))
        == [result.count() for result in results]
        == [2, 1]
    )
    assert "2 parcels are due" in caplog.text and "1 parcels carry" in caplog.text
