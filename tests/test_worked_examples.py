"""Tests for audits and reports on small datasets with hand-computed results, including edge cases."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from marquee.audits.invoices import duplicate_invoices
from marquee.audits.source import date_key_audit
from marquee.audits.tickets import room_overruns, room_schedule_conflicts
from marquee.plans.movie_changes import dim_movie_history
from marquee.reports.cinemas import cinema_peak_hour
from marquee.reports.customers import customer_rfm
from marquee.reports.deferrals import deferred_ticket_revenue
from marquee.reports.products import product_abc_classes
from marquee.reports.takings import net_revenue_by_item, revenue_restatements
from marquee.star.dimensions import dim_date_by_second
from marquee.star.masters import dimension_master_map
from tests.comparing import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("together")

MAY, JUNE, JULY = (date(2024, month, 1) for month in (5, 6, 7))


def test_date_key_audit_counts_timestamps_in_the_same_second(spark, make_source):
    seconds = ["00", "00", "00.5", "01.999999", "02", "03", "04", "05", "05.1", "05.2"]
    invoices = [(n, f"2024-03-10 02:30:{second}") for n, second in enumerate(seconds)]
    audit_df = date_key_audit(spark, make_source(invoice=[*invoices, (99, None)]))
    assert collect_sorted_rows(audit_df) == [
        (20240310023000 + n, 9, 6, 2, 1) for n in range(5)
    ]


def test_date_by_second_truncates_fractional_seconds(spark, make_source):
    times = [
        "2023-12-31 23:59:59.999999",
        *["2023-12-31 23:59:59"] * 2,
        "2024-02-29",
        None,
    ]
    assert collect_sorted_rows(
        dim_date_by_second(spark, make_source(invoice=list(enumerate(times))))
    ) == [
        ("20231231235959", date(2023, 12, 31), 7, "Sunday", "December", 12, 4, 2023, 2),
        ("20240229000000", date(2024, 2, 29), 4, "Thursday", "February", 2, 1, 2024, 1),
    ]


def test_duplicate_invoice_window_includes_sixty_second_boundary(spark, make_source):
    times = ["10:00:00", "10:01:00", "10:02:00.000001", "10:02:00.000001"]
    invoices = [(n, f"2024-05-01 {time}", 0, 50, 7) for n, time in enumerate(times)]
    non_duplicates = [
        (8, "2024-05-01 10:00:01", 0, 51, 7),
        (9, "2024-05-01 10:00:01", 0, 50, None),
    ]
    source = make_source(
        invoice=invoices + non_duplicates, ticket=[], productusage=[(3, 1)]
    )
    assert collect_sorted_rows(duplicate_invoices(spark, source)) == [
        (1, 0, 7, 50, 60_000_000, False),
        (3, 2, 7, 50, 0, True),
    ]


def test_peak_hour_window_is_end_exclusive_and_can_span_months(spark, make_source):
    times = [
        "05-31 23:30:00",
        "06-01 00:29:59.999999",
        "06-01 00:30:00",
        "06-01 01:29:59.999999",
    ]
    source = make_source(
        invoice=[(n, f"2024-{time}") for n, time in enumerate(times)],
        ticket=[(n, 100, n, 10**n) for n in range(4)],
    )
    assert collect_sorted_rows(cinema_peak_hour(spark, source)) == [
        (1, MAY, datetime(2024, 5, 31, 23, 30), 2, 11),
        (1, JUNE, datetime(2024, 6, 1, 0, 29, 59, 999_999), 2, 110),
    ]


def test_product_classes_change_at_exactly_80_and_95_percent(spark, make_source):
    source = make_source(
        product=[(n, "Snack", price) for n, price in enumerate([40, 40, 15, 5, 9, 9])],
        productusage=[(1, n, 1) for n in range(4)] + [(1, 4, -1), (99, 5, 1)],
    )
    classes = collect_sorted_rows(
        product_abc_classes(spark, source), "product_id", "abc_class"
    )
    assert classes == list(enumerate(["A", "A", "B", "C", "no_revenue", "unsold"]))


def test_tied_customers_get_equal_rfm_scores(spark, make_source):
    purchases = [
        (1, 1, 10),
        (2, 1, 10),
        (3, 5, 10),
        (4, 9, 30),
        (5, 2, 20),
        (5, 9, None),
    ]
    invoices = [
        (n, f"2024-05-0{day}", 0, amount, customer_id)
        for n, (customer_id, day, amount) in enumerate(purchases)
    ]
    assert collect_sorted_rows(customer_rfm(spark, make_source(invoice=invoices))) == [
        (1, 8, 1, 10, 1, 1, 1),
        (2, 8, 1, 10, 1, 1, 1),
        (3, 4, 1, 10, 3, 1, 1),
        (4, 0, 1, 30, 4, 1, 5),
        (5, 0, 2, 20, 4, 5, 4),
    ]


def test_movie_history_applies_only_last_change_per_timestamp(spark, make_source):
    may_1, may_2, may_3 = (datetime(2024, 5, day) for day in (1, 2, 3))
    change_log = [
        (2, 1, "U", may_1, "B", None),
        (1, 1, "U", may_1, "Never shown", None),
        (3, 1, "D", may_2),
        (4, 1, "U", may_2, "B", None),
        (5, 1, "D", may_3),
    ]
    history_df = dim_movie_history(
        spark, make_source(movie=[(1, "A", "Drama")], movie_changes=change_log)
    )
    assert collect_sorted_rows(history_df) == [
        (1, 1, "A", "Drama", None, may_1),
        (1, 2, "B", None, may_1, may_3),
    ]


def test_net_revenue_allocates_discount_to_the_cent(spark, make_source):
    source = make_source(
        invoice=[(1, "2024-05-20", 10)],
        ticket=[(1, 100, 1, 60)],
        productusage=[(1, 1, 1)],
    )
    assert collect_sorted_rows(net_revenue_by_item(spark, source)) == [
        (MAY, "movie", 1, 1, 60, Decimal("6.67"), Decimal("53.33")),
        (MAY, "product", 1, 1, 30, Decimal("3.33"), Decimal("26.67")),
    ]


def test_restatements_track_redated_then_voided_invoice(spark, make_source):
    date_change = (1, 1, "U", "2024-06-10", "2024-06-01", 0, 80)
    source = make_source(
        invoice=[(1, "2024-05-31", 0, 100)],
        invoice_changes=[date_change, date_change, (2, 1, "D", "2024-07-02")],
    )
    assert collect_sorted_rows(revenue_restatements(spark, source)) == [
        (MAY, JUNE, 1, -1, -100),
        (JUNE, JUNE, 1, 1, 80),
        (JUNE, JULY, 1, -1, -80),
    ]


def test_showtimes_in_same_room_conflict_when_under_ninety_minutes_apart(
    spark, make_source
):
    room_starts = [
        (10, "18:00:00"),
        (10, "19:30:00"),
        (10, "20:59:59"),
        (20, "19:00:00"),
    ]
    source = make_source(
        showtime=[
            (n, 1, room_id, f"2024-05-01 {time}")
            for n, (room_id, time) in enumerate(room_starts)
        ],
        ticket=[(1, 2, 1), (2, 2, None)],
    )
    assert collect_sorted_rows(room_schedule_conflicts(spark, source)) == [
        (2, 10, datetime(2024, 5, 1, 20, 59, 59), 1, 89, 1)
    ]


def test_long_movie_blocks_all_showtimes_until_it_ends(spark, make_source):
    showtimes = [(3, "08:00"), (2, "10:00"), (1, "11:00"), (9, "14:59"), (1, "15:00")]
    source = make_source(
        showtime=[
            (n, movie_id, 10, f"2024-05-01 {time}")
            for n, (movie_id, time) in enumerate(showtimes)
        ]
    )
    overruns = collect_sorted_rows(
        room_overruns(spark, source), "showtime_id", "blocked_by", "blocked_until"
    )
    assert overruns == [
        (showtime_id, 1, datetime(2024, 5, 1, 15)) for showtime_id in (2, 3)
    ]


def test_ticket_revenue_is_deferred_until_showtime_starts(spark, make_source):
    source = make_source(
        showtime=[(1, 1, 10, "2024-07-01"), (2, 1, 10, None), (3, 1, 20, "2024-05-01")],
        invoice=[(1, "2024-05-31 23:59:59"), (2, "2024-07-15")],
        ticket=[(1, 1, 1, 100), (2, 2, 1, 7), (3, 1, 1, None), (4, 3, 2, 30)],
    )
    assert collect_sorted_rows(deferred_ticket_revenue(spark, source)) == [
        (1, MAY, 0, 107, 0, 107, 3),
        (1, JUNE, 107, 0, 0, 107, 3),
        (1, JULY, 107, 0, 100, 7, 1),
        (2, JULY, 0, 30, 30, 0, 0),
    ]


def test_master_map_normalizes_case_unicode_and_whitespace_but_keeps_accents(
    spark, make_source
):
    titles = ["Caf\u00e9 Noir", " CAFE\u0301\t\nnoir ", "Cafe Noir", " ", None]
    master_map_df = dimension_master_map(
        spark, make_source(movie=list(enumerate(titles, 1)))
    )
    assert collect_sorted_rows(master_map_df) == [
        ("cinema", 1, 1, 1, 6, 6),
        ("cinema", 2, 2, 1, 2, 2),
        ("movie", 1, 1, 2, 7, 9),
        ("movie", 2, 1, 2, 2, 9),
        *[("movie", n, n, 1, 0, 0) for n in (3, 4, 5)],
        ("product", 1, 1, 1, 4, 4),
        ("product", 2, 2, 1, 3, 3),
    ]
