"""Test the dimension and fact tables against hand-computed expected rows."""

from datetime import datetime

import pyarrow as pa
import pytest

from marquee.audits.fact import join_attrition
from marquee.star.dimensions import dim_cinema, dim_date, dim_movie, dim_product
from marquee.star.discounts import discount_allocation
from marquee.star.facts import fact_sales_revenue
from tests.comparing import collect_sorted_rows
from tests.tables import SMALL_SOURCE_ROWS, create_arrow_table

SMALL_FACT = [
    (1, 1, "20240331235959", 1, 1, 1, 1, 90, 90, 10, 240),
    (1, 1, "20240331235959", 1, 1, 2, 1, 90, 90, 10, 240),
    (1, 2, "20240331235959", 1, 1, 1, 1, 110, 110, 10, 240),
    (1, 2, "20240331235959", 1, 1, 2, 1, 110, 110, 10, 240),
    (4, 4, "20240229183005", 2, 2, 2, 1, 70, 70, 5, 105),
    (4, 4, "20240229183005", 2, 2, 2, 1, 70, 70, 5, 105),
]


def test_fact_has_a_row_per_ticket_and_product_line(spark, small):
    assert collect_sorted_rows(fact_sales_revenue(spark, small)) == SMALL_FACT


def test_every_join_changes_the_row_count(spark, small):
    counts = [
        count
        for _, count in collect_sorted_rows(
            join_attrition(spark, small), "stage", "row_count"
        )
    ]
    assert counts == [11, 10, 9, 8, 7, 5, 7, 6]


def test_price_can_come_from_the_product_table(spark, small):
    fact = fact_sales_revenue(spark, small, price_from="product")
    assert collect_sorted_rows(fact, "ProductSK", "ItemPrice", "LineRevenue_Gross") == (
        [(1, 30, 30)] * 2 + [(2, 20, 20)] * 4
    )
    with pytest.raises(ValueError, match="price_from"):
        fact_sales_revenue(spark, small, price_from="showtime")


def test_duplicate_movie_id_doubles_its_fact_rows(spark, make_source):
    source = make_source(movie=[*SMALL_SOURCE_ROWS["movie"], (1, "Alpha again")])
    assert fact_sales_revenue(spark, source).count() == 10


@pytest.mark.parametrize("table", ["product", "productusage"])
def test_fact_is_empty_without_products(spark, make_source, table):
    assert fact_sales_revenue(spark, make_source(**{table: []})).isEmpty()


def test_fact_handles_int32_ids_mixed_case_names_and_extra_columns(spark, make_source):
    invoice = create_arrow_table("invoice", SMALL_SOURCE_ROWS["invoice"])
    legacy = pa.table(
        {
            "cashier": ["made up"] * len(invoice),
            "totalAmount": invoice["totalamount"],
            "totalDiscount": invoice["totaldiscount"],
            "createDate": invoice["createdate"],
            "Id": invoice["id"].cast(pa.int32()),
        }
    )
    assert (
        collect_sorted_rows(fact_sales_revenue(spark, make_source(invoice=legacy)))
        == SMALL_FACT
    )


def test_date_dimension_has_duplicate_keys_within_the_same_second(spark, small):
    assert collect_sorted_rows(dim_date(spark, small)) == [
        (
            datetime(2024, 2, 29, 18, 30, 5),
            "20240229183005",
            4,
            "Thursday",
            "February",
            2,
            1,
            2024,
        ),
        (
            datetime(2024, 3, 31, 23, 59, 59),
            "20240331235959",
            7,
            "Sunday",
            "March",
            3,
            1,
            2024,
        ),
        (datetime(2024, 4, 1, 9), "20240401090000", 1, "Monday", "April", 4, 2, 2024),
        (
            datetime(2024, 4, 1, 9, 0, 0, 500000),
            "20240401090000",
            1,
            "Monday",
            "April",
            4,
            2,
            2024,
        ),
    ]


def test_date_key_preserves_timestamp_in_dst_gap(spark, make_source):
    source = make_source(invoice=[(1, "2024-03-10 02:30:59.999999")])
    assert collect_sorted_rows(dim_date(spark, source), "DateSK") == [
        ("20240310023059",)
    ]


def test_entity_dimensions_preserve_all_source_rows(spark, small):
    assert collect_sorted_rows(dim_movie(spark, small)) == SMALL_SOURCE_ROWS["movie"]
    assert collect_sorted_rows(dim_cinema(spark, small)) == SMALL_SOURCE_ROWS["cinema"]
    assert collect_sorted_rows(dim_product(spark, small)) == [
        (-1, "Vé xem phim"),
        (1, "Bắp rang"),
        (2, "Nước"),
    ]


def test_ticket_member_is_added_despite_product_id_collision(spark, make_source):
    source = make_source(product=[(-1, "Voucher")])
    assert collect_sorted_rows(dim_product(spark, source)) == [
        (-1, "Voucher"),
        (-1, "V\u00e9 xem phim"),
    ]


def test_discount_remainder_is_allocated_to_tickets_first_then_lower_ids(
    spark, make_source
):
    source = make_source(
        invoice=[(1, None, "0.05")],
        ticket=[(9, 100, 1, 30), (8, 100, 1, 30), (7, 100, 1, 0)],
        productusage=[(1, 1, 1)],
    )
    lines = discount_allocation(spark, source).selectExpr(
        "line_type", "item_id", "discount * 100"
    )
    assert collect_sorted_rows(lines) == [
        ("product", 1, 1),
        ("ticket", 8, 2),
        ("ticket", 9, 2),
    ]
