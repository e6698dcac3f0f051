"""Warehouse table definitions and column types."""

from pyspark.sql import Column

from marquee.functions.numbers import MONEY
from marquee.functions.wallclock import date_key_to_month
from marquee.storage.warehouse import TableSpec

# Synthetic member of the product dimension that represents movie tickets.
TICKET_PRODUCT_ID = -1
TICKET_PRODUCT_NAME = "Vé xem phim"


def by_sale_month() -> dict[str, Column]:
    """Return the partition column for stored fact tables."""
    return {"sale_month": date_key_to_month("InvoiceDateSK")}


# Downstream consumers depend on these table names, column names and varchar lengths.
DIM_DATE = TableSpec(
    "DimDate",
    {
        "FullDate": "date",
        "DateSK": "varchar(14)",
        "DayNumberOfWeek": "int",
        "DayNameOfWeek": "varchar(10)",
        "MonthName": "varchar(10)",
        "MonthNumberOfYear": "int",
        "CalendarQuarter": "int",
        "CalendarYear": "int",
    },
    key="DateSK",
)
DIM_MOVIE = TableSpec(
    "DimMovie",
    {"MovieID_OLTP": "bigint", "Title": "varchar(255)", "Genre": "varchar(100)"},
    key="MovieID_OLTP",
)
DIM_CINEMA = TableSpec(
    "DimCinema",
    {"CinemaID_OLTP": "bigint", "Name": "varchar(100)"},
    key="CinemaID_OLTP",
)
DIM_PRODUCT = TableSpec(
    "DimProduct",
    {"ProductID_OLTP": "bigint", "Name": "varchar(100)"},
    key="ProductID_OLTP",
)
FACT = TableSpec(
    "FactSalesRevenue",
    {
        "InvoiceID_OLTP": "bigint",
        "ItemID_OLTP": "bigint",
        "InvoiceDateSK": "varchar(14)",
        "MovieSK": "bigint",
        "CinemaSK": "bigint",
        "ProductSK": "bigint",
        "QuantitySold": "int",
        "ItemPrice": MONEY,
        "LineRevenue_Gross": MONEY,
        "InvoiceTotalDiscount_OLTP": MONEY,
        "InvoiceFinalAmount_OLTP": MONEY,
    },
    key="ItemID_OLTP",
    partitioning=by_sale_month,
)
UNDATED_INVOICES = TableSpec(
    "QuarantineInvoice",
    {"InvoiceID_OLTP": "bigint", "reason": "string"},
    key="InvoiceID_OLTP",
)

MEMBER_DIMENSIONS = (DIM_MOVIE, DIM_CINEMA, DIM_PRODUCT)
DIMENSIONS = (DIM_DATE, *MEMBER_DIMENSIONS)
STAR_TABLES = (*DIMENSIONS, FACT)


def get_quarantine_spec(table: TableSpec) -> TableSpec:
    """Return the quarantine table spec for rows rejected from ``table``, with their reason."""
    if table not in MEMBER_DIMENSIONS:
        return UNDATED_INVOICES
    columns = table.spark_types() | {"reason": "string"}
    return TableSpec(f"Quarantine{table.name}", columns, key=table.key)
