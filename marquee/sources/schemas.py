"""Read schemas for the ticketing system's source tables."""

from collections.abc import Mapping

from marquee.functions.numbers import MONEY

ID = "bigint"
TIME = "timestamp_ntz"

SOURCE_COLUMNS = {
    "ticket": {
        "id": ID,
        "showtime_id": ID,
        "invoice_id": ID,
        "price": MONEY,
        "seat": "string",
    },
    "showtime": {"id": ID, "movie_id": ID, "room_id": ID, "start_time": TIME},
    "movie": {"id": ID, "title": "string", "genre": "string", "release_date": "date"},
    "room": {"id": ID, "cinema_id": ID, "name": "string", "seat_count": "int"},
    "cinema": {"id": ID, "name": "string", "city": "string"},
    "invoice": {
        "id": ID,
        "createdate": TIME,
        "totaldiscount": MONEY,
        "totalamount": MONEY,
        "customer_id": ID,
        "channel": "string",
        "posted_at": TIME,
        "note": "string",
    },
    "product": {"id": ID, "name": "string", "price": MONEY},
    "productusage": {"invoice_id": ID, "product_id": ID, "quantity": "int"},
    "invoice_changes": {
        "change_id": ID,
        "invoice_id": ID,
        "op": "string",
        "changed_at": TIME,
        "createdate": TIME,
        "totaldiscount": MONEY,
        "totalamount": MONEY,
    },
    "movie_changes": {
        "change_id": ID,
        "movie_id": ID,
        "op": "string",
        "changed_at": TIME,
        "title": "string",
        "genre": "string",
    },
    "invoice_dump": {"line_id": ID, "raw_line": "string"},
    "movie_runtime": {"movie_id": ID, "runtime_minutes": "int"},
}

# The eight tables in an extract, with the columns required to build the star schema.
STAR_INPUTS = {
    "ticket": ("id", "showtime_id", "invoice_id", "price"),
    "showtime": ("id", "movie_id", "room_id"),
    "movie": ("id", "title", "genre"),
    "room": ("id", "cinema_id"),
    "cinema": ("id", "name"),
    "invoice": ("id", "createdate", "totaldiscount", "totalamount"),
    "product": ("id", "name"),
    "productusage": ("invoice_id", "product_id"),
}

# Invoice line item tables. Together with the invoice header, they record a purchase.
LINE_TABLES = ("ticket", "productusage")
PURCHASE_TABLES = ("invoice", *LINE_TABLES)

# Read order for a live source: each table is read after all tables that depend on its rows.
READ_STAGES = (
    ("invoice",),
    LINE_TABLES,
    ("showtime", "product"),
    ("movie", "room"),
    ("cinema",),
)

# The change log's op code for deletes, and the invoice columns set by all other ops.
DELETE_OP = "D"
INVOICE_VALUE_COLUMNS = ("createdate", "totaldiscount", "totalamount")


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
