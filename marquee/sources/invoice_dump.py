"""Ingest invoices from offline POS terminals as text lines: ``id,createdate,discount,amount``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, size, split, trim, when

from marquee.functions.numbers import MONEY
from marquee.operators.frames import union_all
from marquee.sources.schemas import ID, TIME
from marquee.sources.tables import SourceLike, open_source
from marquee.storage.scratch import materialize, new_scratch_path
from marquee.storage.snapshot import Snapshot

# Accepted field formats. Year 0000 is invalid.
ID_PATTERN = r"[0-9]{1,18}"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?"
AMOUNT_PATTERN = r"(-?[0-9]{1,8}(\.[0-9]{1,2})?)?"

FIELD_TYPES = {
    "invoice_id": ID,
    "createdate": TIME,
    "totaldiscount": MONEY,
    "totalamount": MONEY,
}


def parse_invoice_lines(lines: DataFrame) -> DataFrame:
    """Parse ``raw_line`` into ``status`` and four typed fields, which are null for invalid lines.

    The status is ``ok`` or the first failed check: ``fields``, ``id``, ``date`` or ``amount``.
    Spaces around a field are ignored, and an empty amount is null.
    """
    tokens = col("_pieces")
    trimmed = {name: trim(get(tokens, index)) for index, name in enumerate(FIELD_TYPES)}
    typed = {
        name: trimmed[name].try_cast(data_type)
        for name, data_type in FIELD_TYPES.items()
    }

    def matches(name: str, pattern: str):
        return trimmed[name].rlike(rf"\A{pattern}\z")

    amounts_valid = matches("totaldiscount", AMOUNT_PATTERN) & matches(
        "totalamount", AMOUNT_PATTERN
    )
    status = (
        when(tokens.isNull() | (size(tokens) != len(FIELD_TYPES)), "fields")
        .when(~matches("invoice_id", ID_PATTERN), "id")
        .when(
            ~matches("createdate", DATE_PATTERN) | typed["createdate"].isNull(), "date"
        )
        .when(~amounts_valid, "amount")
        .otherwise("ok")
    )
    return (
        lines.withColumn("_pieces", split("raw_line", ",", len(FIELD_TYPES) + 1))
        .withColumn("status", status)
        .withColumns(
            {name: when(col("status") == "ok", v) for name, v in typed.items()}
        )
        .drop("_pieces")
    )


def invoice_dump_ingest(
    spark: SparkSession, source: SourceLike, output: str | None = None
) -> DataFrame:
    """Write valid lines to a typed ``invoice`` table and quarantine the rest with their raw text.

    ``output`` is written as a snapshot that other jobs can use as a source. Returns every line's
    status and values, read back from the two tables. Invalid lines never fail the job.
    """
    lines = parse_invoice_lines(open_source(spark, source).read_whole("invoice_dump"))
    is_valid = col("status") == "ok"
    lines = materialize(
        lines.withColumn("raw_line", when(~is_valid, col("raw_line"))), "dump"
    )
    valid = lines.where(is_valid).select(*FIELD_TYPES, "line_id")
    written = Snapshot(spark, output or new_scratch_path(spark, "invoice-dump")).write(
        {
            "invoice": valid.withColumnRenamed("invoice_id", "id"),
            "quarantine": lines.where(~is_valid).select(
                "line_id", "status", "raw_line"
            ),
        }
    )
    valid = written["invoice"].withColumns(
        {"invoice_id": col("id"), "status": lit("ok")}
    )
    return union_all([valid, written["quarantine"]]).select(
        "line_id", "status", *FIELD_TYPES
    )
