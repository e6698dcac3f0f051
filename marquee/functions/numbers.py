"""Exact money totals and arithmetic that behaves the same with ANSI mode on or off."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    try_divide,
)

MONEY = "decimal(10,2)"
MONEY_TOTAL = "decimal(38,2)"
INTEGER_TOTAL = "decimal(38,0)"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def to_money_total(amount: Column | str) -> Column:
    """Cast an amount to ``MONEY_TOTAL``, treating null as 0."""
    return coalesce(amount, lit(0)).cast(MONEY_TOTAL)


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of the non-null amounts, or 0 if there are none."""
    return to_money_total(F.sum(as_column(amount).cast(MONEY_TOTAL)))


def integer_sum(number: Column | str) -> Column:
    """Sum ids or keys as exact decimals to avoid bigint overflow; return 0 if there are none."""
    return coalesce(F.sum(as_column(number).cast(INTEGER_TOTAL)), lit(0)).cast(
        INTEGER_TOTAL
    )


def zero_if_null(count: Column | str) -> Column:
    """Cast a count to bigint, treating null as 0."""
    return coalesce(count, lit(0)).cast("bigint")


def count_sum(count: Column | str) -> Column:
    """Return the sum of partial counts, or 0 if there are none."""
    return zero_if_null(F.sum(count))


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Return ``dividend / divisor`` as a double, or null if ``divisor`` is 0 or null."""
    return try_divide(
        as_column(dividend).cast("double"), as_column(divisor).cast("double")
    )


def floor_div(dividend: Column | str, divisor: Column | int) -> Column:
    """Perform exact floor division by a positive divisor, returning a bigint."""
    dividend = as_column(dividend)
    divisor = lit(divisor)
    return call_function("div", dividend - pmod(dividend, divisor), divisor)


def to_cents(amount: Column | str) -> Column:
    """Convert an amount to integer cents."""
    return (as_column(amount) * 100).cast("bigint")


def from_cents(cents: Column | str, money_type: str = MONEY) -> Column:
    """Convert integer cents to a decimal amount."""
    return (as_column(cents).cast("decimal(20,0)") * expr("0.01")).cast(money_type)
