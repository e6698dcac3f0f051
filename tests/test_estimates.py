"""Test that sketch-based reports stay within their documented error bounds."""

import pytest

from marquee.reports.estimates import (
    QUANTILES,
    VOLUME_COLUMNS,
    approx_distinct_audience,
    approx_heavy_hitters,
    approx_invoice_quantiles,
)
from tests.comparing import query_rows

pytestmark = pytest.mark.usefixtures("together")


def test_audience_estimates(spark, any_source):
    expected = query_rows(
        any_source,
        """SELECT cinema_id, date_trunc('month', createdate)::DATE AS m, count(*),
                  count(DISTINCT customer_id)
           FROM sold_tickets WHERE customer_id IS NOT NULL
           GROUP BY CUBE (cinema_id, m) HAVING count(*) > 0""",
    )
    estimates = {
        row[:3]: row[3] for row in approx_distinct_audience(spark, any_source).collect()
    }
    assert set(estimates) == {row[:3] for row in expected}
    for *group, customer_count in expected:
        assert estimates[tuple(group)] == pytest.approx(customer_count, rel=0.04, abs=1)


def test_quantile_estimates(spark, any_source):
    expected = query_rows(
        any_source,
        """SELECT date_trunc('month', createdate)::DATE, channel, list_sort(list(totalamount))
           FROM invoice WHERE createdate IS NOT NULL AND totalamount IS NOT NULL GROUP BY ALL""",
    )
    estimates = {
        row[:2]: row for row in approx_invoice_quantiles(spark, any_source).collect()
    }
    assert len(estimates) == len(expected)
    for month, channel, amounts in expected:
        row, n = estimates[month, channel], len(amounts)
        assert (row.invoice_count, row.min_amount, row.max_amount) == (
            n,
            amounts[0],
            amounts[-1],
        )
        assert row.p50 <= row.p90 <= row.p99
        for name, quantile in QUANTILES.items():
            within_tolerance = [
                a
                for rank, a in enumerate(amounts, 1)
                if abs(rank - quantile * n) <= 0.002 * n + 1
            ]
            assert row[name] in within_tolerance


def test_heavy_hitters(spark, any_source):
    estimates = approx_heavy_hitters(spark, any_source).collect()
    for name in VOLUME_COLUMNS:
        table, column = name.split(".")
        sql = f"SELECT {column}, count(*) FROM {table} WHERE {column} IS NOT NULL GROUP BY 1"
        counts = dict(query_rows(any_source, sql))
        total = sum(counts.values())
        rows = [row for row in estimates if row.source_column == name]
        assert {row.key_value for row in rows} >= {
            k for k, n in counts.items() if n >= total / 100
        }
        for row in rows:
            assert row.total_rows == total
            assert counts[row.key_value] >= total / 200
            assert abs(row.estimated_rows - counts[row.key_value]) <= total / 200
