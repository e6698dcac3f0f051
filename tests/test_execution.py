"""Tests for job execution: scans, shuffles, broadcasts and recovery from task failures."""

import re

import pytest
from marquee.reports.takings import revenue_calendar_rollup
from marquee.sources.tables import open_source
from marquee.star.facts import fact_sales_revenue
from marquee.star.sales import get_sold_tickets


@pytest.fixture(scope="module")
def large_spark(spark):
    """Return a session where only lookup tables fit the broadcast threshold, as at full scale."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "22000")
    return session


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_fact_shuffles_each_large_table_once_per_key(large_spark, data, plan_of):
    plan = plan_of(fact_sales_revenue(large_spark, data("sf0.01")))
    shuffle_keys = re.findall(r"hashpartitioning\((\w+)#", plan)
    assert sorted(shuffle_keys) == ["invoice_id"] * 3 + ["showtime_id"] * 2
    assert "Python" not in plan
    assert not re.search(r"ReadSchema: .*\b(note|seat|title|name|quantity):", plan)


def test_only_skewed_join_is_salted(large_spark, data, plan_of):
    plan = plan_of(fact_sales_revenue(large_spark, data("sf0.1")))
    assert (
        re.findall(r"hashpartitioning\((\w+)#\w+, _\w*salt", plan)
        == ["showtime_id"] * 2
    )


def test_salted_join_preserves_predicate_pushdown_and_column_pruning(
    large_spark, data, plan_of
):
    tickets_df = get_sold_tickets(open_source(large_spark, data("sf0.1")), "seat")
    plan = plan_of(tickets_df.where("seat IS NOT NULL").groupBy("cinema_id").count())
    assert "_salt" in plan
    ((filters, schema),) = re.findall(
        r"PushedFilters: (.*)\nReadSchema: (.*\bseat:.*)", plan
    )
    assert all(
        f"IsNotNull({name})" in filters
        for name in ("seat", "showtime_id", "invoice_id")
    )
    assert re.findall(r"(\w+):", schema) == ["id", "showtime_id", "invoice_id", "seat"]


def test_rebuild_from_same_source_triggers_no_spark_jobs(large_spark, data):
    source = open_source(large_spark, data("sf0.1"))
    sc = large_spark.sparkContext
    for job_group in ("first", "second"):
        sc.setJobGroup(job_group, "building the fact")
        fact_sales_revenue(large_spark, source)
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert sc.statusTracker().getJobIdsForGroup("first")
    assert not sc.statusTracker().getJobIdsForGroup("second")


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small, plan_of):
    plan = plan_of(revenue_calendar_rollup(spark, small))
    assert "PushedFilters: [IsNotNull(createdate)]" in plan
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", schema) == [
        "createdate",
        "totaldiscount",
        "totalamount",
    ]
