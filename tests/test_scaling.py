"""Scaling tests: partition sizes stay bounded, and wide rows are not shuffled just for filtering."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import explode, lit, spark_partition_id

from marquee.jobs import JOBS
from marquee.operators import idsets
from marquee.operators.sizing import BYTES_PER_TASK_SETTING, estimate_task_count
from marquee.operators.skew import MIN_HOT_ROWS_SETTING
from marquee.plans.repair import repair_fact
from marquee.sources.tables import open_source
from marquee.star.aggregates import build_product_baskets
from marquee.star.facts import fact_sales_revenue
from marquee.star.model import FACT
from marquee.star.sales import (
    prefilter_fact_source,
    get_tickets_with_showtimes,
    partition_usage_by_invoice,
)
from marquee.storage.table import Table
from marquee.storage.warehouse import FileWarehouse
from tests.comparing import assert_same_table, collect_sorted_rows, run_job_sql

pytestmark = pytest.mark.usefixtures("together")

PARTITIONS = 2


@pytest.fixture(scope="module")
def sizing_spark(spark):
    """Return a session where even small tables can't be broadcast and need extra partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "0")
    session.conf.set("spark.sql.shuffle.partitions", str(PARTITIONS))
    session.conf.set(BYTES_PER_TASK_SETTING, "2000")
    return session


@pytest.fixture(scope="module")
def crowded_spark(sizing_spark):
    """Return a session like `sizing_spark` with a hot-key threshold of 100 rows."""
    session = sizing_spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "0")
    session.conf.set("spark.sql.shuffle.partitions", str(PARTITIONS))
    session.conf.set(BYTES_PER_TASK_SETTING, "1000")
    session.conf.set(MIN_HOT_ROWS_SETTING, "100")
    return session


@pytest.fixture(scope="module")
def crowded(make_source) -> str:
    """Create skewed sales data: half of all lines on one invoice, most tickets on one showtime."""
    line_invoices = list(enumerate([1] * 1_000 + list(range(2, 1_002))))
    quantities = [None, -1, 1, 2, 3]
    return make_source(
        invoice=[
            (n, f"2024-0{1 + n % 9}-01 12:00:00", 7, 100) for n in range(1, 1_000)
        ],
        ticket=[
            (n, 100 if n % 10 else 200, invoice_id, 50 + n % 7)
            for n, invoice_id in line_invoices
        ],
        productusage=[
            (invoice_id, 1 + n % 3, quantities[n % 5])
            for n, invoice_id in line_invoices
        ],
    )


@pytest.fixture
def fact_writes(monkeypatch) -> list[str]:
    """Capture the physical plan of each DataFrame written to the fact table."""
    plans, original_stage = [], Table.stage

    def record_and_stage(table, df, regroup=True):
        if table.path.endswith(FACT.name):
            plans.append(get_executed_plan(df))
        return original_stage(table, df, regroup)

    monkeypatch.setattr(Table, "stage", record_and_stage)
    return plans


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_partition_counts(plan: str, key_prefix: str = "") -> list[int]:
    """Return the partition count of each hash shuffle whose key starts with `key_prefix`."""
    return [
        int(count)
        for count in re.findall(rf"hashpartitioning\({key_prefix}.*, (\d+)\)", plan)
    ]


def max_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(collect_sorted_rows(df.select(spark_partition_id())))
    return max(partition_sizes.values()) / partition_sizes.total()


def assert_invoice_shuffle_scales(job_name: str, spark, source: str) -> None:
    """Assert the last invoice shuffle exceeds the session's partition count and output is correct."""
    result = JOBS[job_name](spark, source)
    assert (
        get_shuffle_partition_counts(get_executed_plan(result), "invoice_id")[0]
        > PARTITIONS
    )
    assert_same_table(result, run_job_sql(JOBS[job_name], source))


@pytest.mark.parametrize("most_masks", [1, 100])
def test_id_set_is_exact_with_and_without_bitmasks(
    sizing_spark, monkeypatch, most_masks
):
    monkeypatch.setattr(idsets, "MOST_MASKS", most_masks)
    members = [-(2**63), -64, -1, 0, 63, 63, 2**63 - 1]
    non_members = [None, -65, 1, 31, 64, 2**32]

    def create_id_df(ids):
        return sizing_spark.range(1).select(explode(lit(ids)).alias("id"))

    id_set = idsets.IdSet(create_id_df([*members, None]), "id")
    df = create_id_df(members + non_members)
    assert collect_sorted_rows(id_set.among(df, "id")) == [
        (value,) for value in members
    ]
    assert collect_sorted_rows(id_set.outside(df, "id")) == [
        (value,) for value in non_members
    ]
    assert bool(
        get_shuffle_partition_counts(get_executed_plan(id_set.among(df, "id")))
    ) == (most_masks == 1)


def test_large_fact_prefilters_incomplete_purchases(sizing_spark, awkward):
    source = open_source(sizing_spark, awkward)
    assert (
        prefilter_fact_source(source).raw("ticket").count()
        < source.raw("ticket").count()
    )
    assert_same_table(
        fact_sales_revenue(sizing_spark, source),
        run_job_sql(fact_sales_revenue, awkward),
    )


def test_repair_replaces_rows_without_a_shuffle_join(
    sizing_spark, small, folder, fact_writes
):
    warehouse = FileWarehouse(sizing_spark, folder)
    fact = fact_sales_revenue(sizing_spark, small)
    line = fact.where("ItemID_OLTP = 1 AND ProductSK = 1")
    stale = line.withColumn("ItemPrice", lit(1))
    orphan = line.drop("InvoiceID_OLTP")
    corrupted = fact.where("ItemID_OLTP > 1").union(stale).unionByName(orphan, True)
    warehouse.append(FACT, corrupted, "spoiled")

    assert collect_sorted_rows(repair_fact(sizing_spark, small, folder)) == [
        (1, 1, 1, 1, 2),
        (1, 2, 1, 1, 0),
    ]
    assert not get_shuffle_partition_counts(fact_writes[-1])
    assert_same_table(warehouse.read(FACT), run_job_sql(fact_sales_revenue, small))


def test_task_count_scales_with_input_size_unless_small_or_unknown(sizing_spark):
    assert [
        estimate_task_count(sizing_spark.range(n)) for n in (10, 2_500, 25_000)
    ] == [None, 10, 100]
    assert estimate_task_count(sizing_spark.createDataFrame([(1,)])) is None


def test_revenue_cube_scales_invoice_shuffle(sizing_spark, awkward):
    assert_invoice_shuffle_scales("ticket_revenue_cube", sizing_spark, awkward)


def test_net_revenue_scales_invoice_shuffle(sizing_spark, awkward):
    assert_invoice_shuffle_scales("net_revenue_by_item", sizing_spark, awkward)


def test_discount_allocation_scales_invoice_shuffle(sizing_spark, awkward):
    assert_invoice_shuffle_scales("discount_allocation", sizing_spark, awkward)


def test_top_products_scales_invoice_shuffle(sizing_spark, awkward):
    assert_invoice_shuffle_scales("top_products_per_cinema", sizing_spark, awkward)


def test_attach_rate_scales_invoice_shuffle(sizing_spark, awkward):
    assert_invoice_shuffle_scales("concession_attach_rate", sizing_spark, awkward)


def test_usage_partition_size_is_bounded_with_a_hot_invoice(crowded_spark, crowded):
    source = open_source(crowded_spark, crowded)
    assert (
        max_partition_fraction(
            partition_usage_by_invoice(source, source.read_whole("productusage"))
        )
        < 0.1
    )
    for job in (JOBS["discount_allocation"], JOBS["concession_attach_rate"]):
        assert_same_table(job(crowded_spark, source), run_job_sql(job, crowded))


def test_top_products_scales_invoice_shuffle_with_a_hot_invoice(crowded_spark, crowded):
    assert_invoice_shuffle_scales("top_products_per_cinema", crowded_spark, crowded)


def test_basket_partition_size_is_bounded(crowded_spark, crowded):
    source = open_source(crowded_spark, crowded)
    affinity_job = JOBS["movie_product_affinity"]
    assert max_partition_fraction(build_product_baskets(source)) < 0.2
    assert_same_table(
        affinity_job(crowded_spark, source), run_job_sql(affinity_job, crowded)
    )


def test_hot_showtime_salting_scales_with_task_count(crowded_spark, crowded):
    tickets = get_tickets_with_showtimes(open_source(crowded_spark, crowded))
    assert max_partition_fraction(tickets) < 0.2
    assert collect_sorted_rows(tickets, "ticket_id") == [(n,) for n in range(2_000)]
