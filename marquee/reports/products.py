"""Concession reports: attach rate, top products, ABC classification and movie affinity."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_set,
    count,
    desc,
    explode,
    greatest,
    isnull,
    lit,
    min_by,
    when,
)

from marquee.functions.nulls import all_not_null
from marquee.functions.numbers import (
    to_money_total,
    money_sum,
    zero_if_null,
    safe_divide,
)
from marquee.functions.wallclock import period_start
from marquee.operators.joins import lookup_join
from marquee.operators.ordered import SUM, WHOLE_TABLE
from marquee.operators.ranking import top_per_group
from marquee.sources.tables import SourceLike, open_source
from marquee.star.aggregates import build_product_baskets
from marquee.star.sales import (
    partition_lines_by_invoice,
    get_product_lines,
    get_sold_tickets,
    partition_usage_by_invoice,
)


def concession_attach_rate(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the concession attach rate and spend per ticket by cinema and month.

    The attach rate is the share of ticket invoices that include products. Each invoice is
    attributed to the cinema of its first ticket to avoid double counting.
    """
    source = open_source(spark, source)
    invoices = (
        get_sold_tickets(source)
        .groupBy("invoice_id")
        .agg(
            min_by("cinema_id", "ticket_id").alias("cinema_id"),
            period_start(F.min("createdate"), "month").alias("month_start"),
            count("*").alias("tickets"),
        )
    )
    product_spend = (
        partition_usage_by_invoice(
            source, get_product_lines(source, "quantity", price="price")
        )
        .groupBy("invoice_id")
        .agg(money_sum(col("quantity") * col("price")).alias("spend"))
    )
    return (
        invoices.join(product_spend, "invoice_id", "left")
        .groupBy("cinema_id", "month_start")
        .agg(
            count("*").alias("invoice_count"),
            F.sum("tickets").alias("ticket_count"),
            count("spend").alias("attached_count"),
            safe_divide(count("spend"), count("*")).alias("attach_rate"),
            money_sum("spend").alias("product_revenue"),
            safe_divide(money_sum("spend"), F.sum("tickets")).alias("spend_per_ticket"),
        )
    )


def top_products_per_cinema(
    spark: SparkSession, source: SourceLike, top: int = 5
) -> DataFrame:
    """Return the top products per cinema and quarter, ranked by number of ticket invoices.

    Each invoice counts once, so party size, quantity and duplicate lines do not affect the rank.
    """
    source = open_source(spark, source)
    group_keys = ["cinema_id", "quarter_start"]
    tickets = get_sold_tickets(source).withColumn(
        "quarter_start", period_start("createdate", "quarter")
    )
    invoice_counts = (
        partition_lines_by_invoice(
            source, "ticket", tickets.select("invoice_id", *group_keys)
        )
        .distinct()
        .join(build_product_baskets(source), "invoice_id")
        .select(*group_keys, explode("products").alias("product_id"))
        .groupBy(*group_keys, "product_id")
        .agg(count("*").alias("invoice_count"))
    )
    order_by = [desc("invoice_count"), "product_id"]
    top_products = top_per_group(
        invoice_counts, group_keys, order_by, top, "product_rank"
    )
    product_names = source.read("product", product_id="id", product_name="name")
    return lookup_join(top_products, product_names, "product_id").select(
        *group_keys, "product_rank", "product_id", "product_name", "invoice_count"
    )


def product_abc_classes(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Classify products by cumulative revenue: A for the first 80%, B up to 95%, C for the rest.

    Products with no invoice lines are ``unsold``; those with lines but no positive revenue are
    ``no_revenue``.
    """
    source = open_source(spark, source)
    usage = source.read("productusage", "invoice_id", "product_id", "quantity")
    sales = (
        lookup_join(
            usage, source.read("invoice", invoice_id="id"), "invoice_id", "semi"
        )
        .groupBy("product_id")
        .agg(count("*").alias("line_count"), F.sum("quantity").alias("units"))
    )
    products = (
        source.read("product", "price", product_id="id")
        .join(sales, "product_id", "left")
        .select(
            "product_id",
            zero_if_null("line_count").alias("line_count"),
            zero_if_null("units").alias("units"),
            to_money_total(col("units") * col("price")).alias("revenue"),
        )
    )
    nonnegative_revenue = greatest("revenue", lit(0))
    order_by = [desc("revenue"), "product_id"]
    products = WHOLE_TABLE.with_before(
        products, "ahead", SUM, nonnegative_revenue, order_by
    )
    products = WHOLE_TABLE.with_totals(products, total=nonnegative_revenue)
    abc_class = (
        when(col("line_count") == 0, "unsold")
        .when(nonnegative_revenue == 0, "no_revenue")
        .when(to_money_total("ahead") * 100 < col("total") * 80, "A")
        .when(to_money_total("ahead") * 100 < col("total") * 95, "B")
        .otherwise("C")
    )
    return products.withColumn("abc_class", abc_class).drop("ahead", "total")


def movie_product_affinity(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the lift of each movie-product pair among invoices with both tickets and products."""
    source = open_source(spark, source)
    tickets_by_invoice = get_sold_tickets(source).groupBy("invoice_id")
    invoice_movies = tickets_by_invoice.agg(collect_set("movie_id").alias("movies"))

    def explode_with_wildcard(array_col: str) -> Column:
        # Null acts as a wildcard, so marginal totals are computed in the same pass as pair counts.
        return explode(array_append(array_col, lit(None).cast("bigint")))

    def marginal_total(count_col: str, partition_col: str, wildcard_col: str) -> Column:
        return F.max(when(isnull(wildcard_col), col(count_col))).over(
            Window.partitionBy(partition_col)
        )

    pair_counts = (
        invoice_movies.join(build_product_baskets(source), "invoice_id")
        .select(explode_with_wildcard("movies").alias("movie_id"), "products")
        .select("movie_id", explode_with_wildcard("products").alias("product_id"))
        .groupBy("movie_id", "product_id")
        .agg(count("*").alias("pair_invoices"))
        .withColumn(
            "movie_invoices", marginal_total("pair_invoices", "movie_id", "product_id")
        )
        .withColumn(
            "product_invoices",
            marginal_total("pair_invoices", "product_id", "movie_id"),
        )
        .withColumn(
            "all_invoices", marginal_total("movie_invoices", "product_id", "movie_id")
        )
        .where(all_not_null("movie_id", "product_id"))
    )
    lift = safe_divide("pair_invoices", "movie_invoices") / safe_divide(
        "product_invoices", "all_invoices"
    )
    return pair_counts.withColumn("lift", lift).drop("all_invoices")
