"""Invoice anomaly detection for fraud and point-of-sale review."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    desc,
    explode,
    floor,
    hour,
    lit,
    log,
    log2,
    signum,
    struct,
    when,
)

from marquee.functions.numbers import to_money_total, zero_if_null, safe_divide
from marquee.operators.joins import lookup_join
from marquee.operators.ordered import SUM, WHOLE_TABLE
from marquee.sources.tables import Source, SourceLike, open_source
from marquee.star.purchases import valued_lines
from marquee.storage.scratch import materialize

# Maps each invoice feature to the feature it is conditioned on: 3 a.m. is normal on the web but
# not at the counter, and twenty drinks are normal with twenty tickets but not with one.
FEATURE_CONTEXTS = {
    "channel": None,
    "hour": "channel",
    "tickets": "channel",
    "products": "tickets",
    "ticket_price": "tickets",
    "discount": "channel",
    "payment": "discount",
}


def invoice_anomaly_scores(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Rank every invoice by how improbable its combination of features is, most anomalous first.

    Features are bucketed. A feature's surprisal is the negative log of the fraction of comparable
    invoices in the same bucket, and ``anomaly_score`` is the sum over all features: each additional
    point means an invoice is e times rarer. ``main_reason`` names the feature whose surprisal most
    exceeds its expected value (the entropy). Equal scores share an ``anomaly_rank``.

    Scores and ranks are computed per combination of buckets, which avoids sorting the invoices.
    """
    invoices = materialize(
        _build_invoice_profiles(open_source(spark, source)), "invoice-profiles"
    )
    profiles = materialize(invoices.groupBy("profile").count(), "profiles")
    scores = materialize(_score_profiles(profiles), "profile-scores")
    score_counts = scores.groupBy("anomaly_score").agg(F.sum("count").alias("invoices"))
    score_counts = WHOLE_TABLE.with_before(
        score_counts, "above", SUM, "invoices", [desc("anomaly_score")]
    )
    return lookup_join(
        invoices, lookup_join(scores, score_counts, "anomaly_score"), "profile"
    ).select(
        "invoice_id",
        (zero_if_null("above") + 1).alias("anomaly_rank"),
        "anomaly_score",
        "main_reason",
        *[name for name in invoices.columns if name not in ("invoice_id", "profile")],
    )


def _build_invoice_profiles(source: Source) -> DataFrame:
    def to_log2_bucket(value: Column) -> Column:
        return signum(value) * ceil(log2(F.abs(value) + 1))

    def to_ratio_bucket(ratio: Column) -> Column:
        return (
            when(ratio < 0, -1).when(ratio > 1, 11).otherwise(floor(ratio * 10 + 0.5))
        )

    header_columns = ["createdate", "channel", "totaldiscount", "totalamount"]
    discount = to_money_total("totaldiscount")
    gross_amount = col("totalamount") + discount
    line_total = to_money_total("ticket_total") + to_money_total("product_total")
    buckets = {
        "channel": col("channel"),
        "hour": floor(hour("createdate") / 2),
        "tickets": to_log2_bucket(col("ticket_count")),
        "products": to_log2_bucket(col("product_units")),
        "ticket_price": to_log2_bucket(safe_divide("ticket_total", "ticket_count")),
        "discount": to_ratio_bucket(safe_divide(discount, gross_amount)),
        "payment": when(
            zero_if_null("unvalued_lines") == 0,
            to_log2_bucket(gross_amount - line_total),
        ),
    }
    profile = struct(
        [buckets[feature].cast("string").alias(feature) for feature in FEATURE_CONTEXTS]
    )
    return (
        source.read("invoice", *header_columns, invoice_id="id")
        .join(valued_lines(source), "invoice_id", "left")
        .fillna(0, ["ticket_count", "product_units"])
        .select(
            "invoice_id",
            *header_columns,
            "ticket_count",
            "product_units",
            profile.alias("profile"),
        )
    )


def _score_profiles(profiles: DataFrame) -> DataFrame:
    features = [
        struct(
            lit(feature).alias("trait"),
            (col(f"profile.{context}") if context else lit("")).alias("context"),
            col(f"profile.{feature}").alias("band"),
        )
        for feature, context in FEATURE_CONTEXTS.items()
    ]
    cells = profiles.withColumn("cell", explode(array(features)))
    context_window = Window.partitionBy("cell.trait", "cell.context")
    surprisals = (
        cells.groupBy("cell")
        .agg(F.sum("count").alias("invoices"))
        .withColumn("share", col("invoices") / F.sum("invoices").over(context_window))
        .withColumn("surprise", -log("share"))
        .withColumn("usual", F.sum(col("share") * col("surprise")).over(context_window))
    )
    # Use decimals so that sums and ties are deterministic regardless of row order.
    decimal_type = "decimal(12,6)"
    excess_surprisal = struct(
        (col("surprise") - col("usual")).cast(decimal_type), "cell.trait"
    )
    return (
        lookup_join(cells, surprisals, "cell")
        .groupBy("profile", "count")
        .agg(
            F.sum(col("surprise").cast(decimal_type))
            .cast("double")
            .alias("anomaly_score"),
            F.max(excess_surprisal)["trait"].alias("main_reason"),
        )
    )
