"""Customer propensity, retention and segmentation models."""

from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    floor,
    hour,
    isnotnull,
    least,
    lit,
    log,
    log1p,
    when,
)

from marquee.functions.nulls import all_not_null
from marquee.functions.wallclock import MINUTE, day_of, elapsed, timestamp_literal
from marquee.models.fitting import (
    FeatureColumns,
    save_and_transform,
    as_categories,
    fit_and_score,
    logistic,
    get_primary_genres,
)
from marquee.operators.joins import lookup_join
from marquee.sources.tables import Source, SourceLike, open_source
from marquee.star.aggregates import compute_customer_rfm
from marquee.star.sales import get_dated_invoices
from marquee.storage.scratch import materialize

LARGE_PARTY = 8
LOOKBACK_WINDOWS_DAYS = (30, 90, 180)
MAX_CLUSTERING_ATTEMPTS = 10


def concession_propensity_model(
    spark: SparkSession,
    source: SourceLike,
    output: str | None = None,
    cutoff: str = "2024-10-01",
) -> DataFrame:
    """Predict the probability that each ticket invoice on or after ``cutoff`` includes products.

    Trains a logistic regression on earlier invoices and saves it to ``output``. Features are those
    available at checkout after ticket selection: channel, party size, genre, hour, lead time and
    whether the customer is known. Invoice totals are not read, to avoid target leakage.
    """
    source = open_source(spark, source)
    showtimes = source.read("showtime", "movie_id", "start_time", showtime_id="id")
    shows = lookup_join(showtimes, get_primary_genres(source), "movie_id", "left")
    tickets = source.read("ticket", "invoice_id", "showtime_id")
    tickets_per_invoice = tickets.groupBy("invoice_id").agg(
        count("*").alias("tickets"), F.min("showtime_id").alias("showtime_id")
    )
    positives = (
        source.read("productusage", "invoice_id").distinct().withColumn("label", lit(1))
    )
    invoices = (
        get_dated_invoices(source, "channel", "customer_id")
        .join(tickets_per_invoice, "invoice_id")
        .join(positives, "invoice_id", "left")
        .fillna(0, ["label"])
    )
    categorical_cols = {
        "sales_channel": col("channel"),
        "party": least("tickets", lit(LARGE_PARTY)),
        "main_genre": col("genre"),
        "hour": hour("createdate"),
        "lead": floor(log(4.0, elapsed("createdate", "start_time", MINUTE))),
        "is_known": isnotnull("customer_id"),
    }
    checkouts = materialize(
        lookup_join(invoices, shows, "showtime_id", "left", skewed_like=tickets)
        .withColumns(as_categories(categorical_cols))
        .select("invoice_id", "createdate", "label", *categorical_cols),
        "checkouts",
    )
    is_train = col("createdate") < timestamp_literal(cutoff)
    scored = fit_and_score(
        checkouts.where(is_train),
        checkouts.where(~is_train),
        FeatureColumns(categorical_cols),
        logistic,
        output,
    )
    return scored.selectExpr(
        "invoice_id", "label = 1 AS bought", "expected AS probability"
    )


def customer_return_model(
    spark: SparkSession,
    source: SourceLike,
    output: str | None = None,
    cutoff: str = "2024-10-01",
    days: int = 90,
) -> DataFrame:
    """Predict the probability that each customer known before ``cutoff`` buys in the next ``days``.

    Trains a logistic regression and saves it to ``output``. Training features and labels are built
    one period earlier, so no data from the cutoff onward leaks into the predictions.
    """
    source = open_source(spark, source)
    horizon = timedelta(days)
    as_of = date.fromisoformat(cutoff)
    train_df = _build_customer_features(source, as_of - horizon, horizon)
    scoring_df = _build_customer_features(source, as_of, horizon)
    features = FeatureColumns(
        numbers=[name for name in train_df.columns if name.startswith("log_")]
    )
    return fit_and_score(train_df, scoring_df, features, logistic, output).selectExpr(
        "customer_id",
        "prior_invoices",
        "label = 1 AS returned",
        "expected AS probability",
    )


def customer_segments(
    spark: SparkSession,
    source: SourceLike,
    output: str | None = None,
    segments: int = 5,
) -> DataFrame:
    """Cluster known customers on standardised, log-transformed recency, frequency and spend (RFM).

    The scaling stages and k-means model are saved to ``output`` as one ``PipelineModel``, which
    assigns a ``segment`` to any rows with ``recency_days``, ``invoice_count`` and ``spend``.
    """
    customers = compute_customer_rfm(open_source(spark, source))
    if customers.isEmpty():
        return customers.withColumn("segment", lit(0))
    rfm_cols = ["recency_days", "invoice_count", "spend"]
    log_exprs = ", ".join(
        f"log1p(greatest({name}, 0)) AS log_{name}" for name in rfm_cols
    )
    scaler = Pipeline(
        stages=[
            SQLTransformer(statement=f"SELECT *, {log_exprs} FROM __THIS__"),
            VectorAssembler(
                inputCols=[f"log_{name}" for name in rfm_cols], outputCol="point"
            ),
            StandardScaler(inputCol="point", outputCol="features", withMean=True),
        ]
    ).fit(customers)
    model = PipelineModel(
        [*scaler.stages, _fit_kmeans(scaler.transform(customers), segments)]
    )
    return save_and_transform(model, customers, output).select(
        *customers.columns, "segment"
    )


def _build_customer_features(
    source: Source, as_of: date, horizon: timedelta
) -> DataFrame:
    """Build features from history before ``as_of``; ``label`` marks a purchase in the horizon."""
    age_days = datediff(lit(as_of), day_of("createdate"))
    prior_age_days = when(age_days > 0, age_days)
    return (
        get_dated_invoices(source, "customer_id")
        .where(
            all_not_null("customer_id")
            & (col("createdate") < timestamp_literal(str(as_of + horizon)))
        )
        .groupBy("customer_id")
        .agg(
            count(prior_age_days).alias("prior_invoices"),
            F.max(age_days <= 0).cast("int").alias("label"),
            log(F.min(prior_age_days)).alias("log_recency"),
            log(F.max(prior_age_days)).alias("log_tenure"),
            log(count(prior_age_days)).alias("log_invoices"),
            *[
                log1p(count_if(prior_age_days <= lookback)).alias(
                    f"log_last_{lookback}_days"
                )
                for lookback in LOOKBACK_WINDOWS_DAYS
            ],
        )
        .where(col("prior_invoices") > 0)
    )


def _fit_kmeans(df: DataFrame, k: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed and more init steps if a cluster is empty (rare)."""
    for attempt in range(MAX_CLUSTERING_ATTEMPTS):
        model = KMeans(
            k=k,
            predictionCol="segment",
            seed=attempt,
            initSteps=2 + attempt,
            tol=0.01,
            maxIter=100,
        ).fit(df)
        num_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
        if (
            num_nonempty == k
            or df.select("features").distinct().count() == num_nonempty
        ):
            return model
    raise RuntimeError(
        f"k-means left a cluster empty in each of {MAX_CLUSTERING_ATTEMPTS} starts"
    )
