"""Model tests: holdout accuracy, recovery of simulated effects, data leakage and edge cases."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col

from marquee.functions.wallclock import timestamp_literal
from marquee.models.anomalies import invoice_anomaly_scores
from marquee.models.customers import (
    concession_propensity_model,
    customer_return_model,
    customer_segments,
)
from marquee.models.demand import showtime_demand_model
from marquee.models.forecast import cinema_ticket_forecast
from marquee.models.pricing import Z_SCORE_95, ticket_price_elasticity
from marquee.models.recommendations import movie_recommendations
from marquee.sources.tables import open_source
from tests.comparing import (
    assert_same_rows,
    query_rows,
    query_pandas,
    collect_sorted_rows,
)

pytestmark = pytest.mark.usefixtures("together")


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def is_large(source: str) -> bool:
    return source.endswith("sf0.1")


def assert_same_predictions(
    left_df, right_df, keys: list[str], prediction_col: str
) -> None:
    left, right = (
        collect_sorted_rows(df, *keys, prediction_col) for df in (left_df, right_df)
    )
    assert left and [row[:-1] for row in left] == [row[:-1] for row in right]
    assert [row[-1] for row in left] == pytest.approx(
        [row[-1] for row in right], rel=1e-6
    )


def test_showtime_demand(spark, any_source):
    shows = query_pandas(
        any_source,
        """SELECT s.id, start_time < '2024-10-01' AS past, count(t.id) AS sold
           FROM showtime s JOIN movie m ON m.id = movie_id JOIN room r ON r.id = room_id
           LEFT JOIN ticket t ON showtime_id = s.id AND seat IS NOT NULL AND invoice_id IS NOT NULL
           WHERE start_time IS NOT NULL GROUP BY ALL ORDER BY 1""",
    )
    result = (
        showtime_demand_model(spark, any_source).toPandas().sort_values("showtime_id")
    )
    assert (
        result.iloc[:, :2].values.tolist()
        == shows[~shows.past][["id", "sold"]].values.tolist()
    )
    assert result.predicted_tickets.between(0, 1e9).all()
    if is_large(any_source):
        mae = (result.predicted_tickets - result.actual_tickets).abs().mean()
        assert (
            mae
            <= 0.85
            * (shows[shows.past].sold.mean() - result.actual_tickets).abs().mean()
        )


def test_showtime_demand_has_no_target_leakage(spark, data):
    source = open_source(spark, data("sf0.01"))
    history = source.read("showtime", "start_time", showtime_id="id")
    history = history.where(col("start_time") < timestamp_literal("2024-10-01"))
    filtered_source = source.replacing(
        ticket=source.read_whole("ticket").join(history, "showtime_id", "semi")
    )
    runs = [
        showtime_demand_model(spark, tables) for tables in (source, filtered_source)
    ]
    assert_same_predictions(*runs, ["showtime_id"], "predicted_tickets")


def test_demand_model_is_robust_to_an_outlier_showtime(spark, make_source):
    shows = [(n, 1, 10, "2024-05-01 20:00:00") for n in range(100)] + [
        (100, 1, 10, "2024-10-02")
    ]
    sales = [*range(100)] * 10 + [0] * 10_000
    tickets = [(n, show, 1, 50, "A1") for n, show in enumerate(sales)]
    result = showtime_demand_model(spark, make_source(showtime=shows, ticket=tickets))
    assert result.first().predicted_tickets == pytest.approx(10, abs=1)


@pytest.mark.parametrize("has_history", [True, False])
@pytest.mark.parametrize(
    "job", [showtime_demand_model, concession_propensity_model, customer_return_model]
)
def test_constant_model_is_saved_and_used(spark, make_source, folder, job, has_history):
    days = ["2024-05-01", "2024-08-01", "2024-11-01"]
    if not has_history:
        days = days[1:] if job is customer_return_model else days[2:]
    source = make_source(
        invoice=[(n, day, 0, 50, 1) for n, day in enumerate(days)],
        showtime=[(n, 1, 10, day) for n, day in enumerate(days)],
        ticket=[(n, n, n, 50, "A1") for n in range(3)],
        productusage=[(n, 1) for n in range(3)],
    )
    (row,) = job(spark, source, folder).collect()
    assert row[-1] == pytest.approx(float(has_history))
    prediction = PipelineModel.load(folder).transform(spark.range(1)).first().prediction
    assert (
        math.expm1(prediction) if job is showtime_demand_model else prediction
    ) == pytest.approx(row[-1])


def test_concession_propensity(spark, any_source):
    result = concession_propensity_model(spark, any_source)
    assert collect_sorted_rows(result, "invoice_id", "bought") == query_rows(
        any_source,
        """SELECT id, EXISTS (FROM productusage WHERE invoice_id = i.id) FROM invoice i
           WHERE createdate >= '2024-10-01' AND id IN (SELECT invoice_id FROM ticket) ORDER BY 1""",
    )
    result = result.toPandas()
    assert result.probability.between(0, 1).all()
    if is_large(any_source):
        assert area_under_curve(result.bought, result.probability) >= 0.68


def test_concession_propensity_has_no_leakage_from_totals_or_holdout_products(
    spark, data
):
    source = open_source(spark, data("sf0.01"))
    invoices = source.read_whole("invoice").drop("totalamount", "totaldiscount")
    history = invoices.where(
        col("createdate") < timestamp_literal("2024-10-01")
    ).selectExpr("id AS invoice_id")
    usage = source.read_whole("productusage").join(history, "invoice_id", "semi")
    filtered_source = source.replacing(invoice=invoices, productusage=usage)
    runs = [
        concession_propensity_model(spark, tables)
        for tables in (source, filtered_source)
    ]
    assert_same_predictions(*runs, ["invoice_id"], "probability")


def test_customer_return(spark, any_source):
    result = customer_return_model(spark, any_source)
    assert collect_sorted_rows(result.drop("probability")) == query_rows(
        any_source,
        """SELECT customer_id, count(*) FILTER (createdate < '2024-10-01') AS prior,
                  bool_or(createdate::DATE BETWEEN '2024-10-01' AND '2024-12-29')
           FROM invoice WHERE customer_id IS NOT NULL GROUP BY 1 HAVING prior > 0 ORDER BY 1""",
    )
    result = result.toPandas()
    assert result.probability.between(0, 1).all()
    if is_large(any_source):
        assert area_under_curve(result.returned, result.probability) >= 0.85
        assert result.probability.mean() == pytest.approx(
            result.returned.mean(), abs=0.1
        )


def test_ticket_forecast(spark, any_source):
    result = cinema_ticket_forecast(spark, any_source)
    expected = query_rows(
        any_source,
        """SELECT cinema_id, DATE '2024-11-04' + ahead::INT AS d,
                  count(*) FILTER (createdate::DATE = d),
                  count(*) FILTER (createdate::DATE BETWEEN '2024-10-07' AND '2024-11-03') / 28
           FROM sold_tickets, range(28) days(ahead)
           GROUP BY 1, 2 HAVING min(createdate) < '2024-11-04' ORDER BY 1, 2""",
    )
    actual = collect_sorted_rows(result)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert all(0 <= row[3] < math.inf for row in actual)
    if is_large(any_source):
        model_sse, baseline_sse = (
            sum((row[2] - row[3]) ** 2 for row in rows) for rows in (actual, expected)
        )
        assert model_sse < baseline_sse


@pytest.mark.parametrize(
    ("job", "cutoff", "keys", "prediction"),
    [
        (customer_return_model, "2024-10-01", ["customer_id"], "probability"),
        (
            cinema_ticket_forecast,
            "2024-11-04",
            ["cinema_id", "sale_date"],
            "forecast_tickets",
        ),
    ],
)
def test_invoices_after_cutoff_do_not_affect_predictions(
    spark, data, job, cutoff, keys, prediction
):
    source = open_source(spark, data("sf0.01"))
    history = source.read_whole("invoice").where(
        col("createdate") < timestamp_literal(cutoff)
    )
    runs = [
        job(spark, tables) for tables in (source, source.replacing(invoice=history))
    ]
    assert_same_predictions(*runs, keys, prediction)


def test_segments(spark, any_source, folder):
    result = customer_segments(spark, any_source, folder)
    assert collect_sorted_rows(result.drop("segment")) == query_rows(
        any_source, "FROM customer_totals ORDER BY 1"
    )
    if result.isEmpty():
        return
    predictions = PipelineModel.load(folder).transform(result.drop("segment"))
    assert_same_rows(predictions.select(result.columns), result)

    result = result.toPandas()
    features = np.log1p(
        result[["recency_days", "invoice_count", "spend"]].astype(float).clip(0)
    )
    features = ((features - features.mean()) / features.std(ddof=0)).fillna(0)
    centroids = features.groupby(result.segment).mean()
    sq_distances = ((features.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(result)), result.segment]
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert assigned_sq_distances.sum() <= 0.45 * (features.values**2).sum()


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_each_rare_customer_profile_gets_a_segment(spark, make_source, kinds):
    invoices = [
        (n, "2024-01-01 12:00:00", 0, 10 ** (n if n < kinds else 0), n)
        for n in range(500)
    ]
    segments = customer_segments(spark, make_source(invoice=invoices)).select("segment")
    assert segments.distinct().count() == kinds


def test_recommendations(spark, any_source):
    interactions = query_pandas(
        any_source,
        """SELECT customer_id, movie_id,
                  count(*) OVER mine >= 3
                  AND rank() OVER (mine ORDER BY min(createdate) DESC, movie_id DESC) = 1 AS held
           FROM sold_tickets WHERE customer_id IS NOT NULL GROUP BY 1, 2
           WINDOW mine AS (PARTITION BY customer_id)""",
    )
    seen = (
        interactions[~interactions.held]
        .groupby("customer_id")
        .movie_id.agg(set)
        .to_dict()
    )
    popular = list(interactions[~interactions.held].movie_id.value_counts().index)
    recs_by_customer = {customer: [] for customer in seen}
    for customer, *rec in collect_sorted_rows(movie_recommendations(spark, any_source)):
        recs_by_customer[customer].append(rec)

    for customer, recs in recs_by_customer.items():
        ranks, movies, scores = zip(*recs) if recs else ((), (), ())
        eligible = set(popular) - seen[customer]
        assert ranks == tuple(range(1, min(10, len(eligible)) + 1))
        assert len(eligible & set(movies)) == len(movies)
        assert list(scores) == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )
    if is_large(any_source):
        holdout = list(
            interactions[interactions.held][["customer_id", "movie_id"]].itertuples(
                index=False
            )
        )
        model_hits = sum(
            movie in [rec[1] for rec in recs_by_customer[c]] for c, movie in holdout
        )
        baseline_hits = sum(
            movie in [m for m in popular if m not in seen[c]][:10]
            for c, movie in holdout
        )
        assert model_hits > 2 * baseline_hits


def test_top_k_recommendation_scores_match_full_ranking(spark, splitting_spark, data):
    top_k = movie_recommendations(splitting_spark, data("sf0.001"))
    full_ranking = movie_recommendations(spark, data("sf0.001"), picks=10_000)
    assert_same_rows(
        top_k.drop("movie_id"), full_ranking.where("pick_rank <= 10").drop("movie_id")
    )


def test_every_invoice_is_scored_and_ranked(spark, any_source):
    result = invoice_anomaly_scores(spark, any_source).toPandas()
    assert sorted(result.invoice_id) == sorted(
        query_pandas(any_source, "SELECT id FROM invoice").id
    )
    assert (
        result.anomaly_score.between(0, 1_000).all()
        and result.main_reason.notna().all()
    )
    assert (
        result.anomaly_rank == result.anomaly_score.rank(method="min", ascending=False)
    ).all()


def test_injected_anomalies_rank_highest_with_expected_reasons(spark, make_source):
    invoices = [(n, "2024-05-01 19:00:00", 0, 100, None, "counter") for n in range(300)]
    invoices += [
        (n, "2024-05-01 03:00:00", 0, 100, None, "web") for n in range(300, 600)
    ]
    invoices[0] = (0, "2024-05-01 03:00:00", 0, 100, None, "counter")
    invoices[1] = (1, "2024-05-01 19:00:00", 95, 5, None, "counter")
    invoices[2] = (2, "2024-05-01 19:00:00", 0, 1, None, "counter")
    invoices[3] = (3, "2024-05-01 19:00:00", 0, 1_000, None, "counter")
    source = make_source(
        invoice=invoices,
        ticket=[(n, 100, n, 100) for n in range(600)],
        productusage=[(3, 1, 30)],
    )
    top_anomalies = invoice_anomaly_scores(spark, source).where("anomaly_rank <= 4")
    reasons = ["hour", "discount", "payment", "products"]
    assert collect_sorted_rows(top_anomalies, "invoice_id", "main_reason") == list(
        enumerate(reasons)
    )


def test_elasticity_has_a_row_per_cinema_with_paid_seats(spark, any_source):
    result = ticket_price_elasticity(spark, any_source)
    assert collect_sorted_rows(
        result, "cinema_id", "showtime_count", "ticket_count"
    ) == query_rows(
        any_source,
        """SELECT cinema_id, count(DISTINCT showtime_id), count(*) FROM sold_tickets
           WHERE seat IS NOT NULL AND price > 0 GROUP BY 1 ORDER BY 1""",
    )
    for row in result.collect():
        assert all(math.isfinite(value) for value in row if isinstance(value, float))
        if row.status in ("significant", "inconclusive"):
            assert row.low <= row.elasticity <= row.high
            assert (row.low <= 0 <= row.high) == (row.status == "inconclusive")
        else:
            assert row.elasticity is None


@pytest.mark.parametrize(
    ("fares", "status"),
    [
        ([[50, 60]], "too_few_shows"),
        ([[50], [50, 50]] * 5, "no_price_variation"),
        ([[10, 90], [10, 91, 10, 91]] * 5, "only_fare_mix"),
    ],
)
def test_null_elasticity_reports_a_reason(spark, make_source, fares, status):
    sales = [(show, price) for show, prices in enumerate(fares) for price in prices]
    source = make_source(
        showtime=[(show, 1, 10) for show in range(len(fares))],
        ticket=[(n, show, 1, price, "A1") for n, (show, price) in enumerate(sales)],
    )
    result = ticket_price_elasticity(spark, source)
    assert collect_sorted_rows(result, "elasticity", "status") == [(None, status)]


def test_recovers_true_elasticities_despite_confounding_by_popularity(
    spark, make_source
):
    rng = random.Random(5)
    true_elasticities = {1: -1.5, 2: -0.4}
    showtimes, tickets = [], []
    for show in range(400):
        cinema, movie, hour = map(rng.choice, ([1, 2], [1, 2, 3], [11, 20]))
        markup = math.exp(rng.uniform(-0.3, 0.3))
        tickets_sold = (
            2
            * movie
            * hour
            * markup ** true_elasticities[cinema]
            * rng.uniform(0.9, 1.1)
        )
        price = f"{4 * movie * hour * markup:.2f}"
        showtimes.append((show, movie, cinema * 10, f"2024-05-01 {hour}:00:00"))
        tickets += [
            (show * 1_000 + n, show, 1, price, "A1") for n in range(int(tickets_sold))
        ]

    result = ticket_price_elasticity(
        spark, make_source(showtime=showtimes, ticket=tickets)
    )
    assert dict(
        collect_sorted_rows(result, "cinema_id", "elasticity")
    ) == pytest.approx(true_elasticities, abs=0.1)
    for low, high, status in collect_sorted_rows(result, "low", "high", "status"):
        assert 0 < (high - low) / 2 < 0.1 * Z_SCORE_95 and status == "significant"


@pytest.mark.parametrize("planted", [0.0, -2.0])
def test_fare_mix_does_not_bias_elasticity(spark, make_source, planted):
    rng = random.Random(6)
    shows = range(6_000)
    tickets = []
    for show in shows:
        markup = math.exp(rng.uniform(-0.2, 0.2))
        tickets_sold = math.floor(rng.uniform(2, 12) * markup**planted + 0.5)
        fares = rng.choices([60, 100, 130], k=tickets_sold)
        prices = [f"{fare * markup:.2f}" for fare in fares]
        tickets += [
            (show * 99 + n, show, 1, price, "A1") for n, price in enumerate(prices)
        ]
    source = make_source(showtime=[(show, 1, 10) for show in shows], ticket=tickets)

    result = ticket_price_elasticity(spark, source).first()
    assert result.price_reliability < 0.6
    assert result.elasticity == pytest.approx(planted, abs=0.25)
