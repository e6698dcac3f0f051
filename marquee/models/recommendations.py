"""Next-movie recommendations per customer.

Movies run for a few weeks, so what was showing after a customer's last visit is more predictive
than overall popularity. The score is the product of two components:

* timing: a movie's share of all first viewings in the weeks after that visit, each week weighted
  by how often customers return after that interval;
* genre affinity: how often the customer has chosen the movie's genre relative to other customers.

Within a genre, the ranking is the same for all customers whose last visit was in the same week.
Each customer is therefore scored only on the top entries of a few precomputed candidate lists, and
the top-k result is still exact.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_remove,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    inline,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    size,
    sort_array,
    struct,
)

from marquee.functions.nulls import all_not_null
from marquee.functions.wallclock import time_bucket
from marquee.models.fitting import get_primary_genres
from marquee.operators.joins import lookup_join
from marquee.operators.ranking import top_per_group
from marquee.sources.tables import Source, SourceLike, open_source
from marquee.star.aggregates import get_customer_tickets
from marquee.storage.scratch import materialize

MIN_MOVIES_FOR_HOLDOUT = 3
# Smooth genre affinity with a prior worth this many viewings by the average customer.
PRIOR_VIEWINGS = 3.0
# Weight of overall popularity, which gives every movie a non-zero probability in every week.
BACKGROUND_PROBABILITY = 0.001
ALL_GENRES = ""


def movie_recommendations(
    spark: SparkSession, source: SourceLike, picks: int = 10, hold_out: bool = True
) -> DataFrame:
    """Return the top ``picks`` unseen movies per known customer, with scores and 1-based ranks.

    With ``hold_out``, the latest movie of each customer who has seen three or more is excluded
    from training so that it can be used for evaluation. Disable it for a live campaign.
    """
    viewings = materialize(
        _build_viewings(open_source(spark, source), hold_out), "viewings"
    )
    customers = (
        viewings.groupBy("customer_id")
        .agg(
            F.max("week").alias("week"),
            sort_array(collect_list("movie_id")).alias("seen"),
            sort_array(collect_list("genre")).alias("genres"),
        )
        .withColumn(
            "shelf", explode(array_append(array_distinct("genres"), ALL_GENRES))
        )
    )
    top_ranked = F.slice("ranking", 1, size("seen") + picks)
    unseen = F.slice(
        F.filter(top_ranked, lambda m: ~array_contains("seen", m.movie_id)), 1, picks
    )
    genre_count = size("genres") - size(array_remove("genres", col("shelf")))
    affinity = (genre_count / col("shelf_share") + PRIOR_VIEWINGS) / (
        size("seen") + PRIOR_VIEWINGS
    )
    candidates = (
        lookup_join(
            customers,
            materialize(_rank_candidate_movies(viewings), "shelves"),
            ["week", "shelf"],
        )
        .withColumn("taste", affinity)
        .select("customer_id", "genres", "shelf", "taste", inline(unseen))
        # Use the all-genres candidate list only for genres the customer has not watched.
        .where((col("shelf") != ALL_GENRES) | ~array_contains("genres", col("genre")))
        .select(
            "customer_id", "movie_id", (col("chance") * col("taste")).alias("score")
        )
    )
    order_by = [desc("score"), "movie_id"]
    recommendations = top_per_group(
        candidates, ["customer_id"], order_by, picks, "pick_rank"
    )
    return recommendations.select("customer_id", "pick_rank", "movie_id", "score")


def _build_viewings(source: Source, hold_out: bool) -> DataFrame:
    """Return one row per customer and movie, bounding rows per customer by the catalogue size."""
    customer_window = Window.partitionBy("customer_id").orderBy(
        "first_seen", "movie_id"
    )
    is_last = isnull(lead("movie_id").over(customer_window))
    viewings = (
        get_customer_tickets(source)
        .groupBy("customer_id", "movie_id")
        .agg(F.min("createdate").alias("first_seen"))
        .withColumn("week", time_bucket("first_seen", timedelta(weeks=1)))
        .withColumns(
            {
                "weeks_away": col("week") - lag("week").over(customer_window),
                "held_out": is_last
                & (row_number().over(customer_window) >= MIN_MOVIES_FOR_HOLDOUT),
            }
        )
    )
    if hold_out:
        viewings = viewings.where(~col("held_out"))
    return lookup_join(viewings, get_primary_genres(source), "movie_id").drop(
        "first_seen", "held_out"
    )


def _rank_candidate_movies(viewings: DataFrame) -> DataFrame:
    """Rank movies by their probability of being watched next, per last-visit week and genre."""
    total_viewings = viewings.agg(count("*")).scalar()
    weeks = viewings.agg(collect_set("week")).scalar()
    visit_gaps = (
        viewings.where(all_not_null("weeks_away")).groupBy("weeks_away").count()
    )
    visit_gaps = visit_gaps.agg(collect_list(struct("weeks_away", "count"))).scalar()

    movie_cols = ["movie_id", "genre"]
    week_share = col("count") / F.sum("count").over(Window.partitionBy("week"))
    timing_scores = (
        viewings.groupBy(*movie_cols, "week")
        .count()
        .select(
            *movie_cols, "week", week_share.alias("share"), visit_gaps.alias("absences")
        )
        .select(*movie_cols, "week", "share", inline("absences"))
        .select(
            *movie_cols,
            (col("week") - col("weeks_away")).alias("week"),
            (col("share") * col("count") / total_viewings).alias("chance"),
            lit(0.0).alias("popularity"),
        )
    )
    background_scores = (
        viewings.groupBy(movie_cols)
        .count()
        .select(
            *movie_cols,
            (col("count") / total_viewings).alias("popularity"),
            weeks.alias("weeks"),
        )
        .select(*movie_cols, "popularity", explode("weeks").alias("week"))
        .withColumn("chance", col("popularity") * BACKGROUND_PROBABILITY)
    )
    return (
        timing_scores.unionByName(background_scores)
        .groupBy("week", *movie_cols)
        # Sum as decimals so that ties are preserved regardless of summation order.
        .agg(
            F.sum(col("chance").cast("decimal(18,16)")).cast("double").alias("chance"),
            F.max("popularity").alias("popularity"),
        )
        .where(col("popularity") > 0)
        .withColumn("shelf", explode(array("genre", lit(ALL_GENRES))))
        .groupBy("week", "shelf")
        .agg(
            sort_array(collect_list(struct("chance", *movie_cols)), asc=False).alias(
                "ranking"
            ),
            F.sum("popularity").alias("shelf_share"),
        )
    )
