"""Audience models built on the customer-movie graph and the cinema overlap graph."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, least, lit

from marquee.functions.nulls import all_not_null
from marquee.functions.numbers import zero_if_null
from marquee.operators.components import connected_components
from marquee.operators.joins import lookup_join
from marquee.operators.overlap import compute_audience_overlap
from marquee.session import shuffle_partitions
from marquee.sources.tables import SourceLike, open_source
from marquee.star.aggregates import get_customer_tickets
from marquee.storage.scratch import materialize

DAMPING = 0.85


def lookalike_audience(
    spark: SparkSession, source: SourceLike, steps: int = 10
) -> DataFrame:
    """Score customers who have not seen the most-watched movie by similarity to its audience.

    Runs ``steps`` iterations of personalised PageRank on the customer-movie graph. All mass starts
    at the target movie; each iteration propagates 85% along the edges and restarts 15% there.

    The graph is bipartite, so the final customer scores depend only on the movie scores of every
    second iteration. Each pass therefore runs two iterations and materializes one score per movie,
    while the edges stay partitioned by customer.
    """
    if steps < 1:
        raise ValueError(f"steps must be at least 1, not {steps}")
    viewings = get_customer_tickets(open_source(spark, source)).select(
        "customer_id", "movie_id"
    )
    edges = materialize(viewings.distinct(), "links")
    movies = edges.groupBy("movie_id").agg(count("*").alias("audience"))
    most_watched = movies.orderBy(desc("audience"), "movie_id").first()
    target = lit(most_watched and most_watched.movie_id).cast("bigint")
    is_target = (col("movie_id") == target).cast("double")
    restart = is_target * (1 - DAMPING)
    inflow = F.sum(col("score") / col("audience") * DAMPING)

    movies = materialize(
        movies.withColumn("score", is_target if steps % 2 else restart), "scores"
    )
    customer_window = Window.partitionBy("customer_id")
    partitioned_edges = edges.repartition(shuffle_partitions(spark), "customer_id")
    partitioned_edges = partitioned_edges.sortWithinPartitions("customer_id").persist()
    try:
        for _ in range((steps - 1) // 2):
            movies = materialize(
                lookup_join(partitioned_edges, movies, "movie_id")
                .withColumn(
                    "passed_on",
                    inflow.over(customer_window) / count("*").over(customer_window),
                )
                .groupBy("movie_id", "audience")
                .agg((F.sum("passed_on") * DAMPING + restart).alias("score")),
                "scores",
            )
    finally:
        partitioned_edges.unpersist()
    return (
        lookup_join(edges, movies, "movie_id")
        .groupBy("customer_id")
        .agg(
            count("*").alias("movie_count"),
            inflow.alias("score"),
            F.max(is_target).alias("saw"),
        )
        .where(col("saw") == 0)
        .select("customer_id", target.alias("target_movie_id"), "movie_count", "score")
    )


def cinema_catchment_groups(
    spark: SparkSession, source: SourceLike, min_shared: int = 3, min_percent: int = 25
) -> DataFrame:
    """Group cinemas into markets, the connected components of the audience overlap graph.

    Two cinemas are linked if they share at least ``min_shared`` seated customers and at least
    ``min_percent`` of the smaller audience. The group id is the lowest cinema id in the group; an
    isolated cinema forms its own group.
    """
    source = open_source(spark, source)
    seated_tickets = get_customer_tickets(source, "seat").where(all_not_null("seat"))
    overlap = compute_audience_overlap(seated_tickets, "customer_id", "cinema_id")
    shared = col("shared")
    smaller_size = least("item_size", "other_size")
    edges = overlap.pairs.where(
        (shared >= min_shared) & (shared * 100 >= smaller_size * min_percent)
    )
    components = connected_components(edges, "item", "other").toDF(
        "cinema_id", "group_id"
    )
    cinemas = (
        source.read("cinema", cinema_id="id")
        .join(components, "cinema_id", "left")
        .join(overlap.sizes.toDF("cinema_id", "audience"), "cinema_id", "left")
        .join(
            edges.groupBy("item").count().toDF("cinema_id", "links"),
            "cinema_id",
            "left",
        )
        .withColumn("group_id", coalesce("group_id", "cinema_id"))
    )
    return lookup_join(
        cinemas, components.groupBy("group_id").count(), "group_id", "left"
    ).select(
        "cinema_id",
        "group_id",
        (zero_if_null("count") + 1).alias("group_size"),
        zero_if_null("audience").alias("audience_size"),
        zero_if_null("links").alias("link_count"),
    )
