"""Apply the change log to the movie dimension as upserts (SCD Type 1) or versions (SCD Type 2)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marquee.operators.ranking import latest_per_key
from marquee.sources.schemas import DELETE_OP, ID
from marquee.sources.tables import SourceLike, open_source
from marquee.star.dimensions import dim_movie
from marquee.star.history import build_movie_history
from marquee.storage.table import Table, publish
from marquee.storage.warehouse import FileWarehouse, TableSpec

# The last three columns allow changes to arrive out of order. A movie seen only in delete
# events is stored as a tombstone, but is not a dimension member.
CURRENT_MOVIES = TableSpec(
    "DimMovieCurrent",
    {
        "MovieID_OLTP": ID,
        "Title": "string",
        "Genre": "string",
        "is_deleted": "boolean",
        "is_member": "boolean",
        "text_change_id": ID,
        "last_change_id": ID,
    },
    key="MovieID_OLTP",
)


def dim_movie_upsert(
    spark: SparkSession, source: SourceLike, warehouse: str | None = None
) -> DataFrame:
    """Upsert movie changes into the stored dimension and return its members.

    The dimension is initialized from the source movies. Facts reference its members, so deletes are
    soft: the movie keeps its last title and genre, and ``is_deleted`` is set.
    """
    source = open_source(spark, source)
    table = FileWarehouse(spark, warehouse).table(CURRENT_MOVIES)
    if not table.exists():
        default_exprs = [
            "NULL AS text_change_id",
            "NULL AS last_change_id",
            "false AS is_deleted",
        ]
        table.append(
            dim_movie(spark, source).selectExpr(
                "*", *default_exprs, "true AS is_member"
            )
        )
    upsert_movies(table, source.read_whole("movie_changes"))
    return (
        table.read()
        .where("is_member")
        .select("MovieID_OLTP", "Title", "Genre", "is_deleted")
    )


def upsert_movies(table: Table, changes: DataFrame) -> None:
    """Merge any batch of the change log; duplicate and stale changes have no effect."""
    keys = [CURRENT_MOVIES.key]

    def merge_changes(stored: DataFrame, updates: DataFrame) -> DataFrame:
        versions = stored.unionByName(updates)
        latest_attributes = latest_per_key(
            versions.where("is_member"), keys, "text_change_id"
        )
        latest_status = latest_per_key(versions, keys, "last_change_id")
        return (
            latest_status.select(*keys, "is_deleted", "last_change_id")
            .join(latest_attributes.drop("is_deleted", "last_change_id"), keys, "left")
            .fillna(False, ["is_member"])
        )

    table.merge(
        changes.select(
            col("movie_id").alias("MovieID_OLTP"),
            col("title").alias("Title"),
            col("genre").alias("Genre"),
            (col("op") == DELETE_OP).alias("is_deleted"),
            (col("op") != DELETE_OP).alias("is_member"),
            col("change_id").alias("text_change_id"),
            col("change_id").alias("last_change_id"),
        ),
        merge_changes,
    )


def dim_movie_history(
    spark: SparkSession, source: SourceLike, output: str | None = None
) -> DataFrame:
    """Write every version of each movie's title and genre with its validity period (SCD Type 2).

    ``valid_from`` is null for the initial record. ``valid_to`` is exclusive, and null for the current
    version. No-op changes do not create a version; a delete leaves a gap in the history.
    """
    history = build_movie_history(
        open_source(spark, source), ["title", "genre"]
    ).select(
        col("movie_id").alias("MovieID_OLTP"),
        col("version").cast("int"),
        col("title").alias("Title"),
        col("genre").alias("Genre"),
        "valid_from",
        "valid_to",
    )
    return publish(history, output, "movie-history")
