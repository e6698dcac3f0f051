"""Slowly changing dimension (SCD Type 2) history of movie titles and genres."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from marquee.operators.frames import union_all
from marquee.operators.ordered import Groups, apply_per_group
from marquee.operators.periods import build_validity_periods
from marquee.operators.ranking import latest_per_key
from marquee.sources.schemas import DELETE_OP
from marquee.sources.tables import Source


def build_movie_history(
    source: Source, columns: Sequence[str], heed_deletes: bool = True
) -> DataFrame:
    """Return each movie's maximal ``valid_from``/``valid_to`` periods with ``columns`` unchanged.

    Changes are applied in ``changed_at`` order; on ties, only the highest ``change_id`` is kept.
    ``version`` numbers a movie's periods from 1.
    """
    log = source.read(
        "movie_changes",
        "change_id",
        "movie_id",
        "op",
        *columns,
        valid_from="changed_at"
    ).withColumn("present", col("op") != DELETE_OP)
    if not heed_deletes:
        log = log.where("present")
    changes = latest_per_key(log, ["movie_id", "valid_from"], "change_id").drop(
        "change_id", "op"
    )
    baseline = source.read("movie", *columns, movie_id="id").withColumn(
        "present", lit(True)
    )

    def build_versions(groups: Groups, states: DataFrame) -> DataFrame:
        periods = build_validity_periods(groups, states, ["present", *columns]).where(
            "present"
        )
        return groups.with_position(periods.drop("present"), "version", ["valid_from"])

    return apply_per_group(
        union_all([baseline, changes]), ["movie_id"], build_versions, skewed_like=log
    )
