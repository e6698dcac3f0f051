"""Detect hot keys that would skew a shuffle."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    lit,
    map_from_arrays,
    when,
    xxhash64,
)

from marquee.functions.nulls import all_not_null
from marquee.session import shuffle_partitions

MIN_HOT_ROWS_SETTING = "spark.marquee.skew.minHotRows"
DEFAULT_MIN_HOT_ROWS = 5_000
EXPECTED_SAMPLE_HITS = 50
SPLITS_PER_PARTITION = 2


@dataclass(frozen=True)
class HotKeys:
    """The number of salt buckets for each hot key, indexed by key hash, most skewed first.

    This only affects how work is distributed. Results do not depend on which keys are listed.
    """

    keys: Sequence[str]
    pieces_by_hash: dict[int, int]

    def __bool__(self) -> bool:
        return bool(self.pieces_by_hash)

    def matches(self) -> Column:
        """Return whether a row's key is hot; never null, since null keys are hashed too."""
        return xxhash64(*self.keys).isin(list(self.pieces_by_hash))

    def pieces(self) -> Column:
        """Return the number of salt buckets for a row's key, or 1 if it is not hot."""
        bucket_counts = map_from_arrays(
            lit(list(self.pieces_by_hash)), lit(list(self.pieces_by_hash.values()))
        )
        return when(self.matches(), bucket_counts[xxhash64(*self.keys)]).otherwise(1)

    def finer(self, factor: int) -> "HotKeys":
        """Return a copy with each key's salt bucket count multiplied by ``factor``."""
        return HotKeys(
            self.keys,
            {key_hash: n * factor for key_hash, n in self.pieces_by_hash.items()},
        )


class KeyProbe:
    """Lazily detects a DataFrame's hot keys and caches them for reuse across joins."""

    def __init__(self, df: DataFrame):
        self.rows = df
        self._found = {}

    def hot_keys(self, keys: Sequence[str], include_nulls: bool) -> HotKeys:
        """Return the cached :func:`find_hot_keys` result, optionally including keys with nulls."""
        cache_key = (tuple(keys), include_nulls)
        if cache_key not in self._found:
            df = self.rows if include_nulls else self.rows.where(all_not_null(*keys))
            self._found[cache_key] = find_hot_keys(df, keys)
        return self._found[cache_key]

    def hot_grid(self, right: "KeyProbe", key: str) -> tuple[HotKeys, HotKeys]:
        """Return the cached :func:`find_join_hot_keys` result for an inner join with ``right``."""
        if (right, key) not in self._found:
            sides = (probe.rows.where(all_not_null(key)) for probe in (self, right))
            self._found[right, key] = find_join_hot_keys(*sides, key)
        return self._found[right, key]


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], min_rows: int | None = None
) -> HotKeys:
    """Estimate, in one sampling pass, which keys fill more than half of a shuffle partition.

    At any data size, there are fewer than two such keys per partition. Keys with fewer rows than
    ``min_rows``, by default the session's ``spark.marquee.skew.minHotRows``, are not split.
    """
    fraction, min_sample_hits = _sampling_parameters(df.sparkSession, min_rows)
    counts = (
        _sample_key_hashes(df, keys, fraction)
        .groupBy("key")
        .agg(count("*").alias("work"))
    )
    hot_key_rows = _collect_overloaded_keys(counts, col("work") >= min_sample_hits)
    return HotKeys(tuple(keys), {row.key: row.pieces for row in hot_key_rows})


def find_join_hot_keys(
    left: DataFrame, right: DataFrame, key: str
) -> tuple[HotKeys, HotKeys]:
    """Estimate the hot keys and their salt bucket counts for each side of a many-to-many join.

    A key's cost includes its output rows, so it can be hot without being frequent on either side.
    Its buckets are divided between the sides in the ratio that minimizes row replication.
    """
    fraction, min_sample_hits = _sampling_parameters(left.sparkSession)
    samples = _sample_key_hashes(left, [key], fraction).withColumn("is_left", lit(True))
    samples = samples.union(
        _sample_key_hashes(right, [key], fraction, seed=2).withColumn(
            "is_left", lit(False)
        )
    )
    left_count = count_if("is_left")
    right_count = count_if(~col("is_left"))

    def join_cost(left_size: Column, right_size: Column) -> Column:
        return left_size.cast("double") * right_size + left_size + right_size

    counts = samples.groupBy("key").agg(
        join_cost(left_count / fraction, right_count / fraction).alias("work"),
        join_cost(left_count, right_count).alias("sightings"),
        ((left_count + fraction) / (right_count + fraction)).alias("balance"),
    )
    left_buckets, right_buckets = {}, {}
    for row in _collect_overloaded_keys(counts, col("sightings") >= min_sample_hits):
        num_left_buckets = min(
            row.pieces, math.ceil(math.sqrt(row.pieces * row.balance))
        )
        for buckets_by_hash, num_buckets in (
            (left_buckets, num_left_buckets),
            (right_buckets, math.ceil(row.pieces / num_left_buckets)),
        ):
            if num_buckets > 1:
                buckets_by_hash[row.key] = num_buckets
    return HotKeys((key,), left_buckets), HotKeys((key,), right_buckets)


def _sampling_parameters(
    spark: SparkSession, min_rows: int | None = None
) -> tuple[float, float]:
    """Return the sampling fraction and the minimum sample count for a key to qualify as hot."""
    min_rows = min_rows or int(
        spark.conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS))
    )
    fraction = min(1.0, EXPECTED_SAMPLE_HITS / min_rows)
    return fraction, min_rows * fraction


def _sample_key_hashes(
    df: DataFrame, keys: Sequence[str], fraction: float, seed: int = 1
) -> DataFrame:
    sample = df.select(*keys).sample(fraction=fraction, seed=seed)
    return sample.select(xxhash64(*keys).alias("key"))


def _collect_overloaded_keys(
    counts: DataFrame, has_enough_samples: Column
) -> list[Row]:
    """Collect keys exceeding one bucket's share of total ``work``; the bucket count bounds the result."""
    total_buckets = SPLITS_PER_PARTITION * shuffle_partitions(counts.sparkSession)
    work_fraction = col("work") / counts.agg(F.sum("work")).scalar()
    bucket_counts = counts.where(has_enough_samples).withColumn(
        "pieces", ceil(work_fraction * total_buckets)
    )
    return sorted(
        bucket_counts.where(col("pieces") > 1).collect(), key=lambda row: -row.pieces
    )
