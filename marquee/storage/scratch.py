"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from marquee.session import is_local

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# For large tables of ids and amounts, which Spark's default codec compresses poorly.
COMPACT_CODEC = "zstd"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that all executors can access and that survives executor loss."""
    return f"{_get_shared_dir(spark).rstrip('/')}/marquee/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str, codec: str | None = None) -> DataFrame:
    """Write the DataFrame to scratch storage and read it back, so it is computed only once.

    The Parquet copy truncates the lineage, survives executor loss, has a known size and allows
    column pruning in later steps.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    df.write.parquet(path, compression=codec)
    return spark.read.schema(df.schema).parquet(path)


def _get_shared_dir(spark: SparkSession) -> str:
    shared_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return _get_local_temp_dir()


@cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="marquee-")
