"""A named set of tables that are committed together atomically."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from marquee.session import run_concurrently
from marquee.storage.files import MetadataFileSystem


class Snapshot:
    """One Parquet directory per table, plus a completion marker that is written last.

    Each attempt writes to its own directory and the marker names the successful one, so files from
    a failed attempt are never read and never block a retry. A complete snapshot is immutable.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._marker = f"{self.path}/_COMPLETE"
        self._attempt = f"attempt-{uuid.uuid4().hex}"
        self._files = MetadataFileSystem(spark)

    def is_complete(self) -> bool:
        """Return whether the completion marker exists."""
        return self._files.exists(self._marker)

    def tables_folder(self) -> str:
        """Return the directory that holds the tables of a complete snapshot."""
        if not self.is_complete():
            raise FileNotFoundError(f"{self.path} is not a complete snapshot")
        return f"{self.path}/{self._files.read_text(self._marker)}"

    def read(self, table: str) -> DataFrame:
        """Read one table from a complete snapshot."""
        return self.spark.read.parquet(f"{self.tables_folder()}/{table}.parquet")

    def land(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Stage tables concurrently without committing them, and return the staged copies."""
        if self.is_complete():
            raise FileExistsError(f"{self.path} already holds a snapshot")

        def stage_table(table: str) -> DataFrame:
            path = f"{self.path}/{self._attempt}/{table}.parquet"
            tables[table].write.parquet(path)
            return self.spark.read.schema(tables[table].schema).parquet(path)

        return dict(
            zip(tables, run_concurrently(self.spark, stage_table, tables), strict=True)
        )

    def complete(self) -> None:
        """Commit the snapshot, making all staged tables visible to readers atomically."""
        self._files.publish_text(self._marker, self._attempt)

    def write(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Stage all tables, commit the snapshot and return the written copies."""
        staged_tables = self.land(tables)
        self.complete()
        return staged_tables
