"""Parquet tables with atomic commits.

Spark's ``append`` and ``overwrite`` expose files one by one, and a failed overwrite loses the old
rows. Here Spark writes each change to a new directory, and a small commit file then lists the
directories that make up the table::

    data/write=<id>/sale_month=2024-03/part-*.parquet
    _commits/00000002.json

Nothing is ever overwritten or deleted, so readers get snapshot isolation.
"""

import json
import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, lit
from pyspark.sql.types import StructType

from marquee.storage.files import MetadataFileSystem
from marquee.storage.scratch import COMPACT_CODEC, new_scratch_path

SMALL_PARTITION_COUNT = 4


@dataclass(frozen=True)
class BatchId:
    """The idempotency key of a write. Each writer's batch numbers must be strictly increasing."""

    writer: str
    number: int = 0


@dataclass(frozen=True)
class Commit:
    """A table version: its schema, partition columns, directories and each writer's last batch."""

    version: int = 0
    schema: str = ""
    levels: list[str] = field(default_factory=list)
    folders: list[str] = field(default_factory=list)
    writers: dict[str, int] = field(default_factory=dict)

    def includes(self, batch: BatchId | None) -> bool:
        """Return whether the batch was committed at or before this version."""
        return batch is not None and self.writers.get(batch.writer, -1) >= batch.number


class Table:
    """A typed table pinned to the version it was opened at, plus this instance's own writes.

    A write fails if another writer has committed since. This check is not a lock (see
    :meth:`MetadataFileSystem.publish`), so run one writer at a time. Reading an existing table
    requires only its path.

    ``partition_by`` maps partition column names to expressions over the rows. Their values must be
    non-null numbers, dates or plain text, with low enough cardinality to list. A partition is
    named by its relative path, such as ``"sale_month=2024-03"``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        partition_by: Mapping[str, Column] | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = dict(partition_by or {})
        self._files = MetadataFileSystem(spark)
        self.head = self._latest_commit()
        if not (schema := schema or self.head.schema):
            raise FileNotFoundError(f"there is no table at {self.path}")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        if self.exists() and self.head.schema != self.schema.simpleString():
            raise TypeError(
                f"{path} holds {self.head.schema}, not {self.schema.simpleString()}"
            )

    def exists(self) -> bool:
        """Return whether any write, even an empty one, has been committed."""
        return self.head.version > 0

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the current data directories, for tools that read Parquet directly."""
        return [
            f"{self.path}/data/{folder}"
            for folder in self.head.folders
            if partitions is None or _parse_partition(folder) in partitions
        ]

    def partitions(self) -> set[str]:
        """Return the names of the partitions that contain rows."""
        return {_parse_partition(folder) for folder in self.head.folders}

    def partition_name(self) -> Column:
        """Return an expression for each row's partition name."""
        segments = [
            concat(lit(f"{k}="), v.cast("string")) for k, v in self.partition_by.items()
        ]
        return concat_ws("/", *segments)

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the names of the partitions that the given rows belong to."""
        return {row[0] for row in df.select(self.partition_name()).distinct().collect()}

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read committed rows from all or the given partitions; empty if the table is missing."""
        return self._read(self.folders(partitions), self.schema)

    def writes(self) -> set[str]:
        """Return the ids of the writes that the current version references."""
        return {_parse_write_id(folder) for folder in self.head.folders}

    def read_writes(self, write_ids: Collection[str]) -> DataFrame:
        """Read the current rows of the given writes, with the write id in a ``write`` column."""
        folders = [
            f"{self.path}/data/{f}"
            for f in self.head.folders
            if _parse_write_id(f) in write_ids
        ]
        return self._read(folders, StructType(list(self.schema)).add("write", "string"))

    def append(self, df: DataFrame, batch: BatchId | None = None) -> None:
        """Append the rows, creating the table if it does not exist."""
        self.replace(df, partitions=(), batch=batch)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        batch: BatchId | None = None,
    ) -> None:
        """Overwrite the given partitions, or by default the whole table, with ``df``."""
        head = self.head
        if head.includes(batch):
            return
        if self.exists() and head.levels != list(self.partition_by):
            raise ValueError(
                f"{self.path} is split by {head.levels}, which a writer must name"
            )
        retained_folders = [
            folder
            for folder in head.folders
            if partitions is not None and _parse_partition(folder) not in partitions
        ]
        skip_rebalance = bool(partitions) and len(partitions) <= SMALL_PARTITION_COUNT
        commit = Commit(
            version=head.version + 1,
            schema=self.schema.simpleString(),
            levels=list(self.partition_by),
            folders=retained_folders + self.stage(df, regroup=not skip_rebalance),
            writers=head.writers | ({batch.writer: batch.number} if batch else {}),
        )
        self._files.publish_text(
            self._commit_path(commit.version), json.dumps(asdict(commit))
        )
        self.head = commit

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch: BatchId | None = None,
    ) -> None:
        """Rewrite the affected partitions as ``merge_fn(existing rows, changes)``."""
        if self.head.includes(batch):
            return
        affected_partitions = self.partitions_of(changes) if self.partition_by else None
        self.replace(
            merge_fn(self.read(affected_partitions), changes),
            affected_partitions,
            batch,
        )

    def stage(self, df: DataFrame, regroup: bool = True) -> list[str]:
        """Write the rows without committing them, and return the new directories.

        Without ``regroup`` every task writes to every partition, which saves a shuffle when there
        are few partitions. With it, rows are rebalanced so that small partitions get one file each
        and skewed ones are split across tasks.
        """
        write_dir = f"write={uuid.uuid4().hex}"
        typed_df = df.select([col(f.name).cast(f.dataType) for f in self.schema])
        typed_df = typed_df.withColumns(self.partition_by)
        if regroup and self.partition_by:
            typed_df = typed_df.hint("rebalance", *self.partition_by)
        writer = typed_df.write.partitionBy(*self.partition_by)
        writer.parquet(f"{self.path}/data/{write_dir}", compression=COMPACT_CODEC)
        folders = [write_dir]
        for _ in self.partition_by:
            folders = [
                f"{folder}/{name}"
                for folder in folders
                for name in self._files.subfolders(f"{self.path}/data/{folder}")
                if "=" in name
            ]
        return folders

    def _read(self, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        return reader.parquet(*folders).select(schema.names)

    def _latest_commit(self) -> Commit:
        latest = self._files.last_name(f"{self.path}/_commits", "[0-9]*.json")
        if latest is None:
            return Commit()
        return Commit(
            **json.loads(self._files.read_text(f"{self.path}/_commits/{latest}"))
        )

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/_commits/{version:08d}.json"


def publish(df: DataFrame, path: str | None, label: str) -> DataFrame:
    """Overwrite the table at ``path``, or create a scratch table, and read the rows back."""
    spark = df.sparkSession
    table = Table(spark, path or new_scratch_path(spark, label), df.schema)
    table.replace(df)
    return table.read()


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows is empty."""
    null_columns = [
        lit(None).cast(column.dataType).alias(column.name) for column in schema
    ]
    return spark.range(0).select(null_columns).limit(0)


def _parse_partition(folder: str) -> str:
    return folder.partition("/")[2]


def _parse_write_id(folder: str) -> str:
    return folder.partition("/")[0].removeprefix("write=")
