"""The warehouse interface used by loads, and its Parquet file implementation."""

import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import pmod
from pyspark.sql.types import StructType

from marquee.functions.numbers import floor_div
from marquee.storage.files import MetadataFileSystem
from marquee.storage.scratch import new_scratch_path
from marquee.storage.table import BatchId, Table

IDS_PER_RANGE = 65_536
ID_RANGE_PARTITIONS = 4_096


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's name, declared SQL types, lookup key and partitioning."""

    name: str
    columns: Mapping[str, str]
    key: str
    partitioning: Callable[[], Mapping[str, Column]] = dict

    def text_limits(self) -> dict[str, int]:
        """Return the maximum length of each ``varchar`` column, in UTF-16 code units."""
        matches = {
            name: re.fullmatch(r"varchar\((\d+)\)", t)
            for name, t in self.columns.items()
        }
        return {name: int(match[1]) for name, match in matches.items() if match}

    def spark_types(self) -> dict[str, str]:
        """Return the Spark type of each column."""
        return {**self.columns, **dict.fromkeys(self.text_limits(), "string")}

    def schema(self) -> StructType:
        """Return the table's Spark schema."""
        return StructType.fromDDL(", ".join(map(" ".join, self.spark_types().items())))

    def in_id_ranges(self, range_size: int) -> "TableSpec":
        """Return a copy range-partitioned by key, so a batch of recent ids rewrites little data.

        Choose a range size close to the number of ids per batch; it cannot change once the table
        exists. Ranges are assigned round-robin to a fixed number of buckets, which bounds the
        partition count for any id distribution.
        """
        bucket = pmod(floor_div(self.key, range_size), ID_RANGE_PARTITIONS)
        return replace(self, partitioning=lambda: {f"ids_by_{range_size}": bucket})


class Warehouse(ABC):
    """A store of typed tables in which each run appends atomically, once per table."""

    @abstractmethod
    def append(self, table: TableSpec, df: DataFrame, run_id: str) -> None:
        """Append atomically, creating the table if needed; a no-op if the run already appended."""

    @abstractmethod
    def has_committed(self, table: TableSpec, run_id: str) -> bool:
        """Return whether the run has committed its rows to the table."""

    @abstractmethod
    def read(self, table: TableSpec) -> DataFrame:
        """Read the committed rows; empty if the table is missing."""

    @abstractmethod
    def extract_folder(self, run_id: str) -> str:
        """Return the directory that stores the run's extract for reuse after a restart."""

    def require(self, setting: str, value: str) -> None:
        """Persist a setting on first use, and reject any different value afterwards."""
        if (stored_value := self.first_value(setting, value)) != value:
            raise ValueError(
                f"this warehouse was loaded with {setting}={stored_value}, not {value}"
            )

    @abstractmethod
    def first_value(self, setting: str, value: str) -> str:
        """Return a setting's stored value, first storing ``value`` if it is unset."""


class FileWarehouse(Warehouse):
    """A warehouse with one directory per table, on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = (path or new_scratch_path(spark, "warehouse")).rstrip("/")

    def table(self, table: TableSpec) -> Table:
        """Open the underlying table, for jobs that do more than append."""
        return Table(
            self.spark,
            f"{self.path}/{table.name}",
            table.schema(),
            table.partitioning(),
        )

    def append(self, table: TableSpec, df: DataFrame, run_id: str) -> None:
        self.table(table).append(df, BatchId(run_id))

    def has_committed(self, table: TableSpec, run_id: str) -> bool:
        return self.table(table).head.includes(BatchId(run_id))

    def read(self, table: TableSpec) -> DataFrame:
        return self.table(table).read()

    def extract_folder(self, run_id: str) -> str:
        return f"{self.path}/extracts/{run_id}"

    def first_value(self, setting: str, value: str) -> str:
        fs = MetadataFileSystem(self.spark)
        path = f"{self.path}/_settings/{setting}"
        if not fs.exists(path):
            fs.publish_text(path, value)
        return fs.read_text(path)


WarehouseLike = Warehouse | str | None


def open_warehouse(spark: SparkSession, warehouse: WarehouseLike) -> Warehouse:
    """Return the given warehouse, open one at the given path, or create one in scratch storage."""
    return (
        warehouse
        if isinstance(warehouse, Warehouse)
        else FileWarehouse(spark, warehouse)
    )
