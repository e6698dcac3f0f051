"""A common interface for reading source tables from any storage backend."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from marquee.operators.skew import KeyProbe
from marquee.sources.schemas import SOURCE_COLUMNS, STAR_INPUTS, to_ddl
from marquee.storage.files import MetadataFileSystem
from marquee.storage.snapshot import Snapshot


class MissingColumnError(ValueError):
    """Raised when a source table is missing a required column."""

    def __init__(self, table: str, columns: Iterable[str]):
        self.table, self.columns = table, list(columns)
        super().__init__(
            f"table {table} lacks the required column {', '.join(self.columns)}"
        )


class Source(ABC):
    """Exposes the ticketing system's tables as lazy DataFrames with validated, typed columns.

    Column names are case-insensitive, so ``createDate`` matches ``createdate``.
    """

    # Whether tables are immutable once opened. If not, an extract must order its reads.
    is_at_rest = False

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._opened: dict[str, DataFrame] = {}
        self._probes: dict[str, dict[str, KeyProbe]] = {}

    def read(self, table: str, /, *columns: str, **aliases: str) -> DataFrame:
        """Select and cast the given columns; ``invoice_id="id"`` reads ``id`` under that alias."""
        projection = aliases | {column: column for column in columns}
        types = SOURCE_COLUMNS[table]
        return self._checked(table, projection.values()).selectExpr(
            *[
                f"CAST(`{old}` AS {types[old]}) AS `{new}`"
                for new, old in projection.items()
            ]
        )

    def read_whole(self, table: str) -> DataFrame:
        """Read all columns in their original order, casting known ones to their declared types."""
        df = self._checked(table, STAR_INPUTS.get(table, SOURCE_COLUMNS[table]))
        types = SOURCE_COLUMNS[table]
        known_columns = [name.lower() for name in df.columns if name.lower() in types]
        return df.withColumns(
            {name: df[name].cast(types[name]) for name in known_columns}
        )

    def probe(self, table: str, column: str) -> KeyProbe:
        """Return a column's hot key probe, cached so that all joins on this source share it."""
        probes = self._probes.setdefault(table, {})
        if column not in probes:
            probes[column] = KeyProbe(self.read(table, column))
        return probes[column]

    def replacing(self, **tables: DataFrame) -> "Source":
        """Return a source that overrides the given tables and reads the rest from this one."""
        return FrameSource(self.spark, tables, fallback=self)

    def refresh(self, *tables: str) -> None:
        """Invalidate the tables' cached DataFrames and probes so the next read sees new data."""
        for table in tables:
            self._opened.pop(table, None)
            self._probes.pop(table, None)

    def raw(self, table: str) -> DataFrame:
        """Return the unvalidated table. It is opened once, so a job sees a consistent file set."""
        if table not in self._opened:
            self._opened[table] = self._open(table)
        return self._opened[table]

    def _checked(self, table: str, columns: Iterable[str]) -> DataFrame:
        df = self.raw(table)
        actual_columns = {name.lower() for name in df.columns}
        if missing := [column for column in columns if column not in actual_columns]:
            raise MissingColumnError(table, missing)
        return df

    @abstractmethod
    def _open(self, table: str) -> DataFrame:
        """Open the table with all of its columns."""


class ParquetSource(Source):
    """Reads a complete snapshot, or a directory of ``<table>.parquet`` files or subdirectories."""

    is_at_rest = True

    def __init__(self, spark: SparkSession, base_path: str):
        super().__init__(spark)
        snapshot = Snapshot(spark, base_path)
        self.snapshot = snapshot if snapshot.is_complete() else None
        self._folder = snapshot.tables_folder() if self.snapshot else snapshot.path
        self._files = MetadataFileSystem(spark)

    def _open(self, table: str) -> DataFrame:
        path = f"{self._folder}/{table}.parquet"
        declared = SOURCE_COLUMNS[table]
        # Inspect the files first: the declared schema alone would fill missing columns with nulls.
        actual = dict.fromkeys(self._files.parquet_columns(path))
        if not actual or any(name.lower() not in declared for name in actual):
            actual = dict(self.spark.read.parquet(path).dtypes)
        columns = {
            name: declared.get(name.lower(), inferred)
            for name, inferred in actual.items()
        }
        return self.spark.read.schema(to_ddl(columns)).parquet(path)


class FrameSource(Source):
    """A source backed by DataFrames, e.g. catalog tables. Other tables come from ``fallback``."""

    def __init__(
        self,
        spark: SparkSession,
        tables: Mapping[str, DataFrame],
        fallback: Source | None = None,
    ):
        super().__init__(spark)
        self._tables = dict(tables)
        self._fallback = fallback

    def probe(self, table: str, column: str) -> KeyProbe:
        if table in self._tables or self._fallback is None:
            return super().probe(table, column)
        return self._fallback.probe(table, column)

    def refresh(self, *tables: str) -> None:
        super().refresh(*tables)
        if self._fallback is not None:
            self._fallback.refresh(*tables)

    def _open(self, table: str) -> DataFrame:
        if table in self._tables:
            return self._tables[table]
        if self._fallback is None:
            raise KeyError(f"the source has no table {table}")
        return self._fallback.raw(table)


SourceLike = Source | str


def open_source(spark: SparkSession, source: SourceLike) -> Source:
    """Return an existing ``Source`` unchanged, or open a path as a ``ParquetSource``."""
    return source if isinstance(source, Source) else ParquetSource(spark, str(source))
