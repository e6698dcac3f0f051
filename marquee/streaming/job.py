"""Base class for streaming jobs, providing Parquet file sources, checkpointing and replay.

Jobs must not drop late rows, so a watermark could never evict anything from Spark's state store.
State that grows with sales is therefore kept in partitioned tables, where a micro-batch rewrites
only the affected partitions. Every table records its last committed batch, so writes are
idempotent when Spark retries a batch after a failure.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marquee.functions.wallclock import SECOND, time_bucket
from marquee.sources.schemas import SOURCE_COLUMNS, to_ddl
from marquee.sources.tables import Source
from marquee.storage.table import BatchId
from marquee.storage.warehouse import FileWarehouse
from marquee.streaming.deliveries import deliver_in_batches

NUM_DELIVERIES = 3


class StreamJob(ABC):
    """Streams the Parquet files that arrive under ``<input_dir>/<table>/``.

    ``output`` holds the job's tables and checkpoint. A job restarted with the same output resumes
    where it stopped.
    """

    # The tables that the job reads as streams, mapped to their required columns.
    inputs: Mapping[str, tuple[str, ...]]
    output_mode = "append"

    def __init__(self, spark: SparkSession, output: str | None = None):
        self.spark = spark
        self.name = type(self).__name__
        self.store = FileWarehouse(spark, output)

    @abstractmethod
    def prepare(self, **streams: DataFrame) -> DataFrame:
        """Combine the named input streams into one whose micro-batches go to :meth:`apply`."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        """Apply one micro-batch to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current result from its output tables."""

    def start(
        self,
        input_dir: str,
        every: str | None = None,
        bytes_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start the streaming query on ``input_dir``.

        ``every`` is a trigger interval such as ``"5 minutes"``. Without it, the query processes all
        available files and stops.
        """
        streams = {
            table: self._follow(input_dir, table, bytes_per_batch)
            for table in self.inputs
        }
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(**streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(
                lambda df, batch_number: self.apply(
                    df, BatchId(self.name, batch_number)
                )
            )
            .option("checkpointLocation", f"{self.store.path}/progress/{self.name}")
            .trigger(**trigger)
            .start()
        )

    def replay(
        self,
        source: Source,
        arrival_order: Mapping[str, Column],
        num_deliveries: int = NUM_DELIVERIES,
    ) -> DataFrame:
        """Replay static tables through the job, as in a backfill, and return the result.

        The job stops after each delivery and resumes from its checkpoint for the next. A replay
        that is interrupted or repeated on the same output never processes a row twice.
        """
        tables = {
            table: source.read(table, *columns)
            for table, columns in self.inputs.items()
        }
        input_dir = f"{self.store.path}/inbox/{self.name}"
        for _ in deliver_in_batches(
            self.spark, tables, arrival_order, input_dir, num_deliveries
        ):
            self.start(input_dir).awaitTermination()
        return self.result()

    def _follow(
        self, input_dir: str, table: str, bytes_per_batch: int | None
    ) -> DataFrame:
        schema = to_ddl(
            {name: SOURCE_COLUMNS[table][name] for name in self.inputs[table]}
        )
        reader = self.spark.readStream.schema(schema).option(
            "recursiveFileLookup", True
        )
        if bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
        return reader.parquet(f"{input_dir}/{table}")


def invoice_arrival_order() -> Column:
    """Return a sort key for the order in which invoices reach the database."""
    return time_bucket("posted_at", SECOND)
