"""Deliver static tables to a stream's input directory in batches."""

import itertools
import json
import uuid
from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from marquee.session import run_concurrently
from marquee.storage.files import MetadataFileSystem

QUANTILE_RELATIVE_ERROR = 0.01


def deliver_in_batches(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    arrival_order: Mapping[str, Column],
    input_dir: str,
    num_batches: int,
) -> Iterator[int]:
    """Publish one batch of every table to ``input_dir`` at a time, yielding each batch number.

    Batches are roughly equal in size and follow each table's numeric ``arrival_order``, nulls last.
    The boundaries are persisted in ``input_dir``, so a later call delivers only missing batches.
    """
    fs = MetadataFileSystem(spark)
    plan_path = f"{input_dir}/_cuts.json"

    def compute_boundaries(table: str) -> list[float]:
        arrival_df = tables[table].select(arrival_order[table].alias("arrival"))
        return arrival_df.approxQuantile(
            "arrival",
            [n / num_batches for n in range(1, num_batches)],
            QUANTILE_RELATIVE_ERROR,
        )

    if not fs.exists(plan_path):
        boundaries = dict(
            zip(
                tables, run_concurrently(spark, compute_boundaries, tables), strict=True
            )
        )
        fs.publish_text(
            plan_path, json.dumps({"parts": num_batches, "cuts": boundaries})
        )
    plan = json.loads(fs.read_text(plan_path))

    staging_dir = f"{input_dir}/_draft-{uuid.uuid4().hex}"
    table_batches = itertools.product(tables, range(plan["parts"]))
    missing = [
        (table, n)
        for table, n in table_batches
        if not fs.exists(f"{input_dir}/{table}/{n}")
    ]

    def stage_batch(table_batch: tuple[str, int]) -> None:
        table, batch_number = table_batch
        above_boundary = [
            (arrival_order[table] > boundary).cast("int")
            for boundary in plan["cuts"][table]
        ]
        assigned_batch = coalesce(sum(above_boundary, lit(0)), lit(plan["parts"] - 1))
        tables[table].where(assigned_batch == batch_number).write.parquet(
            f"{staging_dir}/{table}/{batch_number}"
        )

    run_concurrently(spark, stage_batch, missing)
    for batch_number in range(plan["parts"]):
        for table in tables:
            if (table, batch_number) in missing:
                fs.publish(
                    f"{staging_dir}/{table}/{batch_number}",
                    f"{input_dir}/{table}/{batch_number}",
                )
        yield batch_number
