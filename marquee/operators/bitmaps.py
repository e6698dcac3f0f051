"""Bitmap-based counting over itemsets, such as baskets, without enumerating combinations."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SETS_PER_CHUNK = 50_000

ChunkCounter = Callable[[np.ndarray, np.ndarray], Iterator[pa.RecordBatch]]


def count_by_bitmaps(
    itemsets: DataFrame, count: ChunkCounter, schema: str
) -> DataFrame:
    """Call ``count(items, bitmaps)`` on bounded chunks of a one-column DataFrame of bigint arrays.

    ``items`` are the chunk's distinct items in ascending order. Each has a row of 64-bit words in
    ``bitmaps``, with a bit set for every itemset that contains it. Tasks output only the batches
    that ``count`` yields. Define ``count`` as a nested function so that it is pickled by value and
    executors do not need this package installed.
    """
    sets_per_chunk = SETS_PER_CHUNK

    def count_chunk(arrays: list[pa.ListArray]) -> Iterator[pa.RecordBatch]:
        chunk = pa.concat_arrays(arrays)
        items, item_idx = np.unique(chunk.flatten().to_numpy(), return_inverse=True)
        word_idx, bit_idx = np.divmod(chunk.value_parent_indices().to_numpy(), 64)
        bitmaps = np.zeros((len(items), len(chunk) // 64 + 1), dtype=np.uint64)
        np.bitwise_or.at(
            bitmaps, (item_idx, word_idx), np.uint64(1) << bit_idx.astype(np.uint64)
        )
        return count(items, bitmaps)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch.column(0))
            if sum(map(len, buffer)) >= sets_per_chunk:
                yield from count_chunk(buffer)
                buffer = []
        if buffer:
            yield from count_chunk(buffer)

    return itemsets.mapInArrow(count_partition, schema)
