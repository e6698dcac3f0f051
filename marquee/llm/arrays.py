"""Running NumPy and Arrow code over the texts of a task, a bounded number of bytes at a time."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import from_arrow_type

CHUNK_BYTES = 1 << 20

# The multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def encode_utf8(text: Column | str = "text") -> Column:
    """The bytes of a text; none for null."""
    return coalesce(text, lit("")).cast("binary")


def map_texts(
    kernel: Callable[[pa.Array], pa.Array],
    result: pa.DataType,
    text: Column | str = "text",
    limit: int = CHUNK_BYTES,
) -> Column:
    """The column that ``kernel`` computes from chunks of texts, given as bytes and never null."""

    def run(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([kernel(chunk) for chunk in chunk_texts(texts, limit)])

    return arrow_udf(run, from_arrow_type(result))(encode_utf8(text))


def chunk_texts(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """The same texts, about ``limit`` bytes at a time.

    Arrow keeps the memory that it has freed, and a worker outlives its task. So that memory goes
    back to the system after each chunk, or one operator's peak would burden the next.
    """
    for start, end in chunk_ranges(pc.binary_length(texts).to_numpy(), limit):
        yield texts[start:end]
        pa.default_memory_pool().release_unused()


def chunk_batches(
    batches: Iterator[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows, cut where :func:`text_chunks` cuts their column ``text``."""
    for batch in batches:
        start = 0
        for texts in chunk_texts(batch["text"], limit):
            yield batch.slice(start, len(texts))
            start += len(texts)


def chunk_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of items, each within the limit but for its last item."""
    before = np.cumsum(sizes, dtype=np.int64) - sizes
    return pairwise([0, *np.flatnonzero(np.diff(before // limit)) + 1, len(sizes)])


def concat_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and the offset of each text followed by the total."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """The values, cut into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def pack_by_shard(
    shards: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """One row per shard, with a list of each column. Small records shuffle far cheaper that way."""
    order = np.argsort(shards, stable=True)
    starts = np.flatnonzero(run_starts(shards[order]))
    sizes = np.diff(starts, append=len(order))
    packed = {
        name: to_list_array(column.take(order), sizes)
        for name, column in columns.items()
    }
    return pa.record_batch({"shard": shards[order[starts]].astype(np.int32), **packed})


def unpack_columns(table: pa.Table, *columns: str) -> list[np.ndarray]:
    """The records of some parcels, column by column."""
    return [pc.list_flatten(table[column]).to_numpy() for column in columns]


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Whether each value also stands somewhere else."""
    order = np.argsort(values)
    starts = run_starts(values[order])
    repeated = np.empty(len(values), bool)
    repeated[order] = ~(starts & np.roll(starts, -1))
    return repeated


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of some consecutive items starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each start, as many consecutive numbers as its count says."""
    offsets = sizes_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it; true for the first."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for column in columns:
        starts[1:] |= column[1:] != column[:-1]
    return starts


def within_one_text(
    offsets: np.ndarray, width: int, start: int, end: int
) -> np.ndarray:
    """For each position from ``start`` to ``end``, whether its text has ``width`` bytes left."""
    ends = offsets[
        np.searchsorted(offsets, start, "right") : np.searchsorted(offsets, end + width)
    ]
    too_late = (ends[:, None] - np.arange(1, width)).ravel()
    inside = np.ones(end - start, bool)
    inside[too_late[(too_late >= start) & (too_late < end)] - start] = False
    return inside


def sliding_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """A view with the value of the given type that starts at each byte."""
    count = max(0, len(data) - np.dtype(dtype).itemsize + 1)
    return (
        np.ndarray((count,), dtype, data, strides=(1,)) if count else np.empty(0, dtype)
    )


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values, in a logarithmic number of passes."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def mix64(values: np.ndarray) -> np.ndarray:
    """64-bit values scrambled one to one, so that every bit depends on every other."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIER_2
    return values ^ (values >> 31)
