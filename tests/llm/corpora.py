"""Helpers for building small test corpora. All generated text is synthetic."""

import hashlib
import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ba do fi gu ke lo ma ni po ru sa te vi wo zu né".split()

# Column names the operators use internally, plus spelling variants and names that need quoting.
CONFLICTING_COLUMNS = """
    key fields Result result_ word bits size group slice taken line lines words_left node found
    count weight toxic a.b odd`name
""".split()


def generate_text(
    seed: object, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    """Generate a text of ``num_words`` synthetic words, which rarely repeat."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, mark: object = "") -> str:
    """Replace the words at the given positions with placeholders."""
    words = text.split(" ")
    return " ".join(
        f"edit{mark}x{n}" if n in positions else word for n, word in enumerate(words)
    )


def create_docs_df(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Create a multi-partition DataFrame of ``doc_id``, ``text`` and any extra string columns."""
    row_type = pa.struct(
        {"doc_id": pa.int64(), **dict.fromkeys(["text", *extra_columns], pa.string())}
    )
    batch = pa.RecordBatch.from_struct_array(pa.array(list(rows), row_type))
    return spark.createDataFrame(pa.Table.from_batches([batch])).repartition(3)


def add_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add each column in ``CONFLICTING_COLUMNS``, with its own name as the value."""
    return docs.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def assert_conflicting_columns_unchanged(rows: Iterable) -> None:
    """Assert that the columns added by :func:`add_conflicting_columns` are unchanged."""
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def read_input_rows(source_dir: str, table: str = "documents") -> list[dict]:
    """Read an input Parquet table as a list of dicts."""
    return pq.read_table(f"{source_dir}/{table}.parquet").to_pylist()


def split_words(text: str | None) -> list[bytes]:
    """Split the text on ASCII whitespace into UTF-8 encoded words."""
    return (text or "").encode().split()


def sha256(data: bytes) -> str:
    """Return the SHA-256 hex digest."""
    return hashlib.sha256(data).hexdigest()
