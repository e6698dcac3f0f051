"""Cross-document line deduplication using only Spark's built-in functions.

Only line hashes are shuffled. They are range-partitioned and sorted by document and position, so a
single pass over each partition sees a line's first occurrence before its duplicates. The result is
a run-length encoded bitmap per document, which can be stored and applied to the texts later.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    dense_rank,
    desc,
    first,
    flatten,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode_outer,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from marquee.llm.documents import WHITESPACE, join_results, document_key, with_text
from marquee.operators.skew import SPLITS_PER_PARTITION, HotKeys, find_hot_keys
from marquee.session import shuffle_partitions
from marquee.storage.scratch import materialize

MIN_CHARS = 40
MIN_DOCUMENTS = 5

# Use two independent 64-bit hashes, since a single hash would collide at a trillion lines.
_HASH_COLUMNS = ["hash_high", "hash_low"]


def deduplicate_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Remove duplicate lines found by :func:`build_keep_bitmaps`, keeping all rows and columns."""
    return apply_bitmaps(
        docs, build_keep_bitmaps(docs, min_chars, min_documents), counts=False
    )


def build_keep_bitmaps(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Return ``key``, ``n_dropped`` and ``kept_runs`` for each document with lines to drop.

    Lines are compared after trimming ASCII whitespace and lowercasing A-Z. A line of at least
    ``min_chars`` code points that appears under at least ``min_documents`` ids is kept only under
    the highest id, which retains all of its occurrences. ``kept_runs`` is the run-length encoded
    bitmap of kept lines: the zero-based ``start`` and the ``length`` of each run of ones.

    Rows that share an id count as one document. Null ids count as one more document and sort
    lowest. A null or empty text is treated as one empty line. Empty input returns no rows.
    """
    duplicates = _find_duplicate_occurrences(
        materialize(_line_occurrences(docs, min_chars), "lines"), min_documents
    )
    dropped_lines = duplicates.groupBy("key", "n_lines").agg(
        sort_array(collect_set("line")).alias("gaps")
    )
    runs = zip_with(
        array_prepend("gaps", -1),
        array_append("gaps", col("n_lines")),
        lambda gap, end: struct(
            (gap + 1).alias("start"), (end - gap - 1).alias("length")
        ),
    )
    return dropped_lines.select(
        "key",
        size("gaps").alias("n_dropped"),
        F.filter(runs, lambda run: run["length"] > 0).alias("kept_runs"),
    )


def apply_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, counts: bool = True
) -> DataFrame:
    """Filter each text to its kept lines, adding ``n_lines`` and ``n_dropped`` if ``counts`` is set.

    Texts without a bitmap, including nulls, are unchanged. A text with no kept lines becomes empty.
    """
    joined, bitmap_col = join_results(docs, document_key(), bitmaps)
    runs = col(bitmap_col)["kept_runs"]

    def join_kept_lines(lines: Column) -> Column:
        slices = transform(
            runs, lambda run: F.slice(lines, run["start"] + 1, run["length"])
        )
        return array_join(flatten(slices), "\n")

    # Bind the lines to a function argument so the text is split once rather than once per run.
    text = when(runs.isNull(), col("text")).otherwise(
        transform(array(_split_lines()), join_kept_lines)[0]
    )
    count_columns = {
        "n_lines": size(_split_lines()).cast("bigint"),
        "n_dropped": zeroifnull(col(bitmap_col)["n_dropped"]).cast("bigint"),
    }
    return with_text(joined, text, count_columns if counts else None).drop(bitmap_col)


def _split_lines() -> Column:
    return split(coalesce("text", lit("")), "\n")


def _line_occurrences(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the hash, document key and position of each line that meets the minimum length."""
    split_docs = docs.select(document_key().alias("key"), _split_lines().alias("lines"))
    lines = split_docs.withColumn("n_lines", size("lines")).select(
        "key", "n_lines", posexplode_outer("lines").alias("line", "content")
    )
    trimmed = lines.withColumn("content", btrim("content", lit(WHITESPACE)))
    normalized = trimmed.where(length("content") >= min_chars).withColumn(
        "content", _ascii_lower(col("content"))
    )
    hashes = {
        name: xxhash64(lit(seed), "content") for seed, name in enumerate(_HASH_COLUMNS)
    }
    return normalized.withColumns(hashes).drop("content")


def _ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z. ASCII text uses ``lower``, which is equivalent and much faster."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def _find_duplicate_occurrences(
    occurrences: DataFrame, min_documents: int
) -> DataFrame:
    """Return occurrences of lines found under at least ``min_documents`` ids, except the highest.

    Hot lines that would overload a partition are salted by document key and position, which spreads
    out even a single id. No salt bucket sees all of a line's documents, so the highest id and the
    document count come from a pre-aggregated table with fewer than two rows per partition.
    """
    hot_keys = _find_hot_lines(occurrences)
    rows = occurrences.withColumn("doc_id", col("key.doc_id"))
    salt = pmod(xxhash64("key", "line"), hot_keys.pieces()) if hot_keys else lit(0)
    partition_cols = [*_HASH_COLUMNS, "piece"]
    sort_cols = [desc("doc_id"), "line"]
    partitioned = rows.withColumn("piece", salt).repartitionByRange(*partition_cols)
    window = Window.partitionBy(*partition_cols).orderBy(sort_cols[0])
    ranked = (
        partitioned.sortWithinPartitions(*partition_cols, *sort_cols)
        .withColumns(
            {"owner": first("doc_id").over(window), "rank": dense_rank().over(window)}
        )
        .withColumn("holders", F.max("rank").over(Window.partitionBy(*partition_cols)))
    )
    if hot_keys:
        hot_groups = rows.where(hot_keys.matches()).groupBy(*_HASH_COLUMNS)
        hot_totals = hot_groups.agg(
            F.max("doc_id").alias("hot_owner"),
            count_distinct(struct("doc_id")).alias("hot_holders"),
        )
        ranked = ranked.join(broadcast(hot_totals), _HASH_COLUMNS, "left").withColumns(
            {name: coalesce(f"hot_{name}", name) for name in ("owner", "holders")}
        )
    is_owner = col("doc_id").eqNullSafe(col("owner"))
    return ranked.where((col("holders") >= min_documents) & ~is_owner)


def _find_hot_lines(occurrences: DataFrame) -> HotKeys:
    num_splits = SPLITS_PER_PARTITION * shuffle_partitions(occurrences.sparkSession)
    return find_hot_keys(
        occurrences, _HASH_COLUMNS, min_rows=max(2, occurrences.count() // num_splits)
    )
