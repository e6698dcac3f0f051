"""Helpers to read documents, build join keys and attach results without column name collisions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    length,
    lit,
    pmod,
    regexp_count,
    shiftright,
    struct,
    xxhash64,
)

WHITESPACE = " \t\n\v\f\r"
SPACE = r"[\x20\x09-\x0D]"
NON_SPACE = r"[^\x20\x09-\x0D]"

BITMAP_FILTER_WORDS = 1 << 20


def read_table(
    spark: SparkSession, corpus_dir: str, table: str = "documents"
) -> DataFrame:
    """Read the ``<table>.parquet`` file or directory from a corpus."""
    return spark.read.parquet(f"{corpus_dir.rstrip('/')}/{table}.parquet")


def document_key(*extra_columns: Column | str) -> Column:
    """Build a null-safe struct join key, using the text hash to disambiguate duplicate ids."""
    return struct("doc_id", xxhash64("text").alias("text_hash"), *extra_columns)


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(f"{NON_SPACE}+")), lit(0)).cast("bigint")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it matches no existing column, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a top-level column."""
    temp_col = unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_col, struct_col)
    field_names = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in field_names}
    ).drop(temp_col)


def with_text(
    docs: DataFrame, text: Column, extra_columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Replace ``text``, add any extra columns, and recompute ``n_chars`` if present."""
    updated_df = docs.withColumns({"text": text, **(extra_columns or {})})
    if "n_chars" not in docs.columns:
        return updated_df
    return updated_df.withColumn("n_chars", length("text").cast("bigint"))


def join_results(
    docs: DataFrame, join_key: Column, results_df: DataFrame
) -> tuple[DataFrame, str]:
    """Left join the results as a struct column, returning the DataFrame and that column's name.

    ``results_df`` must have at most one row per ``key``; unmatched documents get a null struct. A
    shuffle hash join avoids sorting the texts.
    """
    result_col = unique_column_name(docs, "result")
    struct_df = results_df.select(struct("*").alias(result_col)).hint("shuffle_hash")
    return docs.join(struct_df, join_key == col(result_col)["key"], "left"), result_col


def split_by_bitmap_filter(
    df: DataFrame, join_key: Column | str, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches, without shuffling it.

    ``keys_df`` must have one column. Each key sets one bit in a bitmap, which is probed with
    ``join_key``. The broadcast has at most ``BITMAP_FILTER_WORDS`` rows regardless of key count;
    more keys only mean more false positives for an exact join to resolve.
    """

    def word_index(key: Column | str) -> Column:
        return pmod(shiftright(xxhash64(key), 6), lit(BITMAP_FILTER_WORDS))

    def bit_mask(key: Column | str) -> Column:
        bit_index = pmod(xxhash64(key), lit(64)).cast("int")
        return call_function("shiftleft", lit(1).cast("bigint"), bit_index)

    index_col = unique_column_name(df, "word")
    bits_col = unique_column_name(df, "bits")
    keys_by_word = keys_df.toDF("key").groupBy(word_index("key").alias(index_col))
    bitmap_df = broadcast(keys_by_word.agg(bit_or(bit_mask("key")).alias(bits_col)))
    is_set = (word_index(join_key) == col(index_col)) & (
        col(bits_col).bitwiseAND(bit_mask(join_key)) != 0
    )
    return df.join(bitmap_df, is_set, "semi"), df.join(bitmap_df, is_set, "anti")


def prefilter_by_keys(df: DataFrame, join_key: str, keys_df: DataFrame) -> DataFrame:
    """Keep the rows whose join key may be in ``keys_df``. False positives are possible."""
    return split_by_bitmap_filter(df, join_key, keys_df.select(join_key))[0]


def exclude_documents(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop documents whose :func:`document_key` is in the ``key`` column of ``keys_df``."""
    joined_df, match_col = join_results(docs, document_key(), keys_df.select("key"))
    return joined_df.where(col(match_col).isNull()).drop(match_col)
