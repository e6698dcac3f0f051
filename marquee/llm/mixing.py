"""Weighted mixing of data sources with word-level budgets.

Each source's documents are ordered by hash and read in that order, for multiple epochs if needed,
until the source's budget is reached. Range partitioning spreads a large source over many tasks.
Running totals are computed within each partition and offset by the preceding partitions' totals.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    spark_partition_id,
    split,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from marquee.llm.documents import (
    NON_SPACE,
    SPACE,
    join_results,
    document_key,
    unique_column_name,
    with_text,
    word_count,
)
from marquee.operators.ordered import SUM, WHOLE_TABLE
from marquee.storage.scratch import materialize


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)`` rows, assigned round-robin in code point order with nulls last."""
    sources = docs.select("source").distinct()
    ranked = WHOLE_TABLE.with_position(sources, "place", [asc_nulls_last("source")])
    cycle_index = ((col("place") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source", lit([float(w) for w in cycle])[cycle_index].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words to sample from each document.

    The total budget is ``volume`` times the corpus word count, allocated according to the
    ``(source, weight)`` rows in ``weights``. Each source is capped at ``max_epochs`` epochs, and any
    shortfall is redistributed to the others by weight. Sources without a positive weight contribute
    nothing. A null source is treated like any other, and a null or empty text has no words.

    Returns ``key``, ``doc_id``, ``source``, ``copies``, ``size`` (words), ``source_size``,
    ``target`` (the source's word budget) and ``taken`` (words per copy, across all epochs). Each
    source contributes its target rounded to a whole word. Rows with the same id, source and text
    are ``copies`` of one document and are treated identically; if the cutoff falls on them, their
    source is under budget by less than one word per copy. The plan is deterministic for the given
    rows and seed. Empty input returns an empty plan.
    """
    grouped = docs.groupBy(
        _source_document_key().alias("key"), word_count("text").alias("size")
    )
    doc_sizes = materialize(
        grouped.agg(count("*").alias("copies")), "sizes"
    ).withColumns(
        {
            "group": struct("key.source"),
            "draw": xxhash64(lit(seed), "key"),
            "words": col("size") * col("copies"),
        }
    )
    # Materialize the partition ids, because Spark picks new range boundaries on every evaluation.
    partitioned = doc_sizes.repartitionByRange("group", "draw").withColumn(
        "slice", spark_partition_id()
    )
    materialized = materialize(partitioned, "mix-order")

    partition_totals = materialized.groupBy("group", "slice").agg(
        F.sum("words").alias("words")
    )
    partition_offsets = partition_totals.select(
        "group", "slice", _preceding_word_count(["group"], ["slice"]).alias("start")
    )
    sources = materialized.groupBy("group").agg(F.sum("words").alias("source_size"))
    budgets = partition_offsets.join(
        _allocate_word_budgets(sources, weights, volume, max_epochs), "group"
    )
    word_offset = col("start") + _preceding_word_count(
        ["group", "slice"], ["draw", "key"]
    )
    doc_offsets = materialized.join(budgets, ["group", "slice"]).withColumn(
        "before", word_offset
    )

    budget = F.round("target").cast("bigint")
    epoch_size = greatest("source_size", lit(1))
    partial_epoch_words = greatest(
        lit(0), least("words", budget % epoch_size - col("before"))
    )
    sampled_words = _integer_divide(budget, epoch_size) * col("size") + _integer_divide(
        partial_epoch_words, col("copies")
    )
    return doc_offsets.withColumn("taken", sampled_words).select(
        "key",
        "key.doc_id",
        "key.source",
        "copies",
        "size",
        "source_size",
        "target",
        "taken",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Emit each row once per epoch in which the plan samples it, keeping the columns of ``docs``.

    The document that exhausts a source's budget is truncated after the last word that fits. Rows
    with no sampled words, such as empty texts, are dropped.
    """
    joined, plan_col = join_results(
        docs, _source_document_key(), plan.select("key", "size", "taken")
    )
    size = col(plan_col)["size"]
    sampled_words = col(plan_col)["taken"]
    remaining_col = unique_column_name(joined, "words_left")
    repeated = joined.withColumn(
        remaining_col,
        explode(when(sampled_words > 0, sequence(sampled_words, lit(1), -size))),
    )
    text = when(
        col(remaining_col) < size, _truncate_to_words(col(remaining_col))
    ).otherwise(col("text"))
    return with_text(repeated, text).drop(plan_col, remaining_col)


def _allocate_word_budgets(
    sources: DataFrame, weights: DataFrame, volume: float, max_epochs: int
) -> DataFrame:
    """Allocate budgets by water-filling: each source gets ``min(capacity, weight * level)``.

    Sources saturate in order of capacity per unit weight. Assuming the first k are saturated never
    overestimates the common level, and the correct k gives it exactly, so take the maximum over k.
    """
    positive_weights = weights.where(col("weight") > 0).groupBy(
        struct("source").alias("group")
    )
    weighted = sources.join(
        positive_weights.agg(F.sum("weight").alias("weight")), "group", "left"
    )
    weighted = materialize(
        weighted.withColumn("capacity", col("source_size") * max_epochs), "sources"
    )
    total_budget = weighted.agg(F.sum("source_size") * volume).scalar()

    active_sources = weighted.dropna(subset="weight").withColumn(
        "room", expr("capacity / weight")
    )
    active_sources = WHOLE_TABLE.with_before(
        active_sources, "full", SUM, "capacity", ["room", "group"]
    )
    active_sources = WHOLE_TABLE.with_before(
        active_sources, "later", SUM, "weight", [desc("room"), desc("group")]
    )
    candidate_levels = (total_budget - zeroifnull("full")) / (
        col("weight") + zeroifnull("later")
    )
    level = (
        active_sources.select(candidate_levels.alias("level"))
        .agg(F.max("level"))
        .scalar()
    )
    target = least(zeroifnull(col("weight") * level), col("capacity")).cast("double")
    return weighted.select("group", "source_size", target.alias("target"))


def _source_document_key() -> Column:
    return document_key("source")


def _preceding_word_count(
    partition_cols: Sequence[str], sort_cols: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum("words").over(window), lit(0))


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)


def _truncate_to_words(num_words: Column) -> Column:
    """Truncate the text to its first ``num_words`` words, preserving the original whitespace."""
    words = split("text", f"(?<={NON_SPACE})(?={SPACE})")
    return array_join(F.slice(words, 1, num_words.cast("int")), "")
