"""Tests for mixing sources according to target weights."""

from collections import Counter

import pytest

from marquee.llm.jobs import source_mix, plan_default_mix
from marquee.llm.mixing import apply_mix, plan_mix
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    assert_conflicting_columns_unchanged,
    add_conflicting_columns,
    create_docs_df,
    generate_text,
    read_input_rows,
    split_words,
)

pytestmark = pytest.mark.usefixtures("together")


def reference_targets(
    sizes: dict, weights: dict, size_ratio: float = 1.5, max_epochs: int = 2
) -> dict:
    capped_targets, total_budget = {}, size_ratio * sum(sizes.values())
    while uncapped_sources := [
        source for source in weights if source not in capped_targets
    ]:
        words_per_weight = (total_budget - sum(capped_targets.values())) / sum(
            weights[source] for source in uncapped_sources
        )
        newly_capped = {
            s: max_epochs * sizes[s]
            for s in uncapped_sources
            if weights[s] * words_per_weight > max_epochs * sizes[s]
        }
        if not newly_capped:
            return capped_targets | {
                source: weights[source] * words_per_weight
                for source in uncapped_sources
            }
        capped_targets |= newly_capped
    return capped_targets


def create_weights_df(spark, **weights):
    return spark.createDataFrame(weights.items(), "source string, weight bigint")


def test_job_meets_target_word_count_for_each_source(spark, data):
    docs = read_input_rows(data("sf0.01"))
    sizes = Counter()
    for doc in docs:
        sizes[doc["source"]] += len(split_words(doc["text"]))
    targets = reference_targets(
        sizes, {s: (3, 1, 2)[n % 3] for n, s in enumerate(sorted(sizes))}
    )

    rows = source_mix(spark, data("sf0.01")).collect()
    assert {row.doc_id: row.size for row in rows} == {
        doc["doc_id"]: len(split_words(doc["text"])) for doc in docs
    }
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5
        assert sum(row.taken % row.size > 0 for row in source_rows) <= 1
        epochs = [row.taken / row.size for row in source_rows]
        assert max(epochs) <= min(2, min(epochs) + 1)


def test_plan_is_independent_of_source_partitioning(spark):
    rows = [
        (n, generate_text(n, 1 + n % 9), "big" if n % 10 else "small")
        for n in range(300)
    ]
    no_coalesce_spark = spark.newSession()
    no_coalesce_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    plans = (
        plan_mix(
            create_docs_df(session, rows, "source"),
            create_weights_df(session, big=1, small=1),
            0.6,
        )
        for session in (spark, no_coalesce_spark)
    )
    coalesced_rows, uncoalesced_rows = (
        collect_sorted_rows(plan, "doc_id", "taken") for plan in plans
    )
    assert coalesced_rows == uncoalesced_rows
    assert sum(sampled_words for _, sampled_words in coalesced_rows) == round(
        0.6 * sum(1 + n % 9 for n in range(300))
    )


def test_mix_of_edge_case_rows_matches_planned_word_counts(spark):
    rows = [(n, generate_text(n, 30).replace(" ", " \t"), "é") for n in range(10)]
    rows += [
        (20, None, "Z"),
        (21, "", "Z"),
        (None, generate_text(1, 7), None),
        (22, generate_text(2, 9), None),
    ]
    rows += [(23, generate_text(3, 5), "a")] * 2 + [
        (24, "\n" + generate_text(4, 100_000), "b")
    ]
    sizes = {"Z": 0, "a": 10, "b": 100_000, "é": 300, None: 16}
    targets = reference_targets(sizes, dict(zip(sizes, (3, 1, 2, 3, 1), strict=True)))

    docs = add_conflicting_columns(create_docs_df(spark, rows, "source"))
    mix = apply_mix(docs, plan_default_mix(docs))
    assert mix.dtypes == docs.dtypes
    mix = mix.collect()
    for source, target in targets.items():
        assert sum(
            len(split_words(row.text)) for row in mix if row.source == source
        ) == round(target)
    original_texts = {doc_id: text for doc_id, text, _ in rows}
    assert all(original_texts[row.doc_id].startswith(row.text) for row in mix)
    assert_conflicting_columns_unchanged(mix)


def test_unweighted_sources_are_not_sampled_and_duplicates_are_truncated_equally(spark):
    rows = [(1, generate_text(1, 10), "used")] * 2 + [
        (2, generate_text(2, 10), "idle"),
        (3, "x y", "zero"),
    ]
    plan = plan_mix(
        create_docs_df(spark, rows, "source"),
        create_weights_df(spark, used=1, zero=0),
        15 / 32,
    )
    expected = [(1, 2, 15.0, 7), (2, 1, 0.0, 0), (3, 1, 0.0, 0)]
    assert collect_sorted_rows(plan, "doc_id", "copies", "target", "taken") == expected


def test_empty_table(spark):
    docs = create_docs_df(spark, [], "source")
    assert apply_mix(docs, plan_default_mix(docs)).isEmpty()
