"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.llm import near_duplicates
from marquee.llm.jobs import near_duplicate_groups
from marquee.llm.lsh_forest import Forest
from marquee.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from marquee.llm.shingles import ShingleSimilarity
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    assert_conflicting_columns_unchanged,
    add_conflicting_columns,
    replace_words,
    create_docs_df,
    generate_text,
    read_input_rows,
)

pytestmark = pytest.mark.usefixtures("together")

SIMILARITY = ShingleSimilarity(3, Fraction(85, 100))
COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def get_shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[n : n + 3]) for n in range(max(len(words) - 2, min(len(words), 1)))
    }


def reference_near_duplicates(rows: list[tuple]) -> list[tuple]:
    shingles = {doc_id: get_shingles(text) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for left_id, right_id in combinations(shingles, 2):
        overlap = len(shingles[left_id] & shingles[right_id])
        if overlap and 100 * overlap >= 85 * (
            len(shingles[left_id]) + len(shingles[right_id]) - overlap
        ):
            merged = groups[left_id] | groups[right_id]
            groups |= dict.fromkeys(merged, merged)
    return sorted(
        (n, len(shingles[n]), min(groups[n]), n == min(groups[n])) for n in shingles
    )


def generate_near_duplicates(seed: int, num_copies: int, max_edits: int) -> list[str]:
    rng = random.Random(seed)
    original = generate_text(seed, 150)
    edit_positions = (
        rng.sample(range(150), rng.randint(1, max_edits)) for _ in range(num_copies)
    )
    return [
        replace_words(original, *positions, mark=rng.randint(0, 1))
        for positions in edit_positions
    ]


@settings(deadline=None)
@given(st.lists(st.text("aAb É\n\v\xa0", max_size=30), min_size=1))
def test_shingle_hashing_preserves_intersection_sizes(texts):
    hashed = [set(hashes) for hashes in SIMILARITY.sets(pa.array(texts, pa.binary()))]
    unhashed = [get_shingles(text) for text in texts]
    actual, expected = (
        [len(a & b) for a in sets for b in sets] for sets in (hashed, unhashed)
    )
    assert actual == expected


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 1])
def test_forest_bounds_false_negative_rate_at_threshold(threshold):
    forest = Forest.for_threshold(threshold)
    assert (1 - threshold**forest.min_depth) ** forest.trees <= 1e-5


def test_prefix_collision_rate_matches_minhash_probability():
    texts = [generate_text(n, 187) for n in range(300)]
    texts += [replace_words(text, 10, 40, 70, 100, 130) for text in texts]
    forest = Forest.for_threshold(0.85)
    signatures = forest.signatures(SIMILARITY.sets(pa.array(texts, pa.binary())))
    original, edited = np.frombuffer(b"".join(signatures), np.uint8).reshape(
        2, 300, forest.trees, -1
    )
    same_bucket = (original == edited)[:, :, : 1 + forest.min_depth].all(axis=2)
    assert same_bucket.mean() == pytest.approx(0.85**forest.min_depth, abs=0.02)


def test_depth_increases_only_for_oversized_buckets():
    forest = Forest(trees=1, min_depth=2, max_depth=9, leaf_size=2)
    assert forest.depths(np.array([3, 0, 5, 7, 5, 1, 9, 9])).tolist() == [
        2,
        2,
        6,
        6,
        6,
        2,
        9,
        9,
    ]


def test_candidate_count_is_bounded_for_large_cluster(spark):
    texts = generate_near_duplicates(1, 400, 2)
    forest = Forest.for_threshold(0.85)
    signatures = forest.signatures(SIMILARITY.sets(pa.array(texts, pa.binary())))
    signatures_df = spark.createDataFrame(
        pa.table({"node": range(400), "signature": signatures})
    )
    pairs = forest.candidates(forest.plant(signatures_df)).collect()
    assert {node for pair in pairs for node in pair} == set(range(400))
    assert len(pairs) <= 3 * 400


def test_matches_reference_with_hot_buckets_chains_and_threshold_boundary(
    splitting_spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "BLOCK_NODES", 16)
    at_threshold = generate_text("at", 39)
    chained = generate_text("chain", 60)
    boilerplate = generate_text("plate", 100)
    texts = (
        generate_near_duplicates(1, 120, 5)
        + [generate_text("same", 30)] * 40
        + [None, "", " ", "a b", "A\tb", "a"]
    )
    texts += [
        at_threshold,
        replace_words(at_threshold, 9),
        generate_text("by", 38),
        replace_words(generate_text("by", 38), 9),
    ]
    texts += [replace_words(chained, *range(0, step, 5)) for step in range(0, 60, 5)]
    texts += [f"{boilerplate} {generate_text(n, 5 + n)}" for n in range(40)]
    random.Random(1).shuffle(texts)
    rows = list(enumerate(texts, -20))
    groups_df = group_near_duplicates(create_docs_df(splitting_spark, rows), 3, 0.85)
    assert collect_sorted_rows(groups_df, *COLUMNS) == reference_near_duplicates(rows)


def test_finds_pairs_missed_by_neighbour_search(spark):
    rows = list(enumerate(generate_near_duplicates(2, 40, 4)))
    forest = Forest(trees=25, min_depth=6, leaf_size=100, neighbours=0)
    groups_df = group_near_duplicates(create_docs_df(spark, rows), 3, 0.85, forest)
    assert collect_sorted_rows(groups_df, *COLUMNS) == reference_near_duplicates(rows)


@pytest.mark.parametrize("session", ["spark", "splitting_spark"])
def test_finds_pair_with_only_one_document_in_hot_bucket(session, request, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_NODES", 4)
    forest = Forest(trees=25, min_depth=6, leaf_size=100, neighbours=0)

    def get_buckets(text: str) -> set[bytes]:
        (signature,) = forest.signatures(SIMILARITY.sets(pa.array([text], pa.binary())))
        starts = range(0, len(signature), 1 + forest.max_depth)
        return {signature[start : start + 1 + forest.min_depth] for start in starts}

    boilerplate = generate_text("plate", 100)
    hot_bucket_texts = [f"{boilerplate} {generate_text(n, 20)}" for n in range(20)]
    bucket_sizes = Counter(
        bucket for text in hot_bucket_texts for bucket in get_buckets(text)
    )
    originals = (f"{boilerplate} {generate_text(f'own {n}', 60)}" for n in range(200))
    pair = next(
        (text, edited)
        for text, edited in (
            (text, replace_words(text, 20, 40, 60, 80)) for text in originals
        )
        if max(bucket_sizes[bucket] for bucket in get_buckets(text)) > 4
        and get_buckets(edited).isdisjoint(bucket_sizes)
    )
    rows = list(enumerate([*pair, *hot_bucket_texts]))
    expected = reference_near_duplicates(rows)
    assert [doc_id for doc_id, *_, is_kept in expected if not is_kept] == [1]
    groups_df = group_near_duplicates(
        create_docs_df(request.getfixturevalue(session), rows), 3, 0.85, forest
    )
    assert collect_sorted_rows(groups_df, *COLUMNS) == expected


def test_keeps_one_row_per_group(spark):
    text = generate_text(1, 100)
    long_text = generate_text(2, 100_000)
    unique_text = generate_text(3, 20)
    rows = [
        (None, text),
        (7, replace_words(text, 50)),
        (5, text),
        (5, text),
        (8, long_text),
        (9, long_text + " x"),
    ]
    rows += [(None, unique_text), (10, None), (11, ""), (5, generate_text(4, 9))]
    docs_df = add_conflicting_columns(create_docs_df(spark, rows))
    deduplicated = drop_near_duplicates(docs_df)
    assert deduplicated.dtypes == docs_df.dtypes
    deduplicated = deduplicated.collect()
    assert Counter(row[:2] for row in deduplicated) == Counter(
        [(5, text), (8, long_text), *rows[6:]]
    )
    assert_conflicting_columns_unchanged(deduplicated)


def test_empty_table(spark):
    assert drop_near_duplicates(create_docs_df(spark, [])).isEmpty()


def test_job_matches_reference(spark, data):
    rows = [(doc["doc_id"], doc["text"]) for doc in read_input_rows(data("sf0.01"))]
    assert collect_sorted_rows(
        near_duplicate_groups(spark, data("sf0.01"))
    ) == reference_near_duplicates(rows)
