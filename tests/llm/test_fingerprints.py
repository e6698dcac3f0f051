"""Tests for similarity digests."""

import base64
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from marquee.cli import main
from marquee.llm import fingerprints
from marquee.llm.__main__ import JOBS
from marquee.llm.arrays import concat_texts
from marquee.llm.fingerprints import (
    fingerprint,
    fit_rarity_ranks,
    fingerprint_similarity,
    with_fingerprints,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    assert_conflicting_columns_unchanged,
    add_conflicting_columns,
    create_docs_df,
    generate_text,
    read_input_rows,
)

RANKS = np.arange(fingerprints.ENTROPY_CLASSES + 1, dtype=np.uint32)


def reference_entropy_class(window: bytes) -> float:
    probabilities = [count / len(window) for count in Counter(window).values()]
    return -1000 * sum(p * math.log2(p) for p in probabilities) / math.log2(len(window))


def test_rolling_entropy_and_feature_selection_match_reference():
    text = (generate_text(1, 150) + "x" * 90 + generate_text(2, 50)).encode()
    data, offsets = concat_texts(pa.array([text]))
    num_windows = len(text) - 63
    classes = fingerprints._entropy_classes(data, offsets, 0, num_windows).tolist()
    expected_classes = [
        reference_entropy_class(text[start : start + 64])
        for start in range(num_windows)
    ]
    assert classes == pytest.approx(expected_classes, abs=1.1)

    voting_ranges = (
        range(max(0, start), min(num_windows, start + 64))
        for start in range(-63, num_windows)
    )
    votes = Counter(
        min(candidates, key=classes.__getitem__) for candidates in voting_ranges
    )
    expected_starts = sorted(
        start for start, vote_count in votes.items() if vote_count >= 16
    )
    assert (
        fingerprints._select_feature_windows(data, offsets, RANKS).tolist()
        == expected_starts
    )


def test_digest_is_independent_of_batching_and_block_boundaries(monkeypatch):
    texts = [
        generate_text(n, size).encode()
        for n, size in enumerate([300, 0, 3, 11, 2000, 1, 40])
    ]
    unbatched_digests = [
        fingerprints._compute_digests(pa.array([text]), RANKS)[0].as_py()
        for text in texts
    ]
    monkeypatch.setattr(fingerprints, "BLOCK_BYTES", 257)
    assert (
        fingerprints._compute_digests(pa.array(texts), RANKS).to_pylist()
        == unbatched_digests
    )


def test_rarer_entropy_classes_rank_first(spark):
    rarity_ranks = fit_rarity_ranks(
        create_docs_df(spark, [(1, "ab" * 500), (2, "abcd" * 50)])
    )
    two_letter_class = 1000 // 6
    four_letter_class = 2000 // 6
    assert (rarity_ranks[four_letter_class], rarity_ranks[two_letter_class]) == (
        999,
        1000,
    )


def test_similarity_is_symmetric_and_proportional_to_overlap(spark):
    text = generate_text(1, 6000)
    other_text = generate_text(2, 6000)
    prefix_lengths = {
        overlap_pct: len(text) * overlap_pct // 100
        for overlap_pct in (0, 25, 50, 90, 100)
    }
    rows = [
        (overlap_pct, text, text[:length] + other_text[length : len(text)])
        for overlap_pct, length in prefix_lengths.items()
    ]
    docs = create_docs_df(spark, rows, "twin")
    rarity_ranks = fit_rarity_ranks(docs)
    left = fingerprint("text", rarity_ranks)
    right = fingerprint("twin", rarity_ranks)
    scores = collect_sorted_rows(
        docs.select(
            "doc_id",
            fingerprint_similarity(left, right),
            fingerprint_similarity(right, left),
        )
    )
    for overlap_pct, forward, backward in scores:
        assert forward == backward == pytest.approx(overlap_pct / 100, abs=0.06)
    assert scores[-1][1] == 1


def test_edge_case_rows(spark):
    rows = [(1, None), (2, ""), (3, "hi"), (3, "hi"), (None, "ho"), (4, "a" * 999)]
    docs = with_fingerprints(
        add_conflicting_columns(
            create_docs_df(spark, [*rows, (5, generate_text(1, 200_000))])
        )
    )
    result = docs.collect()
    digests = {row.doc_id: row.fingerprint for row in result}
    assert len({(row.doc_id, row.fingerprint) for row in result}) == len(result) - 1
    sizes = {
        doc_id: len(base64.b64decode(digest)) for doc_id, digest in digests.items()
    }
    assert [sizes[doc_id] for doc_id in (1, 2, 3, None, 4)] == [0, 0, 256, 256, 256]
    assert sizes[5] > 100 * 256
    assert_conflicting_columns_unchanged(result)

    pairs = [(None, ""), ("", digests[3]), (digests[3], digests[None])]
    pairs = create_docs_df(spark, [(n, *pair) for n, pair in enumerate(pairs)], "twin")
    assert collect_sorted_rows(
        pairs.select("doc_id", fingerprint_similarity("text", "twin"))
    ) == [(0, 1), (1, 0), (2, 0)]


def test_empty_table(spark):
    assert with_fingerprints(create_docs_df(spark, [])).collect() == []


def test_cli_saves_one_digest_per_document(spark, data, folder):
    main(["document_fingerprints", data("sf0.001"), "--save", folder], JOBS)
    digests = dict(spark.read.parquet(folder).collect())
    pairs = {
        (doc["text"], digests[doc["doc_id"]])
        for doc in read_input_rows(data("sf0.001"))
    }
    assert len(pairs) == len({text for text, _ in pairs})
