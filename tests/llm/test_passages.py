"""Test passage deduplication against a reference that indexes every sliding window."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.llm.anchors import find_segments
from marquee.llm.arrays import concat_texts
from marquee.llm.jobs import passage_dedup
from marquee.llm.passages import remove_repeated_passages
from marquee.llm.suffix_arrays import SuffixArrayFamily
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    add_conflicting_columns,
    create_docs_df,
    generate_text,
    sha256,
    read_input_rows,
)

pytestmark = pytest.mark.usefixtures("together")


def reference_deduplicate_passages(rows: list[tuple], width: int = 50) -> list[tuple]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for start in range(len(text) - width + 1):
            first_doc_by_window.setdefault(text[start : start + width], doc_id)
    result = []
    for doc_id, text in texts:
        removed_mask = np.zeros(len(text), bool)
        for start in range(len(text) - width + 1) if doc_id is not None else ():
            if first_doc_by_window[text[start : start + width]] < doc_id:
                removed_mask[start : start + width] = True
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        spans = tuple(zip(boundaries[::2], boundaries[1::2], strict=True))
        result.append(
            (
                doc_id,
                len(text),
                spans,
                np.frombuffer(text, np.uint8)[~removed_mask].tobytes(),
            )
        )
    return result


def assert_matches_reference(spark, rows: list[tuple], width: int = 50) -> None:
    result = remove_repeated_passages(
        add_conflicting_columns(create_docs_df(spark, rows)), width
    ).collect()
    actual = [
        (*row[:2], tuple(map(tuple, row.removed)), bytes(row.remaining))
        for row in result
    ]
    assert Counter(actual) == Counter(reference_deduplicate_passages(rows, width))


def test_suffix_arrays_find_first_occurrences_with_logarithmic_level_count():
    text = bytes(random.Random(1).choices(b"\x00 a\xff", k=4005))
    suffix_arrays = SuffixArrayFamily(np.frombuffer(text, np.uint8), 6)
    for start in range(0, 4000, 50):
        first_offsets = suffix_arrays.add(np.arange(start, start + 50))
        assert first_offsets.tolist() == [
            text.find(text[n : n + 6]) for n in range(start, start + 50)
        ]
        size_classes = [len(level).bit_length() for level in suffix_arrays.levels]
        assert size_classes == sorted(set(size_classes), reverse=True)
    for level in suffix_arrays.levels:
        prefixes = [text[n : n + 6] for n in level]
        assert prefixes == sorted(set(prefixes))


@settings(deadline=None)
@given(st.lists(st.text("ab", max_size=60), min_size=1), st.integers(8, 24))
def test_segments_cover_every_window_once_and_equal_windows_share_an_anchor(
    texts, width
):
    data, offsets = concat_texts(pa.array(texts, pa.binary()))
    covered, anchors = [], {}
    for row, segment_start, num_windows, anchor in zip(
        *find_segments(data, offsets, width), strict=True
    ):
        for start in range(
            segment_start - offsets[row], segment_start - offsets[row] + num_windows
        ):
            covered.append((row, start))
            assert (
                anchors.setdefault(texts[row][start : start + width], anchor) == anchor
            )
    assert covered == [
        (n, k) for n, text in enumerate(texts) for k in range(len(text) - width + 1)
    ]


@pytest.mark.parametrize("split", [False, True])
def test_handles_edge_cases_duplicates_and_frequent_passage(
    spark, splitting_spark, split
):
    frequent_passage = generate_text("hot", 12)
    long_text = generate_text("long", 30_000)
    exact_window = "0123456789" * 5
    rows = [
        (100 + n, f"{generate_text(n, 4)} {frequent_passage} {generate_text(-n, 3)}")
        for n in range(1, 200)
    ]
    rows += [
        (1, None),
        (2, ""),
        (3, "short"),
        (4, "short"),
        (None, frequent_passage),
        (None, long_text[:200]),
    ]
    rows += [
        (5, f"<{exact_window}>"),
        (6, f"[{exact_window}]"),
        (7, f"({exact_window[:49]})"),
        (-8, "é" * 40),
    ]
    rows += [
        (9, "è" + "é" * 30),
        (10, f"{long_text[:90]} {long_text[:90]}"),
        (11, long_text),
        (12, long_text),
    ]
    rows += [
        (13, long_text[500:700]),
        (13, long_text[500:700]),
        (13, "x" + long_text[600:900]),
    ]
    rows += [
        (14, generate_text(14, 30)),
        (14, generate_text(14, 20)),
        (15, long_text[-30:]),
        (16, long_text[-30:] * 2),
    ]
    assert_matches_reference(splitting_spark if split else spark, rows)


@pytest.mark.parametrize("crowded", [5, None])
def test_handles_skewed_doc_id(splitting_spark, crowded):
    early_passage = generate_text("early", 12)
    late_passage = generate_text("late", 12)
    rows = [
        (crowded, f"{generate_text(n, 5)} {(early_passage, late_passage, '')[n % 3]}")
        for n in range(150)
    ]
    assert_matches_reference(
        splitting_spark, [(1, early_passage), (9, late_passage), *rows, *[rows[0]] * 80]
    )


def test_handles_crc32_collision_within_doc_id(spark):
    suffix = "-" * 42
    assert_matches_reference(
        spark,
        [(1, f"plumless{suffix}"), (2, f"plumless{suffix}"), (2, f"buckeroo{suffix}")],
    )


def test_handles_dense_overlaps_with_small_alphabet(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choices("a\x00", k=rng.randint(0, 90))) for _ in range(60)]
    assert_matches_reference(spark, list(enumerate(texts)), 13)


@pytest.mark.parametrize(
    "rows", [[], [(1, generate_text(1, 50)), (2, generate_text(2, 50))]]
)
def test_no_repeated_passages(spark, rows):
    assert_matches_reference(spark, rows)


def test_job_matches_reference_and_reuses_exchange(splitting_spark, data):
    rows = [(doc["doc_id"], doc["text"]) for doc in read_input_rows(data("sf0.01"))]
    expected = [
        (doc_id, size, size - len(remaining), len(spans), sha256(remaining))
        for doc_id, size, spans, remaining in reference_deduplicate_passages(rows)
    ]
    result_df = passage_dedup(splitting_spark, data("sf0.01"))
    assert collect_sorted_rows(result_df) == sorted(expected)
    assert "ReusedExchange" in result_df._jdf.queryExecution().executedPlan().toString()
