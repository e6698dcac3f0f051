"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import os
import random
import struct
import sys

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from marquee.llm.bpe import NO_RANK, SPLIT_PATTERN, RankQueue, Vocabulary, read_ranks
from marquee.llm.jobs import RANK_FILE, load_default_tokenizer, token_checksums
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    assert_conflicting_columns_unchanged,
    add_conflicting_columns,
    create_docs_df,
    generate_text,
    sha256,
    read_input_rows,
)

BYTE_RANKS = {bytes([value]): value for value in range(256)}


def make_reference_encoder(ranks: dict):
    encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


@pytest.fixture(scope="module")
def pair(ranks):
    return Vocabulary(ranks), make_reference_encoder(ranks)


def assert_matches_reference(
    vocabulary: Vocabulary, reference_encoder, texts: list[str]
) -> None:
    token_ids = vocabulary.encode(pa.array(texts, pa.binary()))
    assert token_ids.to_pylist() == [reference_encoder(text) for text in texts]
    assert vocabulary.decode(token_ids).to_pylist() == [text.encode() for text in texts]


def test_queue_pops_buckets_in_ascending_rank_order():
    queue = RankQueue(300_000)
    queue.push(np.array([299_999, 64, NO_RANK, 4096, 64]), np.arange(5))
    rank, bucket = queue.pop()
    assert (rank, sorted(bucket)) == (64, [1, 4])
    queue.push(np.array([0]), np.array([9]))
    assert [queue.pop()[0] for _ in range(3)] == [0, 4096, 299_999]
    assert not queue


@settings(deadline=None)
@given(texts=st.lists(st.text("aast'l 19٣\n\t\x00\x1c\x85\xa0.=éßж語😀́"), min_size=1))
def test_arbitrary_text_encoding_matches_tiktoken(pair, texts):
    assert_matches_reference(*pair, texts)


def test_character_classes_match_tiktoken_for_all_assigned_code_points():
    characters = regex.findall(
        r"[^\p{Cn}\p{Cs}\p{Co}]", "".join(map(chr, range(sys.maxunicode)))
    )
    # A probe merges with the next byte only if both are in the same pre-token.
    probes = [probe.encode() + byte for probe in "a1" for byte in BYTE_RANKS]
    ranks = BYTE_RANKS | {
        token: rank for rank, token in enumerate(probes, len(BYTE_RANKS))
    }
    texts = [f"a{character} 1{character}" for character in characters]
    assert_matches_reference(Vocabulary(ranks), make_reference_encoder(ranks), texts)


def test_very_long_pre_tokens(pair):
    long_word = generate_text(1, 5_000).replace(" ", "")
    assert_matches_reference(
        *pair, ["a" * 30_001, " " * 20_000, "ha" * 9_999, long_word, "<|endoftext|>"]
    )


@pytest.mark.parametrize("seed", range(40))
def test_random_merge_ranks_match_tiktoken(seed):
    rng = random.Random(seed)

    def generate_string(max_length: int) -> str:
        return "".join(rng.choices("ab", k=rng.randint(2, max_length)))

    tokens = dict.fromkeys(generate_string(5).encode() for _ in range(30))
    ranks = BYTE_RANKS | {
        token: rank for rank, token in enumerate(tokens, len(BYTE_RANKS))
    }
    assert_matches_reference(
        Vocabulary(ranks),
        make_reference_encoder(ranks),
        [generate_string(30) for _ in range(30)],
    )


def test_rejects_incomplete_vocabulary_and_unknown_token_ids():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})
    for unknown_id in (-1, 256, 999):
        with pytest.raises(IndexError):
            Vocabulary(BYTE_RANKS | {b"ab": 257}).decode(pa.array([[unknown_id]]))


def test_edge_case_rows_round_trip(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "né"),
        (3, "x y"),
        (3, "x y"),
        (4, "z" * 2_000_000),
    ]
    tokenizer = load_default_tokenizer(spark)
    tokenized = tokenizer.tokenize(
        add_conflicting_columns(create_docs_df(spark, rows)).withColumn(
            "n_tokens", lit("")
        )
    )
    columns = {"encoded": tokenizer.encode(), "decoded": tokenizer.decode("token_ids")}
    result = tokenized.withColumns(columns).collect()
    assert len(result) == len(rows)
    for row in result:
        assert (row.encoded, row.decoded) == (row.token_ids, (row.text or "").encode())
        assert (row.n_tokens, row.decoded_sha256) == (
            len(row.token_ids),
            sha256(row.decoded),
        )
    assert_conflicting_columns_unchanged(result)
    assert tokenizer.tokenize(create_docs_df(spark, [])).collect() == []


def test_job_matches_tiktoken(spark, data, pair):
    expected = []
    for doc in read_input_rows(data("sf0.01")):
        token_ids = pair[1](doc["text"])
        packed = struct.pack(f"<{len(token_ids)}I", *token_ids)
        expected.append(
            (
                doc["doc_id"],
                len(token_ids),
                sha256(packed),
                sha256(doc["text"].encode()),
            )
        )
    assert collect_sorted_rows(token_checksums(spark, data("sf0.01"))) == sorted(
        expected
    )
