"""Byte-level byte-pair encoding (BPE) and decoding using a table of merge ranks.

Each pre-token's bytes form a linked list. Mergeable adjacent pairs go into a bucket queue keyed by
rank, and a hierarchical bitmap finds the lowest non-empty bucket. Entries invalidated by a
neighbouring merge are skipped when popped (lazy deletion), so the running time is nearly linear in
pre-token length, whereas rescanning for the best pair would be quadratic. All distinct pre-tokens
in a batch share one queue, which lets NumPy process a whole bucket at once.
"""

import base64
import hashlib
from array import array
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from marquee.llm.arrays import (
    concat_texts,
    to_list_array,
    map_texts,
    sizes_to_offsets,
    chunk_ranges,
    run_starts,
    chunk_texts,
    encode_utf8,
)
from marquee.llm.documents import with_struct_fields

# Pre-tokenization pattern used by the public 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code points that are unassigned in Unicode 16 but are letters or digits in later versions.
# tiktoken splits using Unicode 16, so it treats them as symbols.
NEWER_UNICODE_LETTERS = regex.compile(
    "[՘֋-֌࢏౜೜₏₝-₟꟎-꟏꟒꟔"
    "꟝-꟱꭬-꭭\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010eee"
    "\U00011b0a\U00011db0-\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ea0-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U000191d2\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24"
    "\U0001df2b-\U0001dfff\U0001e6c0-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e"
    "\U0002cea2-\U0002cead\U000323b0-\U0003fc3f]"
)

BATCH_BYTES = 1 << 23
BLOCK_TOKENS = 1 << 17
NO_RANK = np.iinfo(np.int32).max


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a local rank file with one base64-encoded token and its rank per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class RankQueue:
    """A bucket priority queue of positions, keyed by rank.

    The bottom-level bitmap has a bit set for each non-empty bucket. Each higher level has a bit
    set for each non-zero 64-bit word in the level below.
    """

    def __init__(self, num_ranks: int):
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._bitmaps = [[0] * (num_ranks // 64 + 1)]
        while len(self._bitmaps[-1]) > 1:
            self._bitmaps.append([0] * (len(self._bitmaps[-1]) // 64 + 1))

    def __bool__(self) -> bool:
        return self._bitmaps[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank, skipping ``NO_RANK`` entries."""
        order = np.argsort(ranks)[: np.count_nonzero(ranks != NO_RANK)]
        ranks, positions = ranks[order], positions[order]
        starts = np.flatnonzero(run_starts(ranks))
        bounds = pairwise([*starts.tolist(), len(ranks)])
        for rank, (start, end) in zip(ranks[starts].tolist(), bounds, strict=True):
            if rank not in self._buckets:
                self._buckets[rank], index = [], rank
                for bitmap in self._bitmaps:
                    index, bit = divmod(index, 64)
                    bitmap[index] |= 1 << bit
            self._buckets[rank].append(positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest rank and its positions, with one find-first-set per level."""
        rank = 0
        for bitmap in reversed(self._bitmaps):
            rank = 64 * rank + (bitmap[rank] & -bitmap[rank]).bit_length() - 1
        index = rank
        for bitmap in self._bitmaps:
            index, bit = divmod(index, 64)
            bitmap[index] ^= 1 << bit
            if bitmap[index]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))


class Vocabulary:
    """A BPE vocabulary: merge ranks, which double as token ids, and a pre-tokenization pattern."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        byte_ids = [ranks.get(bytes([value])) for value in range(256)]
        if None in byte_ids:
            raise ValueError(
                "a byte-level vocabulary needs a rank for each of the 256 bytes"
            )
        id_to_token = {rank: token for token, rank in ranks.items()}
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pattern = regex.compile(pattern)
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )
        self._byte_ids = np.array(byte_ids, np.int32)
        self._pairs = np.array([*sorted(merges), np.iinfo(np.int64).max])
        self._pair_ranks = np.array(
            [*map(merges.get, sorted(merges)), NO_RANK], np.int32
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode binary texts as token ids, merging each distinct pre-token only once."""
        pre_tokens, indices, offsets = self._split(texts)
        ids = self.merge(pre_tokens).take(indices)
        return pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)

    def merge(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Return each pre-token's ids, applying merges by lowest rank, then leftmost position.

        A pre-token that is already in the vocabulary maps directly to its id. ``symbols`` holds the
        token starting at each position, or ``NO_RANK`` inside a token and between pre-tokens.
        ``pair_ranks`` holds the rank of merging each token with the next one.
        """
        symbols, boundaries = self._first_symbols(pre_tokens)
        next_pos = np.arange(1, len(symbols) + 1, dtype=np.int32)
        prev_pos = next_pos - 2
        pair_ranks = np.full_like(symbols, NO_RANK)
        queue = RankQueue(len(self._tokens))
        for start in range(0, len(symbols), BLOCK_TOKENS):
            block = prev_pos[start + 1 : start + 1 + BLOCK_TOKENS]
            pair_ranks[block] = self._rank(symbols[block], symbols[block + 1])
            queue.push(pair_ranks[block], block)
        while queue:
            rank, candidates = queue.pop()
            candidates = np.sort(candidates[pair_ranks[candidates] == rank])
            if not len(candidates):
                continue
            left = _drop_overlapping_pairs(candidates, next_pos)
            before, right = prev_pos[left], next_pos[left]
            after = next_pos[right]
            prev_symbols = symbols[before]
            prev_symbols[1:][before[1:] == right[:-1]] = rank
            prev_ranks = self._rank(prev_symbols, rank)
            next_ranks = self._rank(rank, symbols[after])

            # If the rank table didn't come from BPE training, a new pair may rank lower than the
            # current merge. That pair must be merged before the candidates to its right.
            if len(
                inversions := np.flatnonzero(np.minimum(prev_ranks, next_ranks) < rank)
            ):
                steps = np.array([left, before, right, after, prev_ranks, next_ranks])
                left, before, right, after, prev_ranks, next_ranks = steps[
                    :, : inversions[0] + 1
                ]
                deferred = candidates[candidates > right[-1]]
                queue.push(pair_ranks[deferred], deferred)

            symbols[left], symbols[right], pair_ranks[right] = rank, NO_RANK, NO_RANK
            next_pos[left], prev_pos[after] = after, left
            before = prev_pos[left]
            pair_ranks[left] = next_ranks
            pair_ranks[before] = prev_ranks
            changed = np.concatenate(
                [left, before[:1], before[1:][before[1:] != left[:-1]]]
            )
            queue.push(pair_ranks[changed], changed)
        starts = np.flatnonzero(symbols != NO_RANK)
        return to_list_array(
            symbols[starts], np.diff(np.searchsorted(starts, boundaries))
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list to bytes. Null lists decode as empty; unknown ids raise an error."""
        sizes = ids.value_lengths().fill_null(0).to_numpy()
        texts = []
        for start, end in chunk_ranges(sizes, BLOCK_TOKENS):
            tokens = self._tokens.take(ids[start:end].flatten())
            if tokens.null_count:
                raise IndexError("a token id is null or not in the vocabulary")
            data, offsets = concat_texts(tokens)
            bounds = pairwise(offsets[sizes_to_offsets(sizes[start:end])])
            texts += (
                data[byte_start:byte_end].tobytes() for byte_start, byte_end in bounds
            )
        return pa.array(texts, pa.binary())

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, list[int]]:
        """Dictionary-encode the pre-tokens as distinct values, indices and per-text offsets."""
        dictionary = defaultdict(count().__next__)
        indices = array("i")
        offsets = [0]
        for pre_tokens in self._pre_tokens(texts):
            indices.extend(map(dictionary.__getitem__, pre_tokens))
            offsets.append(len(indices))
        return (
            pa.array(list(dictionary), pa.large_binary()),
            np.frombuffer(indices, np.intc),
            offsets,
        )

    def _pre_tokens(self, texts: pa.Array) -> Iterator[list[str]]:
        """Yield each text's pre-tokens, treating ``NEWER_UNICODE_LETTERS`` as symbols."""
        strings = texts.cast(pa.large_binary()).view(pa.large_string())
        needs_masking = pc.match_substring_regex(
            strings, NEWER_UNICODE_LETTERS.pattern
        ).to_pylist()
        for raw, has_newer_letters in zip(texts, needs_masking, strict=True):
            text = raw.as_py().decode(errors="replace")
            if has_newer_letters:
                masked = NEWER_UNICODE_LETTERS.sub("\N{REPLACEMENT CHARACTER}", text)
                yield [
                    text[slice(*match.span())]
                    for match in self._pattern.finditer(masked)
                ]
            else:
                yield self._pattern.findall(text)

    def _first_symbols(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial symbols and the positions of the separators between pre-tokens.

        A pre-token gets one symbol if it is in the vocabulary, and one per byte otherwise.
        """
        data, offsets = concat_texts(pre_tokens)
        token_ids = pc.index_in(pre_tokens, self._tokens).fill_null(NO_RANK).to_numpy()
        symbols = self._byte_ids[data]
        symbols[np.repeat(token_ids != NO_RANK, np.diff(offsets))] = NO_RANK
        symbols[offsets[:-1][token_ids != NO_RANK]] = token_ids[token_ids != NO_RANK]
        return np.insert(symbols, offsets, NO_RANK), offsets + np.arange(len(offsets))

    def _rank(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        """Look up each pair's merge rank, or ``NO_RANK`` if it cannot be merged."""
        pairs = np.left_shift(left, 32, dtype=np.int64) | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(
            self._pairs[indices] == pairs, self._pair_ranks[indices], NO_RANK
        )


def _drop_overlapping_pairs(pairs: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs, such as in "aaaa"."""
    overlaps_next = next_pos[pairs[:-1]] == pairs[1:]
    if not overlaps_next.any():
        return pairs
    indices = np.arange(len(pairs))
    run_start = np.maximum.accumulate(
        np.where(np.append(False, overlaps_next), 0, indices)
    )
    return pairs[(indices - run_start) % 2 == 0]


class Tokenizer:
    """Spark column functions for a BPE vocabulary. Special tokens are encoded as ordinary text."""

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ):
        self._vocabulary = spark.sparkContext.broadcast(Vocabulary(ranks, pattern))

    def encode(self, text: Column | str = "text") -> Column:
        """Encode the full text as token ids, treating null as empty and invalid UTF-8 as U+FFFD."""
        vocabulary = self._vocabulary
        return map_texts(
            lambda texts: vocabulary.value.encode(texts),
            pa.list_(pa.int32()),
            text,
            BATCH_BYTES,
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an id array to bytes, which may end mid-character. Null decodes as empty."""
        vocabulary = self._vocabulary

        def decode(id_lists: pa.Array) -> pa.Array:
            return vocabulary.value.decode(id_lists)

        return arrow_udf(decode, "binary")(ids)

    def tokenize(self, docs: DataFrame) -> DataFrame:
        """Add ``token_ids``, ``n_tokens`` and two checksums for auditing stored tokens.

        ``ids_sha256`` hashes the ids as little-endian 32-bit integers. ``decoded_sha256`` hashes
        the decoded bytes, so it matches the text's checksum if the round trip is lossless. Rows are
        encoded independently and without truncation, regardless of id or length. Null or empty
        text produces no ids.
        """
        vocabulary = self._vocabulary

        def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for chunk in chunk_texts(texts, BATCH_BYTES):
                    yield _audit_tokens(
                        vocabulary.value, vocabulary.value.encode(chunk)
                    )

        schema = "token_ids array<int>, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
        return with_struct_fields(docs, arrow_udf(tokenize, schema)(encode_utf8()))


def _audit_tokens(vocabulary: Vocabulary, ids: pa.ListArray) -> pa.StructArray:
    packed = (row.values.to_numpy().astype("<u4") for row in ids)
    decoded = (row.as_buffer() for row in vocabulary.decode(ids))
    fields = {
        "token_ids": ids,
        "n_tokens": ids.value_lengths().cast(pa.int64()),
        "ids_sha256": [hashlib.sha256(row).hexdigest() for row in packed],
        "decoded_sha256": [hashlib.sha256(row).hexdigest() for row in decoded],
    }
    return pa.record_batch(fields).to_struct_array()
