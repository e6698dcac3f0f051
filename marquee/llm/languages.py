"""Language identification for multilingual documents.

Based on Lui, Lau and Baldwin, "Automatic Detection and Language Identification of Multilingual
Documents" (2014). A document is modelled as a sequence of short spans, each drawn from one
language's byte n-gram distribution. Expectation-maximisation (EM) estimates the language
proportions, and a language is selected only if its log-likelihood gain exceeds a penalty.
"""

import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, expr, lit

from marquee.llm.arrays import (
    chunk_batches,
    to_list_array,
    map_texts,
    sizes_to_offsets,
    sliding_view,
    encode_utf8,
)
from marquee.llm.documents import with_struct_fields
from marquee.storage.scratch import materialize

UNDETERMINED = "und"
ORDERS = (2, 4)
BUCKET_BITS = 17
SMOOTHING = 1e-7
MAX_LANGUAGES = 256
SPAN_BYTES = 32
BLOCK_BYTES = 4096 * SPAN_BYTES
EM_STEPS = 8
PENALTY = 20.0

_LEADING_PADDING = b" " * 3
_NOT_LETTERS = bytes(value for value in range(128) if not chr(value).isalpha())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _NOT_LETTERS,
    string.ascii_lowercase.encode() + b" " * len(_NOT_LETTERS),
)
_LETTER = regex.compile(r"\p{L}")
_LANGUAGE_SHARE_TYPE = pa.struct({"lang": pa.string(), "share": pa.float64()})
_RESULT_TYPE = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "mixture": pa.list_(_LANGUAGE_SHARE_TYPE),
    }
)


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of the n-gram hash buckets for each language (0.5 MB per language)."""

    languages: list[str]
    log_probabilities: np.ndarray


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit an n-gram model on the full text of every row with a ``lang``, including duplicates.

    Counts are pre-aggregated per task, so a dominant language does not cause skew. To bound the
    model size, more than ``MAX_LANGUAGES`` distinct labels raise an error.
    """
    labelled = docs.dropna(subset=["lang", "text"]).select(
        "lang", encode_utf8().alias("text")
    )
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, bucket bigint, n bigint"
    )
    counts = materialize(
        partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")), "ngrams"
    )
    languages = sorted(
        row.lang for row in counts.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"the column lang has more than {MAX_LANGUAGES} values")

    table = np.zeros((len(languages), 1 << BUCKET_BITS), np.float32)
    if languages:
        lang_index = array_position(lit(languages), col("lang")) - 1
        cells = counts.select(
            lang_index.cast("short"), col("bucket").cast("int"), expr("float(n)")
        )
        rows, buckets, bucket_counts = (
            column.to_numpy() for column in cells.toArrow().columns
        )
        table[rows, buckets] = bucket_counts
    table[:, 0] = 0
    table = np.log(table / np.maximum(table.sum(axis=1, keepdims=True), 1) + SMOOTHING)
    table[:, 0] = 0
    return LanguageModel(languages, table)


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = PENALTY
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``mixture`` (the selected languages by descending share).

    ``lang_pred`` is the top language in the mixture, with ties broken by name. ``score`` is its
    share times the probability that the mixture explains the text better than any unselected
    language. Each additional language must improve the log-likelihood by more than ``penalty``
    plus half the log of the span count.

    Each row is classified independently on its full text, regardless of id. If the text is null or
    has no letters, or the model has no languages, the result is "und", 0 and an empty mixture.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_struct_fields(
        docs,
        map_texts(
            lambda texts: _identify_batch(texts, broadcast_model.value, penalty),
            _RESULT_TYPE,
        ),
    )


def _split_into_spans(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a buffer of normalized texts, space-padded to whole spans, and their span counts."""
    span_counts = np.array(
        [(len(text) + len(_LEADING_PADDING)) // SPAN_BYTES + 1 for text in texts]
    )
    padded = map(bytes.ljust, texts, span_counts * SPAN_BYTES)
    return (
        np.frombuffer(
            b"".join([_LEADING_PADDING, *padded]).translate(_NORMALIZATION_TABLE),
            np.uint8,
        ),
        span_counts,
    )


def _buckets(data: np.ndarray) -> Iterator[np.ndarray]:
    """Yield one array per block, each row holding the hash buckets of the n-grams ending in a span.

    N-grams made up only of spaces carry no information and hash to bucket 0.
    """
    windows = sliding_view(data, "<u4")
    for start in range(0, len(windows), BLOCK_BYTES):
        block = windows[start : start + BLOCK_BYTES].reshape(
            -1, SPAN_BYTES
        ) ^ np.uint32(0x20202020)
        ngrams = np.hstack([block >> 8 * (4 - order) for order in ORDERS])
        yield (ngrams * np.uint32(0x9E3779B1) >> 32 - BUCKET_BITS).astype(np.intp)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(1 << BUCKET_BITS, np.int64))
    for chunk in chunk_batches(batches):
        texts_by_language = defaultdict(list)
        for row in chunk.to_pylist():
            texts_by_language[row["lang"]].append(row["text"])
        if len(counts.keys() | texts_by_language.keys()) > MAX_LANGUAGES:
            raise ValueError(f"the column lang has more than {MAX_LANGUAGES} values")
        for language, texts in texts_by_language.items():
            for buckets in _buckets(_split_into_spans(texts)[0]):
                counts[language] += np.bincount(
                    buckets.ravel(), minlength=1 << BUCKET_BITS
                )
    for language, bucket_counts in counts.items():
        nonzero_buckets = np.flatnonzero(bucket_counts)
        labels = pa.repeat(language, len(nonzero_buckets))
        yield pa.record_batch(
            {
                "lang": labels,
                "bucket": nonzero_buckets,
                "n": bucket_counts[nonzero_buckets],
            }
        )


def _identify_batch(texts: pa.Array, model: LanguageModel, penalty: float) -> pa.Array:
    raw_texts = texts.to_pylist()
    valid_rows = [
        row
        for row, text in enumerate(raw_texts)
        if _LETTER.search(text.decode(errors="replace"))
    ]
    shares = np.zeros((len(raw_texts), len(model.languages)))
    scores = np.zeros(len(raw_texts))
    labels = np.array([*model.languages, UNDETERMINED], object)
    predicted = np.full(len(raw_texts), -1)
    if valid_rows and model.languages:
        data, span_counts = _split_into_spans([raw_texts[row] for row in valid_rows])
        proportions, confidence = select_mixtures(
            _log_likelihoods(data, model), span_counts, penalty
        )
        shares[valid_rows], predicted[valid_rows] = proportions.T, proportions.argmax(
            axis=0
        )
        scores[valid_rows] = np.minimum(1, proportions.max(axis=0) * confidence)

    order = np.argsort(-shares, axis=1, stable=True)
    shares = np.take_along_axis(shares, order, axis=1)
    selected = shares > 0
    mixture_fields = [
        pa.array(labels[order[selected]], pa.string()),
        pa.array(shares[selected]),
    ]
    mixtures = to_list_array(
        pa.StructArray.from_arrays(mixture_fields, fields=list(_LANGUAGE_SHARE_TYPE)),
        selected.sum(axis=1),
    )
    fields = [pa.array(labels[predicted], pa.string()), pa.array(scores), mixtures]
    return pa.StructArray.from_arrays(fields, fields=list(_RESULT_TYPE))


def _log_likelihoods(data: np.ndarray, model: LanguageModel) -> np.ndarray:
    """Return log-likelihoods of shape (languages, spans), scaled to correct for n-gram overlap."""
    blocks = [
        [table.take(buckets).sum(axis=1) for table in model.log_probabilities]
        for buckets in _buckets(data)
    ]
    return np.hstack(blocks, dtype=float) / sum(ORDERS)


def select_mixtures(
    log_likelihoods: np.ndarray, span_counts: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return mixture proportions of shape (languages, documents) and a confidence per document.

    ``log_likelihoods`` has shape (languages, spans), and ``span_counts`` holds the number of spans
    per document. Greedy forward selection starts from the most likely single language, then tries
    the others by descending proportion in the full mixture until a gain does not exceed the penalty.
    """
    shifted = log_likelihoods - log_likelihoods.max(axis=0)
    likelihoods = np.exp(np.maximum(shifted, -200))
    monolingual_loglik = np.add.reduceat(
        shifted, sizes_to_offsets(span_counts)[:-1], axis=1
    )
    selected = np.arange(len(monolingual_loglik))[:, None] == monolingual_loglik.argmax(
        axis=0
    )
    proportions = selected.astype(float)
    best_loglik = monolingual_loglik.max(axis=0)
    full_mixture, _ = _fit_mixture_em(likelihoods, span_counts, np.ones_like(selected))

    active_docs = np.arange(len(span_counts))
    for _ in range(len(monolingual_loglik) - 1):
        trial_mask = selected[:, active_docs]
        candidates = np.where(trial_mask, -1, full_mixture[:, active_docs]).argmax(
            axis=0
        )
        trial_mask[candidates, np.arange(len(active_docs))] = True
        trial_proportions, trial_loglik = _fit_mixture_em(
            likelihoods, span_counts[active_docs], trial_mask
        )
        accepted = (
            trial_loglik - best_loglik[active_docs]
            > penalty + np.log(span_counts[active_docs]) / 2
        )
        likelihoods = likelihoods[:, np.repeat(accepted, span_counts[active_docs])]
        active_docs = active_docs[accepted]
        if not accepted.any():
            break
        selected[:, active_docs], proportions[:, active_docs] = (
            trial_mask[:, accepted],
            trial_proportions[:, accepted],
        )
        best_loglik[active_docs] = trial_loglik[accepted]
    return proportions, 1 / (
        1 + np.where(selected, 0, np.exp(monolingual_loglik - best_loglik)).sum(axis=0)
    )


def _fit_mixture_em(
    likelihoods: np.ndarray, span_counts: np.ndarray, language_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over each document's allowed languages and return proportions and log-likelihoods."""
    offsets = sizes_to_offsets(span_counts)[:-1]
    proportions = language_mask / language_mask.sum(axis=0)
    for _ in range(EM_STEPS):
        joint = np.repeat(proportions, span_counts, axis=1) * likelihoods
        proportions = (
            np.add.reduceat(joint / joint.sum(axis=0), offsets, axis=1) / span_counts
        )
    evidence = (np.repeat(proportions, span_counts, axis=1) * likelihoods).sum(axis=0)
    return proportions, np.add.reduceat(np.log(evidence), offsets)
