"""Each operator as a job over a corpus: a folder with ``documents.parquet`` and ``labels.parquet``.

A job applies one operator with its production settings and reports on every document.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    crc32,
    explode,
    length,
    lit,
    sequence,
    sha2,
    size,
)

from marquee.llm import quality
from marquee.llm.arrays import encode_utf8
from marquee.llm.bpe import Tokenizer, read_ranks
from marquee.llm.documents import read_table
from marquee.llm.fingerprints import with_fingerprints
from marquee.llm.languages import identify_languages, fit_language_model
from marquee.llm.licenses import distinct_sorted, scan_licenses
from marquee.llm.lines import apply_bitmaps, build_keep_bitmaps
from marquee.llm.mixing import cyclic_weights, plan_mix
from marquee.llm.near_duplicates import group_near_duplicates
from marquee.llm.passages import remove_repeated_passages
from marquee.llm.toxicity import fit_toxicity, score_toxicity

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
WEIGHT_CYCLE = (3, 1, 2)
MIX_VOLUME = 1.5
MAX_EPOCHS = 2
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def quality_verdicts(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the rule cascade.

    ``base_failed`` flags documents that are too short or too repetitive, regardless of other rules.
    """
    docs = read_table(spark, corpus)
    evaluated_df = quality.apply_cascade(
        docs, quality.plan_cascade(docs), QUALITY_METRICS
    )
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > quality.MAX_REPEATED_PERCENT * n_words
    base_failed = (n_words < quality.MIN_WORDS) | is_repetitive
    return evaluated_df.select(
        "doc_id", *QUALITY_METRICS, base_failed.alias("base_failed"), "kept"
    )


def toxicity_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Score each document's toxicity, training without the labels of the 20% ``held_out`` split."""
    docs = read_table(spark, corpus)
    held_out = _assign_fold(5) == 0
    model = fit_toxicity(docs, read_table(spark, corpus, "labels").where(~held_out))
    scored_df = score_toxicity(docs, model)
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def source_mix(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the number of words that :func:`plan_default_mix` samples from each document."""
    plan_df = plan_default_mix(read_table(spark, corpus))
    exploded_df = plan_df.withColumn("copy", explode(sequence(lit(1), "copies")))
    return exploded_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def document_fingerprints(spark: SparkSession, corpus: str) -> DataFrame:
    """Compute each document's similarity digest from features that are rare in this corpus."""
    return with_fingerprints(read_table(spark, corpus)).select("doc_id", "fingerprint")


def license_findings(spark: SparkSession, corpus: str) -> DataFrame:
    """Each document's licences, and where it mentions the MIT, Apache or General Public License.

    These *base* mentions are reported even where a more exact detection suppresses them.
    """
    scanned_df = scan_licenses(read_table(spark, corpus))
    mentions = F.filter("detections", lambda detection: detection["kind"] == "mention")
    return scanned_df.select(
        "doc_id",
        "n_words",
        size(mentions).cast("bigint").alias("n_base"),
        array_min(mentions["start"]).alias("first_word"),
        array_max(mentions["start"]).alias("last_word"),
        array_join(distinct_sorted(mentions["label"]), ",").alias("base_labels"),
        array_join(distinct_sorted(concat(mentions["label"], "labels")), ",").alias(
            "labels"
        ),
        "score",
    )


def line_dedup(spark: SparkSession, corpus: str) -> DataFrame:
    """Drop frequently duplicated lines and return line counts and the remaining text's checksum."""
    docs = read_table(spark, corpus)
    deduped_df = apply_bitmaps(docs, build_keep_bitmaps(docs))
    checksum = sha2(encode_utf8(), 256).alias("kept_sha256")
    return deduped_df.select("doc_id", "n_lines", "n_dropped", checksum)


def language_predictions(spark: SparkSession, corpus: str) -> DataFrame:
    """Predict primary and secondary languages, training without the 25% ``held_out`` split."""
    docs = read_table(spark, corpus)
    held_out = _assign_fold(4) == 2
    predictions_df = identify_languages(docs, fit_language_model(docs.where(~held_out)))
    languages = array_join("mixture.lang", ",").alias("languages")
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", languages
    )


def passage_dedup(spark: SparkSession, corpus: str) -> DataFrame:
    """Drop passages seen in earlier documents; return byte counts and a checksum of the rest."""
    return remove_repeated_passages(read_table(spark, corpus)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("remaining")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("remaining", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, corpus: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and an 85% similarity threshold."""
    groups_df = group_near_duplicates(
        read_table(spark, corpus), shingle_words=3, threshold=0.85
    )
    return groups_df.select("doc_id", "n_shingles", "component_id", "kept")


def token_checksums(
    spark: SparkSession, corpus: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's token count and the checksums of its token ids and decoded bytes."""
    tokenized_df = load_default_tokenizer(spark, tokenizers).tokenize(
        read_table(spark, corpus)
    )
    return tokenized_df.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def plan_default_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix of 1.5 times the corpus size, with source weights cycling through 3, 1, 2."""
    return plan_mix(docs, cyclic_weights(docs, WEIGHT_CYCLE), MIX_VOLUME, MAX_EPOCHS)


def load_default_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Tokenizer:
    """Load the multilingual tokenizer from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    return Tokenizer(spark, read_ranks(path))


def _assign_fold(num_folds: int) -> Column:
    """Assign each document to a fold by the CRC32 of its id, or -1 if the id is null."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % num_folds, lit(-1)
    )
