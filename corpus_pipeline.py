"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. All stages
except the last preserve the input columns. Nulls, duplicate rows and other edge cases are handled
as documented by each stage's operator, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from marquee.llm.documents import read_table
from marquee.llm.jobs import plan_default_mix, load_default_tokenizer
from marquee.llm.lines import deduplicate_lines
from marquee.llm.mixing import apply_mix
from marquee.llm.near_duplicates import drop_near_duplicates
from marquee.llm.quality import drop_low_quality
from marquee.storage.scratch import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate frequent lines, keeping each in one document. No documents are dropped."""
    return deduplicate_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group (at least 80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each source to its word share. A document appears once per epoch that includes it."""
    return apply_mix(docs, plan_default_mix(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with token ids and checksums of the ids and the decoded text."""
    return load_default_tokenizer(spark).tokenize(docs).drop("text")


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("mix_sources", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each to the shared directory."""
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
