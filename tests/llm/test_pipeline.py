"""End-to-end tests for the corpus pipeline."""

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from marquee.llm.jobs import load_default_tokenizer
from tests.llm.corpora import (
    assert_conflicting_columns_unchanged,
    add_conflicting_columns,
    replace_words,
    create_docs_df,
    generate_text,
    split_words,
)

pytestmark = pytest.mark.usefixtures("together")

FOOTER = "Subscribe to our made-up newsletter today"


def test_each_stage_processes_previous_stage_output(spark, folder):
    texts_by_id = {n: generate_text(n, 100) for n in range(8)} | {
        8: generate_text(8, 50_000),
        None: generate_text("none", 60),
    }
    rows = [
        (n, f"{text}\n{FOOTER}", None if n == 3 else "web")
        for n, text in texts_by_id.items()
    ]
    rows += [
        (20, None, "web"),
        (21, "", None),
        (22, texts_by_id[0].upper(), "web"),
        rows[2],
    ]
    # Document 23 would retain the footer if it were not filtered out as too short.
    rows += [(23, FOOTER, "web"), (-1, replace_words(texts_by_id[1], 50), "books")]
    docs_df = add_conflicting_columns(create_docs_df(spark, rows, "source"))
    docs_df = docs_df.withColumn("n_chars", length("text").cast("bigint"))
    input_dtypes, stage_outputs = docs_df.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        stage(spark, docs_df, folder).write.parquet(f"{folder}/{name}")
        docs_df = spark.read.parquet(f"{folder}/{name}")
        stage_outputs.append(docs_df.collect())
    filtered, trimmed, deduplicated, mixed, tokenized = stage_outputs

    assert {row.doc_id for row in filtered} == {-1, *texts_by_id}
    assert len(trimmed) == len(filtered) == len(texts_by_id) + 2
    assert [row.doc_id for row in trimmed if FOOTER in row.text] == [8]
    assert sorted(map(str, (row.doc_id for row in deduplicated))) == sorted(
        map(str, {-1, *texts_by_id} - {1})
    )
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in output)
        for output in (deduplicated, mixed)
    )
    assert abs(words_after - 1.5 * words_before) <= 0.5
    assert all(row.n_chars == len(row.text) for row in mixed)
    decoded = docs_df.select(
        load_default_tokenizer(spark).decode("token_ids")
    ).collect()
    assert sorted(row[0].decode() for row in decoded) == sorted(
        row.text for row in mixed
    )
    assert_conflicting_columns_unchanged(tokenized)


def test_empty_corpus(spark, folder):
    create_docs_df(spark, [], "source").write.parquet(f"{folder}/documents.parquet")
    result_df = corpus_pipeline.run(spark, folder)
    assert result_df.isEmpty() and "token_ids" in result_df.columns
