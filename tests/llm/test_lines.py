"""Tests for cross-document line deduplication."""

import random
from collections import Counter, defaultdict

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from marquee.llm.jobs import line_dedup
from marquee.llm.lines import apply_bitmaps, deduplicate_lines, build_keep_bitmaps
from marquee.statements import get_job_sql
from tests.comparing import assert_same_table, collect_sorted_rows
from tests.llm.corpora import (
    assert_conflicting_columns_unchanged,
    add_conflicting_columns,
    create_docs_df,
    generate_text,
)

pytestmark = pytest.mark.usefixtures("together")

FOOTER = "Subscribe to our made-up newsletter today"


def reference_deduplicate_lines(
    rows: list[tuple], min_chars: int = 40, min_documents: int = 5
) -> list[tuple]:
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(doc_id, line):
        doc_ids = doc_ids_by_line[normalize(line)]
        if len(normalize(line)) < min_chars or len(doc_ids) < min_documents:
            return True
        return doc_id == max(doc_ids - {None})

    result = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if should_keep(doc_id, line)]
        result.append(
            (
                doc_id,
                text and "\n".join(kept_lines),
                len(lines),
                len(lines) - len(kept_lines),
            )
        )
    return result


@pytest.mark.parametrize("split", [False, True])
def test_matches_reference_with_skewed_line_and_edge_case_rows(
    spark, splitting_spark, split
):
    rng = random.Random(1)
    line_pool = [generate_text(n, 8) for n in range(60)] + [
        "",
        "é" * 39,
        "é" * 40,
        "É" * 40,
    ]
    line_pool += [FOOTER] * 30 + [f" \t{FOOTER.upper()}\r", f"\xa0{FOOTER}"]
    rows = [
        (n, "\n".join(rng.choices(line_pool, k=rng.randint(1, 9))))
        for n in range(-5, 90)
    ]
    rows += [
        (100, None),
        (101, ""),
        (None, FOOTER),
        (7, f"{FOOTER}\nother"),
        rows[3],
        rows[3],
    ]
    rows += [(-9, "\n".join(FOOTER if n % 2 else str(n) for n in range(30_000)))]
    docs = create_docs_df(splitting_spark if split else spark, rows)
    deduplicated = apply_bitmaps(docs, build_keep_bitmaps(docs))
    assert Counter(collect_sorted_rows(deduplicated)) == Counter(
        reference_deduplicate_lines(rows)
    )


@pytest.mark.parametrize(
    ("crowded", "others"), [(9, 4), (9, 3), (-1, 4), (None, 4), (None, 0)]
)
def test_matches_reference_with_skewed_line_and_skewed_doc_id(
    splitting_spark, crowded, others
):
    rows = [(crowded, f"{n}\n{FOOTER}\n{FOOTER}") for n in range(100)]
    rows += [(n, FOOTER) for n in range(others)]
    docs = create_docs_df(splitting_spark, rows)
    assert Counter(
        collect_sorted_rows(apply_bitmaps(docs, build_keep_bitmaps(docs)))
    ) == Counter(reference_deduplicate_lines(rows))


def test_bitmaps_are_run_length_encoded_and_max_doc_id_keeps_duplicates(spark):
    text = f"a\nb\n{FOOTER}\n{FOOTER}\nc"
    bitmaps = build_keep_bitmaps(create_docs_df(spark, [(n, text) for n in range(5)]))
    expected = [(n, 2, [(0, 2), (4, 1)]) for n in range(4)]
    assert (
        collect_sorted_rows(bitmaps, "key.doc_id", "n_dropped", "kept_runs") == expected
    )


def test_duplicate_rows_do_not_inflate_document_frequency(spark):
    assert build_keep_bitmaps(
        create_docs_df(spark, [(n % 4, FOOTER) for n in range(12)])
    ).isEmpty()


def test_preserves_other_columns_and_updates_n_chars(spark):
    rows = [(n, f"own\n{FOOTER}") for n in range(5)] + [(9, None)]
    docs = add_conflicting_columns(create_docs_df(spark, rows)).withColumn(
        "n_chars", lit(-1).cast("bigint")
    )
    deduplicated = deduplicate_lines(docs)
    assert deduplicated.dtypes == docs.dtypes
    deduplicated = sorted(deduplicated.collect())
    assert [row.n_chars for row in deduplicated] == [3, 3, 3, 3, 4 + len(FOOTER), None]
    assert_conflicting_columns_unchanged(deduplicated)


def test_empty_table(spark):
    assert deduplicate_lines(create_docs_df(spark, [])).isEmpty()


def test_job_matches_reference_sql_without_python_udfs(spark, data):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{data('sf0.1')}/documents.parquet'"
    )
    result = line_dedup(spark, data("sf0.1"))
    assert_same_table(result, pa.table(connection.sql(get_job_sql(line_dedup))))
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
