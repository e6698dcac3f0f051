"""The cascade of quality rules."""

import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from marquee.llm import quality
from marquee.llm.jobs import QUALITY_METRICS, quality_verdicts
from marquee.llm.quality import (
    Step,
    Text,
    apply_cascade,
    drop_low_quality,
    plan_cascade,
)
from tests.llm.corpora import (
    assert_conflicting_columns_unchanged,
    add_conflicting_columns,
    create_docs_df,
    generate_text,
    read_input_rows,
)

CLEAN_TEXT = "\n".join(generate_text(line, 20) for line in range(6))
# Junk that is made up for the test, each kind by the rule that should catch it.
LOW_QUALITY_TEXTS = {
    quality.too_short: generate_text(1, 49),
    quality.repeated_phrases: f"{generate_text(1, 40)} {generate_text(1, 40)}",
    quality.repeated_lines: CLEAN_TEXT + "\nmenu" * 6,
    quality.many_symbols: CLEAN_TEXT.replace(" ", " | "),
    quality.odd_word_length: " ".join(CLEAN_TEXT),
    quality.few_letters: " ".join(map(str, range(1000, 1100))),
    quality.shouting: CLEAN_TEXT.upper(),
    quality.bullet_list: "• " + CLEAN_TEXT.replace("\n", "\n• "),
    quality.cut_off_lines: CLEAN_TEXT.replace("\n", "...\n"),
    quality.placeholder: CLEAN_TEXT + " Lorem ipsum dolor sit amet",
    quality.broken_encoding: CLEAN_TEXT.replace("é", "�"),
}


def reference_metrics(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [words[start : start + 3] for start in range(len(words) - 2)]
    repeated = {
        n + k
        for n, own in enumerate(windows)
        if windows.count(own) > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        sum(line in lines[:n] for n, line in enumerate(lines)),
        len(repeated),
    )


@given(
    st.lists(st.sampled_from(["a ", "b ", "a\n", *"é😀#| \n\r\v\x1c\xa0"])).map("".join)
)
def test_measures_match_their_plain_definitions(text):
    measured = Text(text.encode())
    assert tuple(
        getattr(measured, name) for name in QUALITY_METRICS
    ) == reference_metrics(text)


@pytest.mark.parametrize("rule", quality.RULES)
def test_rule_rejects_its_junk_and_keeps_clean_text(rule):
    assert rule(Text(LOW_QUALITY_TEXTS[rule].encode()))
    assert not rule(Text(CLEAN_TEXT.encode()))
    assert not rule(Text(generate_text(1, 50).encode()))


def test_order_follows_rejections_per_cost_among_the_survivors(spark):
    def rule(name, seconds, marks):
        def check(text):
            time.sleep(seconds)
            return text.raw in marks

        check.__name__ = name
        return check

    rules = [
        rule("never", 0, ()),
        rule("dear", 0.2, (b"c",)),
        rule("redundant", 0.04, (b"a",)),
        rule("cheap", 0, (b"a", b"b")),
    ]
    steps = plan_cascade(create_docs_df(spark, enumerate("aabcd")), rules)
    assert [step.rule.__name__ for step in steps] == [
        "cheap",
        "dear",
        "never",
        "redundant",
    ]
    assert [step.selectivity for step in steps] == [0.6, 0.5, 0, 0]


def test_no_rule_runs_after_a_rejection(spark):
    def unreachable(text):
        raise AssertionError("the cascade went on")

    cascade = [Step(quality.too_short, 0, 0), Step(unreachable, 0, 0)]
    assert (
        apply_cascade(create_docs_df(spark, [(1, "brief")]), cascade)
        .first()
        .rejected_by
        == "too_short"
    )


def test_odd_rows(spark):
    long = generate_text(2, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, CLEAN_TEXT),
        (4, CLEAN_TEXT),
        (4, CLEAN_TEXT),
        (5, long),
    ]
    docs = add_conflicting_columns(create_docs_df(spark, rows))
    kept = drop_low_quality(docs)
    assert kept.columns == docs.columns
    kept = kept.collect()
    assert sorted(row.doc_id or 0 for row in kept) == [0, 4, 4, 5]
    assert_conflicting_columns_unchanged(kept)


def test_empty_table(spark):
    docs = create_docs_df(spark, [])
    assert [step.rule for step in plan_cascade(docs)] == list(quality.RULES)
    assert drop_low_quality(docs).isEmpty()


def test_job_agrees_with_the_quality_labels(spark, data):
    verdicts = {
        row.doc_id: row for row in quality_verdicts(spark, data("sf0.01")).collect()
    }
    assert not any(row.kept and row.base_failed for row in verdicts.values())
    for label in read_input_rows(data("sf0.01"), "labels"):
        verdict = verdicts[label["doc_id"]]
        assert verdict.base_failed or verdict.kept == bool(label["quality"])
