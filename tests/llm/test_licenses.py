"""Tests for license scanning. All license notices here are synthetic test data."""

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marquee.llm.jobs import license_findings
from marquee.llm.licenses import (
    LicenseScanner,
    load_builtin_signatures,
    parse_signatures,
    scan_licenses,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    assert_conflicting_columns_unchanged,
    add_conflicting_columns,
    create_docs_df,
    generate_text,
)

SIGNATURES = load_builtin_signatures()
SCANNER = LicenseScanner(SIGNATURES)


def get_unsuppressed_labels(text: str, scanner: LicenseScanner = SCANNER) -> list[str]:
    return [
        label
        for label, *_, suppressed in scanner.scan(text.encode())[1]
        if not suppressed
    ]


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("// SPDX-License-Identifier: LGPL-2.1-or-later", ["lgpl"]),
        ("SPDX-License-Identifier: MIT-0", ["mit-0"]),
        ("under the GNU Lesser General\n * Public License, version 3", ["lgpl"]),
        ("GNU Affero General Public License", ["agpl"]),
        ("Licensed under CC BY-NC-SA 4.0.", ["cc-by-nc-sa"]),
        ("Licensed under CC BY-NC.", ["cc-by-nc"]),
        ("https://creativecommons.org/licenses/by-sa/3.0/", ["cc-by-sa"]),
        ("Creative Commons Attribution-NonCommercial-NoDerivatives", ["cc-by-nc-nd"]),
        ("Use the MIT license or Apache License v2.0.", ["mit", "apache"]),
        ("This is not released under the GNU General Public License.", ["none"]),
        (
            "3-clause BSD license. Tous droits réservés.",
            ["bsd-3-clause", "all-rights-reserved"],
        ),
        ("Submit licenses to the Apache helicopter general.", []),
    ],
)
def test_keeps_most_specific_detection(text, labels):
    assert get_unsuppressed_labels(text) == labels


@pytest.mark.parametrize(
    ("rules", "labels"),
    [
        (["[name]", "short b b c", "long b a b c"], ["long"]),
        (["[name]", "left b a b", "right b b c"], ["left", "right"]),
        (["[name]", "first b b", "second b b"], ["first"]),
        (["[name]", "weak b a b c", "[tag]", "strong c c d"], ["strong"]),
        (["[name]", "gated z a b"], []),
    ],
)
def test_priority_containment_rule_order_and_keyword_prefilter(rules, labels):
    assert (
        get_unsuppressed_labels("a b c d", LicenseScanner(parse_signatures(rules)))
        == labels
    )


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.data())
def test_keyword_prefilter_has_no_false_negatives(data):
    assert len(SIGNATURES) > 200
    for signature in SIGNATURES:
        pattern = re.compile(signature.pattern, re.ASCII)
        example = data.draw(st.from_regex(pattern, fullmatch=True))
        assert set(example.split(" ")) & set(signature.keywords), signature


def test_edge_case_rows(spark):
    rows = [(1, None), (2, ""), (None, "GPLv3"), (3, "no"), (3, "no")]
    rows += [(4, generate_text(1, 200_000) + " All rights reserved." * 5_000)]
    result = scan_licenses(
        add_conflicting_columns(create_docs_df(spark, rows))
    ).collect()
    actual = sorted(
        (r.doc_id or 0, r.n_words, len(r.detections), r.labels, r.score) for r in result
    )
    assert actual == [
        (0, 1, 1, ["gpl"], 0.85),
        (1, 0, 0, [], 0),
        (2, 0, 0, [], 0),
        (3, 1, 0, [], 0),
        (3, 1, 0, [], 0),
        (4, 215_000, 5_000, ["all-rights-reserved"], 0.6),
    ]
    assert_conflicting_columns_unchanged(result)
    assert scan_licenses(create_docs_df(spark, [])).collect() == []


def test_job_reports_suppressed_mentions(spark, tmp_path):
    texts = [
        "x MIT_License, mit\nlicense; Lesser General-Public License",
        "émit license",
        None,
    ]
    create_docs_df(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_sorted_rows(license_findings(spark, str(tmp_path))) == [
        (0, 9, 3, 1, 6, "gpl,mit", "gpl,lgpl,mit", 0.7),
        (1, 2, 0, None, None, "", "", 0),
        (2, 0, 0, None, None, "", "", 0),
    ]
