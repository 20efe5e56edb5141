"""Test the license scanner against a reference that applies every rule to every text."""

import random
import re

import pytest
from hypothesis import find, settings
from hypothesis import strategies as st

from tallyflow.llm.license_rules import CONFIDENCE, RULES
from tallyflow.llm.license_scan import scan_licenses
from tests.comparing import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    assert_preserves_extra_columns,
    documents,
    lower_ascii,
)

LICENSE_NOTICE_CASES = {
    "Released under the MIT License.": (["mit"], ["mit"]),
    "Licensed under CC BY-NC-SA 4.0.": (["cc-by-nc-sa"], ["cc-by", "cc-by-nc-sa"]),
    "the GNU General Public License, version 3.": (["gpl-3.0"], ["gpl", "gpl-3.0"]),
    "GNU Lesser General\nPublic License v2.1 or later": (
        ["lgpl-2.1-or-later"],
        ["lgpl-2.1-or-later"],
    ),
    "Apache License, Version 2.0, or GPLv2": (
        ["apache-2.0", "gpl-2.0"],
        ["apache", "apache-2.0", "gpl-2.0"],
    ),
    "SPDX-License-Identifier: MIT": (["mit"], ["mit"]),
    "© 2020. Tous droits réservés": (
        ["copyright", "all-rights-reserved"],
        ["all-rights-reserved", "copyright"],
    ),
    "They submit license plates; mit licenseé; cc bytes": ([], []),
}


def reference_license_scan(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    normalized_text = f" {' '.join(words)} "
    matches = []
    for rule_index, rule in enumerate(RULES):
        for match in re.finditer(f" (?:{rule.pattern})(?= )", normalized_text):
            start = normalized_text.count(" ", 0, match.start())
            length = match[0].count(" ")
            matches.append(
                (start, start + length, (rule.priority, length, -rule_index), rule)
            )
    unsuppressed = [
        m
        for m in matches
        if not any(o[0] < m[1] and m[0] < o[1] and o[2] > m[2] for o in matches)
    ]
    base_matches, detections = (
        [(m[3].label, *m[:2]) for m in sorted(group)]
        for group in ([m for m in matches if m[3].base], unsuppressed)
    )
    score = max((CONFIDENCE[m[3].priority] for m in unsuppressed), default=0)
    return (
        len(words),
        base_matches,
        detections,
        sorted({label for label, *_ in base_matches + detections}),
        score,
    )


@pytest.fixture(scope="module")
def examples():
    """Generate one matching text per rule."""
    generate_only = settings(phases=["generate"], database=None, derandomize=True)
    return [
        find(st.from_regex(rule.pattern, fullmatch=True), bool, settings=generate_only)
        for rule in RULES
    ]


def test_specific_notices_suppress_nested_matches(spark):
    rows = scan_licenses(
        documents(spark, list(enumerate(LICENSE_NOTICE_CASES)))
    ).collect()
    assert {
        row.text: ([detection.label for detection in row.detections], row.labels)
        for row in rows
    } == LICENSE_NOTICE_CASES


def test_keyword_prefilter_and_local_suppression_match_reference(spark, examples):
    rng = random.Random(8)
    texts = [
        *examples,
        *(
            ", ".join(
                rng.choices([*examples, *LICENSE_NOTICE_CASES] + ["x"] * 50, k=12)
            )
            for _ in range(60)
        ),
    ]
    scanned_df = scan_licenses(documents(spark, [*enumerate(texts), *EDGE_CASE_DOCS]))
    rows = scanned_df.select(
        "text", "n_words", "base_matches", "detections", "labels", "score"
    ).collect()
    assert len(RULES) > 400 and len(rows) == len(texts) + len(EDGE_CASE_DOCS)
    for text, *actual in rows:
        assert tuple(actual) == reference_license_scan(text)
    assert_preserves_extra_columns(scanned_df)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(scanned_df))


def test_handles_long_text_of_repeated_notices(spark):
    row = scan_licenses(
        documents(spark, [(1, "CC BY, MIT license; " * 20_000)])
    ).first()
    assert (
        len(row.base_matches) == len(row.detections) == 40_000
        and row.base_matches[-1].start == 79_998
    )


def test_handles_empty_input(spark):
    assert scan_licenses(documents(spark, [])).select("labels").collect() == []
