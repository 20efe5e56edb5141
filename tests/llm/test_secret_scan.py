"""Test secret patterns, randomness tests and false discovery rate (FDR) control. All credentials are fake."""

import random
from itertools import product

import numpy as np
import pytest

from tallyflow.llm.randomness import ENCODINGS, chi_squared_tail, infer_encoding
from tallyflow.llm.secret_scan import find_min_fdr_level, redact_secrets, scan_secrets
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    assert_preserves_extra_columns,
    documents,
)

HEX_SECRET = "93f225f22ac4fd8e52991f66d5fe2fb5"
EXPECTED_FINDINGS = {
    f'𝔘 Token = "{HEX_SECRET}"': [("assign", 11, 43), ("hex", 11, 43)],
    "API_KEY:abcdef passwd=abcde": [("assign", 8, 14)],
    "secret=token=abc": [("assign", 7, 16)],
    "secret=token :abcdefgh": [],
    "to\N{KELVIN SIGN}en=abcdefgh": [],
    "xAKIA" + "A" * 16 + " AKIA" + "A" * 15: [("access", 1, 21)],
    "0" * 23 + " g" + "0" * 24: [("hex", 25, 49)],
    "key r8Zq2LmX0vTb7NcY4kWp9HsD1": [("base62", 4, 29)],
    "AbstractSingletonProxyFactoryBeanConfiguration internationalizationally 12345678901234567890": [],
    "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789 A1bA1bA1bA1bA1bA1bA1bA1b": [],
}


def generate_token(rng, encoding, length):
    return "".join(rng.choices("".join(encoding.classes), k=length))


@pytest.mark.parametrize(
    ("statistic", "freedom"),
    [(3.841, 1), (5.991, 2), (15.507, 8), (24.996, 15), (82.529, 63)],
)
def test_chi_squared_tail_matches_five_percent_critical_values(statistic, freedom):
    assert chi_squared_tail(statistic, freedom) == pytest.approx(0.05, abs=1e-4)


@pytest.mark.parametrize("encoding", ENCODINGS, ids=lambda encoding: encoding.name)
@pytest.mark.parametrize("length", [20, 64])
def test_random_tokens_have_approximately_uniform_p_values(encoding, length):
    rng = random.Random(length)
    p_values = np.array(
        [encoding.p_value(generate_token(rng, encoding, length)) for _ in range(1500)]
    )
    assert (p_values < 0.001).mean() < 0.012 and 0.42 < (p_values < 0.5).mean() < 0.58


def test_infers_encoding_with_smallest_alphabet():
    names = [
        getattr(infer_encoding(text), "name", None)
        for text in ("0a", "Z7", "z9", "aZ9", "a_", "+_", "Word")
    ]
    assert names == ["base16", "base32", "base36", "base62", "base64", None, None]


def test_fdr_threshold_rises_only_with_excess_low_p_values():
    uniform_counts = np.array([2, 7, 20, 70, 100, 100, 100, 100, 500])
    assert (
        find_min_fdr_level(uniform_counts, 0.05)
        == find_min_fdr_level(np.eye(9)[0], 0.05)
        == 0
    )
    assert (
        find_min_fdr_level(uniform_counts + [900, 700, 300, 20, 0, 0, 0, 0, 0], 0.05)
        == 3
    )


def test_reports_spans_for_edge_cases_and_end_of_long_text(spark):
    expected = EXPECTED_FINDINGS | {
        f"{LONG_TEXT} passwd=abcdef": [
            ("assign", len(LONG_TEXT) + 8, len(LONG_TEXT) + 14)
        ]
    }
    scanned_df = scan_secrets(documents(spark, [*enumerate(expected), *EDGE_CASE_DOCS]))
    rows = scanned_df.collect()
    assert len(rows) == len(expected) + len(EDGE_CASE_DOCS)
    assert [row.secrets for row in rows] == [expected.get(row.text, []) for row in rows]
    assert_preserves_extra_columns(scanned_df)


def test_fdr_control_suppresses_identifiers_but_detects_longer_secrets(spark):
    rng = random.Random(2)
    identifier = "getUser2FromCacheOrDb"
    keys = [generate_token(rng, ENCODINGS[6], 48) for _ in range(100)]
    assert scan_secrets(documents(spark, [(0, identifier)])).first().secrets
    parts = (
        ("get", "set", "put", "load"),
        ("User", "Item", "Page", "File", "Role"),
        "0123456789",
    )
    identifiers = [
        f"{verb}{noun}{digit}FromCacheOrDb" for verb, noun, digit in product(*parts)
    ]
    assert identifier in identifiers
    flagged_rows = (
        scan_secrets(documents(spark, list(enumerate(identifiers + keys))))
        .filter("size(secrets) > 0")
        .collect()
    )
    assert (
        identifier not in {row.text for row in flagged_rows} and len(flagged_rows) >= 97
    )


def test_duplicate_keys_do_not_reduce_recall(spark):
    # Fake keys for testing.
    rng, base62 = random.Random(3), ENCODINGS[6]
    keys = [generate_token(rng, base62, 32) for _ in range(100)]
    duplicate_key = next(key for key in keys if 0.4 < base62.p_value(key) < 0.5)
    rows = scan_secrets(
        documents(spark, list(enumerate(keys + [duplicate_key] * 3000)))
    ).collect()
    missed_keys = [row.text for row in rows if row.secrets != [("base62", 0, 32)]]
    assert len(rows) == 3100 and missed_keys == [
        key for key in keys if base62.p_value(key) < 0.001
    ]


def test_detects_key_embedded_in_longer_token(spark):
    # Fake keys for testing.
    base62_key = "hT4mQz9LbW2xKc7VnRe5YpJd"
    url_safe_key = "hT4mQz9L-W2xKc7V_Re5YpJd"
    base64_key = "hT4mQz9L+W2xKc7V/Re5YpJd"
    expected = {
        f"https://host.com/api_keys/{base62_key}": [("base62", base62_key)],
        f"https://host.com/api_keys/{url_safe_key}/edit": [("base64", url_safe_key)],
        f"backup_of_{base64_key}-old": [("base64", base64_key)],
        f"{'x' * 40}_{base62_key}_{'Y' * 40}": [("base62", base62_key)],
        f"{base62_key}/G8sUo1": [("base64", f"{base62_key}/G8sUo1")],
        "https://host.com/api_docs/AbstractSingletonProxyFactoryBeanConfiguration": [],
    }
    rows = scan_secrets(documents(spark, list(enumerate(expected)))).collect()
    assert {
        row.text: [(kind, row.text[start:end]) for kind, start, end in row.secrets]
        for row in rows
    } == expected


def test_overlapping_spans_are_redacted_once(spark):
    scanned_df = scan_secrets(
        documents(spark, [(1, f"é token=x{HEX_SECRET}x, {HEX_SECRET}."), (2, None)])
    )
    assert [row[0] for row in scanned_df.select(redact_secrets()).collect()] == [
        "é token=[secret], [secret].",
        "",
    ]


def test_handles_empty_input(spark):
    assert scan_secrets(documents(spark, [])).select("secrets").collect() == []
