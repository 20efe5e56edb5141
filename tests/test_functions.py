"""Tests for column functions against known values and Python's standard library parsers."""

import csv
import io
import re
from datetime import datetime, timezone

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyflow.functions import csv_fields, decoding, emails, paths, text, times
from tallyflow.functions.tokenizers import TOKENIZERS, first_letter_run

few_examples = settings(max_examples=5, deadline=None, database=None)


def evaluate(spark, expression, values):
    """Evaluate ``expression`` with ``values`` as column ``v`` and return the results in input order."""
    df = spark.createDataFrame(pa.table({"v": values})).select(expression)
    return [row[0] for row in df.collect()]


@pytest.mark.parametrize(
    ("name", "tokens", "of_empty_line"),
    [
        ("space", ["Don't", "", "stop:", "Łódź_2", "x-ray", "--", "żółć."], [""]),
        ("letters", ["Don", "stop", "Łódź", "x", "żółć"], []),
        ("word", ["Don't", "stop", "Łódź_2", "x", "ray", "żółć"], []),
        ("nonword", ["Don", "t", "stop", "Łódź_2", "x", "ray", "żółć", ""], [""]),
        ("ascii", ["Don't", "stop", "d", "x", "ray"], []),
        ("whitespace", ["Don't", "stop:", "Łódź_2", "x-ray", "--", "żółć."], [""]),
    ],
)
def test_tokenizers_return_expected_tokens(spark, name, tokens, of_empty_line):
    lines = ["Don't  stop: Łódź_2 x-ray -- żółć.", "", None]
    assert evaluate(spark, TOKENIZERS[name]("v"), lines) == [
        tokens,
        of_empty_line,
        None,
    ]


@few_examples
@given(
    st.lists(st.text("aZż𝐯ß1²_' \t\f\xa0-.́🙂"), min_size=60, max_size=60, unique=True)
)
def test_tokenizers_match_python_reference(spark, lines):
    def get_first_letter_runs(line):
        masked_tokens = (
            "".join(c if c.isalpha() else " " for c in token)
            for token in line.split(" ")
        )
        return [token.split()[0] for token in masked_tokens if token.strip()]

    expected = [
        [
            line.split(" "),
            get_first_letter_runs(line),
            re.findall(r"[\w']+", line),
            re.split(r"\W+", line),
            re.findall("[a-zA-Z']+", line),
            re.split(r"\s+", line, flags=re.ASCII),
        ]
        for line in lines
    ]
    assert (
        evaluate(
            spark, F.array(*(tokenize("v") for tokenize in TOKENIZERS.values())), lines
        )
        == expected
    )


def test_first_letter_run(spark):
    assert evaluate(spark, first_letter_run("v"), ["(Don't", "12", None]) == [
        "Don",
        "",
        None,
    ]


def test_case_conversion_uses_full_unicode_mappings(spark):
    words = ["Straße", "ΟΔΟΣ", "İ", "ŉ", "Żółw"]
    assert evaluate(spark, text.to_upper("v"), words) == [
        word.upper() for word in words
    ]
    assert evaluate(spark, text.to_lower("v"), words) == [
        word.lower() for word in words
    ]
    assert evaluate(spark, text.ascii_lower("v"), ["ŻaBA"]) == ["Żaba"]


def test_parse_integer_accepts_only_optional_sign_and_ascii_digits(spark):
    valid = {"7": 7, "+07": 7, "-2147483648": -(2**31), "0" * 40 + "1": 1}
    invalid = [" 7", "7 ", "7\n", "7.0", "1e3", "", "+", "٧", "2147483648", None]
    assert evaluate(spark, text.parse_integer("v"), [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_count_lines_round_trip(spark):
    keys = ["word", "", "null", "007", "a: 5", ": ", "𝐯:"]
    parsed = evaluate(
        spark, text.parse_count(text.format_count("v", F.lit(2**40))), keys
    )
    assert parsed == [(key, 2**40) for key in keys]


@pytest.mark.parametrize("line", ["word", "12", "word: ", "word: 1.5", "word:3", ""])
def test_parse_count_raises_on_malformed_line(spark, line):
    with pytest.raises(PySparkException, match="without an integer count"):
        evaluate(spark, text.parse_count("v")["key"], [line])


def test_time_functions_use_utc_regardless_of_session_time_zone(spark):
    timestamps = [
        datetime(2022, 3, 4, 23, 59, 59, 999999, timezone.utc),
        datetime(2022, 3, 5, tzinfo=timezone.utc),
        datetime(1969, 12, 31, 23, 0, 30, 5, timezone.utc),
    ]
    formatted = [f"{ts:%Y-%m-%d %H:%M:%S.%f} UTC" for ts in timestamps]
    hours = [ts.timestamp() // 3600 * 3600 for ts in timestamps]
    assert evaluate(spark, times.format_utc("v"), [*timestamps, None]) == [
        *formatted,
        None,
    ]
    assert evaluate(spark, times.utc_day("v"), timestamps) == [
        ts.date() for ts in timestamps
    ]
    assert evaluate(spark, F.unix_seconds(times.utc_hour("v")), timestamps) == hours


def test_decoding_invalid_utf8_returns_null_or_raises(spark):
    # Synthetic inputs: an invalid byte, a truncated sequence, an overlong encoding and an encoded surrogate.
    malformed = [b"\xffA", b"\xc5", b"\xc0\xaf", b"\xed\xa0\x80"]
    decoded = evaluate(
        spark, decoding.try_decode_utf8("v"), [*malformed, "ż�".encode(), b""]
    )
    assert decoded == [None] * 4 + ["ż�", ""]
    with pytest.raises(PySparkException, match="INVALID_UTF8"):
        evaluate(spark, decoding.decode_utf8("v"), malformed)


@few_examples
@given(
    st.lists(
        st.lists(st.text('ab ,"\\ż'), min_size=2, max_size=5), min_size=50, max_size=50
    )
)
def test_split_fields_parses_python_csv_output(spark, rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    lines = buffer.getvalue().splitlines()
    assert evaluate(spark, csv_fields.split_fields("v"), lines) == rows
    assert all(evaluate(spark, csv_fields.has_valid_quoting("v"), lines))


def test_split_fields_keeps_misplaced_quotes_and_reads_unclosed_quotes_to_line_end(
    spark,
):
    expected = {
        'a"b,c': ['a"b', "c"],
        '"a"b,c': ['"a"b', "c"],
        ' "a",c': [' "a"', "c"],
        'a,"b,c': ["a", "b,c"],
        'a,"b"",c': ["a", 'b",c'],
        'a,"': ["a", ""],
    }
    assert evaluate(spark, csv_fields.split_fields("v"), list(expected)) == list(
        expected.values()
    )
    assert not any(evaluate(spark, csv_fields.has_valid_quoting("v"), list(expected)))


def test_split_fields_handles_long_quoted_field_and_custom_delimiter(spark):
    line = '"' + 'x""|' * 50_000 + '"|a,b'
    assert evaluate(spark, csv_fields.split_fields("v", "|"), [line]) == [
        ['x"|' * 50_000, "a,b"]
    ]
    assert evaluate(spark, csv_fields.has_valid_quoting("v", "|"), [line]) == [True]


def test_address_domains(spark):
    values = [" A@X.Test ", "a@b@c", "@x", "a@", "a b@x", None]
    domain = emails.address_domain(emails.normalize_address("v"))
    assert evaluate(spark, domain, values) == ["x.test", *[None] * 5]


def test_ancestor_folders(spark):
    folders = evaluate(spark, paths.ancestor_folders("v"), ["a/b/c", "c", "a//"])
    assert folders == [["", "a/", "a/b/"], [""], ["", "a/", "a//"]]


def test_partition_value_is_unchanged_within_directory_name_limit(spark):
    values = ["a" * 240, "ż" * 120, "a/" * 60, "a/" * 61]
    encoded_values = evaluate(spark, paths.encode_partition_value("v"), values)
    assert [encoded == value for encoded, value in zip(encoded_values, values)] == [
        True,
        True,
        True,
        False,
    ]


def test_encoded_partition_values_are_short_and_distinct(spark):
    values = [
        "Łódź ",
        "ż" * 300,
        "ż" * 301,
        "a\nb",
        "a\rb",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    encoded_values = evaluate(spark, paths.encode_partition_value("v"), values)
    assert encoded_values[0] == values[0] and not set(encoded_values[1:]) & set(values)
    assert (
        len(set(encoded_values)) == len(values)
        and max(len(encoded.encode()) for encoded in encoded_values) < 200
    )
