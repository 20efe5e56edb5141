"""End-to-end tests for the word jobs, from input files to outputs."""

import csv
import os
from datetime import date, datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tallyflow.operators.joins import join_long_tail
from tallyflow.session import scoped_settings
from tallyflow.sinks.tables import SchemaMismatch, ensure_table
from tallyflow.sources.lake import SCHEMAS, load
from tallyflow.words import counts, daily, jobs
from tallyflow.words.files import (
    extract_file_keywords,
    build_inverted_index,
    run_inverted_index,
)
from tallyflow.words.occurrences import lower_counts
from tallyflow.words.per_file import count_lowercase_words_per_file, aggregate_per_file
from tests.comparing import (
    to_multiset,
    with_read_counter,
    get_physical_plan,
    records,
    read_output_lines,
)
from tests.lakes import write_files

MIDNIGHT = datetime(2022, 3, 5, tzinfo=timezone.utc)


@pytest.fixture
def text(tmp_path):
    files = {
        "a.txt": ['Don\'t  x-ray "Straße"', ""],
        "more/b.txt": ["STRASSE -- żąść. x\\"],
    }
    return write_files(tmp_path / "text", files)


@pytest.mark.parametrize(
    ("job", "header", "expected"),
    [
        (
            jobs.run_wordcount_letters,
            "real_words",
            {"Don": 1, "x": 2, "Straße": 1, "STRASSE": 1, "żąść": 1},
        ),
        (
            jobs.run_wordcount_raw,
            "word",
            {
                "": 2,
                "Don't": 1,
                "x-ray": 1,
                '"Straße"': 1,
                "STRASSE": 1,
                "--": 1,
                "żąść.": 1,
                "x\\": 1,
            },
        ),
    ],
)
def test_csv_outputs_are_idempotent(spark, text, tmp_path, job, header, expected):
    for _ in range(2):
        job(spark, text, str(tmp_path / "out"))
    rows = list(csv.reader(read_output_lines(tmp_path / "out")))
    assert [header, "count"] in rows
    assert to_multiset(
        [(word, int(n)) for word, n in rows if n != "count"]
    ) == to_multiset(list(expected.items()))


@pytest.mark.parametrize(
    ("job", "own_lines"),
    [
        (jobs.run_wordcount_words, ["Don't: 1"]),
        (jobs.run_wordcount_sql, [": 3", "Don: 1", "t: 1"]),
    ],
)
def test_text_outputs_are_idempotent(spark, text, tmp_path, job, own_lines):
    for _ in range(2):
        job(spark, text, str(tmp_path / "out"))
    shared_lines = ["x: 2", "ray: 1", "Straße: 1", "STRASSE: 1", "żąść: 1"]
    assert read_output_lines(tmp_path / "out") == sorted(own_lines + shared_lines)


def test_repeated_words_job_overwrites_text_and_appends_to_table(
    spark, text, tmp_path, table
):
    for _ in range(2):
        jobs.run_wordcount_repeated(spark, text, str(tmp_path / "out"), table)
    assert read_output_lines(tmp_path / "out") == ["STRASSE: 2", "X: 2"]
    assert to_multiset(spark.table(table)) == to_multiset(
        [("STRASSE", 2), ("X", 2)] * 2
    )


def test_cleaned_counts_are_appended_unless_input_is_invalid_utf8(
    spark, text, tmp_path, table
):
    for _ in range(2):
        jobs.run_wordcount_cleaned(spark, text, table)
    # Add a synthetic file containing invalid UTF-8.
    (tmp_path / "text" / "broken.txt").write_bytes(b"caf\xe9\n")
    with pytest.raises(PySparkException, match="INVALID_UTF8"):
        jobs.run_wordcount_cleaned(spark, text, table)
    expected_tokens = ["don't", "x-ray", '"straße"', "strasse", "x\\"]
    assert to_multiset(spark.table(table)) == to_multiset(
        [(token, 1) for token in expected_tokens] * 2
    )


def test_cleaned_counts_raise_on_table_schema_mismatch(spark, text, table):
    ensure_table(spark, table, "body string, count bigint")
    with pytest.raises(SchemaMismatch):
        jobs.run_wordcount_cleaned(spark, text, table)


def test_consolidation_leaves_table_unchanged_on_malformed_line(spark, tmp_path, table):
    root = write_files(
        tmp_path,
        {"a/p": ["null: 2", "a: 1: 5"], "b/p": ["null: 3", "007: 1"], "c/p": ["x"]},
    )
    jobs.run_count_consolidation(spark, [f"{root}/a", f"{root}/b"], table)
    with pytest.raises(PySparkException, match="without an integer count"):
        jobs.run_count_consolidation(spark, [f"{root}/a", f"{root}/c"], table)
    assert to_multiset(spark.table(table)) == to_multiset(
        [("null", 5, 2), ("a: 1", 5, 1), ("007", 1, 1)]
    )


@pytest.fixture
def two_days(spark):
    lines = [("early", 1, "a a b"), ("late", 1, "a c"), ("unlisted", 1, "z")]
    listing = [
        ("early", MIDNIGHT - timedelta(microseconds=1), None),
        ("late", MIDNIGHT, None),
    ]
    return spark.createDataFrame(lines, SCHEMAS["text_lines"]), spark.createDataFrame(
        listing, SCHEMAS["text_files"]
    )


def test_snapshot_run_leaves_earlier_snapshots_unchanged(two_days, tmp_path):
    daily.run_snapshots(*two_days, str(tmp_path), [MIDNIGHT])
    first_run_files = sorted((tmp_path / "run=20220305-000000").iterdir())
    for _ in range(2):
        daily.run_snapshots(*two_days, str(tmp_path), [MIDNIGHT + timedelta(days=1)])
    assert sorted((tmp_path / "run=20220305-000000").iterdir()) == first_run_files
    assert read_output_lines(tmp_path / "run=20220305-000000") == [
        "a,2",
        "b,1",
        "real_words,count",
    ]
    assert read_output_lines(tmp_path / "run=20220306-000000") == [
        "a,3",
        "b,1",
        "c,1",
        "real_words,count",
    ]


def test_folder_snapshots_filter_by_modification_time(spark, tmp_path):
    root = write_files(
        tmp_path / "text [1]",
        {"a b/early.txt": ["a a"], "late.txt": ["a c"], "empty.txt": []},
    )
    os.utime(f"{root}/a b/early.txt", (0, MIDNIGHT.timestamp() - 1))
    daily.run_folder_snapshots(spark, root, str(tmp_path / "out"), [MIDNIGHT])
    assert read_output_lines(tmp_path / "out/run=20220305-000000") == [
        "a,2",
        "real_words,count",
    ]


def test_daily_merge_does_not_shuffle_lines_from_other_days(
    two_days, table, as_if_large, monkeypatch
):
    join_input_paths = []
    original_join = daily.join_lookup

    def join_spy(lines_df, *args):
        assert "SortMergeJoin" not in get_physical_plan(lines_df)
        join_input_paths.extend(row.file_path for row in lines_df.collect())
        return original_join(lines_df, *args)

    monkeypatch.setattr(daily, "join_lookup", join_spy)
    daily.run_totals_merge(*two_days, date(2022, 3, 5), table)
    assert join_input_paths == ["late"]


def test_daily_merge_is_idempotent_and_order_independent(spark, two_days, table):
    first_day = date(2022, 3, 4)
    second_day = date(2022, 3, 5)
    merged = [
        daily.run_totals_merge(*two_days, day, table)
        for day in (second_day, first_day, second_day, first_day)
    ]
    assert merged == [True, True, False, False]
    expected = [
        ("a", 3, first_day, second_day, 2),
        ("b", 1, first_day, first_day, 1),
        ("c", 1, second_day, second_day, 1),
    ]
    assert to_multiset(spark.table(table)) == to_multiset(expected)


@pytest.mark.parametrize(
    "count",
    [
        counts.count_letter_runs,
        counts.count_raw_tokens,
        counts.count_words,
        counts.count_repeated_words,
        counts.count_with_sql,
        counts.count_cleaned_tokens,
    ],
)
def test_count_prunes_columns_and_shuffles_partial_counts_once(
    spark, small_lake, count
):
    plan = get_physical_plan(count(load(spark, small_lake, "text_lines")))
    assert plan.count("Exchange") == 1 and "partial_count" in plan
    assert "ReadSchema: struct<body:string>" in plan and "Python" not in plan


@pytest.fixture
def uneven_lines(spark):
    """Return skewed input: one large file, many small files, and rows with a null path or body."""
    large_file_rows = [("large", n, f"The the w{n % 7} Żółw") for n in range(1, 200)]
    small_file_rows = [
        (f"small/{n}", line, f"the w{n % 9} own{n} own{n}")
        for n in range(30)
        for line in (4, 2)
    ]
    return spark.createDataFrame(
        [*large_file_rows, *small_file_rows, (None, 1, "stray w1"), ("blank", 1, None)],
        SCHEMAS["text_lines"],
    )


def test_per_file_counts_match_direct_aggregation_on_skewed_input(uneven_lines):
    duplicated_df = uneven_lines.union(uneven_lines)
    assert to_multiset(count_lowercase_words_per_file(duplicated_df)) == to_multiset(
        lower_counts(duplicated_df, "file_path")
    )


def test_input_is_scanned_once_for_file_sizes_and_once_for_word_counts(uneven_lines):
    lines_df, rows_read = with_read_counter(uneven_lines)
    count_lowercase_words_per_file(lines_df).collect()
    assert rows_read.value == 2 * uneven_lines.count()


@pytest.mark.parametrize(
    "kept", ["true", "file_path IS DISTINCT FROM 'large'", "file_path IS NULL", "false"]
)
def test_unmaterialized_per_file_counts_match_direct_aggregation(uneven_lines, kept):
    duplicated_df = uneven_lines.union(uneven_lines).filter(kept)
    counts_df = aggregate_per_file(duplicated_df, lower_counts, stored=False)
    assert to_multiset(counts_df) == to_multiset(
        lower_counts(duplicated_df, "file_path")
    )
    assert all("file_sizes" in path for path in counts_df.inputFiles())


def test_inverted_index_shuffles_only_rare_words_for_large_vocabulary(
    spark, uneven_lines, table, monkeypatch
):
    monkeypatch.setattr("tallyflow.operators.joins._MOST_FREQUENT_ROWS", 4)
    expected = sorted(
        build_inverted_index(uneven_lines).collect(),
        key=lambda row: (row.word, row.file_path or ""),
    )
    assert ("the", "large", 398, 199, 1, 31) in expected and (
        "own3",
        "small/3",
        4,
        2,
        2,
        1,
    ) in expected
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        assert "LeftAnti" in get_physical_plan(build_inverted_index(uneven_lines))
        run_inverted_index(uneven_lines, table)
    parts = [records(pq.read_table(path)) for path in spark.table(table).inputFiles()]
    assert to_multiset(sum(parts, [])) == to_multiset(expected)
    assert all(part == sorted(part, key=expected.index) for part in parts)


def test_inverted_index_write_evaluates_join_once(
    spark, uneven_lines, table, monkeypatch
):
    def join_spy(*args):
        joined_df, rows_read = with_read_counter(join_long_tail(*args))
        read_counters.append(rows_read)
        return joined_df

    read_counters = []
    monkeypatch.setattr("tallyflow.words.files.join_long_tail", join_spy)
    run_inverted_index(uneven_lines, table)
    assert [counter.value for counter in read_counters] == [spark.table(table).count()]


def test_inverted_index_handles_nulls_and_duplicates_and_overwrites_on_empty_input(
    spark, table
):
    rows = [
        ("a", 2, "x X"),
        ("a", 2, "x X"),
        (None, 1, "x"),
        ("b", None, "y"),
        ("c", 1, None),
        ("d", 1, ""),
    ]
    lines_df = spark.createDataFrame(rows, SCHEMAS["text_lines"])
    run_inverted_index(lines_df, table)
    assert to_multiset(spark.table(table)) == to_multiset(
        [("x", "a", 4, 2, 2, 2), ("x", None, 1, 1, 1, 2), ("y", "b", 1, 1, None, 1)]
    )
    run_inverted_index(lines_df.limit(0), table)
    assert spark.table(table).isEmpty()


def test_keyword_extraction_shuffles_fewer_bytes_than_input_text(spark):
    def get_shuffle_write_bytes():
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorList(True).head().totalShuffleWrite()

    rows = [
        (f"folder/{n}.txt", 1, " ".join(f"w{word}" for word in range(n, n + 300)))
        for n in range(300)
    ]
    lines_df = spark.createDataFrame(rows, SCHEMAS["text_lines"])
    bytes_before = get_shuffle_write_bytes()
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        keywords = sorted(extract_file_keywords(lines_df, k=2).collect())
    assert len(keywords) == 600 and [row.word for row in keywords[:2]] == ["w0", "w1"]
    assert get_shuffle_write_bytes() - bytes_before < sum(
        len(body) for _, _, body in rows
    )
