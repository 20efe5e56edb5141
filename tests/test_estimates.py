"""Tests that approximate results stay within their error bounds."""

import math
import random
from collections import Counter, defaultdict
from datetime import date

import pytest

from tallyflow import sql_fragments as sql
from tallyflow.events.queries import approx_delivery_lag_quantiles
from tallyflow.operators.sketches import frequent_values
from tallyflow.session import scoped_settings
from tallyflow.sources.lake import load
from tallyflow.streaming.queries import stream_approx_vocabulary
from tallyflow.words import estimates, queries
from tests.comparing import records, run_sql

DATED_WORDS = f"{sql.WORDS} JOIN {sql.FILE_DAYS} USING (file_path)"


@pytest.fixture(params=["medium_lake", "odd_lake"])
def lake(request):
    return request.getfixturevalue(request.param)


def get_exact_word_counts(lake):
    return Counter(
        dict(
            records(run_sql(lake, f"SELECT word, count(*) FROM {sql.WORDS} GROUP BY 1"))
        )
    )


def test_daily_vocabulary(spark, lake):
    days = records(
        run_sql(
            lake, f"SELECT day, list(word) FROM {DATED_WORDS} GROUP BY 1 ORDER BY 1"
        )
    )
    rows = sorted(queries.approx_vocabulary_size(spark, lake).collect())
    cumulative_vocabulary = set()
    for row, (day, words) in zip(rows, days, strict=True):
        cumulative_vocabulary.update(words)
        assert (row.day, row.words) == (day, len(words))
        assert row.distinct_words == pytest.approx(len(set(words)), rel=0.05, abs=2)
        assert row.vocabulary == pytest.approx(
            len(cumulative_vocabulary), rel=0.05, abs=2
        )


def test_date_range_vocabulary_merges_summaries_from_separate_runs(
    spark, small_lake, table
):
    lines = load(spark, small_lake, "text_lines")
    files = load(spark, small_lake, "text_files")
    for comparison in ("<", ">=", ">="):
        batch_files = files.filter(
            f"created_at {comparison} TIMESTAMP '2022-03-07 00:00:00Z'"
        )
        estimates.run_daily_summaries(lines, batch_files, table)
    row = estimates.estimate_vocabulary_between(
        spark.table(table), date(2022, 3, 5), date(2022, 3, 8)
    ).first()
    statement = f"SELECT word FROM {DATED_WORDS} WHERE day BETWEEN '2022-03-05' AND '2022-03-08'"
    words = records(run_sql(small_lake, statement))
    assert row.words == len(words) and row.vocabulary == pytest.approx(
        len(set(words)), rel=0.05
    )


def test_frequent_words(spark, lake):
    counts = get_exact_word_counts(lake)
    total = counts.total()
    rows = queries.approx_frequent_words(spark, lake).collect()
    assert {row.word for row in rows} >= {
        word for word, n in counts.items() if n >= total / 1000
    }
    for word, estimate, total_words in rows:
        assert total_words == total and counts[word] >= total / 2000
        assert abs(estimate - counts[word]) <= total / 2000


@pytest.mark.parametrize("order", ["first", "last", "mixed"])
def test_frequent_values_finds_value_at_threshold_in_any_order(spark, order):
    values = ["edge"] * 500 + ["almost"] * 370 + [str(n) for n in range(9130)]
    if order == "last":
        values.reverse()
    if order == "mixed":
        random.Random(1).shuffle(values)
    df = spark.createDataFrame(
        [(value,) for value in [*values, None]], "v string"
    ).coalesce(2)
    with scoped_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "90"}):
        [(value, estimate, total)] = frequent_values(df, "v", 0.05).collect()
    assert (value, total) == ("edge", 10_000) and 375 <= estimate <= 500


def test_word_lookup(spark, lake):
    counts = get_exact_word_counts(lake)
    total = counts.total()
    rows = queries.approx_word_lookup(spark, lake).collect()
    names = run_sql(
        lake, "SELECT DISTINCT firstname FROM users WHERE firstname NOT NULL"
    )[0]
    assert sorted(row.word for row in rows) == sorted(names.to_pylist())
    assert all(
        counts[row.word] <= row.estimate <= row.total_words == total for row in rows
    )
    within_tolerance = [
        row
        for row in rows
        if row.estimate - counts[row.word] <= math.ceil(total / 20_000)
    ]
    assert len(within_tolerance) >= 0.99 * len(rows)


def test_delivery_lag_quantiles(spark, lake):
    hour = sql.time_bucket("publish_time", 3600)
    lag = "epoch_us(delivered_at) - epoch_us(publish_time)"
    lags = dict(
        records(
            run_sql(lake, f"SELECT {hour}, list({lag}) FROM topic_messages GROUP BY 1")
        )
    )
    quantiles_by_hour = defaultdict(list)
    for start, permille, size, value in sorted(
        records(approx_delivery_lag_quantiles(spark, lake).toArrow())
    ):
        min_rank = (permille - 1) * size // 1000
        max_rank = math.ceil((permille + 1) * size / 1000)
        assert (
            size == len(lags[start])
            and value in sorted(lags[start])[max(min_rank, 1) - 1 : max_rank]
        )
        quantiles_by_hour[start].append(value)
    assert quantiles_by_hour.keys() == lags.keys()
    assert all(
        len(values) == 5 and values == sorted(values)
        for values in quantiles_by_hour.values()
    )


def test_window_vocabulary(spark, lake):
    statement = f"SELECT window_start, count(*), count(DISTINCT word) FROM {sql.MESSAGE_WORDS} GROUP BY 1"
    rows = sorted(records(stream_approx_vocabulary(spark, lake).toArrow()))
    for row, exact in zip(rows, sorted(records(run_sql(lake, statement))), strict=True):
        assert row[:2] == exact[:2] and row[2] == pytest.approx(
            exact[2], rel=0.1, abs=3
        )
