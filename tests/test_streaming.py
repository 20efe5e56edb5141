"""Tests for window boundaries, late data, restarts and micro-batch replay."""

import gzip
import zlib
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallyflow.session import scoped_settings
from tallyflow.sources.lake import SCHEMAS, load
from tallyflow.streaming import file_arrivals, jobs, professions, queries
from tallyflow.streaming.replay import replay_messages, compute_watermark_delay
from tallyflow.streaming.sinks import BATCH_COLUMN, StreamRun, stream_sink_table
from tallyflow.streaming.sources import stream_messages, stream_rows
from tests.comparing import (
    assert_matches_sql,
    to_multiset,
    with_read_counter,
    count_shuffled_rows,
    read_output_lines,
)
from tests.lakes import (
    START_TIME,
    USER_HEADER,
    make_notification_payload,
    make_line_rows,
    write_files,
)


class StreamingJobHarness:
    """Restart a streaming job for each delivery, reusing the same input directory and checkpoint."""

    def __init__(self, spark, folder, table, source, job, **job_kwargs):
        self.spark = spark
        self.folder = folder
        self.table = table
        self.source = source
        self.job = job
        self.arguments = job_kwargs

    def deliver(self, rows):
        input_dir = str(self.folder / "inbox")
        if rows:
            self.spark.createDataFrame(rows, SCHEMAS[self.source]).coalesce(
                1
            ).write.parquet(input_dir, "append")
        stream_df = stream_rows(self.spark, input_dir, self.source)
        run = StreamRun(str(self.folder / "progress"))
        with scoped_settings(self.spark, {"spark.sql.shuffle.partitions": "2"}):
            for query in self.job(stream_df, self.table, run, **self.arguments):
                query.awaitTermination()

    def repeat_last_batch(self):
        """Replay the last micro-batch, simulating a crash between the sink write and the checkpoint commit."""
        for commit_dir in self.folder.glob("progress/**/commits"):
            last_batch_id = max(int(entry.name) for entry in commit_dir.glob("[0-9]*"))
            for name in (str(last_batch_id), f".{last_batch_id}.crc"):
                (commit_dir / name).unlink(missing_ok=True)
        self.deliver([])

    def rows(self, suffix=""):
        self.spark.catalog.refreshTable(self.table + suffix)
        return self.spark.table(self.table + suffix).drop(BATCH_COLUMN)


@pytest.fixture
def deploy(spark, tmp_path, table):
    return lambda source, job, **job_kwargs: StreamingJobHarness(
        spark, tmp_path, table, source, job, **job_kwargs
    )


def message(offset_seconds, payload=b"word", message_id=0):
    publish_time = START_TIME + timedelta(seconds=offset_seconds)
    return message_id, publish_time, publish_time, payload


def seconds(column):
    return F.unix_seconds(column) - int(START_TIME.timestamp())


def test_window_is_emitted_once_and_late_rows_are_dropped(deploy):
    job = deploy("topic_messages", jobs.start_wordcount, delay="0 seconds")
    # The synthetic malformed payload has no words, but still advances the watermark and closes the first two windows.
    job.deliver([message(1), message(29.999999), message(30), message(60, b"\xff")])
    job.deliver([message(5), message(59), message(60), message(200)])
    job.repeat_last_batch()
    assert to_multiset(
        job.rows().select(seconds("window_start"), "count")
    ) == to_multiset([(0, 2), (30, 1), (60, 1)])
    assert [bytes(row.payload) for row in job.rows("_rejects").collect()] == [b"\xff"]


@pytest.mark.parametrize(
    "start",
    [jobs.start_sliding_counts, jobs.start_window_top_words, jobs.start_running_totals],
)
def test_new_checkpoint_is_rejected_for_non_empty_table(deploy, tmp_path, start):
    job = deploy(
        "topic_messages",
        start,
        **({} if start is jobs.start_running_totals else {"delay": "0 seconds"}),
    )
    job.deliver([message(0, b"a a"), message(999, None)])
    job.folder = tmp_path / "elsewhere"
    with pytest.raises(ValueError, match="not written from the checkpoint"):
        job.deliver([message(1000)])


def test_redelivered_message_is_deduplicated_after_restart(deploy):
    job = deploy("topic_messages", jobs.start_wordcount_once, delay="1 minute")
    job.deliver([message(1), message(1)])
    job.deliver(
        [
            message(1),
            message(1, message_id=2),
            message(2),
            message(1, b"other"),
            message(999, None),
        ]
    )
    assert to_multiset(job.rows().select("word", "count")) == to_multiset(
        [("word", 3), ("other", 1)]
    )


def test_compute_watermark_delay_rejects_pre_epoch_messages(spark):
    messages_df = spark.createDataFrame(
        [message(0), message(-2 * 10**9)], SCHEMAS["topic_messages"]
    )
    with pytest.raises(ValueError, match="before 1970"):
        compute_watermark_delay(messages_df)


def test_late_row_merges_two_session_windows(deploy):
    job = deploy("topic_messages", jobs.start_word_sessions, delay="5 minutes")
    job.deliver([message(0), message(60), message(90.000001)])
    job.deliver([message(30), message(999, None)])
    sessions_df = job.rows().select(
        seconds("session_start"), seconds("last_seen"), "count"
    )
    assert to_multiset(sessions_df) == to_multiset([(0, 60, 3)])


def test_top_words_are_idempotent_on_batch_replay(deploy):
    job = deploy("topic_messages", jobs.start_window_top_words, delay="0 seconds")
    job.deliver([message(0, b"b a b"), message(30, None)])
    job.repeat_last_batch()
    assert to_multiset(job.rows().drop("window_start")) == to_multiset(
        [(1, "b", 2), (2, "a", 1)]
    )


def test_running_totals_are_idempotent_on_batch_replay(deploy):
    job = deploy("topic_messages", jobs.start_running_totals)
    job.deliver([message(50, b"a a b")])
    job.repeat_last_batch()
    job.deliver([message(10, b"a")])
    totals_df = job.rows().select(
        "word", "count", "deliveries", seconds("first_published")
    )
    assert to_multiset(totals_df) == to_multiset([("a", 3, 2, 10), ("b", 1, 1, 50)])


def test_file_is_counted_once_despite_duplicate_notifications(
    spark, deploy, tmp_path, table
):
    def append_lines(*lines):
        spark.createDataFrame(lines, SCHEMAS["text_lines"]).write.saveAsTable(
            f"{table}_text", mode="append"
        )

    locations = {"store": f"table:{table}_text", "output": str(tmp_path / "out")}
    job = deploy("file_events", file_arrivals.start_file_arrivals, **locations)
    append_lines(("b/one", 1, "x y x"), ("b/silent", 1, "z"))
    job.deliver(
        [
            (0, START_TIME, make_notification_payload("b/one")),
            (1, START_TIME, make_notification_payload("b/two")),
            (2, START_TIME, "not base64"),
        ]
    )
    append_lines(("b/two", 1, "x"))
    job.deliver(
        [
            (3, START_TIME, make_notification_payload("b/one")),
            (4, START_TIME, make_notification_payload("b/two")),
        ]
    )
    job.repeat_last_batch()
    results_df = file_arrivals.read_file_results(spark, table, locations["output"])
    assert to_multiset(results_df) == to_multiset(
        [("b/one", "x: 2"), ("b/one", "y: 1"), ("b/two", "x: 1")]
    )
    assert to_multiset(
        job.rows("_rejects").select("message_id", "error")
    ) == to_multiset([(2, "base64")])
    assert read_output_lines(tmp_path / "out/source=b%2Ftwo") == ["x: 1"]
    assert read_output_lines(tmp_path / "out/source=b%2Fone") == ["x: 2", "y: 1"]


def test_executors_overwrite_and_read_result_partitions_without_driver_listing(
    spark, tmp_path, table, monkeypatch
):
    def export_results(rows):
        file_arrivals.run_file_results_export(
            spark.createDataFrame(rows, "file_path string, line string"), output_dir
        )

    paths = ["b/kept", "b/ż 100%:[x]=y", "b/" + "long" * 80]
    output_dir = str(tmp_path / "out")
    spark.createDataFrame(
        zip([*paths, *paths, "b/gone"]), "file_path string"
    ).write.saveAsTable(table)
    with monkeypatch.context() as hadoop_only_patch:
        hadoop_only_patch.setattr(
            "tallyflow.sources.store._arrow_reaches", lambda folder: False
        )
        export_results([(path, "old: 1") for path in paths[:2]])
    export_results([(paths[2], "old: 1")])
    latest_rows = [(path, f"word{n}: 1") for path in paths[1:] for n in range(7000)]
    export_results(latest_rows)
    results_df = file_arrivals.read_file_results(spark, table, output_dir)
    assert to_multiset(results_df) == to_multiset([("b/kept", "old: 1"), *latest_rows])
    assert len(list((tmp_path / "out").glob("source=*"))) == 3
    assert not any("source=" in path for path in results_df.inputFiles())


def test_run_log_reads_files_and_logs_each_notification_once(deploy, tmp_path):
    store = write_files(
        tmp_path / "store",
        {"b/a ż+.txt": ["x y", "x"], "b/empty": [], "b/silent": ["z"]},
    )
    job = deploy("file_events", file_arrivals.start_file_run_log, store=store)
    initial_events = [
        (n, START_TIME, make_notification_payload(path))
        for n, path in enumerate(["b/a ż+.txt", "b/empty", "b/gone"])
    ]
    job.deliver([*initial_events, *initial_events, (3, START_TIME, None)])
    job.deliver(
        [*initial_events, (4, START_TIME, make_notification_payload("b/a ż+.txt"))]
    )
    job.repeat_last_batch()
    assert sorted(job.rows().collect()) == [
        (0, "b/a ż+.txt", "counted", 3, 2),
        (1, "b/empty", "counted", 0, 0),
        (2, "b/gone", "missing", None, None),
        (3, None, "invalid", None, None),
        (4, "b/a ż+.txt", "counted", 3, 2),
    ]


def test_small_files_are_logged_without_shuffling_their_words(
    deploy, tmp_path, monkeypatch
):
    def materialize_spy(df, label, materialize=file_arrivals.materialize):
        if label == "figures":
            shuffled_row_counts.append(count_shuffled_rows(df))
        return materialize(df, label)

    shuffled_row_counts = []
    files = {f"b/{n}": [f"w{line_no} the" for line_no in range(100)] for n in range(20)}
    monkeypatch.setattr(file_arrivals, "materialize", materialize_spy)
    job = deploy(
        "file_events",
        file_arrivals.start_file_run_log,
        store=write_files(tmp_path / "store", files),
    )
    job.deliver(
        [
            (n, START_TIME, make_notification_payload(path))
            for n, path in enumerate(files)
        ]
    )
    assert to_multiset(job.rows().select("words", "distinct_words")) == {
        (200, 101): len(files)
    }
    assert shuffled_row_counts == [len(files)]


@pytest.mark.parametrize(
    ("in_tasks", "split_bytes"),
    [(True, 16), (True, 160), (True, 16_000), (False, 16_000)],
)
def test_word_counts_match_across_readers_and_split_sizes(
    deploy, tmp_path, monkeypatch, in_tasks, split_bytes
):
    bom = "\N{BYTE ORDER MARK}".encode()
    # Synthetic test data that deliberately includes invalid UTF-8 bytes.
    data = bom + "żółw Żółw\r\n\r\na\rb\xad\n".encode() + b"a\xe2\x82\nb\xffa it's"
    files_with_words = {
        "plain": data,
        "text.gz": gzip.compress(data),
        "text.deflate": zlib.compress(data),
    }
    files_without_words = {"mark": bom, "signs": b"- !\n\n", "empty": b""}
    (tmp_path / "store/b").mkdir(parents=True)
    for name, content in (files_with_words | files_without_words).items():
        (tmp_path / "store/b" / name).write_bytes(content)
    monkeypatch.setattr(
        "tallyflow.sources.store._arrow_reaches", lambda folder: in_tasks
    )
    monkeypatch.setattr("tallyflow.sources.named_files._SPLIT_BYTES", split_bytes)
    job = deploy(
        "file_events", file_arrivals.start_file_run_log, store=str(tmp_path / "store")
    )
    job.deliver(
        [
            (n, START_TIME, make_notification_payload(f"b/{name}"))
            for n, name in enumerate(files_with_words | files_without_words)
        ]
        * 2
    )
    expected = [(f"b/{name}", 8, 5) for name in files_with_words] + [
        (f"b/{name}", 0, 0) for name in files_without_words
    ]
    assert to_multiset(
        job.rows().select("file_path", "words", "distinct_words")
    ) == to_multiset(expected)


def test_run_log_handles_duplicates_and_nulls_in_lines_table(spark, deploy, table):
    lines = [("b/a", 1, "x y"), ("b/a", 1, "x y"), ("b/blank", 1, None), (None, 1, "z")]
    spark.createDataFrame(lines, SCHEMAS["text_lines"]).write.saveAsTable(
        f"{table}_text"
    )
    job = deploy(
        "file_events", file_arrivals.start_file_run_log, store=f"table:{table}_text"
    )
    job.deliver(
        [
            (0, START_TIME, make_notification_payload("b/a")),
            (1, START_TIME, make_notification_payload("b/blank")),
            (2, START_TIME, None),
        ]
    )
    expected = [
        (0, "b/a", "counted", 4, 2),
        (1, "b/blank", "counted", 0, 0),
        (2, None, "invalid", None, None),
    ]
    assert to_multiset(job.rows()) == to_multiset(expected)


def test_file_arrivals_match_sql_when_paths_exceed_scan_limit(
    spark, odd_lake, as_if_large, monkeypatch
):
    monkeypatch.setattr("tallyflow.sources.named_files._PATHS_PER_SCAN", 2)
    counts_df = queries.stream_file_arrivals(spark, odd_lake)
    assert_matches_sql(counts_df, odd_lake, queries.STREAM_FILE_ARRIVALS_SQL)


@pytest.mark.parametrize("paths_per_scan", [2, 100])
def test_micro_batch_scans_lines_table_once(
    spark, deploy, tmp_path, as_if_large, monkeypatch, paths_per_scan
):
    monkeypatch.setattr("tallyflow.sources.named_files._PATHS_PER_SCAN", paths_per_scan)
    rows = [(f"b/{n}", line_no, "x y x") for n in range(6) for line_no in range(n + 1)]
    lines_df, rows_read = with_read_counter(
        spark.createDataFrame(rows, SCHEMAS["text_lines"])
    )
    lines_df.createOrReplaceTempView("metered_lines")
    locations = {"store": "table:metered_lines", "output": str(tmp_path / "out")}
    job = deploy("file_events", file_arrivals.start_file_arrivals, **locations)
    job.deliver(
        [(n, START_TIME, make_notification_payload(f"b/{n}")) for n in range(4)]
    )
    assert rows_read.value == len(rows)
    assert read_output_lines(tmp_path / "out/source=b%2F3") == ["x: 8", "y: 4"]


def test_folder_watch_counts_words_in_each_new_file(spark, tmp_path, table):
    for name in ("a b.txt", "sub/c.txt"):
        folder = write_files(tmp_path / "in", {name: ["x", "x"]})
        run = StreamRun(str(tmp_path / "progress"))
        file_arrivals.start_folder_watch(spark, folder, table, run)[
            0
        ].awaitTermination()
    results_df = spark.table(table).select(
        F.substring_index("file_path", "/in/", -1), "line"
    )
    assert to_multiset(results_df) == to_multiset(
        [("a b.txt", "x: 2"), ("sub/c.txt", "x: 2")]
    )


def test_profession_counts_recover_from_failure_between_table_merges(
    spark, deploy, monkeypatch
):
    def make_user_file_rows(day, *lines):
        return make_line_rows(
            {f"users/version=1/data_time=202203{day}/a.csv": [USER_HEADER, *lines]}
        )

    def merge_counts_only(
        changes_df, table, *args, merge=professions.merge_into, **kwargs
    ):
        if table.endswith("_users"):
            raise OSError("interrupted")
        return merge(changes_df, table, *args, **kwargs)

    cities_df = spark.createDataFrame(
        [(1, "Lodz"), (1, "Lodz"), (1, "Rome")], SCHEMAS["cities"]
    )
    job = deploy(
        "user_lines", professions.start_current_profession_counts, cities=cities_df
    )
    job.deliver(make_user_file_rows("05", "1,,,,,cook", "2,,,,,cook"))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="interrupted"
    ):
        patch.setattr(professions, "merge_into", merge_counts_only)
        job.deliver(
            make_user_file_rows("06", "1,,,,,pilot")
            + make_user_file_rows("04", "2,,,,,outdated")
        )
    job.deliver([])
    assert to_multiset(job.rows()) == to_multiset(
        [("pilot", "Lodz", 1), ("pilot", "Rome", 1), ("cook", None, 1)]
    )


def test_stream_maps_source_columns_and_writes_to_external_table(
    spark, tmp_path, table
):
    folder = write_files(tmp_path / "in", {"a.txt": ["hello"]})
    column_mapping = {"payload": "value", "publish_time": "timestamp_seconds(5)"}
    stream_df = stream_messages(spark, folder, source="text", columns=column_mapping)
    spark.catalog.createTable(
        table, str(tmp_path / "with space"), "parquet", stream_df.schema
    )
    stream_sink_table(
        stream_df, table, StreamRun(str(tmp_path / "progress"))
    ).awaitTermination()
    spark.catalog.refreshTable(table)
    results_df = spark.table(table).selectExpr(
        "message_id", "unix_seconds(publish_time)", "string(payload)"
    )
    assert to_multiset(results_df) == to_multiset([(None, 5, "hello")])


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.start_sliding_counts, queries.STREAM_SLIDING_COUNTS_SQL),
        (jobs.start_trending_words, queries.STREAM_TRENDING_WORDS_SQL),
        (jobs.start_hourly_rollup, queries.STREAM_HOURLY_ROLLUP_SQL),
        (jobs.start_unknown_words, queries.STREAM_UNKNOWN_WORDS_SQL),
        (jobs.start_topic_health, queries.STREAM_TOPIC_HEALTH_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_results_are_independent_of_batch_boundaries_and_restarts(
    spark, odd_lake, table, job, statement
):
    messages_df = load(spark, odd_lake, "topic_messages")
    job_kwargs = {"delay": compute_watermark_delay(messages_df)}
    if job is jobs.start_unknown_words:
        job_kwargs["lines"] = load(spark, odd_lake, "text_lines")
    batch_key = F.floor((seconds("delivered_at") + 7150) / 7200)
    replay_messages(
        messages_df,
        lambda stream_df, run: job(stream_df, table, run, **job_kwargs),
        batch_key,
        restart=True,
    )
    spark.catalog.refreshTable(table)
    assert_matches_sql(spark.table(table).drop(BATCH_COLUMN), odd_lake, statement)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.start_running_totals, queries.STREAM_RUNNING_TOTALS_SQL),
        (jobs.start_wordcount, queries.WORDCOUNT_STREAMING_SQL),
    ],
    ids=["totals", "windows"],
)
def test_interrupted_backfill_resumes_from_checkpoint(
    spark, odd_lake, table, tmp_path, job, statement
):
    messages_df = load(spark, odd_lake, "topic_messages")
    start_attempts = []
    job_kwargs = (
        {}
        if job is jobs.start_running_totals
        else {"delay": compute_watermark_delay(messages_df)}
    )

    def start_job(stream_df, run):
        start_attempts.append(run)
        if len(start_attempts) == 2:
            raise OSError("interrupted")
        return job(stream_df, table, run, **job_kwargs)

    with pytest.raises(OSError, match="interrupted"):
        replay_messages(messages_df, start_job, progress=str(tmp_path), restart=True)
    for _ in range(2):
        replay_messages(messages_df, start_job, progress=str(tmp_path))
    spark.catalog.refreshTable(table)
    assert_matches_sql(spark.table(table), odd_lake, statement)
