"""Tests for sink output after initial writes, reruns and failures."""

from datetime import datetime, timedelta, timezone
from itertools import product

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyflow.sinks import files, tables
from tallyflow.sinks.compaction import get_partition_file_stats, run_compaction
from tallyflow.sinks.data_source import sink_data_source
from tallyflow.sinks.merge import (
    MergeSpec,
    changes_table_name,
    merge_into,
    run_merge_compaction,
)
from tallyflow.streaming.sinks import StreamRun
from tests.comparing import to_multiset
from tests.lakes import EDGE_CASE_LINES, EDGE_CASE_VALUES

SCHEMA = "word string, count bigint"


@pytest.fixture
def counts(spark):
    return spark.createDataFrame([("a", 1), ("b", 2), ("", 3)], SCHEMA)


def inject_failure(df):
    return df.filter(
        F.when(F.col("word") == "b", F.raise_error("interrupted")).otherwise(True)
    )


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [
        "".join(chars)
        for size in (1, 2, 3)
        for chars in product('a ,"\\\n\r#\0', repeat=size)
    ]
    values = [*texts, *EDGE_CASE_VALUES, *EDGE_CASE_LINES]
    df = spark.createDataFrame(
        [*zip(values, values), (None, "x"), ("a", "b")], "a string, b string"
    )
    files.sink_csv(df, str(tmp_path))
    assert to_multiset(
        files.read_csv_output(spark, str(tmp_path), df.schema, line_breaks=True)
    ) == to_multiset(df)


def test_sink_csv_single_overwrites_directory_with_one_file(counts, tmp_path):
    files.sink_csv(counts.repartition(3), str(tmp_path))
    files.sink_csv_single(counts, str(tmp_path))
    [output_file] = tmp_path.glob("*.csv")
    header, *lines = output_file.read_text().splitlines()
    assert header == "word,count" and sorted(lines) == ['"",3', "a,1", "b,2"]


def test_snapshot_overwrites_only_its_run_partition(spark, counts, tmp_path):
    first_run = datetime(2022, 3, 5)
    second_run = datetime(2022, 3, 6, 1, tzinfo=timezone(timedelta(hours=1)))
    for df, run_time in (
        (counts, first_run),
        (counts, second_run),
        (counts.filter("word = 'a'"), second_run),
    ):
        files.sink_run_snapshot(df, str(tmp_path), run_time)
    counts_by_run = (
        files.read_csv_output(spark, str(tmp_path), f"{SCHEMA}, run string")
        .groupBy("run")
        .count()
    )
    assert dict(counts_by_run.collect()) == {"20220305-000000": 3, "20220306-000000": 1}


def test_replace_csv_partitions_clears_partitions_without_new_rows(
    spark, counts, tmp_path
):
    root = str(tmp_path)
    files.replace_csv_partitions(counts, root, "count", [1, 2, 3])
    files.replace_csv_partitions(counts.filter("word = 'a'"), root, "count", [1, 2])
    assert to_multiset(files.read_csv_output(spark, root, SCHEMA)) == to_multiset(
        [("a", 1), ("", 3)]
    )
    files.replace_csv_partitions(counts.limit(0), root, "count", [1])
    assert to_multiset(files.read_csv_output(spark, root, SCHEMA)) == to_multiset(
        [("", 3)]
    )
    assert files.list_completed_partitions(spark, root, "count") == ["1", "2", "3"]


@pytest.mark.parametrize("sink", [tables.sink_table_truncate, tables.sink_table_append])
@pytest.mark.parametrize(
    "other", ["word string, count int", "count bigint, word string", "word string"]
)
def test_table_sink_rejects_schema_mismatch(spark, counts, table, sink, other):
    sink(counts, table, SCHEMA)
    with pytest.raises(tables.SchemaMismatch):
        sink(counts, table, other)
    assert to_multiset(spark.table(table)) == to_multiset(counts)


def test_append_writes_nothing_on_overflow(spark, counts, table):
    overflow_df = counts.withColumn("count", F.col("count") * 2**30)
    with pytest.raises(PySparkException, match="count_overflow"):
        tables.sink_table_append(overflow_df, table, "word string, count int")
    assert spark.table(table).isEmpty()


@pytest.mark.parametrize("schema", [(), (SCHEMA,)])
def test_failed_overwrite_preserves_existing_table(spark, counts, table, schema):
    sink = tables.sink_table_truncate if schema else tables.sink_table_overwrite
    sink(counts, table, *schema)
    with pytest.raises(PySparkException, match="interrupted"):
        sink(inject_failure(counts), table, *schema)
    assert to_multiset(spark.table(table)) == to_multiset(counts)


SUM_COUNTS_RULE = MergeSpec(SCHEMA, ["word"], {"count": "sum(count)"})


def test_merge_is_idempotent_even_after_compaction(spark, counts, table):
    assert [
        merge_into(counts, table, SUM_COUNTS_RULE, load_id) for load_id in (5, 5, 2)
    ] == [True, False, True]
    run_merge_compaction(spark, table)
    assert [
        merge_into(counts, table, SUM_COUNTS_RULE, load_id) for load_id in (2, 3, 3, 5)
    ] == [False, True, False, False]
    assert to_multiset(spark.table(table)) == to_multiset([("a", 3), ("b", 6), ("", 9)])
    assert spark.table(changes_table_name(table)).filter("generation = 1").count() == 6


def test_failed_merge_leaves_table_unchanged_and_can_be_retried(spark, counts, table):
    merge_into(counts, table, SUM_COUNTS_RULE, 0)
    for load_id in (0, 1):
        with pytest.raises(PySparkException, match="interrupted"):
            merge_into(
                inject_failure(counts), table, SUM_COUNTS_RULE, load_id, replace=True
            )
    assert to_multiset(spark.table(table)) == to_multiset(counts)
    assert merge_into(counts, table, SUM_COUNTS_RULE, 1)
    assert to_multiset(spark.table(table)) == to_multiset([("a", 2), ("b", 4), ("", 6)])


def test_incremental_merge_writes_only_incoming_rows(spark, table):
    base_df = spark.range(5000).select(
        F.when(F.col("id") > 0, F.col("id").cast("string")), "id"
    )
    merge_into(base_df, table, SUM_COUNTS_RULE, 0)
    old_files = set(
        spark.table(changes_table_name(table))
        .filter("load_id = 0")
        .select(F.input_file_name())
        .collect()
    )
    merge_into(
        spark.createDataFrame([("7", 1), ("7", 1), (None, 5), ("new", 1)], SCHEMA),
        table,
        SUM_COUNTS_RULE,
        1,
    )
    source_files = (
        spark.table(changes_table_name(table)).select(F.input_file_name()).collect()
    )
    assert (
        len(source_files) == 5004
        and sum(source_file not in old_files for source_file in source_files) == 4
    )
    expected = dict(base_df.collect()) | {"7": 9, None: 5, "new": 1}
    assert to_multiset(spark.table(table)) == to_multiset(list(expected.items()))


def test_merge_rejects_table_without_merge_spec(counts, table):
    tables.sink_table_overwrite(counts, table)
    with pytest.raises(ValueError, match="not merged by this job's rule"):
        merge_into(counts, table, SUM_COUNTS_RULE, 0)


def test_compaction_is_resumable_and_skips_already_compact_partitions(
    spark, table, monkeypatch
):
    df = spark.range(40).selectExpr(
        "id", "array('it\\'s a/b', NULL)[int(id % 2)] AS part"
    )
    for batch_df in (df, df, spark.range(1).selectExpr("id", "'tidy' AS part")):
        batch_df.write.saveAsTable(table, mode="append", partitionBy="part")
    original_rows = to_multiset(spark.table(table))
    original_sql = spark.sql
    location_updates = []

    def fail_on_second_location_update(statement, **kwargs):
        location_updates.extend([statement] * ("SET LOCATION" in statement))
        if len(location_updates) == 2:
            raise OSError("interrupted")
        return original_sql(statement, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="interrupted"):
        patch.setattr(spark, "sql", fail_on_second_location_update)
        run_compaction(spark, table)
    assert to_multiset(spark.table(table)) == original_rows
    assert [run_compaction(spark, table).count() for _ in range(2)] == [1, 0]
    partition_stats = {
        row.part: (row.files, "_compacted" in row.folder)
        for row in get_partition_file_stats(spark, table).collect()
    }
    assert partition_stats == {
        "it's a/b": (1, True),
        None: (1, True),
        "tidy": (1, False),
    }
    df.write.insertInto(table)
    assert to_multiset(spark.table(table)) == original_rows + to_multiset(df)


def test_sink_data_source_has_optional_path_and_preserves_data_on_failed_replace(
    spark, counts, tmp_path
):
    sink_data_source(counts, "noop", {}, "replace")
    sink_data_source(counts, "orc", {"path": str(tmp_path / "new")}, "append")
    with pytest.raises(PySparkException, match="interrupted"):
        sink_data_source(
            inject_failure(counts), "orc", {"path": str(tmp_path / "new")}, "replace"
        )
    assert to_multiset(spark.read.orc(str(tmp_path / "new"))) == to_multiset(counts)


def test_stream_is_written_exactly_once_across_restarts(spark, counts, tmp_path):
    input_path = str(tmp_path / "in")
    options = {"path": str(tmp_path / "out")}
    run = StreamRun(str(tmp_path / "progress"))
    for _ in range(2):
        counts.write.parquet(input_path, "append")
        stream = spark.readStream.schema(SCHEMA).parquet(input_path)
        sink_data_source(stream, "json", options, "append", run).awaitTermination()
    assert to_multiset(spark.read.json(options["path"], SCHEMA)) == to_multiset(
        counts.union(counts)
    )
    with pytest.raises(ValueError, match="append"):
        sink_data_source(stream, "json", options, "replace", run)
