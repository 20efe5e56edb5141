"""Test the command-line interface."""

import pytest

from tallyflow import cli
from tallyflow.sources.lake import load
from tests.comparing import to_multiset, read_output_lines
from tests.lakes import USER_HEADER, write_files


def run(spark, *args):
    cli.execute(spark, cli.build_parser().parse_args(list(map(str, args))))


def test_every_command_prints_help(capsys):
    parser = cli.build_parser()
    for name, job in cli.discover_commands().items():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert job.__doc__.split()[0] in capsys.readouterr().out


def test_wordcount_writes_counts(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", {"a.txt": ["to be or not to be"]})
    run(spark, "wordcount-words", "--text", input_dir, "--output", tmp_path / "out")
    assert read_output_lines(tmp_path / "out") == ["be: 2", "not: 1", "or: 1", "to: 2"]


def test_upsert_reads_partitioned_directory(spark, tmp_path, table):
    root = write_files(
        tmp_path,
        {"users/version=1/data_time=20220304/a.csv": [USER_HEADER, "1,,,,,cook"]},
    )
    run(
        spark,
        "latest-upsert",
        "--lines",
        f"text:{root}",
        "--data-time",
        20220304,
        "--table",
        table,
    )
    assert to_multiset(spark.table(table).select("id", "profession")) == to_multiset(
        [(1, "cook")]
    )


def test_stream_stops_after_processing_available_data(spark, odd_lake, tmp_path, table):
    load(spark, odd_lake, "topic_messages").write.parquet(str(tmp_path / "in"))
    options = [
        "--messages",
        tmp_path / "in",
        "--table",
        table,
        "--checkpoint",
        tmp_path / "progress",
    ]
    run(spark, "stream-running-totals", *options)
    assert (
        spark.table(table).filter("word = 'up' AND count = 5 * deliveries").count() == 1
    )


def test_backfill_closes_all_windows(spark, odd_lake, table, tmp_path):
    archive_path = f"{odd_lake}/topic_messages.parquet"
    run(
        spark,
        "stream-topic-health",
        "--messages",
        archive_path,
        "--table",
        table,
        "--checkpoint",
        tmp_path,
        "--backfill",
    )
    spark.catalog.refreshTable(table)
    assert (
        sum(row.deliveries for row in spark.table(table).collect())
        == spark.read.parquet(archive_path).count()
    )


def test_lake_query_writes_results(spark, small_lake, tmp_path):
    run(
        spark,
        "query",
        "--name",
        "top_words",
        "--data-dir",
        small_lake,
        "--output",
        tmp_path,
    )
    assert spark.read.parquet(str(tmp_path)).count() == 100
