"""Tests for the text and CSV sources, using real files."""

import gzip
import os
import zlib

import pytest
from pyspark.errors import PySparkException

from tallyflow.session import scoped_settings
from tallyflow.sources import catalog, csv_files, named_files, store, text
from tests.comparing import to_multiset, get_physical_plan
from tests.lakes import EDGE_CASE_LINES, make_line_rows, write_files

SAMPLE_TEXT_FILES = {
    "top.txt": ["id,n", "1,żółw", "2,b"],
    "a b/k=v/deep + 100%25 ż.txt": EDGE_CASE_LINES[1:] * 2,
    "a b/blank.txt": ["", ""],
    "empty.txt": [],
}


def test_scan_text_reads_nested_directories_and_globs(spark, tmp_path):
    root = write_files(tmp_path, SAMPLE_TEXT_FILES)
    assert to_multiset(text.scan_text(spark, root)) == to_multiset(
        [row[2:] for row in make_line_rows(SAMPLE_TEXT_FILES)]
    )
    assert text.scan_text(spark, f"{root}/t*.txt").count() == 3


def test_offsets_are_correct_across_splits(spark, tmp_path, tiny_splits):
    root = write_files(tmp_path / "the root", SAMPLE_TEXT_FILES)
    assert to_multiset(text.scan_text_recursive(spark, root)) == to_multiset(
        make_line_rows(SAMPLE_TEXT_FILES)
    )


def test_offsets_with_crlf_compression_and_no_trailing_newline(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(b"one\r\n\r\ntwo")
    (tmp_path / "b.txt.gz").write_bytes(gzip.compress(b"x\ny\n"))
    expected = [
        ("a.txt", 0, "one"),
        ("a.txt", 5, ""),
        ("a.txt", 7, "two"),
        *make_line_rows({"b.txt.gz": "xy"}),
    ]
    assert to_multiset(text.scan_text_recursive(spark, str(tmp_path))) == to_multiset(
        expected
    )


def test_only_first_line_of_each_file_is_skipped_as_header(
    spark, tmp_path, tiny_splits
):
    lines = ["id,city", *(f"{n},Lodz" for n in range(200)), "id,city"]
    root = write_files(
        tmp_path, {"a.csv": lines, "b.csv": ["0,Rome", "1,"], "sub/c.csv": ["id,city"]}
    )
    df = csv_files.scan_csv_positional(spark, root, ["id", "city"])
    assert "Exchange" not in get_physical_plan(df)
    assert to_multiset(df) == to_multiset(
        [line.split(",") for line in [*lines[1:], "1,"]]
    )


def test_downstream_filter_does_not_affect_header_detection(spark, tmp_path):
    root = write_files(tmp_path, {"a.csv": ["id", "1", "2"], "b.csv": ["", "1"]})
    assert text.scan_data_lines(spark, root).filter("body = '1'").count() == 2
    assert text.scan_headers(spark, root).filter("body = '1'").count() == 0


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    files = {
        "a.csv": ["id,city", "1,Lodz,extra", " ", "2"],
        "b.csv": ['"city",zip,id,id', "Rome,00100,3,4"],
    }
    df = csv_files.scan_csv_header(spark, write_files(tmp_path, files)).drop(
        "file_path"
    )
    assert df.columns == ["city", "id", "zip"]
    assert to_multiset(df) == to_multiset(
        [("Lodz", "1", None), (None, "2", None), ("Rome", "3", "00100")]
    )


@pytest.mark.parametrize("line", ["1", "1,a,b", '1,"a', "", "x,a"])
def test_malformed_line_raises_despite_column_pruning(spark, tmp_path, line):
    root = write_files(tmp_path, {"a.csv": ["id,city", '7,"x ""y"", z"', line]})
    valid_df = csv_files.scan_csv_typed(spark, root, "id int, city string", "skip")
    assert to_multiset(valid_df) == to_multiset([(7, 'x "y", z')])
    with pytest.raises(PySparkException, match="malformed CSV line"):
        csv_files.scan_csv_typed(spark, root, "id int, city string").select(
            "city"
        ).collect()


def test_scan_partition_prunes_other_partitions(spark, tmp_path):
    files = {
        f"version=1/{name}.csv": ["id", name]
        for name in ("day=4/a", "day=4/late/b", "day=44/c", "x")
    }
    root = write_files(tmp_path, files)
    df = csv_files.scan_partition(spark, root, ["id"], {"version": 1, "day": 4})
    assert (
        to_multiset(df) == to_multiset([(1, 4, "day=4/a"), (1, 4, "day=4/late/b")])
        and len(df.inputFiles()) == 2
    )
    assert csv_files.scan_partition(spark, root, ["id"], {"version": 2}).isEmpty()


def test_external_table_discovers_new_files_and_keeps_data_on_drop(
    spark, tmp_path, table
):
    root = write_files(tmp_path, {"a.csv": ["id,city", "1,Lodz"]})
    assert (
        catalog.scan_external_table(spark, table, root, "id int, city string").count()
        == 1
    )
    write_files(tmp_path, {"late/b.csv": ["id,city", "2,Rome"]})
    assert (
        catalog.scan_external_table(spark, table, root, "id int, city string").count()
        == 2
    )
    spark.sql(f"DROP VIEW {table}")
    spark.sql(f"DROP TABLE {table}_lines")
    csv_df = catalog.scan_table(
        spark, source="csv", options={"path": f"{root}/a.csv", "header": "true"}
    )
    assert to_multiset(csv_df) == to_multiset([("1", "Lodz")])


def test_external_table_preserves_misplaced_quotes_and_tabs(
    spark, tmp_path, table, tiny_splits
):
    names_by_line = {
        '1,"Ann" ': '"Ann" ',
        '2,"Bo""b"c': '"Bo""b"c',
        "\t": None,
        '3,"x"", y': 'x", y',
        "id,name": "name",
    }
    root = write_files(
        tmp_path,
        {"a.csv": ["id,name", "  ", *list(names_by_line) * 20], "b.csv": ["", "4,Di"]},
    )
    names_df = catalog.scan_external_table(
        spark, table, root, "id string, name string"
    ).select("name")
    assert to_multiset(names_df) == to_multiset(
        [(name,) for name in [*names_by_line.values()] * 20 + ["Di"]]
    )


def test_external_table_rejects_redefinition_with_different_location_or_schema(
    spark, tmp_path, table
):
    root = write_files(tmp_path, {"a b/1.csv": ["id", "1"], "c/1.csv": ["id"]})
    for _ in range(2):
        catalog.define_csv_table(spark, table, f"{root}/a b", "id int")
    for folder, schema in (("c", "id int"), ("a b", "id string")):
        with pytest.raises(ValueError, match=table):
            catalog.define_csv_table(spark, table, f"{root}/{folder}", schema)


@pytest.mark.parametrize("suffix", ["gz", "deflate"])
def test_headers_match_between_direct_read_and_spark_scan(spark, tmp_path, suffix):
    (tmp_path / "a + 100%.csv").write_bytes("\N{BYTE ORDER MARK}żółw\r\n1\n".encode())
    (tmp_path / "b.csv").write_bytes(b"x" * 10_000)
    (tmp_path / f"c.{suffix}").write_bytes(
        (gzip if suffix == "gz" else zlib).compress(b"id\r1")
    )
    expected = [
        ("a + 100%.csv", "żółw"),
        ("b.csv", "x" * 10_000),
        (f"c.{suffix}", "id"),
    ]
    assert to_multiset(
        text.scan_headers(spark, str(tmp_path), str(tmp_path))
    ) == to_multiset(expected)
    assert (store.first_line(f"file:{tmp_path}/c.{suffix}") is None) == (
        suffix == "deflate"
    )


@pytest.mark.parametrize("in_tasks", [True, False])
def test_file_listing_includes_empty_files_and_preserves_names(
    spark, tmp_path, monkeypatch, in_tasks
):
    monkeypatch.setattr(store, "_arrow_reaches", lambda _: in_tasks)
    root = write_files(tmp_path / "the root", SAMPLE_TEXT_FILES)
    for name in SAMPLE_TEXT_FILES:
        os.utime(f"{root}/{name}", (0, len(name)))
    listing_df = store.scan_file_listing(spark, root).selectExpr(
        "file_path", "bytes", "unix_seconds(created_at)"
    )
    assert to_multiset(listing_df) == to_multiset(
        [
            (name, os.path.getsize(f"{root}/{name}"), len(name))
            for name in SAMPLE_TEXT_FILES
        ]
    )


def test_viewfs_mount_is_listed_and_read_on_executors(spark, tmp_path, monkeypatch):
    write_files(tmp_path / "the root", SAMPLE_TEXT_FILES)
    for name in ("files_under", "file_test"):
        monkeypatch.setattr(
            store.storage,
            name,
            lambda *_: pytest.fail("the files were visited one by one"),
        )
    root = "viewfs://mounted/in/the root"
    paths_df = spark.createDataFrame([("top.txt",)], "file_path string")
    with scoped_settings(
        spark, {"fs.viewfs.mounttable.mounted.link./in": tmp_path.as_uri()}
    ):
        assert to_multiset(
            store.scan_file_listing(spark, root).select("file_path")
        ) == to_multiset([(name,) for name in SAMPLE_TEXT_FILES])
        lines_df = named_files.read_lines_from_folder(paths_df, root).dropna()
        assert to_multiset(lines_df) == to_multiset(
            [("top.txt", line) for line in SAMPLE_TEXT_FILES["top.txt"]]
        )


def test_file_listing_spans_multiple_mounts(spark, tmp_path):
    mount_conf = {
        f"fs.viewfs.mounttable.spanning.link./in/{name}": f"file://{write_files(tmp_path / name, {'x.txt': []})}"
        for name in "ab"
    }
    with scoped_settings(spark, mount_conf):
        listing_df = store.scan_file_listing(spark, "viewfs://spanning/in")
        assert to_multiset(listing_df.select("file_path")) == to_multiset(
            [("a/x.txt",), ("b/x.txt",)]
        )


def test_only_requested_files_are_opened(spark, tmp_path):
    root = write_files(
        tmp_path,
        {"store/b/[a]*.txt": ["x"], "store/b/a.txt": ["y"], "secret.txt": ["z"]},
    )
    paths = [
        "b/[a]*.txt",
        "b",
        "b/",
        "b//a.txt",
        "b/gone",
        "../secret.txt",
        "b/a:b",
        None,
    ]
    paths_df = spark.createDataFrame([(path,) for path in paths], "file_path string")
    # This synthetic archive is deliberately corrupt: reading it fails the job.
    (tmp_path / "store/b/broken.gz").write_bytes(b"no archive")
    lines_df = named_files.read_lines_from_folder(paths_df, f"{root}/store")
    assert to_multiset(lines_df) == to_multiset(
        [("b/[a]*.txt", "x"), ("b/[a]*.txt", None)]
    ) and "FileScan text" not in get_physical_plan(lines_df)
    with pytest.raises(PySparkException, match="zlib"):
        named_files.read_lines_from_folder(
            spark.createDataFrame([("b/broken.gz",)], paths_df.schema), f"{root}/store"
        ).collect()


def test_many_requested_files_are_read_without_collecting_paths(
    spark, tmp_path, table, monkeypatch
):
    rows = [(f"b/{n}.txt", 1, f"line {n}") for n in range(12)]
    root = write_files(tmp_path, {path: [body] for path, _, body in rows})
    named_files.run_lines_layout(
        spark.createDataFrame(rows, "file_path string, line_no bigint, body string"),
        table,
    )
    paths_df = spark.createDataFrame(
        [row[:1] for row in rows[2:]] * 2 + [("gone",), (None,)], "file_path string"
    )
    monkeypatch.setattr(named_files, "_PATHS_PER_SCAN", 2)
    monkeypatch.setattr(
        type(paths_df),
        "toLocalIterator",
        lambda _: pytest.fail("the paths were fetched"),
    )
    table_df = named_files.read_lines_from_table(paths_df, table)
    folder_df = named_files.read_lines_from_folder(paths_df, root)
    assert (
        to_multiset(table_df)
        == to_multiset(folder_df.dropna())
        == to_multiset([row[::2] for row in rows[2:]])
    )
    assert "Union" not in get_physical_plan(table_df)


@pytest.mark.parametrize("strays", [0, 2, 3])
def test_prefilter_false_positives_are_dropped(
    spark, table, as_if_large, monkeypatch, strays
):
    requested_rows = [("a", "x"), ("a", "x"), ("b", None), ("", "")]
    unmatched_rows = [(f"it's {n}", "y") for n in range(strays)]
    spark.createDataFrame(
        [*requested_rows, *unmatched_rows, (None, "z")], ["file_path", "body"]
    ).write.saveAsTable(table)
    paths_df = spark.createDataFrame(
        zip(["a", "a", "b", "", "gone", None]), "file_path string"
    )
    monkeypatch.setattr(named_files, "_PATHS_PER_SCAN", 2)
    monkeypatch.setattr(named_files, "narrow_to", lambda df, keys_df, on: df)
    lines_df = named_files.read_lines_from_table(paths_df, table)
    assert to_multiset(lines_df) == to_multiset(
        requested_rows
    ) and "Exchange" not in get_physical_plan(lines_df)


@pytest.mark.parametrize(
    ("in_tasks", "split_bytes"), [(True, 1), (True, 5), (True, 1000), (False, 5)]
)
def test_read_lines_from_folder_matches_spark_text_reader(
    spark, tmp_path, monkeypatch, in_tasks, split_bytes
):
    bom = "\N{BYTE ORDER MARK}".encode()
    # Synthetic test data that deliberately includes an invalid UTF-8 byte.
    data = bom + "żółw\r\n\r\na\rb\n\n\x0c\x85 c\r\r".encode() + bom + b"\xff end"
    contents = {
        "a + 1%.txt": data,
        "b.gz": gzip.compress(data),
        "c.deflate": zlib.compress(data),
        "d": bom,
        "e": b"",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    monkeypatch.setattr(store, "_arrow_reaches", lambda _: in_tasks)
    monkeypatch.setattr(named_files, "_SPLIT_BYTES", split_bytes)
    monkeypatch.setattr(named_files, "_PATHS_PER_SCAN", 2)
    paths_df = spark.createDataFrame(
        [(name,) for name in (*contents, "gone", "e/below")], "file_path string"
    )
    lines_df = named_files.read_lines_from_folder(paths_df, str(tmp_path)).selectExpr(
        "file_path", "hex(body)"
    )
    expected_df = spark.read.text(str(tmp_path)).select(
        text.relative_file_path(spark, str(tmp_path)), "value"
    )
    assert to_multiset(lines_df) == to_multiset(
        expected_df.selectExpr("file_path", "hex(value)")
    ) + to_multiset([(name, None) for name in contents])


def test_path_filter_is_pushed_down_to_lines_table(spark, table):
    rows = [("it's ${x}\\", 1, "x"), ("other", 1, "y")]
    named_files.run_lines_layout(
        spark.createDataFrame(rows, "file_path string, line_no bigint, body string"),
        table,
    )
    lines_df = named_files.read_lines_from_table(
        spark.createDataFrame([rows[0][:1], ("gone",)], "file_path string"), table
    )
    assert to_multiset(lines_df) == to_multiset(
        [rows[0][::2]]
    ) and "PushedFilters: [In(file_path" in get_physical_plan(lines_df)
