"""End-to-end tests for the user jobs. All personal data is synthetic."""

import pytest
from pyspark.errors import PySparkException

from tallyflow.sinks.tables import SchemaMismatch, ensure_table
from tallyflow.sources.lake import SCHEMAS
from tallyflow.users import audits, export, history, jobs, loading
from tests.comparing import to_multiset, read_output_lines
from tests.lakes import USER_HEADER, make_line_rows, write_files

DAY_PARTITION_PREFIX = "users/version=1/data_time=202203"


@pytest.fixture
def root(tmp_path):
    files = {
        f"{DAY_PARTITION_PREFIX}04/a.csv": [
            USER_HEADER,
            "0100,Ann,,,,developer",
            "2,Ann,,,,developer",
            "3,,,,,",
        ],
        f"{DAY_PARTITION_PREFIX}04/late/b.csv": [USER_HEADER, ",Bob,,,,programista"],
        f"{DAY_PARTITION_PREFIX}05/c.csv": [
            USER_HEADER,
            "2,Ann,,,,baker",
            "x,Cy,,,,baker",
            "too,short",
        ],
        "users/version=1/notes.txt": ["Notes", "not,a,user"],
        "users/version=2/data_time=20220305/d.csv": ["newsletter,id", "yes,4"],
        "users/version=2/data_time=20220305/e.csv": ["id,firstname", "5,Di"],
        "cities/a.csv": ["id,city", "100,Lodz", "2,Rome", "2,Oslo"],
    }
    return write_files(tmp_path / "lake", files)


def make_user_lines_df(spark, files):
    lines_by_path = {
        f"{DAY_PARTITION_PREFIX}{name}.csv": [USER_HEADER, *lines]
        for name, lines in files.items()
    }
    return spark.createDataFrame(make_line_rows(lines_by_path), SCHEMAS["user_lines"])


def test_profession_city_counts_join_on_string_ids(spark, root, tmp_path):
    for _ in range(2):
        jobs.run_profession_city_counts(
            spark,
            f"{root}/{DAY_PARTITION_PREFIX}04",
            f"{root}/cities",
            str(tmp_path / "out"),
        )
    assert len(list((tmp_path / "out").glob("*.csv"))) == 1
    expected = ["developer,Oslo,1", "developer,Rome,1", "profession,city,count"]
    assert read_output_lines(tmp_path / "out") == expected


def test_enrich_users_joins_on_numeric_ids_and_is_idempotent(spark, root, table):
    for _ in range(2):
        jobs.run_enrich_users(spark, f"{root}/users/version=1", f"{root}/cities", table)
    expected = [(100, "Lodz"), (3, None), (None, None), *[(2, "Rome"), (2, "Oslo")] * 2]
    assert to_multiset(spark.table(table).select("id", "city")) == to_multiset(expected)


def test_enrich_users_raises_on_schema_mismatch(spark, root, table):
    ensure_table(spark, table, "id int, city string")
    with pytest.raises(SchemaMismatch):
        jobs.run_enrich_users(spark, f"{root}/users/version=1", f"{root}/cities", table)


def test_name_counts_read_external_table_over_date_partitions(spark, root, table):
    jobs.run_define_user_table(spark, f"{root}/users/version=1", f"{table}_files")
    jobs.run_name_counts(spark, f"{table}_files", table)
    jobs.run_name_counts(spark, f"{table}_files", table)
    assert dict(spark.table(table).collect()) == {
        "Ann": 3,
        "Bob": 1,
        "Cy": 1,
        "short": 1,
        None: 0,
    }


def test_translated_profession_counts_are_not_reaggregated(spark, root, tmp_path):
    job_args = (
        spark,
        [f"{root}/{DAY_PARTITION_PREFIX}04"],
        [f"{root}/{DAY_PARTITION_PREFIX}05"],
        str(tmp_path / "out"),
    )
    for _ in range(2):
        jobs.run_profession_counts(*job_args, skip_malformed=True)
    with pytest.raises(PySparkException, match="field_count.*too,short"):
        jobs.run_profession_counts(*job_args)
    assert read_output_lines(tmp_path / "out/mapped") == [
        ": 1",
        "baker: 2",
        "programista: 1",
        "programista: 2",
    ]
    assert read_output_lines(tmp_path / "out/original") == [
        ": 1",
        "baker: 2",
        "developer: 2",
        "programista: 1",
    ]
    quarantined_rows = (
        spark.read.csv(str(tmp_path / "out/malformed"), header=True)
        .filter("body = 'too,short'")
        .collect()
    )
    assert [
        (row.reason, row.file_path.endswith(".csv")) for row in quarantined_rows
    ] == [("field_count", True)]


def test_schema_versions_are_unioned_by_column_name(spark, root, table):
    for _ in range(2):
        jobs.run_user_versions_union(spark, f"{root}/users", table)
    with pytest.raises(FileNotFoundError):
        jobs.run_user_versions_union(spark, f"{root}/mistyped", table)
    v2_df = (
        spark.table(table)
        .filter("version = 2")
        .select("data_time", "id", "firstname", "newsletter")
    )
    assert to_multiset(v2_df) == to_multiset(
        [(20220305, "4", None, "yes"), (20220305, "5", "Di", None)]
    )
    assert (
        spark.table(table).count() == 9
        and spark.sql(f"SHOW PARTITIONS {table}").count() == 3
    )


def test_backfill_processes_missing_and_incomplete_partitions(spark, root, tmp_path):
    output_dir = tmp_path / "out"
    job_args = (spark, f"{root}/users/version=1", f"{root}/cities", str(output_dir))
    assert jobs.run_profession_city_backfill(*job_args, last_day=20220304) == [20220304]
    first_day_files = sorted((output_dir / "data_time=20220304").iterdir())
    write_files(
        output_dir,
        {"data_time=20220305/part-unfinished.csv": ["left,by a stopped run,1"]},
    )
    assert jobs.run_profession_city_backfill(*job_args) == [20220305]
    assert jobs.run_profession_city_backfill(*job_args) == []
    assert jobs.run_profession_city_backfill(
        *job_args, first_day=20220305, redo=True
    ) == [20220305]
    assert sorted((output_dir / "data_time=20220304").iterdir()) == first_day_files
    second_day_lines = read_output_lines(output_dir / "data_time=20220305")
    assert second_day_lines == ["baker,Oslo,1", "baker,Rome,1", "profession,city,count"]


def test_every_data_line_is_loaded_or_quarantined(spark, table):
    lines_df = make_user_lines_df(spark, {"04/a": ["+07,Ann,,,,", "", ",,,,,"]})
    for _ in range(2):
        loading.run_load_with_quarantine(lines_df, table, f"{table}_bad")
    assert to_multiset(spark.table(table).select("id", "firstname")) == to_multiset(
        [(7, "Ann"), (None, None)]
    )
    assert to_multiset(spark.table(f"{table}_bad")) == to_multiset(
        [(f"{DAY_PARTITION_PREFIX}04/a.csv", 58, "", "blank")]
    )


def test_reload_overwrites_only_partitions_with_valid_input(spark, table):
    initial_files = {
        "04/a": ["1,,,,,"],
        "05/a": ["2,,,,,"],
        "06/a": ["3,,,,,"],
        "07/a": ["4,,,,,"],
    }
    report_df = loading.run_load_clean_days(
        make_user_lines_df(spark, {**initial_files, "08/a": ["5,,,,,", "bad"]}), table
    )
    assert to_multiset(report_df.filter("loaded_rows = 0")) == to_multiset(
        [(20220308, 2, 1, f"{DAY_PARTITION_PREFIX}08/a.csv", 53, 0)]
    )
    loading.run_load_clean_days(
        make_user_lines_df(spark, {"05/a": ["6,,,,,"], "06/a": [], "07/a": ["bad"]}),
        table,
    )
    assert dict(spark.table(table).select("id", "data_time").collect()) == {
        1: 20220304,
        6: 20220305,
        4: 20220307,
    }


def test_out_of_order_upsert_does_not_overwrite_newer_record(spark, table):
    files = {
        "04/a": ["1,Old,,,,baker", "2,Bo,,,,"],
        "05/a": ["1,Mid,,,,"],
        "05/b": ["01,,,,,"],
    }
    lines_df = make_user_lines_df(spark, files)
    for day in (20220305, 20220304, 20220304):
        history.run_latest_upsert(lines_df, day, table)
    latest_df = spark.table(table).select(
        "id", "firstname", "profession", "first_day", "last_day"
    )
    assert to_multiset(latest_df) == to_multiset(
        [(1, None, None, 20220304, 20220305), (2, "Bo", None, 20220304, 20220304)]
    )


def test_returning_to_previous_profession_starts_new_validity_period(spark, table):
    professions_by_file = {
        "04/a": "cook",
        "05/a": "cook",
        "07/a": "",
        "08/a": "",
        "09/a": "cook",
    }
    lines_df = make_user_lines_df(
        spark,
        {
            name: ["1,,,,,ignored", f"1,,,,,{profession}"]
            for name, profession in professions_by_file.items()
        },
    )
    for _ in range(2):
        history.run_profession_history(lines_df, table)
    expected = [
        (1, "cook", 20220304, 20220307),
        (1, None, 20220307, 20220309),
        (1, "cook", 20220309, None),
    ]
    assert to_multiset(spark.table(table)) == to_multiset(expected)


def test_schema_violation_leaves_table_unchanged(spark, table):
    df = spark.createDataFrame([(1, "Lodz"), (2**31, "Rome")], SCHEMAS["cities"])
    audits.run_conform_table(
        df, "id int NOT NULL, city string", table, report_faults=True
    )
    with pytest.raises(PySparkException, match="id_overflow"):
        audits.run_conform_table(df, "id int NOT NULL, city string", table)
    assert spark.table(table).dtypes == [("id", "int"), ("city", "string")]
    assert to_multiset(spark.table(table)) == to_multiset([(1, "Lodz")])


def test_export_partitions_by_city_and_overwrites_previous_output(spark, tmp_path):
    users_df = spark.createDataFrame(
        [(n, *[None] * 5) for n in (1, 2, 3)], SCHEMAS["users"]
    )
    for city in ("Oslo", "Łódź"):
        cities_df = spark.createDataFrame([(1, city), (2, "")], SCHEMAS["cities"])
        export.run_city_export(users_df, cities_df, str(tmp_path))
    partition_dirs = sorted(folder.name for folder in tmp_path.glob("city=*"))
    assert partition_dirs == ["city=__HIVE_DEFAULT_PARTITION__", "city=Łódź"]
    exported_df = export.read_city_export(spark, str(tmp_path))
    assert dict(exported_df.select("id", "city").collect()) == {
        1: "Łódź",
        2: None,
        3: None,
    }
