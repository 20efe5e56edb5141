"""Tests for projections, filters, error policies and schema validation."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyflow.operators import aggregates, cleaning, csv_lines, relational, schemas
from tests.comparing import to_multiset


def make_string_df(spark, *values, name="v"):
    return spark.createDataFrame([(value,) for value in values], f"{name} string")


def test_key_by_and_to_record_round_trip(spark):
    keyed = relational.key_by(
        spark.createDataFrame([(1, "a")], "id int, name string"), "name"
    )
    record = relational.to_record(keyed.select("value"), "number", "text")
    assert to_multiset(keyed) == to_multiset([("a", (1, "a"))])
    assert record.columns == ["number", "text"] and to_multiset(record) == to_multiset(
        [(1, "a")]
    )


def test_union_all_matches_columns_by_name_and_keeps_duplicates(spark):
    df = spark.createDataFrame([("a", "b")], "x string, y string")
    assert to_multiset(relational.union_all(df, df.select("y", "x"))) == to_multiset(
        [("a", "b")] * 2
    )


def test_split_outputs_evaluates_input_once(spark):
    random_df = spark.range(5).select(
        F.expr("reflect('java.util.UUID', 'randomUUID')").alias("v")
    )
    outputs = relational.split_outputs(
        random_df, {"a": lambda df: df, "b": lambda df: df}
    )
    assert to_multiset(outputs["a"]) == to_multiset(outputs["b"])


def test_count_non_null_on_grouping_key_returns_zero_for_null_group(spark):
    counts = aggregates.count_non_null(
        make_string_df(spark, "Ann", "Ann", None), "v", "v"
    )
    assert to_multiset(counts) == to_multiset([("Ann", 2), (None, 0)])


def test_drop_rows_matching_pattern(spark):
    df = make_string_df(spark, "stop:", "--", "go", "--\nx", None)
    assert to_multiset(cleaning.drop_rows_matching(df, "v", r"\W+")) == to_multiset(
        df
    ) - to_multiset([("--",)])
    assert to_multiset(
        cleaning.drop_rows_matching(df, "v", r"\W+", full_match=False)
    ) == to_multiset([("go",), (None,)])


def test_invalid_cast_skips_row_or_raises(spark):
    df = make_string_df(spark, "7", "x", "1.5", "2147483648", None).withColumn(
        "other", F.lit(1)
    )
    assert to_multiset(cleaning.cast_column(df, "v", "int", "skip")) == to_multiset(
        [(7, 1), (None, 1)]
    )
    with pytest.raises(PySparkException, match="v is no int"):
        cleaning.cast_column(df, "v", "int").select("other").collect()


def test_error_policies(spark):
    df = make_string_df(spark, "good", "bad")
    with pytest.raises(PySparkException, match='bad row: {"v":"bad"}'):
        cleaning.row_error_policy(df, F.col("v") == "bad", "fail").count()
    with pytest.raises(ValueError, match="policy"):
        cleaning.row_error_policy(df, F.col("v") == "bad", "ignore")


def test_schema_validation_rejects_overflow_and_not_null_violations(spark):
    schema = "id int NOT NULL, city string NOT NULL"
    rows = [("", -(2**31), "x"), (None, 2**31, "x"), (None, None, "x"), (None, 1, "x")]
    source = spark.createDataFrame(rows, "city string, id bigint, extra string")
    expected = [
        (-(2**31), None),
        (None, "id_overflow"),
        (None, "null_id"),
        (1, "null_city"),
    ]
    assert to_multiset(
        schemas.check_schema(source, schema).select("id", "fault")
    ) == to_multiset(expected)
    assert to_multiset(schemas.conform_schema(source, schema, "skip")) == to_multiset(
        [(-(2**31), "")]
    )
    with pytest.raises(PySparkException, match="doesn't fit the schema"):
        schemas.conform_schema(source, schema).count()


def test_schema_columns_do_not_collide_with_internal_columns(spark):
    schema = "source string, fault string, reason string, body string"
    parsed = csv_lines.parse_csv_column(
        make_string_df(spark, "a,b,c,d", name="body"), "body", schema
    )
    conformed = schemas.conform_schema(parsed, schema)
    assert (
        to_multiset(parsed)
        == to_multiset(conformed)
        == to_multiset([("a", "b", "c", "d")])
    )


def test_validate_csv_column_reports_first_error(spark):
    reasons = {
        "  ": "blank",
        'x,"a': "quoting",
        "x": "field_count",
        " 7,a": "id",
        ",": None,
        '"7",a': None,
    }
    validated = csv_lines.validate_csv_column(
        make_string_df(spark, *reasons), "v", "id int, city string"
    )
    assert dict(validated.select("v", "reason").collect()) == reasons
