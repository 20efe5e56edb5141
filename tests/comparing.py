"""Helpers for comparing Spark results with plain Python values and DuckDB query results."""

import inspect
import math
import os
from collections import Counter
from collections.abc import Callable, Iterator
from pathlib import Path
from types import ModuleType

import duckdb
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame

from tallyflow.operators.joins import ROWS_PER_SLICE_SETTING
from tallyflow.sources.lake import SCHEMAS

# Force small inputs through the large-input code paths: no broadcast joins, and salted keys.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    ROWS_PER_SLICE_SETTING: "3",
}


def to_multiset(rows: DataFrame | list) -> Counter:
    """Convert rows to a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def read_output_lines(output_dir: Path) -> list[str]:
    """Return the sorted lines of all Spark part files in a directory."""
    return sorted(
        line
        for part in output_dir.glob("part-*")
        for line in part.read_text().splitlines()
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an equivalent DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def count_shuffled_rows(df: DataFrame) -> int:
    """Collect a DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if name.endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        node_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if name == "Exchange"
            else 0
        )
        return node_records + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def iter_queries_with_sql(module: ModuleType) -> Iterator[tuple[Callable, str]]:
    """Yield ``(query, statement)`` for each function in a module with a matching ``NAME_SQL`` constant."""
    for name, query in inspect.getmembers(module, inspect.isfunction):
        if hasattr(module, f"{name.upper()}_SQL"):
            yield query, getattr(module, f"{name.upper()}_SQL")


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB with the data lake tables registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            path = f"{data_dir}/{table}.parquet"
            file_glob = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{file_glob}')"
            )
        return pa.table(connection.sql(statement))


def records(table: pa.Table) -> list[tuple]:
    """Convert an Arrow table to row tuples, with timestamps as epoch microseconds."""
    columns = (
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(f.name, str(f.type).split("<")[0].split("[")[0]) for f in table.schema]


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that columns, types and rows match the SQL result, in any row order, with floats equal to nine digits."""
    actual = df.toArrow()
    expected = run_sql(data_dir, statement)
    assert _get_column_types(actual) == _get_column_types(expected)

    def non_float_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    actual_rows, expected_rows = (
        sorted(records(table), key=non_float_key) for table in (actual, expected)
    )
    actual_keys = Counter(map(non_float_key, actual_rows))
    expected_keys = Counter(map(non_float_key, expected_rows))
    extra = list(actual_keys - expected_keys)[:3]
    missing = list(expected_keys - actual_keys)[:3]
    assert not extra and not missing, f"extra rows {extra}, missing rows {missing}"
    for row, expected_row in zip(actual_rows, expected_rows):
        for value, expected_value in zip(row, expected_row):
            if isinstance(value, float):
                assert math.isclose(
                    value, expected_value, rel_tol=1e-9, abs_tol=1e-15
                ), (row, expected_row)
