"""Read catalog tables and create tables from CSV files and dictionaries."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow import storage
from tallyflow.functions.csv_fields import split_fields_sql
from tallyflow.operators.schemas import Schema, as_struct
from tallyflow.sinks.tables import require_schema, get_table_location


def scan_table(
    spark: SparkSession,
    name: str | None = None,
    *,
    source: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a catalog table by ``name``, or an external table through a Spark data ``source``."""
    if (name is None) == (source is None):
        raise ValueError("give either a table name or a data source")
    reader = spark.read.options(**(options or {}))
    return reader.table(name) if name else reader.format(source).load()


def _build_csv_parse_sql(lines_table: str, schema: Schema) -> str:
    """Build SQL that parses a table of raw CSV lines, skipping headers and blank lines.

    Identifying a header in SQL requires a window. It is partitioned by input split to bound partition size,
    and applied after parsing so that only the columns a query uses are shuffled.
    """
    struct_type = as_struct(schema)
    column_list = ", ".join(f"`{field.name}`" for field in struct_type)
    cast_exprs = ", ".join(
        f"try_cast(nullif(get(_fields, {position}), '') AS {field.dataType.simpleString()}) AS `{field.name}`"
        for position, field in enumerate(struct_type)
    )
    return f"""
        WITH scanned AS (
            SELECT value, xxhash64(_metadata.file_path) AS _file, _metadata.file_block_start AS _split,
                monotonically_increasing_id() AS _line
            FROM {lines_table}),
        parsed AS (
            SELECT _file, _split, _line, trim(value) = '' AS _blank, {cast_exprs}
            FROM scanned LATERAL VIEW explode(array({split_fields_sql("value")})) AS _fields),
        placed AS (SELECT *, row_number() OVER (PARTITION BY _file, _split ORDER BY _line) AS _place FROM parsed)
        SELECT {column_list} FROM placed WHERE NOT _blank AND (_split > 0 OR _place > 1)"""


def define_csv_table(spark: SparkSession, name: str, path: str, schema: Schema) -> None:
    """Register an external table over CSV files. Raise if the name has a conflicting definition.

    ``path`` is a directory or glob pattern and is read recursively. Headers and blank lines are
    skipped, and columns are mapped by position. Spark's CSV source would repair malformed quotes, so
    the table is a view that parses the raw lines in ``NAME_lines``. Dropping either keeps the files.
    """
    lines_table = f"{name}_lines"
    location = storage.qualify(spark, path).rstrip("/")
    if not spark.catalog.tableExists(lines_table) and not spark.catalog.tableExists(
        name
    ):
        spark.catalog.createTable(
            lines_table,
            location,
            "text",
            as_struct("value string"),
            recursiveFileLookup="true",
        )
    if (
        not spark.catalog.tableExists(lines_table)
        or storage.qualify(spark, get_table_location(spark, lines_table)) != location
    ):
        raise ValueError(f"table {name} is already defined, and not over {path}")
    if not spark.catalog.tableExists(name):
        spark.sql(f"CREATE VIEW {name} AS {_build_csv_parse_sql(lines_table, schema)}")
    require_schema(spark, name, schema)


def scan_external_table(
    spark: SparkSession, name: str, path: str, schema: Schema
) -> DataFrame:
    """Register a table with :func:`define_csv_table`, refresh its file listing and read it."""
    define_csv_table(spark, name, path, schema)
    spark.catalog.refreshTable(name)
    return scan_table(spark, name)


def inline_table(
    spark: SparkSession, entries: Mapping, schema: Schema = "key string, value string"
) -> DataFrame:
    """Convert a dictionary to a two-column DataFrame of literals, so the optimizer knows its size."""
    pairs = F.array(
        *(F.struct(F.lit(key), F.lit(value)) for key, value in entries.items())
    )
    return spark.tvf.inline(pairs.cast(f"array<{as_struct(schema).simpleString()}>"))
