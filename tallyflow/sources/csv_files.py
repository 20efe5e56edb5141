"""Read CSV files that have a header and one record per line, with RFC 4180 quoting."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow import storage
from tallyflow.functions.csv_fields import header_positions, split_fields
from tallyflow.operators.cleaning import ErrorPolicy
from tallyflow.operators.csv_lines import extract_fields_by_position, parse_csv_column
from tallyflow.operators.joins import join_lookup
from tallyflow.operators.schemas import Schema
from tallyflow.sources.text import Paths, scan_data_lines, scan_headers

# More distinct column names than this indicates that the first lines are data rather than headers.
_MAX_COLUMNS = 10_000


def _build_string_schema(columns: Sequence[str]) -> str:
    return ", ".join(f"`{name}` string" for name in columns)


def _collect_column_names(headers: DataFrame) -> list[str]:
    header_fields = headers.select(F.posexplode(split_fields("body")))
    positions = (
        header_fields.filter("col != ''").groupBy("col").agg(F.min("pos").alias("pos"))
    )
    columns = [
        row["col"] for row in positions.orderBy("pos", "col").take(_MAX_COLUMNS + 1)
    ]
    if len(columns) > _MAX_COLUMNS:
        raise ValueError(f"the headers name more than {_MAX_COLUMNS} columns")
    return columns


def scan_csv_header(
    spark: SparkSession,
    paths: Paths,
    columns: Sequence[str] | None = None,
    root: str | None = None,
) -> DataFrame:
    """Read ``file_path`` and ``columns`` as strings, parsing each file permissively by its own header.

    Spark's CSV source applies one header's positions to all files, which misaligns columns when
    layouts differ. Here, columns missing from a header are null, and duplicate names resolve to the
    first occurrence. If ``columns`` is omitted, return the union of the columns in all headers.
    """
    headers = scan_headers(spark, paths, root)
    lines = scan_data_lines(spark, paths, root)
    if columns is None:
        columns = _collect_column_names(headers)

    layouts = headers.select(
        "file_path", header_positions("body", columns).alias("_positions")
    )
    position_bounds = layouts.agg(F.min("_positions"), F.max("_positions")).first()
    min_positions, max_positions = (
        positions or [-1] * len(columns) for positions in position_bounds
    )
    if min_positions == max_positions:
        # Column positions match across all files, so skip the join to the headers.
        return extract_fields_by_position(lines, columns, F.lit(min_positions))
    joined_df = join_lookup(lines, layouts, "file_path")
    return extract_fields_by_position(joined_df, columns, F.col("_positions")).drop(
        "_positions"
    )


def scan_csv_typed(
    spark: SparkSession, paths: Paths, schema: Schema, on_error: ErrorPolicy = "fail"
) -> DataFrame:
    """Read CSV files with an explicit schema, mapping fields by position. Empty fields are null.

    A line is malformed if it is blank, has invalid quoting, has the wrong field count or contains a
    value that cannot be cast. Validation applies regardless of downstream column pruning.
    """
    lines = scan_data_lines(spark, paths).select("body")
    return parse_csv_column(lines, "body", schema, on_error=on_error)


def scan_csv_positional(
    spark: SparkSession,
    paths: Paths,
    columns: Sequence[str],
    on_error: ErrorPolicy = "fail",
) -> DataFrame:
    """Read string columns with :func:`scan_csv_typed`, keeping empty fields as empty strings."""
    return scan_csv_typed(spark, paths, _build_string_schema(columns), on_error).fillna(
        ""
    )


def scan_partition(
    spark: SparkSession,
    root: str,
    columns: Sequence[str],
    partition: Mapping[str, int | str],
) -> DataFrame:
    """Read one ``key=value`` partition, returning the partition columns, then ``columns`` as strings.

    Only that partition's directory is listed and read, recursively, so other partitions and unrelated
    files add no overhead. Parsing is permissive, and a missing partition returns an empty DataFrame.
    """
    partition_dir = "/".join(
        [root.rstrip("/"), *(f"{key}={value}" for key, value in partition.items())]
    )
    if storage.exists(spark, partition_dir):
        df = extract_fields_by_position(
            scan_data_lines(spark, storage.escape_glob(partition_dir)), columns
        )
    else:
        df = spark.createDataFrame([], _build_string_schema(columns))
    return df.select(
        *(F.lit(value).alias(key) for key, value in partition.items()), *columns
    )
