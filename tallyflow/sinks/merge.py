"""Merge-on-read upserts that write only changed rows, using a plain partitioned table and a view.

Each load writes its changed keys to its own partition of ``TABLE_changes``, and the view ``TABLE``
aggregates them to one row per key. A partition becomes visible only once it is complete, so the partition
list also records which loads are committed. Assumes a single writer per table.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyflow.plans.workspace import materialize
from tallyflow.sinks.tables import (
    ensure_table,
    require_schema,
    sink_table_partition,
    get_table_properties,
)
from tallyflow.functions.columns import sql_string

_PARTITIONS = ("generation", "load_id")
_COMPACTED = -1


@dataclass(frozen=True)
class MergeSpec:
    """A merged table's schema, its keys, and the SQL aggregate that merges each non-key column.

    Merging partial results must be equivalent to merging the original rows. Aggregates may use ``load_id``.
    """

    schema: str
    keys: Sequence[str]
    aggregates: Mapping[str, str]
    keep: str = "true"

    def statement(self) -> str:
        """Build the SQL query that aggregates the ``changes`` relation by key."""
        key_list = ", ".join(self.keys)
        agg_exprs = (f"{expr} AS {name}" for name, expr in self.aggregates.items())
        return f"SELECT * FROM (SELECT {key_list}, {', '.join(agg_exprs)} FROM changes GROUP BY {key_list}) WHERE {self.keep}"


def changes_table_name(table: str) -> str:
    """Return the name of the changelog table that backs a merged table."""
    return f"{table}_changes"


def _publish_view(
    spark: SparkSession, table: str, merge_sql: str, generation: int
) -> None:
    spark.sql(
        f"""CREATE OR REPLACE VIEW {table}
        TBLPROPERTIES ('generation' = '{generation}', 'reduction' = {sql_string(merge_sql)})
        AS WITH changes AS (SELECT * FROM {changes_table_name(table)} WHERE generation = {generation}) {merge_sql}"""
    )


def ensure_merged_table(spark: SparkSession, table: str, rule: MergeSpec) -> None:
    """Create an empty merged table if it is missing. Raise if an existing one has a different rule or schema."""
    if not spark.catalog.tableExists(table):
        ensure_table(
            spark,
            changes_table_name(table),
            f"{rule.schema}, generation int, load_id bigint",
            _PARTITIONS,
        )
        _publish_view(spark, table, rule.statement(), 0)
    elif get_table_properties(spark, table).get("reduction") != rule.statement():
        raise ValueError(f"table {table} is not merged by this job's rule")
    require_schema(spark, table, rule.schema)


def merge_into(
    changes: DataFrame,
    table: str,
    rule: MergeSpec,
    load_id: int,
    *,
    replace: bool = False,
) -> bool:
    """Upsert a load into a table, creating the table if needed. Existing rows are not read or rewritten.

    An already committed ``load_id`` is skipped, or overwritten if ``replace`` is set. Returns whether
    the load was written.
    """
    spark = changes.sparkSession
    changes_table = changes_table_name(table)
    ensure_merged_table(spark, table, rule)
    if spark.sql(
        f"SHOW PARTITIONS {changes_table} PARTITION (load_id = {int(load_id)})"
    ).collect():
        if not replace:
            return False
        changes = materialize(changes, "changes")
    sink_table_partition(
        changes,
        changes_table,
        generation=get_table_properties(spark, table)["generation"],
        load_id=load_id,
    )
    return True


def run_merge_compaction(spark: SparkSession, table: str) -> None:
    """Compact a merged table's loads into a single partition to speed up reads.

    The result starts a new generation, and the view switches to it atomically. Earlier generations can
    then be truncated; their empty partitions still mark those loads as committed. Any stream writing
    to the table must be stopped during compaction.
    """
    properties = get_table_properties(spark, table)
    generation = int(properties["generation"]) + 1
    merged_df = materialize(spark.table(table), "merged")
    sink_table_partition(
        merged_df, changes_table_name(table), generation=generation, load_id=_COMPACTED
    )
    _publish_view(spark, table, properties["reduction"], generation)
