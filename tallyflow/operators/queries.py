"""Queries that apply each relational operator to the lake tables, each followed by its reference SQL."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow import sql_fragments as sql
from tallyflow.functions.emails import is_valid_address
from tallyflow.functions.tokenizers import WHITESPACE_RUN
from tallyflow.operators import aggregates, cleaning, csv_lines, joins, relational
from tallyflow.sources.lake import load


def project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and rename three user columns."""
    columns = {"user_id": "id", "name": "firstname", "job": "profession"}
    return relational.project(load(spark, data_dir, "users"), columns)


PROJECT_SQL = "SELECT id AS user_id, firstname AS name, profession AS job FROM users"


def derive_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a full name column to the users."""
    users = load(spark, data_dir, "users")
    return relational.derive_column(
        users, "full_name", F.concat_ws(" ", "firstname", "lastname")
    )


DERIVE_COLUMN_SQL = (
    "SELECT *, concat_ws(' ', firstname, lastname) AS full_name FROM users"
)


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the users' contact columns. Only the two email columns exist in this table."""
    return relational.drop_columns(
        load(spark, data_dir, "users"), "email", "email2", "phone"
    )


DROP_COLUMNS_SQL = "SELECT id, firstname, lastname, profession FROM users"


def key_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's id, keyed by profession."""
    return relational.key_by(load(spark, data_dir, "users"), "profession", "id")


KEY_BY_SQL = "SELECT profession AS key, id AS value FROM users"


def to_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the city columns by position."""
    return relational.to_record(load(spark, data_dir, "cities"), "user_id", "home")


TO_RECORD_SQL = "SELECT id AS user_id, city AS home FROM cities"


def split_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each line on whitespace into one row per token."""
    return relational.split_to_rows(
        load(spark, data_dir, "text_lines"), "body", WHITESPACE_RUN
    )


SPLIT_TO_ROWS_SQL = f"""
    SELECT file_path, line_no, word AS body FROM {sql.token_rows(sql.WHITESPACE_TOKENS)}"""


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the text of the raw user and city CSV lines, keeping duplicates."""
    tables = (
        load(spark, data_dir, name).select("body")
        for name in ("user_lines", "city_lines")
    )
    return relational.union_all(*tables)


UNION_ALL_SQL = "SELECT body FROM user_lines UNION ALL SELECT body FROM city_lines"


def split_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route profession counts to two outputs: all professions, and those with exactly one user."""
    counts = aggregates.count_by_key(load(spark, data_dir, "users"), "profession")
    branches = {"all": lambda df: df, "single": lambda df: df.filter("count = 1")}
    return relational.union_tagged(relational.split_outputs(counts, branches), "tag")


SPLIT_OUTPUTS_SQL = """
    WITH counts AS (SELECT profession, count(*) AS count FROM users GROUP BY 1)
    SELECT 'all' AS tag, * FROM counts UNION ALL SELECT 'single', * FROM counts WHERE count = 1"""


def filter_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with a non-empty secondary email."""
    return cleaning.filter_non_empty(load(spark, data_dir, "users"), "email2")


FILTER_NON_EMPTY_SQL = "SELECT * FROM users WHERE length(email2) > 0"


def drop_rows_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop text lines that consist only of non-word characters."""
    return cleaning.drop_rows_matching(
        load(spark, data_dir, "text_lines"), "body", r"\W+"
    )


DROP_ROWS_MATCHING_SQL = (
    r"SELECT * FROM text_lines WHERE NOT regexp_full_match(body, '\W+')"
)


def drop_rows_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop users whose profession has leading or trailing spaces. Null professions are kept."""
    is_padded = F.col("profession") != F.trim("profession")
    return cleaning.drop_rows_where(load(spark, data_dir, "users"), is_padded)


DROP_ROWS_WHERE_SQL = (
    "SELECT * FROM users WHERE profession IS NOT DISTINCT FROM trim(profession, ' ')"
)


def row_error_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skip users whose primary email is non-null but malformed."""
    return cleaning.row_error_policy(
        load(spark, data_dir, "users"), ~is_valid_address("email"), "skip"
    )


ROW_ERROR_POLICY_SQL = """
    SELECT * FROM users WHERE email IS NULL OR regexp_full_match(email, '[^@ ]+@[^@ ]+')"""


def _load_city_data_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "city_lines").filter("byte_offset != 0").select("body")


def parse_csv_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse city lines into typed columns, skipping malformed lines."""
    lines = _load_city_data_lines(spark, data_dir)
    return csv_lines.parse_csv_column(
        lines, "body", "id int, city string", on_error="skip"
    )


PARSE_CSV_COLUMN_SQL = f"SELECT * FROM {sql.ACCEPTED_CITIES}"


def cast_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse city lines leniently and cast the id to int, skipping rows where the cast fails."""
    cities = csv_lines.extract_fields_by_position(
        _load_city_data_lines(spark, data_dir), ["id", "city"]
    )
    return cleaning.cast_column(cities, "id", "int", on_error="skip")


CAST_COLUMN_SQL = f"""
    SELECT number AS id, nullif(f[2], '') AS city FROM {sql.csv_lines("city_lines")}
    WHERE NOT blank AND (f[1] = '' OR number IS NOT NULL)"""


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join users to cities on id."""
    return joins.join_inner(
        load(spark, data_dir, "users"), load(spark, data_dir, "cities"), "id"
    )


JOIN_INNER_SQL = "SELECT * FROM users JOIN cities USING (id)"


def join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join users to cities on id."""
    return joins.join_left(
        load(spark, data_dir, "users"), load(spark, data_dir, "cities"), "id"
    )


JOIN_LEFT_SQL = "SELECT * FROM users LEFT JOIN cities USING (id)"


def lookup_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each user's profession with its localized label, if there is one."""
    mapping_df = load(spark, data_dir, "profession_labels")
    return joins.lookup_replace(
        load(spark, data_dir, "users"), "profession", mapping_df
    )


LOOKUP_REPLACE_SQL = """
    SELECT users.* REPLACE (coalesce(local_label, profession) AS profession)
    FROM users LEFT JOIN profession_labels USING (profession)"""


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per city."""
    return aggregates.count_by_key(load(spark, data_dir, "cities"), "city")


COUNT_BY_KEY_SQL = "SELECT city, count(*) AS count FROM cities GROUP BY city"


def count_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per profession and first name."""
    return aggregates.count_by_keys(
        load(spark, data_dir, "users"), "profession", "firstname"
    )


COUNT_BY_KEYS_SQL = (
    "SELECT profession, firstname, count(*) AS count FROM users GROUP BY ALL"
)


def count_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-null secondary emails per profession."""
    users = load(spark, data_dir, "users")
    return aggregates.count_non_null(users, "profession", "email2", "second_addresses")


COUNT_NON_NULL_SQL = (
    "SELECT profession, count(email2) AS second_addresses FROM users GROUP BY 1"
)


def sum_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the character counts of the lines in each text file."""
    lines = load(spark, data_dir, "text_lines")
    return aggregates.sum_by_key(lines, "file_path", F.length("body"), "characters")


SUM_BY_KEY_SQL = """
    SELECT file_path, sum(length(body))::BIGINT AS characters FROM text_lines GROUP BY 1"""


def filter_min_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last names that occur more than once."""
    counts = aggregates.count_by_key(load(spark, data_dir, "users"), "lastname")
    return aggregates.filter_min_count(counts)


FILTER_MIN_COUNT_SQL = (
    "SELECT lastname, count(*) AS count FROM users GROUP BY 1 HAVING count > 1"
)


def sql_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files per genre using a SQL statement."""
    statement = "SELECT genre, count(*) AS files FROM {listing} GROUP BY genre"
    return aggregates.sql_aggregate(
        statement, listing=load(spark, data_dir, "text_files")
    )


SQL_AGGREGATE_SQL = (
    "SELECT genre, count(file_path) AS files FROM text_files GROUP BY genre"
)
