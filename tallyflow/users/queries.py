"""Queries that run the user jobs on data lake tables, with reference SQL for the expected results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow import sql_fragments as sql
from tallyflow.operators.relational import union_tagged
from tallyflow.plans.workspace import scratch_folder, scratch_table
from tallyflow.sinks.merge import ensure_merged_table
from tallyflow.sources.lake import load, register_table
from tallyflow.users import (
    accounts,
    audits,
    counts,
    custom,
    export,
    history,
    jobs,
    loading,
)
from tallyflow.users.records import extract_export_day

STRICT_CITY_SCHEMA = "id int NOT NULL, city string NOT NULL"


def _load_users_and_cities(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "users"), load(spark, data_dir, "cities")


def name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count first names in the warehouse user table and return the result table."""
    table = scratch_table(spark, "name_counts")
    jobs.run_name_counts(spark, register_table(spark, data_dir, "users"), table)
    return spark.table(table)


NAME_COUNTS_SQL = """
    SELECT firstname, count(*) FILTER (firstname IS NOT NULL) AS name_count FROM users GROUP BY 1"""


def profession_city_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by profession and city, with subtotals and a grand total."""
    return counts.profession_city_subtotals(*_load_users_and_cities(spark, data_dir))


PROFESSION_CITY_SUBTOTALS_SQL = """
    SELECT ['both', 'profession', 'city', 'total'][grouping(profession, city) + 1] AS level,
        profession, city, count(*) AS count, count(DISTINCT id) AS distinct_users
    FROM users JOIN cities USING (id) GROUP BY CUBE (profession, city)"""


def translated_profession_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each translated profession's share per city and its lift over the overall share."""
    label_lookup = load(spark, data_dir, "profession_labels")
    return counts.translated_profession_shares(
        *_load_users_and_cities(spark, data_dir), label_lookup
    )


TRANSLATED_PROFESSION_SHARES_SQL = """
    SELECT *, count / sum(count) OVER (PARTITION BY city) AS share,
        share / (sum(count) OVER (PARTITION BY label) / sum(count) OVER ()) AS lift
    FROM (
        SELECT city, coalesce(local_label, profession) AS label, count(*) AS count
        FROM users JOIN cities USING (id) LEFT JOIN profession_labels USING (profession)
        GROUP BY ALL)"""


def top_names_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most common first names in each city."""
    return counts.top_names_per_city(*_load_users_and_cities(spark, data_dir))


TOP_NAMES_PER_CITY_SQL = """
    SELECT city, (row_number() OVER (
            PARTITION BY city ORDER BY count(DISTINCT id) DESC, firstname))::INT AS rank,
        firstname, count(DISTINCT id) AS name_count
    FROM users JOIN cities USING (id) WHERE firstname <> '' AND city <> ''
    GROUP BY city, firstname QUALIFY rank <= 3"""


def row_error_skip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load user lines, skipping invalid ones, and return the quarantine table."""
    users_table = scratch_table(spark, "users")
    quarantine_table = scratch_table(spark, "quarantine")
    loading.run_load_with_quarantine(
        load(spark, data_dir, "user_lines"), users_table, quarantine_table
    )
    return spark.table(quarantine_table)


ROW_ERROR_SKIP_SQL = f"""
    SELECT file_path, byte_offset, body,
        CASE WHEN blank THEN 'blank' WHEN NOT well_quoted THEN 'quoting'
            WHEN len(f) <> 6 THEN 'field_count' WHEN f[1] <> '' AND number IS NULL THEN 'id'
        END AS reason
    FROM {sql.USER_LINES} WHERE reason IS NOT NULL"""


def row_error_fail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load user lines, rejecting any day with an invalid line, and return the load report."""
    table = scratch_table(spark, "users_by_day")
    return loading.run_load_clean_days(load(spark, data_dir, "user_lines"), table)


ROW_ERROR_FAIL_SQL = f"""
    SELECT try_cast(regexp_extract(file_path, '^users/version=1/data_time=([0-9]{{8}})/', 1) AS INT)
            AS data_time,
        count(*) FILTER (byte_offset <> 0) AS data_lines, count(reason) AS bad_lines,
        min(file_path) FILTER (reason IS NOT NULL) AS first_bad_file,
        first(byte_offset ORDER BY file_path, byte_offset) FILTER (reason IS NOT NULL)
            AS first_bad_offset,
        CASE WHEN bad_lines = 0 THEN data_lines ELSE 0 END AS loaded_rows
    FROM user_lines LEFT JOIN ({ROW_ERROR_SKIP_SQL}) USING (file_path, byte_offset)
    WHERE data_time IS NOT NULL GROUP BY data_time"""


def conformed_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform warehouse city rows to a non-nullable schema with a 32-bit id, flagging violations."""
    cities = load(spark, data_dir, "cities")
    table = scratch_table(spark, "cities")
    validated = audits.run_conform_table(
        cities, STRICT_CITY_SCHEMA, table, report_faults=True
    )
    return validated.select(
        F.col("source.id").alias("source_id"), "id", "city", "fault"
    )


CONFORMED_CITIES_SQL = """
    SELECT c.id AS source_id, try_cast(c.id AS INT) AS id, city,
        CASE WHEN c.id IS NULL THEN 'null_id' WHEN try_cast(c.id AS INT) IS NULL THEN 'id_overflow'
            WHEN city IS NULL THEN 'null_city' END AS fault
    FROM cities c"""


def users_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the daily exports in date order and return the latest record for each user."""
    lines = load(spark, data_dir, "user_lines")
    table = scratch_table(spark, "latest_users")
    ensure_merged_table(spark, table, history.LATEST_USERS)
    for day in sorted(lines.agg(F.collect_set(extract_export_day())).first()[0]):
        history.run_latest_upsert(lines, day, table)
    return spark.table(table)


USERS_LATEST_UPSERT_SQL = f"""
    SELECT * EXCLUDE (day, file_path, byte_offset) FROM {sql.last_records("id")}
    JOIN (SELECT id, min(day) AS first_day, max(day) AS last_day FROM {sql.USER_RECORDS} GROUP BY id)
        USING (id)"""


def user_profession_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's profession history with validity intervals (SCD Type 2)."""
    table = scratch_table(spark, "profession_history")
    history.run_profession_history(load(spark, data_dir, "user_lines"), table)
    return spark.table(table)


USER_PROFESSION_HISTORY_SQL = f"""
    SELECT id, profession, day AS valid_from, lead(day) OVER (PARTITION BY id ORDER BY day) AS valid_to
    FROM (
        FROM {sql.last_records("id, day")} WINDOW days AS (PARTITION BY id ORDER BY day)
        QUALIFY row_number() OVER days = 1 OR profession IS DISTINCT FROM lag(profession) OVER days)"""


def profession_headcounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily joiners, leavers and headcount for each profession."""
    return history.profession_headcounts(
        history.profession_history(load(spark, data_dir, "user_lines"))
    )


PROFESSION_HEADCOUNTS_SQL = f"""
    WITH periods AS ({USER_PROFESSION_HISTORY_SQL})
    SELECT profession, data_time, count(*) FILTER (valid_from = data_time) AS joined,
        count(*) FILTER (valid_to = data_time) AS "left",
        count(*) FILTER (valid_to IS NULL OR valid_to > data_time) AS headcount
    FROM periods JOIN (SELECT DISTINCT valid_from AS data_time FROM periods) ON valid_from <= data_time
    GROUP BY ALL HAVING joined + "left" > 0"""


def user_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily user inserts and updates, listing the changed fields for each update."""
    return history.daily_changes(load(spark, data_dir, "user_lines"))


_CHANGED_FIELD_EXPRS = ", ".join(
    f"CASE WHEN {field} IS DISTINCT FROM lag({field}) OVER days THEN '{field}' END"
    for field in sql.USER_FIELDS[1:]
)
USER_DAILY_CHANGES_SQL = f"""
    SELECT day AS data_time, id,
        CASE WHEN row_number() OVER days = 1 THEN 'insert' ELSE 'update' END AS change,
        CASE WHEN row_number() OVER days > 1 THEN concat_ws(',', {_CHANGED_FIELD_EXPRS}) END
            AS changed_fields
    FROM {sql.last_records("id, day")} WINDOW days AS (PARTITION BY id ORDER BY day)
    QUALIFY changed_fields IS DISTINCT FROM ''"""


def users_warehouse_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the warehouse user table against the latest records in the source files."""
    lines = load(spark, data_dir, "user_lines")
    users = load(spark, data_dir, "users")
    return audits.warehouse_reconciliation(lines, users)


_DETAILS_MATCH_CONDITION = " AND ".join(
    f"coalesce(u.{field}, '') = coalesce(r.{field}, '')"
    for field in sql.USER_FIELDS[1:]
)
USERS_WAREHOUSE_RECONCILIATION_SQL = f"""
    SELECT coalesce(u.id, r.id) AS id, count(u.id) AS table_rows,
        count(*) FILTER (u.id = r.id AND {_DETAILS_MATCH_CONDITION}) AS agreeing_rows,
        CASE WHEN table_rows = 0 THEN 'files_only' WHEN count(r.id) = 0 THEN 'table_only'
            WHEN agreeing_rows = table_rows THEN 'same' ELSE 'differs' END AS status
    FROM (FROM users WHERE id IS NOT NULL) u FULL JOIN {sql.last_records("id")} r ON u.id = r.id
    GROUP BY 1"""


def cities_warehouse_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the warehouse city table against the source files."""
    return audits.city_reconciliation(
        load(spark, data_dir, "city_lines"), load(spark, data_dir, "cities")
    )


CITIES_WAREHOUSE_RECONCILIATION_SQL = f"""
    SELECT id, coalesce(len(f.homes), 0) AS file_cities, coalesce(len(t.homes), 0) AS table_cities,
        CASE WHEN t.homes IS NULL THEN 'files_only' WHEN f.homes IS NULL THEN 'table_only'
            WHEN list_sort(f.homes) = list_sort(t.homes) THEN 'same' ELSE 'differs' END AS status
    FROM (SELECT id, list(DISTINCT coalesce(city, '')) AS homes FROM cities GROUP BY id) t
    FULL JOIN (SELECT id, list(DISTINCT coalesce(city, '')) AS homes FROM {sql.ACCEPTED_CITIES} GROUP BY id) f
        USING (id)
    WHERE id IS NOT NULL"""


def user_file_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each distinct user file header and how it differs from the expected schema."""
    return audits.file_layouts(load(spark, data_dir, "user_lines"))


USER_FILE_LAYOUTS_SQL = f"""
    SELECT body AS header, count(*) AS files, min(file_path) AS example_file, names = usual AS standard,
        array_to_string(list_sort([n FOR n IN usual IF n NOT IN names]), ',') AS missing_fields,
        array_to_string(list_sort(list_distinct([n FOR n IN names IF n NOT IN usual])), ',') AS extra_fields
    FROM (SELECT *, {sql.CSV_FIELDS} AS names, {list(sql.USER_FIELDS)} AS usual FROM user_lines)
    WHERE byte_offset = 0 GROUP BY ALL"""


def spelling_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map case and padding variants of professions and cities to their canonical spelling."""
    return audits.spelling_corrections(*_load_users_and_cities(spark, data_dir))


SPELLING_CORRECTIONS_SQL = """
    SELECT field, value,
        first(value) OVER (PARTITION BY field, lower(trim(value, ' ')) ORDER BY count(*) DESC, value)
            AS correction,
        count(*) AS count
    FROM (SELECT 'profession' AS field, profession AS value FROM users
        UNION ALL SELECT 'city', city FROM cities)
    GROUP BY field, value QUALIFY value <> correction"""


def join_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user ids that match more city lines as numeric join keys than as strings."""
    user_lines = load(spark, data_dir, "user_lines")
    city_lines = load(spark, data_dir, "city_lines")
    return audits.join_key_audit(user_lines, city_lines)


JOIN_KEY_AUDIT_SQL = f"""
    SELECT id_text, user_count, count(*) FILTER (f[1] = id_text) AS text_matches,
        count(*) AS number_matches
    FROM (SELECT f[1] AS id_text, number, count(*) AS user_count FROM {sql.WELL_FORMED_USERS}
        GROUP BY ALL)
    JOIN {sql.WELL_FORMED_CITIES} USING (number)
    GROUP BY ALL HAVING number_matches > text_matches"""


def city_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmatched rows and fan-out in the join between users and cities."""
    return audits.city_coverage(*_load_users_and_cities(spark, data_dir))


CITY_COVERAGE_SQL = """
    SELECT CASE WHEN id IS NULL THEN 'null_id' WHEN c IS NULL THEN 'no_city'
            WHEN u IS NULL THEN 'no_user' WHEN u * c = 1 THEN 'one_to_one' ELSE 'repeated'
        END AS status,
        count(id) AS ids, coalesce(sum(u), 0)::BIGINT AS user_rows,
        coalesce(sum(c), 0)::BIGINT AS city_rows, coalesce(sum(u * c), 0)::BIGINT AS inner_rows,
        sum(coalesce(u * c, u, 0))::BIGINT AS left_rows
    FROM (SELECT id, count(*) AS u FROM users GROUP BY id)
    FULL JOIN (SELECT id, count(*) AS c FROM cities GROUP BY id) USING (id)
    GROUP BY 1"""


def users_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the warehouse user table."""
    return audits.column_profile(load(spark, data_dir, "users"))


USERS_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{field}' AS column_name, count(*) AS total_rows, count(*) - count(v) AS null_rows,
        count(*) FILTER (v = '') AS empty_rows,
        count(*) FILTER (v LIKE ' %' OR v LIKE '% ') AS padded_rows,
        count(DISTINCT v) AS distinct_values, max(length(v))::INT AS max_length,
        first(v ORDER BY n DESC, v) AS top_value, coalesce(max(n), 0) AS top_count
    FROM (SELECT {field}::VARCHAR AS v, count({field}) OVER (PARTITION BY {field}) AS n FROM users)"""
    for field in sql.USER_FIELDS
)


def email_domain_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count email domains across both address columns, grouping malformed addresses separately."""
    return accounts.email_domain_counts(load(spark, data_dir, "users"))


_ADDRESSES = """(
    SELECT id, field, translate(trim(value, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz') AS address,
        nullif(regexp_extract(address, '^[^@ ]+@([^@ ]+)$', 1), '') AS domain
    FROM (SELECT id, unnest([1, 2]) AS field, unnest([email, email2]) AS value FROM users))"""
EMAIL_DOMAIN_COUNTS_SQL = f"""
    SELECT domain, count(*) FILTER (field = 1) AS email_count,
        count(*) FILTER (field = 2) AS email2_count, count(DISTINCT address) AS addresses,
        count(DISTINCT id) AS distinct_users
    FROM {_ADDRESSES} WHERE address <> '' GROUP BY domain"""


def linked_user_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group user ids linked directly or transitively by shared email addresses."""
    return accounts.linked_accounts(load(spark, data_dir, "users"))


def export_users_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export warehouse users as CSV partitioned by city, then read the export back."""
    output_dir = scratch_folder(spark, "users_by_city")
    export.run_city_export(*_load_users_and_cities(spark, data_dir), output_dir)
    return export.read_city_export(spark, output_dir)


EXPORT_USERS_BY_CITY_SQL = """
    SELECT users.*, nullif(city, '') AS city FROM users LEFT JOIN cities USING (id)"""


def searchable_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first name with its normalized form for search."""
    return custom.searchable_names(load(spark, data_dir, "users"))


def translated_professions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's original and translated profession as separate tagged rows."""
    users = load(spark, data_dir, "users")
    label_lookup = load(spark, data_dir, "profession_labels")
    return union_tagged(custom.translated_professions(users, label_lookup), "tag")


TRANSLATED_PROFESSIONS_SQL = """
    SELECT 'original' AS tag, id, profession FROM users
    UNION ALL
    SELECT 'mapped', id, coalesce(local_label, profession)
    FROM users LEFT JOIN profession_labels USING (profession)"""
