"""Shared fragments of the DuckDB reference SQL that defines expected results independently of Spark.

Each query has a ``*_SQL`` constant defined next to it, and the tests compare their results.
"""

SPACE_TOKENS = "string_split(body, ' ')"
LETTER_TOKENS = rf"""list_filter(
    list_transform({SPACE_TOKENS}, lambda piece: regexp_extract(piece, '\p{{L}}+')),
    lambda run: run <> '')"""
WORD_TOKENS = r"regexp_extract_all(body, '[\p{L}\p{N}_'']+')"
NONWORD_TOKENS = r"regexp_split_to_array(body, '[^\p{L}\p{N}_]+')"
ASCII_TOKENS = "regexp_extract_all(body, '[A-Za-z'']+')"
WHITESPACE_TOKENS = r"regexp_split_to_array(body, '[\t-\r ]+')"


def token_rows(tokens_expr: str, relation: str = "text_lines") -> str:
    """Build a subquery with one ``word`` row per token, keeping all input columns except ``body``."""
    return f"(SELECT * EXCLUDE (body), unnest({tokens_expr}) AS word FROM {relation})"


WORDS = token_rows(WORD_TOKENS)
LOWER_WORDS = f"(SELECT * REPLACE (lower(word) AS word) FROM {WORDS})"
FILE_DAYS = (
    "(SELECT file_path, timezone('UTC', created_at)::DATE AS day FROM text_files)"
)

CSV_FIELDS = """list_transform(
    regexp_extract_all(',' || body, ',("(?:[^"]|"")*[^,]*|[^,]*)', 1),
    lambda raw: CASE WHEN regexp_full_match(raw, '"([^"]|"")*"?')
        THEN replace(regexp_extract(raw, '^"((?:[^"]|"")*)', 1), '""', '"') ELSE raw END)"""
VALID_QUOTING = """regexp_full_match(body || ',', '(("([^"]|"")*"|[^",]*),)*')"""
USER_FIELDS = ("id", "firstname", "lastname", "email", "email2", "profession")
USER_DETAILS = ", ".join(
    f"nullif(f[{position}], '') AS {name}"
    for position, name in enumerate(USER_FIELDS[1:], start=2)
)


def csv_lines(table: str) -> str:
    """Build a subquery of non-header lines with their parsed fields ``f``, numeric ID and partition day."""
    return f"""(
        SELECT *, {CSV_FIELDS} AS f, {VALID_QUOTING} AS well_quoted,
            regexp_full_match(body, ' *') AS blank,
            CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN try_cast(f[1] AS INT) END AS number,
            try_cast(regexp_extract(file_path, '^users/version=1/data_time=([0-9]{{8}})/', 1) AS INT)
                AS day
        FROM {table} WHERE byte_offset <> 0)"""


def fields_by_header(table: str, columns: tuple[str, ...]) -> str:
    """Build a subquery of non-blank data lines with ``file_path``, ``day`` and ``columns`` mapped by header."""
    fields = ", ".join(
        f"nullif(f[list_position(header, '{name}')], '') AS {name}" for name in columns
    )
    return f"""(
        SELECT file_path, day, {fields}
        FROM {csv_lines(table)}
        JOIN (SELECT file_path, {CSV_FIELDS} AS header FROM {table} WHERE byte_offset = 0)
            USING (file_path)
        WHERE NOT blank)"""


USER_LINES = (
    f"(FROM {csv_lines('user_lines')} WHERE starts_with(file_path, 'users/version=1/'))"
)
WELL_FORMED_USERS = f"(FROM {USER_LINES} WHERE well_quoted AND len(f) = 6)"
WELL_FORMED_CITIES = (
    f"(FROM {csv_lines('city_lines')} WHERE well_quoted AND len(f) = 2)"
)
ACCEPTED_USERS = f"""(
    SELECT number AS id, {USER_DETAILS} FROM {WELL_FORMED_USERS}
    WHERE f[1] = '' OR number IS NOT NULL)"""
ACCEPTED_CITIES = f"""(
    SELECT number AS id, nullif(f[2], '') AS city FROM {WELL_FORMED_CITIES}
    WHERE f[1] = '' OR number IS NOT NULL)"""
USER_RECORDS = f"""(
    SELECT number AS id, {USER_DETAILS}, day, file_path, byte_offset FROM {WELL_FORMED_USERS}
    WHERE number IS NOT NULL AND day IS NOT NULL)"""


def last_records(partition_by: str) -> str:
    """Build a subquery that selects the latest user record for each ``partition_by`` key."""
    return f"""(
        FROM {USER_RECORDS} QUALIFY row_number()
            OVER (PARTITION BY {partition_by} ORDER BY day DESC, file_path DESC, byte_offset DESC) = 1)"""


DECODED_EVENTS = """(
    WITH decoded AS (
        SELECT *, CASE WHEN regexp_full_match(
                event_data, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
            THEN from_base64(event_data) END AS bytes,
            try(decode(bytes)) AS text,
            CASE WHEN json_valid(text) THEN text::JSON END AS document
        FROM file_events),
    checked AS (
        SELECT *, CASE
            WHEN coalesce(event_data, '') = '' THEN 'missing'
            WHEN bytes IS NULL THEN 'base64'
            WHEN text IS NULL THEN 'utf8'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'json'
            WHEN json_type(document, '$.bucket') IS DISTINCT FROM 'VARCHAR'
                OR json_type(document, '$.name') IS DISTINCT FROM 'VARCHAR'
                OR '' IN (document ->> 'bucket', document ->> 'name') THEN 'fields'
            END AS error
        FROM decoded)
    SELECT message_id, publish_time, error,
        CASE WHEN error IS NULL THEN document ->> 'bucket' END AS bucket,
        CASE WHEN error IS NULL THEN document ->> 'name' END AS name,
        bucket || '/' || name AS file_path
    FROM checked)"""


def time_bucket(timestamp_expr: str, seconds: int = 30) -> str:
    """Build an expression for the start of the epoch-aligned tumbling window containing a timestamp."""
    return (
        f"to_timestamp(epoch_us({timestamp_expr}) // {seconds * 1_000_000} * {seconds})"
    )


MESSAGES = f"""(
    SELECT *, row_number() OVER () AS delivery, try(decode(payload)) AS body,
        {time_bucket("publish_time")} AS window_start,
        window_start + INTERVAL 30 SECOND AS window_end
    FROM topic_messages)"""
MESSAGE_WORDS = token_rows(ASCII_TOKENS, MESSAGES)
