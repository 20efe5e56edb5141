"""Column expressions for parsing and validating a CSV line.

``from_csv`` requires a fixed field count and silently repairs malformed quoting. The load jobs use
these expressions instead because they must distinguish malformed quoting from missing fields and
read headers with any number of columns. Fields are never trimmed and backslashes are literal.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyflow.functions.columns import ColumnOrName, as_column, sql_string
from tallyflow.functions.text import is_full_match

# Matches the contents of a quoted field. Possessive quantifiers avoid stack overflows on long fields.
_QUOTED_TEXT = '(?:[^"]++|"")*+'
_QUOTED_FIELD = rf'\A"({_QUOTED_TEXT})"?\z'


def _escape_separator(separator: str) -> str:
    if len(separator) != 1 or separator == '"':
        raise ValueError(
            f"the separator must be one character and no quote: {separator!r}"
        )
    return separator if separator.isalnum() else "\\" + separator


def is_blank(line: ColumnOrName) -> Column:
    """Check whether a line is empty or contains only spaces."""
    return F.trim(line) == ""


def has_valid_quoting(line: ColumnOrName, separator: str = ",") -> Column:
    """Check that every quote opens a field, closes it or is escaped by doubling within it, per RFC 4180."""
    escaped_sep = _escape_separator(separator)
    field = f'(?:"{_QUOTED_TEXT}"|[^"{escaped_sep}]*+)'
    return ~as_column(line).contains('"') | is_full_match(
        line, f"{field}(?:{escaped_sep}{field})*+"
    )


def _next_field_pattern(escaped_sep: str) -> str:
    return f'{escaped_sep}((?:"{_QUOTED_TEXT})?+[^{escaped_sep}]*+)'


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.regexp_extract(field, _QUOTED_FIELD, 1), F.lit('""'), F.lit('"')
    )
    return F.when(
        field.startswith('"') & field.rlike(_QUOTED_FIELD), unquoted
    ).otherwise(field)


def split_fields(line: ColumnOrName, separator: str = ",") -> Column:
    """Split a CSV line into an array of unquoted field values.

    An unclosed quote extends to the end of the line, and other misplaced quotes are preserved.
    Lines without quotes, the common case, use a plain split.
    """
    line = as_column(line)
    escaped_sep = _escape_separator(separator)
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(separator), line), F.lit(_next_field_pattern(escaped_sep)), 1
    )
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, escaped_sep)
    )


def split_fields_sql(line: str) -> str:
    """Return the SQL equivalent of :func:`split_fields` with a comma separator, for use in views."""
    field_regex = sql_string(_next_field_pattern(","))
    quoted_regex = sql_string(_QUOTED_FIELD)
    unquote_sql = f"""IF(field RLIKE {quoted_regex}, replace(regexp_extract(field, {quoted_regex}, 1), '""', '"'), field)"""
    fields_sql = f"transform(regexp_extract_all(',' || {line}, {field_regex}, 1), field -> {unquote_sql})"
    return f"""IF(contains({line}, '"'), {fields_sql}, split({line}, ','))"""


def field_at(fields: ColumnOrName, position: Column | int) -> Column:
    """Return the field at a zero-based position, or null if it is empty or missing."""
    field = F.get(fields, position)
    return F.when(field != "", field)


def header_positions(header: ColumnOrName, names: Sequence[str]) -> Column:
    """Return the zero-based position of each name's first occurrence in the header, or -1 if absent."""
    header_fields = split_fields(header)
    return F.array(
        *(F.array_position(header_fields, name).cast("int") - 1 for name in names)
    )
