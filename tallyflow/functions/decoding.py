"""Strict decoding of UTF-8, base64 and JSON. Malformed input is reported and never repaired."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyflow.functions.columns import ColumnOrName, as_column
from tallyflow.functions.text import is_full_match

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def decode_utf8(data: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, failing the job on invalid input."""
    return F.validate_utf8(as_column(data).cast("string"))


def try_decode_utf8(data: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, returning null for invalid input."""
    return F.try_validate_utf8(as_column(data).cast("string"))


def is_invalid_utf8(data: ColumnOrName) -> Column:
    """Check whether a value is non-null and contains invalid UTF-8."""
    data = as_column(data)
    return data.isNotNull() & ~F.is_valid_utf8(data.cast("string"))


def try_decode_base64(text: ColumnOrName) -> Column:
    """Decode padded, standard-alphabet base64 to bytes, returning null for any other input."""
    is_valid = is_full_match(text, "[A-Za-z0-9+/]*+={0,2}") & (F.length(text) % 4 == 0)
    return F.when(is_valid, F.unbase64(text))


def is_json_object(text: ColumnOrName) -> Column:
    """Check whether a string is exactly one JSON object.

    ``from_json`` ignores trailing content after the first value. To detect it, the input is parsed
    as the first element of an array and must be immediately followed by a sentinel element. The
    sentinel contains the input's own hash, so the input cannot spoof it.
    """
    text = as_column(text)
    digest = F.md5(text)
    wrapped = F.concat(
        F.lit('{"items":['), text, F.lit(',{"_digest":"'), digest, F.lit('"}]}')
    )
    parsed = F.from_json(
        wrapped,
        "items array<struct<_digest: string>>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )

    def has_single_object(document: Column) -> Column:
        items = document["items"]
        sentinel_matches = F.get(items, 1)["_digest"].eqNullSafe(digest)
        return (
            document["corrupt"].isNull()
            & F.get(items, 0).isNotNull()
            & sentinel_matches
        )

    return F.exists(F.array(parsed), has_single_object)


def extract_json_fields(text: ColumnOrName, field_names: Sequence[str]) -> Column:
    """Extract the named top-level JSON fields as variants, using the last value for duplicate keys."""
    return F.from_json(text, ", ".join(f"`{name}` variant" for name in field_names))


def json_string(field: Column) -> Column:
    """Return a field from :func:`extract_json_fields` if it is a JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(field) == "STRING", field.cast("string"))
