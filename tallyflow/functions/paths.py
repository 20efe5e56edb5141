"""Column expressions for file paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyflow.functions.columns import ColumnOrName, as_column
from tallyflow.functions.text import is_full_match

# File names are limited to 255 bytes; reserve 15 for the partition key and equals sign.
_MAX_PARTITION_VALUE_BYTES = 240
_STEM_LENGTH = 48
# Printable characters that Spark percent-encodes (three bytes each) in partition directory names.
PARTITION_ESCAPE_PATTERN = r"""["#%'*/:=?\\{\[\]^]"""


def parent_folder(path: ColumnOrName) -> Column:
    """Return the path up to and including its last slash, or an empty string if it has none."""
    return F.left(path, F.length(path) - F.length(F.substring_index(path, "/", -1)))


def ancestor_folders(path: ColumnOrName) -> Column:
    """Return the empty string and every path prefix that ends in a slash, shortest first."""
    path, slash = as_column(path), F.lit("/")

    def get_ancestor(depth: Column) -> Column:
        prefix = F.call_function("substring_index", path, slash, depth)
        return F.when(depth == 0, "").otherwise(F.concat(prefix, slash))

    slash_count = F.octet_length(path) - F.octet_length(F.replace(path, slash))
    return F.transform(F.sequence(F.lit(0), slash_count), get_ancestor)


def uri_to_path(uri: ColumnOrName) -> Column:
    """Percent-decode a file URI. Plus signs are preserved rather than decoded as spaces."""
    uri = as_column(uri)
    return F.when(
        uri.contains("%"), F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    ).otherwise(uri)


def encode_partition_value(value: ColumnOrName) -> Column:
    """Encode a value for use in a ``key=value`` partition directory name.

    Most values are unchanged. Values that are empty, exceed the file name limit, contain control
    characters or equal Spark's null partition marker are replaced by a readable stem and a hash.
    """
    value = as_column(value)
    within_limit = (
        F.octet_length(value)
        + 2 * F.regexp_count(value, F.lit(PARTITION_ESCAPE_PATTERN))
        <= _MAX_PARTITION_VALUE_BYTES
    )
    is_safe = within_limit & is_full_match(
        value, r"(?!__HIVE_DEFAULT_PARTITION__\z)\P{Cc}+"
    )
    stem = F.regexp_replace(F.right(value, F.lit(_STEM_LENGTH)), "[^A-Za-z0-9.]", "-")
    return F.when(is_safe, value).otherwise(
        F.concat(stem, F.lit("-"), F.sha2(value, 256))
    )
