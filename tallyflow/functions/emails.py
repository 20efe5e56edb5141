"""Column expressions for normalizing, validating and parsing email addresses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyflow.functions.columns import ColumnOrName
from tallyflow.functions.text import ascii_lower, is_full_match


def normalize_address(address: ColumnOrName) -> Column:
    """Trim surrounding spaces from an email address and lowercase its ASCII letters."""
    return ascii_lower(F.trim(address))


def is_valid_address(address: ColumnOrName) -> Column:
    """Check that a normalized address has no spaces, exactly one ``@`` and a non-empty local part and domain."""
    return is_full_match(address, "[^@ ]++@[^@ ]++")


def address_domain(address: ColumnOrName) -> Column:
    """Return the domain of a normalized address, or null if the address is malformed."""
    return F.when(is_valid_address(address), F.substring_index(address, "@", -1))
