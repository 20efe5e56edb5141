"""User reports that apply Python functions through the UDF and UDTF operators."""

import unicodedata
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame

from tallyflow.operators.user_functions import udf_map, udtf_side_input


def search_form(name: str | None) -> str | None:
    """Normalize a name for search by removing accents, case-folding and trimming spaces."""
    if name is None:
        return None
    base_chars = (
        c
        for c in unicodedata.normalize("NFKD", name)
        if unicodedata.category(c) != "Mn"
    )
    return "".join(base_chars).casefold().strip(" ")


def searchable_names(users: DataFrame) -> DataFrame:
    """Return each user's id and first name, with the normalized name as ``folded``."""
    return udf_map(
        users.select("id", "firstname"), search_form, "firstname", "string", "folded"
    )


def _emit_original_and_mapped(
    labels: Mapping, user_id: int | None, profession: str | None
) -> Iterator[tuple]:
    yield "original", (user_id, profession)
    yield "mapped", (user_id, labels.get(profession, profession))


def translated_professions(
    users: DataFrame, lookup_df: DataFrame
) -> dict[str, DataFrame]:
    """Return each user's profession in two outputs: ``original``, and ``mapped`` via a lookup table."""
    return udtf_side_input(
        users,
        _emit_original_and_mapped,
        ["id", "profession"],
        lookup_df,
        "id bigint, profession string",
        tags=["original", "mapped"],
    )
