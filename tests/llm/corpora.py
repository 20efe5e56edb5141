"""Small synthetic corpora and pure-Python reference implementations of the operators."""

import random
import re

from tallyflow.llm.tables import SCHEMAS

# The operators' intermediate and output column names, in varying case, plus a name that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "document",
    "place",
    "range",
    "keeper",
    "result",
    "draw",
    "_slice",
    "carried_0",
    "Size",
    "a.b",
)


def generate_random_words(
    rng: random.Random, num_words: int, vocab_size: int = 5000
) -> list[str]:
    """Sample ``num_words`` random words from a synthetic vocabulary."""
    return [f"w{rng.randrange(vocab_size)}" for _ in range(num_words)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` random substitutions, deletions or insertions."""
    words = list(words)
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice(
            [
                generate_random_words(rng, 1),
                [],
                [*generate_random_words(rng, 1), words[i]],
            ]
        )
    return words


LONG_TEXT = " ".join(generate_random_words(random.Random(0), 120_000))

# Covers nulls, blank text, a very long text, a duplicate row, a duplicate ID and a tie between IDs.
EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "Łódź K ΑΒΓ 𝔘 \x00 x"),
    (5, "one two three four five six"),
    (5, "one two three four five six"),
    (5, "the same id with another text"),
    (6, "ONE two three four five six"),
    (None, "one two three four five six"),
    (None, "a text without an id"),
    (None, None),
    (-(2**63), "short"),
    (2**63 - 1, LONG_TEXT),
]


def documents(spark, rows):
    """Create a DataFrame of IDs and texts, with extra columns whose names collide with the operators' own."""
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def assert_preserves_extra_columns(df, *replaced_cols: str) -> None:
    """Assert that column names are unique and the extra columns are unchanged, except for ``replaced_cols``."""
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    preserved_cols = [
        f"`{name}`"
        for name in CONFLICTING_COLUMN_NAMES
        if name.lower() not in replaced_cols
    ]
    assert {value for row in df.select(preserved_cols).collect() for value in row} <= {
        "mine"
    }


def write_corpus(spark, data_dir, **tables) -> str:
    """Write every corpus table as Parquet, leaving unspecified tables empty."""
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def lower_ascii(text: str | None) -> str:
    """Lowercase only the ASCII letters A-Z."""
    return (text or "").encode().lower().decode()


def split_ascii_whitespace(text: str | None) -> list[str]:
    """Split text into tokens on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
