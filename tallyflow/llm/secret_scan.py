"""Secret detection using three fixed patterns and randomness tests on long tokens.

Every long token is scored with the tests in :mod:`randomness`. The strength of that evidence depends
on the token's length and on the rest of the corpus, so the p-value threshold is calibrated per
encoding and length band, over all distinct tokens, to control the false discovery rate (FDR).
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.frames import (
    Expansion,
    flat_map_texts,
    apply_text_udf,
    sanitize_text,
)
from tallyflow.llm.randomness import infer_encoding

# Secret kinds that need no randomness test, in tie-breaking order, as (pattern, minimum secret length).
# The secret is the pattern's last capture group, or the whole match if it has none.
PATTERNS = {
    "assign": (
        re.compile(
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
        ),
        6,
    ),
    "access": (re.compile("AKIA[A-Z0-9]+"), 20),
    "hex": (re.compile("[0-9a-f]{24,}"), 24),
}

_MIN_TOKEN_LENGTH = 20
_TOKEN_PATTERN = re.compile(
    rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{_MIN_TOKEN_LENGTH},}}"
)
# Subtokens are standard base64, URL-safe base64 or purely alphanumeric substrings of a token.
_SUBTOKEN_PATTERNS = tuple(
    re.compile(rf"[A-Za-z0-9{symbols}]{{{_MIN_TOKEN_LENGTH},}}")
    for symbols in ("+/", "_-", "")
)
_LEADING_WORDS = re.compile("(?:[a-z]{3,}[+/_-])*")
# Candidate p-value thresholds. Tokens below the lowest are never reported.
_P_VALUE_LEVELS = (0.001, 0.003, 0.01, 0.03, 0.1, 0.2, 0.3, 0.4, 0.5)

Stratum = tuple[str, int]


class _Token(NamedTuple):
    encoding: str
    length_band: int
    level: int
    digest: bytes
    start: int
    end: int


def _trim_plain_words(match: re.Match) -> tuple[int, int]:
    """Trim plain words, such as directory names, from both ends of a match's span unless it gets too short."""
    start = match.start() + _LEADING_WORDS.match(match[0]).end()
    end = match.end() - _LEADING_WORDS.match(match[0][::-1]).end()
    return (start, end) if end - start >= _MIN_TOKEN_LENGTH else match.span()


def _find_candidate_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield the spans of long tokens and their subtokens, with enclosing spans before nested ones."""
    for token in _TOKEN_PATTERN.finditer(text):
        subspans = {
            _trim_plain_words(match)
            for pattern in _SUBTOKEN_PATTERNS
            for match in pattern.finditer(text, *token.span())
        }
        yield from sorted(
            {token.span(), *subspans}, key=lambda span: (span[0], -span[1])
        )


def _score_tokens(text: str) -> Iterator[_Token]:
    for start, end in _find_candidate_spans(text):
        token = text[start:end]
        encoding = infer_encoding(token)
        if encoding and (p_value := encoding.p_value(token)) >= _P_VALUE_LEVELS[0]:
            level = sum(p_value >= threshold for threshold in _P_VALUE_LEVELS) - 1
            digest = xxhash.xxh3_128_digest(token.encode())
            yield _Token(
                encoding.name, (len(token) ** 2).bit_length(), level, digest, start, end
            )


def find_min_fdr_level(counts: np.ndarray, max_fdr: float) -> int:
    """Return the lowest p-value level at which a stratum's estimated FDR is at most ``max_fdr``.

    ``counts`` is the number of distinct tokens per level. Random tokens have uniform p-values, so the top level's
    count predicts how many exceed each other level, and any excess counts as false discoveries (Storey, 2002).
    The estimate has a margin of two standard errors so that noise in a small stratum does not hide real secrets.
    """
    reported = counts[::-1].cumsum()[::-1]
    estimated_random = (counts[-1] + 2 * np.sqrt(counts[-1]) + 2) / (
        1 - _P_VALUE_LEVELS[-1]
    )
    false_discoveries = reported - estimated_random * (1 - np.array(_P_VALUE_LEVELS))
    return int(np.argmax(false_discoveries <= max_fdr * reported))


def _build_token_rows(texts: list[bytes]) -> Expansion:
    indexed_tokens = [
        (i, token)
        for i, text in enumerate(texts)
        for token in _score_tokens(text.decode())
    ]
    columns = {
        name: [getattr(token, name) for _, token in indexed_tokens]
        for name in _Token._fields
    }
    return np.array([i for i, _ in indexed_tokens], np.int64), columns


def _compute_min_fdr_levels(texts: DataFrame, max_fdr: float) -> dict[Stratum, int]:
    """Compute each stratum's minimum level from a low-cardinality histogram (a few thousand rows at most).

    Tokens are deduplicated first, since duplicates are not independent samples and would inflate their level.
    """
    occurrences = flat_map_texts(
        texts,
        _build_token_rows,
        "encoding string, length_band int, level int, digest binary",
    )
    tokens = occurrences.distinct().drop("digest")
    histograms = defaultdict(lambda: np.zeros(len(_P_VALUE_LEVELS)))
    for encoding, length_band, level, count in (
        tokens.groupBy(tokens.columns).count().collect()
    ):
        histograms[encoding, length_band][level] = count
    return {
        stratum: find_min_fdr_level(counts, max_fdr)
        for stratum, counts in histograms.items()
    }


def _find_secret_spans(
    text: str, min_levels: Mapping[Stratum, int], whole_matches: bool
) -> list[tuple[str, int, int]]:
    matches = [
        (kind, match.span(), match.span(pattern.groups))
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[pattern.groups]) >= min_length
    ]
    spans = [
        (kind, *(match_span if whole_matches else secret_span))
        for kind, match_span, secret_span in matches
    ]
    pattern_spans = {secret_span for _, _, secret_span in matches}
    covered_end = 0
    for token in _score_tokens(text):
        if token.end > covered_end and token.level >= min_levels.get(token[:2], 0):
            covered_end = token.end
            if (token.start, token.end) not in pattern_spans:
                spans.append((token.encoding, token.start, token.end))
    return sorted(spans, key=lambda span: span[1])


def scan_secrets(
    docs: DataFrame,
    *,
    false_discovery_rate: float = 0.05,
    text_column: str = "text",
    whole_matches: bool = False,
) -> DataFrame:
    """Add a ``secrets`` array of ``kind``, ``start`` and exclusive ``end`` (in code points), sorted by start.

    The kind is a key of :data:`PATTERNS`, or the encoding of a random token of at least 20 characters
    that no pattern matched exactly. If a token such as a URL path fails the randomness tests as a whole, its
    subtokens are also tested, split on ``+/``, on ``-_`` and on all four. Spans may overlap. Texts are scanned
    twice and never shuffled. Null and empty texts get an empty array, and duplicate rows get the same result.

    An ``assign`` span covers only the value, which suits redaction. With ``whole_matches`` it starts at the key name.
    """
    text = sanitize_text(text_column)
    min_levels = _compute_min_fdr_levels(
        docs.select(text.alias("text")), false_discovery_rate
    )
    secret_spans = apply_text_udf(
        lambda texts: [
            _find_secret_spans(text.decode(), min_levels, whole_matches)
            for text in texts
        ],
        "array<struct<kind: string, start: int, end: int>>",
        text,
    )
    return docs.withColumn("secrets", secret_spans)


def _redact_spans(texts: list[bytes], secrets: list[list[dict]]) -> list[str]:
    redacted = []
    for text, spans in zip(map(bytes.decode, texts), secrets):
        parts, cursor = [], 0
        for span in spans:
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], "[secret]"]
            cursor = max(cursor, span["end"])
        redacted.append("".join(parts) + text[cursor:])
    return redacted


def redact_secrets(
    text_column: str = "text", secrets_column: str = "secrets"
) -> Column:
    """Replace each span found by :func:`scan_secrets` with ``[secret]``, merging overlapping spans."""
    return apply_text_udf(
        _redact_spans, "string", sanitize_text(text_column), F.col(secrets_column)
    )
