"""Finding licence statements by ordered signature rules, in built-in functions only.

A text is split into words once. The keywords among them select the few rules worth trying, each of
those marks all its matches, and overlapping matches are resolved by rank. It all happens within the
row, so the scan needs no shuffle.
"""

import json
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.columns import evaluate_once
from tallyflow.llm.frames import let, sanitize_text, with_struct_fields
from tallyflow.llm.license_rules import CONFIDENCE, RULES, Rule

# All of ASCII but letters and digits. Java tests listed characters much faster than it does ranges.
_SEPARATORS = (
    "["
    + "".join(f"\\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)
# The one character beyond ASCII whose lower case is an ASCII letter.
_KELVIN_SIGN = "\N{KELVIN SIGN}"


def _nested_literal(value: list | dict, schema: str) -> Column:
    """A nested literal, which the optimizer folds into one value."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def _filter_rules_by_keyword(words: Column, rules: Sequence[Rule]) -> Column:
    """The rules that have a keyword among the words."""
    by_keyword = defaultdict(list)
    for order, rule in enumerate(rules):
        for keyword in rule.keywords:
            by_keyword[keyword].append(order)
    table = _nested_literal(
        [
            rule._asdict() | {"order": order, "regex": f" ({rule.pattern})(?= )"}
            for order, rule in enumerate(rules)
        ],
        "array<struct<label: string, regex: string, priority: int, base: boolean, order: int>>",
    )
    gates = _nested_literal(by_keyword, "map<string, array<int>>")
    opened = F.transform(
        F.array_intersect(words, F.map_keys(gates)), lambda keyword: gates[keyword]
    )
    return F.transform(F.array_distinct(F.flatten(opened)), lambda order: table[order])


def _find_rule_matches(sentence: Column, rule: Column) -> Column:
    """A rule's matches as word positions, which are read off marks put around them."""

    def spans(marked: Column) -> Column:
        starts = F.array_compact(
            F.transform(marked, lambda word, at: F.when(word.startswith("<"), at - 1))
        )
        ends = F.array_compact(
            F.transform(marked, lambda word, at: F.when(word.endswith(">"), at))
        )
        details = [
            rule[name].alias(name) for name in ("label", "priority", "base", "order")
        ]
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.struct(
                start.alias("start"), end.alias("end"), *details
            ),
        )

    return let(
        F.split(F.regexp_replace(sentence, rule["regex"], F.lit(" <$1>")), " "), spans
    )


def _find_all_matches(words: Column, rules: Column) -> Column:
    def search(sentence: Column) -> Column:
        matching = F.filter(rules, lambda rule: F.regexp_like(sentence, rule["regex"]))
        return F.sort_array(
            F.flatten(
                F.transform(matching, lambda rule: _find_rule_matches(sentence, rule))
            )
        )

    return let(
        F.when(
            F.size(rules) > 0,
            F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" ")),
        ),
        search,
    )


def _match_rank(match: Column) -> Column:
    length = match["end"] - match["start"]
    return F.struct(
        match["priority"].alias("priority"),
        length.alias("length"),
        (-match["order"]).alias("order"),
    )


def _suppress_overlapping_matches(matches: Column) -> Column:
    """Of matches sorted by start, those that no overlapping match outranks.

    A rule starts at most one match at a word, so a match's rivals lie within a fixed number of places
    and the work stays linear in the number of matches.
    """
    longest = F.array_max(
        F.transform(matches, lambda match: match["end"] - match["start"])
    )

    def survives(match: Column, at: Column, reach: Column) -> Column:
        def beats(other: Column) -> Column:
            return (
                (other["start"] < match["end"])
                & (match["start"] < other["end"])
                & (_match_rank(other) > _match_rank(match))
            )

        return ~F.exists(
            F.slice(matches, F.greatest(at - reach, F.lit(0)) + 1, 2 * reach + 1), beats
        )

    return let(
        longest * F.size(F.array_distinct(matches["order"])),
        lambda reach: F.filter(matches, lambda match, at: survives(match, at, reach)),
    )


def _build_report(words: Column, matches: Column) -> Column:
    def spans(found: Column) -> Column:
        return F.transform(
            found,
            lambda match: F.struct(
                *(match[n].alias(n) for n in ("label", "start", "end"))
            ),
        )

    def fields(winners: Column) -> Column:
        base = F.filter(matches, lambda match: match["base"])
        confidence = F.create_map(
            *(F.lit(value) for entry in CONFIDENCE.items() for value in entry)
        )
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            spans(base).alias("base_matches"),
            spans(winners).alias("detections"),
            F.sort_array(F.array_union(base["label"], winners["label"])).alias(
                "labels"
            ),
            F.coalesce(confidence[F.array_max(winners["priority"])], F.lit(0.0)).alias(
                "score"
            ),
        )

    return let(_suppress_overlapping_matches(matches), fields)


def scan_licenses(
    docs: DataFrame, *, rules: Sequence[Rule] = RULES, text_column: str = "text"
) -> DataFrame:
    """Find the licences that each text names or quotes.

    Words are the runs of ASCII letters, digits and anything beyond ASCII. Where matches overlap, the
    higher priority wins, then the longer match, which suppresses all that it contains, and then the
    earlier rule.

    Adds ``n_words``, the winning ``detections`` and all ``base_matches`` as ``label``, ``start`` and
    exclusive ``end`` in words from 0, the sorted ``labels`` of both, and the best detection's confidence
    as ``score``. Null and empty texts get empty lists and 0, and repeated rows the same result.
    """
    lowered = F.lower(
        F.replace(
            sanitize_text(text_column),
            F.lit(_KELVIN_SIGN),
            F.lit("\N{REPLACEMENT CHARACTER}"),
        )
    )

    def scan(words: Column) -> Column:
        matches = let(
            _filter_rules_by_keyword(words, rules),
            lambda gated: _find_all_matches(words, gated),
        )
        return let(matches, lambda found: _build_report(words, found))

    return with_struct_fields(
        docs,
        evaluate_once(let(F.array_remove(F.split(lowered, _SEPARATORS), ""), scan)),
    )
