"""Statistical tests for whether a token was sampled uniformly from its encoding's alphabet."""

import math
from collections import Counter
from dataclasses import dataclass
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

# Lower bound on each test's p-value, to avoid log(0).
_TINY = 1e-300


def chi_squared_tail(statistic: float, dof: int) -> float:
    """Return the chi-squared upper-tail probability for ``dof`` degrees of freedom."""
    half = statistic / 2
    if half <= 0:
        return 1.0
    tail = math.erfc(math.sqrt(half)) if dof % 2 else 0.0
    powers = (dof / 2 - i for i in range(1, dof // 2 + 1))
    return min(
        1.0,
        tail
        + sum(
            math.exp(power * math.log(half) - half - math.lgamma(power + 1))
            for power in powers
        ),
    )


def _two_sided_p_value(deviation: float, variance: float) -> float:
    return math.erfc(abs(deviation) / math.sqrt(2 * variance))


def uniformity_test(values: list[int], probs: list[float]) -> float:
    """Return the p-value of Pearson's chi-squared test that value ``i`` has probability ``probs[i]``."""
    statistic = sum(
        count**2 / probs[value] for value, count in Counter(values).items()
    ) / len(values)
    return chi_squared_tail(statistic - len(values), len(probs) - 1)


def runs_test(values: list[int], probs: list[float]) -> float:
    """Return the p-value for the number of runs of equal values, assuming independent draws from ``probs``."""
    p_pair, p_triple = (sum(prob**power for prob in probs) for power in (2, 3))
    n = len(values) - 1
    repeats = sum(prev == curr for prev, curr in pairwise(values))
    return _two_sided_p_value(
        repeats - n * p_pair,
        n * p_pair * (1 - p_pair) + 2 * (n - 1) * (p_triple - p_pair**2),
    )


def serial_correlation_test(values: list[int], alphabet_size: int) -> float:
    """Return the p-value for zero lag-1 autocorrelation, assuming values uniform on ``range(alphabet_size)``."""
    mean = (alphabet_size - 1) / 2
    variance = (alphabet_size**2 - 1) / 12
    product_sum = sum((prev - mean) * (curr - mean) for prev, curr in pairwise(values))
    return _two_sided_p_value(product_sum / variance, len(values) - 1)


@dataclass(frozen=True)
class Encoding:
    """An alphabet split into character classes. Random tokens mix the classes, while natural words do not."""

    name: str
    classes: tuple[str, ...]

    def p_value(self, token: str) -> float:
        """Combine four tests by Fisher's method. The result is roughly uniform for random tokens, otherwise small."""
        alphabet = "".join(self.classes)
        class_by_symbol = [i for i, chars in enumerate(self.classes) for _ in chars]
        class_probs = [len(chars) / len(alphabet) for chars in self.classes]
        symbols = list(map(alphabet.index, token))
        classes = [class_by_symbol[symbol] for symbol in symbols]
        p_values = (
            uniformity_test(symbols, [1 / len(alphabet)] * len(alphabet)),
            uniformity_test(classes, class_probs),
            runs_test(classes, class_probs),
            serial_correlation_test(symbols, len(alphabet)),
        )
        return chi_squared_tail(
            -2 * sum(math.log(max(p, _TINY)) for p in p_values), 2 * len(p_values)
        )


# Ordered by increasing alphabet size.
ENCODINGS = (
    Encoding("base16", (digits, "abcdef")),
    Encoding("base16", (digits, "ABCDEF")),
    Encoding("base32", (ascii_uppercase, "234567")),
    Encoding("base32", (ascii_lowercase, "234567")),
    Encoding("base36", (digits, ascii_uppercase)),
    Encoding("base36", (digits, ascii_lowercase)),
    Encoding("base62", (digits, ascii_uppercase, ascii_lowercase)),
    Encoding("base64", (ascii_uppercase, ascii_lowercase, digits + "+/")),
    Encoding("base64", (ascii_uppercase, ascii_lowercase, digits + "-_")),
)


def infer_encoding(token: str) -> Encoding | None:
    """Return the smallest encoding covering the token, or None if none does or it is a plain word or number."""
    if token.isdigit() or token.isalpha() and (token[1:].islower() or token.isupper()):
        return None
    token_chars = set(token)
    return next(
        (
            encoding
            for encoding in ENCODINGS
            if token_chars.issubset("".join(encoding.classes))
        ),
        None,
    )
