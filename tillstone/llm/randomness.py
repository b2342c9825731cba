"""Three statistical tests of whether a string was sampled uniformly from its encoding's alphabet.

The tests are a chi-squared test for uniformity, a runs test over symbol classes, and a serial
correlation test over adjacent symbols. Symbol counts are sparse for a large alphabet, so the
chi-squared statistic is decomposed into within-class and between-class components. Otherwise,
within-class noise would mask the between-class signal.

Passing these tests is weak evidence for a short string, so the null hypothesis is reversed: the
string is *structured*, like a word or identifier, with scores that grow with the square root of its
length. A small p-value therefore requires a string that both looks random and is long enough.
"""

import string
from collections import Counter
from itertools import accumulate, pairwise
from math import cbrt, exp, sqrt
from operator import mul
from typing import NamedTuple

_DIGITS = string.digits
_LOWER = string.ascii_lowercase
_UPPER = string.ascii_uppercase

# A random string's sum of squared scores exceeds this with a probability of about 1 in 10,000.
_NON_RANDOM_THRESHOLD = 25.7
# Assumed minimum contribution to that sum from each symbol of a structured string.
_STRUCTURE_PER_SYMBOL = 1.2
_POISSON_TERMS = 64


class Encoding:
    """An alphabet split into symbol classes. A string must use at least ``min_classes`` of them."""

    def __init__(self, name: str, classes: list[str], min_classes: int = 1) -> None:
        self.name, self.min_classes = name, min_classes
        self.value_of = {symbol: value for value, symbol in enumerate("".join(classes))}
        self.class_of = {
            symbol: n for n, symbols in enumerate(classes) for symbol in symbols
        }
        self.shares = [len(symbols) / len(self.value_of) for symbols in classes]

    def fits(self, symbols: set[str]) -> bool:
        classes = {self.class_of.get(symbol) for symbol in symbols}
        return None not in classes and len(classes) >= self.min_classes


# Ordered by increasing alphabet size. Single-case strings without digits are much more likely to
# be words than keys, so they are tested against the mixed-case alphabet.
ENCODINGS = (
    Encoding("decimal", ["01234", "56789"]),
    Encoding("hex", [_DIGITS, "abcdef"]),
    Encoding("hex", [_DIGITS, "ABCDEF"]),
    Encoding("base32", [_UPPER, "234567"], min_classes=2),
    Encoding("base36", [_DIGITS, _UPPER], min_classes=2),
    Encoding("base36", [_DIGITS, _LOWER], min_classes=2),
    Encoding("base62", [_DIGITS, _UPPER, _LOWER]),
    Encoding("base64", [_UPPER, _LOWER, _DIGITS + "+/"]),
    Encoding("base64url", [_UPPER, _LOWER, _DIGITS + "-_"]),
)


class RandomnessScores(NamedTuple):
    """Test statistics. The first three are approximately standard normal for a random string.

    The last is the square root of a chi-squared statistic with one or two degrees of freedom.
    """

    uniformity: float
    runs: float
    serial_correlation: float
    class_balance: float


def infer_encoding(token: str) -> Encoding | None:
    """Return the encoding with the smallest alphabet that fits ``token``, or None."""
    symbols = set(token)
    return next((encoding for encoding in ENCODINGS if encoding.fits(symbols)), None)


def run_randomness_tests(token: str, encoding: Encoding) -> RandomnessScores:
    """Compute the standardised test statistics for a token of at least three symbols."""
    within, between = _score_uniformity(token, encoding)
    return RandomnessScores(
        within,
        _score_runs(token, encoding),
        _score_serial_correlation(token, encoding),
        between,
    )


def p_value(scores: RandomnessScores, length: int) -> float:
    """Return the probability that a structured string of this length looks at least this random.

    Its sum of squared scores follows a noncentral chi-squared distribution. With four degrees of
    freedom, the CDF is the probability that one Poisson variable exceeds another by at least two.
    """
    statistic = sum(score**2 for score in scores)
    if statistic > _NON_RANDOM_THRESHOLD:
        return 1.0
    poisson_cdf = accumulate(_poisson_pmf(length * _STRUCTURE_PER_SYMBOL / 2))
    return sum(map(mul, _poisson_pmf(statistic / 2)[2:], poisson_cdf))


def _poisson_pmf(mean: float) -> list[float]:
    return list(
        accumulate(
            (mean / count for count in range(1, _POISSON_TERMS)),
            mul,
            initial=exp(-mean),
        )
    )


def _score_uniformity(token: str, encoding: Encoding) -> tuple[float, float]:
    alphabet_size = len(encoding.value_of)
    length = len(token)
    symbol_chi2 = (
        sum(count**2 for count in Counter(token).values()) * alphabet_size / length
        - length
    )
    class_counts = Counter(map(encoding.class_of.get, token))
    class_chi2 = (
        sum(count**2 / encoding.shares[n] for n, count in class_counts.items()) / length
        - length
    )
    # The cube root of a chi-squared variable is approximately normal (Wilson and Hilferty, 1931).
    dof = alphabet_size - len(encoding.shares)
    variance = 2 / (9 * dof)
    within = (cbrt((symbol_chi2 - class_chi2) / dof) - 1 + variance) / sqrt(variance)
    return within, sqrt(abs(class_chi2))


def _score_runs(token: str, encoding: Encoding) -> float:
    transitions = sum(
        left != right for left, right in pairwise(map(encoding.class_of.get, token))
    )
    p_same2, p_same3 = (sum(share**n for share in encoding.shares) for n in (2, 3))
    n_pairs = len(token) - 1
    variance = n_pairs * p_same2 * (1 - p_same2) + 2 * (n_pairs - 1) * (
        p_same3 - p_same2**2
    )
    return (transitions - n_pairs * (1 - p_same2)) / sqrt(variance)


def _score_serial_correlation(token: str, encoding: Encoding) -> float:
    values = bytes(map(encoding.value_of.get, token))
    length = len(token)
    mean = sum(values) / length
    sum_of_squares = sum(map(mul, values, values)) - length * mean**2
    cross_terms = sum(map(mul, values, values[1:])) + (values[0] + values[-1]) * mean
    correlation = (
        (cross_terms - (length + 1) * mean**2) / sum_of_squares
        if sum_of_squares > 0
        else 1
    )
    return (correlation + 1 / length) * sqrt(length)
