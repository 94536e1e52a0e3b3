"""Column expressions that test whether a token was drawn at random from an alphabet."""

import math
import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapweave.llm.expressions import array_sum, let

# Common key encodings, narrowest first, mapped to the character classes of their alphabets.
ENCODINGS = {
    "hex": (string.digits, "abcdef"),
    "upper_hex": (string.digits, "ABCDEF"),
    "base32": ("234567", string.ascii_uppercase),
    "base36": (string.digits, string.ascii_lowercase),
    "upper_base36": (string.digits, string.ascii_uppercase),
    "base62": (string.digits, string.ascii_uppercase, string.ascii_lowercase),
    "base64": (string.digits + "+/", string.ascii_uppercase, string.ascii_lowercase),
    "url_base64": (
        string.digits + "_-",
        string.ascii_uppercase,
        string.ascii_lowercase,
    ),
}


def infer_encoding(token: Column) -> Column:
    """Return the narrowest encoding that covers all of the token's characters, or null.

    Tokens without letters are treated as numbers and return null. Letter-only tokens map to
    `base62`, since a single-case word would otherwise pass as a token in a narrower encoding that
    happens to contain no digits.
    """
    encoding = F.when(~token.rlike("[A-Za-z]"), None).when(
        token.rlike("^[A-Za-z]+$"), "base62"
    )
    for name, classes in ENCODINGS.items():
        encoding = encoding.when(
            token.rlike(f"^[{re.escape(''.join(classes))}]+$"), name
        )
    return encoding


def randomness_p_value(token: Column, encoding: Column) -> Column:
    """Return the p-value for the hypothesis that the token is uniformly random in its encoding.

    Fisher's method combines chi-squared tests of symbol and character class frequencies, a runs
    test and a serial correlation test. Words and sequential patterns score near 0.
    """
    classes = F.create_map(
        *(
            F.lit(x)
            for name, char_classes in ENCODINGS.items()
            for x in (name, list(char_classes))
        )
    )[encoding]

    def combine_tests(alphabet: Column) -> Column:
        size = F.length(alphabet)
        symbols = F.transform(
            F.split(token, ""), lambda c: F.instr(alphabet, c) - (size + 1) / 2
        )
        total_neg_log_p = (
            _symbol_neg_log_p(token, alphabet)
            + _class_neg_log_p(token, classes, size)
            + let(
                _neighbour_products(symbols),
                lambda products: _serial_neg_log_p(products, size),
            )
        )
        return let(total_neg_log_p, lambda x: F.exp(-x) * (1 + x + x**2 / 2 + x**3 / 6))

    return let(F.array_join(classes, ""), combine_tests)


def _symbol_neg_log_p(token: Column, alphabet: Column) -> Column:
    """Return -ln p for Pearson's test that all symbols in the alphabet are equally frequent."""
    length, size = F.length(token), F.length(alphabet)
    squared_counts = F.transform(
        F.split(alphabet, ""),
        lambda symbol: (length - F.length(F.replace(token, symbol))) ** 2,
    )
    return _chi_squared_neg_log_p(
        array_sum(squared_counts) * size / length - length, size - 1
    )


def _class_neg_log_p(token: Column, classes: Column, alphabet_size: Column) -> Column:
    """Return -ln p for Pearson's test that each character class has its expected frequency."""

    def chi_squared_term(chars: Column) -> Column:
        expected = F.length(token) / alphabet_size * F.length(chars)
        other_chars = F.call_function("translate", token, chars, F.lit(""))
        return (F.length(token) - F.length(other_chars) - expected) ** 2 / expected

    return _chi_squared_neg_log_p(
        array_sum(F.transform(classes, chi_squared_term)), F.size(classes) - 1
    )


def _chi_squared_neg_log_p(statistic: Column, dof: Column) -> Column:
    """Approximate -ln p for a chi-squared statistic by the Wilson-Hilferty cube root transform."""
    variance = 2 / (9 * dof)
    return _normal_tail_neg_log_p(
        (F.cbrt(statistic / dof) - 1 + variance) / F.sqrt(variance)
    )


def _neighbour_products(symbols: Column) -> Column:
    """Multiply each pair of adjacent symbols, given as offsets from the alphabet's midpoint."""
    return let(
        symbols,
        lambda arr: F.transform(F.slice(arr, 2, F.size(arr)), lambda x, i: x * arr[i]),
    )


def _serial_neg_log_p(products: Column, alphabet_size: Column) -> Column:
    """Return the sum of -ln p for the two-sided runs test and two-sided serial correlation test.

    A run ends wherever adjacent symbols fall in opposite halves of the alphabet.
    """
    num_pairs = F.size(products)
    sign_changes = F.size(F.filter(products, lambda product: product < 0))
    runs_z = (2.0 * sign_changes - num_pairs) / F.sqrt(num_pairs)
    correlation_z = (
        array_sum(products) / ((alphabet_size**2 - 1) / 12) / F.sqrt(num_pairs)
    )
    return (
        _normal_tail_neg_log_p(F.abs(runs_z))
        + _normal_tail_neg_log_p(F.abs(correlation_z))
        - 2 * math.log(2)
    )


def _normal_tail_neg_log_p(z_score: Column) -> Column:
    """Approximate -ln P(Z > `z_score`) for a standard normal Z using Page's logistic formula."""
    logit = let(z_score, lambda z: math.sqrt(8 / math.pi) * z * (1 + 0.044715 * z * z))
    return let(logit, lambda x: F.greatest(x, F.lit(0.0)) + F.log1p(F.exp(-F.abs(x))))
