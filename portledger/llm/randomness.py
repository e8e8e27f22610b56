"""Statistical randomness tests for tokens, implemented as column expressions.

Each test returns a p-value under the null hypothesis that the token was drawn uniformly at random from its alphabet.
Words, names and paths get very small p-values; keys and digests don't.
"""

import math
import sys
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    cbrt,
    coalesce,
    create_map,
    exp,
    greatest,
    least,
    lit,
    ln,
    position,
    replace,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from portledger.llm.corpus import bind_once

# Encodings from narrowest to widest, each with a token regex and its alphabet in value order. Single-case encodings
# require both a digit and a letter, so plain words and numbers are tested against a wide alphabet.
ENCODINGS = {
    "hex": (r"(?=.*\d)(?=.*\D)[0-9a-f]+", digits + "abcdef"),
    "HEX": (r"(?=.*\d)(?=.*\D)[0-9A-F]+", digits + "ABCDEF"),
    "base32": (r"(?=.*\d)(?=.*\D)[a-z2-7]+", ascii_lowercase + "234567"),
    "BASE32": (r"(?=.*\d)(?=.*\D)[A-Z2-7]+", ascii_uppercase + "234567"),
    "base36": (r"(?=.*\d)(?=.*\D)[0-9a-z]+", digits + ascii_lowercase),
    "BASE36": (r"(?=.*\d)(?=.*\D)[0-9A-Z]+", digits + ascii_uppercase),
    "base62": (r"[0-9A-Za-z]+", digits + ascii_uppercase + ascii_lowercase),
    "base64": (r"[A-Za-z0-9+/]+", ascii_uppercase + ascii_lowercase + digits + "+/"),
    "base64url": (r"[A-Za-z0-9_-]+", ascii_uppercase + ascii_lowercase + digits + "-_"),
}
_CHARACTER_CLASSES = (digits + "+/-_", ascii_uppercase, ascii_lowercase)


def detect_encoding(token: Column) -> Column:
    """Return the name of the narrowest encoding that matches the token, or null if none does."""
    return coalesce(
        *[
            when(token.rlike(rf"^{pattern}\z"), name)
            for name, (pattern, _) in ENCODINGS.items()
        ]
    )


def run_randomness_tests(token: Column, encoding: Column) -> Column:
    """Return a struct of the p-values `symbols`, `classes`, `runs` and `serial` for a token of two or more symbols."""

    def run_tests(alphabet: Column) -> Column:
        alphabet_size = F.length(alphabet)
        centred_values = transform(
            split(token, ""),
            lambda symbol: position(symbol, alphabet) - (alphabet_size + 1) / 2,
        )
        return bind_once(
            bind_once(centred_values, _adjacent_products),
            lambda products: struct(
                _symbol_uniformity_test(token, alphabet).alias("symbols"),
                _class_uniformity_test(token, alphabet).alias("classes"),
                _runs_test(products).alias("runs"),
                _serial_correlation_test(products, alphabet_size).alias("serial"),
            ),
        )

    alphabet_by_encoding = create_map(
        *[
            lit(item)
            for name, (_, symbols) in ENCODINGS.items()
            for item in (name, symbols)
        ]
    )
    return bind_once(alphabet_by_encoding[encoding], run_tests)


def combine_p_values(p_values: Column) -> Column:
    """Combine the results of `run_randomness_tests` into a single p-value.

    The runs and serial correlation tests tend to agree, so they are first combined with the Simes (1986) method.
    The three remaining p-values are nearly independent and are combined with Fisher's method.
    """

    def negative_log_product(p: Column) -> Column:
        simes_p = least(
            2 * least(p["runs"], p["serial"]), greatest(p["runs"], p["serial"])
        )
        return -ln(
            greatest(p["symbols"] * p["classes"] * simes_p, lit(sys.float_info.min))
        )

    return bind_once(
        bind_once(p_values, negative_log_product),
        lambda total: exp(-total) * (1 + total + total * total / 2),
    )


def _symbol_uniformity_test(token: Column, alphabet: Column) -> Column:
    """Run Pearson's chi-squared test on the symbol counts.

    Tokens are often shorter than their alphabet, in which case the asymptotic distribution underestimates the tail.
    The statistic is therefore compared with a chi-squared distribution matched to its exact mean, variance and skew.
    """
    length = F.length(token).cast("double")
    alphabet_size = F.length(alphabet)
    squared_counts = transform(
        split(alphabet, ""),
        lambda symbol: F.pow(length - F.length(replace(token, symbol)), 2),
    )
    statistic = _array_sum(squared_counts) * alphabet_size / length - length
    variance = 2 * (alphabet_size - 1) * (length - 1) / length
    dof = 2 * variance * F.pow(length / (alphabet_size + 2 * length - 6), 2)
    return _chi_squared_sf(
        dof + (statistic - (alphabet_size - 1)) * sqrt(2 * dof / variance), dof
    )


def _class_uniformity_test(token: Column, alphabet: Column) -> Column:
    """Run a chi-squared test on character class counts, which are large enough even for short tokens.

    The classes are digits and punctuation, uppercase letters, and lowercase letters.
    """

    def count_in_class(text: Column, char_class: Column) -> Column:
        return F.length(text) - F.length(
            call_function("translate", text, char_class, lit(""))
        )

    def chi_squared_term(char_class: Column) -> Column:
        expected = (
            count_in_class(alphabet, char_class) / F.length(alphabet) * F.length(token)
        )
        return bind_once(
            expected,
            lambda count: F.pow(count_in_class(token, char_class) - count, 2) / count,
        )

    char_classes = F.filter(
        lit(list(_CHARACTER_CLASSES)),
        lambda char_class: count_in_class(alphabet, char_class) > 0,
    )
    return bind_once(
        transform(char_classes, chi_squared_term),
        lambda terms: _chi_squared_sf(_array_sum(terms), size(terms) - 1),
    )


def _runs_test(products: Column) -> Column:
    """Test runs in the lower and upper half of the alphabet. A random symbol starts a new run with probability 1/2."""
    num_pairs = size(products)
    num_sign_changes = size(F.filter(products, lambda product: product < 0))
    return _two_sided_p_value(
        greatest(F.abs(2.0 * num_sign_changes - num_pairs) - 1, lit(0))
        / sqrt(num_pairs)
    )


def _serial_correlation_test(products: Column, alphabet_size: Column) -> Column:
    """Test the lag-1 autocorrelation of the symbol values."""
    return _two_sided_p_value(
        _array_sum(products)
        / ((alphabet_size * alphabet_size - 1) / 12)
        / sqrt(size(products))
    )


def _adjacent_products(values: Column) -> Column:
    return transform(
        F.slice(values, 2, size(values)), lambda value, index: value * values[index]
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def _chi_squared_sf(statistic: Column, dof: Column) -> Column:
    """Approximate the chi-squared survival function with the cube-root transform of Wilson and Hilferty (1931)."""
    variance = 2 / (9 * dof)
    return _normal_sf((cbrt(statistic / dof) - 1 + variance) / sqrt(variance))


def _two_sided_p_value(z_score: Column) -> Column:
    return least(2 * _normal_sf(F.abs(z_score)), lit(1.0))


def _normal_sf(z_score: Column) -> Column:
    """Approximate the standard normal survival function to 0.3% relative error (Borjesson and Sundberg, 1979)."""

    def upper_tail(z: Column) -> Column:
        tail_probability = (
            exp(-z * z / 2)
            / math.sqrt(2 * math.pi)
            / (0.661 * F.abs(z) + 0.339 * sqrt(z * z + 5.51))
        )
        return when(z >= 0, tail_probability).otherwise(1 - tail_probability)

    return bind_once(z_score, upper_tail)
