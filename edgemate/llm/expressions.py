"""Column expressions for text and arrays that use only built-in Spark functions."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat_ws,
    explode_outer,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    transform,
    translate,
    when,
)

# Words are delimited by ASCII whitespace; terms are sequences of letters and digits.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark re-evaluates an expression inside a higher-order function for every array element,
    which makes a single pass over a long text quadratic.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` for use in a select so that downstream filters do not recompute it."""
    return explode_outer(array(value))


def indexes(stop: Column, start: Column | int = 0) -> Column:
    """Return an array of the integers from ``start`` (inclusive) to ``stop`` (exclusive)."""
    return when(stop > start, sequence(lit(start), stop - 1)).otherwise(array())


def between(values: Column, start: Column, stop: Column) -> Column:
    """Slice an array from ``start`` to ``stop`` (exclusive) in time linear in the slice length."""
    return transform(indexes(stop, start), lambda i: values[i])


def ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_words(text: Column) -> Column:
    """Split text into words without normalising them. Null text yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def extract_terms(text: Column) -> Column:
    """Extract lowercase terms from text, ignoring whitespace and punctuation."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(TERM_PATTERN), 0)


def ngrams(words: Column, n: int) -> Column:
    """Return all word n-grams as space-separated strings, preserving order and duplicates."""
    return let(
        words,
        lambda w: transform(
            indexes(size(w) - (n - 1)),
            lambda i: concat_ws(" ", w[i], *(w[i + k] for k in range(1, n))),
        ),
    )


def shingles(words: Column, n: int) -> Column:
    """Like ``ngrams``, but a non-empty array of fewer than ``n`` words yields a single shingle."""
    return let(
        words,
        lambda w: when(size(w).between(1, n), array(array_join(w, " "))).otherwise(
            ngrams(w, n)
        ),
    )
