"""Column expressions for tokenization and case conversion."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    transform,
    translate,
    when,
)

WHITE_SPACE = " \t\n\v\f\r"


def build_token_pattern(separators: str) -> str:
    """Build a regex for runs of non-separators. Avoids ranges, which are much slower in Java."""
    return "[^" + "".join(rf"\x{ord(character):02X}" for character in separators) + "]+"


WORD_PATTERN = build_token_pattern(WHITE_SPACE)


def words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only. ``translate`` is slow, so it is used only as a fallback."""
    return (
        when(octet_length(text) == length(text), lower(text))
        .when(lower(text) == text, text)
        .otherwise(translate(text, string.ascii_uppercase, string.ascii_lowercase))
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``func``.

    Spark re-evaluates an expression used inside a higher-order function for each array element, and
    may inline a column there, which makes processing quadratic in the text length.
    """
    return transform(array(value), lambda bound: func(bound))[0]
