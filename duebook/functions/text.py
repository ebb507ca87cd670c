"""Strict parsing of strings into Spark types, and ASCII-only case folding."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import translate, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
)

# Spark's casts also accept padded values, exponents, partial dates and words such as "yes", so the
# text must fully match its pattern first. The cast then validates ranges and calendar dates.
_TYPE_PATTERNS = {
    DateType: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    IntegerType: r"-?[0-9]+",
    LongType: r"-?[0-9]+",
    DecimalType: r"-?[0-9]+(?:\.[0-9]+)?",
    BooleanType: r"true|false|1|0",
}


def try_parse(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null if invalid. Decimals round to their scale."""
    if isinstance(data_type, StringType):
        return text
    return when(
        text.rlike(rf"\A(?:{_TYPE_PATTERNS[type(data_type)]})\z"),
        text.try_cast(data_type),
    )


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A to Z only, so that non-ASCII characters never fold to ASCII."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
