"""Null-check predicates."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col


def all_not_null(*column_names: str) -> Column:
    """Check that all given columns are non-null. Unlike ``dropna``, supports predicate pushdown."""
    return reduce(operator.and_, (col(name).isNotNull() for name in column_names))
