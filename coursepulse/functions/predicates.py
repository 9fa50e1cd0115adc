"""Row predicates shared across jobs."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. The result is true if any is true, even if others are null."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_not_null(*columns: str) -> Column:
    """Check that no given column is null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return all_of(F.col(column).isNotNull() for column in columns)


def is_active() -> Column:
    """Check whether the log row has at least one event."""
    return F.col("s_all") > 0
