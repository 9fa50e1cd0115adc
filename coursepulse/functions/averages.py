"""Parse the average columns, which the portal exports as strings with a decimal comma.

An average is *parsable* if it is an ASCII decimal number that is finite as a 32-bit float. It may
use a comma or a dot, and may have a sign, an exponent and surrounding spaces. Spark's cast alone is
too lenient, as it also accepts ``7d``, ``NaN`` and ``1e50``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from coursepulse.schemas import TOTAL_AVERAGE

_NUMBER_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++[.,]?[0-9]*+|[.,][0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)

# Fast path for the common format, which cannot overflow a float and so needs no trial cast.
_PLAIN_NUMBER_PATTERN = r"\A[0-9]{1,38}+(?:[.,][0-9]*+)?+\z"


def has_comma(text: Column) -> Column:
    """Check whether the string contains a comma. Returns false for null input."""
    return text.isNotNull() & text.contains(",")


def normalize_decimal_separator(text: Column) -> Column:
    """Replace every comma with a dot, leaving the rest of the string unchanged."""
    return F.replace(text, F.lit(","), F.lit("."))


def to_number(text: Column, data_type: str = "float") -> Column:
    """Cast a string to a number. The input must be parsable, empty or null."""
    return F.when(text != "", normalize_decimal_separator(text).try_cast(data_type))


def is_parsable(text: Column) -> Column:
    """Check whether the string is a parsable average. Returns null for null input."""
    is_finite = F.abs(to_number(text)) < float("inf")
    return text.rlike(_PLAIN_NUMBER_PATTERN) | (text.rlike(_NUMBER_PATTERN) & is_finite)


def parse_average(text: Column, data_type: str = "float") -> Column:
    """Parse an average, returning null if it is not parsable."""
    return F.when(is_parsable(text), to_number(text, data_type))


def allows_empty(column: str) -> bool:
    """Check whether an empty string means null in this column. It is invalid in the total average."""
    return column != TOTAL_AVERAGE


def is_invalid_average(column: str) -> Column:
    """Check whether casting this average to float would lose data. Never returns null."""
    text = F.col(column)
    is_unparsable = text.isNotNull() & ~is_parsable(text)
    return is_unparsable & (text != "") if allows_empty(column) else is_unparsable


def invalid_average_reason(text: Column) -> Column:
    """Classify an invalid average as ``empty``, ``out_of_range`` or ``malformed``."""
    is_out_of_range = text.rlike(_NUMBER_PATTERN)
    return (
        F.when(text == "", "empty")
        .when(is_out_of_range, "out_of_range")
        .otherwise("malformed")
    )
