"""Parse grades, funding codes and assessment dates, which the log stores as free text."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid grades, from fail to excellent. Any other value, including padded digits, is ungraded.
GRADES = ("2", "3", "4", "5")
FAILING_GRADE = GRADES[0]
TOP_GRADE = GRADES[-1]

# Report labels by funding code: state-funded and fee-paying.
FUNDING_LABELS = {"1": "бюджет", "2": "контракт"}

_DOTTED_DATE_PATTERN = r"\A([0-9]{2})\.([0-9]{2})\.([0-9]{4})\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def is_graded() -> Column:
    """Check whether the log row has a valid grade."""
    return F.col("namer_level").isin(*GRADES)


def grade_number() -> Column:
    """Return the log row's grade as an integer, or null if it is ungraded."""
    return F.when(is_graded(), F.col("namer_level").try_cast("int"))


def decode(code: Column, labels: Mapping[str, str]) -> Column:
    """Map a code to its label. Unmapped codes and nulls pass through unchanged."""
    return F.coalesce(
        *(F.when(code == key, label) for key, label in labels.items()), code
    )


def funding_label(code: Column) -> Column:
    """Map a funding code to its display label."""
    return decode(code, FUNDING_LABELS)


def parse_assessment_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` or ``dd.MM.yyyy`` format, returning null if invalid."""
    iso_text = F.regexp_replace(text, _DOTTED_DATE_PATTERN, "$3-$2-$1")
    return F.when(iso_text.rlike(_ISO_DATE_PATTERN), iso_text.try_cast("date"))
