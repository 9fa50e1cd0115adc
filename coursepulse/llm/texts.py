"""Arrow UDF wrappers and text-processing helpers that run on executors."""

import sys
import unicodedata
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

CHARACTER_CLASSES = LETTER, CAPITAL, MARK, DIGIT, SPACE, STOP, SYMBOL = range(7)

# Punctuation that is common in ordinary prose.
_PUNCTUATION = ".,;:'’、。，،।"


def make_arrow_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to each row of a batch.

    It is marked non-deterministic only to stop Spark from re-evaluating it in a filter on its result.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_to_rows(*columns: pa.Array) -> pa.Array:
        values = ((value.as_py() for value in column) for column in columns)
        return pa.array(list(map(func, *values)), arrow_type)

    return F.arrow_udf(apply_to_rows, spark_type).asNondeterministic()


def map_bytes(func: Callable[[bytes], object], return_type: str) -> Column:
    """Apply ``func`` to the UTF-8 bytes of the ``text`` column, treating null as empty."""
    return make_arrow_udf(func, return_type)(
        F.coalesce("text", F.lit("")).cast("binary")
    )


def map_text(func: Callable[[str], object], return_type: str) -> Column:
    """Apply ``func`` to each value of ``sanitized_text``."""
    return make_arrow_udf(func, return_type)(sanitized_text())


def sanitized_text() -> Column:
    """Return the ``text`` column with null as an empty string and invalid UTF-8 as U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def build_translation_table(separators: bytes) -> bytes:
    """Build a table for ``normalize_words`` that lowercases A-Z and maps separators to spaces."""
    return bytes.maketrans(separators, b" " * len(separators)).lower()


def normalize_words(text: bytes, translation_table: bytes) -> bytes:
    """Translate the text, leaving exactly one space before, between and after its words."""
    normalized = b" " + text.translate(translation_table) + b" "
    while len(collapsed := normalized.replace(b"  ", b" ")) < len(normalized):
        normalized = collapsed
    return normalized


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@cache
def character_classes() -> np.ndarray:
    """Return a lookup table that maps every code point to one of the ``CHARACTER_CLASSES``."""
    class_by_category = {"L": LETTER, "M": MARK, "N": DIGIT}

    def classify(character: str) -> int:
        category = unicodedata.category(character)
        if category == "Lu":
            return CAPITAL
        return (
            SPACE if character.isspace() else class_by_category.get(category[0], SYMBOL)
        )

    class_table = np.fromiter(
        map(classify, map(chr, range(sys.maxunicode + 1))), np.uint8
    )
    class_table[to_code_points(_PUNCTUATION)] = STOP
    return class_table
