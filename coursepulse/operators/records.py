"""Validation of raw CSV lines against a declared schema.

*Valid quoting:* fields are comma-separated, and each is either unquoted (containing no comma or
quote) or fully quoted, with inner quotes doubled. An unquoted empty field is null and ``""`` is an
empty string. Strings are never trimmed, and a record never contains a line break.

*Valid record:* valid quoting, exactly the schema's number of fields, integers within their column's
range (surrounding spaces allowed) and strings of at most 255 characters.

Spark's CSV reader cannot enforce this: it skips blank lines and silently repairs malformed quoting.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from coursepulse.schemas import MAX_TEXT_LENGTH

# One field and its comma. \G forces contiguous matches, so they stop at the first malformed field.
_FIELD_PATTERN = r'\G("(?:[^"\r\n]++|"")*+"|[^,"\r\n]*+),'
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_SHORT_INTEGER_PATTERN = r"\A[0-9]{1,9}+\z"
_MAX_VALUE_BY_TYPE = {IntegerType(): 2**31 - 1, LongType(): 2**63 - 1}


def is_record() -> Column:
    """Return a predicate for data lines. A file's first line is always treated as the header."""
    return F.col("line_no") != 1


def drop_headers(lines_df: DataFrame) -> DataFrame:
    """Drop the header line of each file."""
    return lines_df.filter(is_record())


def parse_fields(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse each ``line`` and validate it against the schema. Adds three columns:

    - ``fields``: the unquoted field values;
    - ``reason``: ``quoting`` or ``field_count`` if the line is malformed, otherwise null;
    - ``misfits``: for well-formed lines, whether each field violates its column type.

    The checks use higher-order functions over the field array. Per-column expressions would
    compile to a single method too large for the JVM to optimise, and run several times slower.
    """
    raw_fields = F.regexp_extract_all(
        F.concat("line", F.lit(",")), F.lit(_FIELD_PATTERN), 1
    )
    reason = F.when(F.array_join("fields", ",") != F.col("line"), "quoting").when(
        F.size("fields") != len(schema), "field_count"
    )
    max_values = F.lit(
        [_MAX_VALUE_BY_TYPE.get(field.dataType) for field in schema]
    ).cast("array<long>")
    return (
        lines_df.withColumn("fields", raw_fields)
        .withColumns(
            {"reason": reason, "fields": F.transform("fields", _unquote_field)}
        )
        .withColumn(
            "misfits",
            F.when(is_valid(), F.zip_with("fields", max_values, _violates_column_type)),
        )
    )


def validate_records(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Add the typed columns of ``schema`` and a rejection ``reason`` for each invalid record.

    ``reason`` is null for a valid record. In addition to the reasons from ``parse_fields``, it can
    be ``bad_integer`` or ``too_long``, depending on the first invalid field, which is named in
    ``column_name``. Only invalid records keep their ``line``.

    Materialize the result before filtering it, or Spark will repeat the validation for the filter.
    """
    first_invalid_index = (F.array_position("misfits", True) - 1).cast("int")
    error_codes = [
        "bad_integer" if field.dataType in _MAX_VALUE_BY_TYPE else "too_long"
        for field in schema
    ]
    error_cols = {
        "reason": F.coalesce("reason", F.get(F.lit(error_codes), first_invalid_index)),
        "column_name": F.get(F.lit(schema.names), first_invalid_index),
    }
    typed_cols = {
        field.name: F.get("fields", index).try_cast(field.dataType)
        for index, field in enumerate(schema)
    }
    return (
        parse_fields(lines_df, schema)
        .withColumns(error_cols)
        .withColumns({"line": F.when(~is_valid(), F.col("line")), **typed_cols})
        .drop("fields", "misfits")
    )


def is_valid() -> Column:
    """Return a predicate for lines that have no rejection ``reason``."""
    return F.col("reason").isNull()


def _unquote_field(field: Column) -> Column:
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).when(field != "", field)


def _violates_column_type(text: Column, largest: Column) -> Column:
    """Return whether ``text`` is invalid for its column type.

    ``largest`` is the maximum value of an integer column, or null for a string column.
    """
    in_range = text.try_cast("long").between(-largest - 1, largest)
    return (
        F.when(text.isNull(), False)
        .when(largest.isNull(), F.length(text) > MAX_TEXT_LENGTH)
        .when(
            text.rlike(_SHORT_INTEGER_PATTERN)
            | (text.rlike(_INTEGER_PATTERN) & in_range),
            False,
        )
        .otherwise(True)
    )
