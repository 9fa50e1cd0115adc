"""Lossless reader and writer for the CSV exchange format.

Files are UTF-8, comma-separated and have a header. Null is an unquoted empty field, an empty string
is ``""``, quotes are escaped by doubling, and backslashes are literal. Quoted fields may span lines.

Use this only for files written by this library. Read external exports with
``coursepulse.sources.exports``, which validates every record.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from coursepulse.sources.files import escape_glob_path

# Multiline CSV files are not splittable, so capping the file size limits the work per task.
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    # The default is NUL, and the reader would drop that character next to a quote.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV to a new directory. Fails if ``path`` already exists."""
    writer = df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE)
    writer.csv(path, nullValue="", emptyValue='""')


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a directory of CSV files, mapping columns by position. Fails on malformed records."""
    # Spark reads every field equal to nullValue as null, and the default is the empty string.
    # With a sentinel that never occurs in the data, only unquoted empty fields become null.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    return reader.csv(escape_glob_path(path), nullValue=null_sentinel)
