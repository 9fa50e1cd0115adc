"""Read a directory of CSV exports as validated records.

Files are read as text, so Spark can split a large file across tasks. A file's ID is the last
number in its name (``logs_1017.csv``), and a higher ID means a newer export.

A file can also arrive split into chunks at line boundaries, in a directory such as
``file_id=1017``. The directory is then treated as one logical file: its chunks are read in name
order, and only the first has a header.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.operators.ordering import compute_slice_offsets
from coursepulse.operators.records import is_record, is_valid
from coursepulse.sources.files import SharedPath, escape_glob_path

_FILE_CHUNK_PATTERN = r"(/file_id=-?[0-9]+)/[^/]+\z"
_FOLDER_FILE_ID_PATTERN = r"/file_id=(-?[0-9]+)\z"
_FILENAME_FILE_ID_PATTERN = r"([0-9]+)[^0-9/.]*(?:\.[A-Za-z][A-Za-z0-9]*)*\z"


def list_exports(
    spark: SparkSession, export_dir: str, locations: Sequence[str] | None = None
) -> DataFrame:
    """List files under ``export_dir``, optionally limited to ``locations``, without opening them.

    Returns one row per logical ``file`` with its ``location`` (the path to read), ``name``
    (relative to ``export_dir``), ``file_id`` and size in ``bytes``.
    """
    paths = [
        escape_glob_path(path)
        for path in ([export_dir] if locations is None else locations)
    ]
    physical_files = spark.read.format("binaryFile").load(
        paths, recursiveFileLookup=True
    )
    relative_path = F.substr(
        "location", F.lit(len(str(SharedPath(spark, export_dir))) + 2)
    )
    name = F.coalesce(
        F.nullif(relative_path, F.lit("")), F.substring_index("location", "/", -1)
    )
    by_file = physical_files.groupBy(
        logical_file_path("_metadata.file_path").alias("file"),
        logical_file_path("path").alias("location"),
    )
    return with_file_id(
        by_file.agg(F.sum("length").alias("bytes")).withColumn("name", name)
    )


def logical_file_path(path_column: str) -> Column:
    """Return the path in ``path_column``, or its parent directory if the path is a file chunk."""
    return F.regexp_replace(path_column, _FILE_CHUNK_PATTERN, "$1")


def read_export_lines(spark: SparkSession, *locations: str) -> DataFrame:
    """Recursively read ``locations`` as one row per ``line``, with its source ``file``.

    Lines within a file are ordered by ``split`` and then ``serial``. ``serial`` is only stable
    once the result has been materialized.
    """
    lines = spark.read.text(
        [escape_glob_path(path) for path in locations], recursiveFileLookup=True
    )
    # Sort by name length first so that chunk 9 comes before chunk 10.
    sort_key = (
        F.length("_metadata.file_name"),
        "_metadata.file_name",
        "_metadata.file_block_start",
    )
    return lines.select(
        logical_file_path("_metadata.file_path").alias("file"),
        F.struct(*sort_key).alias("split"),
        F.col("value").alias("line"),
    ).withColumn("serial", F.monotonically_increasing_id())


def summarize_files(validated_lines: DataFrame) -> DataFrame:
    """Summarize the materialized output of ``validate_records`` per ``file``.

    Returns ``file_id``, ``record_count``, ``invalid_count``, ``first_invalid_line``, ``header``
    (the header line's serial) and ``passes_for_record`` (whether the header also parses as a valid
    record). Line numbers are computed only for invalid lines.
    """
    split_offsets = compute_slice_offsets(validated_lines, "file", "split", "serial")
    error_stats = (
        split_offsets.join(
            validated_lines.filter(~is_valid()).select("file", "split", "serial")
        )
        .withColumn("line_no", F.col("serial") + F.col("_shift"))
        .groupBy("file")
        .agg(
            F.count_if(is_record()).alias("invalid_count"),
            F.min(F.when(is_record(), F.col("line_no"))).alias("first_invalid_line"),
            F.every(is_record()).alias("passes_for_record"),
        )
    )
    first_splits = split_offsets.rows.filter(F.col("_first") + F.col("_shift") == 1)
    summary = first_splits.join(error_stats, "file", "left").select(
        "file",
        (F.col("group_size") - 1).alias("record_count"),
        F.zeroifnull("invalid_count").alias("invalid_count"),
        "first_invalid_line",
        F.col("_first").alias("header"),
        F.coalesce("passes_for_record", F.lit(True)).alias("passes_for_record"),
    )
    return with_file_id(summary)


def with_file_id(df: DataFrame) -> DataFrame:
    """Add a ``file_id`` column parsed from the ``file`` path, or null if the path has no ID."""
    path = F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B")))
    candidate_ids = (
        F.regexp_extract(path, pattern, 1).try_cast("long")
        for pattern in (_FOLDER_FILE_ID_PATTERN, _FILENAME_FILE_ID_PATTERN)
    )
    return df.withColumn("file_id", F.coalesce(*candidate_ids))
