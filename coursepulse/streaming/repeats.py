"""Skew-resistant stream deduplication, with no limit on how late duplicates can arrive.

Plain ``dropDuplicates`` shuffles all duplicates of a key to one task. These functions avoid that.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_rows(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row in the micro-batch where it first occurs. Requires update mode.

    Suited to narrow rows with many duplicates: partial aggregation merges them before the shuffle.
    """
    timestamped_df = stream_df.withColumn("_batch_time", F.current_timestamp())
    flagged_df = timestamped_df.groupBy(*stream_df.columns).agg(
        (F.min("_batch_time") == F.max("_batch_time")).alias("_new")
    )
    return flagged_df.filter("_new").drop("_new")


def deduplicate_by_key(stream_df: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each ``key``.

    Suited to wide rows: only the keys are kept as state. The input partition id acts as a salt, so
    the final deduplication sees at most one row per key from each input partition.
    """
    salted_df = stream_df.withColumn("_origin", F.spark_partition_id())
    return (
        salted_df.dropDuplicates([key, "_origin"]).drop("_origin").dropDuplicates([key])
    )
