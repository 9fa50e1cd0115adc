"""Aggregation by high-cardinality keys, where the number of groups grows with the data.

Spark first runs a partial aggregation in each scan task. If a key's rows are scattered, as in a log
that is appended weekly, this barely reduces the data, and the task holds a group for nearly every
one of the millions of rows in a decompressed Parquet split.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from coursepulse.operators.joins import HotKeys
from coursepulse.sources.scratch import materialize

# Approximate maximum number of rows aggregated by one task.
ROWS_PER_TASK_SETTING = "spark.coursepulse.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000

# Up to this many shuffle partitions, a scan task streams its output. Above it, it buffers all rows.
_BYPASS_MERGE_THRESHOLD_SETTING = "spark.shuffle.sort.bypassMergeThreshold"
_DEFAULT_BYPASS_MERGE_THRESHOLD = 200

_MIN_SCAN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"


def aggregate_in_partitions(
    df: DataFrame, keys: Sequence[str], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return ``aggregate(df)``, for an aggregation that processes each key independently.

    Rows are first hash-partitioned by key to a fixed target size, so more data means more tasks
    rather than larger ones. Aggregations and windows within a key need no further shuffle. The few
    hot keys would skew a partition, so they skip the repartition and are pre-aggregated map-side.

    If the partition count exceeds the bypass merge threshold, the scan is split into the same
    number of tasks, so that each buffers about one partition's worth of rows. This relies on a
    temporary session setting, so the result is materialized eagerly in that case.

    ``df`` should be cheap to read, because it is counted and sampled first.
    """
    spark = df.sparkSession
    rows_per_task = max(
        1, int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))
    )
    if (row_count := df.count()) <= rows_per_task:
        return aggregate(df)
    parallelism = spark.sparkContext.defaultParallelism
    num_partitions = max(math.ceil(row_count / rows_per_task), parallelism)

    def repartition_and_aggregate() -> DataFrame:
        hot_keys = HotKeys(df, keys, rows_per_task)
        if not hot_keys.count:
            return aggregate(df.repartition(num_partitions, *keys))
        hot_df, cold_df = hot_keys.split(df)
        return aggregate(cold_df.repartition(num_partitions, *keys)).unionByName(
            aggregate(hot_df)
        )

    bypass_threshold = int(
        spark.conf.get(
            _BYPASS_MERGE_THRESHOLD_SETTING, str(_DEFAULT_BYPASS_MERGE_THRESHOLD)
        )
    )
    if num_partitions <= max(bypass_threshold, parallelism):
        return repartition_and_aggregate()
    with _min_scan_partitions(spark, num_partitions):
        return materialize(repartition_and_aggregate())


@contextmanager
def _min_scan_partitions(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Temporarily scan files with at least ``tasks`` partitions, if sizes and row groups allow."""
    original_value = spark.conf.get(_MIN_SCAN_PARTITIONS_SETTING, None)
    spark.conf.set(_MIN_SCAN_PARTITIONS_SETTING, max(tasks, int(original_value or 0)))
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(_MIN_SCAN_PARTITIONS_SETTING)
        else:
            spark.conf.set(_MIN_SCAN_PARTITIONS_SETTING, original_value)
