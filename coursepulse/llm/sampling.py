"""Bounded hash-based samples for model fitting. They are independent of the input partitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_sampled(row_hash: Column, sample_size: int, total_rows: int | Column) -> Column:
    """Return a predicate on ``row_hash`` that keeps somewhat over ``sample_size`` of ``total_rows``.

    Pre-filtering this way means the exact sort and limit does not have to process every row.
    """
    return (
        F.pmod(row_hash, F.greatest(F.lit(total_rows), F.lit(1)))
        < sample_size + sample_size // 4 + 32
    )


def hash_sample(
    df: DataFrame, row_hash: Column, sample_size: int, total_rows: int
) -> DataFrame:
    """Sample at most ``sample_size`` of the ``total_rows`` rows, deterministically by ``row_hash``."""
    return (
        df.filter(is_sampled(row_hash, sample_size, total_rows))
        .orderBy(row_hash)
        .limit(sample_size)
    )
