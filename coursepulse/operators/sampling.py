"""Previews and random samples of an exact size."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.functions.predicates import any_of
from coursepulse.operators.ordering import with_row_number


def preview(rows: DataFrame, size: int = 10) -> DataFrame:
    """Return up to ``size`` arbitrary rows. Spark stops scanning once it has enough."""
    return rows.limit(size)


def random_sample(rows: DataFrame, size: int = 5, seed: int | None = None) -> DataFrame:
    """Sample ``size`` rows uniformly without replacement, or return all rows if there are fewer.

    Each task keeps only the ``size`` rows with the lowest random keys, so the full table is never
    sorted or shuffled.
    """
    return (
        rows.withColumn("_draw", F.rand(seed))
        .orderBy("_draw")
        .limit(size)
        .drop("_draw")
    )


def sample_table(table: DataFrame, size: int = 5, seed: int | None = None) -> DataFrame:
    """Return a ``random_sample`` of a table, which may be filtered or projected.

    For a Parquet table, this samples row positions without decoding any columns, then reads only
    the few files that contain the sampled rows.
    """
    try:
        metadata = table.metadataColumn("_metadata")
        file_path = metadata["file_path"]
        row_index = metadata["row_index"]
        positions_df = table.select(file_path, row_index)
    except AnalysisException:
        return random_sample(table, size, seed)
    sampled_positions = random_sample(positions_df, size, seed).collect()
    pruned_df = table.filter(file_path.isin([path for path, _ in sampled_positions]))
    return pruned_df.filter(
        any_of(
            (file_path == path) & (row_index == index)
            for path, index in sampled_positions
        )
    )


def stratified_sample(
    rows: DataFrame,
    stratum_col: str,
    id_cols: Sequence[str],
    one_in: int,
    seed: int = 0,
) -> DataFrame:
    """Sample exactly one in ``one_in`` rows of each stratum, rounded up, and add ``stratum_size``.

    Nulls form their own stratum. Rows are selected by a hash of the seed and ``id_cols``, which
    must form a unique key, so the sample does not depend on storage layout or task retries.
    """
    hashed_df = rows.withColumns(
        {"_stratum": F.struct(stratum_col), "_draw": F.xxhash64(F.lit(seed), *id_cols)}
    )
    return (
        with_row_number(hashed_df, "_stratum", ["_draw", *id_cols])
        .filter((F.col("position") - 1) * one_in < F.col("group_size"))
        .select(*rows.columns, F.col("group_size").alias("stratum_size"))
    )
