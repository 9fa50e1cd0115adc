"""Last-write-wins deduplication of log row versions.

An update is a complete new version of the row for its course, student and week. The latest version
of a key has the greatest ``changed_at`` (null is oldest), with ties broken by highest ``update_id``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse.functions.predicates import all_not_null
from coursepulse.schemas import LOG_KEY

VERSION_COLUMNS = ("changed_at", "update_id")


def get_latest_updates(updates_df: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the latest update per key, plus any ``aggregates`` over all of the key's updates.

    Rows with a null key column are dropped. This is an aggregation, so superseded versions are
    also discarded map-side, before the shuffle. Supports streaming DataFrames.
    """
    payload_columns = [
        column
        for column in updates_df.columns
        if column not in (*LOG_KEY, *VERSION_COLUMNS)
    ]
    latest_version = F.max(F.struct(*VERSION_COLUMNS, *payload_columns)).alias("winner")
    by_key = updates_df.filter(all_not_null(*LOG_KEY)).groupBy(*LOG_KEY)
    return (
        by_key.agg(latest_version, *aggregates).select("*", "winner.*").drop("winner")
    )
