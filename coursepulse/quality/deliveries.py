"""A dry run of merging late-arriving and corrected rows into the log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.functions.predicates import all_not_null
from coursepulse.operators.joins import SparseLookup
from coursepulse.operators.versions import get_latest_updates
from coursepulse.schemas import LOG_COLUMNS, LOG_KEY
from coursepulse.sources.scratch import materialize

OUTCOMES = ("inserted", "corrected", "unchanged", "superseded", "unkeyed")


def update_outcome_audit(logs: DataFrame, updates: DataFrame) -> DataFrame:
    """Count the distinct updates in each batch that would have each of the ``OUTCOMES``.

    The latest update for a key is ``inserted`` if the log lacks the key, ``unchanged`` if it equals
    the key's only log row, and ``corrected`` otherwise. The key's other updates are ``superseded``.
    """
    latest_updates = materialize(get_latest_updates(updates))
    row_struct = F.struct(*LOG_COLUMNS)
    existing_rows = (
        SparseLookup(latest_updates.select(*LOG_KEY), LOG_KEY)
        .join(logs, "left_semi")
        .groupBy(*LOG_KEY)
        .agg(F.count("*").alias("log_rows"), F.any_value(row_struct).alias("logged"))
    )
    change_type = (
        F.when(~all_not_null("log_rows"), "inserted")
        .when((F.col("log_rows") == 1) & (F.col("logged") == row_struct), "unchanged")
        .otherwise("corrected")
    )
    joined = latest_updates.join(existing_rows, list(LOG_KEY), "left")
    classified_updates = joined.select("update_id", change_type.alias("effect"))
    outcome = F.coalesce(
        "effect", F.when(F.col("keyed"), "superseded").otherwise("unkeyed")
    )
    return (
        updates.select("update_id", "batch_id", all_not_null(*LOG_KEY).alias("keyed"))
        .dropDuplicates(["update_id"])
        .join(classified_updates, "update_id", "left")
        .groupBy("batch_id")
        .agg(*(F.count_if(outcome == name).alias(name) for name in OUTCOMES))
    )
