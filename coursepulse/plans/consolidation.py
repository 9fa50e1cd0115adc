"""Consolidate stored rows, CSV exports and updates into one deduplicated log.

For each course, student and week, updates take precedence over exports, and exports over stored
rows. Ties within a source are broken by the latest version for updates, the last line of the latest
file for exports, and the greatest row for stored rows, comparing the raw columns in order with
nulls lowest.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.functions.predicates import all_not_null
from coursepulse.operators.grouping import aggregate_in_partitions
from coursepulse.operators.joins import KeyFilter
from coursepulse.operators.records import validate_records
from coursepulse.operators.versions import VERSION_COLUMNS
from coursepulse.plans import loading
from coursepulse.plans.cleaning import build_float_casts, has_invalid_average
from coursepulse.schemas import AVERAGES, LOG_COLUMNS, LOG_KEY, RAW_LOG_SCHEMA
from coursepulse.sources.exports import read_export_lines
from coursepulse.sources.scratch import ScratchTable, materialize, scratch_scope
from coursepulse.sources.store import Commit, Store

CONSOLIDATED_LOGS = "consolidated_logs"
CONSOLIDATION_REJECTS = "consolidation_set_aside"
EXPORT_FILES = "consolidation_files"
OUTCOMES = "consolidation_outcomes"

# Ordered from lowest to highest priority.
SOURCES = ("stored", "export", "update")


@scratch_scope()
def consolidate_logs(
    store: Store, logs: DataFrame, export_folder: str, updates: DataFrame
) -> DataFrame:
    """Write and return one typed row per non-null key, with its ``source`` and ``candidate_count``.

    A file with any invalid record is excluded and listed as rejected in ``EXPORT_FILES``.
    Candidates with a null key column or an invalid average are written unchanged to
    ``CONSOLIDATION_REJECTS``. ``OUTCOMES`` counts the selected, superseded and rejected candidates
    per source. All four tables are replaced atomically.
    """
    reject_reason = F.when(~all_not_null(*LOG_KEY), "incomplete_key").when(
        has_invalid_average(AVERAGES), "faulty_average"
    )
    with store.commit() as commit:
        inputs = (logs, _read_export_rows(commit, export_folder), updates)
        stored_df, exports_df, updates_df = (
            df.withColumn("source", F.lit(source))
            for df, source in zip(inputs, SOURCES)
        )
        candidates = materialize(
            stored_df.withColumns(
                {average: F.col(average).cast("string") for average in AVERAGES}
            )
            .select(*LOG_COLUMNS, "source")
            .unionByName(exports_df, allowMissingColumns=True)
            .unionByName(
                updates_df.select(*LOG_COLUMNS, *VERSION_COLUMNS, "source"),
                allowMissingColumns=True,
            )
            .withColumn("reason", reject_reason)
        )
        rejected_df = candidates.filter(all_not_null("reason")).select(
            *LOG_COLUMNS, "source", "reason"
        )
        commit.replace(CONSOLIDATION_REJECTS, rejected_df)
        consolidated_df = commit.replace(
            CONSOLIDATED_LOGS,
            _deduplicate_candidates(candidates.filter(~all_not_null("reason"))),
        )
        commit.replace(OUTCOMES, _summarize_outcomes(candidates, consolidated_df))
        return consolidated_df


def _read_export_rows(commit: Commit, folder: str) -> DataFrame:
    validated_df = materialize(
        validate_records(read_export_lines(commit.spark, folder), RAW_LOG_SCHEMA)
    )
    file_stats_df = materialize(loading.validate_files(validated_df))
    manifest_df = commit.replace(
        EXPORT_FILES, file_stats_df.drop("header", "passes_for_record")
    )
    loading.warn_rejected_files(manifest_df, EXPORT_FILES)
    line_position = F.struct("file_id", "split", "serial").alias("place")
    return loading.get_accepted_records(validated_df, file_stats_df).select(
        *LOG_COLUMNS, line_position
    )


def _deduplicate_candidates(candidates: DataFrame) -> DataFrame:
    """Keep one row per key. Most rows have no duplicate, so only their keys are shuffled."""
    duplicate_keys = ScratchTable(
        aggregate_in_partitions(candidates, LOG_KEY, _find_duplicate_keys)
    )
    duplicates_df, unique_df = KeyFilter(
        duplicate_keys.rows, duplicate_keys.count
    ).split(candidates)
    return (
        unique_df.select(
            *LOG_COLUMNS, "source", F.lit(1).cast("long").alias("candidate_count")
        )
        .unionByName(
            aggregate_in_partitions(duplicates_df, LOG_KEY, _resolve_conflicts)
        )
        .withColumns(build_float_casts(AVERAGES))
    )


def _find_duplicate_keys(candidates: DataFrame) -> DataFrame:
    return (
        candidates.groupBy(*LOG_KEY).count().filter(F.col("count") > 1).select(*LOG_KEY)
    )


def _resolve_conflicts(candidates: DataFrame) -> DataFrame:
    source_priority = F.array_position(F.lit(list(SOURCES)), F.col("source")).alias(
        "strength"
    )
    value_columns = [column for column in LOG_COLUMNS if column not in LOG_KEY]
    top_candidate = F.max(
        F.struct(source_priority, *VERSION_COLUMNS, "place", *value_columns, "source")
    )
    return (
        candidates.groupBy(*LOG_KEY)
        .agg(top_candidate.alias("winner"), F.count("*").alias("candidate_count"))
        .select("*", "winner.*")
        .select(*LOG_COLUMNS, "source", "candidate_count")
    )


def _summarize_outcomes(candidates: DataFrame, consolidated_df: DataFrame) -> DataFrame:
    source_counts_df = candidates.groupBy("source").agg(
        F.count("*").alias("candidates"), F.count("reason").alias("set_aside")
    )
    selected_count = F.zeroifnull("count")
    superseded_count = F.col("candidates") - F.col("set_aside") - selected_count
    return source_counts_df.join(
        consolidated_df.groupBy("source").count(), "source", "left"
    ).select(
        "source",
        "candidates",
        selected_count.alias("won"),
        superseded_count.alias("lost"),
        "set_aside",
    )
