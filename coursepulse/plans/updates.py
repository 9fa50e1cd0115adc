"""Apply late-arriving and corrected log rows.

The latest version of each key (see ``operators.versions``) is stored with the result, so the
outcome does not depend on how updates are ordered or batched.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.functions.aggregates import sum_or_zero
from coursepulse.functions.predicates import all_not_null
from coursepulse.operators.joins import Lookup, SparseLookup
from coursepulse.operators.versions import VERSION_COLUMNS, get_latest_updates
from coursepulse.schemas import LOG_COLUMNS, LOG_KEY
from coursepulse.sources.scratch import ScratchTable, materialize, scratch_scope
from coursepulse.sources.store import Commit, Store
from coursepulse.sources.tables import LOGS

MERGED_VERSIONS = "merged_versions"
NULL_KEY_UPDATES = "unkeyed_updates"
WEEKLY_ACTIVITY = "weekly_activity"
REPORTED_VERSIONS = "weekly_activity_versions"

_REPORT_KEY = ("depart", "num_week")
_REPORT_SUM_COLUMNS = ("log_rows", "counted_rows", "total_events")
_REPORT_INPUT_COLUMNS = (*LOG_KEY, "depart", "s_all")
_LOG_CHECKSUM_KEY = "weekly_activity.log_checksum"

# One partition per calendar week. Out-of-range week numbers wrap around into the same partitions.
_NUM_WEEK_PARTITIONS = 64

logger = logging.getLogger(__name__)


@scratch_scope()
def merge_log_updates(
    store: Store, updates: DataFrame, logs: DataFrame | None = None
) -> DataFrame:
    """Upsert the updates into the store's raw log table and return that table.

    The latest update for a key replaces all rows with that key. Updates with a null key column are
    deduplicated and quarantined. ``logs`` is the initial table if the store has no log table yet.

    Only the parts of the log that contain an updated key are rewritten. The output is partitioned
    by week, so once loaded data has been through a merge, a correction rewrites only its own week.

    Load a week's exports before its corrections: an update is applied once and does not replace
    rows that are loaded after it.
    """
    with store.commit() as commit:
        commit.upsert(
            NULL_KEY_UPDATES,
            updates.filter(~all_not_null(*LOG_KEY)).distinct(),
            ["update_id"],
        )
        latest_updates = get_latest_updates(
            updates.select(*VERSION_COLUMNS, *LOG_COLUMNS)
        )
        new_updates = ScratchTable(
            _filter_newer_updates(commit, MERGED_VERSIONS, latest_updates)
        )
        changed_keys = SparseLookup(
            new_updates.rows.select(*LOG_KEY), LOG_KEY, new_updates.count
        )
        if LOGS not in commit.tables and logs is not None:
            affected_rows, unchanged_parts = logs, []
        elif new_updates.count:
            affected_rows, unchanged_parts = _read_affected_parts(commit, changed_keys)
        else:
            return commit.read(LOGS)

        corrections = new_updates.rows.select(*LOG_COLUMNS)
        if affected_rows.dtypes != corrections.dtypes:
            raise ValueError(
                "Updates can only be merged into a log whose averages are still text"
            )
        merged = changed_keys.join(affected_rows, "left_anti").unionByName(corrections)
        week_partition = F.pmod(F.zeroifnull("num_week"), F.lit(_NUM_WEEK_PARTITIONS))
        rewritten_parts = commit.write_sections(LOGS, merged, week_partition)
        commit.upsert(
            MERGED_VERSIONS,
            new_updates.rows.select(*LOG_KEY, *VERSION_COLUMNS),
            LOG_KEY,
        )
        return commit.replace_parts(
            LOGS, merged.schema, [*unchanged_parts, *rewritten_parts.values()]
        )


@scratch_scope()
def refresh_weekly_activity(
    store: Store, logs: DataFrame, updates: DataFrame
) -> DataFrame:
    """Incrementally refresh the stored report of rows and events per department and week.

    The first call builds the report from ``logs`` alone. Each new update is then added to it, and
    the rows it supersedes are subtracted. This is only valid for the log the report was built from,
    so the log's checksum is stored and the report is rebuilt if a load or merge has changed it.
    If ``logs`` is the store's own log table, versions already merged into it are respected.
    """
    snapshot = store.current()
    is_stored_log = LOGS in snapshot.tables and {*logs.inputFiles()} == {
        *snapshot.read(LOGS).inputFiles()
    }
    merged_versions_table = MERGED_VERSIONS if is_stored_log else None
    if snapshot.notes.get(_LOG_CHECKSUM_KEY) != (checksum := _compute_checksum(logs)):
        logger.info(
            "The stored report, if any, is of another log. Counting this one afresh"
        )
        with store.commit() as commit:
            _rebuild_weekly_report(commit, logs, merged_versions_table)
            commit.notes[_LOG_CHECKSUM_KEY] = checksum

    with store.commit() as commit:
        latest_updates = get_latest_updates(
            updates.select(*VERSION_COLUMNS, *_REPORT_INPUT_COLUMNS)
        )
        unmerged_updates = _filter_newer_updates(
            commit, merged_versions_table, latest_updates
        )
        new_updates = materialize(
            _filter_newer_updates(commit, REPORTED_VERSIONS, unmerged_updates)
        )
        sums = (
            commit.read(WEEKLY_ACTIVITY)
            .drop("avg_s_all")
            .unionByName(_aggregate_weekly_sums(new_updates))
            .unionByName(
                _aggregate_weekly_sums(
                    _get_superseded_rows(commit, logs, new_updates), sign=-1
                )
            )
            .groupBy(*_REPORT_KEY)
            .agg(*(F.sum(column).alias(column) for column in _REPORT_SUM_COLUMNS))
        )
        report = commit.replace(
            WEEKLY_ACTIVITY, _with_mean(sums.filter(F.col("log_rows") > 0))
        )
        commit.upsert(REPORTED_VERSIONS, new_updates, LOG_KEY)
        return report.drop("counted_rows")


def _read_affected_parts(
    commit: Commit, changed_keys: Lookup
) -> tuple[DataFrame, list[str]]:
    """Return all rows of the log parts containing a changed key, and the paths of the other parts."""
    directory = F.regexp_replace("_metadata.file_path", r"/[^/]*\z", "").alias("folder")
    matched_rows = changed_keys.join(
        commit.read(LOGS).select(*LOG_KEY, directory), "left_semi"
    )
    relative_path = F.concat(
        F.lit(f"{LOGS}/"), F.substring_index("folder", f"/{LOGS}/", -1)
    )
    affected_parts = {
        part for (part,) in matched_rows.select(relative_path).distinct().collect()
    }
    unchanged_parts = [
        part for part in commit.parts(LOGS) if part not in affected_parts
    ]
    return commit.scan(sorted(affected_parts), commit.schema(LOGS)), unchanged_parts


def _compute_checksum(logs: DataFrame) -> str:
    """Compute a checksum of the report's input columns that is independent of row order."""
    null_flags = (F.isnull(column) for column in _REPORT_INPUT_COLUMNS)
    row_hash = F.xxhash64(*_REPORT_INPUT_COLUMNS, *null_flags).cast("decimal(28)")
    return str(logs.agg(F.sum(row_hash)).first()[0])


def _rebuild_weekly_report(
    commit: Commit, logs: DataFrame, merged_versions_table: str | None
) -> None:
    """Rebuild the report from the log, reapplying reported updates that are not merged into it."""
    rows = logs.select(*_REPORT_INPUT_COLUMNS)
    if REPORTED_VERSIONS in commit.tables:
        pending = _filter_newer_updates(
            commit, merged_versions_table, commit.read(REPORTED_VERSIONS)
        )
        pending = commit.replace(REPORTED_VERSIONS, pending).select(
            *_REPORT_INPUT_COLUMNS
        )
        changed_keys = SparseLookup(pending.select(*LOG_KEY), LOG_KEY)
        rows = changed_keys.join(rows, "left_anti").union(pending)
    commit.replace(WEEKLY_ACTIVITY, _with_mean(_aggregate_weekly_sums(rows)))


def _filter_newer_updates(
    commit: Commit, versions_table: str | None, updates: DataFrame
) -> DataFrame:
    """Keep the updates that are newer than their key's version in ``versions_table``, if any."""
    if versions_table not in commit.tables:
        return updates
    applied_versions = commit.read(versions_table).select(
        *LOG_KEY, F.struct(*VERSION_COLUMNS).alias("held")
    )
    is_newer = ~all_not_null("held") | (F.struct(*VERSION_COLUMNS) > F.col("held"))
    return (
        updates.join(applied_versions, list(LOG_KEY), "left")
        .filter(is_newer)
        .drop("held")
    )


def _get_superseded_rows(
    commit: Commit, logs: DataFrame, new_updates: DataFrame
) -> DataFrame:
    """Return the rows currently counted for each updated key: its prior update, else its log rows."""
    keys = new_updates.select(*LOG_KEY)
    logs = logs.select(*_REPORT_INPUT_COLUMNS)
    if REPORTED_VERSIONS not in commit.tables:
        return SparseLookup(keys, LOG_KEY).join(logs, "left_semi")
    prior_updates = commit.read(REPORTED_VERSIONS).select(*logs.columns)
    first_update_keys = SparseLookup.of(
        keys.join(prior_updates, list(LOG_KEY), "left_anti"), LOG_KEY
    )
    superseded_updates = prior_updates.join(keys, list(LOG_KEY), "left_semi")
    return first_update_keys.join(logs, "left_semi").unionByName(superseded_updates)


def _aggregate_weekly_sums(df: DataFrame, sign: int = 1) -> DataFrame:
    sums = (F.count("*"), F.count("s_all"), sum_or_zero("s_all"))
    signed_sums = (
        (sign * value).alias(name) for name, value in zip(_REPORT_SUM_COLUMNS, sums)
    )
    return df.groupBy(*_REPORT_KEY).agg(*signed_sums)


def _with_mean(sums: DataFrame) -> DataFrame:
    return sums.withColumn("avg_s_all", F.try_divide("total_events", "counted_rows"))
