"""Normalize decimal separators in the five average columns and cast them to float.

A string that cannot be cast to float is *invalid*. Invalid values never silently become null: the
row is quarantined, its batch is rejected, or the whole run fails. Columns that are already floats
are left unchanged, so cleaning is idempotent.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from coursepulse.functions.averages import (
    invalid_average_reason,
    is_invalid_average,
    parse_average,
    to_number,
    normalize_decimal_separator,
)
from coursepulse.functions.predicates import any_of, all_not_null
from coursepulse.operators.grouping import aggregate_in_partitions
from coursepulse.operators.joins import Lookup
from coursepulse.operators.sampling import preview, sample_table
from coursepulse.plans.tables import rewrite_table
from coursepulse.quality.averages import contains_comma
from coursepulse.schemas import (
    AVERAGES,
    COUNTERS,
    DETAIL_AVERAGES,
    ENROLMENT_KEY,
    LOG_KEY,
    TOTAL_AVERAGE,
)
from coursepulse.sources.scratch import materialize, scratch_scope
from coursepulse.sources.store import Commit, Store
from coursepulse.sources.tables import LOGS, REJECTED_LOGS, TYPED_LOGS

INVALID_LOGS = "faulty_logs"
CAST_ERROR_REPORT = "retype_faults"
TYPED_UPDATES = "typed_updates"
BATCH_AUDIT = "update_batches"

logger = logging.getLogger(__name__)


class InvalidAveragesError(ValueError):
    """Raised in strict mode when an average cannot be cast to float."""


@dataclass(frozen=True)
class CleaningResult:
    """The raw sample, output tables and mean activity of a cleaning run."""

    raw_sample: list[Row]
    typed: DataFrame
    faulty: DataFrame
    total_average_activity: float | None


def fix_decimal_commas(rows: DataFrame, columns: Sequence[str] = AVERAGES) -> DataFrame:
    """Replace commas with dots in the given columns, without casting or validating them."""
    string_columns = _get_string_columns(rows, columns)
    return rows.withColumns(
        {
            column: normalize_decimal_separator(F.col(column))
            for column in string_columns
        }
    )


def cast_averages_strict(
    rows: DataFrame, columns: Sequence[str] = AVERAGES
) -> DataFrame:
    """Cast the columns to float. Evaluating an invalid value fails the job, in ANSI mode or not."""

    def cast_or_raise(column: str) -> Column:
        error = F.raise_error(
            F.format_string(f"Not a number in {column}: '%s'", column)
        )
        return F.when(is_invalid_average(column), error).otherwise(
            to_number(F.col(column))
        )

    return rows.withColumns(
        {column: cast_or_raise(column) for column in _get_string_columns(rows, columns)}
    )


def cast_valid_rows(rows: DataFrame, columns: Sequence[str] = AVERAGES) -> DataFrame:
    """Drop rows with an invalid value in the given columns, and cast those columns to float."""
    string_columns = _get_string_columns(rows, columns)
    return rows.filter(~has_invalid_average(string_columns)).withColumns(
        build_float_casts(string_columns)
    )


def get_invalid_rows(rows: DataFrame, columns: Sequence[str] = AVERAGES) -> DataFrame:
    """Return the raw rows that ``cast_valid_rows`` drops, with ``faulty_columns`` added."""
    string_columns = _get_string_columns(rows, columns)
    return rows.filter(has_invalid_average(string_columns)).withColumn(
        "faulty_columns", _invalid_column_names(string_columns)
    )


def has_invalid_average(columns: Sequence[str]) -> Column:
    """Return a predicate that is true if any of the given string averages is invalid."""
    return any_of(is_invalid_average(column) for column in columns)


def build_float_casts(columns: Sequence[str]) -> dict[str, Column]:
    """Map each string average column to its float cast expression. Assumes valid values."""
    return {column: to_number(F.col(column)) for column in columns}


def rebuild_running_averages(logs: DataFrame) -> DataFrame:
    """Return one row per non-null key, with running averages recomputed from its counters.

    Use this when the source averages are invalid or stale, as they are after a correction. Each
    week takes the maximum of each counter. Missing weeks and nulls are excluded from the averages.
    """
    running_window = Window.partitionBy(*ENROLMENT_KEY).orderBy("num_week")

    def compute_averages(rows: DataFrame) -> DataFrame:
        by_key = rows.filter(all_not_null(*LOG_KEY)).groupBy(*LOG_KEY)
        weekly_df = by_key.agg(*(F.max(counter).alias(counter) for counter in COUNTERS))
        return weekly_df.withColumns(
            {
                average: F.avg(counter).over(running_window)
                for counter, average in zip(COUNTERS, AVERAGES)
            }
        )

    return aggregate_in_partitions(logs, ENROLMENT_KEY, compute_averages)


def repair_decimal_commas(store: Store, logs: DataFrame | None = None) -> DataFrame:
    """Write and return the log with decimal commas replaced by dots, logging a ten-row preview.

    If ``logs`` is omitted, the store's log table is rewritten.
    """
    if logs is None:
        repaired_df = rewrite_table(store, LOGS, fix_decimal_commas)
    else:
        repaired_df = store.replace(LOGS, fix_decimal_commas(logs))
    _log_rows("Repaired rows", preview(repaired_df).collect())
    return repaired_df


def clean_logs(
    store: Store, logs: DataFrame | None = None, strict: bool = False
) -> CleaningResult:
    """Write the typed log and quarantine invalid rows. Reads the store's log table by default.

    Logs five random raw rows before cleaning and the mean activity afterwards. If ``strict``, any
    invalid value raises ``InvalidAveragesError`` and nothing is committed.
    """
    with store.commit() as commit:
        source_df = commit.read(LOGS) if logs is None else logs
        sample = sample_table(source_df).collect()
        _log_rows("Raw rows", sample)
        mean = write_cleaned_logs(commit, source_df, strict=strict)
    logger.info("Mean %s of the typed table: %s", TOTAL_AVERAGE, mean)
    return CleaningResult(
        sample, commit.read(TYPED_LOGS), commit.read(INVALID_LOGS), mean
    )


def write_cleaned_logs(
    commit: Commit,
    logs: DataFrame,
    columns: Sequence[str] = AVERAGES,
    strict: bool = False,
) -> float | None:
    """Cast the columns, write the typed log and quarantine table, and return the mean activity."""
    invalid_df, mean = _cast_and_write(commit, TYPED_LOGS, logs, columns, strict)
    commit.replace(INVALID_LOGS, invalid_df)
    return mean


def cast_averages_in_steps(
    store: Store,
    steps: Sequence[Sequence[str]] = ((TOTAL_AVERAGE,), DETAIL_AVERAGES),
    logs: DataFrame | None = None,
    strict: bool = False,
) -> DataFrame:
    """Cast the stored log's averages to float in place, and return the cast error report.

    Each step validates its own columns and commits separately. Invalid rows are moved in full to
    ``REJECTED_LOGS``, with all averages as strings, and each invalid value is recorded in
    ``CAST_ERROR_REPORT`` with its raw text, reason and key. If ``strict``, an invalid value raises
    ``InvalidAveragesError`` and aborts its step. A step whose columns are already floats is
    skipped. ``logs`` is the initial input if the store has no log table yet.
    """
    for step_number, columns in enumerate(steps, start=1):
        snapshot = store.current()
        source_df = (
            snapshot.read(LOGS) if logs is None or LOGS in snapshot.tables else logs
        )
        if CAST_ERROR_REPORT in snapshot.tables and not _get_string_columns(
            source_df, columns
        ):
            continue
        with store.commit() as commit:
            invalid_df, _ = _cast_and_write(commit, LOGS, source_df, columns, strict)
            invalid_df = invalid_df.withColumns(
                {name: F.col(name).cast("string") for name in AVERAGES}
            )
            commit.append(REJECTED_LOGS, invalid_df)
            commit.append(
                CAST_ERROR_REPORT,
                _build_cast_error_report(invalid_df).select(
                    F.lit(step_number).alias("step"), "*"
                ),
            )
    return store.read(CAST_ERROR_REPORT)


@scratch_scope()
def clean_batches(store: Store, updates: DataFrame) -> DataFrame:
    """Cast and append each update batch atomically, and return the batch audit table.

    A batch with any invalid value is rejected and can be resubmitted. Batches that are already
    committed are skipped.
    """
    with store.commit() as commit:
        if BATCH_AUDIT in commit.tables:
            committed_batches = Lookup.of(
                _get_committed_batch_ids(commit.read(BATCH_AUDIT)), ["batch_id"]
            )
            updates = committed_batches.join(updates, "left_anti")
        audit_df = materialize(validate_batches(updates))
        accepted_df = Lookup(_get_committed_batch_ids(audit_df), ["batch_id"]).join(
            updates, "left_semi"
        )
        commit.append(TYPED_UPDATES, cast_averages_strict(accepted_df))
        commit.upsert(BATCH_AUDIT, audit_df, ["batch_id"])
        return commit.read(BATCH_AUDIT)


def validate_batches(updates: DataFrame) -> DataFrame:
    """Return each batch's total, repaired and invalid row counts, commit flag and mean activity.

    The mean is null for rejected batches.
    """
    invalid_count = F.count_if(has_invalid_average(AVERAGES))
    mean = F.avg(parse_average(F.col(TOTAL_AVERAGE)))
    return updates.groupBy("batch_id").agg(
        F.count("*").alias("row_count"),
        F.count_if(contains_comma([TOTAL_AVERAGE])).alias("total_repaired"),
        F.count_if(contains_comma(DETAIL_AVERAGES)).alias("details_repaired"),
        invalid_count.alias("faulty_rows"),
        (invalid_count == 0).alias("committed"),
        F.when(invalid_count == 0, mean).alias("total_average_activity"),
    )


def _get_string_columns(rows: DataFrame, columns: Sequence[str]) -> list[str]:
    return [
        column
        for column in columns
        if isinstance(rows.schema[column].dataType, StringType)
    ]


def _invalid_column_names(columns: Sequence[str]) -> Column:
    names = F.array(*(F.when(is_invalid_average(column), column) for column in columns))
    return F.array_compact(names.cast("array<string>"))


def _cast_and_write(
    commit: Commit,
    table_name: str,
    logs: DataFrame,
    columns: Sequence[str],
    strict: bool,
) -> tuple[DataFrame, float | None]:
    """Overwrite the table with the valid rows. Return the invalid rows and the table's mean activity.

    A single pass validates the rows, writes valid and invalid rows separately and computes the mean.
    """
    string_columns = _get_string_columns(logs, columns)
    is_invalid = F.isnotnull("faulty")
    validated_df = logs.withColumn(
        "faulty_columns", _invalid_column_names(string_columns)
    )
    invalid_record = F.when(
        F.size("faulty_columns") > 0, F.struct(*validated_df.columns)
    )
    cast_df = validated_df.withColumns(
        {"faulty": invalid_record, **build_float_casts(string_columns)}
    ).drop("faulty_columns")
    observation = Observation()
    activity = F.when(~is_invalid, F.col(TOTAL_AVERAGE).try_cast("float"))
    observed_df = cast_df.observe(
        observation,
        F.count_if(is_invalid).alias("faults"),
        F.avg(activity).alias("mean"),
    )
    parts = commit.write_sections(
        table_name, observed_df, F.when(is_invalid, "faulty").otherwise("typed")
    )

    invalid_count = observation.get["faults"]
    invalid_df = commit.scan(
        [parts.pop("faulty")] if invalid_count else [], cast_df.schema
    ).select("faulty.*")
    if invalid_count and strict:
        example = invalid_df.first()
        invalid_values = {column: example[column] for column in example.faulty_columns}
        raise InvalidAveragesError(
            f"Rows with faulty averages: {invalid_count}, such as {invalid_values}"
        )
    if invalid_count:
        logger.warning("Rows with faulty averages were set aside: %d", invalid_count)
    commit.replace_parts(
        table_name, cast_df.drop("faulty").schema, list(parts.values())
    )
    return invalid_df, observation.get["mean"]


def _build_cast_error_report(invalid_df: DataFrame) -> DataFrame:
    raw_text_by_column = F.map_from_arrays(F.lit(list(AVERAGES)), F.array(*AVERAGES))
    raw_text = raw_text_by_column[F.col("column_name")]
    return invalid_df.withColumn("column_name", F.explode("faulty_columns")).select(
        "column_name",
        raw_text.alias("raw_text"),
        invalid_average_reason(raw_text).alias("reason"),
        *LOG_KEY,
    )


def _get_committed_batch_ids(audit_df: DataFrame) -> DataFrame:
    return audit_df.filter("committed").select("batch_id")


def _log_rows(title: str, rows: Sequence[Row]) -> None:
    logger.info("%s:\n%s", title, "\n".join(str(tuple(row)) for row in rows))
