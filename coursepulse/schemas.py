"""Schemas of the portal's tables and column groups shared across jobs."""

from pyspark.sql.types import (
    DataType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Event counts per student, course and week: total events, course views, quiz views, module views
# and submissions.
COUNTERS = (
    "s_all",
    "s_course_viewed",
    "s_q_attempt_viewed",
    "s_a_course_module_viewed",
    "s_a_submission_status_viewed",
)

# Each counter has a running weekly average, which the portal exports as a decimal-comma string.
AVERAGES = tuple(f"{counter}_avg" for counter in COUNTERS)
TOTAL_AVERAGE = AVERAGES[0]
DETAIL_AVERAGES = AVERAGES[1:]

ENROLMENT_KEY = ("courseid", "userid")

# The intended grain of the log. It is not enforced: duplicate rows and null keys can occur.
LOG_KEY = (*ENROLMENT_KEY, "num_week")

MAX_TEXT_LENGTH = 255


def build_schema(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# Column order matches the portal's exports.
RAW_LOG_SCHEMA = build_schema(
    courseid=LongType(),
    userid=LongType(),  # student ID
    num_week=IntegerType(),  # week of the year
    s_all=IntegerType(),
    s_all_avg=StringType(),
    s_course_viewed=IntegerType(),
    s_course_viewed_avg=StringType(),
    s_q_attempt_viewed=IntegerType(),
    s_q_attempt_viewed_avg=StringType(),
    s_a_course_module_viewed=IntegerType(),
    s_a_course_module_viewed_avg=StringType(),
    s_a_submission_status_viewed=IntegerType(),
    s_a_submission_status_viewed_avg=StringType(),
    namer_level=StringType(),  # course grade
    name_vatt=StringType(),  # assessment type
    depart=LongType(),  # teaching department ID
    name_osno=StringType(),  # funding code
    name_formopril=StringType(),  # form of study
    leveled=StringType(),  # degree level (bachelor or master)
    num_sem=IntegerType(),  # semester
    kurs=IntegerType(),  # year of study
    date_vatt=StringType(),  # assessment date
)
LOG_COLUMNS = tuple(RAW_LOG_SCHEMA.names)

TYPED_LOG_SCHEMA = StructType(
    [
        StructField(field.name, FloatType()) if field.name in AVERAGES else field
        for field in RAW_LOG_SCHEMA
    ]
)

# Columns that cleaning does not modify, so they are identical in raw and typed logs.
FACT_SCHEMA = StructType(
    [field for field in RAW_LOG_SCHEMA if field.name not in AVERAGES]
)

DEPARTMENT_SCHEMA = build_schema(id=LongType(), name=StringType())

# Each update is a full new version of a log row. Redelivered updates are exact duplicates.
UPDATE_SCHEMA = build_schema(
    update_id=LongType(),
    batch_id=LongType(),
    changed_at=TimestampType(),
    received_at=TimestampType(),
    **{field.name: field.dataType for field in RAW_LOG_SCHEMA},
)

# CSV exports archived as a table, one row per line. Line 1 of each file is its header.
EXPORT_LINE_SCHEMA = build_schema(
    file_id=LongType(), line_no=LongType(), line=StringType()
)
