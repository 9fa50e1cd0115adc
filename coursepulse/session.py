"""SparkSession setup for the CLI. Every job also accepts a caller-provided session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Sketches and week sets are small, so many more groups fit in memory than Spark's default of
    # 128, beyond which it falls back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192",
    # Recording the call site of each column expression triples the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def get_session(conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. ``conf`` extends and overrides ``DEFAULT_SPARK_CONF``."""
    builder = SparkSession.builder.appName("coursepulse")
    return builder.config(map={**DEFAULT_SPARK_CONF, **(conf or {})}).getOrCreate()
