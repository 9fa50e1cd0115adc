"""Intermediate results stored in the cluster's shared directory, so they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from coursepulse.sources.files import ManagedDirectory, escape_glob_path

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    A local session without one gets a temporary directory, which is removed on application exit.
    On a cluster that would not be visible to the executors, so the setting is required there.
    """
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors can reach"
        )
    temp_dir = ManagedDirectory(spark, tempfile.gettempdir(), "coursepulse")
    context.setCheckpointDir(str(temp_dir))
    temp_dir.remove_at_exit()
    return context.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, purpose: str) -> ManagedDirectory:
    """Return a unique directory path under the scratch root."""
    return ManagedDirectory(spark, get_scratch_root(spark), f"coursepulse-{purpose}")


class ScratchTable:
    """A DataFrame materialized as Parquet, with its row count observed during the write.

    This truncates the lineage, freezes nondeterministic values, and gives the planner accurate
    size statistics. The files are kept until the enclosing ``scratch_scope`` exits, or otherwise
    until the application does. If ``weight`` is given, ``count`` is its sum instead of the row
    count. Extra ``aggregates`` are computed in the same pass and exposed as ``totals``.
    """

    def __init__(
        self, rows: DataFrame, weight: Column | None = None, **aggregates: Column
    ):
        spark = rows.sparkSession
        self._folder = create_scratch_dir(spark, "scratch")
        if (scope := _scratch_scope.get()) is not None:
            scope.callback(self.discard)
        observation = Observation()
        count = F.count("*") if weight is None else F.sum(weight)
        extra_metrics = (
            aggregate.alias(name) for name, aggregate in aggregates.items()
        )
        try:
            rows.observe(
                observation, count.alias("count"), *extra_metrics
            ).write.parquet(str(self._folder))
        finally:
            self._folder.remove_at_exit()
        self.totals = observation.get
        self.count: int = self.totals.pop("count") or 0
        self.rows = spark.read.schema(rows.schema).parquet(
            escape_glob_path(self._folder)
        )

    def discard(self) -> None:
        """Delete the files early. ``rows`` must not be read afterwards."""
        self._folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a ``ScratchTable`` and return a DataFrame that reads from it."""
    return ScratchTable(rows).rows


def materialize_result(func: Callable[..., DataFrame], *args) -> ScratchTable:
    """Materialize the result of ``func(*args)``, then delete the scratch tables it created."""
    with ExitStack() as scope:
        token = _scratch_scope.set(scope)
        try:
            result_df = func(*args)
        finally:
            _scratch_scope.reset(token)
        return ScratchTable(result_df)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created in this block or decorated function when it exits.

    Use it for jobs that persist their results to a store, so that a long-running application does
    not accumulate intermediate data.
    """
    with ExitStack() as scope:
        scope.callback(_scratch_scope.reset, _scratch_scope.set(scope))
        yield
