"""Collect per-task shuffle and peak memory metrics from the Spark event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession


class Task(NamedTuple):
    shuffled_rows: int
    peak_bytes: int
    dealt_rows: int


@contextmanager
def logged_tasks(spark: SparkSession, folder: Path) -> Iterator[list[Task]]:
    """Yield a list that is populated with the block's task metrics on exit.

    The event log is written to ``folder``, which must not already exist.
    """
    folder.mkdir()
    jvm = spark._jvm
    context = spark._jsc.sc()
    tasks = []
    conf = context.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "tasks",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
        context.hadoopConfiguration(),
    )
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    try:
        yield tasks
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    for line in (folder / "tasks").read_bytes().splitlines():
        if metrics := json.loads(line).get("Task Metrics"):
            shuffle_read_rows = metrics["Shuffle Read Metrics"]["Total Records Read"]
            shuffle_write_rows = metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            tasks.append(
                Task(
                    shuffle_read_rows,
                    metrics["Peak Execution Memory"],
                    shuffle_write_rows,
                )
            )
