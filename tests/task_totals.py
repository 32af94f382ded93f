"""Aggregate Spark task metrics for a block of code."""

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def task_totals(spark: SparkSession, folder: Path) -> Iterator[Counter]:
    """Sum records ``read``, records ``shuffled`` and peak execution ``memory`` across the block's tasks.

    The yielded counter is populated on exit from an event log written to ``folder``, which must not exist yet.
    """
    folder.mkdir()
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    totals = Counter()
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        log_conf,
        sc.hadoopConfiguration(),
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield totals
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for line in (folder / "events").read_text().splitlines():
        if metrics := json.loads(line).get("Task Metrics"):
            totals.update(
                read=metrics["Input Metrics"]["Records Read"],
                shuffled=metrics["Shuffle Write Metrics"]["Shuffle Records Written"],
                memory=metrics["Peak Execution Memory"],
            )
