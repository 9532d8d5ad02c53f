"""Collect Spark task metrics for a block of code from the event log."""

import json
from collections import defaultdict
from contextlib import contextmanager
from statistics import median


class TaskMetrics(list):
    """A list of (stage ID, metrics) pairs, one per finished task."""

    def total(self, group, name):
        return sum(metrics[group][name] for _, metrics in self)

    def worst_skew(self, least_rows):
        """Return the highest ratio of a task's shuffle records read to its stage's median.

        Stages that read fewer than ``least_rows`` shuffle records are ignored.
        """
        counts_by_stage = defaultdict(list)
        for stage, metrics in self:
            counts_by_stage[stage].append(
                metrics["Shuffle Read Metrics"]["Total Records Read"]
            )
        large_stages = (
            counts for counts in counts_by_stage.values() if sum(counts) >= least_rows
        )
        return max(max(counts) / max(median(counts), 1) for counts in large_stages)


@contextmanager
def recorded_tasks(spark, folder):
    context = spark.sparkContext._jsc.sc()
    jvm = spark.sparkContext._jvm
    tasks = TaskMetrics()
    conf = context.getConf()
    for name in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{name}", "false")
    log_args = "log", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri())
    scheduler = jvm.org.apache.spark.scheduler
    listener = scheduler.EventLoggingListener(
        *log_args, conf, context.hadoopConfiguration()
    )
    listener.start()
    context.addSparkListener(listener)
    try:
        yield tasks
    finally:
        context.listenerBus().waitUntilEmpty(60_000)
        context.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / "log").read_text().splitlines()):
        if event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
            tasks.append((event["Stage ID"], event["Task Metrics"]))
