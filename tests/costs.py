"""Shuffle metrics for the jobs run in a ``with`` block, read from Spark's event log."""

import json
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import SparkSession

from deedworks.session import override_conf

_PLAN_EVENTS = ("SQLExecutionStart", "SQLAdaptiveExecutionUpdate")
_EVENT_LOG_CONF = {
    "spark.eventLog.compress": "false",
    "spark.eventLog.rolling.enabled": "false",
    "spark.eventLog.excludedPatterns": ",".join(
        f"org.apache.spark.sql.execution.ui.SparkListener{event}"
        for event in _PLAN_EVENTS
    ),
}


@contextmanager
def measure_shuffle(spark: SparkSession) -> Iterator[Counter]:
    """Count shuffle ``rows`` and ``bytes`` written with auto-broadcast disabled. Totals are populated on exit."""
    measurement_id = uuid.uuid4().hex
    totals = Counter()
    spark.sparkContext.setLocalProperty("measured", measurement_id)
    with _capture_events(spark) as events, override_conf(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield totals
    jobs = [
        event
        for event in events
        if "Stage IDs" in event
        and event["Properties"].get("measured") == measurement_id
    ]
    stage_ids = {stage_id for job in jobs for stage_id in job["Stage IDs"]}
    task_metrics = [
        event["Task Metrics"]
        for event in events
        if "Task Metrics" in event and event["Stage ID"] in stage_ids
    ]
    assert task_metrics
    for write_metrics in (metrics["Shuffle Write Metrics"] for metrics in task_metrics):
        totals.update(
            rows=write_metrics["Shuffle Records Written"],
            bytes=write_metrics["Shuffle Bytes Written"],
        )


@contextmanager
def _capture_events(spark: SparkSession) -> Iterator[list[dict]]:
    """Capture Spark events for the ``with`` block only, since logging a whole session would take gigabytes."""
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    events = []
    conf = sc.getConf()
    for key, value in _EVENT_LOG_CONF.items():
        conf.set(key, value)
    with TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        listener.start()
        sc.listenerBus().addToEventLogQueue(listener)
        try:
            yield events
            sc.listenerBus().waitUntilEmpty(60_000)
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        events += map(json.loads, Path(log_dir, "events").read_text().splitlines())
