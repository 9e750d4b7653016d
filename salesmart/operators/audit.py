"""Load auditing as an append-only event log.

Each run appends a ``start`` event, ``status`` events and one ``end`` event.
The run header (``load_history``) and the status log (``load_status``) are
folds over the events, so nothing is ever updated in place.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.keys import max_id, with_sequence_ids
from salesmart.schemas import LOAD_EVENT_SCHEMA


def distinct_events(events: DataFrame) -> DataFrame:
    """Events stored twice under the same id count once."""
    return events.dropDuplicates(["event_id"])


def load_start(events: DataFrame) -> DataFrame:
    """One row per run that has a start event: its stage and earliest start.
    Events stored twice change no minimum."""
    first = F.min(F.struct("event_time", "event_id", "dag_id", "task_id"))
    return (
        events.where(F.col("kind") == "start")
        .groupBy("load_id").agg(first.alias("_s"))
        .select(
            "load_id", F.col("_s.dag_id").alias("dag_id"), F.col("_s.task_id").alias("task_id"),
            F.col("_s.event_time").alias("start_time"), F.lit("in_progress").alias("status"),
        )
    )


def load_status(events: DataFrame) -> DataFrame:
    """Every status change of every run, kept whatever its time order."""
    return (
        distinct_events(events).where(F.col("kind") == "status")
        .select(
            F.col("event_id").alias("load_status_id"), "load_id",
            F.col("event_time").alias("status_time"), "status", "message",
        )
    )


def load_history(events: DataFrame) -> DataFrame:
    """One header row per run: stage, start, end, final status, row count and
    error. The last end event (by time, then id) decides the outcome; a run
    without one is still in progress."""
    is_start, is_end = F.col("kind") == "start", F.col("kind") == "end"
    last_end = F.max(F.when(is_end, F.struct("event_time", "event_id", "status", "row_count", "message")))
    stage = F.min(F.struct(F.col("kind") != "start", "event_time", "event_id", "dag_id", "task_id"))
    h = events.groupBy("load_id").agg(
        stage.alias("_stage"),
        F.min(F.when(is_start, F.col("event_time"))).alias("start_time"),
        last_end.alias("_end"),
    )
    failed = F.col("_end.status") == "failed"
    return h.select(
        "load_id",
        F.col("_stage.dag_id").alias("dag_id"), F.col("_stage.task_id").alias("task_id"),
        "start_time",
        F.col("_end.event_time").alias("end_time"),
        F.coalesce(F.col("_end.status"), F.lit("in_progress")).alias("status"),
        F.when(~failed, F.col("_end.row_count")).alias("row_count"),
        F.when(failed, F.col("_end.message")).alias("error_message"),
    )


def run_durations(history: DataFrame) -> DataFrame:
    """Runs, successes, failures and the exact median run time of each stage.
    Runs without an end count as runs only."""
    seconds = F.timestamp_diff("MICROSECOND", "start_time", "end_time") / 1_000_000
    return history.groupBy("dag_id", "task_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "success").alias("successes"),
        F.count_if(F.col("status") == "failed").alias("failures"),
        F.median(seconds).alias("median_seconds"),
    )


@dataclass
class LoadRun:
    """A run opened in the audit log. Close it with ``succeed`` or ``fail``."""

    log: "AuditLog"
    load_id: int
    dag_id: str
    task_id: str
    row_count: int | None = None
    closed: bool = field(default=False)

    def status(self, status: str, message: str | None = None) -> None:
        self.log.write([self._event("status", status, message)])

    def succeed(self, row_count: int | None = None, message: str = "completed") -> None:
        n = self.row_count if row_count is None else row_count
        self.log.write([
            self._event("status", "completed", message),
            self._event("end", "success", None, n),
        ])
        self.closed = True

    def fail(self, error: str) -> None:
        self.log.write([self._event("status", "failed", error), self._event("end", "failed", error)])
        self.closed = True

    def _event(self, kind, status, message=None, row_count=None):
        return (kind, status, message, row_count, self.load_id, self.dag_id, self.task_id)

    def __enter__(self) -> "LoadRun":
        return self

    def __exit__(self, exc_type, exc, tb) -> bool:
        if exc is not None and not self.closed:
            self.fail(f"{exc_type.__name__}: {exc}")
        elif exc is None and not self.closed:
            self.succeed()
        return False


class AuditLog:
    """Writes load events to the warehouse's ``load_events`` table.

    Several logs may write to one table at the same time, from one process or
    many: each claims a number for itself and counts its event and run ids up
    within that number's own range, above all ids already in the table.
    """

    #: Ids of one writer.
    RANGE = 1 << 32

    def __init__(self, warehouse, clock=None):
        self.wh = warehouse
        self.clock = clock or dt.datetime.now
        self._next_event = None
        self._next_load = None
        self.writer = None

    def _init_ids(self) -> None:
        if self._next_event is None:
            events = self.wh.table("load_events")
            row = events.agg(F.max("event_id"), F.max("load_id")).first()
            highest = max(row[0] or 0, row[1] or 0)
            self.writer = self.wh.claim_writer(highest // self.RANGE + 1 if highest > 0 else 0)
            self._next_event = self._next_load = self.writer * self.RANGE + 1

    def append(self, events: DataFrame) -> None:
        """Append events whose ids were reserved here."""
        self._init_ids()
        self.wh.append("load_events", events.select(*LOAD_EVENT_SCHEMA.fieldNames()), self.writer)

    def copy_runs(self, events: DataFrame) -> DataFrame:
        """Write the runs of other logs into this one under fresh ids. Returns
        ``logged_load_id`` and ``load_id``, the old and the new id of each run.
        Events stored twice are written once, in the order of their old ids."""
        runs = with_sequence_ids(events.select(F.col("load_id").alias("logged_load_id")).distinct(), "_run", 0)
        numbered = with_sequence_ids(distinct_events(events), "_event", 0, ["event_id"])
        load, event = self.reserve_load_ids(runs.count()), self.reserve_event_ids(numbered.count())
        runs = runs.select("logged_load_id", (F.col("_run") + (load - 1)).alias("load_id"))
        fresh = numbered.withColumnRenamed("load_id", "logged_load_id").join(runs, "logged_load_id")
        self.append(fresh.withColumn("event_id", F.col("_event") + (event - 1)))
        return runs

    def reserve_load_ids(self, n: int) -> int:
        """Reserve ``n`` consecutive run ids and return the first."""
        self._init_ids()
        first = self._next_load
        self._next_load += n
        return first

    def reserve_event_ids(self, n: int) -> int:
        self._init_ids()
        first = self._next_event
        self._next_event += n
        return first

    def write(self, events: list[tuple]) -> None:
        first = self.reserve_event_ids(len(events))
        now = self.clock()
        rows = [
            (first + i, load_id, kind, now, dag_id, task_id, status, message, row_count)
            for i, (kind, status, message, row_count, load_id, dag_id, task_id) in enumerate(events)
        ]
        self.append(self.wh.spark.createDataFrame(rows, LOAD_EVENT_SCHEMA).coalesce(1))

    def open(self, dag_id: str, task_id: str, status: str = "processing", message: str | None = None) -> LoadRun:
        """Open a run as in progress and record its first status."""
        run = LoadRun(self, self.reserve_load_ids(1), dag_id, task_id)
        self.write([
            ("start", "in_progress", None, None, run.load_id, dag_id, task_id),
            ("status", status, message, None, run.load_id, dag_id, task_id),
        ])
        return run

    def events(self) -> DataFrame:
        return self.wh.table("load_events")


__all__ = ["AuditLog", "LoadRun", "load_history", "load_start", "load_status", "distinct_events", "max_id"]
