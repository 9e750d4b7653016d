"""The fetch stage: land every successful HTTP answer as a new CSV file
and record each fetch as its own audited load run.

Failed fetches (an error status or no answer) never stop the others; they
are closed as failed runs with their error.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.audit import AuditLog
from salesmart.operators.keys import with_sequence_ids
from salesmart.schemas import LOAD_EVENT_SCHEMA
from salesmart.session import materialize
from salesmart.sources.http import fetch_outcomes, succeeded
from salesmart.sources.landing import land_bodies
from salesmart.sources.tables import Warehouse

FETCH_STAGE = ("fetch_sales", "fetch_data")
EVENTS_PER_FETCH = 4


def _event(at: int, kind: str, status: Column, message: Column | None = None, rows: Column | None = None) -> Column:
    none = F.lit(None)
    return F.struct(
        (F.col("_event") + at).alias("event_id"), F.lit(kind).alias("kind"), status.alias("status"),
        (none if message is None else message).cast("string").alias("message"),
        (none if rows is None else rows).cast("int").alias("row_count"),
    )


def _write_events(audit: AuditLog, fetches: DataFrame, events: list[Column], when: dt.datetime) -> None:
    log = fetches.select("load_id", F.explode(F.array(*events)).alias("e")).select(
        "load_id", "e.*", F.lit(when).cast("timestamp_ntz").alias("event_time"),
        F.lit(FETCH_STAGE[0]).alias("dag_id"), F.lit(FETCH_STAGE[1]).alias("task_id"),
    )
    audit.append(log.select(*LOAD_EVENT_SCHEMA.fieldNames()))


def open_fetches(audit: AuditLog, outcomes: DataFrame, started: dt.datetime) -> DataFrame:
    """Open one load run for each answer; returns the outcomes with their
    ``load_id``, for ``close_fetches``."""
    numbered = with_sequence_ids(outcomes, "_seq", 0, ["response_id"])
    n = numbered.count()
    first_load, first_event = audit.reserve_load_ids(n), audit.reserve_event_ids(EVENTS_PER_FETCH * n)
    fetches = numbered.select(
        *outcomes.columns, (F.lit(first_load - 1) + F.col("_seq")).alias("load_id"),
        (F.lit(first_event) + (F.col("_seq") - 1) * EVENTS_PER_FETCH).alias("_event"),
    )
    _write_events(audit, fetches, [
        _event(0, "start", F.lit("in_progress")), _event(1, "status", F.lit("fetching")),
    ], started)
    return fetches


def close_fetches(audit: AuditLog, fetches: DataFrame) -> None:
    """Close the runs as their answers deserve, failed ones with their error."""
    status = F.when(F.col("landed"), "completed").otherwise("failed")
    _write_events(audit, fetches, [
        _event(2, "status", status, F.col("error")),
        _event(3, "end", F.col("status"), F.col("error"), F.col("row_count")),
    ], audit.clock())


def report_failed_requests(responses: DataFrame, audit: AuditLog) -> None:
    """Record every request without a usable answer as a failed load run."""
    failed = fetch_outcomes(responses).where(~F.col("landed"))
    close_fetches(audit, open_fetches(audit, failed, audit.clock()))


def fetch_sales_batches(wh: Warehouse, responses: DataFrame, landing: str, audit: AuditLog | None = None) -> DataFrame:
    """Land the body of every successful answer under a fresh file name in
    ``landing`` and audit one run per answer; returns one outcome per answer
    with its landed file name.

    The answers are written down first, so that a live feed is asked once and
    the recorded outcome and the landed body come from the same answer. Runs
    are opened before anything lands and closed afterwards. The file names
    rise with ``response_id``.
    """
    audit = audit or AuditLog(wh)
    started = audit.clock()
    answers = materialize(responses, "answers")
    name = F.format_string("fetch_%019d_%s.csv", F.col("response_id"), F.lit(uuid.uuid4().hex[:12]))
    outcomes = fetch_outcomes(answers).withColumn("file_name", F.when(F.col("landed"), name))
    fetches = open_fetches(audit, outcomes, started)
    bodies = succeeded(answers).select("response_id", "body").join(
        fetches.where("landed").select("response_id", "file_name"), "response_id"
    )
    land_bodies(bodies, landing).count()
    close_fetches(audit, fetches)
    return fetches.drop("_event", "load_id")
