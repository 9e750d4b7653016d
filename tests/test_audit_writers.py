"""Several writers of one audit log."""

import os

from pyspark.sql import functions as F

from salesmart.operators.audit import AuditLog, load_history
from salesmart.plans.inputs import load_events
from salesmart.plans.loads import parallel_runs
from salesmart.sources.tables import Warehouse


def test_logs_opened_together_draw_different_ids(spark, scratch):
    wh = Warehouse(spark, scratch)
    logs = [AuditLog(wh), AuditLog(wh)]
    for log in logs:
        log.reserve_load_ids(0)
    runs = [log.open("dag", f"task{i}") for i, log in enumerate(logs)]
    runs[0].succeed(3)
    runs[1].fail("made up for the test")
    with AuditLog(wh).open("dag", "later"):
        pass
    found = {r.task_id: r for r in load_history(wh.table("load_events")).collect()}
    assert {t: r.status for t, r in found.items()} == {"task0": "success", "task1": "failed", "later": "success"}
    assert found["task0"].load_id < found["task1"].load_id < found["later"].load_id
    assert wh.table("load_events").agg(F.count_distinct("event_id") == F.count("event_id")).first()[0]


def test_parallel_stages_keep_every_run(spark, data_root):
    for folder in ("sf0.001", "odd"):
        path = os.path.join(data_root, folder)
        found = parallel_runs(spark, path).cache()
        want = load_history(load_events(spark, path))
        assert found.select("load_id").distinct().count() == found.count()
        same = found.drop("load_id").withColumnRenamed("logged_load_id", "load_id")
        assert sorted(map(str, same.select(*want.columns).collect())) == sorted(map(str, want.collect()))
