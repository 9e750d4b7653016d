import datetime as dt
import re
from decimal import Decimal

from pyspark.sql import functions as F

from salesmart.operators.audit import AuditLog, load_history
from salesmart.plans import loads
from salesmart.plans.ingest import ingest_landing_files
from salesmart.plans.nightly import load_landing_folder, nightly_load
from salesmart.plans.transfer import (
    extract_pending, incremental_transfer, load_star, sales_with_flags, star_view,
)
from salesmart.sources.tables import SchemaMismatch, Warehouse
from salesmart.sources.landing import land_bodies
from tests.fixtures import EDGE_LINES, HEADER, lines_df, manifest_df, with_cell


def edge_inputs(spark):
    return lines_df(spark, {"a.csv": EDGE_LINES}), manifest_df(spark, ["a.csv"])


def test_edge_file_through_the_warehouse(spark, scratch):
    wh = Warehouse(spark, scratch)
    lines, files = edge_inputs(spark)
    report = nightly_load(wh, lines, files)
    assert report.ingest.rows_clean == 4
    sales = {r.invoice_id: r for r in wh.table("Sales").collect()}
    assert sorted(sales) == ["001-10-1000", "002-20-2000", "005-50-5000"]
    assert sum(r.total for r in sales.values()) == Decimal("1102.61")
    first = sales["001-10-1000"]
    assert (first.tax_5_percent, first.total, first.gross_income) == (Decimal("1.01"), Decimal("21.11"), Decimal("1.01"))
    for name in ["Branch", "City", "Customer", "ProductLine", "Payment"]:
        assert wh.table(name).count() == 3, name
    assert wh.table("dim_date").count() == 3
    for name in ["dim_branch", "dim_city", "dim_customer", "dim_product_line", "dim_payment", "dim_time"]:
        assert wh.table(name).count() == 2, name
    star = {r.invoice_id: r for r in star_view(wh).collect()}
    assert star["002-20-2000"].branch_name == "B"
    days = sorted(r.day_of_week for r in wh.table("dim_date").collect())
    assert days == ["Friday   ", "Monday   ", "Wednesday"]


def test_rerun_changes_nothing_and_transfer_reports_zero(spark, scratch):
    wh = Warehouse(spark, scratch)
    lines, files = edge_inputs(spark)
    nightly_load(wh, lines, files)
    again = nightly_load(wh, lines, files)
    assert again.transfer.extracted == 0
    assert wh.table("Sales").count() == 3 and wh.table("fact_sales").count() == 3
    history = {r.load_id: r for r in load_history(wh.table("load_events")).collect()}
    assert history[again.transfer.load_id].row_count == 0
    assert all(r.status == "success" for r in history.values())


def test_two_batches_equal_one_and_ids_stay(spark, scratch):
    early = [EDGE_LINES[0], EDGE_LINES[2]]
    late = [EDGE_LINES[3], EDGE_LINES[6], with_cell(EDGE_LINES[6], "invoice_id", "006-60-6000")]
    lines = lines_df(spark, {"e.csv": early, "l.csv": late})
    files = manifest_df(spark, ["e.csv", "l.csv"])
    split = Warehouse(spark, scratch + "/split")
    audit = AuditLog(split)
    nightly_load(split, lines, files.where(F.col("file_name") == "e.csv"), audit)
    before = {r.branch_name: r.branch_id for r in split.table("Branch").collect()}
    nightly_load(split, lines, files, audit)
    after = {r.branch_name: r.branch_id for r in split.table("Branch").collect()}
    assert all(after[k] == v for k, v in before.items())
    whole = Warehouse(spark, scratch + "/whole")
    nightly_load(whole, lines, files)
    assert sorted(map(tuple, star_view(split).collect())) == sorted(map(tuple, star_view(whole).collect()))
    ids = [r.sale_id for r in split.table("fact_sales").collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))


def test_stop_before_marks_is_repaired(spark, scratch):
    wh = Warehouse(spark, scratch)
    lines, files = edge_inputs(spark)
    ingest_landing_files(wh, lines, files)
    load_star(wh, extract_pending(wh))
    rerun = incremental_transfer(wh)
    assert rerun.extracted == 3 and rerun.new_facts == 0
    facts = wh.table("fact_sales").groupBy("invoice_id").count().collect()
    assert all(r["count"] == 1 for r in facts) and len(facts) == 3
    assert all(r.is_transferred for r in sales_with_flags(wh).collect())


def test_rejected_file_is_quarantined_and_retried(spark, scratch):
    wh = Warehouse(spark, scratch)
    lines = lines_df(spark, {"ok.csv": EDGE_LINES, "bad.csv": [with_cell(EDGE_LINES[6], "invoice_id", "009-90-9000")
                                                                 .replace(",7.5", ",99.95")]})
    files = manifest_df(spark, ["ok.csv", "bad.csv"])
    first = ingest_landing_files(wh, lines, files)
    assert {r.file_name for r in first.files.where("accepted").collect()} == {"ok.csv"}
    assert wh.table("quarantine").where(F.col("feed_file") == "bad.csv").count() == 1
    second = ingest_landing_files(wh, lines, files)
    assert [r.file_name for r in second.files.collect()] == ["bad.csv"]
    assert [(r.column_name, r.rule, r.value) for r in wh.table("quarantine").collect()] == [("rating", "type_range", "99.95")]
    assert "009-90-9000" not in {r.invoice_id for r in wh.table("Sales").collect()}


def test_a_daily_run_reads_its_day_and_the_rejected_files(spark, scratch, monkeypatch):
    bad = with_cell(EDGE_LINES[6], "rating", "99.95")
    lines_df(spark, {"a.csv": EDGE_LINES, "b.csv": [bad], "c.csv": EDGE_LINES}).write.parquet(f"{scratch}/sales_feed.parquet")
    manifest_df(spark, ["a.csv", "b.csv", "c.csv"]).write.parquet(f"{scratch}/feed_files.parquet")
    read = []

    def ingest(wh, lines, *rest):
        read.append({r.feed_file for r in lines.select("feed_file").distinct().collect()})
        return ingest_landing_files(wh, lines, *rest)

    monkeypatch.setattr(loads, "ingest_landing_files", ingest)
    found = [(r.file_name, r.rule, r.failing_cells, r.cells[0].value) for r in loads.quarantine_report(spark, scratch).collect()]
    assert found == [("b.csv", "type_range", 1, "99.95")]
    assert read == [{"a.csv"}, {"b.csv"}, {"b.csv", "c.csv"}]


def test_append_binds_by_name_and_rejects_other_columns(spark, scratch):
    wh = Warehouse(spark, scratch)
    row = spark.createDataFrame([(1, "x")], "branch_id long, branch_name string")
    wh.append("Branch", row.select("branch_name", "branch_id"))
    assert [tuple(r) for r in wh.table("Branch").collect()] == [(1, "x")]
    try:
        wh.append("Branch", row.withColumn("extra", F.lit(1)))
        raise AssertionError("an extra column must fail")
    except SchemaMismatch:
        pass
    assert wh.table("Branch").count() == 1


def test_audit_fold(spark):
    # Made-up audit events: a failed run stored twice, a run without an end
    # and a status without a start.
    t0 = dt.datetime(2019, 2, 2, 2, 0)
    rows = [
        (1, 10, "start", t0, "d", "t", "in_progress", None, None),
        (2, 10, "end", t0 + dt.timedelta(minutes=1), "d", "t", "failed", "boom", None),
        (2, 10, "end", t0 + dt.timedelta(minutes=1), "d", "t", "failed", "boom", None),
        (3, 11, "start", t0, "d", "t", "in_progress", None, None),
        (4, 12, "status", t0, "d", "t", "processing", None, None),
    ]
    events = spark.createDataFrame(rows, "event_id long, load_id long, kind string, event_time timestamp_ntz, dag_id string, task_id string, status string, message string, row_count int")
    h = {r.load_id: r for r in load_history(events).collect()}
    assert (h[10].status, h[10].error_message, h[10].row_count) == ("failed", "boom", None)
    assert (h[11].status, h[11].end_time) == ("in_progress", None)
    assert h[12].start_time is None


def test_new_content_under_a_known_name_is_loaded(spark, scratch):
    wh = Warehouse(spark, scratch)
    bad = with_cell(EDGE_LINES[6], "invoice_id", "009-90-9000").replace(",7.5", ",99.95")
    nightly_load(wh, lines_df(spark, {"a.csv": [EDGE_LINES[0], bad]}), manifest_df(spark, ["a.csv"]))
    assert wh.table("fact_sales").count() == 0
    again = manifest_df(spark, ["a.csv"], dt.datetime(2019, 5, 9))
    report = nightly_load(wh, lines_df(spark, {"a.csv": [EDGE_LINES[0]]}), again)
    assert [tuple(r) for r in report.ingest.stored.collect()] == [("001-10-1000", "a.csv")]
    assert wh.table("fact_sales").count() == 1


def test_sql_over_sales_sees_the_true_flags(spark, scratch):
    wh = Warehouse(spark, scratch)
    nightly_load(wh, *edge_inputs(spark))
    assert wh.query("SELECT count(*) FROM Sales WHERE NOT is_transferred").first()[0] == 0
    assert wh.query("SELECT count(*) FROM Sales WHERE is_transferred").first()[0] == 3


def test_missing_tables_are_created_and_others_kept(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.append("Branch", spark.createDataFrame([(1, "x")], "branch_id long, branch_name string"))
    created = wh.create_tables()
    assert "Branch" not in created and "fact_sales" in created and wh.create_tables() == []
    assert wh.table("Branch").count() == 1 and wh.table("fact_sales").count() == 0


def test_a_folder_load_opens_only_new_files(spark, scratch):
    wh, folder = Warehouse(spark, scratch + "/wh"), scratch + "/landing"

    def land(name, line):
        land_bodies(spark.createDataFrame([(name, HEADER + "\n" + line + "\n")], "file_name string, body string"), folder).count()

    land("a.csv", EDGE_LINES[0])
    assert load_landing_folder(wh, folder).ingest.new_sales == 1
    land("b.csv", EDGE_LINES[6])
    second = load_landing_folder(wh, folder).ingest
    assert [r.file_name for r in second.files.collect()] == ["b.csv"] and second.new_sales == 1
    assert load_landing_folder(wh, folder).ingest.new_sales == 0


def test_a_transfer_reads_only_loads_with_pending_sales(spark, scratch):
    wh = Warehouse(spark, scratch + "/by-load")
    names = [f"f{i}.csv" for i in range(4)]
    line = lambda i, branch: EDGE_LINES[0].replace("001-10-1000,A", f"00{i}-10-1000,{branch}")
    lines = lines_df(spark, {n: [line(i, "LOST" if i == 1 else "A")] for i, n in enumerate(names)})
    files = manifest_df(spark, names)
    for n in names[:3]:
        ingest_landing_files(wh, lines, files.where(F.col("file_name") == n))
    branch = wh.table("Branch").where("branch_name = 'LOST'").collect()
    complete = wh.tables
    wh.tables = lambda found: {n: t.where("branch_name != 'LOST'") if n == "Branch" else t for n, t in complete(found).items()}
    assert branch and incremental_transfer(wh).extracted == 2  # the sale of the lost branch stays, and so does its load
    ingest_landing_files(wh, lines, files)
    held = wh.open_rows("Sales")
    assert {r.invoice_id for r in held.collect()} == {"001-10-1000", "003-10-1000"}
    assert re.search(r"PartitionFilters: \[[^\]]*NOT", held._jdf.queryExecution().executedPlan().toString())
    wh.tables = complete
    assert incremental_transfer(wh).extracted == 2 and incremental_transfer(wh).extracted == 0
    assert star_view(wh).count() == 4 and wh.open_rows("Sales").count() == 0 and wh.table("Sales").count() == 4
