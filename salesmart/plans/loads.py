"""Warehouse jobs over a data folder.

Each function takes ``(spark, data_dir)``, builds a new, empty warehouse in
a fresh folder under the shared checkpoint folder, runs the loads it needs
over the folder's landed lines and manifest, and returns a DataFrame read
from the stored tables.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.audit import AuditLog, load_history
from salesmart.plans import ingest
from salesmart.plans.ingest import NDS_LOOKUPS, ingest_landing_files, judge_batch, quarantine_rejected
from salesmart.plans.inputs import fetch_responses, landing_manifest, load_events, raw_lines, read_input
from salesmart.plans.nightly import nightly_load
from salesmart.plans.transfer import (
    DDS_DIMENSIONS, denormalize_sales, incremental_transfer, resolve_star_keys, sales_with_flags,
    star_view,
)
from salesmart.operators.keys import max_id, run_concurrently
from salesmart.schemas import ENTITIES, TABLES
from salesmart.session import materialize, scratch_dir
from salesmart.sources.http import fetch_outcomes
from salesmart.sources.tables import Warehouse


def new_warehouse(spark: SparkSession, purpose: str = "warehouse") -> Warehouse:
    """An empty warehouse in a fresh folder under the shared checkpoint folder
    (tables that were never written read as empty)."""
    return Warehouse(spark, scratch_dir(spark, purpose))


def landed_before(files: DataFrame, cutoff: dt.date) -> DataFrame:
    return files.where(F.col("landed_at") < F.lit(dt.datetime.combine(cutoff, dt.time())))


def landed_from(files: DataFrame, cutoff: dt.date) -> DataFrame:
    return files.where(F.col("landed_at") >= F.lit(dt.datetime.combine(cutoff, dt.time())))


def ingested_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """A warehouse after one ingest of every landed file."""
    wh = new_warehouse(spark)
    ingest_landing_files(wh, raw_lines(spark, data_dir), landing_manifest(spark, data_dir))
    return wh


def loaded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """A warehouse after one nightly load (ingest, then transfer) of every file."""
    wh = new_warehouse(spark)
    nightly_load(wh, raw_lines(spark, data_dir), landing_manifest(spark, data_dir))
    return wh


# --- normalized store -----------------------------------------------------


def normalized_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Sales table after ingesting every landed file."""
    return ingested_warehouse(spark, data_dir).table("Sales")


def lookup_members(wh: Warehouse, layer: str = "nds") -> DataFrame:
    """Every member of the five lookups (or label dimensions) as
    ``(entity, member, id)``: the entity name for lookups, the dimension's
    table name for dimensions; a customer member is ``type|gender``."""
    parts = []
    for entity, nds, dds, id_col, _row, key_cols in ENTITIES:
        t = wh.table(nds if layer == "nds" else dds)
        parts.append(t.select(
            F.lit(entity if layer == "nds" else dds).alias("entity"), F.concat_ws("|", *[F.col(k) for k in key_cols]).alias("member"),
            F.col(id_col).alias("id"),
        ))
    return reduce(DataFrame.unionByName, parts)


def nds_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of the five normalized lookups after ingesting every file."""
    return lookup_members(ingested_warehouse(spark, data_dir)).withColumnRenamed("entity", "lookup")


def stored_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored Sales table back by name, with its declared schema."""
    return ingested_warehouse(spark, data_dir).table("Sales")


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branch ids after two ingests split at 2019-03-01: ids of the first
    load are kept, members of the second are numbered above them."""
    wh = new_warehouse(spark)
    lines, files = raw_lines(spark, data_dir), landing_manifest(spark, data_dir)
    audit = AuditLog(wh)
    cutoff = dt.date(2019, 3, 1)
    ingest_landing_files(wh, lines, landed_before(files, cutoff), audit)
    ingest_landing_files(wh, lines, files, audit)
    return wh.table("Branch").select("branch_name", "branch_id")


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices stored by an early ingest (files landed before 2019-03-15)
    and by a later one over the remaining files; a stored invoice keeps
    every value. Sale ids rise from load to load, so the first load's
    largest id separates the two origins."""
    wh = new_warehouse(spark)
    lines, files = raw_lines(spark, data_dir), landing_manifest(spark, data_dir)
    audit = AuditLog(wh)
    ingest_landing_files(wh, lines, landed_before(files, dt.date(2019, 3, 15)), audit)
    boundary = max_id(wh.table("Sales"), "sale_id")
    ingest_landing_files(wh, lines, files, audit)
    return wh.table("Sales").select(
        "invoice_id",
        F.when(F.col("sale_id") <= boundary, "early").otherwise("late").alias("origin"),
        "total",
    )


def default_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfer flags after ingest and transfer of the files landed before
    2019-03-15, then an ingest of the later files."""
    wh = flags_warehouse(spark, data_dir)
    return sales_with_flags(wh).select("invoice_id", "is_transferred")


def flags_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    wh = new_warehouse(spark)
    lines, files = raw_lines(spark, data_dir), landing_manifest(spark, data_dir)
    audit = AuditLog(wh)
    cutoff = dt.date(2019, 3, 15)
    ingest_landing_files(wh, lines, landed_before(files, cutoff), audit)
    incremental_transfer(wh, audit)
    ingest_landing_files(wh, lines, files, audit)
    return wh


def load_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: rows read, rows left after cleaning and invoices the
    ingest stored from it (0 for rejected files). Read and cleaned counts
    come from the ingest's own per-file report, so the cleaning runs once."""
    files = landing_manifest(spark, data_dir)
    wh = new_warehouse(spark)
    report = ingest_landing_files(wh, raw_lines(spark, data_dir), files).files
    stored = wh.table("processed_files").select("file_name", "rows_new")
    return (
        files.select("file_name")
        .join(report.select("file_name", F.col("rows").alias("rows_read"), F.col("clean_rows").alias("rows_clean")),
              "file_name", "left")
        .join(stored, "file_name", "left")
        .select("file_name", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows_read", "rows_clean", "rows_new")])
    )


def file_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: its rows, cleaned rows and rule violations, and
    whether a load may take it. The failing cells of rejected files go to the
    quarantine; nothing is loaded."""
    wh = new_warehouse(spark)
    dedup, report = judge_batch(raw_lines(spark, data_dir), landing_manifest(spark, data_dir))
    report = materialize(report, "file-report")
    quarantine_rejected(wh, dedup, report)
    return report.drop("landed_at")


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why files stay out: the failing cells of each rejected file and rule.
    Each landing day has a run of its own, which also tries the files rejected
    so far; the quarantine keeps their cells once. A run reads the lines of its
    day and of those files only."""
    wh = new_warehouse(spark)
    files = landing_manifest(spark, data_dir)
    day_of_file = files.select(F.col("file_name").alias("feed_file"), F.to_date("landed_at").alias("day"))
    landed = materialize(raw_lines(spark, data_dir).join(day_of_file, "feed_file"), "by-day", by="day")
    audit, rejected = AuditLog(wh), landed.drop("day").limit(0)
    for (day,) in day_of_file.select("day").distinct().orderBy("day").collect():
        lines = landed.where(F.col("day") == F.lit(day)).drop("day").unionByName(rejected)
        judged = ingest_landing_files(wh, lines, landed_before(files, day + dt.timedelta(days=1)), audit).files
        again = judged.where(~F.col("accepted")).select(F.col("file_name").alias("feed_file"))
        rejected = materialize(lines.join(again, "feed_file", "left_semi"), "rejected-lines")
    loaded = wh.table("processed_files").select(F.col("file_name").alias("feed_file"), "landed_at")
    kept = wh.table("quarantine").join(loaded, ["feed_file", "landed_at"], "left_anti")
    cell = F.struct("line_no", "column_name", "value")
    return kept.groupBy(F.col("feed_file").alias("file_name"), "rule", "landed_at").agg(
        F.countDistinct("line_no").alias("failing_rows"), F.count(F.lit(1)).alias("failing_cells"),
        F.sort_array(F.collect_list(cell)).alias("cells"),
    )


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that came for a stored invoice with other values, and what they
    would have changed."""
    return ingest.ignored_corrections(raw_lines(spark, data_dir), landing_manifest(spark, data_dir))


def feed_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: requests and files, how many failed, and the rows asked for,
    read, left after cleaning and stored. Requests and files are added up
    apart, so neither multiplies the other."""
    files = landing_manifest(spark, data_dir)
    wh = new_warehouse(spark)
    report = ingest_landing_files(wh, raw_lines(spark, data_dir), files).files
    stored = wh.table("processed_files").select("file_name", "rows_new")
    per_file = files.select("file_name", "source_id", "requested_rows").join(
        report.drop("landed_at"), "file_name").join(stored, "file_name", "left")
    delivered = per_file.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("files"), F.count_if(~F.col("accepted")).alias("rejected_files"),
        F.sum("requested_rows").alias("requested_rows"), F.sum("rows").alias("rows_read"),
        F.sum("clean_rows").alias("rows_clean"), F.sum("rows_new").alias("rows_new"),
    )
    answers = fetch_responses(spark, data_dir)
    asked = answers.select("response_id", "source_id").join(fetch_outcomes(answers), "response_id").groupBy(
        "source_id").agg(F.count(F.lit(1)).alias("requests"), F.count_if(~F.col("landed")).alias("failed_requests"))
    counts = ["requests", "failed_requests", "files", "rejected_files", "requested_rows", "rows_read", "rows_clean", "rows_new"]
    return (
        read_input(spark, data_dir, "feed_sources").select("source_id", "source_name", "active")
        .join(asked, "source_id", "left").join(delivered, "source_id", "left")
        .select("source_id", "source_name", "active", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])
    )


def table_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """An empty Sales table, then one append per landing day of the rows
    the ingest stores from that day's files, in landing order; read back."""
    source, target = new_warehouse(spark), new_warehouse(spark, "sink")
    files = landing_manifest(spark, data_dir)
    stored = ingest_landing_files(source, raw_lines(spark, data_dir), files).stored
    day_of_file = files.select("file_name", F.to_date("landed_at").alias("day"))
    chosen = materialize(source.table("Sales").join(stored, "invoice_id").join(day_of_file, "file_name"), "by-day", by="day")
    target.create_tables(["Sales"])
    for (day,) in chosen.select("day").distinct().orderBy("day").collect():
        target.append("Sales", chosen.where(F.col("day") == F.lit(day)).select(*TABLES["Sales"].columns))
    return target.table("Sales")


# --- star schema ------------------------------------------------------------


def transferred_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """The star after ingest and one incremental transfer, joined back to
    its dimensions: one row per invoice."""
    wh = ingested_warehouse(spark, data_dir)
    incremental_transfer(wh)
    return star_view(wh)


def nightly_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """The star after one nightly load of every landed file."""
    return star_view(loaded_warehouse(spark, data_dir))


def branch_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and summed stored total per branch, read from the star."""
    wh = loaded_warehouse(spark, data_dir)
    facts = wh.table("fact_sales")
    return (
        facts.join(wh.table("dim_branch"), "branch_id")
        .groupBy("branch_name")
        .agg(F.count(F.lit(1)).alias("sales"), F.sum("total").cast("decimal(20,2)").alias("total"))
    )


def branch_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and revenue of each branch per day of sale, read from the star;
    a sale that arrives late counts on the day it was made."""
    wh = loaded_warehouse(spark, data_dir)
    return (
        wh.table("fact_sales").join(wh.table("dim_branch"), "branch_id").join(wh.table("dim_date"), "date_id")
        .groupBy("branch_name", F.col("date").alias("business_day"))
        .agg(F.count(F.lit(1)).alias("sales"), F.sum("total").cast("decimal(20,2)").alias("revenue"))
    )


def dds_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of the five label dimensions after the transfer."""
    return lookup_members(loaded_warehouse(spark, data_dir), "dds").withColumnRenamed("entity", "dimension")


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date dimension after the transfer."""
    return loaded_warehouse(spark, data_dir).table("dim_date")


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The time dimension after the transfer."""
    return loaded_warehouse(spark, data_dir).table("dim_time")


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table after the transfer."""
    return loaded_warehouse(spark, data_dir).table("fact_sales")


def resolve_dds_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven star keys of the rows a transfer extracts, resolved in the
    dimensions that transfer wrote."""
    wh = ingested_warehouse(spark, data_dir)
    pending = materialize(denormalize_sales(sales_with_flags(wh), wh.tables(NDS_LOOKUPS)), "pending")
    incremental_transfer(wh)
    keyed = resolve_star_keys(pending.drop("branch_id", "city_id", "customer_id", "product_line_id", "payment_id"),
                              wh.tables(DDS_DIMENSIONS))
    return keyed.select("invoice_id", "branch_id", "city_id", "customer_id", "product_line_id",
                        "payment_id", "date_id", "time_id")


def parallel_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The logged runs, audited anew by load stages that all write at once.

    Each stage has its own log, opened before any other has written. Returns
    the history of the new log with each run's former id.
    """
    wh, events = new_warehouse(spark, "parallel-audit"), load_events(spark, data_dir)
    stage_of = load_history(events).select("load_id", F.struct("dag_id", "task_id").alias("_stage"))
    staged = materialize(events.join(stage_of, "load_id"), "staged-events")
    stages = [r._stage for r in staged.select("_stage").distinct().collect()]  # a few, as the pipelines have
    logs = [AuditLog(wh) for _ in stages]
    for log in logs:
        log.reserve_load_ids(0)
    copied = {}

    def write(log: AuditLog, rows: DataFrame) -> None:
        copied[log.writer] = log.copy_runs(rows)

    parts = [staged.where((F.col("_stage.dag_id") == s.dag_id) & (F.col("_stage.task_id") == s.task_id)).drop("_stage") for s in stages]
    run_concurrently([lambda log=log, rows=rows: write(log, rows) for log, rows in zip(logs, parts)])
    history = load_history(wh.table("load_events"))
    if not copied:
        return history.select(F.col("load_id").alias("logged_load_id"), *history.columns)
    ids = reduce(DataFrame.unionByName, copied.values())
    return ids.join(history, "load_id").select("logged_load_id", *history.columns)
