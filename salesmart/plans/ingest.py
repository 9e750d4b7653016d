"""Load landed sales files into the normalized store (NDS).

For the files not yet processed: clean each file, judge it, and for the
accepted ones add unseen lookup members and insert each invoice not yet
stored from its earliest-arriving cleaned line. Files with a rule
violation are quarantined and retried on the next run. Everything is
set-based: one run over many files gives the same store as one run per
file in landing order, because the earliest arrival of an invoice wins
either way.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.audit import AuditLog
from salesmart.operators.clean import ROW_ID, drop_incomplete, first_lines, stored_columns
from salesmart.operators.keys import (
    first_row_per_key, insert_if_absent, max_id, max_ids, members_of, new_members, resolve_ids,
    run_concurrently, stacked_members, with_dense_ids, with_sequence_ids,
)
from salesmart.operators.quality import failing_cells, file_line_counts
from salesmart.schemas import DATA_COLUMNS, ENTITIES, TABLES
from salesmart.session import materialize
from salesmart.sources.landing import FILE_IDENTITY
from salesmart.sources.tables import Warehouse

INGEST_STAGE = ("ingest_landing", "process_data")

NDS_LOOKUPS = [e[1] for e in ENTITIES]


@dataclass
class IngestReport:
    load_id: int
    files: DataFrame  # one row per file considered: rows, clean_rows, violations, accepted
    rows_clean: int
    new_sales: int
    stored: DataFrame  # each new invoice with the file whose line was stored


def pending_files(wh: Warehouse, files: DataFrame) -> DataFrame:
    """Landed files not yet recorded in the processed-files ledger. New
    content under a known name has another size or landing time, and is
    pending again."""
    done = wh.table("processed_files").select(*[F.col(c).alias(f"_{c}") for c in FILE_IDENTITY])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in FILE_IDENTITY if c in files.columns and c != "file_name"]
    return files.join(done, [F.col("file_name") == F.col("_file_name"), *same], "left_anti")


def judge_batch(lines: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicated lines of the batch in stored types with their ``failing``
    cells as text, and the per-file report. The lines are written once to the
    shared checkpoint folder: every later step of the load reads them, and a
    lost executor never replays the raw scan."""
    batch = lines.join(files.select(F.col("file_name").alias("feed_file")), "feed_file", "left_semi")
    dedup = materialize(first_lines(drop_incomplete(batch), [*stored_columns(), failing_cells().alias("failing")]), "batch")
    read = file_line_counts(batch)
    judged = dedup.groupBy("feed_file").agg(
        F.count(F.lit(1)).alias("clean_rows"), F.sum(F.size("failing")).alias("violations")
    )
    report = (
        files.select("file_name", "landed_at")
        .join(read.withColumnRenamed("feed_file", "file_name"), "file_name", "left")
        .join(judged.withColumnRenamed("feed_file", "file_name"), "file_name", "left")
        .select(
            "file_name", "landed_at",
            F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
            F.coalesce("clean_rows", F.lit(0)).cast("long").alias("clean_rows"),
            F.coalesce("violations", F.lit(0)).cast("long").alias("violations"),
        )
        .withColumn("accepted", F.col("violations") == 0)
    )
    return dedup, report


def quarantine_rejected(wh: Warehouse, dedup: DataFrame, report: DataFrame, load_id: int | None = None) -> None:
    """Keep the failing cells of rejected files. Cells that an earlier run
    kept are not added again when a file is retried."""
    rejected = report.where(~F.col("accepted")).select(F.col("file_name").alias("feed_file"), "landed_at")
    cells = dedup.select(*ROW_ID, F.explode("failing").alias("_cell")).select(*ROW_ID, "_cell.*").join(rejected, "feed_file")
    known = wh.table("quarantine").select(*TABLES["quarantine"].key)
    fresh = cells.join(known, list(TABLES["quarantine"].key), "left_anti")
    wh.append("quarantine", fresh.withColumn("load_id", F.lit(load_id).cast("long")))


def add_lookup_members(wh: Warehouse, clean: DataFrame) -> None:
    """Append members of ``clean`` not yet in the five NDS lookups, numbered
    above each lookup's current maximum in natural-key order. All members
    are found in one pass over the batch."""
    stacked = materialize(stacked_members(clean, [(e[1], e[4]) for e in ENTITIES]), "members")
    stored = {e[1]: wh.table(e[1]) for e in ENTITIES}
    tops = max_ids({e[1]: (stored[e[1]], e[3]) for e in ENTITIES})
    def add(nds: str, id_col: str, key_cols: tuple[str, ...]):
        fresh = new_members(members_of(stacked, nds, key_cols), stored[nds], key_cols)
        numbered = wh.conform(nds, with_dense_ids(fresh, id_col, list(key_cols), tops[nds]))
        return lambda: wh.append(nds, numbered)

    run_concurrently([add(e[1], e[3], e[5]) for e in ENTITIES])


def sales_rows(lines: DataFrame, lookups: dict[str, DataFrame], extra: tuple[str, ...] = ()) -> DataFrame:
    """Lines in stored types, with resolved lookup ids and a false transfer
    flag (no ``sale_id`` yet)."""
    keyed = resolve_ids(lines, lookups)
    cols = [c for c in TABLES["Sales"].columns if c not in ("sale_id", "is_transferred")]
    return keyed.select(*cols, F.lit(False).alias("is_transferred"), *extra)


def store_new_sales(wh: Warehouse, clean: DataFrame, files: DataFrame, load_id: int = 0) -> DataFrame:
    """Insert every invoice of ``clean`` not yet stored, from its earliest
    arriving line; stored invoices never change. Returns the new invoices
    with the file each was stored from, ``(invoice_id, file_name)``. Labels
    become ids before the first lines are found, so that less is shuffled."""
    stored = wh.table("Sales")
    top = max_id(stored, "sale_id")
    rows = sales_rows(clean, wh.tables(NDS_LOOKUPS), extra=tuple(ROW_ID))
    first = first_row_per_key(rows, files).drop("line_no")
    if top:  # only sales that are stored already make it worth writing these rows down to read them twice
        first = insert_if_absent(materialize(first, "first-rows"), stored, ["invoice_id"])
    keyed = with_sequence_ids(first, "sale_id", top)
    wh.append("Sales", keyed.drop("feed_file").withColumn("load", F.lit(load_id)))
    return keyed.select("invoice_id", F.col("feed_file").alias("file_name"))


def accepted_lines(dedup: DataFrame, report: DataFrame) -> DataFrame:
    """Cleaned lines of the accepted files of a judged batch, in stored types."""
    accepted = report.where("accepted").select(F.col("file_name").alias("feed_file"))
    return dedup.join(accepted, "feed_file", "left_semi").drop("failing")


def chosen_sales_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The line an ingest into an empty store would keep for each invoice:
    the earliest-arriving cleaned line among accepted files."""
    clean = accepted_lines(*judge_batch(lines, files))
    return first_row_per_key(clean, files).drop("feed_file", "line_no")


def ignored_corrections(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Cleaned lines that arrive for an invoice stored with other values, the
    columns they would change and the difference in total. The load ignores
    them. An invoice may have any number of lines but has one stored row, so
    adaptive execution can split a hot invoice."""
    clean = materialize(accepted_lines(*judge_batch(lines, files)), "accepted-lines")
    others = [c for c in DATA_COLUMNS if c != "invoice_id"]
    stored = first_row_per_key(clean, files).select("invoice_id", *[F.col(c).alias(f"_{c}") for c in others])
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_{c}")), F.lit(c)) for c in others]))
    return clean.join(stored, "invoice_id").select(
        *ROW_ID, "invoice_id", changed.alias("changed"),
        (F.col("total") - F.col("_total")).cast("decimal(11,2)").alias("total_change"),
    ).where(F.size("changed") > 0)


def ingest_landing_files(
    wh: Warehouse, lines: DataFrame, files: DataFrame, audit: AuditLog | None = None
) -> IngestReport:
    """Load the landed files not processed yet into the normalized store.

    ``lines`` holds ``(feed_file, line_no, <17 text cells>)`` bound by header
    name (stored copies of a line are harmless); ``files`` is the landing manifest with ``file_name`` and
    ``landed_at`` (and optionally ``size_bytes``). Write order: lookups,
    Sales, quarantine, then the processed-files ledger, so a stop at any
    point is repaired by simply running again.
    """
    audit = audit or AuditLog(wh)
    with audit.open(*INGEST_STAGE, message="ingesting landed files") as run:
        todo = pending_files(wh, files)
        dedup, report = judge_batch(lines, todo)
        report = materialize(report, "file-report")
        clean = accepted_lines(dedup, report)

        add_lookup_members(wh, clean)
        stored = store_new_sales(wh, clean, todo, run.load_id)
        per_file_new = materialize(
            stored.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows_new")), "new-per-file")
        quarantine_rejected(wh, dedup, report, run.load_id)

        ledger = (
            report.where("accepted")
            .join(per_file_new, "file_name", "left")
            .join(todo.select("file_name", *[c for c in ("size_bytes",) if c in todo.columns]), "file_name", "left")
            .select(
                "file_name",
                (F.col("size_bytes") if "size_bytes" in todo.columns else F.lit(None)).cast("long").alias("size_bytes"),
                "landed_at", F.lit(run.load_id).alias("load_id"), F.col("clean_rows").alias("rows_clean"),
                F.coalesce("rows_new", F.lit(0)).cast("long").alias("rows_new"),
            )
        )
        wh.append("processed_files", ledger)
        rows_clean = int(report.where("accepted").agg(F.sum("clean_rows")).first()[0] or 0)
        new_sales = int(per_file_new.agg(F.sum("rows_new")).first()[0] or 0)
        run.succeed(rows_clean)
    return IngestReport(run.load_id, report, rows_clean, new_sales, stored)
