"""Incremental transfer from the normalized store to the star schema (DDS).

Pending sales (flag false, every lookup id resolving) are extracted once
and written to the shared checkpoint folder; unseen members go into the seven dimensions, invoices not
yet in ``fact_sales`` are inserted with their seven keys, and only then are
the extracted invoices marked transferred. Parquet has no UPDATE, so the
mark is an append to the ``transferred`` ledger and ``Sales.is_transferred``
is read through it. Sales and marks are kept by the ingest run that stored the
sale; once all sales of a run are marked, it is closed and later transfers
don't read its folders. A stop between the fact write and the mark is repaired
by the next run: the facts are skipped by key and the marks are written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import date_parts, time_parts, weekday_name
from salesmart.operators.audit import AuditLog, LoadRun
from salesmart.operators.keys import (
    insert_if_absent, mark_transferred, max_id, max_ids, members_of, new_members, resolve_ids,
    run_concurrently, stacked_members, with_dense_ids, with_sequence_ids,
)
from salesmart.schemas import ENTITIES, STAR_COLUMNS, TABLES
from salesmart.session import materialize
from salesmart.sources.tables import Warehouse

TRANSFER_STAGE = ("transfer_star", "process_data")

NDS_LOOKUPS = [e[1] for e in ENTITIES]
DDS_DIMENSIONS = [e[2] for e in ENTITIES] + ["dim_date", "dim_time"]
SALES_COLUMNS = TABLES["Sales"].columns
LABELS = ["branch_name", "city_name", "customer_type", "gender", "product_line_name", "payment_type"]


@dataclass
class TransferReport:
    load_id: int
    extracted: int
    new_facts: int


def sales_with_flags(wh: Warehouse) -> DataFrame:
    """The Sales table as seen through the transfer ledger."""
    return mark_transferred(wh.table("Sales"), wh.table("transferred"))


def pending_sales(sales: DataFrame) -> DataFrame:
    """Sales not yet moved; a null flag is not pending."""
    return sales.where(F.col("is_transferred") == F.lit(False))


def denormalize_sales(sales: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Pending sales inner-joined to their five lookups by id; a sale with an
    unresolved id drops out (and stays pending)."""
    out = pending_sales(sales)
    for _entity, nds, _dds, id_col, _row, key_cols in ENTITIES:
        out = out.join(lookups[nds].select(id_col, *key_cols), id_col, "inner")
    return out.select(*SALES_COLUMNS, *LABELS, *[c for c in ("load",) if c in sales.columns])


def date_members(dates: DataFrame) -> DataFrame:
    parts = date_parts(F.col("date"))
    return dates.select("date", *[v.alias(k) for k, v in parts.items()], weekday_name(F.col("date")).alias("day_of_week"))


def time_members(times: DataFrame) -> DataFrame:
    parts = time_parts(F.col("time"))
    return times.select("time", *[v.alias(k) for k, v in parts.items()])


def add_dimension_members(wh: Warehouse, extracted: DataFrame) -> None:
    """Append members of the extracted sales missing from the seven
    dimensions; all members are found in one pass over the batch."""
    label_dims = [(e[2], e[5], e[3]) for e in ENTITIES]
    calendar_dims = [("dim_date", ("date",), "date_id"), ("dim_time", ("time",), "time_id")]
    every = label_dims + calendar_dims
    stacked = materialize(stacked_members(extracted, [(d, k) for d, k, _i in every]), "members")
    stored = {d: wh.table(d) for d, _k, _i in every}
    tops = max_ids({d: (stored[d], i) for d, _k, i in every})
    builders = {"dim_date": date_members, "dim_time": time_members}

    def add(dim: str, key_cols: tuple[str, ...], id_col: str):
        fresh = new_members(members_of(stacked, dim, key_cols, {"date": "date"}), stored[dim], key_cols)
        rows = builders[dim](fresh) if dim in builders else fresh
        numbered = wh.conform(dim, with_dense_ids(rows, id_col, list(key_cols), tops[dim]))
        return lambda: wh.append(dim, numbered)

    run_concurrently([add(d, k, i) for d, k, i in every])


def resolve_star_keys(rows: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The seven star keys of extracted rows by exact natural-key match; no
    match gives a null key."""
    out = resolve_ids(rows, dims, dims=True)
    for dim, key, id_col in [("dim_date", "date", "date_id"), ("dim_time", "time", "time_id")]:
        one = dims[dim].groupBy(key).agg(F.min(id_col).alias(id_col))
        out = out.join(one, key, "left")
    return out


def load_star(wh: Warehouse, extracted: DataFrame) -> int:
    """Write dimensions, then the facts of extracted invoices not yet stored."""
    add_dimension_members(wh, extracted)
    facts = wh.table("fact_sales")
    nds_ids = ["sale_id", "is_transferred"] + [e[3] for e in ENTITIES]
    fresh = insert_if_absent(extracted.drop(*nds_ids), facts, ["invoice_id"])
    keyed = resolve_star_keys(fresh, wh.tables(DDS_DIMENSIONS))
    cols = [c for c in TABLES["fact_sales"].columns if c != "sale_id"]
    numbered = with_sequence_ids(keyed.select(*cols), "sale_id", max_id(facts, "sale_id"))
    wh.append("fact_sales", numbered)
    return numbered.count()


def open_sales(wh: Warehouse) -> DataFrame:
    """Sales of the loads that are not closed, with their flags and ``load``."""
    return mark_transferred(wh.open_rows("Sales"), wh.open_rows("transferred"))


def extract_pending(wh: Warehouse) -> DataFrame:
    """Pending, fully resolvable sales with their labels, materialized once."""
    return materialize(denormalize_sales(open_sales(wh), wh.tables(NDS_LOOKUPS)), "extracted")


def record_marks(wh: Warehouse, extracted: DataFrame, run: LoadRun) -> None:
    wh.append("transferred", extracted.select("invoice_id", F.lit(run.load_id).alias("load_id"), "load"))


def close_loads(wh: Warehouse) -> None:
    """Close the ingest runs that have ended and have no pending sale left.
    A sale without a lookup member keeps its run open."""
    ended = wh.table("processed_files").select(F.col("load_id").alias("load")).distinct()
    pending = F.count_if(F.col("is_transferred") == F.lit(False))
    done = open_sales(wh).groupBy("load").agg(pending.alias("pending")).where("pending = 0").select("load")
    wh.append("closed_loads", materialize(done.join(ended, "load", "left_semi").coalesce(1), "closed"))


def incremental_transfer(wh: Warehouse, audit: AuditLog | None = None) -> TransferReport:
    """Move pending sales into the star and mark them; an empty batch
    succeeds with row count 0. The audited row count is the rows extracted."""
    audit = audit or AuditLog(wh)
    with audit.open(*TRANSFER_STAGE, message="transferring pending sales") as run:
        extracted = extract_pending(wh)
        n = extracted.count()
        new_facts = 0
        if n:
            new_facts = load_star(wh, extracted)
            record_marks(wh, extracted, run)
            close_loads(wh)
        run.succeed(n)
    return TransferReport(run.load_id, n, new_facts)


def star_rows(facts: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Facts joined back to their dimensions: labels, date, time, measures."""
    out = facts
    for _entity, _nds, dds, id_col, _row, key_cols in ENTITIES:
        out = out.join(dims[dds].select(id_col, *key_cols), id_col, "left")
    out = out.join(dims["dim_date"].select("date_id", "date"), "date_id", "left")
    out = out.join(dims["dim_time"].select("time_id", "time"), "time_id", "left")
    return out.select(*STAR_COLUMNS)


def star_view(wh: Warehouse) -> DataFrame:
    return star_rows(wh.table("fact_sales"), wh.tables(DDS_DIMENSIONS))


def nds_labelled(wh: Warehouse) -> DataFrame:
    """Stored normalized sales joined to their lookups, in the star's shape."""
    out = wh.table("Sales")
    for _entity, nds, _dds, id_col, _row, key_cols in ENTITIES:
        out = out.join(wh.table(nds).select(id_col, *key_cols), id_col, "left")
    return out.select(*STAR_COLUMNS)
