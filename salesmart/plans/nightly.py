"""The nightly load: newly landed files -> normalized store -> star schema.

Each stage is its own audited run. Both stages are idempotent, so a stop
after any write is repaired by running the whole load again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from salesmart.operators.audit import AuditLog
from salesmart.plans.ingest import IngestReport, ingest_landing_files, pending_files
from salesmart.plans.transfer import TransferReport, incremental_transfer
from salesmart.session import materialize
from salesmart.sources.csv import read_landing_folder
from salesmart.sources.landing import list_landing
from salesmart.sources.tables import Warehouse


@dataclass
class NightlyReport:
    ingest: IngestReport
    transfer: TransferReport


def nightly_load(wh: Warehouse, lines: DataFrame, files: DataFrame, audit: AuditLog | None = None) -> NightlyReport:
    """Ingest the files not processed yet, then transfer pending sales."""
    audit = audit or AuditLog(wh)
    ingest = ingest_landing_files(wh, lines, files, audit)
    transfer = incremental_transfer(wh, audit)
    return NightlyReport(ingest, transfer)


def load_files(wh: Warehouse, folder: str, files: DataFrame, audit: AuditLog | None = None) -> NightlyReport:
    """The nightly load of those listed files of a landing folder that are not
    processed yet. Only these are opened; their paths pass through the driver."""
    new = materialize(pending_files(wh, files), "new-files")
    lines = read_landing_folder(wh.spark, folder, [r.path for r in new.select("path").collect()])
    return nightly_load(wh, materialize(lines, "new-lines"), new.drop("path"), audit)


def load_landing_folder(wh: Warehouse, folder: str, audit: AuditLog | None = None) -> NightlyReport:
    """The nightly load of a landing folder."""
    return load_files(wh, folder, list_landing(wh.spark, folder), audit)
