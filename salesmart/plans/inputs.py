"""Readers for the raw input tables of a data folder.

A data folder holds one Parquet file per table: ``sales_feed`` (landed
lines), ``feed_files`` (landing manifest), ``feed_sources``,
``fetch_responses`` and ``load_events``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.schemas import DATA_COLUMNS
from salesmart.session import spread


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed sales lines ``(feed_file, line_no, <17 cells>)``.

    Two stored lines with the same file and line number are whole copies of
    one line, so a plain ``distinct`` collapses them: a hash aggregate with
    a map-side partial step, no sort.
    """
    lines = spread(read_input(spark, data_dir, "sales_feed")).select("feed_file", "line_no", *DATA_COLUMNS)
    return lines.distinct()


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed sales lines as stored, copies included.

    For jobs that collapse lines per file by their cells anyway (cleaning,
    loads, file verdicts): a copy shares its file, line number and cells with
    the line it copies, so it changes none of their results, and skipping
    ``landed_lines``'s ``distinct`` saves a full shuffle of the feed.
    """
    return spread(read_input(spark, data_dir, "sales_feed")).select("feed_file", "line_no", *DATA_COLUMNS)


def landing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per landed file: name, feed, landing time, header and size."""
    return read_input(spark, data_dir, "feed_files")


def load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "load_events")


def fetch_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "fetch_responses")
