"""Read-only report jobs over a data folder.

Each function takes ``(spark, data_dir)`` and returns a DataFrame; nothing
is written. They cover the exploratory analysis, the cleaning steps, the
scalar functions applied to every distinct cell, the audit-log folds and
the quality checks of landed lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions import (
    derive_cogs, derive_gross_income, derive_margin_pct, derive_tax, derive_total, format_date,
    format_invoice_id, format_time, parse_date, parse_date_flexible, parse_plain_decimal,
    parse_quantity, parse_time,
)
from salesmart.functions.parse import COMPARE_DECIMAL
from salesmart.functions import date_parts as date_part_columns
from salesmart.functions import time_parts as time_part_columns
from salesmart.functions import weekday_name as weekday_column
from salesmart.operators import analysis, audit, clean, keys, quality
from salesmart.plans.inputs import landed_lines, landing_manifest, load_events, raw_lines
from salesmart.schemas import DECIMAL_MEASURES, ENTITIES, FEATURE_COLUMNS, LABEL_COLUMNS
from salesmart.session import materialize

# --- exploratory analysis -------------------------------------------------


def _frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.analysis_frame(landed_lines(spark, data_dir))


def sales_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analysis rows per branch (row counts, not revenue)."""
    return analysis.count_by(_frame(spark, data_dir), "branch")


def sales_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analysis rows per city."""
    return analysis.count_by(_frame(spark, data_dir), "city")


def sales_by_product_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analysis rows per product line."""
    return analysis.count_by(_frame(spark, data_dir), "product_line")


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer codes of the six label columns, in code-point order."""
    return analysis.label_codes(_frame(spark, data_dir))


def _codes(frame: DataFrame) -> DataFrame:
    """The label codes, written down so that Spark knows how small they are
    and broadcasts them, instead of shuffling the frame on its few labels."""
    return materialize(analysis.label_codes(frame), "label-codes")


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(_frame(spark, data_dir).select(*clean.ROW_ID, *FEATURE_COLUMNS), "analysis-points")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson matrix of eight measures and six label codes (196 rows)."""
    frame = materialize(_frame(spark, data_dir), "analysis-frame")
    return analysis.correlation_matrix(frame, _codes(frame))


def kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three k-means segments of the analysis rows."""
    return analysis.kmeans_segments(_points(spark, data_dir)).select("feed_file", "line_no", "cluster")


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """First two principal components of the analysis rows."""
    return analysis.pca_projection(_points(spark, data_dir)).select("feed_file", "line_no", "pc1", "pc2")


def segment_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every analysis row with its label codes, cluster and components."""
    frame = materialize(_frame(spark, data_dir).select(*clean.ROW_ID, *LABEL_COLUMNS, *FEATURE_COLUMNS), "analysis-frame")
    coded = materialize(analysis.encode_labels(frame, _codes(frame)).drop(*LABEL_COLUMNS), "coded-frame")
    segmented = analysis.kmeans_segments(coded)
    projected = analysis.pca_projection(segmented)
    return projected.select(
        "feed_file", "line_no", *[f"{c}_code" for c in LABEL_COLUMNS], "cluster", "pc1", "pc2"
    )


# --- audit log ------------------------------------------------------------


def load_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs opened in the audit log, with stage and start time."""
    return audit.load_start(load_events(spark, data_dir))


def load_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every status change of every run."""
    return audit.load_status(load_events(spark, data_dir))


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One history row per run, folded from its events."""
    return audit.load_history(load_events(spark, data_dir))


def run_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load stage: its runs, how they ended and their median time in seconds."""
    return audit.run_durations(audit.load_history(load_events(spark, data_dir)))


# --- cleaning -------------------------------------------------------------


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines with no missing cell."""
    return clean.drop_incomplete(landed_lines(spark, data_dir))


def strip_header_bom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header names of each landed file with byte-order marks removed."""
    return clean.header_columns(landing_manifest(spark, data_dir))


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse name of every header position of every landed file."""
    return clean.rename_columns(landing_manifest(spark, data_dir))


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, deduplicated and converted sales lines."""
    return clean.clean_sales(raw_lines(spark, data_dir))


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven model features of every cleaned line."""
    return clean.project_features(clean.clean_sales(raw_lines(spark, data_dir)))


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-file repeated lines collapsed to their first line, with counts."""
    return clean.distinct_rows(clean.drop_incomplete(landed_lines(spark, data_dir)))


def first_row_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest-arriving cleaned line of every invoice."""
    lines = clean.clean_sales(raw_lines(spark, data_dir))
    return keys.first_row_per_key(lines, landing_manifest(spark, data_dir))


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-per-invoice lines rounded to their stored types, once, from the
    decimals as they landed."""
    lines = clean.clean_sales(raw_lines(spark, data_dir), COMPARE_DECIMAL)
    chosen = keys.first_row_per_key(lines, landing_manifest(spark, data_dir))
    return clean.conform_types(
        chosen.select("invoice_id", *DECIMAL_MEASURES, "quantity", "date", "time"),
        keep=["invoice_id", "quantity", "date", "time"],
    ).select(
        "invoice_id", "unit_price", "quantity", "tax_5_percent", "total", "date", "time",
        "cost_of_goods_sold", "gross_margin_percentage", "gross_income", "rating",
    )


def distinct_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct members of the five entities in all cleaned lines."""
    lines = clean.clean_sales(raw_lines(spark, data_dir), COMPARE_DECIMAL)
    members = F.array(*[
        F.struct(F.lit(entity).alias("entity"), F.concat_ws("|", *[F.col(c) for c in row_cols]).alias("member"))
        for entity, _nds, _dds, _id, row_cols, _keys in ENTITIES
    ])
    return lines.select(F.explode(members).alias("_m")).select("_m.entity", "_m.member").distinct()


# --- measure formulas -----------------------------------------------------


def _priced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose price is a plain decimal and whose quantity is integral."""
    lines = landed_lines(spark, data_dir)
    return lines.select(
        "feed_file", "line_no",
        parse_plain_decimal("unit_price").alias("price"), parse_quantity("quantity").alias("qty"),
    ).where(F.col("price").isNotNull() & F.col("qty").isNotNull())


def derive_tax_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 5 percent tax of every priced line."""
    p = _priced(spark, data_dir)
    return p.select("feed_file", "line_no", derive_tax(F.col("price"), F.col("qty")).alias("tax"))


def derive_total_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact total of every priced line."""
    p = _priced(spark, data_dir)
    return p.select("feed_file", "line_no", derive_total(F.col("price"), F.col("qty")).alias("total"))


def derive_cogs_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost of goods sold of every priced line, in cents."""
    p = _priced(spark, data_dir)
    return p.select("feed_file", "line_no", derive_cogs(derive_total(F.col("price"), F.col("qty"))).alias("cogs"))


def derive_margin_pct_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross margin percentage of every priced line."""
    p = _priced(spark, data_dir)
    total = derive_total(F.col("price"), F.col("qty"))
    return p.select("feed_file", "line_no", derive_margin_pct(total, derive_cogs(total)).alias("margin_pct"))


def derive_gross_income_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross income of every priced line."""
    p = _priced(spark, data_dir)
    total = derive_total(F.col("price"), F.col("qty"))
    return p.select("feed_file", "line_no", derive_gross_income(total, derive_cogs(total)).alias("gross_income"))


def format_invoice_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every well-formed invoice number split and formatted again."""
    pattern = r"^([0-9]{3})-([0-9]{2})-([0-9]{4})$"
    raw = raw_lines(spark, data_dir).select(F.col("invoice_id").alias("raw")).where(F.col("raw").rlike(pattern)).distinct()
    parts = [F.regexp_extract("raw", pattern, i).cast("int").alias(n) for i, n in [(1, "a"), (2, "b"), (3, "c")]]
    return raw.select("raw", *parts).withColumn("formatted", format_invoice_id(F.col("a"), F.col("b"), F.col("c")))


def format_date_time_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wire format of every distinct cleaned (date, time) pair."""
    pairs = (
        clean.clean_sales(raw_lines(spark, data_dir)).select("date", "time")
        .where(F.col("date").isNotNull() & F.col("time").isNotNull()).distinct()
    )
    return pairs.select("date", "time", format_date(F.col("date")).alias("date_text"),
                        format_time(F.col("time")).alias("time_text"))


# --- parsing of distinct cells --------------------------------------------


def _distinct_cells(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return raw_lines(spark, data_dir).select(F.col(column).alias("raw")).where(F.col("raw").isNotNull()).distinct()


def parse_date_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct date cell parsed as month/day/year."""
    return _distinct_cells(spark, data_dir, "date").select("raw", parse_date("raw").alias("parsed"))


def parse_date_flexible_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct date cell parsed in any declared format."""
    return _distinct_cells(spark, data_dir, "date").select("raw", parse_date_flexible("raw").alias("parsed"))


def parse_time_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct time cell as canonical ``HH:mm:ss``."""
    return _distinct_cells(spark, data_dir, "time").select("raw", parse_time("raw").alias("time"))


def _sale_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    dates = _distinct_cells(spark, data_dir, "date").select(parse_date_flexible("raw").alias("date"))
    return dates.where(F.col("date").isNotNull()).distinct()


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, quarter, month and day of every sale date."""
    d = _sale_dates(spark, data_dir)
    return d.select("date", *[v.alias(k) for k, v in date_part_columns(F.col("date")).items()])


def weekday_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Padded English weekday name of every sale date."""
    d = _sale_dates(spark, data_dir)
    return d.select("date", weekday_column(F.col("date")).alias("day_of_week"))


def time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, minute and second of every sale time."""
    t = (
        _distinct_cells(spark, data_dir, "time").select(parse_time("raw").alias("time"))
        .where(F.col("time").isNotNull()).distinct()
    )
    return t.select("time", *[v.alias(k) for k, v in time_part_columns(F.col("time")).items()])


# --- quality of landed lines ----------------------------------------------


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every missing cell of every landed line."""
    return quality.check_not_null(landed_lines(spark, data_dir))


def check_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned text cells longer than their stored column."""
    return quality.check_length(raw_lines(spark, data_dir))


def check_type_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present cells that do not convert to their stored type."""
    return quality.check_type_range(landed_lines(spark, data_dir))
