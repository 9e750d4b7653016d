"""Cleaning of landed sales lines.

Every function takes and returns a DataFrame. Landed lines have the shape
``(feed_file, line_no, <17 text cells>)``; cells are bound to their column
by header name before they get here (see ``salesmart.sources``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from salesmart.functions import (
    is_missing, measure_compare_key, parse_date, parse_date_flexible, parse_plain_decimal,
    parse_quantity, parse_time, round_to_store, strip_bom,
)
from salesmart.functions.parse import COMPARE_DECIMAL
from salesmart.schemas import (
    WORK_DECIMAL,
    DATA_COLUMNS, DECIMAL_MEASURES, HEADER_MAP, MEASURE_COLUMNS, MISDECODED_BOM, REAL_BOM,
    STORED_DECIMALS,
)
from salesmart.session import materialize

ROW_ID = ["feed_file", "line_no"]
#: So many hashes of repeated lines at most are sent to every task.
LOOKED_UP = 10_000_000


def any_missing(columns: list[str] = DATA_COLUMNS) -> Column:
    return reduce(lambda a, b: a | b, [is_missing(c) for c in columns])


def drop_incomplete(lines: DataFrame) -> DataFrame:
    """Keep lines with no missing cell among the 17 data columns."""
    return lines.where(~any_missing()).select(*ROW_ID, *DATA_COLUMNS)


def header_columns(files: DataFrame) -> DataFrame:
    """Split each landed file's header into column names after removing
    byte-order marks: ``(file_name, columns, has_bom)``."""
    header = F.col("header")
    cleaned = strip_bom(header)
    has_bom = F.contains(header, F.lit(MISDECODED_BOM)) | F.startswith(header, F.lit(REAL_BOM))
    return files.select(
        "file_name",
        F.split(cleaned, ",", -1).alias("columns"),
        has_bom.alias("has_bom"),
    )


def rename_columns(files: DataFrame) -> DataFrame:
    """One row per file and header position with its warehouse column name;
    names outside the header map pass through unchanged."""
    mapping = F.create_map(*[F.lit(x) for kv in HEADER_MAP.items() for x in kv])
    return (
        header_columns(files)
        .select("file_name", F.posexplode("columns").alias("pos", "raw_name"))
        .select(
            "file_name",
            (F.col("pos") + 1).cast("int").alias("position"),
            "raw_name",
            F.coalesce(F.element_at(mapping, F.col("raw_name")), F.col("raw_name")).alias("column_name"),
        )
    )


def distinct_rows(lines: DataFrame, kept: list[Column] | None = None) -> DataFrame:
    """Collapse lines of one file whose 17 cells are equal (measures by
    decimal value, other cells by exact text) to their first line. Of that the
    17 cells are kept, or else the columns ``kept``, made before the shuffle.

    The grouping key always includes the file, so lines of different files
    never merge and no group is larger than one file. The cells are compared by
    a digest of them all, so that each line is shuffled with one copy of its text.
    """
    keys = []
    for c in DATA_COLUMNS:
        if c in MEASURE_COLUMNS:
            v, t = measure_compare_key(c)
            keys += [v.alias(f"v_{c}"), t.alias(f"t_{c}")]
        else:
            keys.append(F.col(c))
    digest = F.substring(F.unhex(F.sha2(F.to_json(F.struct(*keys)), 256)), 1, 16)  # JSON names the cells that are there, so nulls count
    kept = kept or [F.col(c) for c in DATA_COLUMNS]
    return (
        lines.groupBy("feed_file", digest.alias("_cells"))
        .agg(F.min(F.struct(F.col("line_no").isNull().alias("_unnumbered"), "line_no", F.struct(*kept).alias("_kept"))).alias("_first"), F.count(F.lit(1)).alias("copies"))
        .select("feed_file", "_first.line_no", "copies", "_first._kept.*")
    )


def converted_columns(measures: DecimalType = WORK_DECIMAL) -> list[Column]:
    """The 17 cells converted to working types; a failed conversion is null.

    Measures that are rounded for storage afterwards should be read as
    ``COMPARE_DECIMAL``, or they would be rounded twice."""
    out = []
    for c in DATA_COLUMNS:
        if c == "quantity":
            out.append(parse_quantity(c).alias(c))
        elif c in DECIMAL_MEASURES:
            out.append(parse_plain_decimal(c, measures).alias(c))
        elif c == "date":
            out.append(parse_date_flexible(c).alias(c))
        elif c == "time":
            out.append(parse_time(c).alias(c))
        else:
            out.append(F.col(c))
    return out


def first_lines(lines: DataFrame, kept: list[Column]) -> DataFrame:
    """The first of each line's repeats in its file, as ``distinct_rows`` finds
    them, with the columns ``kept``.

    Repeats have the same text cells. A line that has them for itself stays where
    it is, so only the others are sorted and shuffled. ``lines`` is read three times.
    """
    code = F.xxhash64("feed_file", *[c for c in DATA_COLUMNS if c not in MEASURE_COLUMNS])
    alike = lines.groupBy(code.alias("_code")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_code")
    alike = materialize(alike, "alike-lines")
    if alike.count() <= LOOKED_UP:
        alike = F.broadcast(alike)
    coded = lines.withColumn("_code", code)
    alone = coded.join(alike, "_code", "left_anti").select(*ROW_ID, *kept)
    return alone.unionByName(distinct_rows(coded.join(alike, "_code", "left_semi"), kept).drop("copies"))


def stored_columns() -> list[Column]:
    """The 17 cells in their stored types; a cell that does not fit is null."""
    cells = dict(zip(DATA_COLUMNS, converted_columns(COMPARE_DECIMAL)))
    return [round_to_store(cells[c], *STORED_DECIMALS[c]).alias(c) if c in DECIMAL_MEASURES else cells[c] for c in DATA_COLUMNS]


def deduplicated_lines(lines: DataFrame) -> DataFrame:
    """Complete lines with in-file repeats removed, cells still as text."""
    return distinct_rows(drop_incomplete(lines))


def clean_sales(lines: DataFrame, measures: DecimalType = WORK_DECIMAL) -> DataFrame:
    """Drop incomplete lines, drop in-file repeats, then convert the cells."""
    return deduplicated_lines(lines).select(*ROW_ID, *converted_columns(measures))


def analysis_frame(lines: DataFrame) -> DataFrame:
    """Complete lines, repeats kept, whose date is month/day/year, whose time
    parses and whose eight measures are plain decimals (quantity integral)."""
    complete = drop_incomplete(lines)
    typed = complete.select(
        *ROW_ID,
        *[F.col(c) for c in DATA_COLUMNS if c not in MEASURE_COLUMNS and c not in ("date", "time")],
        parse_date("date").alias("date"),
        parse_time("time").alias("time"),
        *[(parse_quantity(c) if c == "quantity" else parse_plain_decimal(c)).alias(c)
          for c in MEASURE_COLUMNS],
    )
    ok = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in ["date", "time", *MEASURE_COLUMNS]])
    return typed.where(ok)


def conform_types(rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Round each decimal measure half away from zero to its stored scale;
    a value that does not fit its stored precision becomes null."""
    keep = keep if keep is not None else [c for c in rows.columns if c not in DECIMAL_MEASURES]
    out = [F.col(c) for c in keep]
    for c in DECIMAL_MEASURES:
        p, s = STORED_DECIMALS[c]
        out.append(round_to_store(F.col(c), p, s).alias(c))
    return rows.select(*out)


def project_features(clean: DataFrame) -> DataFrame:
    """The seven model features of each cleaned line, with its position."""
    return clean.select(
        *ROW_ID, "unit_price", "quantity", "tax_5_percent", "total",
        "cost_of_goods_sold", "gross_income", "rating",
    )
