"""Data-quality rules that the Parquet store cannot enforce by itself.

Every check returns the violating cells or rows as a DataFrame, so a load
can count them, quarantine them, or stop before it writes anything.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.parse import COMPARE_DECIMAL
from salesmart.functions import (
    is_missing, parse_date_flexible, parse_plain_decimal, parse_quantity, parse_time,
    round_to_store,
)
from salesmart.operators.clean import ROW_ID, deduplicated_lines, drop_incomplete
from salesmart.schemas import DATA_COLUMNS, DECIMAL_MEASURES, LENGTH_LIMITS, STORED_DECIMALS, TABLES


def _explode_violations(rows: DataFrame, cells: list[Column], fields: list[str]) -> DataFrame:
    """Turn per-column nullable structs into one row per violating cell."""
    found = F.array_compact(F.array(*cells))
    return (
        rows.select(*ROW_ID, F.explode(found).alias("_v"))
        .select(*ROW_ID, *[F.col(f"_v.{f}").alias(f) for f in fields])
    )


def check_not_null(lines: DataFrame) -> DataFrame:
    """One row per missing required cell: null or exactly a null token."""
    cells = [F.when(is_missing(c), F.struct(F.lit(c).alias("column_name"))) for c in DATA_COLUMNS]
    return _explode_violations(lines, cells, ["column_name"]).withColumn("rule", F.lit("not_null"))


def length_violations(rows: DataFrame) -> DataFrame:
    """Text cells longer than their stored column; trailing spaces do not count."""
    cells = []
    for c, limit in LENGTH_LIMITS.items():
        n = F.length(F.rtrim(F.col(c)))
        cells.append(F.when(n > limit, F.struct(F.lit(c).alias("column_name"), n.cast("int").alias("length"))))
    return _explode_violations(rows, cells, ["column_name", "length"]).select(
        *ROW_ID, "column_name", F.lit("length").alias("rule"), "length"
    )


def type_range_failure(c: str) -> Column:
    """True when a present cell does not convert to its stored type."""
    col = F.col(c)
    if c in DECIMAL_MEASURES:
        p, s = STORED_DECIMALS[c]
        return round_to_store(parse_plain_decimal(col, COMPARE_DECIMAL), p, s).isNull()
    if c == "quantity":
        return parse_quantity(col).isNull()
    if c == "date":
        return parse_date_flexible(col).isNull()
    if c == "time":
        return parse_time(col).isNull()
    raise ValueError(c)


TYPED_COLUMNS = [c for c in DATA_COLUMNS if c in DECIMAL_MEASURES or c in ("quantity", "date", "time")]


def type_range_violations(rows: DataFrame) -> DataFrame:
    """Present cells that do not parse or do not fit after rounding."""
    cells = [
        F.when(type_range_failure(c), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
        for c in TYPED_COLUMNS
    ]
    return _explode_violations(rows, cells, ["column_name", "value"]).select(
        *ROW_ID, "column_name", F.lit("type_range").alias("rule"), "value"
    )


def failing_cells() -> Column:
    """The cells of a complete line that break the length or the type rule, with
    their text as it landed; a cell that breaks both is there for each."""
    def cell(c: str, rule: str) -> Column:
        return F.struct(F.lit(c).alias("column_name"), F.lit(rule).alias("rule"), F.col(c).alias("value"))

    cells = [F.when(F.length(F.rtrim(F.col(c))) > limit, cell(c, "length")) for c, limit in LENGTH_LIMITS.items()]
    cells += [F.when(type_range_failure(c), cell(c, "type_range")) for c in TYPED_COLUMNS]
    return F.array_compact(F.array(*cells))


def check_length(lines: DataFrame) -> DataFrame:
    """Length violations among cleaned lines (text cells are never altered by
    cleaning, so the deduplicated text lines carry the same values)."""
    return length_violations(deduplicated_lines(lines))


def check_type_range(lines: DataFrame) -> DataFrame:
    """Type and range violations among complete lines."""
    return type_range_violations(drop_incomplete(lines))


def violation_count() -> Column:
    """Number of failing cells of a complete text line under the length and
    type rules (a cell failing both counts twice)."""
    return F.size(failing_cells())


def file_line_counts(lines: DataFrame) -> DataFrame:
    """Distinct data lines per file; stored copies of a line count once.
    Only the two key columns are shuffled."""
    return lines.select("feed_file", "line_no").distinct().groupBy("feed_file").agg(F.count(F.lit(1)).alias("rows"))


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values stored more than once: every table's id and natural key."""
    found = []
    for name, df in tables.items():
        spec = TABLES[name]
        for key in [spec.key, spec.natural_key]:
            if not key:
                continue
            value = F.concat_ws(",", *[F.col(k).cast("string") for k in key])
            found.append(
                df.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
                .where(F.col("rows") > 1)
                .select(
                    F.lit(name).alias("table_name"), F.lit(",".join(key)).alias("key_columns"),
                    value.alias("key_value"), "rows",
                )
            )
    return reduce(DataFrame.unionByName, found)


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-null references that do not resolve to a row of their parent.

    ``tables`` holds the stored tables by name, plus ``load_status`` and
    ``load_history`` for the audit reference.
    """
    found = []
    for name, df in tables.items():
        if name not in TABLES:
            continue
        spec = TABLES[name]
        for col, parent in spec.references.items():
            if parent not in tables:
                continue
            pkey = TABLES[parent].key[0]
            parents = tables[parent].select(F.col(pkey).alias("_ref")).distinct()
            found.append(
                df.where(F.col(col).isNotNull())
                .join(parents, F.col(col) == F.col("_ref"), "left_anti")
                .select(
                    F.lit(name).alias("table_name"), F.lit(col).alias("column_name"),
                    F.col(spec.row_key).cast("string").alias("row_key"), F.col(col).cast("long").alias("ref_value"),
                )
            )
    if "load_status" in tables and "load_history" in tables:
        runs = tables["load_history"].select(F.col("load_id").alias("_ref")).distinct()
        found.append(
            tables["load_status"].where(F.col("load_id").isNotNull())
            .join(runs, F.col("load_id") == F.col("_ref"), "left_anti")
            .select(
                F.lit("load_status").alias("table_name"), F.lit("load_id").alias("column_name"),
                F.col("load_status_id").cast("string").alias("row_key"), F.col("load_id").cast("long").alias("ref_value"),
            )
        )
    return reduce(DataFrame.unionByName, found)


def reconcile(star: DataFrame, expected: DataFrame, columns: list[str]) -> DataFrame:
    """Invoices that differ between the loaded star and the rows it should
    hold: missing, extra, or with any unequal column."""
    a = star.select(F.col("invoice_id"), F.struct(*columns).alias("_star"))
    b = expected.select(F.col("invoice_id"), F.struct(*columns).alias("_want"))
    diff = reduce(lambda x, y: x | y, [~F.col(f"_star.{c}").eqNullSafe(F.col(f"_want.{c}")) for c in columns])
    issue = (
        F.when(F.col("_star").isNull(), "missing_in_star")
        .when(F.col("_want").isNull(), "extra_in_star")
        .when(diff, "different")
    )
    return (
        a.join(b, "invoice_id", "full_outer")
        .select("invoice_id", issue.alias("issue"))
        .where(F.col("issue").isNotNull())
    )
