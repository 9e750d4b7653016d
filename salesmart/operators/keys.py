"""Keys: first arrival per invoice, surrogate ids, member discovery and
natural-key resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.schemas import ENTITIES
from salesmart.session import materialize


def first_row_per_key(clean: DataFrame, files: DataFrame, key: str = "invoice_id") -> DataFrame:
    """The earliest-arriving row of each key, ordered by the file's landing
    time, then file name, then line number.

    ``min`` over a struct is a partial (map-side) aggregate, so a key that
    holds a large share of all rows is reduced inside every map task before
    the shuffle instead of landing whole in one reducer.
    """
    arrivals = files.select(F.col("file_name").alias("feed_file"), "landed_at")
    payload = [c for c in clean.columns if c not in ("feed_file", "line_no", key)]
    ordered = F.struct("landed_at", "feed_file", "line_no", *payload)
    return (
        clean.join(arrivals, "feed_file")
        .groupBy(key)
        .agg(F.min(ordered).alias("_first"))
        .select(
            F.col("_first.feed_file").alias("feed_file"),
            F.col("_first.line_no").alias("line_no"),
            F.col(key),
            *[F.col(f"_first.{c}").alias(c) for c in payload],
        )
    )


def max_id(table: DataFrame, id_col: str) -> int:
    """Largest stored id, 0 for an empty table (one scalar to the driver)."""
    value = table.agg(F.max(id_col)).first()[0]
    return int(value or 0)


def with_dense_ids(members: DataFrame, id_col: str, order_cols: list[str], start: int) -> DataFrame:
    """Number a bounded set of new dimension members ``start+1, start+2, ...``
    in ascending binary order of their natural key.

    Meant for dimension members only: their count is bounded by the label
    domains, not by the number of sales, so one ordered window is cheap.
    """
    w = Window.orderBy(*[F.col(c).asc() for c in order_cols])
    return members.select((F.lit(start) + F.row_number().over(w)).cast("long").alias(id_col), *members.columns)


def with_sequence_ids(rows: DataFrame, id_col: str, start: int, order_cols: list[str] | None = None) -> DataFrame:
    """Give an unbounded set of rows dense ids ``start+1 ...`` without a
    single-partition window.

    The rows are range-partitioned (when an order is given), tagged with
    their partition and in-partition position, and written once to the
    shared checkpoint folder, so every later read sees the same tags. Each
    row then gets its partition's offset plus its position inside the
    partition. Only one row per partition is broadcast.
    """
    staged = rows
    if order_cols:
        staged = staged.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    staged = materialize(
        staged.withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id()),
        "numbered",
    )
    counts = staged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_base"))
    offsets = counts.select(
        "_part", "_base",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"),
    )
    ids = F.lit(start) + F.col("_offset") + (F.col("_mono") - F.col("_base")) + F.lit(1)
    return (
        staged.join(F.broadcast(offsets), "_part")
        .select(ids.cast("long").alias(id_col), *rows.columns)
    )


def stacked_members(rows: DataFrame, entities: list[tuple[str, tuple[str, ...]]]) -> DataFrame:
    """Distinct members of several entities in one pass over ``rows``:
    ``(entity, _k0, _k1)`` with every key as text (a second key column only
    for two-column keys). One explode and one partial aggregate replace a
    separate scan per entity."""
    width = max(len(cols) for _e, cols in entities)
    items = []
    for entity, cols in entities:
        keys = [F.col(c).cast("string") for c in cols] + [F.lit(None).cast("string")] * (width - len(cols))
        items.append(F.struct(F.lit(entity).alias("entity"), *[k.alias(f"_k{i}") for i, k in enumerate(keys)]))
    return rows.select(F.explode(F.array(*items)).alias("_m")).select("_m.*").distinct()


def members_of(stacked: DataFrame, entity: str, key_cols: tuple[str, ...], types: dict[str, str] | None = None) -> DataFrame:
    """One entity's members from ``stacked_members``, under its stored key names."""
    types = types or {}
    return stacked.where(F.col("entity") == entity).select(
        *[F.col(f"_k{i}").cast(types.get(k, "string")).alias(k) for i, k in enumerate(key_cols)]
    )


def max_ids(tables: dict[str, tuple[DataFrame, str]]) -> dict[str, int]:
    """Largest stored id of several tables in one job: ``{name: max}``."""
    parts = [df.agg(F.max(id_col).cast("long").alias("m")).select(F.lit(name).alias("t"), "m")
             for name, (df, id_col) in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return {r.t: int(r.m or 0) for r in out.collect()}


def run_concurrently(tasks: list) -> None:
    """Run independent writes as concurrent Spark jobs (one driver thread
    each); the first failure is raised after all have finished. Build the
    plans before: threads that are the first to use parts of Spark's
    expression classes can lock each other out for good."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
    for f in futures:
        f.result()


def new_members(candidates: DataFrame, stored: DataFrame, key_cols: tuple[str, ...]) -> DataFrame:
    """Members not yet stored; stored members are never changed."""
    return candidates.join(stored.select(*key_cols), list(key_cols), "left_anti")


def insert_if_absent(rows: DataFrame, stored: DataFrame, key_cols: list[str]) -> DataFrame:
    """Rows whose key is not stored yet.

    Stored keys are first reduced to those of ``rows``: the keys of a small
    batch are broadcast to the stored table, so that history is scanned but
    not shuffled. ``rows`` is read twice; pass rows that are written down."""
    batch = rows.select(*key_cols).distinct()
    known = stored.select(*key_cols).join(batch, key_cols, "left_semi")
    return rows.join(known, key_cols, "left_anti")


def mark_transferred(sales: DataFrame, marked: DataFrame) -> DataFrame:
    """Sales with ``is_transferred`` true for every marked invoice, whatever
    its stored flag; other rows keep their flag."""
    marks = marked.groupBy("invoice_id").agg(F.max(F.lit(True)).alias("_marked"))
    flag = F.when(F.col("_marked"), F.lit(True)).otherwise(F.col("is_transferred"))
    return (
        sales.join(marks, "invoice_id", "left")
        .select(*[flag.alias(c) if c == "is_transferred" else F.col(c) for c in sales.columns])
    )


def one_id_per_key(lookup: DataFrame, id_col: str, key_cols: tuple[str, ...]) -> DataFrame:
    """The smallest id of each natural key, so that a lookup holding a key
    twice can never multiply the rows joined to it."""
    return lookup.groupBy(*key_cols).agg(F.min(id_col).alias(id_col))


def resolve_ids(rows: DataFrame, lookups: dict[str, DataFrame], dims: bool = False) -> DataFrame:
    """Replace the labels of ``rows`` by the ids of the five entities.

    Labels without a member give a null id and keep the row (left joins).
    ``lookups`` maps the NDS lookup (or DDS dimension when ``dims``) name to
    its table.
    """
    out = rows
    for _entity, nds, dds, id_col, row_cols, key_cols in ENTITIES:
        table = lookups[dds if dims else nds]
        row_cols = key_cols if dims else row_cols
        one = one_id_per_key(table, id_col, key_cols)
        cond = [out[r] == one[k] for r, k in zip(row_cols, key_cols)]
        out = out.join(one, cond, "left").drop(*[one[k] for k in key_cols])
    return out
