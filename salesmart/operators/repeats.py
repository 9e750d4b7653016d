"""Landed files that repeat lines of earlier ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.schemas import DATA_COLUMNS
from salesmart.session import materialize

#: A line that more files than this have is common; files are never paired because of it.
COMMON = 50


def line_digest() -> Column:
    """A digest of a line's 17 cells as exact text; a null cell equals an empty
    one. The cells' lengths come first, so that no two lines read the same."""
    cells = [F.coalesce(c, F.lit("")) for c in DATA_COLUMNS]
    return F.md5(F.concat_ws(",", *[F.length(c).cast("string") for c in cells], *cells))


def _overlaps(held: DataFrame, owner: str) -> DataFrame:
    """How many lines each two owners of ``(owner, line)`` share."""
    a, b = (held.select("line", F.col(owner).alias(side)) for side in ("a", "b"))
    return a.join(b, "line").groupBy("a", "b").agg(F.count(F.lit(1)).alias("same"))


def relanded_files(lines: DataFrame, files: DataFrame, common: int = COMMON) -> DataFrame:
    """Each file that shares a line with an earlier one: its distinct lines,
    the earlier file that shares most of them (of several, the earliest) and how
    many that are.

    Files are paired through the lines that few files have. The lines that many
    have are compared between sets: files with the same common lines are one set,
    and each file is held against the first file of every set that came before
    it. So a line that is in every file leads to one set, not to a pair for each
    two files. Only many different mixes of common lines would make many pairs.
    """
    arrived = files.select(F.col("file_name").alias("feed_file"), F.struct("landed_at", "file_name").alias("file"))
    held = lines.select("feed_file", line_digest().alias("line")).distinct().join(arrived, "feed_file").select("file", "line")
    held = materialize(held, "distinct-lines")
    owners = held.groupBy("line").agg(F.count(F.lit(1)).alias("owners")).where("owners > 1")
    shared = materialize(held.join(owners, "line"), "repeated-lines")

    pairs = _overlaps(shared.where(F.col("owners") <= common), "file").where("b < a")
    often = shared.where(F.col("owners") > common).select("file", "line")
    sets = often.groupBy("file").agg(F.md5(F.array_join(F.sort_array(F.collect_list("line")), "")).alias("set"))
    sets = materialize(sets, "common-line-sets")
    firsts = sets.groupBy("set").agg(F.min("file").alias("file"))
    between = materialize(_overlaps(often.join(firsts, "file"), "set"), "set-overlaps")

    of = lambda side: sets.select(F.col("file").alias(side), F.col("set").alias(f"set_{side}"))
    also = between.select(F.col("a").alias("set_a"), F.col("b").alias("set_b"), F.col("same").alias("also"))
    paired = pairs.join(of("a"), "a", "left").join(of("b"), "b", "left").join(also, ["set_a", "set_b"], "left")
    paired = paired.select(F.col("a").alias("file"), F.col("b").alias("earlier"), (F.col("same") + F.coalesce("also", F.lit(0))).alias("same"))

    # of the sets before a file, only those that share more than every earlier one can be the best
    known = between.join(firsts.withColumnRenamed("set", "b").withColumnRenamed("file", "earlier"), "b")
    before = F.max("same").over(Window.partitionBy("a").orderBy("earlier").rowsBetween(Window.unboundedPreceding, -1))
    known = known.withColumn("_before", F.coalesce(before, F.lit(0))).where("same > _before").select(F.col("a").alias("set"), "earlier", "same")
    found = paired.unionByName(sets.join(known, "set").where("earlier < file").select("file", "earlier", "same"))

    best = found.groupBy("file").agg(F.min(F.struct((-F.col("same")).alias("less"), "earlier")).alias("best"))
    sizes = held.groupBy("file").agg(F.count(F.lit(1)).alias("distinct_rows"))
    return best.join(sizes, "file").select(
        F.col("file.file_name").alias("file_name"), "distinct_rows",
        F.col("best.earlier.file_name").alias("earlier_file"), (-F.col("best.less")).alias("shared_rows"))
