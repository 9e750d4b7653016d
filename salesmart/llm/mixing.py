"""Mix sources to target weights by Sainte-Laguë apportionment of equal-token blocks.

Every source's documents are laid end to end in a seeded order and cut into
blocks of about ``block_words`` words. The mix has as many blocks as the corpus;
the highest quotients target / 1, 3, 5, ... say how many each source gives, and
the same rule splits a source's blocks over its shards. A shard takes each of
its blocks equally often, then blocks from the start of the seeded order once
more, so that few documents are cut.

A shard is a hashed slice of one source with about ``shard_words`` words, so a
source of any size is ordered and cut in bounded pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.words import WORD_AND_GAP, words_of
from salesmart.session import materialize

MOST_REPEATS = 3
#: Columns that ``mix`` adds.
ADDED = ("size", "source_size", "target", "shard", "repeats", "extra", "taken")


def targets(sources: DataFrame) -> DataFrame:
    """Add ``target`` to (source, source_size, weight): the sum of all sizes
    shared by weight, where no source gets over ``MOST_REPEATS`` times its
    size and what it can't take goes to the others by weight.

    Sources run out in the order of size / weight, so the share of one unit
    of weight follows from the sums over those that ran out before. The
    table has a row for each source of the recipe.
    """
    most = MOST_REPEATS * F.col("source_size")
    everything = Window.partitionBy()
    order = everything.orderBy(most / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(before), F.lit(0))
    open_weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    unit = F.when(most / F.col("weight") >= left / open_weight, left / open_weight)
    # The first source with room sets the share; for those after it the same sum is lower.
    first_unit = F.max("_unit").over(everything)
    return (
        sources.withColumn("_unit", unit)
        .withColumn("target", F.least(most.cast("double"), F.col("weight") * first_unit))
        .drop("_unit")
    )


def apportion(parties: DataFrame, group: list[str], party: str, votes: str, seats: str) -> DataFrame:
    """Add ``quota``: the ``seats`` of each group given to its parties by the
    highest quotients votes / (1, 3, 5, ...). Ties go to the lower party.

    Only seats near a party's proportional share are in doubt: dividing by a
    common divisor misses the number of seats by at most half a seat a party,
    which moves no party by more than its part of that and one seat. So each
    party enters a few quotients for ranking, whatever its number of seats.
    """
    whole = Window.partitionBy(*group)
    share = F.coalesce(F.try_divide(F.col(votes) * F.col(seats), F.sum(votes).over(whole)), F.lit(0.0))
    slack = F.coalesce(F.try_divide(1.5 * F.count(F.lit(1)).over(whole) * share, F.col(seats)), F.lit(0.0)) + 2
    near = parties.withColumn("_sure", F.greatest(F.floor(share - slack), F.lit(0)))
    near = near.withColumn("_last", F.ceil(share + slack))
    near = near.withColumn("_open", F.col(seats) - F.sum("_sure").over(whole))
    ranked = near.withColumn("_seat", F.explode(F.sequence(F.col("_sure") + 1, F.col("_last") + 1)))
    quotient = F.col(votes) / (2 * F.col("_seat") - 1)
    rank = F.row_number().over(whole.orderBy(quotient.desc(), F.col(party).asc_nulls_last(), "_seat"))
    won = (rank <= F.col("_open")) & (F.col(votes) > 0)
    names = parties.columns
    return (
        ranked.withColumn("_won", won.cast("long"))
        .groupBy(*names).agg((F.first("_sure") + F.sum("_won")).alias("quota"))
    )


def mix(docs: DataFrame, weights: DataFrame, seed: int = 42, block_words: int = 32, shard_words: int = 1 << 20) -> DataFrame:
    """Say what the mix takes of each document of (doc_id, source, text, ...).

    ``weights`` has (source, weight > 0) once for each source; documents of
    other sources are not in the result. Adds ``size`` (words), ``source_size``,
    ``target`` (of the source), ``shard`` (within the source), ``repeats`` (times the whole text is
    taken), ``extra`` (first words taken once more) and ``taken`` (words).

    A null source is a source of its own; a null or empty text has size 0 and
    nothing taken. Equal rows are told apart by their place only, so they may
    differ in what is taken, but a rerun gives the same rows. Columns of the
    input with these names are replaced. An empty table gives an empty result.
    """
    docs = docs.drop(*ADDED)
    size = F.size(words_of(F.col("text"))).cast("long")
    place = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("size"))
    sized = docs.withColumn("size", size).withColumn("_place", place)
    facts = materialize(sized.select("source", "size", "_place"), "mix-sizes")

    sources = facts.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = weights.select(F.col("source").alias("_of"), F.col("weight").cast("double").alias("weight"))
    sources = sources.join(weighted, F.col("source").eqNullSafe(F.col("_of"))).drop("_of")
    everything = Window.partitionBy()
    seats = F.round(F.sum("source_size").over(everything) / block_words).cast("long")
    recipe = apportion(targets(sources).withColumn("_seats", seats), [], "source", "target", "_seats")
    recipe = materialize(
        recipe.select(
            F.col("source").alias("_source"), "source_size", "target", F.col("quota").alias("_source_quota"),
            F.ceil(F.greatest(F.col("source_size"), F.lit(1)) / shard_words).alias("_shards")),
        "mix-recipe")

    def in_shards(rows: DataFrame) -> DataFrame:
        rows = rows.join(recipe, F.col("source").eqNullSafe(F.col("_source")))
        return rows.withColumn("shard", F.pmod("_place", "_shards"))

    shards = in_shards(facts).groupBy("_source", "shard", "_source_quota").agg(F.sum("size").alias("_words"))
    blocks = F.greatest(F.round(F.col("_words") / block_words), F.lit(1)).cast("long")
    shards = apportion(shards, ["_source"], "shard", "_words", "_source_quota").withColumn("_blocks", blocks)
    quota = F.least(F.col("quota"), MOST_REPEATS * F.col("_blocks"))
    shards = materialize(
        shards.select(
            F.col("_source").alias("_cell_source"), F.col("shard").alias("_cell_shard"),
            F.floor(quota / F.col("_blocks")).cast("int").alias("repeats"),
            F.floor((quota % F.col("_blocks")) * F.col("_words") / F.col("_blocks")).alias("_extra_words")),
        "mix-shards")

    line = Window.partitionBy("source", "shard").orderBy("_place", "doc_id", "size")
    start = F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    laid = in_shards(sized).withColumn("_start", start)
    laid = laid.join(shards, F.col("source").eqNullSafe(F.col("_cell_source")) & (F.col("shard") == F.col("_cell_shard")))
    laid = laid.withColumn("extra", F.least(F.greatest(F.col("_extra_words") - F.col("_start"), F.lit(0)), F.col("size")))
    return laid.withColumn("taken", F.col("repeats") * F.col("size") + F.col("extra")).select(*docs.columns, *ADDED)


def mixed_documents(mixed: DataFrame) -> DataFrame:
    """The documents of the mix itself, from the result of ``mix``: one row for
    each time a text is taken whole and one for its first words taken once
    more, with the columns that ``mix`` was given."""
    names = [c for c in mixed.columns if c not in ADDED]
    words = F.regexp_extract_all("text", F.lit(WORD_AND_GAP), F.lit(0))
    part = F.when(F.col("extra") == F.col("size"), F.col("text")).otherwise(F.array_join(F.slice(words, 1, F.col("extra").cast("int")), ""))
    more = F.when(F.col("extra") > 0, F.array(part)).otherwise(F.array().cast("array<string>"))
    rows = mixed.where("taken > 0").withColumn("text", F.explode(F.concat(F.array_repeat("text", F.col("repeats")), more)))
    if "n_chars" in names:
        rows = rows.withColumn("n_chars", F.length("text").cast("long"))
    return rows.select(*names)
