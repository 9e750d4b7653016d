"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks.

Fingerprints that differ in few bits agree in whole blocks of bits. They are
split into two blocks more than the bits that may differ, so any close pair
agrees in at least two blocks; fingerprints are joined on each choice of two and
the distance of each pair is then verified.

Where very many fingerprints share blocks, pairs would grow with the square of
their number. Two fingerprints within distance d have a fingerprint halfway
between them, so there each one is listed under all those within half the
distance and linked to the smallest one of the list: links in proportion to the
fingerprints, and the same groups.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.components import connected
from salesmart.llm.hashes import bit_counts
from salesmart.session import materialize

BITS = 64
HASH_SEED = 42
#: Fingerprints that share blocks are compared pair by pair up to this number.
PAIRWISE = 16


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of a text's word shingles, repeats included. Letters A-Z
    count as lower case; with fewer words the whole text is one shingle; a
    text without words has fingerprint 0."""
    words = text.lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))[: len(words) - size + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = (digest(joined[a:b], HASH_SEED) for a, b in zip(starts, (ends[size - 1 :] - 1).tolist()))
    counts, step = np.zeros(BITS, np.int64), 1 << 18
    for done in range(0, len(starts), step):  # a very long text takes no more memory than a long one
        n = min(step, len(starts) - done)
        counts += bit_counts(np.fromiter(hashes, np.uint64, n))
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """Add ``simhash``, the fingerprint of each whole text as a signed long;
    that of a null text is 0. An input column of this name is replaced."""
    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        found = np.fromiter((fingerprint(t.as_py() or b"", shingle) for t in texts), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return docs.withColumn("simhash", simhash(F.col("text").cast("binary")))


def _signed(value: int) -> Column:
    return F.lit(value - (1 << BITS) if value >> (BITS - 1) else value).cast("bigint")


def _flips(most: int) -> list[int]:
    """Masks of up to ``most`` bits."""
    return [sum(1 << b for b in bits) for n in range(most + 1) for bits in combinations(range(BITS), n)]


def close_links(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints (f) within ``distance`` bits
    of each other, directly or through others as close."""
    edges = [round(i * BITS / (distance + 2)) for i in range(distance + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    keys = F.array(*(
        F.struct(F.lit(i).alias("choice"), F.col("f").bitwiseAND(_signed(x | y)).alias("block"))
        for i, (x, y) in enumerate(combinations(blocks, 2))))
    keyed = fingerprints.select("f", F.explode(keys).alias("key")).select("f", "key.*")
    shared = keyed.groupBy("choice", "block").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    shared = materialize(keyed.join(shared, ["choice", "block"]), "simhash-blocks")

    few = shared.where(F.col("members") <= PAIRWISE)
    pairs = few.select("choice", "block", F.col("f").alias("a")).join(few.select("choice", "block", F.col("f").alias("b")), ["choice", "block"])
    pairs = pairs.where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance))

    many = shared.where(F.col("members") > PAIRWISE).select("f").distinct()
    listed = lambda most: many.select(
        "f", F.explode(F.array(*(F.col("f").bitwiseXOR(_signed(m)) for m in _flips(most)))).alias("middle"))
    first = listed(distance // 2).groupBy("middle").agg(F.min("f").alias("b"), F.max("f").alias("_last"))
    if distance % 2 == 0:
        first = first.where("b != _last")
    stars = listed((distance + 1) // 2).join(first.drop("_last"), "middle").where("f != b")
    return pairs.select("a", "b").union(stars.select("f", "b")).distinct()


def group_near_duplicates(docs: DataFrame, distance: int = 2) -> DataFrame:
    """Group rows of (doc_id, simhash, ...) whose fingerprints are linked by
    steps of up to ``distance`` bits. Adds ``fingerprint`` (16 hex digits),
    ``group`` (the fingerprint that names the group) and ``component_id`` (its
    smallest doc_id).

    Null, empty and blank texts have fingerprint 0 and are linked like any
    other. A null doc_id never names a group unless it has no other. Repeated
    rows are all returned. An empty table gives an empty result; columns of the
    input with these names are replaced.
    """
    docs = materialize(docs.drop("fingerprint", "group", "component_id"), "simhash")
    firsts = docs.groupBy(F.col("simhash").alias("f")).agg(F.min("doc_id").alias("first"))
    firsts = materialize(firsts, "simhash-distinct")
    member = connected(close_links(firsts.select("f"), distance)).withColumnRenamed("node", "f")
    grouped = firsts.join(member, "f", "left").withColumn("component", F.coalesce("component", "f"))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    free = "_" * (1 + max(map(len, docs.columns)))  # longer than any name of the input
    hexed = lambda c: F.lower(F.lpad(F.hex(c), 16, "0"))
    named = grouped.join(smallest, "component").select(
        F.col("f").alias(free), hexed("f").alias("fingerprint"), hexed("component").alias("group"), "component_id")
    return docs.join(materialize(named, "simhash-groups"), F.col("simhash") == F.col(free)).drop(free)


def one_of_each(grouped: DataFrame) -> DataFrame:
    """The row with the smallest doc_id of each group; of equal ones, any."""
    return grouped.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).dropDuplicates(["group"])
