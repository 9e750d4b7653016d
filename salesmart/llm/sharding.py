"""Shards through fixed virtual slots.

A record's hash names one of a few thousand slots for good. Only the map from
slots to shards changes: it is drawn from the bytes in each slot, stored under
a version number, and edited when shards are added or have grown apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 4096
MAP_SCHEMA = "slot int, shard int"


def with_slots(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Add ``size`` (UTF-8 bytes of the text and 1; 1 for a null text),
    ``text_crc32`` and ``virtual_slot``, which the doc_id and text decide."""
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return docs.withColumns({
        "size": F.octet_length(data).cast("long") + 1,
        "text_crc32": F.crc32(data),
    }).withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(slots)).cast("int"))


def slot_loads(slotted: DataFrame) -> dict[int, tuple[int, int]]:
    """Bytes and rows of each slot: at most as many entries as there are slots."""
    found = slotted.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    return {r.virtual_slot: (r.bytes, r.rows) for r in found.collect()}


def balance(loads: dict[int, int], shards: int, current: dict[int, int] | None = None, slots: int = SLOTS, tolerance: float = 0.001) -> dict[int, int]:
    """A map from every slot to a shard with nearly equal bytes in each shard.

    Slots of ``current`` stay where they are unless their shard is gone or
    holds more than its part and ``tolerance``; such a shard gives up slots,
    the largest that fit its excess. Free slots go to the lightest shard, the
    largest slot first.
    """
    part = sum(loads.values()) / shards
    held: dict[int, list[int]] = {s: [] for s in range(shards)}
    free = []
    for slot in range(slots):
        shard = (current or {}).get(slot)
        (held[shard] if shard in held else free).append(slot)
    total = {s: sum(loads.get(x, 0) for x in held[s]) for s in held}
    for shard, own in held.items():
        excess = total[shard] - part
        if excess <= tolerance * part:
            continue
        for slot in sorted(own, key=lambda x: (-loads.get(x, 0), x)):
            if 0 < loads.get(slot, 0) <= excess:
                own.remove(slot)
                free.append(slot)
                excess -= loads[slot]
                total[shard] -= loads[slot]
    for slot in sorted(free, key=lambda x: (-loads.get(x, 0), x)):
        lightest = min(held, key=lambda s: (total[s], len(held[s]), s))
        held[lightest].append(slot)
        total[lightest] += loads.get(slot, 0)
    return {slot: shard for shard, own in held.items() for slot in own}


def save_map(spark: SparkSession, folder: str, slot_map: dict[int, int], version: int) -> None:
    """Store a map under its version. A version is written once; a second
    write of the same version fails."""
    rows = sorted(slot_map.items())
    spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.parquet(f"{folder}/version={version}")


def load_map(spark: SparkSession, folder: str, version: int) -> dict[int, int]:
    return {r.slot: r.shard for r in spark.read.parquet(f"{folder}/version={version}").collect()}


def shard_documents(docs: DataFrame, folder: str, shards: int, version: int = 1, slots: int = SLOTS) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) with nearly equal bytes in each, under a
    new version of the map in ``folder`` edited from the version before.

    Null doc_ids and texts hash like any value; equal rows share a slot. An
    empty table gives an empty result and an even map. Columns of the input
    with the names added here are replaced.
    """
    spark = docs.sparkSession
    slotted = with_slots(docs.drop("size", "text_crc32", "virtual_slot", "slot", "shard"), slots)
    loads = {slot: size for slot, (size, _) in slot_loads(slotted).items()}
    before = load_map(spark, folder, version - 1) if version > 1 else None
    slot_map = balance(loads, shards, before, slots)
    save_map(spark, folder, slot_map, version)
    stored = spark.read.schema(MAP_SCHEMA).parquet(f"{folder}/version={version}")
    return slotted.join(F.broadcast(stored), F.col("virtual_slot") == F.col("slot")).drop("slot")


def numbered(sharded: DataFrame) -> DataFrame:
    """Add ``slot``: the row's place in its shard, from 0 without gaps.

    Rows are ordered within their virtual slot, so no sort grows beyond a
    slot; the rows in the slots before give its first number.
    """
    shards = sharded.groupBy("virtual_slot").agg(F.first("shard").alias("shard"), F.count(F.lit(1)).alias("rows")).collect()
    first, reached = [], {}
    for r in sorted(shards, key=lambda r: r.virtual_slot):
        first.append((r.virtual_slot, reached.get(r.shard, 0)))
        reached[r.shard] = reached.get(r.shard, 0) + r.rows
    first = sharded.sparkSession.createDataFrame(first, "virtual_slot int, first_number bigint")
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size"))
    placed = sharded.withColumn("_within", within - 1).join(F.broadcast(first), "virtual_slot")
    return placed.withColumn("slot", F.col("_within") + F.col("first_number")).drop("_within", "first_number")
