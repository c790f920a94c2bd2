"""Deal records out to shards of nearly equal size through fixed virtual slots.

Records hash into thousands of slots that never change. A small map says which
shard holds each slot. Rebalancing edits that map and writes it as the next
version, so only the records of the slots that were edited move.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fxpanes.runtime import fresh_folder

SLOTS = 4096


def with_slot(records: DataFrame, key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """``records`` with their ``virtual_slot``, which the key alone decides; null keys share one."""
    return records.withColumn("virtual_slot", F.pmod(F.xxhash64(key), F.lit(slots)).cast("int"))


def slot_sizes(slotted: DataFrame) -> DataFrame:
    """``virtual_slot, bytes, records``: what each used slot holds."""
    return slotted.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("records"))


class SlotMap(NamedTuple):
    """Version and shard of each slot."""

    version: int
    shards: list[int]


def first_map(shards: int, slots: int = SLOTS) -> SlotMap:
    """Version 1: slots dealt out in turn."""
    return SlotMap(1, [slot % shards for slot in range(slots)])


def rebalanced(current: SlotMap, sizes: dict[int, int], shards: int, tolerance: float = 0.001) -> SlotMap:
    """The next version: slots moved until shards are nearly equal in bytes.

    Each edit narrows the gap between the fullest and the emptiest shard by
    moving one slot, or by exchanging a slot for a smaller one. It ends when the
    gap is within ``tolerance`` of the mean or no edit narrows it. Slots without
    records stay, and those of shards that are no more are dealt out in turn.
    The work depends on the number of slots, not of records.
    """
    placed = [shard if shard < shards else slot % shards for slot, shard in enumerate(current.shards)]
    held: list[dict[int, int]] = [{} for _ in range(shards)]
    for slot, size in sizes.items():
        held[placed[slot]][slot] = size
    totals = [sum(own.values()) for own in held]
    while True:
        full, empty = totals.index(max(totals)), totals.index(min(totals))
        gap = totals[full] - totals[empty]
        if gap <= tolerance * sum(totals) / shards:
            return SlotMap(current.version + 1, placed)
        gain = lambda moved: min(moved, gap - moved)
        slot = max(held[full], key=lambda s: gain(held[full][s]), default=None)
        back, moved = None, held[full].get(slot, 0)
        if gain(moved) < gap // 4:
            smaller = sorted(((size, s) for s, size in held[empty].items()))
            for own, size in held[full].items():
                for other_size, other in smaller[:64]:
                    if gain(size - other_size) > gain(moved):
                        slot, back, moved = own, other, size - other_size
        if gain(moved) <= 0:
            return SlotMap(current.version + 1, placed)
        for one, source, target in ((slot, full, empty), (back, empty, full)):
            if one is not None:
                held[target][one] = held[source].pop(one)
                placed[one] = target
        totals[full] -= moved
        totals[empty] += moved


_MAP = "version int, virtual_slot int, shard int"


def latest_map(spark: SparkSession, folder: str) -> SlotMap | None:
    """The latest version of the map kept in ``folder``; None where there is none yet."""
    try:
        versions = spark.read.schema(_MAP).parquet(folder)
        rows = versions.join(versions.agg(F.max("version").alias("version")), "version").collect()  # a row a slot
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    if not rows:
        return None
    return SlotMap(rows[0].version, [row.shard for row in sorted(rows, key=lambda row: row.virtual_slot)])


def add_version(spark: SparkSession, folder: str, slot_map: SlotMap) -> None:
    """Add one version to the map kept in ``folder``, as one file, so it is there whole or not at all."""
    rows = [(slot_map.version, slot, shard) for slot, shard in enumerate(slot_map.shards)]
    spark.createDataFrame(rows, _MAP).coalesce(1).write.mode("append").parquet(folder)


def sharded(
    records: DataFrame, shards: int, key: str = "doc_id", slots: int = SLOTS, map_folder: str | None = None
) -> DataFrame:
    """``records (key, size, ...)`` with their shard, balanced by the sum of ``size``.

    Adds ``virtual_slot``, ``map_version``, ``shard`` and ``place``, the record's
    number within its shard, from 0 without gaps. Records of one slot follow each
    other there, so places are counted slot by slot in parallel and shifted by
    what precedes the slot.

    ``map_folder`` keeps the map's versions. A later run starts from the latest one
    and edits only what the new sizes or another number of shards ask for, so most
    records stay where they were; its number of slots holds then. One run at a
    time may use the folder. Without it the map starts afresh.

    The key should be unique: records that repeat it stay together. Null sizes
    count as 0. Columns of ``records`` with the added names are replaced. An
    empty table gives an empty result.
    """
    spark = records.sparkSession
    folder = map_folder or fresh_folder(spark, "slot-map")
    current = latest_map(spark, folder) if map_folder else None
    if current is None:
        current = first_map(shards, slots)
        add_version(spark, folder, current)
    slotted = with_slot(records.drop("map_version", "shard", "place"), key, len(current.shards))
    held = slot_sizes(slotted).collect()  # a row for each slot at most
    latest = rebalanced(current, {row.virtual_slot: row.bytes or 0 for row in held}, shards)
    if latest.shards == current.shards:
        latest = current
    else:
        add_version(spark, folder, latest)

    before, passed = [], [0] * shards
    for row in sorted(held, key=lambda r: r.virtual_slot):
        shard = latest.shards[row.virtual_slot]
        before.append((row.virtual_slot, latest.version, shard, passed[shard]))
        passed[shard] += row.records
    placed = spark.createDataFrame(before, "virtual_slot int, map_version int, shard int, passed long")

    in_slot = Window.partitionBy("virtual_slot").orderBy(key)
    return (
        slotted.withColumn("place", F.row_number().over(in_slot).cast("long"))
        .join(F.broadcast(placed), "virtual_slot")  # a row for each slot at most
        .withColumn("place", F.col("place") + F.col("passed") - 1)
        .drop("passed")
    )
