"""Sharding through fixed virtual slots.

A record hashes to one of a fixed number of slots for ever; a small versioned
table says which shard holds each slot. Rebalancing edits that table, so only
the records of the moved slots move. Bytes are summed per slot before anything
reaches the driver, which sees at most ``n_slots`` rows.

Null texts weigh only the per-record overhead; records with a null id are
spread by their size and checksum; an empty table gives an empty result; other
columns are ignored.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.stored import read_documents, written
from quarry.sources.storage import run_folder

N_SLOTS = 8192
RECORD_OVERHEAD = 8


@dataclass(frozen=True)
class SlotMap:
    """Shard of every slot; ``version`` grows with each edit."""

    version: int
    n_shards: int
    shards: tuple[int, ...]

    @classmethod
    def balanced(cls, slot_bytes: list[int], n_shards: int) -> "SlotMap":
        """Give each slot, largest first, to the shard with the fewest bytes."""
        loads = [(0, s) for s in range(n_shards)]
        shards = [0] * len(slot_bytes)
        for slot in sorted(range(len(slot_bytes)), key=lambda s: (-slot_bytes[s], s)):
            load, shard = loads[0]
            shards[slot] = shard
            heapq.heapreplace(loads, (load + slot_bytes[slot], shard))
        return cls(1, n_shards, tuple(shards))

    def rebalanced(self, slot_bytes: list[int], n_shards: int | None = None) -> "SlotMap":
        """The next version: slots leave shards above the mean for the emptiest ones.

        ``n_shards`` may be larger than before, which fills the new shards.
        """
        n = n_shards or self.n_shards
        if n < self.n_shards:
            raise ValueError("a slot map can only keep or add shards")
        loads, held = [0] * n, [[] for _ in range(n)]
        for slot, shard in enumerate(self.shards):
            loads[shard] += slot_bytes[slot]
            held[shard].append(slot)
        mean, shards = sum(slot_bytes) / n, list(self.shards)
        room = [(load, s) for s, load in enumerate(loads) if load < mean]
        heapq.heapify(room)
        for giver in sorted(range(n), key=lambda s: -loads[s]):
            for slot in sorted(held[giver], key=lambda s: -slot_bytes[s]):
                size = slot_bytes[slot]
                if not room or not size or loads[giver] - size < mean:
                    continue
                load, taker = room[0]
                if load + size >= loads[giver]:
                    continue
                heapq.heapreplace(room, (load + size, taker))
                loads[giver] -= size
                loads[taker] = load + size
                shards[slot] = taker
        return SlotMap(self.version + 1, n, tuple(shards))

    def save(self, spark: SparkSession, path: str) -> None:
        """Add this version to the map table at ``path``."""
        rows = [(self.version, self.n_shards, slot, shard) for slot, shard in enumerate(self.shards)]
        (spark.createDataFrame(rows, "version int, n_shards int, slot int, shard int")
         .coalesce(1).write.mode("append").parquet(path))

    @classmethod
    def load(cls, spark: SparkSession, path: str, version: int | None = None) -> "SlotMap":
        """The given version of the map table at ``path``, else the newest."""
        table = spark.read.parquet(path)
        version = version or table.agg(F.max("version")).first()[0]
        rows = table.where(F.col("version") == version).orderBy("slot").collect()
        return cls(version, rows[0].n_shards, tuple(r.shard for r in rows))


def with_virtual_slot(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      n_slots: int = N_SLOTS) -> DataFrame:
    """(id, size, text_crc32, virtual_slot) per record."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    df = docs.select(F.col(id_col), (F.octet_length(text) + F.lit(RECORD_OVERHEAD)).cast("long").alias("size"),
                     F.crc32(text.cast("binary")).alias("text_crc32"))
    key = F.when(F.col(id_col).isNull(), F.xxhash64("size", "text_crc32")).otherwise(F.xxhash64(id_col))
    return df.withColumn("virtual_slot", F.pmod(key, F.lit(n_slots)).cast("int"))


def slot_totals(records: DataFrame, n_slots: int = N_SLOTS) -> tuple[list[int], list[int]]:
    """Bytes and records of every slot."""
    sizes, counts = [0] * n_slots, [0] * n_slots
    for r in records.groupBy("virtual_slot").agg(F.sum("size").alias("b"), F.count("*").alias("n")).collect():
        sizes[r.virtual_slot], counts[r.virtual_slot] = r.b, r.n
    return sizes, counts


def place(records: DataFrame, slots: SlotMap, counts: list[int], id_col: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot``, the record's gapless place within its shard.

    A shard stores its virtual slots one after another, so a record's place is
    its slot's offset plus its rank inside the slot; no task sorts a shard.
    """
    filled, rows = [0] * slots.n_shards, []
    for slot, shard in enumerate(slots.shards):
        rows.append((slot, shard, filled[shard]))
        filled[shard] += counts[slot]
    where = records.sparkSession.createDataFrame(rows, "virtual_slot int, shard int, offset long")
    rank = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(id_col, "text_crc32", "size"))
    return (records.withColumn("rank", rank)
            .join(F.broadcast(where), "virtual_slot")  # one row per virtual slot
            .withColumn("slot", F.col("offset") + F.col("rank") - 1)
            .drop("offset", "rank"))


def shard_documents(spark: SparkSession, folder: str, n_shards: int = 24) -> DataFrame:
    """Every document's shard, balanced by bytes through a stored slot map."""
    records = written(with_virtual_slot(read_documents(spark, folder)), "shard_records")
    sizes, counts = slot_totals(records)
    slots = SlotMap.balanced(sizes, n_shards)
    slots.save(spark, run_folder(spark, "slot_map"))
    return place(records, slots, counts).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
        F.lit(slots.version).alias("map_version"))
