"""Shards by a consistent-hash ring with virtual nodes and bounded loads.

Ids hash to one of ``SLOTS`` places on a ring.  A document belongs to the shard of the next virtual node
clockwise; where that shard is full, it goes on to the next one.  Capacities differ by at most one and add
up to the number of documents, so every shard ends up full: counts are at most one apart, while most
documents stay where the plain ring puts them when a shard is added.

Only counts per slot reach the driver, at most ``SLOTS`` rows whatever the input.  Null texts count as
empty.  Null and repeated ids are placed like any others; an empty table gives no rows.
"""

from __future__ import annotations

import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillpoint.llm.inputs import read_table

SLOTS = 1 << 15
VIRTUAL_NODES = 256


def ring(shards: int, virtual_nodes: int = VIRTUAL_NODES, slots: int = SLOTS) -> list[tuple[int, int]]:
    """``(slot, shard)`` of all virtual nodes in clockwise order.  A shard's nodes depend on its number alone."""
    return sorted((xxhash.xxh64_intdigest(f"{shard}/{node}") % slots, shard)
                  for shard in range(shards) for node in range(virtual_nodes))


def place(counts: dict[int, int], shards: int, virtual_nodes: int = VIRTUAL_NODES, slots: int = SLOTS) -> list[tuple[int, int, int, int, int]]:
    """Deal ``counts`` documents per slot to shards: ``(slot, from_rank, to_rank, shard, first_place)``.

    Ranks number a slot's documents from 0, the end excluded; places number a shard's documents.  All
    documents try their own shard first; those left over move on together, one virtual node at a time.
    """
    nodes, total = ring(shards, virtual_nodes, slots), sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used = [0] * shards
    waiting, node = [], 0
    for slot in sorted(counts):
        while node < len(nodes) and nodes[node][0] < slot:
            node += 1
        waiting.append((slot, 0, counts[slot], node))
    placed = []
    while waiting:
        left = []
        for slot, done, n, node in waiting:
            shard = nodes[node % len(nodes)][1]
            taken = min(n - done, room[shard] - used[shard])
            if taken:
                placed.append((slot, done, done + taken, shard, used[shard]))
                used[shard] += taken
            if done + taken < n:
                left.append((slot, done + taken, n, node + 1))
        waiting = left
    return placed


def assign_shards(rows: DataFrame, shards: int, key: Column, tie: Column) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``, a gapless number from 0 in the shard.

    ``key`` decides the place on the ring; ``key``, then ``tie``, order the rows of one place.
    """
    spark = rows.sparkSession
    hashed = F.xxhash64(key)
    at = F.pmod(hashed, F.lit(SLOTS)).cast("int")
    counts = dict(map(tuple, rows.groupBy(at).count().collect()))
    pieces = spark.createDataFrame(place(counts, shards), "_at int, _from long, _to long, shard int, _first long")
    ranked = rows.withColumn("_at", at).withColumn(
        "_rank", F.row_number().over(Window.partitionBy("_at").orderBy(hashed, key, tie)) - 1)
    return (ranked.join(F.broadcast(pieces), "_at").where("_rank >= _from and _rank < _to")
            .withColumn("slot", F.col("_first") + F.col("_rank") - F.col("_from"))
            .drop("_at", "_rank", "_from", "_to", "_first"))


def document_shards(spark: SparkSession, sf_dir: str, shards: int = 24) -> DataFrame:
    """Shard and place of every document; sizes are UTF-8 bytes and 8 more, as in a length-framed record."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, sf_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = assign_shards(rows, shards, F.col("doc_id"), F.struct("size", "text_crc32"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
