"""Sharding through fixed virtual slots.

A record's key is hashed into one of thousands of slots, and a small versioned table maps
slots to shards. Rebalancing or adding a shard edits that table and moves only the slots it
names. All work is done with Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from lexiclass.session import job_dir
from lexiclass.sources.tables import read_table

#: Fixed for the life of a data set; also the bound on the size of a slot map.
SLOTS = 8192


def with_slots(records: DataFrame, key: str, slots: int = SLOTS) -> DataFrame:
    """``records`` with the column ``virtual_slot``, decided by ``key`` alone (null keys share one slot)."""
    return records.withColumn("virtual_slot", F.pmod(F.xxhash64(key), F.lit(slots)).cast("int"))


def even_map(spark: SparkSession, shards: int, slots: int = SLOTS) -> DataFrame:
    """The first map of a data set, ``virtual_slot, shard``: slots dealt out in turn."""
    slot = F.col("id").cast("int")
    return spark.range(slots).select(slot.alias("virtual_slot"), (slot % shards).alias("shard"))


def rebalance(slot_map: DataFrame, slot_bytes: DataFrame, shards: int, only_to: int | None = None) -> DataFrame:
    """An edited copy of ``slot_map`` under which ``shards`` shards hold nearly equal bytes.

    ``slot_bytes`` has ``virtual_slot, bytes``; slots it lacks are empty. Slots are visited from
    the largest down. A slot stays where it is while its shard has room below the even
    share, else it moves to the shard that holds least, or to ``only_to`` when that is given
    (how a new shard takes slots without any other movement). The map is bounded by the number
    of slots, so it is folded as one array.
    """
    sized = slot_map.join(slot_bytes, "virtual_slot", "left").select(
        F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes"), "virtual_slot", "shard"
    )
    slots = sized.agg(
        F.sort_array(F.collect_list(F.struct("bytes", "virtual_slot", "shard")), asc=False).alias("slots"),
        (F.sum("bytes") / shards).alias("share"),
    )

    def place(state, slot):
        stays = F.element_at(state["loads"], slot["shard"] + 1) + slot["bytes"] <= F.col("share")
        target = F.when(stays, slot["shard"]).otherwise(
            F.lit(only_to)
            if only_to is not None
            else F.array_position(state["loads"], F.array_min(state["loads"])).cast("int") - 1
        )
        loads = F.transform(state["loads"], lambda load, i: load + F.when(i == target, slot["bytes"]).otherwise(0))
        moved = F.when(stays, F.array().cast("array<struct<virtual_slot:int,shard:int>>")).otherwise(
            F.array(F.struct(slot["virtual_slot"].alias("virtual_slot"), target.alias("shard")))
        )
        return F.struct(loads.alias("loads"), F.concat(state["moves"], moved).alias("moves"))

    begin = F.struct(
        F.array_repeat(F.lit(0).cast("long"), shards).alias("loads"),
        F.array().cast("array<struct<virtual_slot:int,shard:int>>").alias("moves"),
    )
    moves = slots.select(F.explode(F.aggregate("slots", begin, place)["moves"]).alias("m")).select(
        F.col("m.virtual_slot").alias("virtual_slot"), F.col("m.shard").alias("moved_to")
    )
    return slot_map.join(moves, "virtual_slot", "left").select(
        "virtual_slot", F.coalesce("moved_to", "shard").cast("int").alias("shard")
    )


def store_map(slot_map: DataFrame, folder: str, version: int) -> None:
    """Add one version of a map to the table at ``folder``; versions are never changed."""
    slot_map.coalesce(1).withColumn("version", F.lit(version)).write.partitionBy("version").mode("append").parquet(
        folder
    )


def load_map(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """A stored map, by default its newest version."""
    stored = spark.read.parquet(folder)
    if version is None:
        version = stored.agg(F.max("version")).first()[0]
    return stored.where(F.col("version") == version).select("virtual_slot", "shard")


def assign(records: DataFrame, slot_map: DataFrame, slot_rows: DataFrame, order: list[str]) -> DataFrame:
    """Each record's ``shard`` and its ``slot``, a place in that shard without gaps from 0.

    ``records`` has ``virtual_slot``; ``slot_rows`` counts the ``rows`` of each. Records are
    numbered inside their virtual slot by ``order`` and start behind the earlier slots of the
    shard, so no task ever sorts a whole shard.
    """
    before = W.partitionBy("shard").orderBy("virtual_slot").rowsBetween(W.unboundedPreceding, -1)
    starts = slot_map.join(slot_rows, "virtual_slot").select(
        "virtual_slot", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start")
    )
    place = F.row_number().over(W.partitionBy("virtual_slot").orderBy(*order))
    return (
        records.withColumn("place", place)
        .join(F.broadcast(starts), "virtual_slot")
        .withColumn("slot", (F.col("start") + F.col("place") - 1).cast("long"))
        .drop("start", "place")
    )


def shard_documents(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Spread all documents over shards of nearly equal bytes.

    A document's size is the UTF-8 length of its text (null: 0) plus 1. Returns ``doc_id,
    size, text_crc32, law, shard, slot, grown_shard, virtual_slot``; ``law`` is ``bytes``, and
    ``grown_shard`` is null because a map balanced by bytes is edited, not recomputed, when it
    grows (see :func:`rebalance`). An empty table gives no rows. Both versions of the map stay
    in the cluster's shared folder.
    """
    text = F.coalesce("text", F.lit(""))
    documents = with_slots(
        read_table(spark, folder, "documents").select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
        ),
        "doc_id",
    )
    maps = job_dir(spark, "slot_maps", unique=True)
    totals_at = job_dir(spark, "slot_totals", unique=True)
    documents.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).write.parquet(
        totals_at
    )
    totals = spark.read.parquet(totals_at)
    store_map(even_map(spark, shards), maps, 1)
    store_map(rebalance(load_map(spark, maps, 1), totals.select("virtual_slot", "bytes"), shards), maps, 2)
    placed = assign(
        documents, load_map(spark, maps, 2), totals.select("virtual_slot", "rows"), ["doc_id", "text_crc32", "size"]
    )
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )
