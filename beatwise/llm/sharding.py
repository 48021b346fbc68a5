"""Stable placement of documents on shards through a lookup table that the shards fill by preference.

Every shard has its own order of preference over the slots of a table of prime
size and the shards take turns claiming their first free slot.  All shards get
equally many slots, give or take one, and when a shard is added or removed few
slots change hands.  A document's key hashes to a slot; the small table is
broadcast, so placing a document costs one lookup and no shuffle.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwise.sources.tables import read_table

SLOTS = 65_537
SHARDS = 64


def is_prime(n: int) -> bool:
    return n > 1 and all(n % i for i in range(2, int(n**0.5) + 1))


def fill_slots(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The index of the shard that owns each slot.

    A shard's preferences run through all slots in steps of its own, which
    visits each slot once because the table's size is prime.
    """
    if not is_prime(slots) or len(shards) > slots or len(set(shards)) < len(shards) or not shards:
        raise ValueError("shard names must be distinct, at least one, and no more than a prime number of slots")
    digests = [hashlib.blake2b(name.encode(), digest_size=16).digest() for name in shards]
    following = [int.from_bytes(d[:8]) % slots for d in digests]
    steps = [int.from_bytes(d[8:]) % (slots - 1) + 1 for d in digests]
    owner, free = [-1] * slots, slots
    while free:
        for shard, step in enumerate(steps):
            slot = following[shard]
            while owner[slot] >= 0:
                slot = (slot + step) % slots
            owner[slot] = shard
            following[shard] = (slot + step) % slots
            free -= 1
            if not free:
                break
    return owner


def place_documents(docs: DataFrame, shards: list[str], key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """``docs`` with ``slot`` and ``shard``, the name of the shard that holds each row.

    Rows with equal keys share a shard.  Rows without a key are spread by the
    hash of all their columns.  Columns of ``docs`` named ``slot`` or
    ``shard`` are replaced.
    """
    spark = docs.sparkSession
    table = spark.createDataFrame(
        [(slot, shards[owner]) for slot, owner in enumerate(fill_slots(shards, slots))], "slot int, shard string"
    )
    rows = docs.drop("slot", "shard")
    hashed = F.coalesce(F.when(F.col(key).isNotNull(), F.xxhash64(key)), F.xxhash64(*rows.columns))
    slot = F.pmod(hashed, F.lit(slots)).cast("int")
    return rows.withColumn("slot", slot).join(F.broadcast(table), "slot").select(*rows.columns, "slot", "shard")


def write_shards(placed: DataFrame, path: str) -> None:
    """Store placed documents in one folder per shard."""
    placed.drop("slot").write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every row of ``documents``, with its size there in bytes."""
    docs = read_table(spark, data_dir, "documents")
    names = [f"shard-{i:03d}" for i in range(SHARDS)]
    placed = place_documents(docs.select("doc_id", "text"), names)
    return placed.select("doc_id", "slot", "shard", F.coalesce(F.octet_length("text"), F.lit(0)).alias("n_bytes"))
