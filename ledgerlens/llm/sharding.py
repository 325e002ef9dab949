"""Stable placement of records in weighted shards by rendezvous hashing.

Every shard draws a number for each record from the record's key; the shard with the
best draw takes it. A draw depends on the key and on that shard alone, so a new shard
takes records only into itself, a removed one gives up only its own, and the others
keep theirs. Heavier shards draw better in proportion to their weight. All of it is
column expressions: placing records takes no shuffle and no Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerlens.llm.shared import stage

SHARDS = 8


def rendezvous_shard(key: Column | str, weights: Sequence[float]) -> Column:
    """The shard, from 0, that a record with this key belongs to.

    ``weights`` has one number of 0 or more per shard; at least one is above 0. A shard
    of weight 0 takes nothing. Records whose key is NULL share one shard.
    """
    if not any(w > 0 for w in weights) or any(w < 0 for w in weights):
        raise ValueError("weights must be 0 or more, with one above 0")
    draws = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            # 53 random bits as a number between 0 and 1, neither of them included
            chance = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + 0.5) / float(1 << 53)
            draws.append(F.struct((F.lit(float(weight)) / -F.log(chance)).alias("draw"), F.lit(shard).alias("shard")))
    return (F.greatest(*draws) if len(draws) > 1 else draws[0])["shard"]


def number_in_shards(rows: DataFrame) -> DataFrame:
    """Add ``slot``: the place of each row in its ``shard``, without gaps from 0.

    Rows are numbered within the partitions that they are read in, and each partition
    starts where those before it end. So no shard and no key has to fit one task.
    """
    names = rows.columns
    placed = stage(rows.select(F.struct("*").alias("row"), F.col("shard").alias("shard"), F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")), "placed-records")
    sizes = placed.groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = sizes.select("shard", "part", (F.sum("n").over(W.partitionBy("shard").orderBy("part")) - F.col("n")).alias("before"))
    own = F.row_number().over(W.partitionBy("shard", "part").orderBy("at")) - 1
    return placed.withColumn("own", own).join(before, ["shard", "part"]).select(*(F.col("row")[c].alias(c) for c in names), (F.col("own") + F.col("before")).alias("slot"))


def shard_documents(docs: DataFrame, weights: Sequence[float] = (1.0,) * SHARDS) -> DataFrame:
    """Manifest of the shards: doc_id, size, text_crc32, law, shard, slot and grown_shard per row.

    ``size`` is the text's UTF-8 bytes and one more for its end; a NULL text counts as an
    empty one. ``law`` is 'key': the shard follows from doc_id and the shards alone, so
    repeated rows and rows without doc_id stay together. ``grown_shard`` is the shard after
    one more of average weight is added. Other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    grown = [*weights, sum(weights) / len(weights)]
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
                       rendezvous_shard("doc_id", weights).alias("shard"), rendezvous_shard("doc_id", grown).alias("grown_shard"))
    numbered = number_in_shards(rows)
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table in eight shards of equal weight."""
    return shard_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
