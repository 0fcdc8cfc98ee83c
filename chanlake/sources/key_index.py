"""Which messages a raw table holds, in hash buckets beside the table, so that a load reads only where its own keys can be.

Messages of one channel get neighbouring ids, and a load brings the newest ones. A bucket therefore takes whole blocks of
a channel's ids: a daily load touches a few buckets, however long the history is. Every load of the table is indexed when
the next one begins, from what it has stored, so a load that failed halfway leaves nothing wrong behind.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.sources.tables import finished_parts

BUCKETS = 256
IDS_PER_BLOCK = 1000
_ENTRY = "message_id bigint, channel_name string, landed_at timestamp, source_file string, source_pos int"
STORED_KEYS_SCHEMA = _ENTRY + ", load_id string, bucket int"


def key_bucket() -> Column:
    """The bucket of a row's message_id and channel_name."""
    block = F.floor(F.col("message_id") / IDS_PER_BLOCK)
    return F.pmod(F.xxhash64("channel_name", block), F.lit(BUCKETS)).cast("int")


def index_path(table_path: str) -> str:
    return table_path.rstrip("/") + "_keys"


def index_load(spark: SparkSession, table_path: str, load: str) -> None:
    """Index the keys that one load ('load_id=...') stored."""
    rows = spark.read.schema(_ENTRY + ", change int").parquet(os.path.join(table_path, load))
    rows = rows.where("message_id is not null and channel_name is not null and coalesce(change, 1) > 0").drop("change")
    # Rebalancing gives each bucket one file, and more to one that outgrows a task.
    (rows.withColumn("bucket", key_bucket()).hint("rebalance", F.col("bucket"))
     .write.mode("overwrite").partitionBy("bucket").parquet(os.path.join(index_path(table_path), load)))


def stored_keys(spark: SparkSession, table_path: str, incoming: DataFrame, load_id: str) -> DataFrame | None:
    """Index entries of all other loads in the buckets that the keys of `incoming` fall in; None for a new table.

    At most BUCKETS numbers come to the driver. They become a partition filter, so other buckets are not read.
    """
    own = f"load_id={load_id}"
    loads = finished_parts(spark, table_path).keys() - {own}
    if not loads:
        return None
    for load in sorted(loads - finished_parts(spark, index_path(table_path)).keys()):
        index_load(spark, table_path, load)
    keyed = incoming.where("message_id is not null and channel_name is not null")
    buckets = sorted(r[0] for r in keyed.select(key_bucket()).distinct().collect())
    entries = spark.read.schema(STORED_KEYS_SCHEMA).parquet(index_path(table_path))
    return entries.where(F.col("bucket").isin(buckets) & (F.col("load_id") != load_id))
