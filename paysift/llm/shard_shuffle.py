"""Global shuffle of a document table into training shards of equal length.

Two passes, as when a corpus doesn't fit in memory.  The first scatters documents over
buckets by a seeded hash; a bucket is small enough for one task's memory.  There a
Fisher-Yates shuffle puts it in random order, and the bucket is written.  The second pass
lays the buckets end to end and cuts that sequence into shards whose row counts differ by
at most one.

Every row gets a place, repeated ones too: the hash covers the id, the text and the part of
the input that a row comes from, so that copies spread over the buckets as other documents
do.  Null ids and texts are ordinary rows, and an empty table gives empty shards.  The
document travels as one struct, so its own columns can have any name.
"""

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from paysift.llm.documents import stored
from paysift.operators.backfill import prefix_sums

ROW_BYTES = 16


def row_size(text: str = "text") -> Column:
    """UTF-8 bytes of the text, none if null, and a fixed amount for the rest of a row."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long")


def shuffled_shards(spark: SparkSession, docs: DataFrame, shards: int = 40, bucket_bytes: int = 64 << 20,
                    seed: int = 7) -> DataFrame:
    """(document, shard, slot): each input row as a struct, its shard and its gapless place there.

    `bucket_bytes` is the text that one task holds at once.  Raise it with the executors'
    memory: the number of buckets is the input's size over it.
    """
    buckets = max(1, -(-(docs.agg(F.sum(row_size())).first()[0] or 0) // bucket_bytes))
    spread = F.xxhash64(F.lit(seed), "doc_id", "text", F.spark_partition_id())
    scattered = (docs.select(F.struct("*").alias("document"), spread.alias("hash"))
                 .withColumn("bucket", F.pmod("hash", F.lit(buckets)).cast("int"))
                 .repartitionById(buckets, "bucket").sortWithinPartitions("bucket", "hash"))
    permuted = (scattered.groupBy("bucket").agg(F.collect_list("document").alias("held"))
                .select("bucket", F.shuffle("held", seed).alias("held"))
                .select("bucket", F.posexplode("held").alias("place", "document")))
    written = stored(spark, permuted, "buckets")
    counts = stored(spark, written.groupBy("bucket").agg(F.count("*").alias("rows")), "bucket-rows")
    each, longer = divmod(counts.agg(F.sum("rows")).first()[0] or 0, shards)
    ends = prefix_sums(counts, "bucket", ["rows"])
    at = written.join(ends, "bucket").withColumn("at", F.col("cumulative_rows") - F.col("rows") + F.col("place"))
    in_longer = F.col("at") < longer * (each + 1)
    beyond = F.col("at") - longer * (each + 1)
    shard = F.when(in_longer, F.expr(f"at div {each + 1}")).otherwise(longer + F.floor(beyond / max(each, 1)))
    slot = F.when(in_longer, F.col("at") % (each + 1)).otherwise(F.pmod(beyond, F.lit(max(each, 1))))
    return at.select("document", shard.cast("int").alias("shard"), slot.cast("long").alias("slot"))


def write_shards(shuffled: DataFrame, path: str) -> None:
    """Write the documents under `shard=<n>/`, each file in the order of the slots."""
    fields = [c for c in shuffled.schema["document"].dataType.names if c.lower() not in ("shard", "slot")]
    (shuffled.select("shard", "slot", *[F.col("document").getField(c).alias(c) for c in fields])
     .sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path))
