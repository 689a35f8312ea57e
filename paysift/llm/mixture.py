"""Mixing sources to target weights with exact block quotas per output shard.

Every source gets a target number of words; sources that would have to repeat themselves
more than `most_repeats` times stop there, and the rest is shared again by weight.  A
source's documents are dealt into blocks by a hash.  The source supplies whole passes over
its blocks, then a part of one pass; the last document of that part is cut to hit the
target.  A splitting tree then deals the blocks to output shards: at each node the blocks
of every source for the left half are one draw from the multivariate hypergeometric
distribution.  A shard's path through the tree fixes its quotas and which stretch of each
source's permuted blocks it holds, so shards are disjoint and can be drawn independently.

Only one row per source comes to the driver.  Null sources are a source of their own;
documents without words are listed with nothing taken.  Equal input gives equal output.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.window import Window

from paysift.llm.documents import KEY, packed, row_key, stored

WORD = r"[^\x20\x09-\x0D]+"


def share_targets(sizes: dict, weights: tuple = (1, 2, 3), most_repeats: float = 3) -> dict:
    """Target words per source: all words shared by weight, none above its limit.

    Sources are ordered by code point, null last, and take the weights in turn.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets, open_, left = {}, set(order), float(sum(sizes.values()))
    while open_:
        total = sum(weight[s] for s in open_)
        full = {s for s in open_ if left * weight[s] / total > most_repeats * sizes[s]}
        if not full:
            return targets | {s: left * weight[s] / total for s in open_}
        targets |= {s: float(most_repeats * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_ -= full
    return targets


def shard_quotas(blocks: np.ndarray, shard: int, shards: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Walk the splitting tree to one shard: first block and number of blocks of every source."""
    first, left, low, high = np.zeros(len(blocks), np.int64), blocks.astype(np.int64), 0, shards
    while high - low > 1:
        middle = (low + high) // 2
        part = int(left.sum()) * (middle - low) // (high - low)
        draw = np.random.default_rng((seed, low, high)).multivariate_hypergeometric(left, part)
        if shard < middle:
            left, high = draw, middle
        else:
            first, left, low = first + draw, left - draw, middle
    return first, left


def _deal(spark: SparkSession, blocks: list[int], shards: int, seed: int) -> DataFrame:
    """(s, rank, shard): the shard of every block a source supplies."""
    counts = np.array(blocks, np.int64)

    def run(frames):
        for frame in frames:
            for shard in frame["id"]:
                first, n = shard_quotas(counts, int(shard), shards, seed)
                yield pd.DataFrame({"s": np.arange(len(n)), "first": first, "n": n, "shard": shard})[n > 0]

    return (spark.range(shards).mapInPandas(run, "s int, first long, n long, shard int")
            .select("s", F.explode(F.sequence("first", F.col("first") + F.col("n") - 1)).alias("rank"), "shard"))


def draw_mixture(spark: SparkSession, docs: DataFrame, weights: tuple = (1, 2, 3), most_repeats: int = 3,
                 block_words: int = 100_000, shard_words: int = 5_000_000, seed: int = 7) -> DataFrame:
    """One row per document: size, its source's size and target, and the copies that are drawn.

    `copies` lists the output shard and the number of words of each copy, `taken` their sum.
    """
    sized = stored(spark, docs.select(
        row_key().alias(KEY), "doc_id", "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    sizes = {r["source"]: r["words"] for r in sized.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    targets = share_targets(sizes, weights, most_repeats)
    plan = [(i, s, sizes[s], targets[s], int(round(targets[s])) // max(sizes[s], 1),
             int(round(targets[s])) % max(sizes[s], 1), -(-sizes[s] // block_words) or 1)
            for i, s in enumerate(sizes)]
    sources = spark.createDataFrame(plan, "s int, name string, source_size long, target double, "
                                          "passes int, rest long, parts int")
    rows = (sized.join(sources, F.col("source").eqNullSafe(F.col("name"))).drop("name")
            .withColumn("order", F.xxhash64(F.lit(seed), KEY))
            .withColumn("block", F.pmod(F.xxhash64(F.lit(seed + 1), KEY), "parts").cast("int")))
    permuted = Window.partitionBy("s").orderBy(F.xxhash64(F.lit(seed), "block"), "block")
    blocks = (rows.groupBy("s", "block", "passes", "rest").agg(F.sum("size").alias("words")).where("words > 0")
              .withColumn("place", F.row_number().over(permuted) - 1)
              .withColumn("before", F.sum("words").over(permuted) - F.col("words"))
              .withColumn("in_part", F.greatest(F.lit(0), F.least(F.col("rest") - F.col("before"), "words"))))
    blocks = stored(spark, blocks, "blocks")
    supply = {r["s"]: r for r in blocks.groupBy("s").agg(
        F.count("*").alias("n"), (F.first("passes") * F.count("*") + F.count_if(F.col("in_part") > 0)).alias("supplied")).collect()}
    counts = [supply[i]["supplied"] if i in supply else 0 for i in range(len(plan))]
    shards = max(1, -(-sum(sizes.values()) // shard_words))
    whole = (blocks.join(spark.createDataFrame([(i, r["n"]) for i, r in supply.items()], "s int, n long"), "s")
             .withColumn("pass", F.explode(F.sequence(F.lit(0), F.col("passes"))))
             .where("pass < passes or in_part > 0")
             .select("s", "block", "in_part", (F.col("pass") == F.col("passes")).alias("part"),
                     (F.col("pass") * F.col("n") + F.col("place")).alias("rank")))
    dealt = (whole.join(_deal(spark, counts, shards, seed), ["s", "rank"])
             .groupBy("s", "block").agg(F.max("in_part").alias("in_part"),
                                        F.sort_array(F.collect_list(F.struct("rank", "part", "shard"))).alias("draws")))
    within = Window.partitionBy("s", "block").orderBy("order", KEY).rowsBetween(Window.unboundedPreceding, -1)
    partial = F.greatest(F.lit(0), F.least(F.col("in_part") - F.col("ahead"), "size"))
    copies = F.filter(F.transform("draws", lambda d: F.struct(
        d["shard"].alias("shard"), F.when(d["part"], F.col("partial")).otherwise(F.col("size")).alias("words"))),
        lambda c: c["words"] > 0)
    return (rows.withColumn("ahead", F.coalesce(F.sum("size").over(within), F.lit(0)))
            .join(dealt, ["s", "block"], "left").withColumn("partial", partial)
            .withColumn("copies", F.coalesce(copies, F.array().cast("array<struct<shard:int,words:bigint>>")))
            .select(KEY, "doc_id", "size", "source_size", "target", "copies",
                    F.aggregate("copies", F.lit(0).cast("long"), lambda a, c: a + c["words"]).alias("taken")))


def first_words(text: Column, words: Column) -> Column:
    """The text up to the end of its n-th word, white space as it was."""
    pieces = F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    return F.array_join(F.slice(pieces, F.lit(1), words.cast("int")), "")


def mixed_documents(spark: SparkSession, docs: DataFrame, **options) -> DataFrame:
    """The mix itself: one row per drawn copy with its shard, shuffled inside each shard.

    A copy that is cut keeps its first words and its new length.  Extra columns stay; one named shard is replaced.
    """
    drawn = (draw_mixture(spark, docs, **options).where("taken > 0").dropDuplicates([KEY])
             .select(KEY, "size", F.posexplode("copies").alias("copy", "drawn")))
    text = F.when(F.col("drawn.words") < F.col("size"), first_words(F.col("_row.text"), F.col("drawn.words"))).otherwise(F.col("_row.text"))
    row = F.col("_row").withField("text", text).withField("n_chars", F.length(text).cast("long")).withField("shard", F.col("drawn.shard"))
    return (packed(docs).join(drawn, KEY).select(F.col("drawn.shard").alias("_to"), F.xxhash64(KEY, "copy").alias("_order"), row.alias("_row"))
            .repartition("_to").sortWithinPartitions("_to", "_order").select("_row.*"))
