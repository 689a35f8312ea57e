"""How document filters interact: what each removes at every place in every order.

Filters overlap, so what one removes depends on those before it.  Documents are first
reduced to cells: per source, the set of filters a document fails (a bit mask) and whether
it is labelled good or toxic.  A recursive query then extends each prefix of an order by a
letter not yet used, carrying the bits applied so far beside every possible mask.  Each
level of the recursion gives the figures of that step; its size depends on the number of
filters only.  Joined with the counted cells, it gives whole numbers of documents.

A null text counts as empty, a null source as the empty source.  A document repeats another
if any smaller id has the same text; rows of one id, and rows without an id, repeat nothing.
Where labels repeat an id, one label of 1 is enough.  An empty table gives no rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from paysift.llm.documents import stored

FILTERS = "ABCDE"
COPY_BIT = 16

STEPS_SQL = """
WITH RECURSIVE steps(prefix, letter, applied, bit, mask) AS (
  SELECT '', '', 0, 0, CAST(id AS INT) FROM range({masks})
  UNION ALL
  SELECT concat(prefix, next), next, applied | (1 << place), 1 << place, mask
  FROM steps LATERAL VIEW posexplode(split({filters}, '')) AS place, next
  WHERE (applied & (1 << place)) = 0
)
SELECT prefix, letter, CAST(length(prefix) AS INT) AS step, mask,
       (mask & applied) = 0 AS kept,
       (mask & bit) <> 0 AND (mask & (applied ^ bit)) = 0 AS removed,
       (mask & bit) <> 0 AND (mask & (applied ^ bit)) <> 0 AS redundant,
       mask = bit AS unique_fail
FROM steps WHERE prefix <> ''
"""


def text_failures(text: str = "text") -> Column:
    """Bits of the filters that look at one text alone: A 1, B 2, C 4 and D 8.

    A: under 200 words.  B: less than half of the words are distinct.  C: over 2% capital
    letters A to Z.  D: holds one of # $ % & * |.  Words are runs without ASCII white space.
    """
    words, distinct = F.size("words"), F.size(F.array_distinct("words"))
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    failed = [words < 200, 100 * distinct < 50 * words, 100 * capitals > 2 * F.length(text),
              F.col(text).rlike(r"[#$%&*|]")]
    return sum((f.cast("int") * (1 << i) for i, f in enumerate(failed)), F.lit(0))


def failure_cells(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, mask, n, good, toxic): documents of each source that fail exactly the filters in `mask`.

    Copies are found by grouping text hashes, counted before they meet, so a text that
    fills a third of the table is a few rows per task.
    """
    texts = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    split = texts.withColumn("words", F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""))
    judged = split.select("doc_id", "part", F.sha2("text", 256).alias("same"), text_failures().alias("bits"))
    marks = labels.groupBy(F.col("doc_id").alias("labelled")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    marked = (judged.join(marks, F.col("doc_id") == F.col("labelled"), "left")
              .select("doc_id", "part", "same", "bits", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("good", "toxic")]))
    group = ["same", "bits", "part", "good", "toxic"]
    per_id = marked.groupBy("doc_id", *group).agg(F.count("*").alias("n"))
    first = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n"))
    cells = stored(spark, per_id.groupBy(*group).agg(
        F.sum("n").alias("n"), F.min(first).alias("first"),
        F.coalesce(F.sum(F.when(F.col("doc_id").isNull(), F.col("n"))), F.lit(0)).alias("nameless")), "text-cells")
    lowest = cells.groupBy("same").agg(F.min("first.doc_id").alias("lowest"))
    fresh = F.col("nameless") + F.when(F.col("first.doc_id") == F.col("lowest"), F.col("first.n")).otherwise(0)
    sides = F.array(F.struct(F.col("bits").alias("mask"), fresh.alias("n")),
                    F.struct((F.col("bits") + COPY_BIT).alias("mask"), (F.col("n") - fresh).alias("n")))
    return (cells.join(lowest, "same").select("part", "good", "toxic", F.inline(sides)).where("n > 0")
            .groupBy("part", "mask").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"),
                                         F.sum(F.col("n") * F.col("toxic")).alias("toxic")))


def filter_interactions(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per source, order of the filters and step, with that step's counts.

    `shapley` sums what the step's filter removes over all orders, wherever it stands.
    """
    cells = stored(spark, failure_cells(spark, docs, labels), "mask-cells")
    steps = stored(spark, spark.sql(STEPS_SQL, masks=1 << len(FILTERS), filters=FILTERS), "filter-steps")
    total = lambda flag, n="n": F.sum(F.when(F.col(flag), F.col(n)).otherwise(0)).cast("long")
    figures = (cells.join(F.broadcast(steps), "mask").groupBy("part", "prefix", "letter", "step")
               .agg(total("kept").alias("kept"), total("removed").alias("removed"), total("redundant").alias("redundant"),
                    total("unique_fail").alias("unique_fails"), total("removed", "good").alias("good_lost"),
                    total("removed", "toxic").alias("toxic_lost")))
    orders = steps.where(F.col("step") == len(FILTERS)).select(F.col("prefix").alias("filter_order")).distinct()
    places = orders.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS))))).withColumn(
        "prefix", F.expr("substr(filter_order, 1, step)")).drop("step")
    placed = stored(spark, figures.join(F.broadcast(places), "prefix"), "audit")
    shares = placed.groupBy("part", "letter").agg(F.sum("removed").alias("shapley"))
    return placed.join(shares, ["part", "letter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
