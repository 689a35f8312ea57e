"""Near-duplicate documents: an n-gram Jaccard join over a MinHash LSH forest.

Texts with the same words in the same order collapse into one class first.  Each class has
a MinHash signature per tree of the forest; classes that share a signature prefix in some
tree become candidates.  Prefixes start at full depth and are shortened until the chance
of missing a pair at the threshold falls below the target.  Candidates are then verified
exactly: every group of candidates is compared in blocks of bounded size, so a large
group is spread over many tasks, and what leaves a task is one row per document, never
one per pair.

Empty or null texts have no shingles; they count as copies of each other.  A text shorter
than a shingle is one shingle.  Repeated rows with one id count as one document.
"""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from paysift.llm import hashing
from paysift.llm.components import connected_components
from paysift.llm.documents import KEY, TEXT, keyed, maybe_among, stored


def prefix_depth(threshold: float, trees: int, deepest: int, recall: float) -> int:
    """Shorten the matched prefix from `deepest` until a pair at `threshold` is found with
    at least the target probability in one of the trees."""
    depth = deepest
    while depth > 1 and 1 - (1 - threshold ** depth) ** trees < recall:
        depth -= 1
    return depth


def _signatures(words: int, trees: int, depth: int):
    salts = hashing.mix(np.arange(1, 2 * trees * depth + 1, dtype=np.uint64)) | np.uint64(1)

    def run(batches):
        for batch in hashing.record_pieces(batches):
            data, bounds = hashing.text_bytes(batch.column(1))
            tokens, at = hashing.word_hashes(data, bounds)
            power, inverse = hashing.powers(len(tokens) + 1)
            content = []
            for salt in (np.uint64(1), np.uint64(3)):
                total = np.zeros(len(tokens) + 1, np.uint64)
                np.cumsum(hashing.mix(tokens * salt) * power[:-1], out=total[1:])
                content.append(hashing.mix((total[at[1:]] - total[at[:-1]]) * inverse[at[:-1]]).view(np.int64))
            shingles, rows = hashing.shingle_hashes(tokens, at, words)
            full = np.flatnonzero(np.diff(rows))
            prefixes = np.zeros((len(full), trees), np.uint64)
            if len(full):
                for tree in range(trees):
                    for level in range(depth):
                        k = 2 * (tree * depth + level)
                        low = np.minimum.reduceat(shingles * salts[k] + salts[k + 1], rows[full])
                        prefixes[:, tree] = hashing.mix(prefixes[:, tree] * np.uint64(31) + low + np.uint64(tree))
            lists = np.zeros(batch.num_rows + 1, np.int32)
            lists[1:][full] = trees
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(content[0]), pa.array(content[1]),
                 pa.ListArray.from_arrays(np.cumsum(lists, dtype=np.int32), pa.array(prefixes.ravel().view(np.int64)))],
                [KEY, "s1", "s2", "prefixes"])
    return run


def _similar(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which pairs of shingle sets have at least the threshold's Jaccard similarity."""
    size = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(len(sets)), size)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    place = np.cumsum(shared) - 1
    row, column = row[shared[column]], place[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(column, (first, first + 4096))
        held = np.zeros((len(sets), min(4096, int(shared.sum()) - first)), np.float32)
        held[row[a:b], column[a:b] - first] = 1
        common += held @ held.T
    union = size[:, None] + size[None, :] - common
    return common >= threshold * union - 1e-6


def _verify(words: int, threshold: float):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.drop_duplicates(["component", "low", "high", "node"])
        data, bounds = hashing.text_bytes(pa.array(pdf[TEXT], pa.large_string()))
        shingles, at = hashing.shingle_hashes(*hashing.word_hashes(data, bounds), words)
        found = []
        for (_, low, high), rows in pdf.groupby(["component", "low", "high"]).indices.items():
            part = pdf.iloc[rows]
            linked = _similar([np.unique(shingles[at[r]:at[r + 1]]) for r in rows], threshold)
            side = part["mine"].to_numpy()
            linked &= side[:, None] != side[None, :] if low != high else ~np.eye(len(rows), dtype=bool)
            label = np.arange(len(rows))
            while True:
                lower = np.minimum(label, np.where(linked, label[None, :], len(rows)).min(axis=1))
                if (lower == label).all():
                    break
                label = lower
            nodes = part["node"].to_numpy()
            found.append(pd.DataFrame({"node": nodes, "head": nodes[label],
                                       "links": linked @ part["members"].to_numpy()}))
        return pd.concat(found) if found else pd.DataFrame({"node": [], "head": [], "links": []})
    return run


def similar_documents(spark: SparkSession, docs: DataFrame, threshold: float = 0.8, words: int = 5,
                      trees: int = 16, deepest: int = 10, recall: float = 0.99, block: int = 512) -> DataFrame:
    """One row per document key: its group, whether it stands for the group, and its links.

    `class_id` is the smallest key among the documents reached over links, `n_links` the
    number of other documents at or above the threshold, copies included.
    """
    depth = prefix_depth(threshold, trees, deepest, recall)
    signed = keyed(docs).mapInArrow(_signatures(words, trees, depth),
                                    f"{KEY} long, s1 long, s2 long, prefixes array<long>")
    signed = stored(spark, signed.groupBy(KEY).agg(F.min(F.struct("s1", "s2", "prefixes")).alias("s"))
                    .select(KEY, "s.*"), "signatures")
    classes = stored(spark, signed.groupBy("s1", "s2").agg(
        F.min(KEY).alias("node"), F.count("*").alias("members"), F.first("prefixes").alias("prefixes")), "classes")
    leaves = classes.select("node", F.explode("prefixes").alias("prefix"))
    heads = leaves.groupBy("prefix").agg(F.min("node").alias("head"), F.max("node").alias("last")).where("head < last")
    candidates = connected_components(spark, leaves.join(heads, "prefix").where("node <> head")
                                      .select(F.col("node").alias("a"), F.col("head").alias("b")).distinct())
    links = _verified(spark, docs, classes, candidates, words, threshold, block)
    groups = connected_components(spark, links.where("node <> head")
                                  .select(F.col("node").alias("a"), F.col("head").alias("b")))
    partners = links.groupBy("node").agg(F.sum("links").alias("links"))
    named = (classes.drop("prefixes").join(partners, "node", "left").join(groups, "node", "left")
             .select("s1", "s2", F.coalesce("component", "node").alias("class_id"),
                     (F.coalesce("links", F.lit(0)) + F.col("members") - 1).alias("n_links")))
    return (signed.select(KEY, "s1", "s2").join(named, ["s1", "s2"])
            .select(KEY, "class_id", (F.col(KEY) == F.col("class_id")).alias("stays"), "n_links"))


def _verified(spark, docs, classes, candidates, words, threshold, block):
    """Compare the texts of all candidate groups, each in pairs of blocks of `block` documents."""
    sizes = candidates.groupBy("component").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    placed = (candidates.join(sizes, "component").join(classes.select("node", "members"), "node")
              .withColumn("mine", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("component", "node", "members", "mine", F.least("mine", "other").alias("low"),
                      F.greatest("mine", "other").alias("high")))
    placed = stored(spark, placed, "candidates")
    packs = max(1, math.ceil(placed.count() / block))
    work = placed.withColumn("pack", F.pmod(F.xxhash64("component", "low", "high"), F.lit(packs)))
    texts = maybe_among(keyed(docs), placed.select("node"))
    return stored(spark, texts.join(work, F.col(KEY) == F.col("node")).drop(KEY)
                  .groupBy("pack").applyInPandas(_verify(words, threshold), "node long, head long, links long"),
                  "links")
