"""A training corpus from raw documents, in stages that each write what they keep.

Toxic documents go first, then near duplicates, repeated passages and documents that leak
benchmark items; the last stage mixes the sources to their target weights.  Every stage
takes the documents its predecessor kept and, but for the last, returns the same columns.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from paysift import session
from paysift.llm import toxicity
from paysift.llm.decontaminate import benchmark_passages
from paysift.llm.documents import KEY, TEXT, packed_texts, score_texts, stored
from paysift.llm.mixture import mixed_documents
from paysift.llm.repeated_text import remove_repeated_text
from paysift.llm.similar_documents import similar_documents
from paysift.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity is 0.5 or more."""
    session.prepare(spark)
    model = toxicity.train_toxicity(docs, read_table(spark, sf_dir, "labels"))
    scored = score_texts(docs.select(F.struct("*").alias("_row"), F.col("text").alias(TEXT)), model.score, {"toxicity": pa.float64()})
    return scored.where("toxicity < 0.5").select("_row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one of repeated rows.

    Different texts under one id are documents of their own.
    """
    session.prepare(spark)
    rows = packed_texts(spark, docs)
    kept = similar_documents(spark, _texts(rows)).where("stays").select(KEY)
    return rows.join(kept, KEY).dropDuplicates([KEY]).select("_row.*")


def _texts(rows: DataFrame) -> DataFrame:
    return rows.select(F.col(KEY).alias("doc_id"), "_row.text")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 200 bytes or more that occur more than once; no document is dropped.

    A character that a cut would split goes with the passage.
    """
    session.prepare(spark)
    rows = packed_texts(spark, docs)
    left = remove_repeated_text(spark, _texts(rows), whole_characters=True).where("n_removed > 0").dropDuplicates([KEY])
    whole = F.col("kept").cast("string")
    cut = F.col("_row").withField("text", whole).withField("n_chars", F.length(whole).cast("long"))
    return (rows.join(left.select(KEY, "kept"), KEY, "left")
            .select(F.when(F.col("kept").isNull(), F.col("_row")).otherwise(cut).alias("_row")).select("_row.*"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    session.prepare(spark)
    rows = packed_texts(spark, docs)
    leaks = stored(spark, benchmark_passages(spark, _texts(rows), read_table(spark, sf_dir, "benchmark")).select(KEY).distinct(), "leaks")
    return rows.join(leaks, KEY, "left_anti").select("_row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw the sources by weight into shuffled output shards; one row per drawn copy."""
    session.prepare(spark)
    return mixed_documents(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("mixture", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written to the shared folder and reread."""
    session.prepare(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), name)
    return docs
