"""The language-model data jobs over a folder of tables; each returns its full result."""

from pyspark.sql import DataFrame, SparkSession, functions as F

from paysift import session
from paysift.llm import class_model, language, line_quality, page_text, toxicity
from paysift.llm.decontaminate import benchmark_passages
from paysift.llm.documents import KEY, fold
from paysift.llm.fill_in_middle import fill_in_middle, restored
from paysift.llm.filter_audit import filter_interactions
from paysift.llm.mixture import draw_mixture
from paysift.llm.repeated_text import remove_repeated_text
from paysift.llm.shard_shuffle import row_size, shuffled_shards
from paysift.llm.similar_documents import similar_documents
from paysift.sources.tables import read_table


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, folder, "documents")


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    session.prepare(spark)
    texts = page_text.page_texts(spark, read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weight takes."""
    drawn = draw_mixture(spark, _documents(spark, folder))
    return drawn.select("doc_id", "size", "source_size", "target", "taken")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from the labels outside fold 0 of 5."""
    docs = _documents(spark, folder)
    model = toxicity.train_toxicity(docs, read_table(spark, folder, "labels"))
    return _judged(toxicity.score_toxicity(docs, model), 0.5)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, learned from the labels outside fold 0 of 5."""
    docs = _documents(spark, folder)
    model = line_quality.train_quality(docs, read_table(spark, folder, "labels"))
    return _judged(line_quality.score_quality(docs, model), 0.3)


def _judged(scored: DataFrame, least: float) -> DataFrame:
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= least).cast("int").alias("predicted"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from the documents outside fold 2 of 4."""
    docs = _documents(spark, folder)
    named = language.identify_language(docs, language.train_language(docs))
    return named.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def class_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log chances of every document, learned from the documents outside fold 1 of 5."""
    docs = _documents(spark, folder)
    scored = class_model.score_texts(spark, docs, docs.where(fold("doc_id", 5) != 1))
    return scored.withColumn("held_out", fold("doc_id", 5) == 1)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the place and similarity of the passage."""
    found = benchmark_passages(spark, _documents(spark, folder), read_table(spark, folder, "benchmark"))
    return found.withColumnRenamed(KEY, "doc_id")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates and its number of links."""
    docs = _documents(spark, folder)
    return similar_documents(spark, docs).withColumnRenamed(KEY, "doc_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without its repeated passages."""
    left = remove_repeated_text(spark, _documents(spark, folder))
    return left.select("doc_id", (F.col("n_kept") + F.col("n_removed")).alias("n_bytes"),
                       "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def shuffled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and place of every document after a global shuffle into 40 shards of equal length."""
    placed = shuffled_shards(spark, _documents(spark, folder))
    row = placed.select("document.doc_id", "document.text", "shard", "slot")
    return row.select("doc_id", row_size().alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
                      F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def middle_samples(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is cut for fill-in-the-middle training, with a digest of the sample and of its way back."""
    made = fill_in_middle(_documents(spark, folder))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(), 256).alias("restored_sha256"))


def filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove at each step of every order, per source."""
    return filter_interactions(spark, _documents(spark, folder), read_table(spark, folder, "labels"))
