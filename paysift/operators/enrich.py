"""Lookups against the fixed bank and merchant-category reference tables.

The dimensions have a fixed, small size (tens of rows), checked by `bounded`
before they are broadcast; every join keeps the fact side's partitioning
and all its columns.
"""

from pyspark.sql import DataFrame, functions as F

MAX_DIMENSION_ROWS = 100_000


def bounded(dim: DataFrame, limit: int = MAX_DIMENSION_ROWS) -> DataFrame:
    """Broadcast a dimension after checking it is small; larger ones join by shuffle."""
    n = dim.limit(limit + 1).count()
    return F.broadcast(dim) if n <= limit else dim


def enrich_bank(df: DataFrame, banks: DataFrame) -> DataFrame:
    """Fill a missing sender_bank_name from the bank table by exact code; keep unmatched rows."""
    dim = bounded(banks.select(F.col("bank_code").alias("_code"), F.col("bank_name").alias("_name"),
                               F.lit(True).alias("_hit")))
    j = df.join(dim, df["sender_bank_code"] == dim["_code"], "left")
    return (j.withColumn("sender_bank_name", F.coalesce("sender_bank_name", "_name"))
            .withColumn("matched", F.coalesce("_hit", F.lit(False))).drop("_code", "_name", "_hit"))


def enrich_merchant(df: DataFrame, merchants: DataFrame) -> DataFrame:
    """Fill missing category name and tier by exact MCC; existing values are never overwritten."""
    dim = bounded(merchants.select(F.col("mcc_code").alias("_mcc"), F.col("category_name").alias("_name"),
                                   F.col("merchant_tier").alias("_tier"), F.lit(True).alias("_hit")))
    j = df.join(dim, df["merchant_category_code"] == dim["_mcc"], "left")
    return (j.withColumn("merchant_category_name", F.coalesce("merchant_category_name", "_name"))
            .withColumn("merchant_tier", F.coalesce("merchant_tier", "_tier"))
            .withColumn("matched", F.coalesce("_hit", F.lit(False))).drop("_mcc", "_name", "_tier", "_hit"))


def known_banks_only(df: DataFrame, banks: DataFrame) -> DataFrame:
    """Rows whose bank code is in the bank table (exact text), each kept once."""
    dim = bounded(banks.select(F.col("bank_code").alias("sender_bank_code")))
    return df.join(dim, "sender_bank_code", "left_semi")
