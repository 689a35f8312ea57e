"""Readers for the raw inputs in their native formats: card history CSV and dimension tables."""

from pyspark.sql import DataFrame, SparkSession, functions as F

from paysift.operators.backfill import with_row_index


def read_card_csv(spark: SparkSession, path: str) -> DataFrame:
    """Card history CSV read by header name, with a gap-free zero-based row position.

    Columns are taken by name and cast, since a CSV schema binds by position; files
    are numbered in name order and every split contributes its rows in file order.
    """
    raw = spark.read.option("header", "true").option("inferSchema", "false").csv(path)
    indexed = with_row_index(raw)
    return indexed.select(
        "row_index",
        F.col("Time").try_cast("double").alias("Time"),
        F.col("V1").try_cast("double").alias("V1"),
        F.col("Amount").try_cast("double").alias("Amount"),
        F.col("Class").try_cast("int").alias("Class"))


def read_dimension_jdbc(spark: SparkSession, url: str, table: str, columns: list,
                        properties: dict | None = None) -> DataFrame:
    """A reference table from a relational database; only `columns` are fetched."""
    df = spark.read.jdbc(url, table, properties=properties or {})
    return df.select(*columns)


def read_dim_bank_jdbc(spark: SparkSession, url: str, properties: dict | None = None) -> DataFrame:
    return read_dimension_jdbc(spark, url, "dim_bank", ["bank_code", "bank_name", "upi_handle"], properties)


def read_dim_merchant_jdbc(spark: SparkSession, url: str, properties: dict | None = None) -> DataFrame:
    return read_dimension_jdbc(spark, url, "dim_merchant", ["mcc_code", "category_name", "merchant_tier"],
                               properties)
