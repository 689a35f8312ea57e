"""Reading the input tables stored as Parquet under one folder (one `<name>.parquet` each)."""

from pyspark.sql import DataFrame, SparkSession, functions as F

from paysift.schemas import BRONZE_COLUMNS, MESSAGE_COLUMNS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_bronze_events(spark: SparkSession, folder: str) -> DataFrame:
    """The Bronze landing table, columns in canonical order."""
    return read_table(spark, folder, "bronze_events").select(*BRONZE_COLUMNS)


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Queue messages; received_at as a UTC timestamp."""
    df = read_table(spark, folder, "upi_messages")
    return df.select(*[F.col(c).cast("timestamp").alias(c) if c == "received_at" else F.col(c)
                       for c in MESSAGE_COLUMNS])


def read_card_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "card_history")


def read_dim_bank(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dim_bank").select("bank_code", "bank_name", "upi_handle")


def read_dim_merchant(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dim_merchant").select("mcc_code", "category_name", "merchant_tier")
