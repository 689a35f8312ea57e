"""The warehouse's star schema: payment facts with date, bank, category, payer and payee dimensions.

Every dimension gives each distinct value, null included, a key that never changes.  A load
adds the values that a dimension lacks and the payments that the facts lack, so it can be
repeated, also after a stop between two tables.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from paysift import session
from paysift.plans.warehouse import silver_of
from paysift.sources import tables
from paysift.sources.lake import path_exists

# dimension: the Silver column that it holds
DIMENSIONS = {"date": "transaction_date", "bank": "sender_bank_code", "category": "merchant_category_code",
              "payer": "sender_upi_id", "payee": "merchant_upi_id"}
MEASURES = ["amount", "status", "is_fraud"]
PARTITION_BITS = 33


def _existing(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    return spark.read.schema(like.schema).parquet(path) if path_exists(spark, path) else like.limit(0)


def load_dimension(spark: SparkSession, members: DataFrame, name: str, path: str) -> DataFrame:
    """Append the members (value, attributes) that the dimension lacks, each with a new key.

    A key is the writing task's number and a position in it, counted on from the last load,
    so no task has to number all members.
    """
    key, value = f"{name}_key", DIMENSIONS[name]
    keyed = members.withColumn(key, F.monotonically_increasing_id())
    known = _existing(spark, path, keyed)
    last = known.agg(F.max(key)).first()[0]
    base = 0 if last is None else ((last >> PARTITION_BITS) + 1) << PARTITION_BITS
    old = known.select(F.col(value).alias("_known"))
    fresh = members.join(old, members[value].eqNullSafe(old["_known"]), "left_anti")
    fresh.withColumn(key, F.monotonically_increasing_id() + F.lit(base)).write.mode("append").parquet(path)
    return spark.read.schema(keyed.schema).parquet(path)


def _members(silver: DataFrame, column: str, reference: DataFrame | None = None) -> DataFrame:
    """The distinct values of a Silver column, with those and the attributes of a reference table."""
    values = silver.select(column).distinct()
    if reference is None:
        return values
    return (values.union(reference.select(column)).distinct()
            .join(reference, column, "left"))


def load_star(spark: SparkSession, silver: DataFrame, banks: DataFrame, merchants: DataFrame, root: str) -> None:
    """Load Silver's payments and their dimensions under `root`, then check every key."""
    silver = session.stored(silver.select("transaction_id", *DIMENSIONS.values(), *MEASURES), "star-input")
    references = {"bank": banks.select(F.col("bank_code").alias("sender_bank_code"), "bank_name"),
                  "category": merchants.select(F.col("mcc_code").alias("merchant_category_code"), "category_name", "merchant_tier")}
    facts = silver
    for name, column in DIMENSIONS.items():
        members = load_dimension(spark, _members(silver, column, references.get(name)), name, f"{root}/dim_{name}")
        keys = members.select(f"{name}_key", F.col(column).alias("_value"))
        facts = facts.join(keys, facts[column].eqNullSafe(keys["_value"]), "left").drop("_value", column)
    facts = facts.select("transaction_id", *[f"{n}_key" for n in DIMENSIONS], *MEASURES)
    loaded = _existing(spark, f"{root}/fact_payments", facts).select("transaction_id")
    facts.join(loaded, "transaction_id", "left_anti").write.mode("append").parquet(f"{root}/fact_payments")
    broken = broken_keys(spark, root)
    if broken:
        raise ValueError(f"Facts whose key does not find exactly one row: {broken}")


def broken_keys(spark: SparkSession, root: str) -> dict[str, int]:
    """Per dimension, the number of distinct fact keys without exactly one row; dimensions in order are left out."""
    facts = spark.read.parquet(f"{root}/fact_payments")
    found = {}
    for name in DIMENSIONS:
        key = f"{name}_key"
        rows = spark.read.parquet(f"{root}/dim_{name}").groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
        found[name] = (facts.select(key).distinct().join(rows, key, "left")
                       .where(F.coalesce("_rows", F.lit(0)) != 1).count())
    return {name: n for name, n in found.items() if n}


def read_star(spark: SparkSession, root: str) -> DataFrame:
    """The payment facts, each joined to its row of every dimension."""
    star = spark.read.parquet(f"{root}/fact_payments")
    for name in DIMENSIONS:
        star = star.join(spark.read.parquet(f"{root}/dim_{name}"), f"{name}_key")
    return star.select("transaction_id", *[f"{n}_key" for n in DIMENSIONS], "transaction_date", "sender_bank_code", "bank_name",
                       "merchant_category_code", "category_name", "merchant_tier", "sender_upi_id", "merchant_upi_id", *MEASURES)


def load_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Load the folder's payments into a new star schema and read them back through their dimensions."""
    silver = silver_of(spark, folder, ["transaction_id", *DIMENSIONS.values(), *MEASURES])
    root = session.work_folder(spark, "star")
    load_star(spark, silver, tables.read_dim_bank(spark, folder), tables.read_dim_merchant(spark, folder), root)
    return read_star(spark, root)
