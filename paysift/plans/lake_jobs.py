"""Lake jobs: Bronze -> Silver (append-only merge), Silver -> Gold, catalog registration.

Paths are arguments, so the same jobs run against local folders or object stores.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from paysift.operators.dedup import keep_first_copy_in_place
from paysift.operators.gold import GOLD_BUILDERS, GOLD_METRICS
from paysift.operators.silver import bronze_to_silver
from paysift.session import lookup
from paysift.sources import lake


@dataclass
class SilverRunReport:
    bronze_rows: int
    silver_rows_added: int
    silver_fraud_added: int


def _silver_totals(spark: SparkSession, silver_path: str) -> tuple[int, int]:
    """Rows and fraud rows of a Silver table (0, 0 when it does not exist yet); reads two columns."""
    r = (lake.scan_silver(spark, silver_path)
         .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("is_fraud"), F.lit(1))).alias("f")).first())
    return int(r["n"]), int(r["f"])


def _ids_held(spark: SparkSession, bronze: DataFrame, silver_path: str) -> DataFrame:
    """The transaction ids of `bronze` that Silver holds."""
    key, held = F.xxhash64("transaction_id").alias("_key"), lake.scan_silver(spark, silver_path).select("transaction_id")
    again = lookup(held.select(key).join(bronze.select(key), "_key", "left_semi").distinct(), "keys-in-silver")
    return lookup(held.withColumn("_key", key).join(again, "_key", "left_semi").select("transaction_id").distinct(), "ids-in-silver")


def merge_into_silver(spark: SparkSession, bronze: DataFrame, silver_path: str,
                      processed_at: Column | None = None) -> SilverRunReport:
    """Append the Silver rows of `bronze` whose transaction_id Silver does not hold yet.

    Existing Silver files are never rewritten, so reruns and incremental loads add
    nothing twice.  Only hashes of transaction ids are compared with all of Silver; the ids
    found there are then looked up in full, and whole rows move once, to their folders.  The
    report's counts come from aggregate scans that read one or two columns.
    """
    before_rows, before_fraud = _silver_totals(spark, silver_path)
    candidates = bronze_to_silver(bronze, processed_at, keep=keep_first_copy_in_place)
    fresh = candidates.join(_ids_held(spark, bronze, silver_path), "transaction_id", "left_anti") if before_rows else candidates
    lake.write_silver(fresh, silver_path, mode="append")
    after_rows, after_fraud = _silver_totals(spark, silver_path)
    bronze_rows = bronze.select("year").agg(F.count(F.lit(1))).first()[0]
    return SilverRunReport(bronze_rows=int(bronze_rows), silver_rows_added=after_rows - before_rows,
                           silver_fraud_added=after_fraud - before_fraud)


def run_bronze_to_silver(spark: SparkSession, bronze_path: str, silver_path: str,
                         processed_at: Column | None = None, bronze_filter: Column | None = None
                         ) -> SilverRunReport:
    """Read Bronze JSON (explicit schema, landing folders) and merge it into Silver.

    `bronze_filter` may restrict the landing folders read (year, month, day prune folders).
    """
    bronze = lake.scan_bronze(spark, bronze_path)
    if bronze_filter is not None:
        bronze = bronze.filter(bronze_filter)
    return merge_into_silver(spark, bronze, silver_path, processed_at)


def run_silver_to_gold(spark: SparkSession, silver_path: str, root: str,
                       created_at: Column | None = None) -> dict[str, int]:
    """Rebuild the five Gold tables from Silver, replacing each in full; returns rows per table."""
    silver = lake.scan_silver(spark, silver_path)
    for metric in GOLD_METRICS:
        lake.write_gold(GOLD_BUILDERS[metric](silver, created_at), root, metric)
    return {r["metric_type"]: int(r["row_count"]) for r in gold_row_counts(spark, root).collect()}


def gold_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """One row per Gold table with the rows it holds, read from each table's own folder."""
    parts = [lake.scan_gold(spark, root, m).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(m).alias("metric_type"), "row_count") for m in GOLD_METRICS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def layer_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of Bronze, Silver (with its fraud rows) and each Gold table of a built lake."""
    bronze = lake.scan_bronze(spark, lake.layer_path(root, "bronze"))
    silver = lake.scan_silver(spark, lake.layer_path(root, "silver"))
    b = bronze.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("bronze").alias("layer"), F.lit("transactions").alias("table_name"), "row_count",
        F.lit(None).cast("long").alias("fraud_count"))
    s = silver.agg(F.count(F.lit(1)).alias("row_count"),
                   F.count(F.when(F.col("is_fraud"), F.lit(1))).alias("fraud_count")).select(
        F.lit("silver").alias("layer"), F.lit("transactions").alias("table_name"), "row_count",
        "fraud_count")
    g = gold_row_counts(spark, root).select(
        F.lit("gold").alias("layer"), F.col("metric_type").alias("table_name"), "row_count",
        F.lit(None).cast("long").alias("fraud_count"))
    return b.unionByName(s).unionByName(g)


def _quote(path: str) -> str:
    return path.replace("'", "\\'")


def _stored_at(spark: SparkSession, table: str, path: str) -> bool:
    found = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").select("data_type").first()
    plain = lambda p: p.rstrip("/").split(":")[-1]
    return found is not None and plain(found[0]) == plain(path)


def register_catalog(spark: SparkSession, root: str, replace: bool = False) -> DataFrame:
    """Register Bronze, Silver and the Gold tables as SQL tables over their stored files.

    A table of that name over other files is only dropped with `replace`; its files stay.
    The partition columns are those the catalog reports, without `load`, which only tells
    which write landed the rows.

    Schemas and partitions come from storage; partitions are recovered after each
    registration so a new table is not empty.  Re-registering the same locations is a no-op.
    """
    from paysift.schemas import BRONZE_SCHEMA
    bronze_cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in BRONZE_SCHEMA.fields) + ", load string"
    tables = [
        ("bronze", "transactions", lake.layer_path(root, "bronze"),
         f"({bronze_cols}) USING json PARTITIONED BY (load, year, month, day)", True),
        ("silver", "transactions", lake.layer_path(root, "silver"), "USING parquet", True),
    ] + [("gold", m, lake.gold_path(root, m), "USING parquet", False) for m in GOLD_METRICS]
    rows = []
    for db, name, path, spec, parts in tables:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
        full = f"{db}.{name}"
        if spark.catalog.tableExists(full) and not _stored_at(spark, full, path):
            if not replace:
                raise ValueError(f"{full} is registered over other files; pass replace=True to point it at {path}")
            spark.sql(f"DROP TABLE {full}")
        if not spark.catalog.tableExists(full):
            spark.sql(f"CREATE TABLE {full} {spec} LOCATION '{_quote(path)}'")
        if parts:
            spark.catalog.recoverPartitions(full)
        rows.append((db, name, [c.name for c in spark.catalog.listColumns(full) if c.isPartition and c.name != "load"]))
    counts = None
    for db, name, parts in rows:
        c = spark.table(f"{db}.{name}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(db).alias("database"), F.lit(name).alias("table_name"),
            F.array(*[F.lit(p) for p in parts]).cast("array<string>").alias("partition_columns"),
            "row_count")
        counts = c if counts is None else counts.unionByName(c)
    return counts
