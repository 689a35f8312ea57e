"""Bringing the lake up to date run by run, each on new messages only, with an audit log."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from paysift import session
from paysift.plans import lake_jobs
from paysift.sources import lake, tables
from paysift.streaming import landing

AUDIT_SCHEMA = ("run_quarter string, deliveries long, clean long, fraud long, invalid long, errors long, duplicates long, "
                "silver_added long, silver_rows long")


def _silver_rows(spark: SparkSession, root: str) -> DataFrame:
    return lake.scan_silver(spark, lake.layer_path(root, "silver")).agg(F.count("*").alias("rows"))


def audit_log(spark: SparkSession, root: str) -> DataFrame:
    """One row per finished run."""
    return lake.read_layer(spark, lake.layer_path(root, "audit-log"), AUDIT_SCHEMA).select(
        *[c.split()[0] for c in AUDIT_SCHEMA.split(", ")])


def run_quarter(spark: SparkSession, messages: DataFrame, root: str, start: dt.datetime) -> None:
    """Ingest the deliveries received in the quarter from `start` on, then update Silver, Gold and the log.

    Deduplication and velocity carry on from the ledger, and Silver only gains rows.  A run that is
    in the log is over: repeating it changes nothing.  One that stopped midway is repeated whole
    and logs what it added in all, since Silver's size before its first attempt is on record.
    """
    name = f"{start.year}-Q{(start.month + 2) // 3}"
    if not audit_log(spark, root).where(F.col("run_quarter") == name).isEmpty():
        return
    begun = lake.layer_path(root, "runs-begun")
    sizes = lambda: lake.read_layer(spark, begun, "silver_before long, load string").where(F.col("load") == name)
    if sizes().isEmpty():
        lake.write_load(_silver_rows(spark, root).withColumnRenamed("rows", "silver_before"), begun, name)
    end = (start.replace(day=1) + dt.timedelta(days=95)).replace(day=1)
    landing.land(spark, messages.where((F.col("received_at") >= start) & (F.col("received_at") < end)), root, name)
    silver = lake.layer_path(root, "silver")
    lake_jobs.merge_into_silver(spark, lake.scan_bronze(spark, lake.layer_path(root, "bronze"), name), silver)
    lake_jobs.run_silver_to_gold(spark, silver, root)
    n = lambda route: F.count_if(F.col("route") == route)
    done = (landing.entries(spark, root).where((F.col("load") == name) & F.col("corrects").isNull())
            .agg(F.count("*").alias("deliveries"), n("clean").alias("clean"), n("fraud").alias("fraud"), n("invalid").alias("invalid"),
                 n("error").alias("errors"), n("duplicate").alias("duplicates")))
    entry = done.select(F.lit(name).alias("run_quarter"), "*",
                        (_silver_rows(spark, root).scalar() - sizes().select("silver_before").scalar()).alias("silver_added"),
                        _silver_rows(spark, root).scalar().alias("silver_rows"))
    lake.write_load(entry, lake.layer_path(root, "audit-log"), name)


def run_all_quarters(spark: SparkSession, messages: DataFrame, root: str) -> None:
    """One run per calendar quarter (UTC) that has deliveries, oldest first."""
    starts = messages.select(F.date_trunc("quarter", "received_at").cast("date").alias("q")).distinct().collect()
    for day in sorted(r["q"] for r in starts if r["q"]):
        run_quarter(spark, messages, root, dt.datetime(day.year, day.month, 1, tzinfo=dt.timezone.utc))


def incremental_lake_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The audit log after the lake took in the message table quarter by quarter."""
    session.prepare(spark)
    root = session.work_folder(spark, "incremental")
    history = tables.read_bronze_events(spark, folder)
    lake.write_bronze(history, lake.layer_path(root, "bronze"), "history")
    lake_jobs.merge_into_silver(spark, history, lake.layer_path(root, "silver"))
    run_all_quarters(spark, tables.read_messages(spark, folder), root)
    return audit_log(spark, root)
