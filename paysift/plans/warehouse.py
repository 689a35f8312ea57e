"""Queries over the Bronze landing table and the Silver and Gold tables derived from it.

Each function takes a SparkSession and the folder holding the input tables and
returns a DataFrame.  Report queries derive Silver in the same plan (no write), so
Catalyst prunes every column the report does not use down to the Bronze scan.
Queries whose job is to write a layer run the job into a fresh lake folder under
the session's checkpoint folder and return what they read back.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from paysift import session
from paysift.operators import dedup, gold, quality, reports, risk, settlement, silver as silver_ops, velocity
from paysift.operators.enrich import enrich_bank as _enrich_bank, enrich_merchant as _enrich_merchant, \
    known_banks_only as _known_banks_only
from paysift.plans import lake_jobs
from paysift.schemas import SILVER_COLUMNS
from paysift.sources import lake, tables


def _bronze(spark: SparkSession, folder: str) -> DataFrame:
    session.prepare(spark)
    return tables.read_bronze_events(spark, folder)


def silver_of(spark: SparkSession, folder: str, columns: list | None = None) -> DataFrame:
    """Silver as bronze_to_silver derives it from the folder's Bronze table, unwritten.

    With `columns`, only those Silver columns are produced (and read from Bronze).
    """
    return silver_ops.bronze_to_silver(_bronze(spark, folder), columns=columns)


def _gold_written(spark: SparkSession, folder: str, metric: str) -> DataFrame:
    root = session.work_folder(spark, f"gold-{metric}")
    silver = silver_of(spark, folder, gold.GOLD_INPUTS[metric])
    lake.write_gold(gold.GOLD_BUILDERS[metric](silver), root, metric)
    return lake.scan_gold(spark, root, metric)


# --- Gold tables (each replaces its folder in full and is read back) ----------

def gold_daily_gmv(spark: SparkSession, folder: str) -> DataFrame:
    return _gold_written(spark, folder, "daily_gmv")


def gold_bank_performance(spark: SparkSession, folder: str) -> DataFrame:
    return _gold_written(spark, folder, "bank_performance")


def gold_fraud_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _gold_written(spark, folder, "fraud_summary")


def gold_upi_market_share(spark: SparkSession, folder: str) -> DataFrame:
    return _gold_written(spark, folder, "upi_market_share")


def gold_amount_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return _gold_written(spark, folder, "amount_distribution")


# --- Reports ------------------------------------------------------------------

def platform_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.platform_totals(_bronze(spark, folder))


def app_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    silver = silver_of(spark, folder, gold.GOLD_INPUTS["upi_market_share"])
    return reports.app_leaderboard(gold.gold_upi_market_share(silver))


def fraud_rate_by_bank(spark: SparkSession, folder: str) -> DataFrame:
    return reports.fraud_rate_by_bank(silver_of(spark, folder, ["sender_bank_code", "is_fraud"]))


def top_categories_by_gmv(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_categories_by_gmv(silver_of(spark, folder, ["merchant_category_name", "amount"]))


def app_market_share(spark: SparkSession, folder: str) -> DataFrame:
    return reports.app_market_share(silver_of(spark, folder, ["upi_app", "amount"]))


def volume_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return reports.volume_by_city(silver_of(spark, folder, ["city", "amount"]))


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_trend(
        silver_of(spark, folder, ["partition_year", "partition_month", "amount", "is_fraud"]))


def daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_volume(
        silver_of(spark, folder, ["transaction_date", "amount", "is_fraud", "status"]))


def hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hourly_profile(silver_of(spark, folder, ["transaction_hour", "amount", "is_fraud"]))


def risk_band_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.risk_band_summary(
        silver_of(spark, folder, ["data_quality_flag", "is_fraud", "fraud_score", "amount"]))


def failure_reason_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return reports.failure_reason_breakdown(
        silver_of(spark, folder, ["sender_bank_code", "failure_reason", "status", "amount"]))


def top_merchants_by_value(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_merchants_by_value(silver_of(spark, folder, ["merchant_upi_id", "amount"]))


def silver_partition_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.silver_partition_sizes(
        silver_of(spark, folder, ["partition_year", "partition_month", "partition_bank", "is_fraud"]))


def approx_unique_senders(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_unique_senders(
        silver_of(spark, folder, ["upi_app", "partition_year", "partition_month", "sender_upi_id"]))


def amount_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.amount_percentiles(silver_of(spark, folder, ["merchant_category_name", "amount"]))


def bank_failure_ranking(spark: SparkSession, folder: str) -> DataFrame:
    bp = gold.gold_bank_performance(silver_of(spark, folder, gold.GOLD_INPUTS["bank_performance"]))
    return reports.bank_failure_ranking(bp, tables.read_dim_bank(spark, folder))


def unknown_bank_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.unknown_bank_report(_bronze(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.late_arrivals(_bronze(spark, folder))


def bank_settlement(spark: SparkSession, folder: str) -> DataFrame:
    """What each bank owes or is owed per day, over successful rupee payments."""
    return settlement.bank_settlement(silver_of(spark, folder, settlement.SETTLEMENT_COLUMNS), tables.read_dim_bank(spark, folder))


def velocity_count(spark: SparkSession, folder: str) -> DataFrame:
    return velocity.velocity_count(silver_of(spark, folder, ["transaction_id", "sender_upi_id", "timestamp"]))


def sender_burst_leaders(spark: SparkSession, folder: str) -> DataFrame:
    return velocity.sender_burst_leaders(velocity.velocity_count(silver_of(spark, folder, ["transaction_id", "sender_upi_id", "timestamp"])))


# --- Row-level Silver steps ---------------------------------------------------

def silver_quality_filter(spark: SparkSession, folder: str) -> DataFrame:
    return quality.silver_quality_filter(_bronze(spark, folder))


def silver_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected rows are written to the quarantine table and read back."""
    root = session.work_folder(spark, "quarantine")
    path = lake.layer_path(root, "quarantine")
    quality.silver_rejects(_bronze(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def dedup_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.dedup_transactions(quality.silver_quality_filter(_bronze(spark, folder)))


def duplicate_transactions_report(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.duplicate_transactions_report(_bronze(spark, folder))


def conflicting_copies_report(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.conflicting_copies_report(quality.silver_quality_filter(_bronze(spark, folder)))


def fraud_only(spark: SparkSession, folder: str) -> DataFrame:
    columns = ["transaction_id", "amount", "fraud_score", "data_quality_flag", "city", "upi_app"]
    return silver_ops.fraud_only(silver_of(spark, folder, [*columns, "is_fraud"]))


def enrich_bank(spark: SparkSession, folder: str) -> DataFrame:
    silver = silver_of(spark, folder, ["transaction_id", "sender_bank_code", "sender_bank_name"])
    return _enrich_bank(silver, tables.read_dim_bank(spark, folder))


def enrich_merchant(spark: SparkSession, folder: str) -> DataFrame:
    columns = ["transaction_id", "merchant_category_code", "merchant_category_name", "merchant_tier"]
    return _enrich_merchant(silver_of(spark, folder, columns), tables.read_dim_merchant(spark, folder))


def known_banks_only(spark: SparkSession, folder: str) -> DataFrame:
    silver = silver_of(spark, folder, ["transaction_id", "sender_bank_code", "amount"])
    return (_known_banks_only(silver, tables.read_dim_bank(spark, folder))
            .select("transaction_id", "sender_bank_code", "amount"))


def enriched_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Silver written with bank names, category names and tiers filled from the reference tables."""
    silver = _enrich_bank(silver_of(spark, folder), tables.read_dim_bank(spark, folder)).drop("matched")
    silver = _enrich_merchant(silver, tables.read_dim_merchant(spark, folder)).drop("matched")
    path = lake.layer_path(session.work_folder(spark, "enriched"), "silver")
    lake.write_silver(silver.select(*SILVER_COLUMNS), path)
    return lake.scan_silver(spark, path)


# --- Lake jobs ------------------------------------------------------------------

def _landed_bronze(spark: SparkSession, folder: str, name: str) -> str:
    """Land the folder's Bronze table as the lake's JSON Bronze layer; returns the lake root."""
    root = session.work_folder(spark, name)
    lake.write_bronze(_bronze(spark, folder), lake.layer_path(root, "bronze"), load="landed")
    return root


def bronze_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    root = _landed_bronze(spark, folder, "lake")
    lake_jobs.run_bronze_to_silver(spark, lake.layer_path(root, "bronze"), lake.layer_path(root, "silver"))
    return lake.scan_silver(spark, lake.layer_path(root, "silver"))


def silver_merge_new(spark: SparkSession, folder: str) -> DataFrame:
    """Two merges into one Silver: first the first half of 2024's landing folders, then everything."""
    root = _landed_bronze(spark, folder, "lake")
    bronze_path, silver_path = lake.layer_path(root, "bronze"), lake.layer_path(root, "silver")
    first_half = (F.col("year") == 2024) & (F.col("month") <= 6)
    lake_jobs.run_bronze_to_silver(spark, bronze_path, silver_path, bronze_filter=first_half)
    lake_jobs.run_bronze_to_silver(spark, bronze_path, silver_path)
    return lake.scan_silver(spark, silver_path)


def _built_lake(spark: SparkSession, folder: str) -> str:
    root = _landed_bronze(spark, folder, "lake")
    lake_jobs.run_bronze_to_silver(spark, lake.layer_path(root, "bronze"), lake.layer_path(root, "silver"))
    lake_jobs.run_silver_to_gold(spark, lake.layer_path(root, "silver"), root)
    return root


def silver_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    return lake_jobs.gold_row_counts(spark, _built_lake(spark, folder))


def layer_counts(spark: SparkSession, folder: str) -> DataFrame:
    return lake_jobs.layer_counts(spark, _built_lake(spark, folder))


def register_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Build a lake and register it; tables of an earlier run are pointed at the new files."""
    return lake_jobs.register_catalog(spark, _built_lake(spark, folder), replace=True)


def lake_quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Checks of every layer of a built lake, also those that nothing fails."""
    root = _built_lake(spark, folder)
    silver = lake.scan_silver(spark, lake.layer_path(root, "silver"))
    gold_tables = {m: lake.scan_gold(spark, root, m) for m in gold.GOLD_METRICS}
    return (quality.layer_checks(lake.scan_bronze(spark, lake.layer_path(root, "bronze")), "bronze")
            .unionByName(quality.layer_checks(silver, "silver")).unionByName(quality.gold_balance(silver, gold_tables)))


def fraud_rule_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Precision and recall of both fraud signals over labelled history, at every threshold."""
    return risk.fraud_rule_backtest(scored_history(spark, folder))


def scored_history(spark: SparkSession, folder: str) -> DataFrame:
    needed = ["transaction_id", "sender_upi_id", "timestamp", "is_fraud", "fraud_score", "status"]
    return risk.scored_history(silver_of(spark, folder, needed))
