"""Lake jobs: Silver merges are append-only and idempotent; Gold tables are replaced in full."""

import os

from pyspark.sql import functions as F

from paysift import session
from paysift.operators import dedup
from paysift.plans import lake_jobs
from paysift.schemas import BRONZE_SCHEMA
from paysift.sources import lake, tables


def test_merge_is_idempotent_and_incremental(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    root = session.work_folder(spark, "test-lake")
    bronze_path, silver_path = lake.layer_path(root, "bronze"), lake.layer_path(root, "silver")
    lake.write_bronze(tables.read_bronze_events(spark, folder), bronze_path, load="landed")
    first = lake_jobs.run_bronze_to_silver(spark, bronze_path, silver_path,
                                           bronze_filter=(F.col("year") == 2024) & (F.col("month") <= 6))
    second = lake_jobs.run_bronze_to_silver(spark, bronze_path, silver_path)
    third = lake_jobs.run_bronze_to_silver(spark, bronze_path, silver_path)
    silver = lake.scan_silver(spark, silver_path)
    assert first.silver_rows_added > 0 and second.silver_rows_added > 0
    assert third.silver_rows_added == 0
    assert silver.count() == silver.select("transaction_id").distinct().count()
    assert silver.count() == first.silver_rows_added + second.silver_rows_added
    counts = lake_jobs.run_silver_to_gold(spark, silver_path, root)
    again = lake_jobs.run_silver_to_gold(spark, silver_path, root)
    assert counts == again and set(counts) == {"daily_gmv", "bank_performance", "fraud_summary",
                                               "upi_market_share", "amount_distribution"}
    gold_rows = lake.scan_gold(spark, root, "bank_performance").agg(F.sum("total_transactions")).first()[0]
    assert gold_rows == silver.count()


def test_lake_refresh_rerun_changes_nothing(spark, data_dir):
    from paysift.plans import ingest
    folder = os.path.join(data_dir, "sf0.001")
    root = session.work_folder(spark, "test-refresh")
    ingest.refresh_lake(spark, folder, root)
    first = {r.table_name: r.row_count for r in ingest.lake_table_counts(spark, root).collect()}
    ingest.refresh_lake(spark, folder, root)
    second = {r.table_name: r.row_count for r in ingest.lake_table_counts(spark, root).collect()}
    assert first == second
    bronze_events = tables.read_bronze_events(spark, folder).count()
    clean = ingest.replay_ingest(spark, folder).filter("route = 'clean'").count()
    assert first["bronze"] == bronze_events + clean


def test_registered_tables_read_every_stored_row(spark, data_dir):
    from paysift.plans import warehouse
    folder = os.path.join(data_dir, "sf0.001")
    out = {(r.database, r.table_name): r for r in warehouse.register_catalog(spark, folder).collect()}
    assert out[("bronze", "transactions")].row_count == tables.read_bronze_events(spark, folder).count()
    assert out[("bronze", "transactions")].partition_columns == ["year", "month", "day"]
    assert out[("silver", "transactions")].row_count == warehouse.silver_of(spark, folder).count()
    assert out[("silver", "transactions")].partition_columns == ["partition_year", "partition_month",
                                                                 "partition_bank"]
    assert all(out[("gold", m)].partition_columns == [] for m in
               ["daily_gmv", "bank_performance", "fraud_summary", "upi_market_share", "amount_distribution"])
    assert spark.sql("SHOW TABLES IN gold").count() == 5


def test_only_transactions_with_several_copies_are_shuffled(spark):
    made_up = [{"transaction_id": f"t{i if i < 90 else i % 7}", "timestamp": f"2024-01-0{1 + i % 5}", "amount": float(i % 3), "year": 2024} for i in range(120)]
    payments = spark.createDataFrame(made_up, BRONZE_SCHEMA)
    once, again = dedup.split_repeated(payments, "transaction_id")
    assert once.count() == 83 and again.count() == 37
    assert "hashpartitioning" not in once._jdf.queryExecution().executedPlan().toString()
    both = [sorted(map(str, f(payments).collect())) for f in (dedup.keep_first_copy_in_place, dedup.keep_first_copy)]
    assert both[0] == both[1] and len(both[0]) == 90
