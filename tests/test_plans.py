"""Physical plans: pushdown and pruning reach the scan, no Python in batch plans, bounded shuffles."""

import os

import pytest

from paysift.operators import ingest as ingest_ops
from paysift.plans import ingest, warehouse


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def test_report_scan_is_pruned_and_filtered(spark, folder):
    text = formatted(warehouse.volume_by_city(spark, folder))
    scan = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert "city" in scan and "amount" in scan
    for unused in ["merchant_upi_id", "device_type", "upi_app", "sender_upi_id"]:
        assert unused not in scan
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")][0]
    assert "IsNotNull(transaction_id)" in pushed and "LessThanOrEqual(amount,200000.0)" in pushed


@pytest.mark.parametrize("name", ["gold_bank_performance", "velocity_count", "top_merchants_by_value",
                                  "dedup_transactions", "duplicate_transactions_report"])
def test_batch_plans_have_no_python(spark, folder, name):
    p = plan_of(getattr(warehouse, name)(spark, folder))
    assert "EvalPython" not in p and "PythonUDF" not in p and "FlatMapGroupsInPandas" not in p


def test_routing_has_bounded_shuffles(spark, folder):
    df = ingest_ops.routes(ingest.routed_messages(spark, folder))
    p = plan_of(df)
    assert p.count("Exchange") <= 5 and "Window" in p
    assert "EvalPython" not in p


def test_dimensions_are_broadcast(spark, folder):
    for name in ["enrich_bank", "enrich_merchant", "known_banks_only"]:
        assert "BroadcastHashJoin" in plan_of(getattr(warehouse, name)(spark, folder)), name


def test_silver_partition_prune(spark, folder):
    from pyspark.sql import functions as F
    from paysift.sources import lake, tables
    from paysift import session
    root = session.work_folder(spark, "plan-test")
    path = lake.layer_path(root, "bronze")
    lake.write_bronze(tables.read_bronze_events(spark, folder), path, load="landed")
    df = lake.scan_bronze(spark, path).filter((F.col("year") == 2024) & (F.col("month") <= 6))
    text = formatted(df)
    assert "PartitionFilters: [isnotnull(year" in text


def test_routing_parses_each_body_once_per_scan(spark, folder):
    p = plan_of(ingest_ops.routes(ingest.routed_messages(spark, folder).filter("route = 'fraud'")))
    assert p.count("parseJson") <= 1 + p.count("FileScan")
