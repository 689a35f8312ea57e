"""Decoding, counters, sinks and round trips over the message and card tables."""

import json
import os
import re

import pytest
from pyspark.sql import functions as F

from paysift.plans import ingest, warehouse


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_decode_types_follow_json_types(spark, folder):
    d = ingest.decode_messages(spark, folder)
    raw = spark.read.parquet(f"{folder}/upi_messages.parquet").dropDuplicates()
    assert d.count() == raw.count()
    rows = d.filter("parsed").select("message_id", "batch_id", "received_at", "amount", "amount_is_number",
                                     "is_fraud", "transaction_id").collect()
    bodies = {(r.message_id, r.batch_id, r.received_at): r.body for r in
              raw.select("message_id", "batch_id", F.col("received_at").cast("timestamp"), "body").collect()}
    for r in rows:
        p = json.loads(bodies[(r.message_id, r.batch_id, r.received_at)])
        amt = p.get("amount")
        is_num = isinstance(amt, (int, float)) and not isinstance(amt, bool)
        assert r.amount_is_number == is_num
        if is_num:
            assert r.amount == float(amt)
        flag = p.get("is_fraud")
        assert r.is_fraud == (flag if isinstance(flag, bool) else None)
        tid = p.get("transaction_id")
        assert r.transaction_id == (tid if isinstance(tid, str) else None)


def test_payment_fields_leave_a_body_in_one_pass(spark, folder):
    for view in (ingest.decode_messages, ingest.validate_events):
        plan = view(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
        assert "variant_get" in plan
        assert not re.search(r"variant_get\([^()]*, \$\.", plan)


def test_reject_summary_adds_up(spark, folder):
    summary = ingest.reject_summary(spark, folder).collect()
    total = spark.read.parquet(f"{folder}/upi_messages.parquet").dropDuplicates().count()
    assert sum(r.deliveries for r in summary) == total
    assert {r.outcome for r in summary} <= {"error", "valid", "missing_field", "not_a_number", "invalid_amount",
                                            "unknown_bank", "invalid_currency"}


def test_counters_partition_deliveries(spark, folder):
    c = ingest.ingest_counters(spark, folder).collect()
    routes = ingest.replay_ingest(spark, folder)
    assert sum(r.processed + r.errors for r in c) == routes.count()
    for r in c:
        assert r.processed == r.valid + r.fraud + r.invalid + r.duplicates
    by_route = {r.route: r["count"] for r in routes.groupBy("route").count().collect()}
    assert sum(r.valid for r in c) == by_route.get("clean", 0)
    assert sum(r.duplicates for r in c) == by_route.get("duplicate", 0)


def test_sinks_round_trip(spark, folder):
    routes = ingest.replay_ingest(spark, folder)
    n = {r.route: r["count"] for r in routes.groupBy("route").count().collect()}
    bronze = ingest.sink_bronze(spark, folder)
    assert bronze.count() == n["clean"]
    assert bronze.select("transaction_id").distinct().count() == n["clean"]
    assert bronze.filter(F.col("original_index").isNotNull() | F.col("data_source").isNotNull()).count() == 0
    dead = ingest.sink_dead_letters(spark, folder)
    assert dead.count() == n.get("error", 0) + n.get("invalid", 0)
    assert dead.filter(F.col("reason").isNull() | (F.col("reason") == "")).count() == 0
    alerts = ingest.sink_fraud_alerts(spark, folder)
    assert alerts.count() == n.get("fraud", 0)
    assert alerts.filter(F.col("arrival_date").isNull()).count() == 0
    outbox = ingest.render_alerts(spark, folder)
    assert outbox.count() == n.get("fraud", 0)


def test_prefix_sums_over_many_blocks(spark):
    from paysift.operators.backfill import prefix_sums
    df = spark.range(0, 20000).select(F.col("id").alias("chunk"), (F.col("id") % 3).alias("rows"))
    out = prefix_sums(df, "chunk", ["rows"], block=128).orderBy("chunk").collect()
    running = 0
    for r in out:
        running += r.chunk % 3
        assert r.cumulative_rows == running


def test_approximate_reports_within_bounds(spark, folder):
    exact = {(r.upi_app, r.partition_year, r.partition_month): r.unique_senders
             for r in warehouse.gold_upi_market_share(spark, folder).collect()}
    for r in warehouse.approx_unique_senders(spark, folder).collect():
        e = exact[(r.upi_app, r.partition_year, r.partition_month)]
        assert abs(r.estimated_senders - e) <= 0.05 * e
    silver = warehouse.silver_of(spark, folder, ["merchant_category_name", "amount"]).toPandas()
    for r in warehouse.amount_percentiles(spark, folder).collect():
        g = silver[silver.merchant_category_name == r.merchant_category_name] \
            if r.merchant_category_name is not None else silver[silver.merchant_category_name.isna()]
        vals = sorted(g.amount)
        n = len(vals)
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            import math
            target = math.ceil(q * n)
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_fraud_alerts_by_hour_matches_routes(spark, folder):
    from paysift.plans.ingest import routed_messages
    fraud = routed_messages(spark, folder).filter("route = 'fraud'").select(
        "received_at", "sender_bank_code", "fraud_reason", "amount").toPandas()
    got = {(r.arrival_hour, r.sender_bank_code): r for r in ingest.fraud_alerts_by_hour(spark, folder).collect()}
    assert sum(r.alerts for r in got.values()) == len(fraud)
    for (hour, bank), g in fraud.groupby([fraud.received_at.dt.hour, "sender_bank_code"]):
        r = got[(hour, bank)]
        assert r.alerts == len(g)
        assert r.velocity_alerts == int(g.fraud_reason.str.startswith("Velocity fraud").sum())
        assert r.velocity_alerts + r.flag_alerts == r.alerts
        assert abs(r.total_amount_inr - round(sum(round(a * 100) for a in g.amount) / 100, 2)) < 1e-9
