"""Reruns of a load replace exactly what that load wrote; layers read back whatever they hold."""

import pytest
from pyspark.sql import functions as F

from paysift.operators.decode import validate_events
from paysift.operators.ingest import render_alerts
from paysift.plans import lake_jobs
from paysift.schemas import BRONZE_SCHEMA, MESSAGE_SCHEMA
from paysift.sources import lake


def bronze(spark, ids, bank="HDFC", day=1, timestamp="2024-01-02T10:00:00"):
    fields = {"timestamp": timestamp, "sender_bank_code": bank, "amount": 10.0, "status": "success", "year": 2024, "month": 1, "day": day}
    return spark.createDataFrame([{"transaction_id": i, **fields} for i in ids], BRONZE_SCHEMA)


def test_a_load_replaces_its_own_rows_only(spark, tmp_path):
    path = f"{tmp_path}/bronze"
    lake.write_bronze(bronze(spark, ["a", "b"]), path, "one")
    lake.write_bronze(bronze(spark, ["c"]), path, "two")
    held = lambda: sorted(r[0] for r in lake.scan_bronze(spark, path).select("transaction_id").collect())
    for ids, day in ((["a", "b"], 1), (["a", "b", "d"], 1), (["b"], 2), ([], 1)):
        lake.write_bronze(bronze(spark, ids, day=day), path, "one")
        assert held() == sorted(ids + ["c"])


def test_silver_survives_an_empty_first_run_and_odd_bank_codes(spark, tmp_path):
    path = f"{tmp_path}/silver"
    assert lake_jobs.merge_into_silver(spark, bronze(spark, []), path).silver_rows_added == 0
    rows = bronze(spark, ["a"], "007").union(bronze(spark, ["b"], "", timestamp="junk"))
    assert lake_jobs.merge_into_silver(spark, rows, path).silver_rows_added == lake.scan_silver(spark, path).count()
    assert lake_jobs.merge_into_silver(spark, rows, path).silver_rows_added == 0
    assert lake.scan_silver(spark, path).where(~F.col("partition_bank").eqNullSafe(F.col("sender_bank_code"))).isEmpty()


def test_sinks_that_were_never_written_are_empty(spark, tmp_path):
    for scan in (lake.scan_bronze, lake.scan_silver, lake.scan_fraud_alerts, lake.scan_dead_letters, lake.scan_outbox):
        assert scan(spark, f"{tmp_path}/none").isEmpty()


def test_alerts_lie_in_plain_date_folders_and_a_load_replaces_only_its_own(spark, tmp_path):
    import datetime as dt
    root = f"{tmp_path}/alerts"
    def write(load, rows):
        lake.write_fraud_alerts(spark.createDataFrame(
            [(i, 1, dt.datetime(2024, 3, d, 23), "why", "{}") for i, d in rows],
            "transaction_id string, message_id long, received_at timestamp, fraud_reason string, body string"), root, load)
    held = lambda: sorted((r[0], r[1].day) for r in lake.scan_fraud_alerts(spark, root).select("transaction_id", "arrival_date").collect())
    write("one", [("a", 1), ("b", 2)])
    assert list((tmp_path / "alerts/2024/03/01/load=one").glob("*.json"))
    write("two", [("c", 2)])
    assert held() == [("a", 1), ("b", 2), ("c", 2)]
    write("one", [("b", 2), ("d", 9)])
    assert held() == [("b", 2), ("c", 2), ("d", 9)]
    write("one", [])
    assert held() == [("c", 2)]


def test_amounts_appear_as_the_body_writes_them(spark):
    body = ('{{"transaction_id": "t", "timestamp": "x", "sender_bank_code": "HDFC", "sender_upi_id": "u", "merchant_upi_id": "m",'
            ' "merchant_category_code": "1", "amount": {}, "currency": "INR", "upi_app": "GPay", "status": "success", "city": "c", "device_type": "d"}}')
    written = ["250000.50", "12345678.9", "-1e2"]
    rows = spark.createDataFrame([(i, 1, None, None, body.format(a)) for i, a in enumerate(written)], MESSAGE_SCHEMA)
    reasons = {r["message_id"]: r["reject_reason"] for r in validate_events(rows).collect()}
    assert reasons == {i: f"Invalid amount: {a}" for i, a in enumerate(written)}
    alert = spark.createDataFrame([("t", 1, body.format("12.50"), "HDFC", "u", "why")],
                                  "transaction_id string, message_id long, body string, sender_bank_code string, sender_upi_id string, fraud_reason string")
    assert "Rs 12.50 " in render_alerts(alert).first()["subject"]


@pytest.mark.parametrize("before", ['"meta": {"amount": 1.5}', '"l": [[{"amount": 2}], {"q": "}"}]', r'"note": "\"amount\": 7 {"'])
def test_only_the_top_level_amount_is_quoted(spark, before):
    body = ('{' + before + ', "transaction_id": "t", "timestamp": "x", "sender_bank_code": "HDFC", "sender_upi_id": "u", "merchant_upi_id": "m",'
            ' "merchant_category_code": "1", "amount": 250000.50, "currency": "INR", "upi_app": "GPay", "status": "success"}')
    rows = spark.createDataFrame([(1, 1, None, None, body)], MESSAGE_SCHEMA)
    assert validate_events(rows).first()["reject_reason"] == "Invalid amount: 250000.50"
