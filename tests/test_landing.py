"""Messages landed in any order give the lake that one replay of all of them gives."""

import datetime as dt
import json

import pytest

from paysift.operators import ingest as ops
from paysift.plans import ingest
from paysift.schemas import MESSAGE_SCHEMA
from paysift.sources import lake
from paysift.streaming import landing

START = dt.datetime(2024, 3, 1, 23, 58)


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def replayed(spark, folder, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("replay"))
    ingest.run_replay(spark, folder, root)
    return root


def rows(df):
    return sorted(map(str, df.collect()))


def test_payments_are_judged_without_moving_their_bodies(spark, folder, tmp_path, monkeypatch):
    counted, real = [], landing.velocity_counts
    monkeypatch.setattr(landing, "velocity_counts", lambda df, *args, **kwargs: counted.append(df.columns) or real(df, *args, **kwargs))
    landing.land(spark, ingest._messages(spark, folder).limit(50), str(tmp_path), "1")
    assert len(counted) == 1 and not {"body", "city", "merchant_upi_id"} & set(counted[0])


def test_only_payments_with_several_copies_are_compared(spark, tmp_path, monkeypatch):
    compared, real = [], landing.lookup
    monkeypatch.setattr(landing, "lookup", lambda df, name: compared.append((name, df.count())) or real(df, name))
    first = [payment(i, 60 * i, f"t{i % 8}", f"user{i}@sbi") for i in range(10)]
    landing.land(spark, spark.createDataFrame(first, MESSAGE_SCHEMA), str(tmp_path), "1")
    landing.land(spark, spark.createDataFrame([payment(20, 30, "t7"), payment(21, 0, "new")], MESSAGE_SCHEMA), str(tmp_path), "2")
    assert [n for name, n in compared if name == "several-copies"] == [2, 1]
    routes = {r["message_id"]: r["route"] for r in landing.read_deliveries(spark, str(tmp_path)).collect()}
    assert {m for m, route in routes.items() if route == "duplicate"} == {7, 8, 9} and len(routes) == 12


def payment(number, seconds, transaction=None, sender="user1@sbi"):
    """A made-up payment message."""
    body = {"transaction_id": transaction or f"t{number}", "timestamp": "2024-03-01T23:58:00", "sender_bank_code": "SBI",
            "sender_upi_id": sender, "merchant_upi_id": "m@sbi", "merchant_category_code": "5411", "amount": 10.5,
            "currency": "INR", "upi_app": "GPay", "status": "success", "is_fraud": False}
    return number, number, START + dt.timedelta(seconds=seconds), "normal", json.dumps(body)


def test_late_payments_make_later_ones_fraud_or_duplicates_across_midnight(spark, tmp_path):
    root = str(tmp_path)
    on_time = [payment(i, 60 * i) for i in (1, 2, 4, 5)] + [payment(9, 200, "twice", "user2@sbi")]
    late = [payment(3, 180), payment(8, 100, "twice", "user2@sbi")]
    landing.land(spark, spark.createDataFrame(on_time, MESSAGE_SCHEMA), root, "1")
    assert lake.scan_bronze(spark, f"{root}/bronze").count() == 5
    landing.land(spark, spark.createDataFrame(late, MESSAGE_SCHEMA), root, "2")
    changed = {r["message_id"]: (r["old_route"], r["new_route"], r["new_reason"]) for r in landing.corrected_verdicts(spark, root, "2").collect()}
    assert changed == {5: ("clean", "fraud", "Velocity fraud: 5 in 5 mins"), 9: ("clean", "duplicate", None)}
    assert {r[0] for r in lake.scan_bronze(spark, f"{root}/bronze").select("transaction_id").collect()} == {"t1", "t2", "t3", "t4", "twice"}
    assert [r["message_id"] for r in lake.scan_fraud_alerts(spark, f"{root}/fraud-alerts").collect()] == [5]
    # the day's last payment withdrawn: its folder ends empty
    landing.land(spark, spark.createDataFrame([payment(0, 10, "t5", "user3@sbi")], MESSAGE_SCHEMA), root, "3")
    assert lake.scan_fraud_alerts(spark, f"{root}/fraud-alerts").isEmpty()
    assert landing.read_digests(spark, root).isEmpty()


def broken(message, **fields):
    """A made-up payment with some fields spoilt."""
    *rest, body = message
    return (*rest, json.dumps(json.loads(body) | fields))


def test_mended_dead_letters_take_their_place_and_old_verdicts_stay(spark, tmp_path):
    root = str(tmp_path)
    good = [payment(i, 30 * i) for i in (1, 2, 4, 6)] + [payment(20, 0, "known", "user2@sbi")]
    bad = [broken(payment(3, 90), amount="12.50"), broken(payment(5, 150), sender_bank_code=" sbi\n"), broken(payment(7, 10), amount="1,5"),
           broken(payment(8, 20, "known", "user2@sbi"), amount="7"), broken(payment(9, 40, "new", "user2@sbi"), amount="250000.50"),
           broken(payment(10, 50, "t3"), amount="3"), (11, 1, START, "normal", "{bad")]
    landing.land(spark, spark.createDataFrame(good + bad, MESSAGE_SCHEMA), root, "1")
    got = {r["message_id"]: (r["route"], r["reason"]) for r in landing.redrive(spark, root, "2").collect()}
    assert got == {3: ("duplicate", None), 10: ("clean", None), 5: ("fraud", "Velocity fraud: 5 in 5 mins"), 7: ("invalid", "Amount not a number"),
                   8: ("duplicate", None), 9: ("invalid", "Invalid amount: 250000.50"), 11: ("error", None)}
    assert {r[0] for r in lake.scan_bronze(spark, f"{root}/bronze").select("transaction_id").collect()} == {"t1", "t2", "t3", "t4", "t6", "known"}
    assert {r[0] for r in lake.scan_dead_letters(spark, f"{root}/dead-letters").select("message_id").collect()} == {7, 9, 11}
    assert [r["message_id"] for r in lake.scan_fraud_alerts(spark, f"{root}/fraud-alerts").collect()] == [5]
    assert {r["route"] for r in landing.redrive(spark, root, "3").collect()} == {"invalid", "error"}


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_bodies_are_not_shuffled_to_meet_their_counts(spark):
    made_up = [(f"d{i}", f"p{i}" if i % 9 else None, i % 9 > 1, i % 4 + 1 if i % 9 > 1 else None, f"{i:0200d}") for i in range(900)]
    rows = spark.createDataFrame(made_up, "delivery string, payment string, is_first boolean, velocity_count long, body string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        counted = ops.with_counts(rows.select("delivery", "payment", "body"), rows.drop("body"))
        assert "hashpartitioning" not in plan_of(counted)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted(counted.select(*rows.columns).collect(), key=str) == sorted(rows.collect(), key=str)


def test_a_replay_that_writes_gives_the_routes_of_the_plain_one(spark, folder):
    msgs = ingest._messages(spark, folder)
    msgs = msgs.unionByName(msgs.limit(50))
    key = lambda r: str(r)
    assert sorted(ops.routes(landing.replay(msgs)).collect(), key=key) == sorted(ops.routes(ops.route_deliveries(msgs)).collect(), key=key)
