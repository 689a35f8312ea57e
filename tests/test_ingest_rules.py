"""Validation, routing, velocity and alert text on small hand-built messages.

All payloads below are made up for these tests.
"""

import datetime as dt
import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from paysift.operators import decode, ingest
from paysift.schemas import MESSAGE_SCHEMA

BASE = dt.datetime(2024, 3, 1, 10, 0, 0)


def payload(**over):
    p = {"transaction_id": "t1", "timestamp": "2024-03-01T10:00:00", "sender_bank_code": "SBI",
         "sender_upi_id": "user1@sbi", "merchant_upi_id": "merchant1@sbi", "merchant_category_code": "5411",
         "amount": 100.5, "currency": "INR", "upi_app": "GPay", "status": "success", "is_fraud": False}
    p.update(over)
    return p


def messages(spark, bodies, seconds=None):
    rows = []
    for i, b in enumerate(bodies):
        at = BASE + dt.timedelta(seconds=(seconds[i] if seconds else i))
        rows.append((i + 1, 1, at, "normal", b if isinstance(b, str) else json.dumps(b)))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


CASES = [
    (payload(amount=0.01), None),
    (payload(amount=200000), None),
    (payload(amount=0), "Invalid amount: 0"),
    (payload(amount=-1), "Invalid amount: -1"),
    (payload(amount=200000.01), "Invalid amount: 200000.01"),
    (payload(amount="12"), "Amount not a number"),
    (payload(amount=None), "Missing field: amount"),
    ({k: v for k, v in payload().items() if k != "amount"}, "Missing field: amount"),
    (payload(amount=True), "Amount not a number"),
    (payload(sender_bank_code="sbi"), "Unknown bank: sbi"),
    (payload(currency="USD"), "Invalid currency: USD"),
    (payload(amount=0, sender_bank_code="XX"), "Invalid amount: 0"),
    (payload(status=""), None),
    (payload(timestamp="junk"), None),
    ({"project": "x", "status": "ok"}, "Missing field: transaction_id"),
]


def test_validation_reasons(spark):
    df = messages(spark, [c[0] for c in CASES])
    got = {r.message_id: r.reject_reason for r in decode.validate_events(df).collect()}
    for i, (_, want) in enumerate(CASES):
        assert got[i + 1] == want, (CASES[i][0], got[i + 1])


def test_unparseable_bodies_are_errors(spark):
    bodies = ['{bad', '7', 'null', '[1]', '', '{"amount": NaN}', '{"a": 1, "a": 2}']
    routed = ingest.route_deliveries(messages(spark, bodies)).collect()
    assert sorted(r.route for r in routed) == ["error"] * len(bodies)
    assert all(r.reason for r in routed)


VELOCITY = [
    ([0, 60, 120, 180, 240], [1, 2, 3, 4, 5]),
    ([0, 75, 150, 225, 300], [1, 2, 3, 4, 4]),
    ([0, 75, 150, 225, 299.999999], [1, 2, 3, 4, 5]),
    ([0, 0, 0, 0, 0], [1, 2, 3, 4, 5]),
    ([0, 1, 2, 3, 4, 5], [1, 2, 3, 4, 5, 6]),
]


@pytest.mark.parametrize("times,counts", VELOCITY)
def test_velocity_boundaries(spark, times, counts):
    bodies = [payload(transaction_id=f"t{i}") for i in range(len(times))]
    routed = ingest.route_deliveries(messages(spark, bodies, times))
    got = [r.velocity_count for r in routed.orderBy("message_id").collect()]
    assert got == counts
    flagged = [r.route for r in routed.orderBy("message_id").collect()]
    assert flagged == ["fraud" if c >= 5 else "clean" for c in counts]


def test_invalid_and_duplicate_deliveries_do_not_count(spark):
    bodies = [payload(transaction_id="a"), payload(transaction_id="b"), payload(transaction_id="c", currency="USD"),
              payload(transaction_id="b"), payload(transaction_id="d"), payload(transaction_id="e")]
    routed = ingest.route_deliveries(messages(spark, bodies)).orderBy("message_id").collect()
    assert [r.route for r in routed] == ["clean", "clean", "invalid", "duplicate", "clean", "clean"]
    assert [r.velocity_count for r in routed] == [1, 2, None, None, 3, 4]


def test_identical_rows_are_one_delivery(spark):
    df = messages(spark, [payload()])
    routed = ingest.route_deliveries(df.unionAll(df)).collect()
    assert len(routed) == 1 and routed[0].route == "clean"


def test_velocity_reason_wins_over_flag_and_alert_text(spark):
    bodies = [payload(transaction_id=f"t{i}", is_fraud=(i == 4)) for i in range(5)]
    routed = ingest.route_deliveries(messages(spark, bodies))
    fraud = routed.filter(F.col("route") == "fraud")
    [r] = fraud.collect()
    assert r.reason == "Velocity fraud: 5 in 5 mins"
    [a] = ingest.render_alerts(fraud).collect()
    assert a.subject == "FRAUD ALERT Rs 100.5 SBI"
    assert a.body.split("\n") == ["FRAUD ALERT", "Transaction: t4", "Amount: Rs 100.5", "Sender: user1@sbi",
                                  "Bank: SBI", "Reason: Velocity fraud: 5 in 5 mins"]


def test_flag_only_from_json_true(spark):
    bodies = [payload(transaction_id="x", is_fraud=True), payload(transaction_id="y", is_fraud="false",
                                                                 sender_upi_id="other@sbi")]
    routed = {r.transaction_id: r for r in ingest.route_deliveries(messages(spark, bodies)).collect()}
    assert routed["x"].reason == "Fraud flag set by simulator"
    assert routed["y"].route == "clean"


def brute_force_velocity(pdf: pd.DataFrame) -> dict:
    out = {}
    for _, r in pdf.iterrows():
        same = pdf[pdf.sender_upi_id == r.sender_upi_id]
        t = r.received_at
        earlier = same[(same.received_at > t - pd.Timedelta(seconds=300)) & (same.received_at < t)]
        ties = same[(same.received_at == t) & (same.message_id <= r.message_id)]
        out[r.transaction_id] = len(earlier) + len(ties)
    return out


def test_velocity_matches_brute_force_on_message_table(spark, data_dir):
    from paysift.plans.ingest import routed_messages
    routed = routed_messages(spark, f"{data_dir}/sf0.001")
    events = routed.filter(F.col("route").isin("fraud", "clean")).select(
        "transaction_id", "sender_upi_id", "received_at", "message_id", "velocity_count").toPandas()
    want = brute_force_velocity(events)
    assert {r.transaction_id: r.velocity_count for r in events.itertuples()} == want


def test_hot_sender_and_hot_transaction(spark):
    """One sender sends 1,500 payments in an hour and one transaction is delivered 400 times."""
    import random
    rng = random.Random(7)
    seconds = sorted(rng.uniform(0, 3600) for _ in range(1500))
    bodies = [payload(transaction_id=f"hot{i}", sender_upi_id="busy@sbi") for i in range(1500)]
    bodies += [payload(transaction_id="again", sender_upi_id="other@sbi")] * 400
    times = [round(s, 6) for s in seconds] + [4000 + i for i in range(400)]
    df = messages(spark, bodies, times)
    routed = ingest.route_deliveries(df).toPandas()
    sorted_form = ingest.route_deliveries(df, velocity_strategy="sorted").toPandas()
    key = ["message_id"]
    assert routed.sort_values(key)[["route", "velocity_count"]].astype(str).values.tolist() == \
        sorted_form.sort_values(key)[["route", "velocity_count"]].astype(str).values.tolist()
    assert (routed.route[routed.transaction_id == "again"] == "duplicate").sum() == 399
    ev = routed[routed.sender_upi_id == "busy@sbi"].sort_values("message_id")
    ts = [BASE + dt.timedelta(seconds=s) for s in times[:1500]]
    want = []
    for i, t in enumerate(ts):
        lo = t - dt.timedelta(seconds=300)
        want.append(sum(1 for j in range(i + 1) if ts[j] > lo))
    assert list(ev.velocity_count) == want
    # the busy sender's history is spread over its five-minute buckets, not one window partition
    assert len({int((t - BASE).total_seconds() // 300) for t in ts}) >= 12
