"""Sender ranks, the backtest of fraud signals and the lake's quality checks against plain Python."""

from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest

from paysift import rules
from paysift.operators.quality import gold_balance, layer_checks
from paysift.plans import ingest, warehouse
from paysift.sources import tables


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def history(spark, folder):
    return warehouse.scored_history(spark, folder).collect()


def percent(part, whole):
    return float((Decimal(100 * part) / whole).quantize(Decimal("0.001"), ROUND_HALF_UP)) if whole else None


def test_sender_profile_matches_plain_counting(spark, folder, history):
    payments = defaultdict(lambda: [False, None, False])
    routed = [r for r in ingest.routed_messages(spark, folder).select(
        "transaction_id", "sender_upi_id", "status", "velocity_count", "route").collect() if r["route"] in ("clean", "fraud")]
    for r in [*history, *routed]:
        p = payments[r["sender_upi_id"], r["transaction_id"]]
        flagged = r["route"] == "fraud" if "route" in r else r["is_fraud"] or (r["velocity_count"] or 0) >= 5
        p[0], p[2] = p[0] or bool(flagged), p[2] or r["status"] == "failed"
        p[1] = max((v for v in (p[1], r["velocity_count"]) if v is not None), default=None)
    senders = defaultdict(list)
    for (sender, _), p in payments.items():
        if sender is not None:
            senders[sender].append(p)
    want = {s: (len(p), sum(x[0] for x in p), max((x[1] for x in p if x[1] is not None), default=None), sum(x[2] for x in p)) for s, p in senders.items()}
    risk = {s: (w[1], w[2] if w[2] is not None else -1, Fraction(w[3], w[0])) for s, w in want.items()}
    got = ingest.sender_risk_profile(spark, folder).collect()
    assert {r["sender_upi_id"]: tuple(r)[1:5] for r in got} == want
    for r in got:
        assert r["failure_share_pct"] == percent(r["failed_payments"], r["payments"])
        assert r["risk_rank"] == 1 + sum(v > risk[r["sender_upi_id"]] for v in risk.values())


def test_quality_checks_match_plain_counting_and_gold_balances(spark, folder):
    rows = tables.read_bronze_events(spark, folder)
    held = rows.collect()
    ids = Counter(r["transaction_id"] for r in held)
    got = {r["check_name"]: (r["rows_checked"], r["rows_failed"]) for r in layer_checks(rows, "bronze").collect()}
    want = {f"{f}_present": sum(r[f] is None for r in held) for f in rules.REQUIRED_FIELDS}
    want["amount_in_range"] = sum(r["amount"] is not None and not 0 < r["amount"] <= 200000 for r in held)
    want["bank_accepted"] = sum(r["sender_bank_code"] is not None and r["sender_bank_code"] not in rules.ACCEPTED_BANKS for r in held)
    want["currency_inr"] = sum(r["currency"] is not None and r["currency"] != "INR" for r in held)
    want["id_unique"] = sum(r["transaction_id"] is not None and ids[r["transaction_id"]] > 1 for r in held)
    assert got == {k: (len(held), v) for k, v in want.items()}
    assert {r["rows_failed"] for r in layer_checks(rows.limit(0), "bronze").collect()} == {0}
    checks = warehouse.lake_quality_checks(spark, folder).collect()
    assert len(checks) == 14 + 14 + 5
    assert all(r["rows_failed"] == 0 for r in checks if r["layer"] == "gold" or (r["layer"], r["check_name"]) in
               {("silver", "amount_in_range"), ("silver", "id_unique")})
    short = spark.createDataFrame([(3,)], "total_transactions long")
    off = gold_balance(rows, {"daily_gmv": short}).first()
    assert off["rows_failed"] == len(held) - 3
