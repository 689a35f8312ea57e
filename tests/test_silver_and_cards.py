"""Silver derivations on hand-built rows, velocity over history, stream vs replay, card loading.

Rows built here are made up for these tests.
"""

import pandas as pd
from pyspark.sql import functions as F

from paysift.operators import backfill, silver, velocity
from paysift.schemas import BRONZE_SCHEMA


def bronze_rows(spark, rows):
    full = []
    for i, r in enumerate(rows):
        base = {c: None for c in BRONZE_SCHEMA.fieldNames()}
        base.update({"transaction_id": f"t{i}", "timestamp": "2024-03-05T07:08:09", "sender_bank_code": "SBI",
                     "amount": 50.0, "year": 2024, "month": 3, "day": 5})
        base.update(r)
        full.append(tuple(base[c] for c in BRONZE_SCHEMA.fieldNames()))
    return spark.createDataFrame(full, BRONZE_SCHEMA)


def test_buckets_risk_bands_and_hours(spark):
    rows = [{"amount": float(a)} for a in [100, 500, 2000, 10000, 100.01, 500.01, 2000.01, 10000.01]]
    rows += [{"fraud_score": s} for s in [None, 2.0, 2.0001, 5.0, 5.0001]]
    rows += [{"timestamp": t} for t in ["2024-03-05 07:08:09", "2024-03-05", "junk", "2024-01-01T23:30:00-05:00"]]
    out = {r.transaction_id: r for r in silver.bronze_to_silver(bronze_rows(spark, rows)).collect()}
    assert [out[f"t{i}"].amount_bucket for i in range(8)] == [
        "micro", "small", "medium", "large", "small", "medium", "large", "high_value"]
    assert [out[f"t{i}"].is_high_value for i in range(8)] == [False] * 7 + [True]
    assert [out[f"t{i}"].data_quality_flag for i in range(8, 13)] == [
        "low_risk", "low_risk", "medium_risk", "medium_risk", "high_risk"]
    assert out["t0"].transaction_hour == 7
    assert out["t13"].transaction_hour == 12 and out["t14"].transaction_hour == 12
    junk = out["t15"]
    assert junk.transaction_hour == 12 and junk.transaction_date is None and junk.partition_year is None
    offset = out["t16"]
    assert str(offset.transaction_date) == "2024-01-01" and offset.transaction_hour == 4


def test_filter_before_dedup_keeps_good_copy(spark):
    rows = [{"transaction_id": "x", "amount": -5.0, "timestamp": "2024-01-01T00:00:00"},
            {"transaction_id": "x", "amount": 20.0, "timestamp": "2024-01-02T00:00:00"},
            {"transaction_id": None}, {"sender_bank_code": None}, {"amount": float("nan")},
            {"amount": 200000.0}, {"sender_bank_code": "XXBANK", "currency": "USD"}]
    out = silver.bronze_to_silver(bronze_rows(spark, rows)).collect()
    ids = sorted(r.transaction_id for r in out)
    assert ids == ["t5", "t6", "x"]
    assert [r.amount for r in out if r.transaction_id == "x"] == [20.0]


def test_history_velocity_matches_brute_force(spark, data_dir):
    from paysift.plans.warehouse import silver_of
    v = velocity.velocity_count(silver_of(spark, f"{data_dir}/sf0.01")).toPandas()
    ok = v[v.event_time.notna() & v.sender_upi_id.notna()]
    want = {}
    for s, g in ok.groupby("sender_upi_id"):
        for r in g.itertuples():
            earlier = g[(g.event_time > r.event_time - pd.Timedelta(seconds=300)) & (g.event_time < r.event_time)]
            ties = g[(g.event_time == r.event_time) & (g.transaction_id <= r.transaction_id)]
            want[r.transaction_id] = len(earlier) + len(ties)
    assert {r.transaction_id: r.velocity_count for r in ok.itertuples()} == want
    assert v[v.event_time.isna()].velocity_count.isna().all()
    assert (v.flagged.dropna() == (v.velocity_count.dropna() >= 5)).all()


def test_a_burst_inside_one_window_is_split_and_counted_alike(spark):
    rows = (spark.range(6000).select(
        F.concat(F.lit("t"), F.col("id")).alias("transaction_id"),
        F.when(F.col("id") % 50 == 0, F.concat(F.lit("calm"), F.col("id") % 7)).when(F.col("id") % 50 == 1, None)
        .otherwise(F.lit("burst")).alias("sender_upi_id"),
        F.when(F.col("id") % 90 != 3, F.timestamp_seconds(1_700_000_100 + F.pmod(F.xxhash64("id"), F.lit(400)))).alias("event_time")))
    args = "sender_upi_id", "event_time", "transaction_id"
    assert [r[0] for r in velocity.bursting_keys(rows, *args[:2], 300, 1000).collect()] == ["burst"]
    split = velocity.velocity_counts_split(rows, *args, burst_rows=1000)
    plain = velocity.velocity_counts(rows, *args)
    assert split.count() == 6000 and split.exceptAll(plain.select(split.columns)).isEmpty()


def test_row_index_is_gap_free_and_in_stored_order(spark, data_dir):
    import pyarrow.parquet as pq
    path = f"{data_dir}/sf0.01/card_history.parquet"
    rows = backfill.scan_card_rows(spark.read.parquet(path)).orderBy("row_index").toPandas()
    stored = pq.read_table(path, columns=["Time", "V1", "Amount", "Class"]).to_pandas()
    assert list(rows.row_index) == list(range(len(stored)))
    assert (rows.Time.values == stored.Time.values).all() and (rows.V1.values == stored.V1.values).all()


def test_row_index_survives_small_splits(spark, data_dir):
    path = f"{data_dir}/sf0.01/card_history.parquet"
    base = backfill.scan_card_rows(spark.read.parquet(path)).orderBy("row_index").toPandas()
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        split = backfill.scan_card_rows(spark.read.parquet(path)).orderBy("row_index").toPandas()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert split.equals(base)


def test_stream_equals_batch_replay_across_restart(spark, data_dir):
    from paysift.plans import ingest
    folder = f"{data_dir}/sf0.001"
    key = ["message_id", "batch_id", "received_at"]
    batch = ingest.replay_ingest(spark, folder).toPandas().sort_values(key).reset_index(drop=True)
    stream = ingest.stream_ingest_restart(spark, folder).toPandas().sort_values(key).reset_index(drop=True)
    assert batch.astype(str).equals(stream.astype(str))


def test_card_csv_matches_parquet_positions(spark, data_dir):
    import tempfile
    import pyarrow.parquet as pq
    from paysift.sources.files import read_card_csv
    src = f"{data_dir}/sf0.01/card_history.parquet"
    pdf = pq.read_table(src).to_pandas()
    out = tempfile.mkdtemp(prefix="cards-csv-")
    # the table split into three CSV files whose names sort in stored order
    n = len(pdf)
    for i, (lo, hi) in enumerate([(0, n // 3), (n // 3, 2 * n // 3), (2 * n // 3, n)]):
        pdf.iloc[lo:hi][list(reversed(pdf.columns))].to_csv(f"{out}/part-{i:02d}.csv", index=False)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        got = read_card_csv(spark, out).orderBy("row_index").toPandas()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert list(got.row_index) == list(range(n))
    assert (got.Time.values == pdf.Time.values).all() and (got.Class.values == pdf.Class.values).all()


def test_processing_clock_velocity_counts_events_per_sender(spark, data_dir):
    from paysift.plans import ingest
    out = ingest.velocity_processing_time(spark, f"{data_dir}/sf0.001").toPandas()
    events = ingest.replay_ingest(spark, f"{data_dir}/sf0.001").toPandas()
    assert len(out) == int(events.route.isin(["fraud", "clean"]).sum())
    assert (out.velocity_count >= 1).all()
    per_sender = out.groupby("sender_upi_id").size()
    assert (out.velocity_count <= out.sender_upi_id.map(per_sender)).all()
    # within a sender, counts grow with message_id among events processed at the same instant
    for _, g in out.groupby(["sender_upi_id", "processed_at"]):
        assert list(g.sort_values("message_id").velocity_count) == sorted(g.velocity_count)


def test_sorted_velocity_equals_bucketed(spark, data_dir):
    from paysift.plans.warehouse import silver_of
    silver = silver_of(spark, f"{data_dir}/sf0.01", ["transaction_id", "sender_upi_id", "timestamp"])
    a = velocity.velocity_count(silver).toPandas().set_index("transaction_id").sort_index()
    b = velocity.velocity_count(silver, strategy="sorted").toPandas().set_index("transaction_id").sort_index()
    assert a.velocity_count.astype(str).equals(b.velocity_count.astype(str))
    assert a.flagged.astype(str).equals(b.flagged.astype(str))


def test_stream_dedup_and_velocity_views_match_replay(spark, data_dir):
    from pyspark.sql import functions as F
    from paysift.plans import ingest
    folder = f"{data_dir}/sf0.001"
    routes = ingest.replay_ingest(spark, folder)
    valid = routes.filter(F.col("route").isin("fraud", "clean", "duplicate"))
    copies = {r.transaction_id: r["count"] for r in valid.groupBy("transaction_id").count().collect()}
    firsts = {r.transaction_id: r for r in routes.filter(F.col("route").isin("fraud", "clean")).collect()}
    dedup = ingest.stream_dedup(spark, folder).collect()
    assert len(dedup) == len(firsts)
    for r in dedup:
        f = firsts[r.transaction_id]
        assert (r.message_id, r.batch_id, r.received_at) == (f.message_id, f.batch_id, f.received_at)
        assert r.copies == copies[r.transaction_id]
    vel = {r.transaction_id: r.velocity_count for r in ingest.stream_velocity(spark, folder).collect()}
    assert vel == {t: f.velocity_count for t, f in firsts.items()}
