"""Queries over the payment message queue: decoding, validation, routing, alerts and sinks.

Batch queries replay the whole message table through the same row-level steps as the
stream (paysift.streaming.ingest); the stream_* queries run the streaming job itself.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from paysift import session
from paysift.operators import decode, ingest as ops, risk
from paysift.operators.dedup import keep_first_copy_in_place
from paysift.plans import lake_jobs
from paysift.plans.warehouse import scored_history
from paysift.sources import lake, messages as spool, tables
from paysift.streaming import ingest as streaming, landing


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    session.prepare(spark)
    return tables.read_messages(spark, folder)


def routed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivery of the folder's message table, routed (batch replay, not written)."""
    return ops.route_deliveries(_messages(spark, folder))


def _fraud(spark: SparkSession, folder: str) -> DataFrame:
    return routed_messages(spark, folder).filter(F.col("route") == "fraud")


# --- row-level steps -------------------------------------------------------------

def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    return decode.decode_messages(_messages(spark, folder))


def validate_events(spark: SparkSession, folder: str) -> DataFrame:
    return decode.validate_events(_messages(spark, folder))


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    return decode.reject_summary(_messages(spark, folder))


def unknown_fields_report(spark: SparkSession, folder: str) -> DataFrame:
    return decode.unknown_fields_report(_messages(spark, folder))


def fraud_verdict(spark: SparkSession, folder: str) -> DataFrame:
    return ops.verdict_view(routed_messages(spark, folder))


def ingest_counters(spark: SparkSession, folder: str) -> DataFrame:
    return ops.ingest_counters(routed_messages(spark, folder))


def alert_digest(spark: SparkSession, folder: str) -> DataFrame:
    return ops.alert_digest(_fraud(spark, folder))


def fraud_reason_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ops.fraud_reason_summary(_fraud(spark, folder))


def fraud_alerts_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return ops.fraud_alerts_by_hour(_fraud(spark, folder))


def sender_risk_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Senders ranked by their fraud alerts in history and in the message table."""
    return risk.sender_risk_profile(scored_history(spark, folder), routed_messages(spark, folder))


# --- replay with sinks -------------------------------------------------------------

def run_replay(spark: SparkSession, folder: str, lake_root: str) -> None:
    """Route the whole message table as one batch and write every sink under load 'replay'."""
    routed = landing.replay(_messages(spark, folder)).persist()
    try:
        streaming.write_batch_sinks(routed, lambda name: lake.layer_path(lake_root, name), "replay")
    finally:
        routed.unpersist()


def _replayed(spark: SparkSession, folder: str) -> str:
    root = session.work_folder(spark, "ingest")
    run_replay(spark, folder, root)
    return root


def replay_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return streaming.read_routes(spark, _replayed(spark, folder))


def render_alerts(spark: SparkSession, folder: str) -> DataFrame:
    root = _replayed(spark, folder)
    return lake.scan_outbox(spark, lake.layer_path(root, "outbox"))


def sink_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    return lake.scan_dead_letters(spark, lake.layer_path(_replayed(spark, folder), "dead-letters"))


def sink_bronze(spark: SparkSession, folder: str) -> DataFrame:
    return lake.scan_bronze(spark, lake.layer_path(_replayed(spark, folder), "bronze"))


def sink_fraud_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return lake.scan_fraud_alerts(spark, lake.layer_path(_replayed(spark, folder), "fraud-alerts"))


# --- streaming ------------------------------------------------------------------------

# Arrival times at which the message table is cut into the files of a stream.
STREAM_BOUNDARIES = ["2024-04-01 00:00:00", "2024-07-01 00:00:00", "2024-10-01 00:00:00", "2025-01-01 00:00:00"]


def run_stream(spark: SparkSession, folder: str, stop_at: str | None = None,
               boundaries: list | None = None) -> streaming.StreamPaths:
    """Land the message table file by file through the streaming ingest.

    With `stop_at`, the stream first runs on the deliveries received before it, stops, and
    then restarts from its checkpoint once the rest is there.
    """
    msgs = _messages(spark, folder)
    base = session.work_folder(spark, "stream")
    paths = streaming.StreamPaths(f"{base}/landing", f"{base}/lake", f"{base}/checkpoint")
    parts = [msgs]
    if stop_at:
        early = F.col("received_at") < F.lit(stop_at).cast("timestamp")
        parts = [msgs.filter(early), msgs.filter(~early)]
    for part in parts:
        spool.spool_messages(part, paths.landing, STREAM_BOUNDARIES if boundaries is None else boundaries)
        streaming.start_ingest(spark, paths, max_files_per_trigger=3).awaitTermination()
    return paths


def _streamed(spark: SparkSession, folder: str, **options) -> DataFrame:
    return landing.read_deliveries(spark, run_stream(spark, folder, **options).lake_root)


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return ops.routes(_streamed(spark, folder))


def stream_ingest_restart(spark: SparkSession, folder: str) -> DataFrame:
    return ops.routes(_streamed(spark, folder, stop_at="2024-07-01 00:00:00"))


def stream_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return landing.first_deliveries(_streamed(spark, folder))


def stream_velocity(spark: SparkSession, folder: str) -> DataFrame:
    return streaming.sender_velocity(_streamed(spark, folder))


def velocity_processing_time(spark: SparkSession, folder: str) -> DataFrame:
    """Sender velocity counted by the clock at which the stream processed each payment (not repeatable)."""
    return streaming.processing_time_velocity(_streamed(spark, folder))


def correct_late_landings(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts that change when every second delivery batch lands late.

    Batches with an even number land first.  The others were held up, although they arrived
    in between; landing them corrects the lake.
    """
    msgs, root = _messages(spark, folder), session.work_folder(spark, "late-landings")
    landing.land(spark, msgs.filter("batch_id % 2 = 0"), root, "1-on-time")
    landing.land(spark, msgs.filter("batch_id % 2 <> 0"), root, "2-held-up")
    return landing.corrected_verdicts(spark, root, "2-held-up")


def redrive_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """What becomes of every dead letter once known producer faults are mended."""
    root = session.work_folder(spark, "redrive")
    landing.land(spark, _messages(spark, folder), root, "1-messages")
    return landing.redrive(spark, root, "2-redrive")


# --- whole-lake refresh ---------------------------------------------------------------

def lake_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Land clean deliveries beside Bronze, rebuild Silver, replace Gold; rows per table."""
    session.prepare(spark)
    root = session.work_folder(spark, "refresh")
    refresh_lake(spark, folder, root)
    return lake_table_counts(spark, root)


def refresh_lake(spark: SparkSession, folder: str, root: str) -> None:
    """One refresh into `root`; every step replaces its own output, so a rerun changes nothing."""
    lake.write_bronze(tables.read_bronze_events(spark, folder), lake.layer_path(root, "bronze"), load="landed")
    run_replay(spark, folder, root)
    silver_path = lake.layer_path(root, "silver")
    silver = ops_silver(spark, lake.layer_path(root, "bronze"))
    lake.write_silver(silver, silver_path, mode="overwrite")
    lake_jobs.run_silver_to_gold(spark, silver_path, root)


def ops_silver(spark: SparkSession, bronze_path: str) -> DataFrame:
    from paysift.operators.silver import bronze_to_silver
    return bronze_to_silver(lake.scan_bronze(spark, bronze_path), keep=keep_first_copy_in_place)


def lake_table_counts(spark: SparkSession, root: str) -> DataFrame:
    def count(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
    parts = [
        count("bronze", lake.scan_bronze(spark, lake.layer_path(root, "bronze"))),
        count("fraud_alerts", lake.scan_fraud_alerts(spark, lake.layer_path(root, "fraud-alerts"))),
        count("dead_letters", lake.scan_dead_letters(spark, lake.layer_path(root, "dead-letters"))),
        count("silver", lake.scan_silver(spark, lake.layer_path(root, "silver"))),
    ]
    gold = lake_jobs.gold_row_counts(spark, root).select(F.col("metric_type").alias("table_name"), "row_count")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.unionByName(gold)
