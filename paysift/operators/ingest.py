"""Routing payment deliveries: error, invalid, duplicate, fraud or clean.

Batch form of the ingest pipeline (the streaming form in paysift.streaming shares the
row-level steps).  Shuffles: one to collapse identical deliveries, one on the
transaction key to find each transaction's first valid delivery, and the velocity
operator's bucketed shuffle on the sender.
"""

from pyspark.sql import Column, DataFrame, functions as F

from paysift import rules
from paysift.functions.money import money, scaled_sum
from paysift.operators.decode import amount_text, checked, computed_once, deliveries
from paysift.operators.velocity import velocity_counts, velocity_counts_sorted
from paysift.session import lookup

ROUTE_COLUMNS = ["message_id", "batch_id", "received_at", "transaction_id", "route", "reason",
                 "velocity_count"]


# What decides which delivery of a transaction came first; `delivery` is its `delivery_id`.
DELIVERY_ORDER = ["received_at", "message_id", "batch_id", "delivery"]


def delivery_id() -> Column:
    """The same for rows identical in every column, else different."""
    return F.md5(F.to_json(F.struct("message_id", "batch_id", F.unix_micros("received_at").alias("at"), "transaction_type", "body")))


def dedup_key() -> Column:
    """The transaction a valid delivery carries: its id text, or the raw JSON of a non-text id."""
    return F.coalesce(F.col("transaction_id"),
                      F.concat(F.lit("\u0000"), F.get_json_object(F.col("body"), "$.transaction_id")))


def checked_deliveries(messages: DataFrame, mend: bool = False) -> DataFrame:
    """Deliveries with typed fields, validation and a pre-route: error, invalid or null (valid)."""
    return pre_routed(deliveries(messages), mend)


def pre_routed(messages: DataFrame, mend: bool = False) -> DataFrame:
    """`checked_deliveries` of messages that hold each delivery once."""
    d = checked(messages, mend)
    pre = F.when(~F.col("parsed"), "error").when(F.col("reject_code").isNotNull(), "invalid")
    return d.withColumn("route", pre)


def error_reason() -> Column:
    """Why a body could not be processed."""
    return F.when(F.try_parse_json(F.col("body")).isNull(),
                  F.lit("Body is not valid JSON (malformed, NaN, empty or a repeated key)")) \
        .otherwise(F.lit("Body is not a JSON object"))


def fraud_reason(velocity: Column, flag: Column, threshold: int = rules.VELOCITY_THRESHOLD) -> Column:
    """Velocity first, then the upstream flag (JSON true only); null when clean."""
    window_minutes = rules.VELOCITY_WINDOW_SECONDS // 60
    return (F.when(velocity >= threshold,
                   F.concat(F.lit("Velocity fraud: "), velocity.cast("string"), F.lit(f" in {window_minutes} mins")))
            .when(flag == F.lit(True), F.lit("Fraud flag set by simulator")))


def rank_valid_deliveries(d: DataFrame) -> DataFrame:
    """Add `_rank`: 1 for each transaction's first valid delivery, 2 for later copies, null otherwise.

    The first is the earliest received_at, then the lowest message_id.  It is found by
    a grouped min (map-side partial aggregation, one small row per transaction) and
    joined back on the transaction key.  Unlike a window over the key, the join lets
    adaptive execution split a transaction delivered a huge number of times across
    many tasks.  Rejected deliveries carry a key of their own, so they spread evenly
    and match nothing.
    """
    order = DELIVERY_ORDER
    d = computed_once(d, {"delivery": delivery_id()})
    valid = F.col("route").isNull()
    own = F.concat(F.lit("\u0001"), F.xxhash64(*order).cast("string"))
    keyed = d.withColumn("_tkey", F.when(valid, dedup_key()).otherwise(own))
    firsts = (keyed.filter(valid).groupBy("_tkey")
              .agg(F.min(F.struct(*order)).alias("_first")))
    is_first = F.struct(*[F.col(c) for c in order]) == F.col("_first")
    return (keyed.join(firsts, "_tkey", "left")
            .withColumn("_rank", F.when(valid, F.when(is_first, F.lit(1)).otherwise(F.lit(2))))
            .drop("_tkey", "_first", "delivery"))


def route_deliveries(messages: DataFrame, seconds: int = rules.VELOCITY_WINDOW_SECONDS,
                     threshold: int = rules.VELOCITY_THRESHOLD, velocity_strategy: str = "buckets") -> DataFrame:
    """Every delivery with its route, reason and (for fraud and clean) sender velocity.

    Keeps the typed payload, body and fraud_reason for the sinks; `velocity_strategy`
    "sorted" switches velocity to its global-sort form for bursty senders.  One scan; shuffles
    for identical deliveries, for each transaction's first delivery (a small aggregate
    and the join back), and for the sender's time buckets.
    """
    ranked = rank_valid_deliveries(checked_deliveries(messages))
    is_event = F.col("_rank") == 1
    count = velocity_counts_sorted if velocity_strategy == "sorted" else velocity_counts
    scored = count(ranked, "sender_upi_id", "received_at", "message_id", seconds, counted=is_event)
    return verdicts(scored, is_event, threshold)


def with_counts(rows: DataFrame, counts: DataFrame) -> DataFrame:
    """Deliveries with their `is_first` and `velocity_count` from `counts`, which has a row for each.

    Most payments come once and are their sender's only one for minutes.  Only the others are
    looked up, so that bodies and payload fields need not be shuffled.
    """
    valid = F.col("payment").isNotNull()
    usual = F.struct(valid.alias("is_first"), F.when(valid, F.lit(1).cast("long")).alias("velocity_count"))
    found = F.struct("is_first", "velocity_count")
    others = lookup(counts.where(~found.eqNullSafe(usual)).select("delivery", found.alias("_count")), "counts")
    return rows.join(others, "delivery", "left").withColumn("_count", F.coalesce("_count", usual)).select(*rows.columns, "_count.*")


def verdicts(scored: DataFrame, is_event: Column, threshold: int = rules.VELOCITY_THRESHOLD) -> DataFrame:
    """Complete `route` (error, invalid or null so far) and give the reason.

    `is_event` marks each transaction's first valid delivery; other valid ones are duplicates.
    """
    reason = fraud_reason(F.col("velocity_count"), F.col("is_fraud"), threshold)
    return (scored.withColumn("fraud_reason", F.when(is_event, reason))
            .withColumn("route", F.when(F.col("route").isNotNull(), F.col("route"))
                        .when(~is_event, F.lit("duplicate"))
                        .when(F.col("fraud_reason").isNotNull(), F.lit("fraud"))
                        .otherwise(F.lit("clean")))
            .withColumn("reason", F.when(F.col("route") == "invalid", F.col("reject_reason"))
                        .when(F.col("route") == "error", error_reason())
                        .when(F.col("route") == "fraud", F.col("fraud_reason"))))


def routes(routed: DataFrame) -> DataFrame:
    """The route table: one row per delivery; why a body can't be read is told with its dead letter only."""
    return (routed.withColumn("reason", F.when(F.col("route") != "error", F.col("reason")))
            .select(*ROUTE_COLUMNS))


def verdict_view(routed: DataFrame) -> DataFrame:
    return (routed.filter(F.col("route").isin("fraud", "clean"))
            .select("transaction_id", "message_id", "velocity_count",
                    F.coalesce(F.col("is_fraud") == F.lit(True), F.lit(False)).alias("is_fraud_flag"),
                    "fraud_reason"))


def ingest_counters(routed: DataFrame) -> DataFrame:
    """Per delivery batch: processed, valid (clean), fraud, invalid, errors and duplicates."""
    def n(route: str) -> Column:
        return F.count(F.when(F.col("route") == route, F.lit(1)))
    g = routed.groupBy("batch_id").agg(F.count(F.lit(1)).alias("_all"), n("clean").alias("valid"),
                                       n("fraud").alias("fraud"), n("invalid").alias("invalid"),
                                       n("error").alias("errors"), n("duplicate").alias("duplicates"))
    return g.select("batch_id", (F.col("_all") - F.col("errors")).alias("processed"), "valid", "fraud",
                    "invalid", "errors", "duplicates")


def render_alerts(fraud: DataFrame, *keep: str) -> DataFrame:
    """One alert subject and six-line body per fraud delivery; `keep` adds columns."""
    amt = amount_text()
    subject = F.concat_ws(" ", F.lit("FRAUD ALERT Rs"), amt, F.col("sender_bank_code"))
    body = F.concat_ws("\n",
                       F.lit("FRAUD ALERT"),
                       F.concat(F.lit("Transaction: "), F.col("transaction_id")),
                       F.concat(F.lit("Amount: Rs "), amt),
                       F.concat(F.lit("Sender: "), F.col("sender_upi_id")),
                       F.concat(F.lit("Bank: "), F.col("sender_bank_code")),
                       F.concat(F.lit("Reason: "), F.col("fraud_reason")))
    return fraud.select(*keep, "transaction_id", "message_id", subject.alias("subject"), body.alias("body"))


def alert_digest(fraud: DataFrame) -> DataFrame:
    """One fraud summary per delivery batch.

    A delivery batch holds at most a queue batch of messages, so the per-batch lists
    are bounded by the queue's batch size, not by the data.
    """
    return (fraud.groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("alerts"),
                 F.sort_array(F.collect_list("transaction_id")).alias("transaction_ids"),
                 scaled_sum("amount").alias("_cents"),
                 F.sort_array(F.collect_set("sender_bank_code")).alias("banks"),
                 F.sort_array(F.collect_set("merchant_category_name")).alias("categories"))
            .select("batch_id", "alerts", "transaction_ids", money("_cents").alias("total_amount_inr"),
                    "banks", "categories"))


def fraud_reason_summary(fraud: DataFrame) -> DataFrame:
    """Fraud alerts and value at risk per arrival month and reason kind."""
    kind = F.when(F.col("fraud_reason").startswith("Velocity fraud"), "velocity").otherwise("flag")
    return (fraud.groupBy(F.date_format("received_at", "yyyy-MM").alias("arrival_month"), kind.alias("reason_kind"))
            .agg(F.count(F.lit(1)).alias("alerts"), scaled_sum("amount").alias("_cents"))
            .select("arrival_month", "reason_kind", "alerts", money("_cents").alias("total_amount_inr")))


def fraud_alerts_by_hour(fraud: DataFrame) -> DataFrame:
    """Fraud alerts per UTC arrival hour of day and sender bank: velocity and flag alerts, value at risk."""
    velocity = F.col("fraud_reason").startswith("Velocity fraud")
    return (fraud.groupBy(F.hour("received_at").alias("arrival_hour"), "sender_bank_code")
            .agg(F.count(F.lit(1)).alias("alerts"),
                 F.count(F.when(velocity, F.lit(1))).alias("velocity_alerts"),
                 F.count(F.when(~velocity, F.lit(1))).alias("flag_alerts"),
                 scaled_sum("amount").alias("_cents"))
            .select("arrival_hour", "sender_bank_code", "alerts", "velocity_alerts", "flag_alerts",
                    money("_cents").alias("total_amount_inr")))
