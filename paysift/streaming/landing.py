"""Landing payment messages in any order, and correcting verdicts already given.

A payment's verdict depends on others: an earlier copy makes it a duplicate, and payments of
the same sender in the five minutes before it may make it fraud.  When messages land late,
verdicts given before can turn out wrong.  The ledger therefore keeps every delivery with
its verdict, and `land` adds a batch to it:

1. Deliveries that the ledger holds already are left out.
2. The first copy of each transaction in the batch is compared with the one on record.
3. A payment that is new, or no longer the first copy, changes the counts of its sender in
   its own five-minute bucket and the next.  Only these buckets are read and counted again.
4. New verdicts are appended, and so are those of older deliveries that changed.  The newest
   entry of a delivery holds.

Steps 1 to 3 move only ids, times and senders; message bodies and payload fields join the verdicts
at the end.

Bronze, fraud alerts, alert texts, dead letters, counters and digests follow the ledger; folders
that held a changed payment are written anew.  After each landing they are what one replay of
everything landed so far gives, for any order and any split into batches.

A landing has a name, and names sort in the order of the landings.  Repeating the latest one,
say after a stop midway, replaces what it wrote.  Landing old messages under a new name changes
nothing.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from paysift import rules
from paysift.operators import ingest as ops
from paysift.operators.decode import deliveries_in_place
from paysift.operators.velocity import velocity_counts
from paysift.schemas import LANDING_COLUMNS, MESSAGE_SCHEMA, PAYLOAD_TEXT_FIELDS
from paysift.session import lookup, stored
from paysift.sources import lake

_WIDTH = rules.VELOCITY_WINDOW_SECONDS
_VERDICT = ["route", "reason", "fraud_reason", "velocity_count"]
# What the verdict on a payment depends on.
_PLACE = ["delivery", "arrival", "payment", "sender_upi_id", "received_at", "message_id", "batch_id", "is_fraud"]

LEDGER_SCHEMA = T.StructType(MESSAGE_SCHEMA.fields + [T.StructField(n, t) for n, t in [
    ("parsed", T.BooleanType()), *[(n, T.StringType()) for n in PAYLOAD_TEXT_FIELDS],
    ("amount_is_number", T.BooleanType()), ("amount", T.DoubleType()), ("is_fraud", T.BooleanType()),
    ("reject_code", T.StringType()), ("reject_reason", T.StringType()),
    ("route", T.StringType()), ("reason", T.StringType()), ("fraud_reason", T.StringType()), ("velocity_count", T.LongType()),
    ("delivery", T.StringType()), ("payment", T.StringType()), ("is_first", T.BooleanType()),
    ("processed_at", T.TimestampType()), ("corrects", T.StringType()),
    ("load", T.StringType()), ("arrival", T.DateType())]])


def entries(spark: SparkSession, root: str) -> DataFrame:
    """Every entry of the ledger; `corrects` names the landing whose entry a later one replaces."""
    return lake.read_layer(spark, lake.layer_path(root, "ledger"), LEDGER_SCHEMA)


def newest(rows: DataFrame) -> DataFrame:
    """One row per delivery: its latest entry.

    Corrections are few, so they are looked up, not grouped with all rows.  They are written out
    first: their size is then known, and as long as it is small the other rows stay where they are.
    """
    last = stored(rows.where("corrects is not null").groupBy("delivery", "arrival").agg(F.max("load").alias("_last")), "corrections")
    return rows.join(last, ["delivery", "arrival"], "left").where("_last is null or load = _last").drop("_last")


def read_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Every delivery landed so far with the verdict that holds now."""
    return newest(entries(spark, root))


def _days(df: DataFrame, around: int = 0) -> list[dt.date]:
    """The arrival days in `df`, and as many days before and after each."""
    found = [r[0] for r in df.select("arrival").distinct().collect()]
    return sorted({d + dt.timedelta(days=k) for d in found for k in range(-around, around + 1)})


def land(spark: SparkSession, messages: DataFrame, root: str, load: str) -> None:
    """Add messages to the ledger at `root` and bring every store in line with it."""
    held = newest(entries(spark, root).where(F.col("load") < load))
    found = _found(messages)
    known = held.where(F.col("arrival").isin(_days(found))).select("delivery")
    seen = lookup(found.select("delivery").join(known, "delivery", "left_semi"), "seen")
    unseen = lambda rows: rows.join(seen, "delivery", "left_anti")
    fresh, displaced = _first_copies(stored(unseen(found.select(*_PLACE)), "unseen"), held)
    counts, changed = _judge(fresh, displaced, held)
    new = ops.with_counts(unseen(found), counts)
    old = (held.where(F.col("arrival").isin(_days(changed))).drop(*_VERDICT, "is_first", "load", "corrects")
           .join(changed.drop("arrival"), "delivery").withColumn("route", F.lit(None).cast("string")).hint("rebalance", "arrival"))
    _record(spark, root, load, ops.verdicts(new.unionByName(old, allowMissingColumns=True), F.col("is_first")))


def replay(messages: DataFrame) -> DataFrame:
    """What `ops.route_deliveries` gives, for jobs that write: bodies are read once and moved once."""
    found, order = _found(messages), F.struct(*ops.DELIVERY_ORDER)
    places = found.select(*_PLACE)
    firsts = places.where("payment is not null").groupBy("payment").agg(F.min(order).alias("_first"))
    marked = (places.join(firsts, "payment", "left")
              .withColumn("is_first", F.coalesce(order == F.col("_first"), F.lit(False))).drop("_first"))
    counts = velocity_counts(marked, "sender_upi_id", "received_at", "message_id", _WIDTH, counted=F.col("is_first"))
    return ops.verdicts(ops.with_counts(found, counts), F.col("is_first"))


def _found(messages: DataFrame) -> DataFrame:
    """The deliveries in `messages`, checked and written out day by day, so that they can go to day folders as they are."""
    days = deliveries_in_place(messages).withColumn("arrival", _arrival()).hint("rebalance", "arrival")
    return stored(_identified(ops.pre_routed(days)), "landing")


def _arrival() -> Column:
    return F.coalesce(F.to_date("received_at"), F.lit("1970-01-01").cast("date"))


def _identified(checked: DataFrame) -> DataFrame:
    return checked.withColumns({
        "delivery": ops.delivery_id(), "arrival": _arrival(),
        "processed_at": F.current_timestamp(), "payment": F.when(F.col("route").isNull(), ops.dedup_key())})


def _record(spark: SparkSession, root: str, load: str, judged: DataFrame) -> None:
    rows = judged.select(*[f.name for f in LEDGER_SCHEMA if f.name != "load"])
    lake.write_load(rows, lake.layer_path(root, "ledger"), load, by=("arrival",))
    _write_stores(spark, root, load)


def redrive(spark: SparkSession, root: str, load: str) -> DataFrame:
    """Send dead letters through ingest again with known producer faults mended; what became of each.

    A recovered payment takes its place by its own arrival time and counts toward velocity there,
    together with the payments accepted before, whose verdicts stay.  A transaction that was
    accepted before, or that an earlier recovered delivery carries, is a duplicate.  Stores
    follow as after a landing: recovered payments leave the dead letters.
    """
    held = newest(entries(spark, root).where(F.col("load") < load))
    dead = held.where(F.col("route").isin("error", "invalid"))
    again = _identified(ops.checked_deliveries(dead, mend=True))
    again = stored(again.join(dead.select("delivery", F.col("load").alias("corrects")), "delivery"), "redriven")
    accepted = held.where("is_first")
    order = F.struct(*ops.DELIVERY_ORDER)
    firsts = (again.where("payment is not null").groupBy("payment").agg(F.min(order).alias("_first"))
              .join(accepted.select("payment"), "payment", "left_anti"))
    marked = stored(again.join(firsts, "payment", "left")
                    .withColumn("is_first", F.coalesce(order == F.col("_first"), F.lit(False))).drop("_first"), "marked")
    near = _near(marked.where("is_first").select("sender_upi_id", _bucket().alias("_b"), "arrival").where("sender_upi_id is not null"), held)
    rows = marked.withColumn("_mine", F.lit(True)).unionByName(
        near.select("sender_upi_id", "received_at", "message_id", "is_first"), allowMissingColumns=True)
    counted = velocity_counts(rows, "sender_upi_id", "received_at", "message_id", _WIDTH, counted=F.col("is_first"))
    judged = stored(ops.verdicts(counted.where("_mine"), F.col("is_first")), "rejudged")
    _record(spark, root, load, judged.where(~F.col("route").isin("error", "invalid")).hint("rebalance", "arrival"))
    return ops.routes(judged).drop("velocity_count")


def _first_copies(fresh: DataFrame, held: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Mark each transaction's first copy among new rows; find those on record that no longer are.

    Every landing meets the whole ledger here, so the ledger sends only hashes of its payments.  The
    few that come again, there or in the landing itself, are then looked up in full.
    """
    order, key = F.struct(*ops.DELIVERY_ORDER), F.xxhash64("payment").alias("_key")
    valid, firsts = fresh.where("payment is not null"), held.where("is_first")
    again = stored(firsts.select(key).join(valid.select(key), "_key", "left_semi").distinct(), "payments-again")
    returned = lambda rows: rows.withColumn("_key", key).join(again, "_key", "left_semi").drop("_key")
    least = lambda rows: rows.groupBy("payment").agg(F.min(order).alias("_best"))
    rivals = stored(returned(firsts.select(*_PLACE, *_VERDICT, "load")).join(least(returned(valid)), "payment"), "rivals")
    several = lookup(valid.select(key).unionByName(again).groupBy("_key").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_key"),
                     "several-copies")
    keyed = fresh.withColumn("_key", key)
    copies = keyed.join(several, "_key", "left_semi").drop("_key")
    standing = rivals.select("payment", order.alias("_held"))
    winners = least(copies).join(standing, "payment", "left").select("payment", F.least("_best", "_held").alias("_winner"))
    marked = (keyed.join(several, "_key", "left_anti").drop("_key").withColumn("is_first", F.col("payment").isNotNull())
              .unionByName(copies.join(winners, "payment", "left")
                           .withColumn("is_first", F.coalesce(order == F.col("_winner"), F.lit(False))).drop("_winner")))
    return stored(marked, "fresh"), rivals.where(F.col("_best") < order).drop("_best").withColumn("is_first", F.lit(False))


def _bucket() -> Column:
    return F.floor(F.unix_micros("received_at") / (_WIDTH * 1_000_000))


def _near(moved: DataFrame, held: DataFrame) -> DataFrame:
    """Payments on record whose counts the payments in `moved` (sender, bucket, arrival) may change.

    That is so in a payment's own bucket and the next; the bucket before is read as context and
    has no `_recount`.
    """
    near = (moved.select("sender_upi_id", F.explode(F.array([
                F.struct((F.col("_b") + k).alias("_bucket"), F.lit(k >= 0).alias("_recount")) for k in (-1, 0, 1)])).alias("n"))
            .groupBy("sender_upi_id", "n._bucket").agg(F.max("n._recount").alias("_recount")))
    return (held.where(F.col("is_first") & F.col("arrival").isin(_days(moved, around=1))).withColumn("_bucket", _bucket())
            .join(near, ["sender_upi_id", "_bucket"]).drop("_bucket"))


def _judge(fresh: DataFrame, displaced: DataFrame, held: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What decides the verdicts of new deliveries, and of older ones whose verdict they change: place and velocity."""
    place = ["sender_upi_id", _bucket().alias("_b"), "arrival"]
    moved = stored(fresh.where("is_first").select(*place).union(displaced.select(*place)).where("sender_upi_id is not null"), "moved")
    payments = held.select(*_PLACE, *_VERDICT, "load", "is_first")
    others = _near(moved, payments).join(displaced.select("delivery"), "delivery", "left_anti")
    again = others.unionByName(displaced.withColumn("_recount", F.lit(True)))
    again = again.select(*_PLACE, "is_first", "_recount", F.col("load").alias("corrects"), F.struct(*_VERDICT).alias("_old"))
    rows = fresh.unionByName(again, allowMissingColumns=True)
    counted = velocity_counts(rows, "sender_upi_id", "received_at", "message_id", _WIDTH, counted=F.col("is_first"))
    counted = stored(counted.where("corrects is null or _recount")
                     .select("delivery", "arrival", "payment", "is_first", "velocity_count", "is_fraud", "corrects", "_old"), "counted")
    # payments on record were valid, so their bodies and rejections don't matter
    valid = counted.where("corrects is not null").withColumns({c: F.lit(None).cast("string") for c in ("route", "reject_reason", "body")})
    changed = ops.verdicts(valid, F.col("is_first")).where(~F.struct(*_VERDICT).eqNullSafe(F.col("_old")))
    return (counted.where("corrects is null").select("delivery", "payment", "is_first", "velocity_count"),
            changed.select("delivery", "arrival", "is_first", "velocity_count", "corrects"))


# --- the stores that follow the ledger --------------------------------------------------

def bronze_rows(clean: DataFrame, *keep: str) -> DataFrame:
    """Clean deliveries as Bronze rows: payload fields, bulk-only fields null, UTC arrival date; `keep` adds columns."""
    return clean.select(
        *keep, "transaction_id", "timestamp", "sender_bank_code", "sender_upi_id", "merchant_upi_id",
        "merchant_category_code", "amount", "currency", "upi_app", "status", "merchant_category_name",
        "merchant_tier", "city", "device_type", "is_fraud", "sender_bank_name", "failure_reason",
        F.lit(None).cast("long").alias("original_index"), F.lit(None).cast("double").alias("fraud_score"),
        F.lit(None).cast("string").alias("data_source"),
        F.year("received_at").alias("year"), F.month("received_at").alias("month"),
        F.dayofmonth("received_at").alias("day"))


def _write_stores(spark: SparkSession, root: str, load: str) -> None:
    """Write the folders of this landing from the ledger, and those of older landings that it corrected."""
    path = lambda name: lake.layer_path(root, name)
    new = entries(spark, root).where(F.col("load") == load)
    owners = F.explode(F.array_compact(F.array("load", "corrects"))).alias("owner")
    touched: dict[str, list[dt.date]] = {}
    for r in new.select(owners, "arrival").distinct().collect():
        touched.setdefault(r["owner"], []).append(r["arrival"])
    inside = F.lit(False)
    for owner, days in touched.items():
        inside = inside | ((F.col("load") == owner) & F.col("arrival").isin(days))
    now = read_deliveries(spark, root)
    rows = now.where(inside).withColumn("folder", F.format_string(
        "load=%s/year=%d/month=%d/day=%d", "load", F.year("arrival"), F.month("arrival"), F.dayofmonth("arrival")))
    folders = {f"load={owner}/year={d.year}/month={d.month}/day={d.day}" for owner, days in touched.items() for d in days}
    clean, fraud = rows.where("route = 'clean'"), stored(rows.where("route = 'fraud'"), "touched-fraud")
    lake.replace_folders(bronze_rows(clean, "folder").drop(*LANDING_COLUMNS), path("bronze"), folders, compression=lake.BRONZE_COMPRESSION)
    lake.replace_folders(ops.render_alerts(fraud, "folder"), path("outbox"), folders, "parquet")
    alerts = lake.fraud_alert_rows(fraud, "load").withColumn("folder", lake.alert_folder(F.col("load")))
    lake.replace_folders(alerts.drop("received_day", "load"), path("fraud-alerts"),
                         {f"{d:%Y/%m/%d}/load={owner}" for owner, days in touched.items() for d in days})
    letters = now.where(F.col("load").isin(list(touched)) & F.col("route").isin("error", "invalid"))
    lake.replace_folders(letters.select(*lake.DEAD_LETTER_COLUMNS, F.concat(F.lit("load="), "load").alias("folder")),
                         path("dead-letters"), {f"load={owner}" for owner in touched})

    # counters and digests cover a whole delivery batch, whichever landings its deliveries came with
    batches = new.select("batch_id").distinct()
    whole = now.join(batches, "batch_id", "left_semi")
    lake.write_load(ops.ingest_counters(whole), path("counters"), load)
    digests = batches.join(ops.alert_digest(whole.where("route = 'fraud'")), "batch_id", "left")
    lake.write_load(digests, path("digests"), load)


def _latest_per_batch(rows: DataFrame) -> DataFrame:
    last = rows.groupBy("batch_id").agg(F.max(F.struct("load", *[c for c in rows.columns if c not in ("batch_id", "load")])).alias("_row"))
    return last.select("batch_id", "_row.*").drop("load")


def read_counters(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery batch: its deliveries by route, as of the latest landing that touched it."""
    schema = "batch_id long, processed long, valid long, fraud long, invalid long, errors long, duplicates long, load string"
    return _latest_per_batch(lake.read_layer(spark, lake.layer_path(root, "counters"), schema))


def read_digests(spark: SparkSession, root: str) -> DataFrame:
    """One fraud summary per delivery batch that holds fraud now."""
    schema = ("batch_id long, alerts long, transaction_ids array<string>, total_amount_inr double, banks array<string>, "
              "categories array<string>, load string")
    return _latest_per_batch(lake.read_layer(spark, lake.layer_path(root, "digests"), schema)).where("alerts > 0")


# --- views of the ledger ------------------------------------------------------------------

def first_deliveries(deliveries: DataFrame) -> DataFrame:
    """Per transaction: its first valid delivery and the number of valid deliveries (copies)."""
    first = F.min(F.struct(*ops.DELIVERY_ORDER)).alias("_f")
    return (deliveries.where("payment is not null").groupBy("payment", "transaction_id").agg(first, F.count(F.lit(1)).alias("copies"))
            .select("transaction_id", "_f.message_id", "_f.batch_id", "_f.received_at", "copies"))


def corrected_verdicts(spark: SparkSession, root: str, load: str) -> DataFrame:
    """Deliveries of earlier landings whose route or reason the landing `load` changed, with both verdicts."""
    rows = entries(spark, root)
    key = ["delivery", "message_id", "batch_id", "received_at", "transaction_id"]
    before = rows.select("delivery", "arrival", F.col("load").alias("corrects"), F.col("route").alias("old_route"),
                         F.col("reason").alias("old_reason"))
    after = rows.where((F.col("load") == load) & F.col("corrects").isNotNull()).select(
        *key, "arrival", "corrects", F.col("route").alias("new_route"), F.col("reason").alias("new_reason"))
    return (after.join(before, ["delivery", "arrival", "corrects"])
            .where(~F.struct("old_route", "old_reason").eqNullSafe(F.struct("new_route", "new_reason")))
            .select(*key[1:], "old_route", "old_reason", "new_route", "new_reason"))
