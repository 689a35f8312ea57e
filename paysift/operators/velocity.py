"""Sender velocity: how many payments a sender made in the trailing window.

For a row of sender s at time t the count is every row of s with time in
(t - window, t), plus the rows at exactly t whose tie-break value is at most this
row's (itself included).  A row exactly one window earlier does not count.

Skew: a plain window partitioned by sender would send the whole history of a very
active sender to one task.  Instead time is cut into buckets one window long, and
each row is sent to its own bucket and, as context, to the next one.  A window
partitioned by (sender, bucket) then sees exactly the rows it needs; its size is
bounded by a sender's activity in two windows, not by its history.  The price is one
shuffle with a second copy of each counted row, which carries its key and time only.

A sender can also burst inside one window, so that a single bucket is too much for a task.
`velocity_counts_split` finds such senders by counting rows per bucket, and takes only
their rows through a global sort, which cuts a bucket anywhere.
"""

from pyspark.sql import Column, DataFrame, Window, functions as F

from paysift import rules
from paysift.session import stored

BURST_ROWS = 500_000


def velocity_counts(df: DataFrame, key: str, time_col: str, tie_col: str,
                    seconds: int = rules.VELOCITY_WINDOW_SECONDS,
                    out: str = "velocity_count", counted: Column | None = None) -> DataFrame:
    """Add `out`, the trailing-window count per `key`, to every row of `df`.

    Rows with a null key or null time, or for which `counted` is false, get null and are
    never counted.  `time_col` must be a timestamp column; microsecond precision is
    kept.  The plan is one linear pipeline (no branch re-reads the input): rows that
    are not counted travel under a key of their own and get their count masked.
    """
    width = seconds * 1_000_000
    countable = F.col(key).isNotNull() & F.col(time_col).isNotNull()
    if counted is not None:
        countable = countable & F.coalesce(counted, F.lit(False))
    us = F.unix_micros(F.col(time_col).cast("timestamp"))
    # from content and place, so that a stage run again deals rows out as before
    own_key = F.concat_ws("-", F.lit("\u0002"), F.spark_partition_id(), F.xxhash64(*df.columns))
    base = df.withColumns({
        "_cnt": countable,
        "_us": F.when(countable, us).otherwise(F.lit(0)),
        "_vk": F.when(countable, F.col(key).cast("string")).otherwise(own_key),
    })
    bucket = ((F.col("_us") - F.pmod(F.col("_us"), F.lit(width))) / width).cast("long")
    copies = F.when(F.col("_cnt"), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    spread = (base.withColumn("_ctx", F.explode(copies))
              .withColumn("_wb", bucket + F.col("_ctx").cast("long"))
              .withColumns({c: F.when(~F.col("_ctx"), F.col(c)) for c in df.columns if c != tie_col}))
    # Rows strictly earlier than t and later than t - window, from either bucket.
    before = Window.partitionBy("_vk", "_wb").orderBy("_us").rangeBetween(-(width - 1), -1)
    # Rows at exactly t with a tie-break value at most this row's; only own-bucket rows can tie.
    ties = (Window.partitionBy("_vk", "_wb", "_us").orderBy(tie_col)
            .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    n = F.count(F.lit(1)).over(before) + F.count(F.lit(1)).over(ties)
    return (spread.withColumn(out, F.when(F.col("_cnt"), n))
            .filter(~F.col("_ctx"))
            .drop("_cnt", "_us", "_vk", "_ctx", "_wb"))


def velocity_count(silver: DataFrame, seconds: int = rules.VELOCITY_WINDOW_SECONDS,
                   threshold: int = rules.VELOCITY_THRESHOLD, strategy: str = "split") -> DataFrame:
    """Per Silver row, the sender's payments in the trailing window of event time, and the flag.

    event_time reads the timestamp text (offsets honoured, no offset meaning UTC);
    date-only or junk text gives null.  Ties at the same instant are broken by
    transaction_id.  `strategy` "split" spreads only senders that burst inside one window
    by a global sort; "sorted" sorts all senders that way.
    """
    from paysift.functions.timeparse import event_time
    events = silver.select("transaction_id", "sender_upi_id",
                           event_time("timestamp").alias("event_time"))
    count = velocity_counts_sorted if strategy == "sorted" else velocity_counts_split
    counted = count(events, "sender_upi_id", "event_time", "transaction_id", seconds)
    return counted.select("transaction_id", "sender_upi_id", "event_time", "velocity_count",
                          (F.col("velocity_count") >= threshold).alias("flagged"))


def bursting_keys(df: DataFrame, key: str, time_col: str, seconds: int, burst_rows: int) -> DataFrame:
    """The keys with more than `burst_rows` rows in one bucket of time; counts are combined before the shuffle."""
    bucket = F.floor(F.unix_micros(F.col(time_col)) / (seconds * 1_000_000))
    return (df.where(F.col(key).isNotNull() & F.col(time_col).isNotNull())
            .groupBy(key, bucket.alias("_bucket")).agg(F.count(F.lit(1)).alias("_rows"))
            .where(F.col("_rows") > burst_rows).select(key).distinct())


def velocity_counts_split(df: DataFrame, key: str, time_col: str, tie_col: str,
                          seconds: int = rules.VELOCITY_WINDOW_SECONDS, burst_rows: int = BURST_ROWS) -> DataFrame:
    """The same counts as `velocity_counts`, with no task holding a whole burst.

    `df` is written once, as it is read twice: to find the keys that burst, and to count.
    """
    rows = stored(df, "velocity-rows")
    bursts = stored(bursting_keys(rows, key, time_col, seconds, burst_rows), "bursting-keys")
    if bursts.isEmpty():
        return velocity_counts(rows, key, time_col, tie_col, seconds)
    return (velocity_counts(rows.join(bursts, key, "left_anti"), key, time_col, tie_col, seconds)
            .unionByName(velocity_counts_sorted(rows.join(bursts, key, "left_semi"), key, time_col, tie_col, seconds)))


def sender_burst_leaders(velocity: DataFrame, k: int = 20) -> DataFrame:
    """The k senders with the highest peak velocity, then most flagged rows, then by id."""
    g = (velocity.filter(F.col("velocity_count").isNotNull())
         .groupBy("sender_upi_id")
         .agg(F.max("velocity_count").alias("max_velocity"),
              F.count(F.when(F.col("flagged"), F.lit(1))).alias("flagged_transactions"),
              F.count(F.lit(1)).alias("transactions")))
    order = [F.col("max_velocity").desc(), F.col("flagged_transactions").desc(),
             F.col("sender_upi_id").asc()]
    top = g.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "sender_upi_id",
                      "max_velocity", "flagged_transactions", "transactions")


def velocity_counts_sorted(df: DataFrame, key: str, time_col: str, tie_col: str,
                           seconds: int = rules.VELOCITY_WINDOW_SECONDS,
                           out: str = "velocity_count", counted: Column | None = None) -> DataFrame:
    """The same counts as `velocity_counts`, for data where one sender bursts within a window.

    A row's count is D(last row with its time and tie) - D(probe at t - window), where D is
    the running number of rows in one global sort by (sender, time, tie) and a probe is a
    marker placed after every row of the sender at or before t - window.  The sort is
    range-partitioned, so a hot sender is split across as many tasks as its rows need;
    running counts are taken per sorted partition plus that partition's offset.  Costs a
    global sort, two checkpoints and two joins, so it is meant for heavily skewed input.
    """
    width = seconds * 1_000_000
    countable = F.col(key).isNotNull() & F.col(time_col).isNotNull()
    if counted is not None:
        countable = countable & F.coalesce(counted, F.lit(False))
    base = (df.withColumns({"_rid": F.monotonically_increasing_id(), "_cnt": countable,
                            "_us": F.unix_micros(F.col(time_col).cast("timestamp"))})
            .checkpoint())
    events = base.filter(F.col("_cnt"))
    data = events.select("_rid", F.col(key).cast("string").alias("_k"), "_us",
                         F.col(tie_col).alias("_t"), F.lit(0).alias("_p"))
    probes = events.select("_rid", F.col(key).cast("string").alias("_k"), (F.col("_us") - width).alias("_us"),
                           F.lit(None).cast(data.schema["_t"].dataType).alias("_t"), F.lit(1).alias("_p"))
    ordered = (data.unionByName(probes).orderBy("_k", "_us", "_p", "_t")
               .withColumns({"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()})
               .checkpoint())
    per_part = ordered.groupBy("_pid").agg(F.count(F.when(F.col("_p") == 0, F.lit(1))).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # one row per sorted partition: a bound known from the partitioning, safe to broadcast
    offsets = F.broadcast(per_part.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off")))
    running = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (ordered.join(offsets, "_pid")
              .withColumn("_d", F.col("_off") + F.sum(1 - F.col("_p")).over(running)))
    peers = Window.partitionBy("_k", "_us", "_t")
    upto = (ranked.filter(F.col("_p") == 0)
            .select("_rid", F.max("_d").over(peers).alias("_upto")))
    floor_ = ranked.filter(F.col("_p") == 1).select("_rid", F.col("_d").alias("_floor"))
    counts = upto.join(floor_, "_rid").select("_rid", (F.col("_upto") - F.col("_floor")).alias(out))
    return (base.join(counts, "_rid", "left")
            .withColumn(out, F.when(F.col("_cnt"), F.col(out)))
            .drop("_rid", "_cnt", "_us"))
