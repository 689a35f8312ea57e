"""Backfilling labelled card history into Bronze as payment transactions.

Card rows carry only time, amount, a fraud label and anonymised features.  They are
mapped to transaction fields and completed with attributes drawn deterministically
from a hash of (seed, field, row position), so a reload gives the same rows whatever
the partitioning, and no random state lives on the driver.
"""

from pyspark.sql import Column, DataFrame, Window, functions as F

from paysift import rules
from paysift.functions.money import ratio_pct_half_up

MAX_BROADCAST_SPLITS = 200_000  # rows of (file, split start, offset); a few MB when broadcast


def with_row_index(df: DataFrame, name: str = "row_index") -> DataFrame:
    """Add a gap-free, zero-based position of each row in stored order (files by name).

    Rows are numbered within each input split from Spark's per-partition row ids, and
    each split is offset by the rows of all splits before it.  Only the per-split
    counts (one row per split, bounded by the file listing) are combined on one node;
    no window runs over the rows themselves.  `df` must be a file scan.
    """
    d = df.select("*", F.col("_metadata.file_path").alias("_file"),
                  F.col("_metadata.file_block_start").alias("_start"),
                  F.monotonically_increasing_id().alias("_rid"))
    splits = (d.groupBy("_file", "_start")
              .agg(F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first")))
    before = Window.orderBy("_file", "_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    offsets = splits.select("_file", "_start", "_offset", "_first")
    # Each scan partition starts at most one new split inside a file, so the number of
    # splits is at most files + partitions: a bound known from the listing, no extra job.
    bound = len(df.inputFiles()) + df.rdd.getNumPartitions()
    if bound <= MAX_BROADCAST_SPLITS:
        offsets = F.broadcast(offsets)
    joined = d.join(offsets, ["_file", "_start"])
    return (joined.withColumn(name, (F.col("_offset") + F.col("_rid") - F.col("_first")).cast("long"))
            .drop("_file", "_start", "_rid", "_offset", "_first"))


def scan_card_rows(cards: DataFrame) -> DataFrame:
    """Time, V1, Amount and Class selected by name, typed, with the row position."""
    indexed = with_row_index(cards)
    return indexed.select(
        "row_index",
        F.col("Time").cast("double").alias("Time"),
        F.col("V1").cast("double").alias("V1"),
        F.col("Amount").cast("double").alias("Amount"),
        F.col("Class").cast("int").alias("Class"))


def card_to_transactions(rows: DataFrame) -> DataFrame:
    """Map time, amount, label and score to transaction fields (before attributes are added)."""
    epoch = F.unix_seconds(F.lit(rules.BACKFILL_EPOCH).cast("timestamp"))
    ts = F.timestamp_seconds(epoch + F.floor(F.col("Time")).cast("long"))
    return rows.select(
        F.col("row_index").alias("original_index"),
        F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss").alias("timestamp"),
        F.round(F.col("Amount"), 2).alias("amount"),
        (F.col("Class") == 1).alias("is_fraud"),
        F.round(F.abs(F.col("V1")) / 10, 4).alias("fraud_score"),
        F.lit(rules.CURRENCY).alias("currency"))


def _draw(seed: str, field: str, key: Column, n: int) -> Column:
    """A deterministic draw in [0, n) from the seed, the field name and the row key."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(field), key), F.lit(n))


def _pick(values: list, draw: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (draw + 1).cast("int"))


def _uuid_text(seed: str, key: Column) -> Column:
    """UUID-formatted text (version 4 layout) from an md5 of the seed and row key."""
    h = F.md5(F.concat_ws("|", F.lit(seed), F.lit("transaction_id"), key.cast("string")))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4),
                       F.concat(F.lit("4"), F.substring(h, 14, 3)),
                       F.concat(F.lit("a"), F.substring(h, 18, 3)), F.substring(h, 21, 12))


def assign_attributes(tx: DataFrame, seed: str = "paysift") -> DataFrame:
    """Complete mapped card rows with id, bank, merchant, tier, city, app, device and UPI ids.

    Zero amounts become an amount in [1.00, 50.00]; about 70% of fraud rows fail.
    """
    key = F.col("original_index")
    bank = _pick(rules.ACCEPTED_BANKS, _draw(seed, "bank", key, len(rules.ACCEPTED_BANKS)))
    m = _draw(seed, "merchant", key, len(rules.MERCHANT_CATEGORIES))
    mcc = _pick([c for c, _ in rules.MERCHANT_CATEGORIES], m)
    mname = _pick([n for _, n in rules.MERCHANT_CATEGORIES], m)
    filler = (_draw(seed, "amount", key, 4901) + 100) / 100.0
    failed = _draw(seed, "status", key, 1000) < int(rules.FRAUD_FAILED_SHARE * 1000)
    out = tx.withColumns({
        "transaction_id": _uuid_text(seed, key),
        "sender_bank_code": bank,
        "merchant_category_code": mcc,
        "merchant_category_name": mname,
    })
    out = out.withColumns({
        "sender_upi_id": F.concat(F.lit("user"), (_draw(seed, "sender", key, 9000) + 1000).cast("string"),
                                  F.lit("@"), F.lower(F.col("sender_bank_code"))),
        "merchant_upi_id": F.concat(F.lit("merchant"), (_draw(seed, "payee", key, 900) + 100).cast("string"),
                                    F.lit("@"), F.lower(F.col("sender_bank_code"))),
        "merchant_tier": _pick(rules.MERCHANT_TIERS, _draw(seed, "tier", key, len(rules.MERCHANT_TIERS))),
        "amount": F.when(F.col("amount") == 0, F.round(filler, 2)).otherwise(F.col("amount")),
        "upi_app": _pick(rules.UPI_APPS, _draw(seed, "app", key, len(rules.UPI_APPS))),
        "status": F.when(F.col("is_fraud") & failed, F.lit("failed")).otherwise(F.lit("success")),
        "city": _pick(rules.CITIES, _draw(seed, "city", key, len(rules.CITIES))),
        "device_type": _pick(rules.DEVICE_TYPES, _draw(seed, "device", key, len(rules.DEVICE_TYPES))),
        "data_source": F.lit(rules.BACKFILL_SOURCE),
    })
    return out.select("transaction_id", "original_index", "timestamp", "sender_bank_code", "sender_upi_id",
                      "merchant_upi_id", "merchant_category_code", "merchant_category_name", "merchant_tier",
                      "amount", "currency", "upi_app", "status", "city", "device_type", "is_fraud",
                      "fraud_score", "data_source")


def backfill_bronze_rows(backfill: DataFrame) -> DataFrame:
    """Backfilled transactions as Bronze rows, landed under their event date."""
    from paysift.schemas import TRANSACTION_FIELDS
    d = F.to_date(F.col("timestamp").try_cast("timestamp"))
    cols = [F.col(c) if c in backfill.columns else F.lit(None).cast(t).alias(c) for c, t in TRANSACTION_FIELDS]
    return backfill.select(*cols, F.year(d).alias("year"), F.month(d).alias("month"),
                           F.dayofmonth(d).alias("day"))


def chunk_stats(rows: DataFrame, chunk_size: int = rules.CHUNK_SIZE) -> DataFrame:
    """Per chunk of `chunk_size` row positions: index range, rows and fraud rows."""
    chunk = ((F.col("row_index") - F.pmod(F.col("row_index"), F.lit(chunk_size))) / chunk_size).cast("long")
    return (rows.groupBy(chunk.alias("chunk"))
            .agg(F.min("row_index").alias("first_index"), F.max("row_index").alias("last_index"),
                 F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(F.col("Class") == 1, F.lit(1))).alias("fraud_rows")))


def prefix_sums(df: DataFrame, order_col: str, value_cols: list, block: int = 4096) -> DataFrame:
    """Running totals of `value_cols` in `order_col` order (integral, non-negative, dense-ish).

    Two levels: running sums inside blocks of `block` consecutive keys (a window
    partitioned by block), plus each block's offset from a running sum over the block
    totals, which has one row per block.  No single task sees every row.
    """
    blk = ((F.col(order_col) - F.pmod(F.col(order_col), F.lit(block))) / block).cast("long")
    d = df.withColumn("_blk", blk)
    inner = Window.partitionBy("_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumns({f"_in_{c}": F.sum(c).over(inner) for c in value_cols})
    totals = d.groupBy("_blk").agg(*[F.sum(c).alias(f"_t_{c}") for c in value_cols])
    prior = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("_blk", *[F.coalesce(F.sum(f"_t_{c}").over(prior), F.lit(0)).alias(f"_off_{c}")
                                      for c in value_cols])
    out = d.join(F.broadcast(totals), "_blk")
    out = out.withColumns({f"cumulative_{c}": F.col(f"_in_{c}") + F.col(f"_off_{c}") for c in value_cols})
    return out.drop("_blk", *[f"_in_{c}" for c in value_cols], *[f"_off_{c}" for c in value_cols])


def load_progress(stats: DataFrame, total_rows: Column) -> DataFrame:
    """Running rows and fraud rows loaded, chunk by chunk, and the percentage loaded."""
    run = prefix_sums(stats, "chunk", ["rows", "fraud_rows"])
    return run.select("chunk", "cumulative_rows", "cumulative_fraud_rows",
                      ratio_pct_half_up("cumulative_rows", total_rows, 1).alias("progress_pct"))


def source_profile(cards: DataFrame, chunk_size: int = rules.CHUNK_SIZE) -> DataFrame:
    """Rows, fraud rows, fraud share and chunk count of the card history."""
    g = cards.agg(F.count(F.lit(1)).alias("rows"),
                  F.count(F.when(F.col("Class") == 1, F.lit(1))).alias("fraud_rows"))
    return g.select("rows", "fraud_rows", ratio_pct_half_up("fraud_rows", F.col("rows"), 3).alias("fraud_pct"),
                    F.ceil(F.col("rows") / chunk_size).cast("long").alias("chunks"))
