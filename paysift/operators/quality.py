"""Silver's row filter and its quarantine."""

from pyspark.sql import Column, DataFrame, functions as F

from paysift import rules


def silver_reject_reason() -> Column:
    """The first Silver check a Bronze row fails, or null when it passes.

    Order: missing_transaction_id, missing_amount, invalid_amount (NaN, <= 0 or above
    the limit), missing_bank, missing_timestamp.  Empty text counts as present.
    """
    a = F.col("amount")
    return (F.when(F.col("transaction_id").isNull(), "missing_transaction_id")
            .when(a.isNull(), "missing_amount")
            .when(F.isnan(a) | (a <= 0) | (a > rules.MAX_AMOUNT), "invalid_amount")
            .when(F.col("sender_bank_code").isNull(), "missing_bank")
            .when(F.col("timestamp").isNull(), "missing_timestamp"))


def silver_predicate() -> Column:
    """True for rows Silver keeps.  Written as plain comparisons so the scan can push them down."""
    a = F.col("amount")
    return (F.col("transaction_id").isNotNull() & F.col("sender_bank_code").isNotNull()
            & F.col("timestamp").isNotNull() & a.isNotNull() & ~F.isnan(a)
            & (a > 0) & (a <= rules.MAX_AMOUNT))


def silver_quality_filter(bronze: DataFrame) -> DataFrame:
    """Bronze rows fit for Silver, unchanged and with repeats kept.

    No trimming or case folding: unknown banks and other currencies pass.
    """
    return bronze.filter(silver_predicate())


def silver_rejects(bronze: DataFrame) -> DataFrame:
    """Bronze rows Silver drops, each with the first check it fails."""
    return (bronze.withColumn("reject_reason", silver_reject_reason())
            .filter(F.col("reject_reason").isNotNull())
            .select("transaction_id", "timestamp", "sender_bank_code", "amount",
                    "year", "month", "day", "reject_reason"))


def layer_checks(rows: DataFrame, layer: str) -> DataFrame:
    """One row per check of a layer: rows checked and rows that fail.

    Rows are counted by transaction id first, which finds repeated ids in the same pass.
    """
    a, bank, currency = F.col("amount"), F.col("sender_bank_code"), F.col("currency")
    failures = {f"{f}_present": F.col(f).isNull() for f in rules.REQUIRED_FIELDS} | {
        "amount_in_range": (a <= 0) | (a > rules.MAX_AMOUNT), "bank_accepted": ~bank.isin(rules.ACCEPTED_BANKS),
        "currency_inr": currency != rules.CURRENCY}
    per_id = rows.groupBy("transaction_id").agg(F.count("*").alias("n"), *[F.count_if(c).alias(n) for n, c in failures.items()])
    repeated = F.when(F.col("transaction_id").isNotNull() & (F.col("n") > 1), F.col("n"))
    sums = per_id.agg(F.sum("n").alias("n"), *[F.sum(n).alias(n) for n in failures], F.sum(repeated).alias("id_unique"))
    found = F.explode(F.array([F.struct(F.lit(n).alias("check_name"), F.coalesce(n, F.lit(0)).alias("rows_failed"))
                               for n in [*failures, "id_unique"]])).alias("c")
    return sums.select(F.lit(layer).alias("layer"), F.coalesce("n", F.lit(0)).alias("rows_checked"), found).select(
        "layer", "c.check_name", "rows_checked", "c.rows_failed")


# The column of each Gold table whose sum is the number of Silver rows behind it.
GOLD_COUNTS = {"daily_gmv": "total_transactions", "bank_performance": "total_transactions", "fraud_summary": "fraud_count",
               "upi_market_share": "total_transactions", "amount_distribution": "transaction_count"}


def gold_balance(silver: DataFrame, gold: dict[str, DataFrame]) -> DataFrame:
    """One row per Gold table: Silver rows it covers, and by how many its own counts differ."""
    covered = silver.agg(F.count("*").alias("all"), F.count_if("is_fraud").alias("fraud"))
    sums = None
    for metric, table in gold.items():
        one = table.agg(F.coalesce(F.sum(GOLD_COUNTS[metric]), F.lit(0)).alias("held")).select(
            F.lit(metric).alias("metric"), F.lit("fraud" if metric == "fraud_summary" else "all").alias("rows"), "held")
        sums = one if sums is None else sums.unionByName(one)
    per_kind = covered.select(F.explode(F.create_map(F.lit("all"), "all", F.lit("fraud"), "fraud")).alias("rows", "rows_checked"))
    return sums.join(per_kind, "rows").select(
        F.lit("gold").alias("layer"), F.concat("metric", F.lit("_complete")).alias("check_name"), "rows_checked",
        F.abs(F.col("rows_checked") - F.col("held")).alias("rows_failed"))
