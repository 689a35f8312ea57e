"""The five Gold metric tables built from Silver.

Each is one hash aggregate: partial aggregation on the map side, one shuffle on the
group keys, a final aggregate.  Money is summed as exact cents and averaged with
half-up integer division (see paysift.functions.money).  Null keys form their own
group; text keys are compared exactly.
"""

from pyspark.sql import Column, DataFrame, functions as F

from paysift.functions.money import (mean_half_up, money, ratio_pct_half_up, scaled, scaled_sum)

GOLD_METRICS = ["daily_gmv", "bank_performance", "fraud_summary", "upi_market_share",
                "amount_distribution"]

def _fraud() -> Column:
    return F.col("is_fraud")
def _failed() -> Column:
    return F.col("status") == "failed"


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _audit(df: DataFrame, metric: str, created_at: Column | None) -> DataFrame:
    now = created_at if created_at is not None else F.current_timestamp()
    return df.withColumns({"metric_type": F.lit(metric), "created_at": now})


def _score_mean() -> Column:
    # mean of non-null fraud_score, exact on four decimals, rounded half up to 4
    return mean_half_up(F.col("_score_units"), F.col("_score_n"), 4)


def _score_aggs() -> list[Column]:
    return [scaled_sum("fraud_score", 4).alias("_score_units"),
            F.count(scaled("fraud_score", 4)).alias("_score_n")]


def gold_daily_gmv(silver: DataFrame, created_at: Column | None = None) -> DataFrame:
    """Value and fraud per merchant category and month (the grain is the month)."""
    g = (silver.groupBy("merchant_category_name", "partition_year", "partition_month")
         .agg(F.count(F.lit(1)).alias("total_transactions"),
              scaled_sum("amount").alias("_cents"),
              _count_if(_fraud()).alias("fraud_count"),
              F.sum(F.when(_fraud(), scaled("amount"))).alias("_fraud_cents")))
    out = g.select(
        "merchant_category_name", "partition_year", "partition_month", "total_transactions",
        money("_cents").alias("total_gmv_inr"),
        mean_half_up("_cents", F.col("total_transactions")).alias("avg_transaction_amount"),
        "fraud_count",
        money(F.coalesce(F.col("_fraud_cents"), F.lit(0))).alias("fraud_amount_inr"))
    return _audit(out, "daily_gmv", created_at)


def gold_bank_performance(silver: DataFrame, created_at: Column | None = None) -> DataFrame:
    """Volume, failures and fraud per sender bank and month, with rates to 3 decimals."""
    g = (silver.groupBy("sender_bank_code", "partition_year", "partition_month")
         .agg(F.count(F.lit(1)).alias("total_transactions"),
              scaled_sum("amount").alias("_cents"),
              _count_if(_failed()).alias("failed_count"),
              _count_if(_fraud()).alias("fraud_count")))
    n = F.col("total_transactions")
    out = g.select(
        "sender_bank_code", "partition_year", "partition_month", "total_transactions",
        money("_cents").alias("total_volume_inr"),
        mean_half_up("_cents", n).alias("avg_amount"),
        "failed_count",
        ratio_pct_half_up("failed_count", n, 3).alias("failure_rate_pct"),
        "fraud_count",
        ratio_pct_half_up("fraud_count", n, 3).alias("fraud_rate_pct"))
    return _audit(out, "bank_performance", created_at)


def gold_fraud_summary(silver: DataFrame, created_at: Column | None = None) -> DataFrame:
    """Fraud rows by city, merchant category and app."""
    g = (silver.filter(_fraud())
         .groupBy("city", "merchant_category_name", "upi_app")
         .agg(F.count(F.lit(1)).alias("fraud_count"),
              scaled_sum("amount").alias("_cents"),
              *_score_aggs()))
    out = g.select(
        "city", "merchant_category_name", "upi_app", "fraud_count",
        money("_cents").alias("total_fraud_amount_inr"),
        mean_half_up("_cents", F.col("fraud_count")).alias("avg_fraud_amount"),
        _score_mean().alias("avg_fraud_score"))
    return _audit(out, "fraud_summary", created_at)


def gold_upi_market_share(silver: DataFrame, created_at: Column | None = None) -> DataFrame:
    """Volume, value, fraud and exact distinct senders per app and month.

    The exact distinct count expands rows once per distinct aggregate and shuffles
    twice; approx_unique_senders is the cheaper sketch-based variant.
    """
    g = (silver.groupBy("upi_app", "partition_year", "partition_month")
         .agg(F.count(F.lit(1)).alias("total_transactions"),
              scaled_sum("amount").alias("_cents"),
              _count_if(_fraud()).alias("fraud_count"),
              *_score_aggs(),
              F.count_distinct("sender_upi_id").alias("unique_senders")))
    out = g.select(
        "upi_app", "partition_year", "partition_month", "total_transactions",
        money("_cents").alias("total_value_inr"),
        "fraud_count",
        _score_mean().alias("avg_fraud_score"),
        "unique_senders")
    return _audit(out, "upi_market_share", created_at)


def gold_amount_distribution(silver: DataFrame, created_at: Column | None = None) -> DataFrame:
    """Rows per amount bucket, category and calendar month, with years merged."""
    g = (silver.groupBy("amount_bucket", "merchant_category_name", "partition_month")
         .agg(F.count(F.lit(1)).alias("transaction_count"),
              scaled_sum("amount").alias("_cents"),
              _count_if(_fraud()).alias("fraud_count"),
              *_score_aggs()))
    out = g.select(
        "amount_bucket", "merchant_category_name", "partition_month", "transaction_count",
        money("_cents").alias("total_amount_inr"),
        mean_half_up("_cents", F.col("transaction_count")).alias("avg_amount"),
        "fraud_count",
        _score_mean().alias("avg_fraud_score"))
    return _audit(out, "amount_distribution", created_at)


# Silver columns each Gold table reads, so a plan that derives Silver can read no more.
GOLD_INPUTS = {
    "daily_gmv": ["merchant_category_name", "partition_year", "partition_month", "amount", "is_fraud"],
    "bank_performance": ["sender_bank_code", "partition_year", "partition_month", "amount", "status", "is_fraud"],
    "fraud_summary": ["city", "merchant_category_name", "upi_app", "amount", "is_fraud", "fraud_score"],
    "upi_market_share": ["upi_app", "partition_year", "partition_month", "amount", "is_fraud", "fraud_score",
                         "sender_upi_id"],
    "amount_distribution": ["amount_bucket", "merchant_category_name", "partition_month", "amount", "is_fraud",
                            "fraud_score"],
}

GOLD_BUILDERS = {
    "daily_gmv": gold_daily_gmv,
    "bank_performance": gold_bank_performance,
    "fraud_summary": gold_fraud_summary,
    "upi_market_share": gold_upi_market_share,
    "amount_distribution": gold_amount_distribution,
}
