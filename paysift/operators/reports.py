"""Reports over Bronze, Silver and Gold.

All are grouped aggregates or top-k selections.  Shares of a grand total use a
scalar subquery (one extra aggregate job whose single value is inlined), never a
join.  Top-k uses orderBy + limit, which Spark runs as a distributed take-ordered:
each task keeps its own k best rows and only those reach the final merge.
"""

from pyspark.sql import Column, DataFrame, Window, functions as F

from paysift import rules
from paysift.functions.money import (exact_ratio_key, mean_half_up, money, ratio_pct_half_up,
                                     scaled, scaled_sum, unscale, half_up_div)
from paysift.functions import timeparse

def _fraud() -> Column:
    return F.col("is_fraud")


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def platform_totals(bronze: DataFrame) -> DataFrame:
    """Records, fraud records and total value over raw Bronze, repeats included.

    NaN and null amounts are left out of the value; zero, negative and oversized ones count.
    """
    return (bronze.agg(F.count(F.lit(1)).alias("total_records"),
                       _count_if(_fraud()).alias("fraud"),
                       scaled_sum("amount").alias("_cents"))
            .select("total_records", "fraud",
                    money(F.coalesce(F.col("_cents"), F.lit(0))).alias("total_gmv")))


def app_leaderboard(upi_market_share: DataFrame) -> DataFrame:
    """Monthly app rows from Gold's market-share table, largest transaction counts first."""
    return (upi_market_share.select("upi_app", "total_transactions", "total_value_inr", "fraud_count")
            .orderBy(F.col("total_transactions").desc()))


def fraud_rate_by_bank(silver: DataFrame) -> DataFrame:
    """Rows, fraud rows and fraud rate per sender bank over all months."""
    g = silver.groupBy("sender_bank_code").agg(F.count(F.lit(1)).alias("transactions"),
                                               _count_if(_fraud()).alias("fraud_transactions"))
    return g.withColumn("fraud_rate_pct",
                        ratio_pct_half_up("fraud_transactions", F.col("transactions"), 3))


def top_categories_by_gmv(silver: DataFrame, k: int = 10) -> DataFrame:
    """The k categories with the largest exact total value; ties by name."""
    g = (silver.filter(F.col("merchant_category_name").isNotNull())
         .groupBy("merchant_category_name")
         .agg(scaled_sum("amount").alias("_cents"), F.count(F.lit(1)).alias("transactions")))
    top = g.orderBy(F.col("_cents").desc(), F.col("merchant_category_name").asc()).limit(k)
    w = Window.orderBy(F.col("_cents").desc(), F.col("merchant_category_name").asc())
    return top.select(F.row_number().over(w).alias("rank"), "merchant_category_name",
                      money("_cents").alias("total_gmv_inr"), "transactions")


def app_market_share(silver: DataFrame) -> DataFrame:
    """Rows, value and share of all Silver rows per app.

    The grand total is summed from the grouped rows in a scalar subquery over the same
    aggregate, whose shuffle Spark reuses, so Silver is derived once.
    """
    g = silver.groupBy("upi_app").agg(F.count(F.lit(1)).alias("transactions"),
                                      scaled_sum("amount").alias("_cents"))
    total = g.agg(F.sum("transactions")).scalar()
    return g.select("upi_app", "transactions", money("_cents").alias("total_value_inr"),
                    ratio_pct_half_up("transactions", total, 2).alias("share_pct"))


def volume_by_city(silver: DataFrame) -> DataFrame:
    """Rows and value per payer city, exact text."""
    return (silver.groupBy("city")
            .agg(F.count(F.lit(1)).alias("transactions"), scaled_sum("amount").alias("_cents"))
            .select("city", "transactions", money("_cents").alias("total_value_inr")))


def monthly_trend(silver: DataFrame) -> DataFrame:
    """Rows, value and fraud rows per event month; undated rows form one null group."""
    return (silver.groupBy("partition_year", "partition_month")
            .agg(F.count(F.lit(1)).alias("transactions"), scaled_sum("amount").alias("_cents"),
                 _count_if(_fraud()).alias("fraud_transactions"))
            .select("partition_year", "partition_month", "transactions",
                    money("_cents").alias("total_value_inr"), "fraud_transactions"))


def daily_volume(silver: DataFrame) -> DataFrame:
    """Rows, value, fraud and failures per event date."""
    return (silver.groupBy("transaction_date")
            .agg(F.count(F.lit(1)).alias("transactions"), scaled_sum("amount").alias("_cents"),
                 _count_if(_fraud()).alias("fraud_transactions"),
                 _count_if(F.col("status") == "failed").alias("failed_transactions"))
            .select("transaction_date", "transactions", money("_cents").alias("total_value_inr"),
                    "fraud_transactions", "failed_transactions"))


def hourly_profile(silver: DataFrame) -> DataFrame:
    """Rows, value, mean amount and fraud per Silver transaction_hour."""
    return (silver.groupBy("transaction_hour")
            .agg(F.count(F.lit(1)).alias("transactions"), scaled_sum("amount").alias("_cents"),
                 _count_if(_fraud()).alias("fraud_transactions"))
            .select("transaction_hour", "transactions", money("_cents").alias("total_value_inr"),
                    mean_half_up("_cents", F.col("transactions")).alias("avg_amount"),
                    "fraud_transactions"))


def risk_band_summary(silver: DataFrame) -> DataFrame:
    """Rows, fraud, mean score and value per risk band."""
    return (silver.groupBy("data_quality_flag")
            .agg(F.count(F.lit(1)).alias("transactions"),
                 _count_if(_fraud()).alias("fraud_transactions"),
                 scaled_sum("fraud_score", 4).alias("_su"),
                 F.count(scaled("fraud_score", 4)).alias("_sn"),
                 scaled_sum("amount").alias("_cents"))
            .select("data_quality_flag", "transactions", "fraud_transactions",
                    mean_half_up("_su", F.col("_sn"), 4).alias("avg_fraud_score"),
                    money("_cents").alias("total_value_inr")))


def failure_reason_breakdown(silver: DataFrame) -> DataFrame:
    """Failed payments per sender bank and failure reason, exact text."""
    return (silver.filter(F.col("status") == "failed")
            .groupBy("sender_bank_code", "failure_reason")
            .agg(F.count(F.lit(1)).alias("failures"), scaled_sum("amount").alias("_cents"))
            .select("sender_bank_code", "failure_reason", "failures",
                    money("_cents").alias("total_value_inr")))


def top_merchants_by_value(silver: DataFrame, k: int = 10) -> DataFrame:
    """The k payees receiving the most value, with their share of all Silver value.

    A hot payee is pre-aggregated on the map side like any other key.  All value,
    including rows without a payee, is summed from the same grouped rows in a scalar
    subquery whose shuffle Spark reuses.
    """
    g = (silver.groupBy("merchant_upi_id")
         .agg(F.count(F.lit(1)).alias("transactions"), scaled_sum("amount").alias("_cents")))
    total = g.agg(F.sum("_cents")).scalar()
    top = (g.filter(F.col("merchant_upi_id").isNotNull())
           .orderBy(F.col("_cents").desc(), F.col("merchant_upi_id").asc()).limit(k))
    w = Window.orderBy(F.col("_cents").desc(), F.col("merchant_upi_id").asc())
    return top.select(F.row_number().over(w).alias("rank"), "merchant_upi_id", "transactions",
                      money("_cents").alias("total_value_inr"),
                      unscale(half_up_div(F.col("_cents") * 10000, total), 2).alias("share_pct"))


def silver_partition_sizes(silver: DataFrame) -> DataFrame:
    """Rows, fraud rows and share of all rows per Silver partition (year, month, bank)."""
    g = (silver.groupBy("partition_year", "partition_month", "partition_bank")
         .agg(F.count(F.lit(1)).alias("rows"), _count_if(_fraud()).alias("fraud_rows")))
    total = g.agg(F.sum("rows")).scalar()
    return g.withColumn("share_pct", ratio_pct_half_up("rows", total, 3))


def approx_unique_senders(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per app and month: exact rows and a HyperLogLog++ estimate of distinct senders.

    The sketch merges partial states on the map side, so unlike the exact count it
    needs no second shuffle and no per-sender state.  rsd 0.01 keeps estimates well
    inside a 5% error bound.
    """
    return (silver.groupBy("upi_app", "partition_year", "partition_month")
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.approx_count_distinct("sender_upi_id", rsd).cast("double").alias("estimated_senders")))


def amount_percentiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 amount per category from a mergeable quantile sketch.

    With accuracy 10000 the rank error is at most n / 10000, inside the 1% bound.
    """
    return (silver.groupBy("merchant_category_name")
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy).alias("_q"))
            .select("merchant_category_name", "transactions",
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def bank_failure_ranking(bank_performance: DataFrame, banks: DataFrame, k: int = 5) -> DataFrame:
    """Per month, the k banks failing the largest share of payments, with bank names.

    The bank dimension is a fixed reference table; it is broadcast.
    """
    bp = bank_performance.filter(F.col("sender_bank_code").isNotNull()
                                 & F.col("partition_year").isNotNull()
                                 & F.col("partition_month").isNotNull())
    w = (Window.partitionBy("partition_year", "partition_month")
         .orderBy(exact_ratio_key("failed_count", F.col("total_transactions")).desc(),
                  F.col("failed_count").desc(), F.col("sender_bank_code").asc()))
    ranked = bp.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    names = F.broadcast(banks.select(F.col("bank_code").alias("sender_bank_code"), "bank_name"))
    return (ranked.join(names, "sender_bank_code", "left")
            .select("partition_year", "partition_month", "rank", "sender_bank_code", "bank_name",
                    "failure_rate_pct", "failed_count", "total_transactions"))


def unknown_bank_report(bronze: DataFrame) -> DataFrame:
    """Bank codes ingest would reject, their counts, and the accepted code they likely mean."""
    accepted = F.col("sender_bank_code").isin(rules.ACCEPTED_BANKS)
    cleaned = F.upper(F.regexp_replace("sender_bank_code", r"^\s+|\s+$", ""))
    return (bronze.filter(F.col("sender_bank_code").isNull() | ~accepted)
            .groupBy("sender_bank_code")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("transaction_id").alias("distinct_transactions"))
            .withColumn("suggested_code", F.when(cleaned.isin(rules.ACCEPTED_BANKS), cleaned)))


def late_arrivals(bronze: DataFrame) -> DataFrame:
    """Per landing day: live rows, rows landed after their event date, and the largest delay in days.

    The event date is the UTC date of a full date-time text; date-only or junk text has none.
    """
    landing = F.make_date(F.col("year"), F.col("month"), F.col("day"))
    live = (bronze.filter(F.col("data_source").isNull())
            .select(landing.alias("landing_date"), F.to_date(timeparse.event_time("timestamp")).alias("event_date")))
    late = F.col("event_date") < F.col("landing_date")
    return (live.groupBy("landing_date")
            .agg(F.count(F.lit(1)).alias("live_rows"),
                 _count_if(late).alias("late_rows"),
                 F.coalesce(F.max(F.when(late, F.datediff("landing_date", "event_date"))), F.lit(0))
                 .cast("int").alias("max_days_late")))
