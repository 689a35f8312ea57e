"""Netting the payments between banks: what each bank owes or is owed per day."""

from pyspark.sql import DataFrame, functions as F

from paysift.functions.money import money, scaled_sum
from paysift.operators.enrich import bounded

SETTLEMENT_COLUMNS = ["transaction_date", "sender_bank_code", "merchant_upi_id", "amount", "status", "currency"]


def bank_settlement(silver: DataFrame, banks: DataFrame) -> DataFrame:
    """Per day and bank: rupees its payers paid, its payees received, and the net position.

    The payer's bank is known by its code, the payee's by the handle at the end of the UPI
    id; payments of unknown banks are netted under a null bank, so that a day's positions
    add up to zero.  Payments are summed per day, code and handle first, so only sums meet
    the bank table.
    """
    handle = F.regexp_extract("merchant_upi_id", r"(?s)@[^@]*\z", 0)
    flows = (silver.where((F.col("status") == "success") & (F.col("currency") == "INR"))
             .groupBy(F.col("transaction_date").alias("settlement_date"), F.col("sender_bank_code").alias("_payer"),
                      handle.alias("_handle"))
             .agg(scaled_sum("amount").alias("_cents")))
    by_code = bounded(banks.select(F.col("bank_code").alias("_payer"), F.col("bank_code").alias("_from")))
    by_handle = bounded(banks.groupBy(F.col("upi_handle").alias("_handle")).agg(F.min("bank_code").alias("_to")))
    none = F.lit(0).cast("decimal(38,0)")
    sides = F.explode(F.array(
        F.struct(F.col("_from").alias("bank_code"), F.col("_cents").alias("paid"), none.alias("received")),
        F.struct(F.col("_to").alias("bank_code"), none.alias("paid"), F.col("_cents").alias("received"))))
    return (flows.join(by_code, "_payer", "left").join(by_handle, "_handle", "left")
            .select("settlement_date", sides.alias("side")).groupBy("settlement_date", F.col("side.bank_code").alias("bank_code"))
            .agg(F.sum("side.paid").alias("paid"), F.sum("side.received").alias("received"))
            .select("settlement_date", "bank_code", money("paid").alias("paid_inr"), money("received").alias("received_inr"),
                    money(F.col("received") - F.col("paid")).alias("net_inr")))
