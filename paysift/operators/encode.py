"""Turning landed transactions back into queue messages for replay."""

from pyspark.sql import DataFrame, functions as F

from paysift.schemas import TRANSACTION_COLUMNS


def encode_messages(bronze: DataFrame) -> DataFrame:
    """One message per row: a JSON body of the row's non-null transaction fields and a type attribute.

    Text becomes JSON strings, numbers JSON numbers, is_fraud a JSON boolean; null
    fields and NaN amounts are left out of the body.
    """
    amount = F.when(~F.isnan(F.col("amount")), F.col("amount"))
    fields = [amount.alias("amount") if c == "amount" else F.col(c) for c in TRANSACTION_COLUMNS]
    body = F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})
    kind = F.when(F.col("is_fraud"), F.lit("fraud")).otherwise(F.lit("normal"))
    return bronze.select("transaction_id", kind.alias("transaction_type"), body.alias("body"))
