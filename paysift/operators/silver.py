"""Bronze -> Silver: filter, deduplicate, type and enrich.

The filter runs before deduplication so that a bad copy never displaces a good one,
and so its predicates reach the Bronze scan.  Deduplication is the only shuffle.
"""

from pyspark.sql import Column, DataFrame, functions as F

from paysift.functions import silver_columns as sc, timeparse
from paysift.operators.dedup import keep_first_copy
from paysift.operators.quality import silver_quality_filter
from paysift.schemas import BRONZE_COLUMNS, SILVER_COLUMNS


def cast_types(df: DataFrame) -> DataFrame:
    """Type amount and fraud_score as double and is_fraud as boolean; bad values become null."""
    casts = {"amount": "double", "fraud_score": "double", "is_fraud": "boolean"}
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in casts.items() if c in df.columns})


def enrich_silver(df: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """Add Silver's derived and partition columns to deduplicated Bronze rows."""
    now = processed_at if processed_at is not None else F.current_timestamp()
    date = timeparse.text_date("timestamp")
    out = df.withColumns({
        "processed_timestamp": now,
        "transaction_date": date,
        "transaction_hour": timeparse.transaction_hour("timestamp"),
        "is_high_value": sc.is_high_value("amount"),
        "amount_bucket": sc.amount_bucket("amount"),
        "data_quality_flag": sc.data_quality_flag("fraud_score"),
    })
    out = out.withColumns({
        "partition_year": F.year("transaction_date"),
        "partition_month": F.month("transaction_date"),
        "partition_bank": F.col("sender_bank_code"),
    })
    return out.select(*[c for c in SILVER_COLUMNS if c in out.columns])


# Bronze columns every Silver row needs: the key, the filter, the copy preference and
# the inputs of the derived columns.
_CORE = ["transaction_id", "timestamp", "sender_bank_code", "amount", "status", "fraud_score",
         "year", "month", "day"]


def bronze_to_silver(bronze: DataFrame, processed_at: Column | None = None,
                     columns: list | None = None, keep=keep_first_copy) -> DataFrame:
    """The Silver rows for a Bronze table: usable rows, one per transaction_id, enriched.

    `columns` optionally names the Silver columns a caller needs.  Deduplication
    carries whole rows through its aggregate, which Catalyst cannot prune, so a
    report that needs four columns says so and the Bronze scan reads only those plus
    the columns Silver's rules depend on.  The kept copy is the same: the preference
    order decides it, and the remaining columns only break exact ties.  `keep` is the
    deduplication; jobs that write Silver take `keep_first_copy_in_place`.
    """
    base = BRONZE_COLUMNS if columns is None else \
        [c for c in BRONZE_COLUMNS if c in _CORE or c in columns]
    usable = silver_quality_filter(cast_types(bronze.select(*base)))
    out = enrich_silver(keep(usable), processed_at)
    return out if columns is None else out.select(*columns)


def fraud_only(silver: DataFrame) -> DataFrame:
    """Silver rows labelled fraud; false and null are excluded."""
    return (silver.filter(F.col("is_fraud"))
            .select("transaction_id", "amount", "fraud_score", "data_quality_flag", "city", "upi_app"))
